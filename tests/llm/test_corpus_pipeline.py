"""The corpus pipeline on documents without an id."""

from __future__ import annotations

from zlib import crc32

import corpus_pipeline


def test_documents_without_an_id_are_judged_and_kept(spark, scratch_dir):
    # Made-up texts of 40 words each, no word in two of them.
    texts = [" ".join(f"text{n}word{k * k}" for k in range(40)) for n in range(6)]
    rows = [(7, texts[0]), (9, texts[1]), (None, texts[2]), (None, texts[3]), (None, texts[4]),
            (None, texts[0]), (None, texts[2]), (None, texts[5])]
    docs = spark.createDataFrame([(k, t, "web") for k, t in rows], "doc_id long, text string, source string")
    docs.repartition(3).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, texts[5])], "item_id long, text string").write.parquet(
        f"{scratch_dir}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    found = corpus_pipeline.run(spark, scratch_dir).collect()
    assert sorted((r.doc_id or 0, r.text_crc32) for r in found) == sorted(
        (key, crc32(text.encode())) for key, text in zip((7, 9, 0, 0, 0), texts, strict=False))


def test_bad_documents_without_an_id_are_dropped(spark, scratch_dir):
    docs = spark.createDataFrame([(None, "some text"), (3, "more text")], "doc_id long, text string")
    # All labels are bad, so no text is taken for good.
    spark.createDataFrame([(k, 0) for k in range(20)], "doc_id long, quality int").write.parquet(
        f"{scratch_dir}/labels.parquet")
    assert corpus_pipeline.keep_good(spark, docs, scratch_dir).count() == 0


def test_other_columns_pass_through(spark, scratch_dir):
    # Columns named like those the stages work with, and one whose value repeats.
    names = ["times", "part", "row", "key", "size", "place", "taken", "shard", "fingerprint", "item_ids", "rest"]
    rows = [(None if k % 4 == 0 else k, " ".join(f"text{k}word{n * n}" for n in range(40)), f"s{k % 2}", *names)
            for k in range(12)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    spark.createDataFrame([(1, rows[5][1]), (2, "text1word1")], "item_id long, text string").write.parquet(
        f"{scratch_dir}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == ["doc_id", "text", "source", *names]
    found = {tuple(row) for row in docs.collect()}
    # Only the benchmark text goes; the document that shares a short item with it stays.
    assert found == set(rows) - {rows[5]}
    assert len(corpus_pipeline.shard(spark, docs, scratch_dir).columns) == 7


def test_empty_table_gives_no_rows(spark, scratch_dir):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(
        f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
