"""Find secrets in every version of every text, scanning each content once.

Texts are addressed by their content (a SHA-256). A ledger keeps, for every
content and rule version, the spans found. A run scans only the pairs of
content and rule version that the ledger lacks, appends them, and joins the
ledger back to every document that holds the content. Copies and unchanged
versions cost a hash, not a scan, and a changed rule rescans only itself.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbridge.session import work_root


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Raise ``version`` with any change so that contents are scanned again.

    Matches are leftmost and don't overlap. A match counts if the part of it
    that ``value_group`` names has at least ``least`` characters.
    """

    kind: str
    version: int
    pattern: str
    value_group: int
    least: int


RULES = (
    Rule("assign", 1,
         r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         2, 6),
    Rule("access", 1, r"(AKIA[A-Z0-9]+)", 1, 20),
    # Shorter runs never count, so the pattern passes over them.
    Rule("hex", 1, r"((?<![0-9a-f])[0-9a-f]{24,})", 1, 24),
)
SPANS = "array<struct<start: int, end: int>>"


def spans_of(text: Column, rule: Rule) -> Column:
    """Where the rule matches: start and exclusive end in characters, in order.

    Splitting at the matches gives the gaps between them, and the gaps'
    lengths with the matches' lengths give every position.
    """
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.value_group))
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), matches.alias("match"),
                         values.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        keep = F.length(part["value"]) >= rule.least
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["found"], span))
                        .otherwise(state["found"]).alias("found"))

    return F.when(F.regexp_like(text, F.lit(rule.pattern)),
                  F.aggregate(parts, start, step, lambda state: state["found"])
                  ).otherwise(F.array().cast(SPANS))


def scan_new_contents(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger lacks, append it, and return the ledger for these rules.

    ``versions`` has ``content`` (SHA-256 of the text) and ``text``; ``ledger``
    is a folder in shared storage, which the first run creates. Returns
    ``content`` and a column of spans per rule kind.
    """
    spark = versions.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    known = folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)
    schema = f"content binary, kind string, version int, spans {SPANS}"
    contents = versions.groupBy("content").agg(F.first("text").alias("text"))
    lacking = {rule.kind: F.lit(True) for rule in rules}
    if known:
        seen = spark.read.schema(schema).parquet(ledger).groupBy("content").agg(*[
            F.count_if((F.col("kind") == rule.kind) & (F.col("version") == rule.version))
            .alias(f"has_{rule.kind}") for rule in rules])
        contents = contents.join(seen, "content", "left")
        lacking = {rule.kind: F.coalesce(F.col(f"has_{rule.kind}"), F.lit(0)) == 0 for rule in rules}
    found = F.array_compact(F.array(*[
        F.when(lacking[rule.kind], F.struct(
            F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"),
            spans_of(F.col("text"), rule).alias("spans"))) for rule in rules]))
    contents.select("content", F.inline(found)).write.mode("append").parquet(ledger)
    wanted = F.lit(False)
    for rule in rules:
        wanted = wanted | ((F.col("kind") == rule.kind) & (F.col("version") == rule.version))
    return spark.read.schema(schema).parquet(ledger).filter(wanted).groupBy("content").agg(*[
        F.first(F.when(F.col("kind") == rule.kind, F.col("spans")), ignorenulls=True).alias(rule.kind)
        for rule in rules])


def find_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets in each document.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: ``doc_id``, ``n_<kind>`` per rule, ``spans`` (all spans as
    kind:start:end, comma-joined by start and then the rules' order; positions
    in characters, end exclusive) and ``base_sha256`` (of ``spans``). A null
    text counts as empty. Repeated rows share one scan. An empty table gives
    no rows.
    """
    text = F.coalesce("text", F.lit(""))
    versions = docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("content"), text.alias("text"))
    findings = scan_new_contents(versions, ledger, rules)

    def labelled_spans(order: int, kind: str) -> Column:
        return F.transform(F.col(kind), lambda span: F.struct(
            span["start"].alias("start"), F.lit(order).alias("order"),
            F.concat_ws(":", F.lit(kind), span["start"], span["end"]).alias("label")))

    labelled = F.array_sort(F.concat(*[
        labelled_spans(order, rule.kind) for order, rule in enumerate(rules)]))
    spans = F.array_join(F.transform(labelled, lambda span: span["label"]), ",")
    findings = findings.select(
        "content", *[F.size(rule.kind).cast("long").alias(f"n_{rule.kind}") for rule in rules],
        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
    return versions.drop("text").join(findings, "content").drop("content")


def scan_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in the whole documents table, with a ledger of its own."""
    ledger = f"{work_root(spark)}/secret-ledger-{uuid.uuid4().hex}"
    return find_secrets(spark.read.parquet(f"{tables}/documents.parquet"), ledger)
