"""Find documents that contain passages of a benchmark, also with some words replaced.

Spaced seeds are masks over a run of words: 1 means the word must agree, 0
means it may differ. Every run of words is hashed under each mask, in the
benchmark and in the documents, and equal hashes are hits. A replaced word
under a 0 doesn't matter, and different masks forgive different words. Each
hit fixes how the document and the benchmark text lie against each other; the
words around it are then compared one by one, and the hit counts only if a long
enough stretch agrees. The masks are completed until every stretch that would
count has a hit, wherever its replaced words are. Everything runs as DataFrame
expressions.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbridge.llm.common import stored

# Hits every run of 13 words of which 11 agree.
MASKS = ("11010011",)
ADDED_WORDS = 4  # that must agree under an added mask
BROADCAST_ROWS = 2_000_000
BROADCAST_HITS = 8_000_000  # numbers of 4 to 8 bytes


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text: runs of letters and digits, in lower case."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    return F.transform(words, lambda word: F.xxhash64(word))


def _unhit(width: int, replaced: int, masks: list[str]) -> str | None:
    """``width`` words (1: equal, 0: replaced) that no mask hits, at most ``replaced`` of them 0."""
    reach = max(map(len, masks), default=1)

    def hit(words: str) -> bool:
        return any(len(words) >= len(mask) and all(
            word >= bit for word, bit in zip(words[-len(mask):], mask, strict=True)) for mask in masks)

    # Only the last words decide what comes next, so of equal endings the one with most 1s will do.
    runs = [""]
    for _ in range(width):
        best = {}
        for run in sorted((run + bit for run in runs for bit in "10"), key=lambda run: run.count("0")):
            if run.count("0") <= replaced and not hit(run):
                best.setdefault(run[-reach:], run)
        runs = list(best.values())
    return runs[0] if runs else None


def plan_masks(widths: set[int], agree: float, masks: tuple[str, ...] = MASKS) -> dict[int, list[str]]:
    """For each width the masks that together hit every run of so many words that agrees enough.

    Starts from ``masks``, which begin and end with 1, and adds the narrowest
    mask for a run that isn't hit until there is none. Long runs come first,
    so they never get the masks of few words that only short ones need.
    """
    masks, plan = list(masks), {}
    for width in sorted(widths, reverse=True):
        while run := _unhit(width, width - ceil(width * agree), masks):
            equal = [k for k, bit in enumerate(run) if bit == "1"]
            kept = min(ADDED_WORDS, len(equal))
            first, last = min(zip(equal, equal[kept - 1:], strict=False), key=lambda ends: ends[1] - ends[0])
            masks.append(run[first:last + 1])
        plan[width] = [mask for mask in masks if len(mask) <= width]
    return plan


def seed_hashes(words: Column, masks: list[str]) -> Column:
    """An array of (seed, at): the hash of each run of words under each mask, and its position."""

    def under(mask: str) -> Column:
        kept = [k for k, bit in enumerate(mask) if bit == "1"]
        starts = F.when(F.size(words) >= len(mask), F.sequence(
            F.lit(0), F.size(words) - len(mask))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda at: F.struct(
            F.xxhash64(F.lit(mask), *[F.get(words, at + k) for k in kept]).alias("seed"),
            at.alias("at")))

    return F.concat(*[under(mask) for mask in masks])


def _agreement(words: Column, item: Column, shift: Column, stretch: int) -> Column:
    """The most equal words in any ``stretch`` neighbouring positions, the texts being aligned.

    ``shift`` is the document position of the item's first word. An item
    shorter than the stretch is compared as a whole.
    """
    equal = F.transform(item, lambda word, k: (F.coalesce(
        F.when(shift + k >= 0, F.get(words, shift + k)) == word, F.lit(False))).cast("int"))
    width = F.least(F.size(item), F.lit(stretch))
    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("most"))

    def slide(equal: Column, state: Column, k: Column) -> Column:
        now = (state["now"] + F.get(equal, k)
               - F.when(k >= width, F.get(equal, k - width)).otherwise(0))
        return F.struct(now.alias("now"), F.greatest(state["most"], now).alias("most"))

    return _once(equal, lambda equal: F.aggregate(
        F.sequence(F.lit(0), F.size(item) - 1), start, lambda state, k: slide(equal, state, k),
        lambda state: state["most"]))


def find_contamination(docs: DataFrame, benchmark: DataFrame, masks: tuple[str, ...] = MASKS,
                       stretch: int = 13, agree: float = 0.8, least_words: int = 8) -> DataFrame:
    """Documents that overlap with benchmark texts.

    Takes ``doc_id`` and ``text`` of the documents, ``item_id`` and ``text`` of
    the benchmark; other columns are ignored. A document is contaminated if
    ``stretch`` neighbouring words of an item (or all words of a shorter one)
    stand in it in order with at least the share ``agree`` equal. Returns one
    row per document with an overlap: ``doc_id``, ``item_ids`` (in order),
    ``agreeing`` (most equal words in a stretch) and ``short_item_ids``. The
    last one has the items with fewer than ``least_words`` words, which say
    little: a common phrase is no contamination. Null and empty texts overlap
    with nothing. Repeated rows count once. Empty tables give no rows.
    ``masks`` are where the search starts; which others it needs depends on
    the lengths of the items.
    """
    items = stored(benchmark.select(F.col("item_id").cast("long").alias("item_id"),
                                    word_hashes(F.col("text")).alias("item"))
                   .filter(F.size("item") > 0), "benchmark-words")
    width = F.least(F.size("item"), F.lit(stretch))
    widths = {row["width"] for row in items.select(width.alias("width")).distinct().collect()}
    plan = plan_masks(widths | {stretch}, agree, masks)
    own_seeds = F.coalesce(*[F.when(width == n, seed_hashes(F.col("item"), own)) for n, own in plan.items()])
    item_seeds = stored(items.select("item_id", F.explode(own_seeds).alias("s"))
                        .select("s.seed", "item_id", F.col("s.at").alias("item_at")).distinct(),
                        "benchmark-seeds")
    # A benchmark is small; a huge one is joined by shuffling both sides.
    few_items = item_seeds.count() <= BROADCAST_ROWS
    if few_items:
        item_seeds = F.broadcast(item_seeds)
    every_mask = list(dict.fromkeys(mask for own in plan.values() for mask in own))
    seeds = (docs.select("doc_id", F.explode(_once(
        word_hashes(F.col("text")), lambda words: seed_hashes(words, every_mask))).alias("s"))
             .select("doc_id", F.col("s.seed").alias("seed"), F.col("s.at").alias("at")))
    hits = stored(seeds.join(item_seeds, "seed").groupBy("doc_id", "item_id").agg(
        F.collect_set(F.col("at") - F.col("item_at")).alias("shifts"))
        .withColumnRenamed("doc_id", "hit_id"), "seed-hits")
    # Few documents have hits. Those are sent to the texts, unless they are many after all.
    size = hits.agg(F.sum(F.size("shifts") + 8)).first()[0] or 0
    texts, same = docs.select("doc_id", "text"), F.col("doc_id").eqNullSafe(F.col("hit_id"))
    if few_items and size <= BROADCAST_HITS:
        found = texts.join(F.broadcast(hits), same).join(F.broadcast(items), "item_id")
    else:
        found = texts.join(hits.join(items, "item_id"), same)
    most = _once(word_hashes(F.col("text")), lambda words: F.array_max(F.transform(
        "shifts", lambda shift: _agreement(words, F.col("item"), shift, stretch))))
    checked = found.select("doc_id", "item_id", "item", most.alias("agreeing")).filter(
        F.col("agreeing") >= F.ceil(width * agree))

    def items_where(condition: Column) -> Column:
        return F.array_sort(F.collect_set(F.when(condition, F.col("item_id"))))

    return checked.groupBy("doc_id").agg(
        items_where(F.size("item") >= least_words).alias("item_ids"), F.max("agreeing").alias("agreeing"),
        items_where(F.size("item") < least_words).alias("short_item_ids"))


def find_benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Documents of the whole table that contain passages of the benchmark table."""
    return find_contamination(spark.read.parquet(f"{tables}/documents.parquet"),
                              spark.read.parquet(f"{tables}/benchmark.parquet"))
