"""Benchmark passages inside training documents, found with DataFrame functions only.

1. Each benchmark item names a few *anchor* words, at least five words apart.
   A passage that keeps three quarters of the item's five-word shingles keeps
   an anchor, because a missing one costs five shingles. So the windows to
   look at are the item-sized ones that have an anchor in its place.
2. Each third of such a window, and of every item, gets a 63-bit SimHash of its
   words. A passage may have lost its start, its end or a stretch within, but
   then at least one third is whole or nearly so.
3. The fingerprints are cut into ``RADIUS + 1`` blocks. Two fingerprints within
   the radius agree in a whole block, so joining on blocks finds them all.
4. The exact similarity of the shingles, weighted by how often each occurs,
   decides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mizan.llm.common import SHINGLE_WORDS, let, words
from mizan.session import materialize
from mizan.tables import read_table

SIMILARITY = 0.75
PARTS = 3
#: The fingerprints of one third may differ in this many bits. In 1300 passages of 11 to 500 words at the least similarity or
#: somewhat above, with replaced ends and inner stretches, the closest third differed in 6 at most.
RADIUS = 9
#: Items looked for in one pass over the documents, which bounds what is broadcast.
PASS_ITEMS = 50_000

# Three counters in one number, 21 bits apart; the top bit of each tells a majority.
_LANE_BITS = 21
_LANE_ONES = 1 | 1 << _LANE_BITS | 1 << 2 * _LANE_BITS


def simhash(tokens: Column) -> Column:
    """63-bit SimHash of an array of up to a million words: each bit is the majority of the words' hash bits."""
    half = F.floor(F.size(tokens) / 2).cast("long")

    def majority(hashes: Column, j: int) -> Column:
        count = F.aggregate(hashes, F.lit(0).cast("long"),
                            lambda a, h: a + F.shiftrightunsigned(h, j).bitwiseAND(F.lit(_LANE_ONES)))
        over = F.shiftrightunsigned(count + (F.lit((1 << _LANE_BITS - 1) - 1) - half) * F.lit(_LANE_ONES), _LANE_BITS - 1)
        return F.shiftleft(over.bitwiseAND(F.lit(_LANE_ONES)), j)

    return let(F.transform(tokens, lambda w: F.xxhash64(w)),
               lambda h: reduce(Column.bitwiseOR, [majority(h, j) for j in range(_LANE_BITS)]))


def fingerprints(tokens: Column, n: Column, missing: Column | int = 0) -> Column:
    """SimHash of each third of a passage of ``n`` words whose first ``missing`` ones aren't in ``tokens``; NULL for a third without words."""
    def part(k: Column) -> Column:
        first = F.greatest(F.floor(k * n / PARTS) - missing, F.lit(0)).cast("int")
        last = F.greatest(F.floor((k + 1) * n / PARTS) - missing, first).cast("int")
        return let(F.slice(tokens, first + 1, last - first), lambda w: F.when(F.size(w) > 0, simhash(w)))
    return F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), part)


def shingles(tokens: Column) -> Column:
    """Five-word shingles with their number of occurrence, so that equal ones count as often as they occur."""
    n = F.greatest(F.size(tokens) - (SHINGLE_WORDS - 1), F.lit(1))
    plain = F.array_sort(F.transform(F.sequence(F.lit(1), n), lambda i: F.array_join(F.slice(tokens, i, SHINGLE_WORDS), " ")))
    return let(plain, lambda p: F.transform(p, lambda s, i: F.concat(s, F.lit("\n"), (i - F.array_position(p, s)).cast("string"))))


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """``item_id, n_words, item_words, item_shingles, item_bits`` of the items that have words."""
    w = benchmark.select("item_id", words(F.lower("text")).alias("item_words")).where(F.size("item_words") > 0)
    return w.withColumn("n_words", F.size("item_words")).select("item_id", "n_words", "item_words",
                    shingles(F.col("item_words")).alias("item_shingles"), fingerprints(F.col("item_words"), F.col("n_words")).alias("item_bits"))


def anchors(items: DataFrame) -> DataFrame:
    """``anchor, n_words, offset``: the longest word of each of ``shingles / 20 + 1`` stretches, four words apart."""
    n, edge = F.col("n_words"), SHINGLE_WORDS - 1
    count = F.floor(F.greatest(n - edge, F.lit(1)) / 20).cast("int") + 1
    low = F.least(F.lit(edge), F.floor(n / 2)).cast("int")
    room = F.greatest(n - 2 * edge, F.lit(1)) / count
    at = items.select("item_words", "n_words", low.alias("low"), room.alias("room"), F.explode(F.sequence(F.lit(0), count - 1)).alias("k"))
    start = F.col("low") + F.floor(F.col("k") * F.col("room")).cast("int")
    width = F.greatest(F.floor(F.col("room")).cast("int") - edge, F.lit(1))
    best = F.array_max(F.transform(F.sequence(start, start + width - 1), lambda i: F.struct(
        F.length(F.get("item_words", i)).alias("len"), i.alias("offset"), F.get("item_words", i).alias("word"))))
    return at.select("n_words", best.alias("b")).select(F.xxhash64("b.word").alias("anchor"), "n_words", "b.offset").distinct()


def blocks_of(bits: Column) -> Column:
    """The fingerprint's blocks, each with its number."""
    width = 64 // (RADIUS + 1)
    return F.array(*[F.shiftrightunsigned(bits, width * k).bitwiseAND(F.lit((1 << width) - 1)) + (k << width) for k in range(RADIUS + 1)])


def _leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """At most ``PASS_ITEMS`` items, hence the broadcasts."""
    at = docs.select("doc_id", words(F.lower("text")).alias("w")).select("doc_id", "w", F.posexplode("w").alias("pos", "word"))
    at = at.select("doc_id", "w", "pos", F.xxhash64("word").alias("anchor")).join(F.broadcast(anchors(items)), "anchor")
    first = F.col("pos") - F.col("offset")
    start = F.greatest(first, F.lit(0))
    seen = at.select("doc_id", start.alias("start"), (start - first).alias("missing"), "n_words", F.slice("w", start + 1, F.col("n_words")).alias("window"))
    # Written once: the plan would otherwise work out a fingerprint again wherever it is used.
    seen = materialize(seen.distinct().withColumn("bits", fingerprints(F.col("window"), F.col("n_words"), F.col("missing"))), "windows")
    seen = seen.select("doc_id", "start", "n_words", "window", F.posexplode("bits").alias("part", "bits")).withColumn("block", F.explode(blocks_of(F.col("bits"))))
    known = items.select("item_id", "n_words", F.posexplode("item_bits").alias("part", "item_bits")).withColumn("block", F.explode(blocks_of(F.col("item_bits"))))
    near = seen.join(F.broadcast(known), ["n_words", "part", "block"]).where(F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))) <= RADIUS)
    # Written for the same reason: shingles are made for these few pairs only. Fingerprints may meet in several blocks.
    near = materialize(near.select("doc_id", "start", "n_words", "window", "item_id").distinct(), "near_windows")
    near = near.withColumn("s", shingles(F.col("window"))).join(items.select("item_id", "item_shingles"), "item_id")
    both = F.size(F.array_intersect("s", "item_shingles"))
    near = near.withColumn("similarity", both / (F.size("s") + F.size("item_shingles") - both)).where(F.col("similarity") >= SIMILARITY)
    return near.groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", -F.col("start"))).alias("m"), F.first("n_words").alias("n_words")).select(
        "doc_id", "item_id", F.col("m.similarity").alias("similarity"), (-F.col("m.col2")).alias("first_word"), "n_words")


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, similarity, first_word, n_words``: the closest passage of each item in each document.

    ``docs`` has ``doc_id, text``, ``benchmark`` has ``item_id, text``.
    NULL, empty and blank texts on either side match nothing; an item of
    fewer than five words matches only as a whole, and one without an item_id not at all. Repeated rows give one
    result. Empty tables give an empty result.
    """
    items = materialize(benchmark_items(benchmark), "benchmark_items")
    passes = max(1, -(-items.count() // PASS_ITEMS))
    parts = [items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k) for k in range(passes)]
    return reduce(DataFrame.union, [_leaks(docs, p) for p in parts])


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark passage. Rows without a doc_id can't be named and stay."""
    leaked = materialize(leaks(docs, benchmark).select("doc_id").distinct(), "leaked")
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with item, place and similarity."""
    return leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
