"""Mix sources to target weights by systematic sampling.

Every document of a source is expected ``target / source_size`` times. The
documents of a source stand in one line, ordered by size, and their expected
copies are summed along it from one random start; a document is emitted once
for each whole number its stretch of the line crosses. Because neighbours
have nearly the same size, a source's taken words miss its target by about
one of its longest documents at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mizan.llm.common import words
from mizan.operators.sequence import running_offsets, stored_in_order
from mizan.tables import read_table

#: Weights dealt to the sources in name order, again and again.
WEIGHTS = (5, 2, 1)
#: Words the mix holds, as a share of all words, and the most often a document may appear.
MIX_SHARE, MOST_COPIES = 1.5, 2


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE,
                   most: int = MOST_COPIES) -> DataFrame:
    """``source, source_size, target`` from one row of ``source, source_size`` each.

    Targets follow the weights. A target stops at ``most`` times its source's
    size; what is over goes to the others by weight, until none is above. In
    order of cap per weight, the capped sources come first, so running sums
    give the common level ``target / weight`` of the rest. The windows run
    over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    s = sizes.withColumn("_w", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")).cast("double"))
    s = s.withColumn("_cap", F.col("source_size") * float(most))
    line = Window.orderBy(F.col("_cap") / F.col("_w"), F.col("source").asc_nulls_last())
    before, every = line.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(every) * share - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    open_weight = F.sum("_w").over(every) - F.coalesce(F.sum("_w").over(before), F.lit(0.0))
    s = s.withColumn("_level", left / open_weight)
    level = F.min(F.when(F.col("_level") * F.col("_w") <= F.col("_cap"), F.struct(F.col("_cap") / F.col("_w"), "_level"))).over(every)
    s = s.withColumn("_common", level["_level"])
    return s.select("source", "source_size", F.least(
        F.col("_cap"), F.coalesce(F.col("_common") * F.col("_w"), F.col("_cap"))).alias("target"))


def word_count(text: str = "text") -> Column:
    """Words of a text; NULL has none."""
    return F.size(words(F.col(text))).cast("long")


def mix(docs: DataFrame, size: Column, seed: int = 7, source: str = "source", key: str = "doc_id") -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``.

    ``size`` is what a document counts for, such as its words, and must not be
    negative or NULL. The mix holds each row ``copies`` times (0 to 2); ``mixed_rows`` writes it
    out. A NULL source is a source of its own. Repeated rows are sampled one by one. An empty
    table gives an empty result. Columns of ``docs`` named like the added
    ones are replaced. Equal seeds give equal mixes.
    """
    own = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    line = docs.select(*own, size.alias("size"),
                       F.col(source).alias("_source"), F.xxhash64(F.lit(seed), F.col(key)).alias("_mixed"))
    line = stored_in_order(line, ["_source", "size", "_mixed", key], "mixing_line")
    parts = line.groupBy("_part", "_source").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"),
                                                  F.sum("size").alias("_words"))
    targets = source_targets(parts.groupBy(F.col("_source").alias("source")).agg(F.sum("_words").alias("source_size")))
    parts = running_offsets(parts, "_part", "_n", "_before", within=["_source"])
    parts = parts.join(targets, parts["_source"].eqNullSafe(targets["source"])).select(
        F.col("_part").alias("_p"), F.col("_source").alias("_s"), "_first", "_before", "source_size", "target")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    place = F.col("_before") + F.col("_pos") - F.col("_first")
    start = F.pmod(F.xxhash64(F.lit(seed), F.lit("start"), F.col("_source")), F.lit(1 << 30)) / float(1 << 30)
    copies = F.floor((place + 1) * rate + start) - F.floor(place * rate + start)
    # At most one row per source and partition of the line, plus one per source.
    return line.join(F.broadcast(parts), (F.col("_part") == F.col("_p")) & F.col("_source").eqNullSafe(F.col("_s"))).select(
        *own, "size", "source_size", "target", F.least(copies, F.ceil(rate)).cast("int").alias("copies"))


def mixed_rows(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it was taken, with the columns of ``docs``.

    Only sizes are put in line; texts move once, to meet the copies they are
    due. Rows equal in doc_id, source and text share theirs evenly.
    """
    row = F.xxhash64("doc_id", "source", "text").alias("_row")
    due = mix(docs.select(row, "doc_id", "source", word_count().alias("_words")), F.col("_words"), seed).groupBy("_row").agg(
        F.sum("copies").alias("_copies"), F.count(F.lit(1)).alias("_equal")).where("_copies > 0")
    same = Window.partitionBy("_row").orderBy("_row")
    rows = docs.select(row, F.struct(*docs.columns).alias("_doc")).withColumn("_i", F.row_number().over(same)).join(due, "_row")
    times = F.expr("cast(_i * _copies div _equal - (_i - 1) * _copies div _equal AS int)")
    return rows.withColumn("_times", times).where("_times > 0").select(
        "_doc", F.explode(F.sequence(F.lit(1), "_times"))).select("_doc.*")


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the mix takes from every document, beside its source's size and target."""
    sizes = read_table(spark, base_dir, "documents").select("doc_id", "source", word_count().alias("words"))
    m = mix(sizes, F.col("words"))
    return m.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "source")
