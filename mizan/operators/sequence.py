"""Dense row numbers without single-partition windows.

A global ``row_number()`` over an un-partitioned window pulls every row into
one task, and a per-file window does the same for a file that holds a third
of all rows. Here the rows are range-partitioned and sorted once and written
with their place in that layout: partition number and position. Offsets and
numbers both come from the written table, so they can't disagree, however
often a later plan is recomputed or re-partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mizan.session import materialize

#: monotonically_increasing_id keeps the partition above this bit, the position below.
POSITION_BITS = 33


def running_offsets(parts: DataFrame, part: str, amount: str, name: str, within: list[str] | None = None) -> DataFrame:
    """Sum of ``amount`` over all earlier parts, for a table with one row per
    part (and per group in ``within``), so the window stays small."""
    w = Window.partitionBy(*(within or [])).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn(name, F.coalesce(F.sum(amount).over(w), F.lit(0)))


def stored_in_order(df: DataFrame, order: list, name: str) -> DataFrame:
    """``df`` written once in ``order``, with ``_part`` (ascending with the
    order) and ``_pos`` (0-based, without gaps inside a part)."""
    at = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    return materialize(at, name).withColumns({
        "_part": F.shiftright("_at", POSITION_BITS),
        "_pos": F.col("_at").bitwiseAND(F.lit((1 << POSITION_BITS) - 1)),
    }).drop("_at")


def dense_rank_ids(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Number rows 1..n in ``order``; rows with equal order keys get
    different numbers, in no set order among themselves."""
    stored = stored_in_order(df, order, name.strip("_"))
    counts = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = running_offsets(counts, "_part", "_n", "_off").select("_part", "_off")
    # One row per partition, so its size is bounded.
    return stored.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_off") + F.col("_pos") + 1).cast("bigint")).drop("_part", "_pos", "_off")


def number_within(df: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """1-based position of each row inside its group, in ``order``.

    The global dense number over (group, order) minus the group's first
    number: no window ever holds a whole group, so a group with a third
    of all rows is spread over many tasks.
    """
    seq = dense_rank_ids(df, group + order, "_seq")
    starts = seq.groupBy(*group).agg(F.min("_seq").alias("_start"))
    return seq.join(starts, group).withColumn(name, (F.col("_seq") - F.col("_start") + 1).cast("bigint")).drop(
        "_seq", "_start")
