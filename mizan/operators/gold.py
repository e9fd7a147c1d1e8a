"""Gold: dimensions with surrogate keys, facts keyed to them, flat and KPI views.

Dimensions are grouped by their natural key first, so the fact's lookup join
cannot fan out. Surrogate keys are dense 1..n numbers computed without a
single-partition window (see ``dense_rank_ids``). Fact lookups are plain
equi-joins: adaptive execution broadcasts a dimension whose runtime size is
small, and splits the skewed partition of a hot key (the cash account)
when it has to sort-merge.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mizan.operators.sequence import dense_rank_ids

GOLD_LINEAGE = ["_gold_id", "_batch_id", "_source_silver_tables", "_gold_quality_score"]


def build_dimension(silver: DataFrame, key: str, attributes: list[str], name: str,
                    source_table: str) -> DataFrame:
    """One row per natural key (NULL is one group): max of each attribute,
    mean quality, surrogate key in the order of the group's first Silver id."""
    g = silver.groupBy(key).agg(
        F.min("_silver_id").alias("_first_silver_id"),
        F.min("_batch_id").alias("_batch_id"),
        F.avg("_quality_score").alias("_gold_quality_score"),
        *[F.max(c).alias(c) for c in attributes],
    )
    numbered = dense_rank_ids(g, ["_first_silver_id"], f"{name}_sk")
    return numbered.select(
        f"{name}_sk", F.monotonically_increasing_id().alias("_gold_id"), "_batch_id",
        F.lit(source_table).alias("_source_silver_tables"), F.col("_gold_quality_score").cast("double"),
        key, *attributes,
    )


def build_lookup_dimension(lookup: DataFrame, key: str, attributes: list[str], name: str,
                           source_table: str) -> DataFrame:
    """Dimension from a clean lookup: keys numbered in code-point order, quality 1.0."""
    numbered = dense_rank_ids(lookup.select(key, *attributes), [key], f"{name}_sk")
    return numbered.select(
        f"{name}_sk", F.monotonically_increasing_id().alias("_gold_id"), F.lit(None).cast("string").alias("_batch_id"),
        F.lit(source_table).alias("_source_silver_tables"), F.lit(1.0).alias("_gold_quality_score"),
        key, *attributes,
    )


def build_fact(silver: DataFrame, data_columns: list[str], lookups: list[tuple[DataFrame, str, str]],
               source_table: str) -> DataFrame:
    """Silver rows with one surrogate key per dimension (left equi-joins, exact match).

    ``lookups`` holds (dimension, natural key, surrogate key column). Each
    dimension is unique per natural key, so the row count never changes.
    """
    fact = silver.select(
        F.monotonically_increasing_id().alias("_gold_id"), "_batch_id",
        F.lit(source_table).alias("_source_silver_tables"),
        F.col("_quality_score").alias("_gold_quality_score"),
        "_source_file_id", "_source_row_number", *data_columns,
    )
    for dim, key, sk in lookups:
        d = dim.where(F.col(key).isNotNull()).select(F.col(key).alias(f"_k_{sk}"), sk)
        fact = fact.join(d, fact[key] == d[f"_k_{sk}"], "left").drop(f"_k_{sk}")
    return fact


def orphan_keys(rows: DataFrame, lookups: dict[str, DataFrame], amount: str) -> DataFrame:
    """Keys of ``rows`` that their lookup table lacks, with how many rows and what amount hang on them.

    ``lookups`` gives each key column's table, which has a column of the same
    name. Rows are added up per key before the comparison, so a key that many
    rows share counts as one.
    """
    parts = []
    for column, lookup in lookups.items():
        used = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("key_value")).agg(
            F.count(F.lit(1)).alias("visit_count"), F.sum(amount).alias("total_amount"))
        missing = used.join(lookup.select(F.col(column).alias("key_value")), "key_value", "left_anti")
        parts.append(missing.select(F.lit(column).alias("source_column"), "key_value", "visit_count", "total_amount"))
    return reduce(DataFrame.unionByName, parts)


def net_amount(amount: Column, discount: Column) -> Column:
    return amount * (1 - F.coalesce(discount, F.lit(0.0)))


def kpi_summary(facts: dict[str, DataFrame], spark=None) -> DataFrame:
    """One row per fact table: rows and mean Gold quality; one 'no_facts' row when none."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"),
               F.avg("_gold_quality_score").alias("avg_quality")).select(F.lit(name).alias("fact_table"), "*")
        for name, df in sorted(facts.items())
    ]
    if not parts:
        return spark.createDataFrame([("no_facts", 0, None)], "fact_table string, row_count bigint, avg_quality double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def yoy(yearly: DataFrame, value: str, year: str = "year") -> DataFrame:
    """Year-over-year % change of ``value`` against the row of year - 1."""
    prev = yearly.select((F.col(year) + 1).alias(year), F.col(value).alias("_prev"))
    j = yearly.join(prev, year, "left")
    return j.select(*yearly.columns, F.when(
        F.col("_prev").isNotNull() & (F.col("_prev") != 0), 100.0 * (F.col(value) - F.col("_prev")) / F.col("_prev")
    ).alias("yoy_pct"))
