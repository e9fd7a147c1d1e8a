"""Data-quality jobs over the raw visit and patient tables."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mizan.config import DEFAULT
from mizan.functions import parsing as P
from mizan.functions import text as T
from mizan.operators import profile as PR
from mizan.operators import quality as Q
from mizan.operators import relationships as R
from mizan.plans.profiling import classified_values, raw_sources
from mizan.session import materialize, reuse_or_materialize
from mizan.plans.relations import clinic_suggestions, clinic_tables
from mizan.tables import ROW_KEY, read_table, table_path

log = logging.getLogger(__name__)


def check_context(spark: SparkSession, base_dir: str) -> Q.CheckContext:
    srcs = raw_sources(spark, base_dir)
    values = classified_values(spark, base_dir)
    inputs = [table_path(base_dir, t) for t in ("visit_rows", "patient_rows")]
    profiles = reuse_or_materialize(spark, "column_profiles", inputs, lambda: PR.column_profiles(values))
    tables = reuse_or_materialize(spark, "table_profiles", inputs, lambda: PR.table_profiles(srcs, profiles))
    types = PR.physical_types(values)
    return Q.CheckContext(profiles=profiles, tables=tables, types=types, values=values)


def quality_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile-based findings (nulls, blanks, duplicates, constants, mixed types, cardinality)."""
    return Q.QualityRunner().run_written(check_context(spark, base_dir)).drop("check_name")


def text_quality_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    ctx = check_context(spark, base_dir)
    return Q.text_issues(ctx.values, ctx.tables)


def key_quality_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.key_issues(check_context(spark, base_dir).profiles)


FINDING_CORE = ["table_name", "column_name", "issue_type", "severity", "affected_rows"]


def all_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Findings of the profile, text and key checks in one frame."""
    ctx = check_context(spark, base_dir)
    parts = [
        Q.QualityRunner().run(ctx).select(*FINDING_CORE),
        Q.text_issues(ctx.values, ctx.tables).select(*FINDING_CORE),
        Q.key_issues(ctx.profiles).select(*FINDING_CORE),
    ]
    return reduce(DataFrame.unionByName, parts)


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Findings by table and severity with a grand total, by severity rank."""
    return Q.quality_report(all_findings(spark, base_dir))


def search_issues(spark: SparkSession, base_dir: str, severities: tuple[str, ...] = ("High", "Critical"),
                  fragment: str = "ID") -> DataFrame:
    """Findings of the chosen severities whose table or column name contains a fragment."""
    return Q.search_issues(all_findings(spark, base_dir), list(severities), fragment)


def relationship_risk_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.relationship_risk_issues(clinic_suggestions(spark, base_dir))


def extended_quality_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Negative values, outliers, casing, mixed date/number layouts, cross-file conflicts."""
    ctx = check_context(spark, base_dir)
    cross = []
    for table, key, columns in (("visit_rows", "visit_no", ["total_amount", "status"]),
                                ("patient_rows", "patient_id", ["birth_date", "national_id", "gender"])):
        rows = read_table(spark, base_dir, table).select(*ROW_KEY, key, *columns).dropDuplicates(ROW_KEY)
        cross.append(Q.cross_file_inconsistency(rows, table, key, columns))
    return Q.extended_issues(ctx.values, ctx.tables, reduce(DataFrame.unionByName, cross))


def amount_sign_check(ctx: Q.CheckContext) -> DataFrame:
    """Example of a user check: negative parsed amounts per column."""
    v = ctx.values.where(~F.col("null_like") & (F.col("number") < 0))
    per = v.groupBy("table_name", "column_name").agg(F.sum("cnt").alias("n"))
    j = per.join(ctx.tables.select("table_name", "row_count"), "table_name")
    return j.select("table_name", "column_name", F.lit("NEGATIVE_AMOUNT").alias("issue_type"),
                    F.lit("Medium").alias("severity"), F.col("n").cast("bigint").alias("affected_rows"),
                    (100.0 * F.col("n") / F.col("row_count")).alias("affected_percentage"),
                    F.lit(False).alias("auto_fix_available"))


def broken_check(ctx: Q.CheckContext) -> DataFrame:
    """A user check that refers to a column the profiles do not have."""
    return ctx.profiles.select("table_name", F.col("no_such_column"))


def custom_quality_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Built-in checks plus registered user checks; a failing check is skipped."""
    runner = Q.QualityRunner()
    runner.register_check("amount_sign", amount_sign_check)
    runner.register_check("broken", broken_check)
    out = runner.run_written(check_context(spark, base_dir))
    if runner.failed:
        log.warning("skipped checks: %s", sorted(runner.failed))
    return out


def approx_profile_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile with HyperLogLog distinct counts and approximate medians, one pass per table."""
    parts = []
    for src in raw_sources(spark, base_dir):
        long = PR.long_values(src)
        norm = F.col("norm")
        x = long.select("column_name", "ordinal", "value", T.normalize_text(F.col("value")).alias("norm"))
        x = x.select("*", (F.col("value").isNull() | P.null_like_norm(norm)).alias("nl"),
                     P.parse_amount_from_norm(norm).cast("double").alias("num"))
        parts.append(x.groupBy("column_name", "ordinal").agg(
            F.count(F.lit(1)).cast("bigint").alias("total"),
            F.count(F.when(F.col("nl"), 1)).cast("bigint").alias("null_count"),
            F.approx_count_distinct(F.when(~F.col("nl"), F.col("value")), 0.02).cast("bigint").alias("approx_unique_count"),
            F.percentile_approx(F.when(~F.col("nl"), F.col("num")), 0.5, 10000).alias("approx_median"),
        ).select(F.lit(src.table_name).alias("table_name"), "*"))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("table_name", "column_name", "total", "null_count", "approx_unique_count",
                      (F.col("approx_unique_count") / F.col("total")).alias("approx_uniqueness_ratio"),
                      "approx_median")


def sampled_profile(spark: SparkSession, base_dir: str, max_rows: int = DEFAULT.profiler_sample_rows,
                    seed: int = DEFAULT.sample_seed) -> DataFrame:
    """Null, numeric and Arabic shares on a seeded sample of at most ``max_rows`` rows per table."""
    parts = []
    for src in raw_sources(spark, base_dir):
        total = src.df.count()
        sample = src.df
        if total > max_rows:
            # The rows with the smallest seeded hashes: exactly max_rows, and the same ones in every run.
            drawn = src.df.select("*", F.xxhash64(F.lit(seed), *src.order).alias("_place"))
            sample = materialize(drawn.orderBy("_place").limit(max_rows).drop("_place"), "profile_sample")
        s = PR.ProfileSource(src.table_name, sample, src.columns, src.order)
        values = PR.classify_values(PR.value_histogram([s]))
        prof = PR.column_profiles(values)
        pat = PR.pattern_shares(values)
        n = min(total, max_rows)
        parts.append(prof.join(pat, ["table_name", "column_name", "ordinal"]).select(
            "table_name", "column_name", F.lit(total).cast("bigint").alias("total_rows"),
            F.lit(n).cast("bigint").alias("sample_rows"), "null_percentage", "numeric_pct", "arabic_pct"))
    return reduce(DataFrame.unionByName, parts)


#: Distinct values drawn per column for the estimated overlap. The error of a share stays near 1 / (2 * sqrt(this)).
DRAWN_VALUES = 10_000


def approx_value_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overlap of every column pair, estimated from a sample of the smaller column's distinct values.

    A value's hash decides whether a column draws it, so two columns draw the
    same values at the same rate. Columns with at most ``DRAWN_VALUES``
    distinct values draw them all, and their overlaps are exact.
    """
    tables = clinic_tables(spark, base_dir)
    values = materialize(R.column_values(tables), "column_values")
    stats = R.column_stats(tables, values).select("col_id", "distinct", F.least(
        F.lit(1.0), F.lit(DRAWN_VALUES) / F.greatest("distinct", F.lit(1))).alias("rate"))
    stats = materialize(stats, "column_rates")
    place = F.pmod(F.xxhash64("value"), F.lit(1 << 30)) / F.lit(1 << 30)
    # One row per column, then at most about DRAWN_VALUES values per column: the schemas bound both broadcasts.
    marked = values.join(F.broadcast(stats.select("col_id", "rate")), "col_id").select("col_id", "value", (place < F.col("rate")).alias("drawn"))
    held = materialize(marked.join(F.broadcast(marked.where("drawn").select("value").distinct()), "value", "left_semi"), "drawn_values")
    a, b = (held.select("value", F.col("col_id").alias(f"col_{x}"), F.col("drawn").alias(f"drawn_{x}")) for x in "ab")
    shared = a.join(b, "value").where("col_a < col_b and (drawn_a or drawn_b)").groupBy("col_a", "col_b").agg(F.count(F.lit(1)).alias("n"))
    j = R.candidate_pairs(spark, tables)
    for x in "ab":
        j = j.join(F.broadcast(stats.toDF(f"col_{x}", f"distinct_{x}", f"rate_{x}")), f"col_{x}")
    j = j.join(shared, ["col_a", "col_b"], "left")
    m = F.round(F.coalesce("n", F.lit(0)) / F.greatest("rate_a", "rate_b")).cast("bigint")
    return j.select("table_a", "column_a", "table_b", "column_b", F.col("distinct_a").cast("bigint"),
                    F.col("distinct_b").cast("bigint"), m.alias("approx_matching"),
                    F.least(F.lit(1.0), m / F.greatest(F.lit(1), F.least("distinct_a", "distinct_b"))).alias(
                        "approx_overlap"))
