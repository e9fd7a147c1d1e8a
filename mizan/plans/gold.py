"""Approval, Gold star schema and KPI jobs for the clinic warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mizan.operators import approval as A
from mizan.operators import gold as G
from mizan.operators.silver import PATIENT_KINDS, VISIT_KINDS
from mizan.plans.cleaning import silver_patients_table, silver_visits_table
from mizan.session import broadcast_if_small, reuse_or_materialize
from mizan.plans.relations import SUGGESTION_KEY, clinic_suggestions
from mizan.tables import read_table, table_path

FACT_NAME = "gold_fact_visits"


def apply_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest valid reviewer decision per suggested pair and batch."""
    return A.latest_decisions(read_table(spark, base_dir, "review_decisions"))


def batches(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "upload_files").select("batch_id").distinct()


def approval_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each upload batch may be built into Gold."""
    return A.gate(batches(spark, base_dir), apply_decisions(spark, base_dir))


def relationship_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suggested relationships with reviewers' current status, highest confidence first."""
    s = clinic_suggestions(spark, base_dir)
    latest = A.latest_decisions(read_table(spark, base_dir, "review_decisions"), per_batch=False).select(
        *SUGGESTION_KEY, F.col("status").alias("_decided"))
    keyed = s.select("*", F.lower(F.trim("source_table")).alias("_s"), F.lower(F.trim("target_table")).alias("_t"))
    j = keyed.join(latest.withColumnRenamed("source_table", "_s").withColumnRenamed("target_table", "_t"),
                   ["_s", "source_column", "_t", "target_column"], "left")
    return j.select(*SUGGESTION_KEY, "relation_type", "confidence",
                    F.coalesce(F.col("_decided"), F.lit("suggested")).alias("status")).orderBy(
        F.col("confidence").desc(), "source_table", "source_column")


def bi_relationships(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.bi_relationships(apply_decisions(spark, base_dir))


def relationship_spanning_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Breadth-first join tree over each batch's approved relationships."""
    return A.spanning_tree(apply_decisions(spark, base_dir))


PATIENT_ATTRS = [c for c in PATIENT_KINDS if c != "patient_id"]
VISIT_COLUMNS = list(VISIT_KINDS)


def gold_dim_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Patient dimension: one row per patient key, latest-by-maximum attributes."""
    inputs = [table_path(base_dir, t) for t in ("patient_rows", "upload_files")]
    return reuse_or_materialize(spark, "gold_dim_patients", inputs, lambda: G.build_dimension(
        silver_patients_table(spark, base_dir), "patient_id", PATIENT_ATTRS, "patients", "silver_patients"))


def gold_dim_departments(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.build_lookup_dimension(read_table(spark, base_dir, "departments"), "dept_code",
                                    ["name_ar", "name_en", "service_line"], "departments", "silver_departments")


def fact_from(silver_visits: DataFrame, dim_p: DataFrame, dim_d: DataFrame) -> DataFrame:
    return G.build_fact(silver_visits, VISIT_COLUMNS,
                        [(dim_p, "patient_id", "patients_sk"), (broadcast_if_small(dim_d), "dept_code", "departments_sk")],
                        "silver_visits")


def gold_fact_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every Silver visit with the surrogate keys of its patient and department."""
    return fact_from(silver_visits_table(spark, base_dir), gold_dim_patients(spark, base_dir),
                     gold_dim_departments(spark, base_dir))


def orphan_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Patient and department keys of visits that no patient or department has, before keys are enforced."""
    lookups = {"patient_id": silver_patients_table(spark, base_dir), "dept_code": read_table(spark, base_dir, "departments")}
    return G.orphan_keys(silver_visits_table(spark, base_dir), lookups, "total_amount")


def flat_from(fact: DataFrame, dim_p: DataFrame, dim_d: DataFrame) -> DataFrame:
    p = dim_p.select("patients_sk", F.col("patient_name").alias("_patient_name"))
    d = broadcast_if_small(dim_d.select("departments_sk", F.col("name_en").alias("department_en")))
    j = fact.join(p, "patients_sk", "left").join(d, "departments_sk", "left")
    vd = F.col("visit_date")
    return j.select(
        "_source_file_id", "_source_row_number", F.col("_batch_id").alias("batch_id"), "visit_no", "visit_date",
        F.year(vd).alias("visit_year"), F.quarter(vd).alias("visit_quarter"), F.month(vd).alias("visit_month"),
        "total_amount", "discount_pct", G.net_amount(F.col("total_amount"), F.col("discount_pct")).alias("net_amount"),
        "patient_id", F.col("_patient_name").alias("patient_name"), "dept_code", "department_en",
    )


def gold_flat_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each visit with date parts, net amount and patient/department descriptors."""
    dim_p, dim_d = gold_dim_patients(spark, base_dir), gold_dim_departments(spark, base_dir)
    return flat_from(fact_from(silver_visits_table(spark, base_dir), dim_p, dim_d), dim_p, dim_d)


def kpi_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.kpi_summary({FACT_NAME: gold_fact_visits(spark, base_dir)})


def kpi_business(spark: SparkSession, base_dir: str) -> DataFrame:
    f = gold_fact_visits(spark, base_dir)
    return f.groupBy(F.col("_batch_id").alias("batch_id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("visit_count"),
        F.countDistinct("patients_sk").cast("bigint").alias("distinct_patients"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("total_amount").alias("avg_revenue_per_visit"),
        F.sum(G.net_amount(F.col("total_amount"), F.col("discount_pct"))).alias("net_revenue"),
    )


def monthly_from(fact: DataFrame) -> DataFrame:
    f = fact.where(F.col("visit_date").isNotNull())
    return f.groupBy(F.trunc("visit_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("visit_count"), F.sum("total_amount").alias("total_revenue"),
    ).orderBy("month_start")


def monthly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits and revenue per calendar month; undated visits left out.

    The visit fact holds exactly one row per Silver visit with the same dates
    and amounts, and the trend needs no surrogate key, so it reads Silver
    directly and skips the two dimension lookups.
    """
    return monthly_from(silver_visits_table(spark, base_dir))


def yoy_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    f = gold_fact_visits(spark, base_dir).where(F.col("visit_date").isNotNull())
    yearly = f.groupBy(F.year("visit_date").alias("year")).agg(
        F.sum("total_amount").alias("total_revenue"), F.avg("total_amount").alias("avg_revenue"),
        F.countDistinct("patients_sk").cast("bigint").alias("distinct_patients"),
    )
    return G.yoy(yearly, "total_revenue")


def patient_visit_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per patient: visits, first/last visit, revenue, departments, dimension membership."""
    f = gold_fact_visits(spark, base_dir).where(F.col("patient_id").isNotNull())
    return f.groupBy("patient_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("visits"), F.min("visit_date").alias("first_visit"),
        F.max("visit_date").alias("last_visit"), F.sum("total_amount").alias("total_revenue"),
        F.countDistinct("dept_code").cast("bigint").alias("departments"),
        F.max(F.col("patients_sk").isNotNull()).alias("in_dimension"),
    )


def department_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits and revenue per department and service line; unmatched codes as one group."""
    dim_d = gold_dim_departments(spark, base_dir)
    f = gold_fact_visits(spark, base_dir)
    d = broadcast_if_small(dim_d.select("departments_sk", F.col("dept_code").alias("_dc"), "name_en", "service_line"))
    j = f.join(d, "departments_sk", "left")
    return j.groupBy(F.col("_dc").alias("dept_code"), "name_en", "service_line").agg(
        F.count(F.lit(1)).cast("bigint").alias("visit_count"), F.sum("total_amount").alias("total_revenue"),
        F.sum(G.net_amount(F.col("total_amount"), F.col("discount_pct"))).alias("net_revenue"),
    )


def allowed_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    return approval_gate(spark, base_dir).where("gold_allowed").select("batch_id")


def gold_tables(spark: SparkSession, base_dir: str) -> dict[str, tuple[str, DataFrame]]:
    """Gold tables of the gated build: name → (role, DataFrame)."""
    dim_p, dim_d = gold_dim_patients(spark, base_dir), gold_dim_departments(spark, base_dir)
    ok = allowed_batches(spark, base_dir)
    silver = silver_visits_table(spark, base_dir).join(ok.withColumnRenamed("batch_id", "_batch_id"), "_batch_id",
                                                      "left_semi")
    fact = fact_from(silver, dim_p, dim_d)
    flat = flat_from(fact, dim_p, dim_d)
    kpi = G.kpi_summary({FACT_NAME: fact})
    return {
        "gold_dim_patients": ("dim", dim_p),
        "gold_dim_departments": ("dim", dim_d),
        FACT_NAME: ("fact", fact),
        "gold_v_visits_flat": ("view", flat),
        "gold_v_kpi_summary": ("kpi_view", kpi),
    }


# Reference SQL (DuckDB dialect) for the decision jobs, used by the tests.
APPLY_DECISIONS_SQL = """
WITH d AS (
  SELECT *, lower(trim(action)) AS a FROM review_decisions),
v AS (
  SELECT * FROM d WHERE a IN ('approve', 'reject') OR (a = 'edit' AND relation_type IS NOT NULL)),
r AS (
  SELECT *, row_number() OVER (
      PARTITION BY batch_id, lower(trim(source_table)), source_column, lower(trim(target_table)), target_column
      ORDER BY decided_at DESC, decision_id DESC) AS rn
  FROM v)
SELECT batch_id, lower(trim(source_table)) AS source_table, source_column,
       lower(trim(target_table)) AS target_table, target_column,
       CASE a WHEN 'approve' THEN 'approved' WHEN 'reject' THEN 'rejected' ELSE 'edited' END AS status,
       CASE WHEN a = 'edit' THEN relation_type END AS relation_type,
       note, decided_at, decided_by, decision_id
FROM r WHERE rn = 1
"""

APPROVAL_GATE_SQL = """
WITH d AS (SELECT *, lower(trim(action)) AS a FROM review_decisions),
v AS (SELECT * FROM d WHERE a IN ('approve', 'reject') OR (a = 'edit' AND relation_type IS NOT NULL)),
r AS (
  SELECT *, row_number() OVER (
      PARTITION BY batch_id, lower(trim(source_table)), source_column, lower(trim(target_table)), target_column
      ORDER BY decided_at DESC, decision_id DESC) AS rn
  FROM v),
ok AS (SELECT batch_id, count(*) AS approved FROM r WHERE rn = 1 AND a IN ('approve', 'edit') GROUP BY batch_id),
b AS (SELECT DISTINCT batch_id FROM upload_files)
SELECT b.batch_id, coalesce(ok.approved, 0) AS approved, coalesce(ok.approved, 0) > 0 AS gold_allowed,
       CASE WHEN coalesce(ok.approved, 0) > 0 THEN NULL ELSE 'APPROVAL_REQUIRED' END AS error_code
FROM b LEFT JOIN ok USING (batch_id)
"""

BI_RELATIONSHIPS_SQL = """
WITH d AS (SELECT *, lower(trim(action)) AS a FROM review_decisions),
v AS (SELECT * FROM d WHERE a IN ('approve', 'reject') OR (a = 'edit' AND relation_type IS NOT NULL)),
r AS (
  SELECT *, row_number() OVER (
      PARTITION BY batch_id, lower(trim(source_table)), source_column, lower(trim(target_table)), target_column
      ORDER BY decided_at DESC, decision_id DESC) AS rn
  FROM v)
SELECT batch_id, lower(trim(source_table)) AS from_table, source_column AS from_column,
       lower(trim(target_table)) AS to_table, target_column AS to_column,
       CASE WHEN a <> 'edit' THEN 'Unknown'
            WHEN relation_type = 'one_to_one' THEN 'One : One' WHEN relation_type = 'one_to_many' THEN 'One : Many'
            WHEN relation_type = 'many_to_one' THEN 'Many : One' WHEN relation_type = 'many_to_many' THEN 'Many : Many'
            ELSE 'Unknown' END AS cardinality,
       'Single' AS cross_filter
FROM r WHERE rn = 1 AND a IN ('approve', 'edit')
"""
