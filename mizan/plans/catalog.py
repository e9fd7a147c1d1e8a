"""Catalog reports: data dictionaries, lineage, BI and dashboard metadata, batches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mizan.operators import profile as PR
from mizan.operators.bronze import registered_files
from mizan.operators.relationships import canonical_text
from mizan.plans.gold import FACT_NAME, gold_fact_visits, gold_tables
from mizan.plans.profiling import classified_values, semantic_types_all
from mizan.tables import read_table

# Upload formats by lower-cased file extension.
FORMAT_BY_EXTENSION = {
    ".csv": "csv", ".tsv": "csv", ".txt": "csv",
    ".xlsx": "excel", ".xlsm": "excel", ".xls": "excel",
    ".json": "json", ".jsonl": "json", ".ndjson": "json",
}


def file_format(name: F.Column) -> F.Column:
    """Format from the extension of the name's last path part ('unknown' otherwise)."""
    base = F.substring_index(name, "/", -1)
    ext = F.when(base.contains("."), F.lower(F.concat(F.lit("."), F.substring_index(base, ".", -1))))
    fmt = F.create_map(*[F.lit(x) for k, v in FORMAT_BY_EXTENSION.items() for x in (k, v)])[ext]
    return F.coalesce(fmt, F.lit("unknown"))


def register_uploads_frame(uploads: DataFrame, max_bytes: int = 512 * 1024 * 1024) -> DataFrame:
    """One registry row per file: format, acceptance and reject reason."""
    u = uploads.dropDuplicates(["file_id"])
    fmt = file_format(F.col("file_name"))
    reason = (F.when(F.col("file_name").isNull() | (F.col("file_name") == ""), F.lit("missing_name"))
              .when(F.col("_fmt") == "unknown", F.lit("unsupported_type"))
              .when(F.col("size_bytes") > max_bytes, F.lit("too_large")))
    s = u.select("*", fmt.alias("_fmt"))
    return s.select("file_id", "batch_id", "file_name", F.col("_fmt").alias("format"), "size_bytes", "sha256",
                    reason.isNull().alias("accepted"), reason.alias("reject_reason"))


def register_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry of uploaded files with format, acceptance and reason."""
    return register_uploads_frame(read_table(spark, base_dir, "upload_files"))


def recent_batches(spark: SparkSession, base_dir: str, n: int = 50) -> DataFrame:
    """The newest upload batches with their file counts and sizes."""
    u = read_table(spark, base_dir, "upload_files").dropDuplicates(["file_id"])
    b = u.groupBy("batch_id").agg(
        F.min("uploaded_at").alias("created_at"), F.count(F.lit(1)).cast("bigint").alias("file_count"),
        F.sum("size_bytes").cast("bigint").alias("total_bytes"))
    return b.orderBy(F.col("created_at").desc(), F.col("batch_id").desc()).limit(n)


def data_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Types, null share, distinct count, Arabic flag and samples of the visit columns."""
    values = classified_values(spark, base_dir).where(F.col("table_name") == "visit_rows")
    keys = ["table_name", "column_name"]
    prof = PR.column_profiles(values).select(*keys, "null_percentage", "unique_count")
    ptype = PR.physical_types(values).select(*keys, "physical_type")
    sem = semantic_types_all(spark, base_dir).where(F.col("table_name") == "visit_rows").select(*keys, "semantic_type")
    pat = PR.pattern_shares(values).select(*keys, "arabic_pct")
    top = PR.top_values(values).where("is_sample").groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("rank", "value"))).alias("_s"))
    j = prof.join(ptype, keys).join(sem, keys).join(pat, keys).join(top, keys, "left")
    return j.select(
        "table_name", "column_name", F.col("column_name").alias("original_name"), "physical_type", "semantic_type",
        "null_percentage", "unique_count", (F.col("arabic_pct") > 30).alias("is_arabic"),
        F.coalesce(F.transform("_s", lambda s: s["value"]), F.array().cast("array<string>")).alias("samples"),
    ).orderBy(*keys)


def lineage_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edges raw file → Bronze → Silver → Gold, one per dependency."""
    files = registered_files(read_table(spark, base_dir, "upload_files"))
    parts = []
    for table, bronze in (("visit_rows", "bronze_visits"), ("patient_rows", "bronze_patients")):
        ids = read_table(spark, base_dir, table).select(F.col("source_file_id").alias("file_id")).distinct()
        named = ids.join(files, "file_id", "left").select(
            F.coalesce(F.col("file_name"), F.col("file_id").cast("string")).alias("from_object"))
        parts.append(named.select(F.lit("raw").alias("from_layer"), "from_object", F.lit("bronze").alias("to_layer"),
                                  F.lit(bronze).alias("to_object"), F.lit("ingested").alias("relation")))
    fixed = [
        ("bronze", "bronze_visits", "silver", "silver_visits", "cleaned"),
        ("bronze", "bronze_patients", "silver", "silver_patients", "cleaned"),
        ("silver", "silver_visits", "gold", "gold_fact_visits", "built"),
        ("silver", "silver_patients", "gold", "gold_dim_patients", "built"),
        ("silver", "departments", "gold", "gold_dim_departments", "built"),
        ("gold", "gold_fact_visits", "gold", "gold_v_visits_flat", "derived"),
        ("gold", "gold_fact_visits", "gold", "gold_v_kpi_summary", "derived"),
    ]
    parts.append(spark.createDataFrame(
        fixed, "from_layer string, from_object string, to_layer string, to_object string, relation string"))
    return reduce(DataFrame.unionByName, parts).distinct()


def bi_dictionary(spark: SparkSession, base_dir: str, samples: int = 3) -> DataFrame:
    """Per Gold fact column: type, NULL percentage (2 places) and top distinct values."""
    fact = gold_fact_visits(spark, base_dir)
    dtypes = dict(fact.dtypes)
    cells = F.array(*[F.struct(F.lit(i).alias("ordinal"), F.lit(c).alias("column_name"),
                               canonical_text(F.col(c), dtypes[c]).alias("value"))
                      for i, c in enumerate(fact.columns)])
    long = fact.select(F.inline(cells))
    vh = long.groupBy("ordinal", "column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    stats = vh.groupBy("ordinal", "column_name").agg(
        F.sum("cnt").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("cnt")).otherwise(0)).alias("nulls"))
    top = PR.top_k(vh.where(F.col("value").isNotNull()), ["column_name"],
                   [F.col("cnt").desc(), F.col("value").asc()], samples, bucket_key=F.xxhash64("value"))
    top = top.groupBy("column_name").agg(F.array_sort(F.collect_list(F.struct("rank", "value"))).alias("_s"))
    types = spark.createDataFrame(list(dtypes.items()), "column_name string, data_type string")
    # one row per fact column: bounded by the schema, not the data
    j = stats.join(top, "column_name", "left").join(F.broadcast(types), "column_name")
    return j.orderBy("ordinal").select(
        "column_name", "data_type", F.round(100.0 * F.col("nulls") / F.col("rows"), 2).alias("null_percentage"),
        F.coalesce(F.transform("_s", lambda s: s["value"]), F.array().cast("array<string>")).alias("samples"))


def chart_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """One KPI card per measure of the visit fact, with filters, drill-downs and bilingual titles."""
    sem = semantic_types_all(spark, base_dir).where(F.col("table_name") == "visit_rows")
    dims = sem.where(F.col("semantic_type").isin("category", "status", "code", "name")).agg(
        F.array_sort(F.collect_list(F.struct("ordinal", "column_name"))).alias("_d"))
    dims = dims.select(F.transform("_d", lambda s: s["column_name"]).alias("dims"))
    measures = sem.where(F.col("semantic_type").isin("amount", "quantity"))
    one = F.lit(1).alias("_one")
    j = measures.select("*", one).join(dims.select("*", one), "_one")
    m = F.col("column_name")
    return j.orderBy("ordinal").select(
        F.concat(F.lit(FACT_NAME + "__total_"), m).alias("chart_id"),
        F.concat(F.lit("Total "), m).alias("chart_title_en"),
        F.concat(F.lit("إجمالي "), m).alias("chart_title_ar"),
        F.lit("kpi_card").alias("chart_type"), m.alias("measure_column"), F.lit("sum").alias("aggregation"),
        F.slice("dims", 1, 3).alias("filter_columns"), F.slice("dims", 1, 2).alias("drilldown_columns"),
        F.concat(F.lit("What is the total "), m, F.lit("?")).alias("business_question_en"),
        F.concat(F.lit("ما هو إجمالي "), m, F.lit("؟")).alias("business_question_ar"),
    )


def dashboard_objectives_frame(spark: SparkSession, fact_tables: list[str]) -> DataFrame:
    rows = []
    for i, name in enumerate(sorted(fact_tables), start=1):
        s = name[len("gold_fact_"):] if name.startswith("gold_fact_") else name
        rows.append((f"obj_{i}", name, f"Analyze {s}", f"تحليل بيانات {s}"))
    return spark.createDataFrame(rows, "objective_id string, fact_table string, title_en string, title_ar string")


def dashboard_objectives(spark: SparkSession, base_dir: str) -> DataFrame:
    """One bilingual objective per Gold fact table (names from the built Gold tables)."""
    facts = [name for name, (role, _) in gold_tables(spark, base_dir).items() if role == "fact"]
    return dashboard_objectives_frame(spark, facts)


# Reference SQL (DuckDB dialect) for the simple catalog jobs, used by the tests.
RECENT_BATCHES_SQL = """
WITH f AS (SELECT DISTINCT file_id, batch_id, size_bytes, uploaded_at FROM upload_files)
SELECT batch_id, min(uploaded_at) AS created_at, count(*) AS file_count, sum(size_bytes) AS total_bytes
FROM f GROUP BY batch_id ORDER BY created_at DESC, batch_id DESC LIMIT 50
"""

REGISTER_UPLOADS_SQL = """
WITH f AS (SELECT DISTINCT * FROM upload_files),
e AS (
  SELECT *, CASE WHEN strpos(split_part(file_name, '/', -1), '.') > 0
                 THEN lower('.' || split_part(split_part(file_name, '/', -1), '.', -1)) END AS ext
  FROM f),
g AS (
  SELECT *, CASE WHEN ext IN ('.csv', '.tsv', '.txt') THEN 'csv'
                 WHEN ext IN ('.xlsx', '.xlsm', '.xls') THEN 'excel'
                 WHEN ext IN ('.json', '.jsonl', '.ndjson') THEN 'json' ELSE 'unknown' END AS format
  FROM e)
SELECT file_id, batch_id, file_name, format, size_bytes, sha256,
       (file_name IS NOT NULL AND file_name <> '' AND format <> 'unknown' AND size_bytes <= 536870912) AS accepted,
       CASE WHEN file_name IS NULL OR file_name = '' THEN 'missing_name'
            WHEN format = 'unknown' THEN 'unsupported_type'
            WHEN size_bytes > 536870912 THEN 'too_large' END AS reject_reason
FROM g
"""

LINEAGE_EDGES_SQL = """
WITH f AS (SELECT DISTINCT ON (file_id) file_id, file_name FROM upload_files),
raw AS (
  SELECT DISTINCT 'raw' AS from_layer, coalesce(f.file_name, CAST(v.source_file_id AS VARCHAR)) AS from_object,
         'bronze' AS to_layer, 'bronze_visits' AS to_object, 'ingested' AS relation
  FROM (SELECT DISTINCT source_file_id FROM visit_rows) v LEFT JOIN f ON f.file_id = v.source_file_id
  UNION
  SELECT DISTINCT 'raw', coalesce(f.file_name, CAST(p.source_file_id AS VARCHAR)), 'bronze', 'bronze_patients', 'ingested'
  FROM (SELECT DISTINCT source_file_id FROM patient_rows) p LEFT JOIN f ON f.file_id = p.source_file_id)
SELECT * FROM raw
UNION SELECT * FROM (VALUES
  ('bronze', 'bronze_visits', 'silver', 'silver_visits', 'cleaned'),
  ('bronze', 'bronze_patients', 'silver', 'silver_patients', 'cleaned'),
  ('silver', 'silver_visits', 'gold', 'gold_fact_visits', 'built'),
  ('silver', 'silver_patients', 'gold', 'gold_dim_patients', 'built'),
  ('silver', 'departments', 'gold', 'gold_dim_departments', 'built'),
  ('gold', 'gold_fact_visits', 'gold', 'gold_v_visits_flat', 'derived'),
  ('gold', 'gold_fact_visits', 'gold', 'gold_v_kpi_summary', 'derived'))
"""
