"""Silver jobs: cleaned and de-duplicated visits and patients, and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mizan.operators import silver as S
from mizan.plans.profiling import bronze_patients, bronze_visits
from mizan.session import reuse_or_materialize
from mizan.tables import table_path


def clean_visits_silver(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed Silver visits: repaired, normalised, parsed, de-duplicated, scored."""
    return S.build_silver(bronze_visits(spark, base_dir), S.VISIT_KINDS)


def clean_patients_silver(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.build_silver(bronze_patients(spark, base_dir), S.PATIENT_KINDS)


def silver_visits_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver visits written once for jobs that read them several times."""
    return reuse_or_materialize(spark, "silver_visits", [table_path(base_dir, t) for t in ("visit_rows", "upload_files")],
                                lambda: clean_visits_silver(spark, base_dir))


def silver_patients_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return reuse_or_materialize(spark, "silver_patients",
                                [table_path(base_dir, t) for t in ("patient_rows", "upload_files")],
                                lambda: clean_patients_silver(spark, base_dir))


def cleaning_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What cleaning did to each visit column, with failure samples."""
    return S.cleaning_stats(bronze_visits(spark, base_dir), S.VISIT_KINDS)


def lost_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visit and patient values that cleaning could not convert, to be corrected at the source."""
    v = S.lost_values(bronze_visits(spark, base_dir), S.VISIT_KINDS).select(F.lit("visit_rows").alias("table_name"), "*")
    return v.unionByName(S.lost_values(bronze_patients(spark, base_dir), S.PATIENT_KINDS).select(F.lit("patient_rows").alias("table_name"), "*"))


def silver_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    parts = []
    for name, bronze, kinds in (("visits", bronze_visits(spark, base_dir), S.VISIT_KINDS),
                                ("patients", bronze_patients(spark, base_dir), S.PATIENT_KINDS)):
        parts.append(S.silver_summary(name, bronze, S.build_silver(bronze, kinds)))
    return parts[0].unionByName(parts[1])


def dedup_keep_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of equal cleaned visit records: kept position and number of copies."""
    return S.duplicate_groups(S.clean_rows(bronze_visits(spark, base_dir), S.VISIT_KINDS))


def preview_silver(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """First rows of Silver visits in source order, data columns only."""
    s = clean_visits_silver(spark, base_dir)
    keep = ["_source_file_id", "_source_row_number"] + [c for c in s.columns if not c.startswith("_")]
    return s.select(*keep).orderBy("_source_file_id", "_source_row_number").limit(n)
