"""Names and column lists of the clinic warehouse's raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VISIT_COLUMNS = [
    "visit_no", "patient_id", "visit_date", "dept_code", "doctor_code",
    "total_amount", "discount_pct", "insured", "status", "notes",
]
PATIENT_COLUMNS = [
    "patient_id", "patient_name", "gender", "birth_date", "national_id",
    "phone", "email", "city", "registered_on", "notes",
]
DEPARTMENT_COLUMNS = ["dept_code", "name_ar", "name_en", "service_line"]

ROW_KEY = ["source_file_id", "source_row"]
BRONZE_KEY = ["_source_file_id", "_source_row_number"]


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One input table stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"
