"""Bronze landing, value-level functions and profiling jobs over the raw tables.

Each job takes ``(spark, base_dir)``, where ``base_dir`` holds the input
tables as ``<name>.parquet``, and returns a DataFrame plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mizan.functions import identifiers as I
from mizan.functions import parsing as P
from mizan.functions import sqltext as Q
from mizan.functions import text as T
from mizan.operators import bronze as B
from mizan.operators import profile as PR
from mizan.session import materialize, reuse_or_materialize
from mizan.tables import (
    DEPARTMENT_COLUMNS, PATIENT_COLUMNS, ROW_KEY, VISIT_COLUMNS, read_table, table_path,
)


def bronze_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visit records landed in Bronze with batch, file, row and hash lineage."""
    return B.land_rows(read_table(spark, base_dir, "visit_rows"), read_table(spark, base_dir, "upload_files"),
                       VISIT_COLUMNS)


def bronze_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.land_rows(read_table(spark, base_dir, "patient_rows"), read_table(spark, base_dir, "upload_files"),
                       PATIENT_COLUMNS)


def record_hashes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw record hash and short hash of every visit record."""
    return B.record_hashes(read_table(spark, base_dir, "visit_rows"), VISIT_COLUMNS)


def raw_sources(spark: SparkSession, base_dir: str, with_departments: bool = False) -> list[PR.ProfileSource]:
    srcs = [
        PR.ProfileSource("visit_rows", read_table(spark, base_dir, "visit_rows"), VISIT_COLUMNS, ROW_KEY),
        PR.ProfileSource("patient_rows", read_table(spark, base_dir, "patient_rows"), PATIENT_COLUMNS, ROW_KEY),
    ]
    return srcs + [department_source(spark, base_dir)] if with_departments else srcs


def department_source(spark: SparkSession, base_dir: str) -> PR.ProfileSource:
    return PR.ProfileSource("departments", read_table(spark, base_dir, "departments"), DEPARTMENT_COLUMNS, ["dept_code"])


def classified_values(spark: SparkSession, base_dir: str, with_departments: bool = False) -> DataFrame:
    """The classified value histogram of the raw tables, written once and re-read.

    That of the departments is kept apart, so jobs with and without them share the rest.
    """
    values = reuse_or_materialize(
        spark, "value_histogram", [table_path(base_dir, t) for t in ("visit_rows", "patient_rows")],
        lambda: PR.classify_values(PR.value_histogram(raw_sources(spark, base_dir))))
    if not with_departments:
        return values
    return values.unionByName(reuse_or_materialize(
        spark, "department_value_histogram", [table_path(base_dir, "departments")],
        lambda: PR.classify_values(PR.value_histogram([department_source(spark, base_dir)]))))


def profile_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls, blanks, distinct values and min/max of every raw visit and patient column."""
    return PR.column_profiles(classified_values(spark, base_dir)).drop("ordinal")


def pattern_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    return PR.pattern_shares(classified_values(spark, base_dir)).drop("ordinal")


def numeric_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return PR.numeric_stats(classified_values(spark, base_dir)).drop("ordinal")


def top_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return PR.top_values(classified_values(spark, base_dir)).drop("ordinal")


def physical_types(spark: SparkSession, base_dir: str) -> DataFrame:
    return PR.physical_types(classified_values(spark, base_dir)).drop("ordinal")


def semantic_types_all(spark: SparkSession, base_dir: str) -> DataFrame:
    srcs = raw_sources(spark, base_dir, with_departments=True)
    profiles = PR.column_profiles(classified_values(spark, base_dir, with_departments=True))
    return PR.semantic_types(srcs, profiles)


def semantic_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Meaning of each visit, patient and department column: name first, values second."""
    return semantic_types_all(spark, base_dir).drop("ordinal")


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    srcs = raw_sources(spark, base_dir)
    profiles = PR.column_profiles(classified_values(spark, base_dir))
    return PR.table_profiles(srcs, profiles)


def classify_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """fact / dim / bridge / flat for the visit, patient and department tables."""
    srcs = raw_sources(spark, base_dir, with_departments=True)
    profiles = PR.column_profiles(classified_values(spark, base_dir, with_departments=True))
    types = PR.semantic_types(srcs, profiles)
    rows = profiles.groupBy("table_name").agg(F.max("total").alias("row_count"))
    return PR.classify_tables(types.select("table_name", "column_name", "semantic_type"), profiles, rows)


def _distinct_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "patient_rows").dropDuplicates(ROW_KEY)


def _distinct_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "visit_rows").dropDuplicates(ROW_KEY)


def normalize_arabic_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every patient name normalised (NFKC, marks, letters, digits, punctuation, spaces)."""
    d = _distinct_patients(spark, base_dir)
    return d.select(*ROW_KEY, "patient_name", T.normalize_text(F.col("patient_name")).alias("normalized"))


def char_ratio_columns(c):
    return [
        T.has_arabic(c).alias("has_arabic"),
        F.coalesce(T.arabic_ratio(c), F.lit(0.0)).alias("arabic_ratio"),
        F.coalesce(T.english_ratio(c), F.lit(0.0)).alias("english_ratio"),
        T.looks_broken_arabic(c).alias("broken_arabic"),
    ]


def arabic_char_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _distinct_patients(spark, base_dir).where(F.col("patient_name").isNotNull())
    return d.select(*ROW_KEY, *char_ratio_columns(F.col("patient_name")))


def document_char_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arabic/English shares and mojibake hints of every shared document text."""
    d = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return d.select("doc_id", *char_ratio_columns(F.col("text")))


def repair_mojibake(spark: SparkSession, base_dir: str) -> DataFrame:
    """cp1256-as-Latin-1 repairs of patient names and visit notes that carry the hint."""
    parts = []
    for table, df, col in (("patient_rows", _distinct_patients(spark, base_dir), "patient_name"),
                           ("visit_rows", _distinct_visits(spark, base_dir), "notes")):
        c = F.col(col)
        hinted = df.where(c.isNotNull() & T.looks_broken_arabic(c))
        repaired = T.repair_mojibake(c)
        parts.append(hinted.select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), *ROW_KEY,
            c.alias("original"), repaired.alias("repaired"), (repaired != c).alias("was_repaired"),
        ))
    return parts[0].unionByName(parts[1])


def null_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per visit record: fields that are NULL or hold a null-like token."""
    d = _distinct_visits(spark, base_dir)
    like = sum(P.is_null_like(F.col(c)).cast("int") for c in VISIT_COLUMNS)
    nulls = sum(F.col(c).isNull().cast("int") for c in VISIT_COLUMNS)
    return d.select(*ROW_KEY, like.cast("int").alias("null_like_fields"), nulls.cast("int").alias("null_fields"))


def _normalised(spark: SparkSession, base_dir: str, col: str) -> DataFrame:
    """Distinct visit rows with the column and its normal form (one SQL expression)."""
    Q.ensure_functions(spark)
    d = _distinct_visits(spark, base_dir)
    return d.select(*ROW_KEY, col, F.expr(Q.normalize_text(Q.ident(col))).alias("_n"))


def parse_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amounts written with Arabic digits, separators, currency or parentheses as decimals."""
    d = _normalised(spark, base_dir, "total_amount").select(
        "*", F.expr(Q.number_text("_n")).alias("_nt"), F.expr(Q.null_like("_n")).alias("_nl"))
    amount = f"CASE WHEN NOT _nl THEN {Q.amount_from_numtext('_nt')} END"
    return d.select(*ROW_KEY, "total_amount", F.expr(amount).alias("amount")).select(
        "*", (F.col("total_amount").isNotNull() & F.col("amount").isNull()
              & ~F.expr(Q.null_like(Q.normalize_text("total_amount")))).alias("failed"))


def parse_percentages(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _normalised(spark, base_dir, "discount_pct")
    frac = f"CASE WHEN NOT {Q.null_like('_n')} THEN {Q.percentage_from_numtext(Q.number_text('_n'))} END"
    return d.select(*ROW_KEY, "discount_pct", F.expr(frac).alias("fraction"))


def parse_booleans(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _normalised(spark, base_dir, "insured")
    return d.select(*ROW_KEY, "insured", F.expr(Q.parse_boolean("_n")).alias("insured_flag"))


def parse_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _normalised(spark, base_dir, "visit_date")
    return d.select(*ROW_KEY, "visit_date", F.expr(Q.parse_date("_n")).alias("visit_day"))


def safe_identifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Safe column/table identifiers and short hashes of department names."""
    d = read_table(spark, base_dir, "departments")
    long = d.select("dept_code", F.inline(F.array(
        F.struct(F.lit("name_en").alias("which"), F.col("name_en").alias("name")),
        F.struct(F.lit("name_ar").alias("which"), F.col("name_ar").alias("name")),
    )))
    n = F.col("name")
    return long.select("dept_code", "which", "name", I.safe_column_name(n).alias("safe_column"),
                       I.safe_table_name(n).alias("safe_table"),
                       F.substring(F.sha1(n.cast("binary")), 1, 8).alias("short_hash"))


def safe_filenames(spark: SparkSession, base_dir: str) -> DataFrame:
    u = read_table(spark, base_dir, "upload_files").select("file_id", "file_name").dropDuplicates(["file_id"])
    u = u.where(F.col("file_name").isNotNull())
    return u.select("file_id", "file_name", I.safe_filename(F.col("file_name")).alias("safe_name"))


def shared_text_frame(df: DataFrame) -> DataFrame:
    """A typed table as Bronze text: digits for integers, six decimals for
    doubles (through decimal(20,6)), 'yyyy-MM-dd HH:mm:ss' for timestamps."""
    cols = []
    for name, dtype in df.dtypes:
        c = F.col(name)
        if dtype in ("double", "float") or dtype.startswith("decimal"):
            c = c.cast("decimal(20,6)").cast("string")
        elif dtype.startswith("timestamp"):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        elif dtype == "date":
            c = F.date_format(c, "yyyy-MM-dd")
        else:
            c = c.cast("string")
        cols.append(c.alias(name))
    return df.select(*cols)


def profile_shared_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile and physical types of orders, customer and lineitem read as text."""
    srcs = []
    for name in ("orders", "customer", "lineitem"):
        raw = read_table(spark, base_dir, name)
        text = shared_text_frame(raw)
        srcs.append(PR.ProfileSource(name, text.withColumn("_k", F.lit(None).cast("bigint")),
                                     list(raw.columns), ["_k"]))
    classified = materialize(PR.classify_values(PR.value_histogram(srcs)), "shared_value_histogram")
    prof = PR.column_profiles(classified)
    types = PR.physical_types(classified)
    keys = ["table_name", "column_name", "ordinal"]
    return prof.join(types, keys).select(
        "table_name", "column_name", "total", "null_count", "unique_count", "uniqueness_ratio",
        "physical_type", "confidence",
    )


# Reference SQL (DuckDB dialect) for the raw record hash, used by the tests.
RECORD_HASHES_SQL = """
WITH d AS (SELECT DISTINCT ON (source_file_id, source_row) * FROM visit_rows)
SELECT source_file_id, source_row,
  sha1(concat_ws('', coalesce(visit_no, chr(0)), chr(31), coalesce(patient_id, chr(0)), chr(31),
    coalesce(visit_date, chr(0)), chr(31), coalesce(dept_code, chr(0)), chr(31), coalesce(doctor_code, chr(0)), chr(31),
    coalesce(total_amount, chr(0)), chr(31), coalesce(discount_pct, chr(0)), chr(31), coalesce(insured, chr(0)), chr(31),
    coalesce(status, chr(0)), chr(31), coalesce(notes, chr(0)), chr(31))) AS raw_record_hash,
  substr(sha1(concat_ws('', coalesce(visit_no, chr(0)), chr(31), coalesce(patient_id, chr(0)), chr(31),
    coalesce(visit_date, chr(0)), chr(31), coalesce(dept_code, chr(0)), chr(31), coalesce(doctor_code, chr(0)), chr(31),
    coalesce(total_amount, chr(0)), chr(31), coalesce(discount_pct, chr(0)), chr(31), coalesce(insured, chr(0)), chr(31),
    coalesce(status, chr(0)), chr(31), coalesce(notes, chr(0)), chr(31))), 1, 8) AS short_hash
FROM d
"""
