"""Silver: repair, normalise, type and de-duplicate Bronze rows.

Cleaning is a single projection of Column expressions per data column:
mojibake repair, normalisation, null tokens to NULL, then the parser that
the column's type asks for. Duplicate removal groups by the hash of the
cleaned record and keeps the earliest source position with ``min_by``, a
hash aggregate with map-side combine, so a record repeated millions of
times never lands in a single sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mizan.functions import parsing as P
from mizan.functions import sqltext as Q
from mizan.functions import text as T
from mizan.operators.profile import top_k

# How each kind of column is converted after normalisation.
KINDS = ("text", "date", "amount", "fraction", "flag", "digits")

VISIT_KINDS = {
    "visit_no": "text", "patient_id": "text", "visit_date": "date", "dept_code": "text",
    "doctor_code": "text", "total_amount": "amount", "discount_pct": "fraction", "insured": "flag",
    "status": "text", "notes": "text",
}
PATIENT_KINDS = {
    "patient_id": "text", "patient_name": "text", "gender": "text", "birth_date": "date",
    "national_id": "digits", "phone": "text", "email": "text", "city": "text",
    "registered_on": "date", "notes": "text",
}

SPARK_TYPES = {"text": "string", "date": "date", "amount": "double", "fraction": "double",
               "flag": "boolean", "digits": "bigint"}
# Physical type names recorded as column metadata on Silver.
PHYSICAL_NAMES = {"text": "string", "date": "date", "amount": "float", "fraction": "float",
                  "flag": "boolean", "digits": "integer"}

SILVER_LINEAGE = [
    "_silver_id", "_batch_id", "_source_file_id", "_source_row_number", "_clean_record_hash",
    "_quality_score", "_cleaning_status", "_cleaned_at",
]


def convert(norm: Column, kind: str, numtext: Column | None = None) -> Column:
    """Typed value of a normalised, non-null-like text (NULL when it fails).

    ``numtext`` may carry the already computed canonical number text.
    """
    if kind == "text":
        return norm
    if kind == "date":
        return P.parse_date_from_norm(norm)
    nt = numtext if numtext is not None else P.number_text_norm(norm)
    if kind == "amount":
        return P.parse_amount_from_numtext(nt).cast("double")
    if kind == "fraction":
        return P.parse_percentage_from_numtext(nt)
    if kind == "flag":
        return P.parse_boolean_norm(norm)
    if kind == "digits":
        return F.when(norm.rlike("^[0-9]+$"), norm.try_cast("bigint"))
    raise ValueError(f"unknown column kind {kind!r}")


def clean_value(raw: Column, kind: str) -> Column:
    """Repair → normalise → null tokens to NULL → convert, as one expression.

    Convenient for a single column; for whole tables ``clean_columns`` stages
    the same steps so that generated code stays small.
    """
    norm = T.normalize_text(T.repair_mojibake(raw))
    return F.when(raw.isNull() | P.null_like_norm(norm), F.lit(None)).otherwise(convert(norm, kind)).cast(
        SPARK_TYPES[kind])


def clean_columns(df: DataFrame, kinds: dict[str, str], keep: list[str]) -> DataFrame:
    """Clean every column of ``kinds`` in staged projections.

    Each stage materialises one step (repaired and normalised text, number
    text, typed value), so later steps reference a column instead of
    repeating the earlier expression tree. The expressions
    are SQL text (see ``sqltext``): one JVM call per column and stage.
    """
    Q.ensure_functions(df.sparkSession)
    cols = list(kinds)
    c = {name: Q.ident(name) for name in cols}
    s1 = df.select(*keep, *cols, *[F.expr(Q.repair_and_normalize(c[n])).alias(f"_norm_{n}") for n in cols])
    numeric = [n for n in cols if kinds[n] in ("amount", "fraction")]
    s2 = s1.select("*", *[F.expr(Q.number_text(f"`_norm_{n}`")).alias(f"_nt_{n}") for n in numeric])

    def typed(n: str) -> str:
        norm = f"`_norm_{n}`"
        conv = Q.convert(norm, kinds[n], f"`_nt_{n}`" if n in numeric else None)
        return (f"CAST(CASE WHEN {c[n]} IS NULL OR {Q.null_like(norm)} THEN NULL ELSE {conv} END "
                f"AS {Q.SQL_TYPES[kinds[n]]})")

    return s2.select(*keep, *[F.expr(typed(n)).alias(n) for n in cols])


def hash_text(col: Column, kind: str) -> Column:
    """Canonical text of a cleaned value for the clean record hash."""
    if kind in ("amount", "fraction"):
        return col.cast("decimal(20,6)").cast("string")
    if kind == "date":
        return F.date_format(col, "yyyy-MM-dd")
    if kind == "flag":
        return F.when(col, F.lit("true")).when(~col, F.lit("false"))
    return col.cast("string")


def clean_rows(bronze: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """Cleaned rows (before duplicate removal) with hash and row quality."""
    cols = list(kinds)
    cleaned = clean_columns(bronze, kinds, ["_batch_id", "_source_file_id", "_source_row_number"])
    h = F.expr(Q.record_hash([Q.hash_text(Q.ident(c), kinds[c]) for c in cols]))
    quality = F.expr("CAST((" + " + ".join(f"CAST({Q.ident(c)} IS NOT NULL AS INT)" for c in cols)
                     + f") AS DOUBLE) / {float(len(cols))}")
    return cleaned.select(
        "_batch_id", "_source_file_id", "_source_row_number",
        h.alias("_clean_record_hash"), quality.alias("_quality_score"), *cols,
    )


def keep_first(rows: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """One row per clean record hash: the earliest (file, row) position."""
    cols = list(kinds)
    payload = F.struct("_batch_id", "_source_file_id", "_source_row_number", "_quality_score", *cols)
    order = F.struct("_source_file_id", "_source_row_number")
    first = rows.groupBy("_clean_record_hash").agg(F.min_by(payload, order).alias("r"))
    return first.select("_clean_record_hash", "r.*")


def build_silver(bronze: DataFrame, kinds: dict[str, str]) -> DataFrame:
    kept = keep_first(clean_rows(bronze, kinds), kinds)
    return kept.select(
        F.monotonically_increasing_id().alias("_silver_id"),
        "_batch_id", "_source_file_id", "_source_row_number", "_clean_record_hash", "_quality_score",
        F.lit("cleaned").alias("_cleaning_status"), F.current_timestamp().alias("_cleaned_at"),
        *list(kinds),
    )


def with_type_metadata(silver: DataFrame, kinds: dict[str, str], originals: dict[str, str] | None = None) -> DataFrame:
    """Attach original name and inferred physical type to each data column."""
    originals = originals or {}
    return silver.select(*[
        F.col(c).alias(c, metadata={"original_name": originals.get(c, c), "physical": PHYSICAL_NAMES[kinds[c]]})
        if c in kinds else F.col(c)
        for c in silver.columns
    ])


def duplicate_groups(rows: DataFrame) -> DataFrame:
    """Clean-record groups with more than one member: kept position and copies."""
    g = rows.groupBy("_clean_record_hash").agg(
        F.min(F.struct("_source_file_id", "_source_row_number")).alias("k"),
        F.count(F.lit(1)).alias("n"),
    )
    return g.where("n > 1").select(
        F.col("_clean_record_hash").alias("clean_record_hash"),
        F.col("k._source_file_id").alias("kept_file_id"),
        F.col("k._source_row_number").alias("kept_row"),
        (F.col("n") - 1).cast("bigint").alias("copies"),
    )


def cell_outcomes(cells: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """What cleaning does to each value: ``cells`` (``column_name, raw`` and any others) with its normal form and flags.

    A value is lost where neither ``null_norm`` nor ``conv`` holds.
    """
    Q.ensure_functions(cells.sparkSession)
    cand = cells.select("*", F.expr(f"CASE WHEN {Q.looks_broken_arabic('raw')} THEN {Q.recode_cp1256('raw')} END").alias("cand"))
    rep = cand.select(*cells.columns, F.expr(
        f"CASE WHEN cand IS NOT NULL AND {Q.arabic_ratio('cand')} > {Q.arabic_ratio('raw')} THEN cand ELSE raw END"
    ).alias("repaired"))
    base = rep.select("*", F.expr(Q.normalize_text("repaired")).alias("norm"))
    kind_of = "map(" + ", ".join(f"{Q.lit(c)}, {Q.lit(k)}" for c, k in kinds.items()) + ")[column_name]"
    base = base.select("*", F.expr(kind_of).alias("kind"), F.expr(Q.number_text("norm")).alias("nt"))
    conv = "CASE " + " ".join(f"WHEN kind = {Q.lit(k)} THEN ({Q.convert('norm', k, 'nt')}) IS NOT NULL"
                              for k in sorted(set(kinds.values()))) + " END"
    return base.select(
        "*",
        F.expr("raw IS NULL").alias("null_input"),
        F.expr("raw IS NOT NULL AND repaired <> raw").alias("repaired_changed"),
        F.expr(f"raw IS NOT NULL AND norm <> {Q.strip_ws('repaired')}").alias("normalized"),
        F.expr(f"raw IS NULL OR {Q.null_like('norm')}").alias("null_norm"),
        F.expr(conv).alias("conv"),
    )


def lost_values(bronze: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """Every value that cleaning turns into NULL although it says something, with its place and original text."""
    kinds = {c: k for c, k in kinds.items() if k != "text"}
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in kinds])
    place = ["_source_file_id", "_source_row_number", "_batch_id", "_source_file_name"]
    lost = cell_outcomes(bronze.select(*place, F.inline(cells)), kinds).where("NOT null_norm AND NOT conv")
    return lost.select(
        "column_name", F.col("_source_file_id").alias("source_file_id"), F.col("_source_row_number").cast("int").alias("source_row"),
        F.col("_batch_id").alias("batch_id"), F.col("_source_file_name").alias("file_name"), F.col("raw").alias("raw_value"))


def cleaning_stats(bronze: DataFrame, kinds: dict[str, str], samples: int = 5) -> DataFrame:
    """Per column: what cleaning did to its values, with failure samples.

    Works on the value histogram of each column (distinct raw values and
    their counts), so repair, normalisation and parsing run once per
    distinct value.
    """
    cols = list(kinds)
    cells = F.array(*[F.struct(F.lit(i).alias("ordinal"), F.lit(c).alias("column_name"),
                               F.col(c).alias("raw")) for i, c in enumerate(cols)])
    long = bronze.select(F.inline(cells))
    vh = long.groupBy("ordinal", "column_name", "raw").agg(F.count(F.lit(1)).alias("cnt"))
    st = cell_outcomes(vh, kinds)

    def w(cond):
        return F.sum(F.when(cond, F.col("cnt")).otherwise(0)).cast("bigint")

    rest = ~F.col("null_norm")
    agg = st.groupBy("ordinal", "column_name").agg(
        F.sum("cnt").cast("bigint").alias("rows_total"),
        w(F.col("null_input")).alias("rows_null_input"),
        w(F.col("repaired_changed")).alias("rows_arabic_repaired"),
        w(F.col("normalized")).alias("rows_normalized"),
        w(F.col("null_norm")).alias("rows_null_normalized"),
        w(rest & F.col("conv")).alias("rows_converted"),
        w(rest & ~F.col("conv")).alias("rows_failed"),
    )
    failed = st.where(rest & ~F.col("conv")).groupBy("column_name", "norm").agg(F.sum("cnt").alias("n"))
    top = top_k(failed, ["column_name"], [F.col("n").desc(), F.col("norm").asc()], samples,
                bucket_key=F.xxhash64("norm"))
    samples_df = top.groupBy("column_name").agg(
        F.array_sort(F.collect_list(F.struct("rank", F.substring("norm", 1, 200).alias("v")))).alias("_s"))
    return agg.join(samples_df, "column_name", "left").orderBy("ordinal").select(
        "column_name", "rows_total", "rows_null_input", "rows_arabic_repaired", "rows_normalized",
        "rows_null_normalized", "rows_converted", "rows_failed",
        F.coalesce(F.transform("_s", lambda s: s["v"]), F.array().cast("array<string>")).alias("failed_samples"),
    )


def silver_summary(name: str, bronze: DataFrame, silver: DataFrame) -> DataFrame:
    b = bronze.agg(F.count(F.lit(1)).alias("bronze_rows"))
    s = silver.agg(F.count(F.lit(1)).alias("silver_rows"), F.avg("_quality_score").alias("quality_score"))
    one = F.lit(1).alias("_one")
    return b.select("*", one).join(s.select("*", one), "_one").select(
        F.lit(name).alias("table_name"), F.col("bronze_rows").cast("bigint"), F.col("silver_rows").cast("bigint"),
        (F.col("bronze_rows") - F.col("silver_rows")).cast("bigint").alias("duplicates_removed"),
        "quality_score",
    )


def cleaning_findings(stats: DataFrame, table_name: str) -> DataFrame:
    """Cleaning statistics as quality findings that cleaning already fixed."""
    rules = [
        ("ARABIC_TEXT_REPAIRED", "Info", "rows_arabic_repaired"),
        ("VALUES_NORMALIZED", "Info", "rows_normalized"),
        ("NULL_TOKENS_NORMALIZED", "Low", "rows_null_normalized"),
        ("CONVERSION_FAILED", "Medium", "rows_failed"),
    ]
    parts = [
        stats.where(F.col(col) > 0).select(
            F.lit(table_name).alias("table_name"), "column_name", F.lit(issue).alias("issue_type"),
            F.lit(sev).alias("severity"), F.col(col).cast("bigint").alias("affected_rows"),
            (100.0 * F.col(col) / F.col("rows_total")).alias("affected_percentage"),
            F.lit(True).alias("auto_fix_applied"))
        for issue, sev, col in rules
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
