from pyspark.sql import functions as F

from mizan.functions import parsing as P
from mizan.functions import sqltext as Q
from mizan.functions import text as T

# made-up dirty values: digits in three scripts, separators, currency, dates, tokens, mojibake
VALUES = ["١٬٢٥٠٫٠٠", "(150.00)", "1.234,50", " 3000 ", None, "غير متوفر", "SAR 1,234", "5 %", "٥٪", "0.05",
          "2026-04-15", "15/04/2026", "31/02/2024", "22 مارس 2025", "04/15/2026", "نعم", "N", " N/A ", "garbage",
          "ÇáÑíÇÖ ØÙÚ", "ﻻ", "a‏b\t\tc", "12,5", "1,234,567"]


def test_sql_builders_match_column_functions(spark):
    Q.ensure_functions(spark)
    df = spark.createDataFrame([(v,) for v in VALUES], "v string").withColumn("n", T.normalize_text(F.col("v")))
    cols = {
        "norm": (T.normalize_text(F.col("v")), Q.normalize_text("v")),
        "amount": (P.parse_amount_from_norm(F.col("n")), Q.amount_from_numtext(Q.number_text("n"))),
        "pct": (P.parse_percentage_from_norm(F.col("n")), Q.percentage_from_numtext(Q.number_text("n"))),
        "date": (P.parse_date_from_norm(F.col("n")), Q.parse_date("n")),
        "bool": (P.parse_boolean_norm(F.col("n")), Q.parse_boolean("n")),
        "null": (P.null_like_norm(F.col("n")), Q.null_like("n")),
        "isdate": (P.looks_date_norm(F.col("n")), Q.looks_date("n")),
        "ratio": (T.arabic_ratio(F.col("v")), Q.arabic_ratio("v")),
        "repair": (T.repair_mojibake(F.col("v")),
                   f"CASE WHEN {Q.looks_broken_arabic('v')} AND {Q.arabic_ratio(Q.recode_cp1256('v'))} > "
                   f"{Q.arabic_ratio('v')} THEN {Q.recode_cp1256('v')} ELSE v END"),
    }
    for name, (col, sql) in cols.items():
        got = df.select(col.alias("a"), F.expr(sql).alias("b")).collect()
        assert all(r["a"] == r["b"] for r in got), name


def test_text_forms_match_column_functions(spark):
    df = spark.createDataFrame([(v,) for v in VALUES + [" x ", "a 　b", "\x1cq \x85", "😀 ab سلام"]], "v string")
    v = F.col("v")
    rows = df.select(T.text_forms(v).alias("f"), T.normalize_text(v), T.strip_ws(v), T.arabic_ratio(v), T.english_ratio(v)).collect()
    for form, norm, trimmed, arabic, english in rows:
        assert tuple(form) == (norm, trimmed or "", arabic, english)


def test_repair_and_normalize_is_both_steps(spark):
    Q.ensure_functions(spark)
    df = spark.createDataFrame([(v,) for v in VALUES], "v string")
    rows = df.select(F.expr(Q.repair_and_normalize("v")), T.normalize_text(T.repair_mojibake(F.col("v")))).collect()
    assert all(a == b for a, b in rows)
