import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from mizan.functions import parsing as P


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v")).alias("o")).collect()]


def test_amounts(spark):
    values = ["١٬٠٠٠", "2,500.50", " 3000 ", None, "غير متوفر", "١٬٢٥٠٫٠٠", "(150.00)", "1.234,50",
              "SAR 1,234", "12,5", "1,234,567", "ر.س 99", "garbage", "1e5"]
    out = _apply(spark, P.parse_amount, values)
    assert out[:3] == [Decimal("1000"), Decimal("2500.5"), Decimal("3000")]
    assert out[3] is None and out[4] is None
    assert out[5] == Decimal("1250") and out[6] == Decimal("-150") and out[7] == Decimal("1.2345")
    assert out[8] == Decimal("1234") and out[9] == Decimal("12.5") and out[10] == Decimal("1234567")
    assert out[11] == Decimal("99")
    assert out[12] is None and out[13] is None


def test_percentages(spark):
    out = _apply(spark, P.parse_percentage, ["5%", "٥٪", "0.05", "5", "5 %", "7", "abc", None])
    assert [round(x, 6) for x in out[:6]] == [0.05, 0.05, 0.05, 0.05, 0.05, 0.07]
    assert out[6] is None and out[7] is None


def test_dates_day_first_and_iso(spark):
    values = ["2026-04-15", "15/04/2026", "31-01-2024", "garbage", "31/02/2024", "20240105", "22 مارس 2025",
              "05 يناير 2024", "4 كانون الثاني 2025", "2023-02-23 15:22:00", "04/15/2026", "١٥/٠٤/٢٠٢٦", "2024", None]
    out = _apply(spark, P.parse_date, values)
    assert out[0] == dt.date(2026, 4, 15) and out[1] == dt.date(2026, 4, 15) and out[2] == dt.date(2024, 1, 31)
    assert out[3] is None and out[4] is None
    assert out[5] == dt.date(2024, 1, 5)
    assert out[6] == dt.date(2025, 3, 22) and out[7] == dt.date(2024, 1, 5) and out[8] == dt.date(2025, 1, 4)
    assert out[9] == dt.date(2023, 2, 23) and out[10] == dt.date(2026, 4, 15) and out[11] == dt.date(2026, 4, 15)
    assert out[12] is None and out[13] is None


def test_booleans_and_null_tokens(spark):
    values = ["yes", " NO ", "نعم", "لا", "1", "0", "صح", "خطأ", "maybe", None]
    assert _apply(spark, P.parse_boolean, values) == [True, False, True, False, True, False, True, None, None, None]
    nulls = _apply(spark, P.is_null_like, [" N/A ", "؟", "غير متوفر", "-", "", None, "garbage", "none"])
    assert nulls == [True, True, True, True, True, True, False, True]
