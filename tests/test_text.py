import unicodedata

from pyspark.sql import functions as F

from mizan.functions import text as T


def _one(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v")).alias("o")).collect()]


def test_normalize_arabic_sample(spark):
    (out,) = _one(spark, T.normalize_text, ["أَهْلاً وَسَهْلاً ١٢٣"])
    assert "أ" not in out and "١" not in out and "123" in out


def test_normalize_rules(spark):
    values = ["  a‏b\t\tc ", None, "ﻻ", "مـــحمد", "٪٫٬،؛؟", "إسلام آمنة ى ؤ ئ", "Ａｂｃ"]
    out = _one(spark, T.normalize_text, values)
    assert out[0] == "ab c"
    assert out[1] == ""
    assert out[2] == "لا"
    assert out[3] == "محمد"
    assert out[4] == "%.,,;?"
    assert out[5] == "اسلام امنة ي و ي"
    assert out[6] == "Abc"


def test_normalize_is_idempotent_and_keeps_ascii(spark):
    values = ["Hello  World", "  x ", "سَلام ٣", "MiXeD Case"]
    once = _one(spark, T.normalize_text, values)
    twice = _one(spark, T.normalize_text, once)
    assert once == twice
    assert once[0] == "Hello World" and once[3] == "MiXeD Case"


def test_nfkc_matches_python(spark):
    values = ["ﻻ", "ﷺ", "①", "Ⅻ", "ﬁ", "plain", "عربي"]
    assert _one(spark, T.nfkc, values) == [unicodedata.normalize("NFKC", v) for v in values]


def test_mojibake_round_trip(spark):
    # Arabic words written as cp1256 bytes and read back as Latin-1 (made up for the test)
    words = ["الرياض", "مستشفى", "ملاحظات المريض"]
    broken = [w.encode("cp1256").decode("latin-1") for w in words]
    repaired = _one(spark, T.repair_mojibake, broken)
    hinted = [b for b in broken if any(c in "ÃÂØÙÚ" for c in b)]
    for b, r, w in zip(broken, repaired, words):
        if b in hinted and sum(1 for i in range(len(b) - 1) if b[i] in "ÃÂØÙÚ" and b[i + 1] in "ÃÂØÙÚ"):
            assert r == w
    assert _one(spark, T.repair_mojibake, ["plain text", None]) == ["plain text", None]


def test_ratios(spark):
    df = spark.createDataFrame([("ab سل",), ("   ",), ("123",)], "v string")
    rows = df.select(T.arabic_ratio(F.col("v")).alias("a"), T.english_ratio(F.col("v")).alias("e")).collect()
    assert rows[0]["a"] == 0.5 and rows[0]["e"] == 0.5
    assert rows[1]["a"] == 0.0 and rows[1]["e"] == 0.0
    assert rows[2]["a"] == 0.0 and rows[2]["e"] == 0.0
