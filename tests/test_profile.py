from collections import Counter

from mizan.operators import profile as PR


def _profile(spark, rows, cols):
    df = spark.createDataFrame(rows, "k bigint, " + ", ".join(f"{c} string" for c in cols))
    src = PR.ProfileSource("t", df, cols, ["k"])
    return PR.classify_values(PR.value_histogram([src]))


def test_column_profile_matches_brute_force(spark):
    # made-up rows with null tokens, blanks, repeats and Arabic text
    vals = ["a", "a", " ", "N/A", None, "b", "غير متوفر", "c", "", "b"]
    rows = [(i, v) for i, v in enumerate(vals)]
    prof = PR.column_profiles(_profile(spark, rows, ["x"])).collect()[0]
    null_like = [v for v in vals if v is None or v.strip().lower() in ("", "n/a", "غير متوفر")]
    others = [v for v in vals if v not in null_like]
    assert prof["total"] == len(vals)
    assert prof["null_count"] == len(null_like)
    assert prof["empty_string_count"] == sum(1 for v in vals if v is not None and v.strip() == "")
    assert prof["unique_count"] == len(set(others))
    assert prof["min_value"] == min(others) and prof["max_value"] == max(others)


def test_top_values_ties_by_code_point(spark):
    vals = ["b", "a", "b", "a", "c", "é", "z"]
    top = PR.top_values(_profile(spark, list(enumerate(vals)), ["x"]), k=3).orderBy("rank").collect()
    expected = sorted(Counter(vals).items(), key=lambda kv: (-kv[1], kv[0]))[:3]
    assert [(r["value"], r["count"]) for r in top] == expected


def test_physical_types(spark):
    cols = ["nums", "longtext", "flags", "dates", "mixed01"]
    rows = [
        (0, "1", "x" * 300, "yes", "2024-01-05", "0"),
        (1, "2", "hello", "no", "15/04/2026", "1"),
        (2, "3", None, "نعم", "٢٠٢٤-٠١-٠٥", "5"),
        (3, "4.5", "hi", "0", None, "7"),
        (4, None, "x", "1", "2023-02-23 15:22:00", "1"),
    ]
    types = {r["column_name"]: r for r in PR.physical_types(_profile(spark, rows, cols)).collect()}
    assert types["nums"]["physical_type"] in ("decimal", "float")
    assert types["nums"]["confidence"] > 0.5
    assert types["longtext"]["physical_type"] == "text"
    assert types["flags"]["physical_type"] == "boolean"
    assert types["dates"]["physical_type"] == "date"
    assert types["mixed01"]["physical_type"] == "integer"


def test_semantic_names(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("contact", 1.0), ("total_amount", 0.5), ("discount_pct", 0.1), ("patient_id", 0.5),
                                ("order_id", 0.95), ("اسم الموظف", 0.5), ("hotel", 0.5)],
                               "column_name string, u double")
    got = {r[0]: r[1] for r in df.select("column_name", PR.name_semantic(F.col("column_name"), F.col("u"))).collect()}
    assert got["total_amount"] == "amount" and got["discount_pct"] == "quantity"
    assert got["patient_id"] is None and got["order_id"] == "id"
    assert got["اسم الموظف"] == "name" and got["hotel"] == "phone"


def test_weighted_median_matches_statistics(spark):
    import statistics
    # made-up weighted values: even and odd totals, repeats, a single value, negatives
    rows = [("a", 1.0, 1), ("a", 2.0, 1), ("a", 3.0, 1), ("a", 4.0, 1), ("b", 5.0, 3), ("b", 1.0, 1),
            ("c", 7.0, 1), ("d", -1.0, 2), ("d", 10.0, 2), ("e", 0.5, 5), ("e", 0.25, 4)]
    df = spark.createDataFrame(rows, "k string, number double, cnt long")
    got = {r["k"]: r["median_value"] for r in PR.weighted_median(df, ["k"]).collect()}
    want = {k: statistics.median([v for kk, v, c in rows if kk == k for _ in range(c)]) for k in "abcde"}
    assert got == want


def test_cells_are_counted_without_sorting_them(spark):
    df = spark.createDataFrame([(2, 1, "a"), (1, 9, "a"), (None, 5, "b"), (1, 2, "b")], "f bigint, r bigint, x string")
    counted = PR.value_histogram([PR.ProfileSource("t", df, ["x"], ["f", "r"])])
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    first = {r["value"]: r["first_pos"]["at"] for r in counted.collect()}
    assert first["a"] == 10 ** 19 + 9 and first["b"] < 0
