from pyspark.sql import functions as F

from mizan.operators import gold as G
from mizan.operators import silver as S
from mizan.plans import cleaning, gold


def test_lost_values_add_up_to_the_cleaning_statistics(spark, sf001):
    lost = cleaning.lost_values(spark, sf001).where("table_name = 'visit_rows'").groupBy("column_name").count()
    failed = cleaning.cleaning_stats(spark, sf001).where("rows_failed > 0").select("column_name", "rows_failed")
    assert dict(map(tuple, lost.collect())) == dict(map(tuple, failed.collect())) != {}


def test_lost_values_keep_their_text(spark):
    bronze = spark.createDataFrame(
        [(1, 2, "b", "f.csv", " 31/02/2024 ", "n/a"), (1, 3, "b", "f.csv", "2024-02-01", "12 apples"), (9, 1, None, None, None, "٥")],
        "_source_file_id long, _source_row_number long, _batch_id string, _source_file_name string, day string, amount string")
    got = {tuple(r) for r in S.lost_values(bronze, {"day": "date", "amount": "amount"}).collect()}
    assert got == {("day", 1, 2, "b", "f.csv", " 31/02/2024 "), ("amount", 1, 3, "b", "f.csv", "12 apples")}


def test_orphan_keys(spark):
    rows = spark.createDataFrame([("a", "X", 1.0), ("b", "x", None), ("b", None, 2.0), ("c", "x", None), (None, "X", 5.0)], "p string, d string, amount double")
    lookups = {"p": spark.createDataFrame([("a",), ("a",), (None,)], "p string"), "d": spark.createDataFrame([("X",)], "d string")}
    assert {tuple(r) for r in G.orphan_keys(rows, lookups, "amount").collect()} == {("p", "b", 2, 2.0), ("p", "c", 1, None), ("d", "x", 2, None)}


def test_orphan_keys_add_up_to_facts_without_surrogate_key(spark, sf001):
    fact = gold.gold_fact_visits(spark, sf001)
    missing = {key: fact.where(F.col(key).isNotNull() & F.col(sk).isNull()).count() for key, sk in (("patient_id", "patients_sk"), ("dept_code", "departments_sk"))}
    found = gold.orphan_keys(spark, sf001).groupBy("source_column").sum("visit_count")
    assert {r[0]: r[1] for r in found.collect()} == {k: n for k, n in missing.items() if n}
