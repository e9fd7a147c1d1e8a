"""Jobs that write tables: what is stored equals what they return or derive from."""

import pytest
from mizan.plans import gold, pipeline, quality
from mizan.warehouse import new_warehouse


def test_landed_rows_keep_their_batch(spark):
    wh = new_warehouse(spark, "test")
    rows = [("b_1", 1), ("b_1", 2), (None, 3), ("007", 4)]
    stored = wh.land(spark.createDataFrame(rows, "batch_id string, n int"), "bronze", "t")
    assert sorted(map(tuple, stored.collect()), key=lambda r: r[1]) == rows


def test_rerun_replaces_only_its_batch(spark):
    wh = new_warehouse(spark, "test")
    wh.land(spark.createDataFrame([("b_1", 1), ("b_2", 2)], "batch_id string, n int"), "bronze", "t")
    stored = wh.land(spark.createDataFrame([("b_2", 5)], "batch_id string, n int"), "bronze", "t")
    assert sorted(map(tuple, stored.collect())) == [("b_1", 1), ("b_2", 5)]


def test_gold_holds_only_allowed_batches(spark, sf001):
    counts = {r["table_name"]: r["row_count"] for r in pipeline.run_gold(spark, sf001).collect()}
    allowed = gold.allowed_batches(spark, sf001).withColumnRenamed("batch_id", "_batch_id")
    visits = gold.gold_fact_visits(spark, sf001).join(allowed, "_batch_id", "left_semi").count()
    assert counts["gold_fact_visits"] == counts["gold_v_visits_flat"] == visits
    flat = {r["table_name"]: r["row_count"] for r in pipeline.gold_flat_copies(spark, sf001).collect()}
    assert flat["gold_visits"] == visits


def test_sample_has_the_exact_size(spark, sf001):
    rows = quality.sampled_profile(spark, sf001, max_rows=100).collect()
    assert {r["sample_rows"] for r in rows} == {100}


def test_run_reports_all_findings(spark, sf001):
    rows = {(r["stage"], r["table_name"]): r["rows"] for r in pipeline.run_until_approval(spark, sf001).collect()}
    assert rows["quality", None] == quality.all_findings(spark, sf001).count()
