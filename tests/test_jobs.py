"""Jobs over the test tables, compared with reference SQL or with their laws."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from mizan.plans import catalog, cleaning, gold, profiling


def _duck(base, sql):
    con = duckdb.connect()
    for f in os.listdir(base):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(base, f)}')")
    return con.execute(sql).fetchall()


def _norm(rows):
    return sorted(tuple(None if v is None else (round(v, 6) if isinstance(v, float) else v) for v in r) for r in rows)


@pytest.mark.parametrize("job, sql", [
    (profiling.record_hashes, profiling.RECORD_HASHES_SQL),
    (catalog.register_uploads, catalog.REGISTER_UPLOADS_SQL),
    (catalog.recent_batches, catalog.RECENT_BATCHES_SQL),
    (gold.apply_decisions, gold.APPLY_DECISIONS_SQL),
    (gold.approval_gate, gold.APPROVAL_GATE_SQL),
    (gold.bi_relationships, gold.BI_RELATIONSHIPS_SQL),
    (catalog.lineage_edges, catalog.LINEAGE_EDGES_SQL),
])
def test_matches_reference_sql(spark, sf01, job, sql):
    got = [tuple(r) for r in job(spark, sf01).collect()]
    assert _norm(got) == _norm(_duck(sf01, sql))


def test_silver_laws(spark, sf001):
    bronze = profiling.bronze_visits(spark, sf001)
    silver = cleaning.clean_visits_silver(spark, sf001)
    assert bronze.count() == bronze.select("_source_file_id", "_source_row_number").distinct().count()
    assert silver.select("_clean_record_hash").distinct().count() == silver.count()
    assert silver.where((F.col("discount_pct") < 0) | (F.col("discount_pct") > 1)).count() == 0
    dups = cleaning.dedup_keep_first(spark, sf001).agg(F.sum("copies")).first()[0] or 0
    assert bronze.count() - silver.count() == dups


def test_gold_fact_does_not_fan_out(spark, sf001):
    fact = gold.gold_fact_visits(spark, sf001)
    dim = gold.gold_dim_patients(spark, sf001)
    assert fact.count() == cleaning.clean_visits_silver(spark, sf001).count()
    assert dim.select("patient_id").distinct().count() == dim.count()
    sks = [r[0] for r in dim.select("patients_sk").collect()]
    assert sorted(sks) == list(range(1, len(sks) + 1))


def test_monthly_trend_is_total(spark, sf001):
    fact = gold.gold_fact_visits(spark, sf001)
    trend = gold.monthly_trend(spark, sf001)
    assert trend.agg(F.sum("visit_count")).first()[0] == fact.where(F.col("visit_date").isNotNull()).count()
