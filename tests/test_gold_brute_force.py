"""Gold dimension, fact and department revenue recomputed with pandas from Silver."""

import math

import pandas as pd

from mizan.plans import cleaning, gold


def test_gold_against_pandas(spark, sf01):
    pats = cleaning.silver_patients_table(spark, sf01).toPandas()
    visits = cleaning.silver_visits_table(spark, sf01).toPandas()
    depts = pd.read_parquet(f"{sf01}/departments.parquet")
    dim = gold.gold_dim_patients(spark, sf01).toPandas()

    g = pats.groupby("patient_id", dropna=False)
    first = g["_silver_id"].min().sort_values()
    want_sk = {k: i + 1 for i, k in enumerate(first.index)}
    got_sk = dict(zip(dim["patient_id"], dim["patients_sk"]))
    assert {(None if isinstance(k, float) and math.isnan(k) else k): v for k, v in want_sk.items()} == got_sk
    names = g["patient_name"].agg(lambda s: max((x for x in s if isinstance(x, str)), default=None))
    assert dict(zip(dim["patient_id"], dim["patient_name"])) == {
        (None if isinstance(k, float) and math.isnan(k) else k): v
        for k, v in names.items()}

    fact = gold.gold_fact_visits(spark, sf01).toPandas()
    assert len(fact) == len(visits)
    sk = {k: v for k, v in got_sk.items() if k is not None}
    want = visits["patient_id"].map(sk)
    got = fact.set_index(["_source_file_id", "_source_row_number"])["patients_sk"]
    w = pd.Series(want.values, index=pd.MultiIndex.from_frame(visits[["_source_file_id", "_source_row_number"]]))
    assert (got.reindex(w.index).fillna(-1) == w.fillna(-1)).all()

    rev = gold.department_revenue(spark, sf01).toPandas()
    known = set(depts["dept_code"])
    grouped = visits.assign(d=visits["dept_code"].where(visits["dept_code"].isin(known))).groupby(
        "d", dropna=False)["total_amount"].agg(["size", "sum"])
    got_rev = {(None if r.dept_code is None else r.dept_code): (r.visit_count, r.total_revenue) for r in rev.itertuples()}
    for k, row in grouped.iterrows():
        key = None if isinstance(k, float) and math.isnan(k) else k
        count, total = got_rev[key]
        assert count == row["size"] and abs((total or 0.0) - row["sum"]) < 1e-6
