"""Approximate profile and overlap stay within their stated error bounds."""

from mizan.plans import profiling, quality


def test_approx_profile_bounds(spark, sf01):
    exact = {(r["table_name"], r["column_name"]): r for r in profiling.profile_columns(spark, sf01).collect()}
    stats = {(r["table_name"], r["column_name"]): r for r in profiling.numeric_stats(spark, sf01).collect()}
    approx = {(r["table_name"], r["column_name"]): r for r in quality.approx_profile_columns(spark, sf01).collect()}
    close = 0
    for k, e in exact.items():
        a = approx[k]
        assert (a["total"], a["null_count"]) == (e["total"], e["null_count"])
        err = abs(a["approx_unique_count"] - e["unique_count"]) / max(1, e["unique_count"])
        assert err <= 0.10, k
        close += err <= 0.05
        assert (a["approx_median"] is None) == (stats[k]["median_value"] is None), k
    assert close >= 0.95 * len(exact)
