from mizan.operators import profile as PR
from mizan.plans import profiling
from mizan.tables import DEPARTMENT_COLUMNS, PATIENT_COLUMNS, VISIT_COLUMNS


def test_each_table_is_classified_once(spark, tmp_path, monkeypatch):
    # made-up rows: every text column holds the same short value
    for name, columns, key in (("visit_rows", VISIT_COLUMNS, "1L source_file_id, 2L source_row, "),
                               ("patient_rows", PATIENT_COLUMNS, "1L source_file_id, 2L source_row, "),
                               ("departments", DEPARTMENT_COLUMNS, "")):
        spark.sql("SELECT " + key + ", ".join(f"'x' {c}" for c in columns)).write.parquet(f"{tmp_path}/{name}.parquet")
    counted = []
    histogram = PR.value_histogram

    def noted(sources):
        counted.extend(s.table_name for s in sources)
        return histogram(sources)

    monkeypatch.setattr(PR, "value_histogram", noted)
    raw = profiling.classified_values(spark, str(tmp_path))
    every = profiling.classified_values(spark, str(tmp_path), with_departments=True)
    assert sorted(counted) == ["departments", "patient_rows", "visit_rows"]
    assert raw.count() == len(VISIT_COLUMNS) + len(PATIENT_COLUMNS)
    assert every.count() == raw.count() + len(DEPARTMENT_COLUMNS)
    assert {r[0] for r in every.select("cnt").distinct().collect()} == {1}
