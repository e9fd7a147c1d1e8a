"""Column meanings of small tables, worked out by hand."""

from mizan.plans import profiling
from mizan.tables import DEPARTMENT_COLUMNS, PATIENT_COLUMNS, VISIT_COLUMNS

# Values made up for the test, for columns whose names say nothing.
BY_VALUES = {"visit_no": ("https://site.example/{0}", "url"), "insured": ("yes", "boolean"),
             "gender": ("x{0}@mail.example", "email"), "registered_on": ("{0}/01/2024", "date")}


def test_names_decide_first_and_values_otherwise(spark, tmp_path):
    for table, columns in (("visit_rows", VISIT_COLUMNS), ("patient_rows", PATIENT_COLUMNS)):
        rows = [(1, i, *[BY_VALUES.get(c, ("v{0}",))[0].format(10 + i) for c in columns]) for i in range(1, 21)]
        schema = "source_file_id long, source_row int, " + ", ".join(f"{c} string" for c in columns)
        spark.createDataFrame(rows, schema).selectExpr("*", "timestamp'2024-01-01' exported_at").write.parquet(f"{tmp_path}/{table}.parquet")
    rows = [tuple(f"{c}{i}" for c in DEPARTMENT_COLUMNS) for i in range(3)]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in DEPARTMENT_COLUMNS)).write.parquet(f"{tmp_path}/departments.parquet")
    got = {r["column_name"]: r["semantic_type"] for r in profiling.semantic_types(spark, str(tmp_path)).collect() if r["table_name"] != "departments"}
    assert {c: got[c] for c in BY_VALUES} == {c: meaning for c, (_, meaning) in BY_VALUES.items()}
    assert (got["email"], got["visit_date"], got["status"], got["notes"], got["phone"]) == ("email", "date", "status", "description", "phone")
