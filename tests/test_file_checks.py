"""Findings of small uploaded files, worked out by hand. The files are made up for the test."""

from mizan.functions.reserved_words import RESERVED
from mizan.plans.file_checks import check_files


def test_findings_of_files_of_any_layout(spark):
    csv = ["Order,note,note", *["1,a,x  y"] * 2, "2, b,", "3,c,z"]
    json = ['{"id": 1, "a": {"key": "v"}}', '{"key": "w", "id": 2}']
    sheet = [["name", "KEY "], ["first", ""], ["second", None]]
    got = check_files(
        spark.createDataFrame([(1, i + 1, t) for i, t in enumerate(csv)] + [(2, 1, "only,header")], "file_id long, line_no int, line string"),
        spark.createDataFrame([(3, i + 1, t) for i, t in enumerate(json)], "file_id long, line_no int, body string"),
        spark.createDataFrame([(4, "s/1", i, c) for i, c in enumerate(sheet)] + [(4, "empty", 0, ["title"])],
                              "file_id long, sheet_name string, row_idx int, cells array<string>"))
    found = {(r.source, r.sheet_name, r.ordinal, r.header_name, r.issue_type, r.severity, r.affected_rows, r.affected_percentage) for r in got.collect()}
    assert found == {
        ("csv", None, 1, "Order", "RESERVED_WORD_COLUMN", "Info", 0, 0.0),
        ("csv", None, 2, "note", "LEADING_TRAILING_SPACES", "Low", 1, 25.0),
        ("csv", None, 3, "note", "MISSING_VALUES", "Medium", 1, 25.0),
        ("csv", None, 3, "note", "REPEATED_SPACES", "Low", 2, 50.0),
        ("csv", None, None, None, "DUPLICATE_ROWS", "Medium", 1, 25.0),
        ("json", None, 2, "a.key", "HIGH_NULL_PERCENT", "High", 1, 50.0),
        ("json", None, 3, "key", "HIGH_NULL_PERCENT", "High", 1, 50.0),
        ("json", None, 3, "key", "RESERVED_WORD_COLUMN", "Info", 0, 0.0),
        ("sheet", "s/1", 2, "KEY ", "HIGH_NULL_PERCENT", "Critical", 2, 100.0),
        ("sheet", "s/1", 2, "KEY ", "EMPTY_STRINGS", "Low", 1, 50.0),
    }


def test_reserved_words():
    assert {"order", "bigint", "day_microsecond", "utc_date", "tinytext", "year_month"} <= RESERVED
    assert len(RESERVED) > 200 and not {"name", "date", "status", "notes"} & RESERVED
