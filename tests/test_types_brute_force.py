"""physical_types against a plain-Python re-implementation of its rules."""

import datetime as dt
import os
import re

import pandas as pd

from mizan.plans import profiling
from mizan.tables import PATIENT_COLUMNS, VISIT_COLUMNS
from tests.test_parsers_brute_force import MONTHS, WORD, _flag, _number_text
from tests.test_profile_brute_force import NULLS, WS, _norm


def _is_number(n):
    return re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", re.sub("%$", "", _number_text(n))) is not None


def _month_date(n):
    t = n.lower()
    name = re.search(WORD.format("(" + "|".join(sorted(MONTHS, key=len, reverse=True)) + ")"), t)
    year = re.search(WORD.format("([0-9]{4})"), t)
    day = re.search(WORD.format("(0?[1-9]|[12][0-9]|3[01])"), t)
    if not (name and year and day):
        return False
    try:
        dt.date(int(year[1]), MONTHS[name[1]], int(day[1]))
        return True
    except ValueError:
        return False


def _is_date(n):
    shape = r"[0-9]{1,4}[/.-][0-9]{1,2}[/.-][0-9]{1,4}( [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?)?"
    return re.fullmatch(shape, n) is not None or _month_date(n)


def _classes(values):
    out = []
    for v in values:
        n = _norm(v)
        if n.lower() in ("0", "1"):
            out.append("01")
        elif _flag(v) is not None:
            out.append("boolean")
        elif re.fullmatch(r"-?[0-9]+", v.strip(WS)):
            out.append("integer")
        elif _is_number(n):
            out.append("float")
        elif _is_date(n):
            out.append("date")
        else:
            out.append("string")
    only01 = not any(k in ("integer", "float") for k in out)
    return [("boolean" if only01 else "integer") if k == "01" else k for k in out]


def test_physical_types_brute_force(spark, sf01):
    want = {}
    for table, cols in (("visit_rows", VISIT_COLUMNS), ("patient_rows", PATIENT_COLUMNS)):
        df = pd.read_parquet(os.path.join(sf01, f"{table}.parquet")).sort_values(
            ["source_file_id", "source_row"], kind="stable")
        for c in cols:
            vals = [v for v in (None if pd.isna(x) else x for x in df[c])
                    if v is not None and _norm(v).lower() not in NULLS]
            cls = _classes(vals)
            counts, first = {}, {}
            for i, k in enumerate(cls):
                counts[k] = counts.get(k, 0) + 1
                first.setdefault(k, i)
            if not cls:
                want[(table, c)] = ("unknown", 0.0, {})
                continue
            win = min(counts, key=lambda k: (-counts[k], first[k]))
            ptype = ("decimal" if win == "integer" and counts.get("float") else
                     "text" if win == "string" and any(len(v) > 255 for v in vals) else win)
            want[(table, c)] = (ptype, counts[win] / len(cls), counts)
    for r in profiling.physical_types(spark, sf01).collect():
        ptype, conf, counts = want[(r["table_name"], r["column_name"])]
        got = {k: r[f"n_{k}"] for k in ("boolean", "integer", "float", "date", "string") if r[f"n_{k}"]}
        assert (r["physical_type"], got) == (ptype, counts)
        assert abs(r["confidence"] - conf) < 1e-12
