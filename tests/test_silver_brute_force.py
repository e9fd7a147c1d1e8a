"""clean_visits_silver against a plain-Python re-implementation of the cleaning rules."""

import hashlib
import os
import re

import pandas as pd

from mizan.plans import cleaning
from mizan.tables import VISIT_COLUMNS
from tests.test_parsers_brute_force import _amount, _date, _flag, _fraction
from tests.test_profile_brute_force import NULLS, _norm

HINT = re.compile("[ÃÂØÙÚ]{2,}")
ARABIC = re.compile("[؀-ۿݐ-ݿࢠ-ࣿ]")


def _ratio(s):
    letters = [c for c in s if not c.isspace()]
    return sum(1 for c in letters if ARABIC.match(c)) / len(letters) if letters else 0.0


def _repair(v):
    if v is None or not HINT.search(v):
        return v
    cand = "".join(c for c in v if ord(c) <= 0xFF).encode("latin-1").decode("cp1256", errors="ignore")
    return cand if _ratio(cand) > _ratio(v) else v


KIND = {"visit_date": "date", "total_amount": "amount", "discount_pct": "fraction", "insured": "flag"}


def _clean(v, col):
    r = _repair(v)
    n = _norm(r)
    if v is None or n.lower() in NULLS:
        return None
    kind = KIND.get(col, "text")
    if kind == "date":
        return _date(n)
    if kind == "amount":
        a = _amount(n)
        return None if a is None else float(a)
    if kind == "fraction":
        return _fraction(n)
    if kind == "flag":
        return _flag(n)
    return n


def _text(x, col):
    kind = KIND.get(col, "text")
    if x is None:
        return "\x00"
    if kind in ("amount", "fraction"):
        return format(round(x, 6), ".6f")
    if kind == "date":
        return x.isoformat()
    if kind == "flag":
        return "true" if x else "false"
    return x


def test_clean_visits_brute_force(spark, sf01):
    raw = pd.read_parquet(os.path.join(sf01, "visit_rows.parquet")).drop_duplicates(["source_file_id", "source_row"])
    raw = raw.astype(object).where(raw.notna(), None)
    kept = {}
    for r in raw.itertuples(index=False):
        values = tuple(_clean(getattr(r, c), c) for c in VISIT_COLUMNS)
        h = hashlib.sha1("".join(_text(x, c) + "\x1f" for x, c in zip(values, VISIT_COLUMNS)).encode()).hexdigest()
        pos = (r.source_file_id, r.source_row)
        if h not in kept or pos < kept[h][0]:
            kept[h] = (pos, values)
    got = {r["_clean_record_hash"]: ((r["_source_file_id"], r["_source_row_number"]), tuple(r[c] for c in VISIT_COLUMNS))
           for r in cleaning.clean_visits_silver(spark, sf01).collect()}
    assert got.keys() == kept.keys()
    for h, (pos, values) in kept.items():
        gpos, gvalues = got[h]
        assert gpos == pos
        for c, a, b in zip(VISIT_COLUMNS, gvalues, values):
            assert (a == b) or (isinstance(a, float) and b is not None and abs(a - b) < 1e-9), (c, a, b)


PATIENT_KIND = {"birth_date": "date", "registered_on": "date", "national_id": "digits"}


def _clean_patient(v, col):
    n = _norm(_repair(v))
    if v is None or n.lower() in NULLS:
        return None
    kind = PATIENT_KIND.get(col, "text")
    if kind == "date":
        return _date(n)
    if kind == "digits":
        return int(n) if re.fullmatch("[0-9]+", n) and int(n) < 2 ** 63 else None
    return n


def test_clean_patients_brute_force(spark, sf01):
    from mizan.tables import PATIENT_COLUMNS
    raw = pd.read_parquet(os.path.join(sf01, "patient_rows.parquet")).drop_duplicates(["source_file_id", "source_row"])
    raw = raw.astype(object).where(raw.notna(), None)
    kept = {}
    for r in raw.itertuples(index=False):
        values = tuple(_clean_patient(getattr(r, c), c) for c in PATIENT_COLUMNS)
        text = "".join(("\x00" if x is None else x.isoformat() if hasattr(x, "isoformat") else str(x)) + "\x1f"
                       for x in values)
        h = hashlib.sha1(text.encode()).hexdigest()
        pos = (r.source_file_id, r.source_row)
        if h not in kept or pos < kept[h][0]:
            kept[h] = (pos, values)
    got = {r["_clean_record_hash"]: ((r["_source_file_id"], r["_source_row_number"]),
                                     tuple(r[c] for c in PATIENT_COLUMNS))
           for r in cleaning.clean_patients_silver(spark, sf01).collect()}
    assert got == kept
