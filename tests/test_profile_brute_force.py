"""profile_columns against a plain-Python re-implementation of its rules."""

import os
import re
import unicodedata

import pandas as pd

from mizan.plans import profiling
from mizan.tables import PATIENT_COLUMNS, VISIT_COLUMNS

WS = "".join(chr(c) for c in range(0x10000) if chr(c).isspace())
_MARKS = [chr(c) for c in [*range(0x200B, 0x2010), *range(0x202A, 0x202F), *range(0x2066, 0x206A), 0xFEFF]]
_DIACRITICS = [chr(c) for c in [*range(0x064B, 0x0660), 0x0670, 0x0640]]
_TABLE = str.maketrans({
    **{c: None for c in _MARKS + _DIACRITICS},
    "أ": "ا", "إ": "ا", "آ": "ا", "ٱ": "ا", "ى": "ي", "ؤ": "و", "ئ": "ي",
    **{d: str(i) for i, d in enumerate("٠١٢٣٤٥٦٧٨٩")}, **{d: str(i) for i, d in enumerate("۰۱۲۳۴۵۶۷۸۹")},
    "،": ",", "؛": ";", "؟": "?", "٪": "%", "٫": ".", "٬": ",",
})
NULLS = {"", "null", "none", "n/a", "na", "n.a", "-", "--", "غير متوفر", "لا يوجد", "غير محدد", "غ.م", "غ م", "nan",
         "nat", "missing", "?"}


def _norm(v):
    if v is None:
        return ""
    s = unicodedata.normalize("NFKC", v).translate(_TABLE)
    return re.sub("[" + re.escape(WS) + "]+", " ", s).strip(" ")


def _expected(base):
    out = {}
    for table, cols in (("visit_rows", VISIT_COLUMNS), ("patient_rows", PATIENT_COLUMNS)):
        df = pd.read_parquet(os.path.join(base, f"{table}.parquet"))
        for c in cols:
            vals = [None if pd.isna(v) else v for v in df[c]]
            others = [v for v in vals if v is not None and _norm(v).lower() not in NULLS]
            out[(table, c)] = (len(vals), len(vals) - len(others),
                               sum(1 for v in vals if v is not None and v.strip(WS) == ""), len(set(others)),
                               min(others) if others else None, max(others) if others else None)
    return out


def test_profile_columns_brute_force(spark, sf01):
    want = _expected(sf01)
    got = {(r["table_name"], r["column_name"]): (r["total"], r["null_count"], r["empty_string_count"],
                                                 r["unique_count"], r["min_value"], r["max_value"])
           for r in profiling.profile_columns(spark, sf01).collect()}
    assert got == want
