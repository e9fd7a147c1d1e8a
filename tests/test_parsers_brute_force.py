"""parse_amounts / parse_percentages / parse_dates / parse_booleans against a
plain-Python re-implementation of their rules, on every visit row."""

import datetime as dt
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

from mizan.plans import profiling
from tests.test_profile_brute_force import NULLS, _norm

CURRENCY = re.compile(r"(USD|EUR|SAR|AED|EGP|JOD|KWD|QAR|BHD|OMR|ر\.س|ر\.ع|د\.ك|ج\.م|د\.ا|\$|€|£|¥)", re.I)
MONTHS = {"يناير": 1, "فبراير": 2, "مارس": 3, "ابريل": 4, "مايو": 5, "يونيو": 6, "يوليو": 7, "اغسطس": 8,
          "سبتمبر": 9, "اكتوبر": 10, "نوفمبر": 11, "ديسمبر": 12, "كانون الثاني": 1, "شباط": 2, "اذار": 3,
          "نيسان": 4, "ايار": 5, "حزيران": 6, "تموز": 7, "اب": 8, "ايلول": 9, "تشرين الاول": 10,
          "تشرين الثاني": 11, "كانون الاول": 12}
WORD = r"(?<![^\W\d_]|\d){}(?![^\W\d_]|\d)"
TIME = r"([ T][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}(\.[0-9]+)?)?)?"


def _null(v):
    return v is None or _norm(v).lower() in NULLS


def _number_text(n):
    """A single comma before at most two characters marks decimals; any other comma groups digits."""
    bare = re.sub("[ ']", "", re.sub(r"^\((.+)\)$", r"-\1", CURRENCY.sub("", n).strip(" ")))
    return re.sub(r"^([^,.]*),([^,.]{0,2})$", r"\1.\2", bare).replace(",", "")


def _amount(v):
    if _null(v):
        return None
    s = re.sub("%$", "", _number_text(_norm(v)))
    if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", s):
        return Decimal(s).quantize(Decimal("0.000001"), ROUND_HALF_UP)
    return None


def _fraction(v):
    a = _amount(v)
    if a is None:
        return None
    return float(a) / 100 if _number_text(_norm(v)).endswith("%") or float(a) > 1 else float(a)


def _date(v):
    if _null(v):
        return None
    n = _norm(v)

    def mk(y, m, d):
        try:
            return dt.date(int(y), int(m), int(d))
        except ValueError:
            return None

    for pat, order in ((r"([0-9]{4})[/.-]([0-9]{1,2})[/.-]([0-9]{1,2})" + TIME, "ymd"),
                       (r"([0-9]{4})([0-9]{2})([0-9]{2})", "ymd"),
                       (r"([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4})" + TIME, "aby")):
        m = re.fullmatch(pat, n)
        if m and order == "ymd":
            return mk(m[1], m[2], m[3])
        if m:
            a, b = int(m[1]), int(m[2])
            return mk(m[3], a, b) if b > 12 and a <= 12 else mk(m[3], b, a)
    t = n.lower()
    name = re.search(WORD.format("(" + "|".join(sorted(MONTHS, key=len, reverse=True)) + ")"), t)
    year = re.search(WORD.format("([0-9]{4})"), t)
    day = re.search(WORD.format("(0?[1-9]|[12][0-9]|3[01])"), t)
    return mk(year[1], MONTHS[name[1]], day[1]) if name and year and day else None


def _flag(v):
    t = _norm(v).lower() if v is not None else None
    if t in {"true", "t", "yes", "y", "1", "نعم", "ايجابي", "صح", "صحيح"}:
        return True
    if t in {"false", "f", "no", "n", "0", "لا", "سلبي", "خاطي", "غير صحيح"}:
        return False
    return None


def test_parsers_brute_force(spark, sf01):
    raw = pd.read_parquet(os.path.join(sf01, "visit_rows.parquet")).drop_duplicates(["source_file_id", "source_row"])
    raw = raw.astype(object).where(raw.notna(), None)
    want = {(r.source_file_id, r.source_row): (_amount(r.total_amount), _fraction(r.discount_pct),
                                                _date(r.visit_date), _flag(r.insured))
            for r in raw.itertuples(index=False)}
    a = {(r[0], r[1]): r["amount"] for r in profiling.parse_amounts(spark, sf01).collect()}
    p = {(r[0], r[1]): r["fraction"] for r in profiling.parse_percentages(spark, sf01).collect()}
    d = {(r[0], r[1]): r["visit_day"] for r in profiling.parse_dates(spark, sf01).collect()}
    b = {(r[0], r[1]): r["insured_flag"] for r in profiling.parse_booleans(spark, sf01).collect()}
    for key, (amount, fraction, day, flag) in want.items():
        assert a[key] == amount, key
        assert (p[key] is None and fraction is None) or abs(p[key] - fraction) < 1e-12, key
        assert d[key] == day, key
        assert b[key] == flag, key
