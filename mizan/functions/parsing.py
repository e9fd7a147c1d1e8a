"""Parsers for dirty text: null tokens, numbers, percentages, dates, flags.

All parsers are pure Column expressions (regexes, ``translate`` and
``try_*`` casts), so they stay inside whole-stage codegen. Each takes the
raw text column and normalises it itself, or takes an already normalised
column through the ``*_norm`` variants to avoid normalising twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mizan.functions.text import normalize_text

# Null-like tokens, compared with lower(normalised value).
NULL_TOKENS = [
    "", "null", "none", "n/a", "na", "n.a", "-", "--",
    "غير متوفر", "لا يوجد", "غير محدد", "غ.م", "غ م",
    "nan", "nat", "missing", "?",
]

# Boolean words, in normalised form (hamza and alef variants folded).
TRUE_TOKENS = ["true", "t", "yes", "y", "1", "نعم", "ايجابي", "صح", "صحيح"]
FALSE_TOKENS = ["false", "f", "no", "n", "0", "لا", "سلبي", "خاطي", "غير صحيح"]

# Currency codes and signs removed before reading a number (any case);
# the Arabic abbreviations are in normalised form.
CURRENCY_TOKENS = [
    "USD", "EUR", "SAR", "AED", "EGP", "JOD", "KWD", "QAR", "BHD", "OMR",
    "ر.س", "ر.ع", "د.ك", "ج.م", "د.ا", "$", "€", "£", "¥",
]
CURRENCY_RE = "(?i)(" + "|".join(
    t.replace(".", "\\.").replace("$", "\\$") for t in CURRENCY_TOKENS
) + ")"

NUMBER_RE = "^-?[0-9]+(\\.[0-9]+)?$"
INT_RE = "^-?[0-9]+$"
# Digits as Python's \d sees the ones that occur here: ASCII, Arabic-Indic, Persian.
UDIGIT = "[0-9\\u0660-\\u0669\\u06F0-\\u06F9]"

# Arabic month names (Gregorian names, then Levantine names), normalised,
# with their month numbers.
ARABIC_MONTHS = [
    ("يناير", 1), ("فبراير", 2), ("مارس", 3), ("ابريل", 4), ("مايو", 5), ("يونيو", 6),
    ("يوليو", 7), ("اغسطس", 8), ("سبتمبر", 9), ("اكتوبر", 10), ("نوفمبر", 11), ("ديسمبر", 12),
    ("كانون الثاني", 1), ("شباط", 2), ("اذار", 3), ("نيسان", 4), ("ايار", 5), ("حزيران", 6),
    ("تموز", 7), ("اب", 8), ("ايلول", 9), ("تشرين الاول", 10), ("تشرين الثاني", 11),
    ("كانون الاول", 12),
]

DATE_SHAPE_RE = "^[0-9]{1,4}[/.-][0-9]{1,2}[/.-][0-9]{1,4}( [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?)?$"
TIME_TAIL = "([ T][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}(\\.[0-9]+)?)?)?"
YMD_RE = "^([0-9]{4})[/.-]([0-9]{1,2})[/.-]([0-9]{1,2})" + TIME_TAIL + "$"
COMPACT_RE = "^([0-9]{4})([0-9]{2})([0-9]{2})$"
ABY_RE = "^([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4})" + TIME_TAIL + "$"
# Word boundaries that also work next to Arabic letters.
_NB = "(?<![\\p{L}\\p{N}])"
_NA = "(?![\\p{L}\\p{N}])"


def _is_one_of(norm: Column, tokens: list[str]) -> Column:
    """Any-case match; texts longer than every token aren't lower-cased."""
    return (F.length(norm) <= max(map(len, tokens))) & F.lower(norm).isin(tokens)


def null_like_norm(norm: Column) -> Column:
    """True when an already normalised value is a null token."""
    return _is_one_of(norm, NULL_TOKENS)


def is_null_like(col: Column) -> Column:
    """NULL, or a null token after normalising (case-insensitive)."""
    return col.isNull() | null_like_norm(normalize_text(col))


def parse_boolean_norm(norm: Column) -> Column:
    return F.when(_is_one_of(norm, TRUE_TOKENS), F.lit(True)).when(_is_one_of(norm, FALSE_TOKENS), F.lit(False))


def parse_boolean(col: Column) -> Column:
    return parse_boolean_norm(normalize_text(col))


# Characters a number text may hold before canonicalisation: digits, signs,
# separators, parentheses, percent, spaces, apostrophes and the letters and
# signs of the currency tokens. Anything else rules a number out at once.
_CURRENCY_LETTERS = "".join(sorted({c for t in CURRENCY_TOKENS if t.isascii() and t.isalpha() for c in t + t.lower()}))
NUMBER_CHARS = "[^-+0-9.,'()% $€£¥" + _CURRENCY_LETTERS + "رسعدكجما]"
# One comma, no dot and at most two characters after it: a decimal comma. Other commas are thousands marks.
DECIMAL_COMMA = "^([^,.]*),([^,.]{0,2})$"


def number_text_norm(norm: Column) -> Column:
    """Canonical number text of a normalised value (may still end in '%').

    Currency removed, '(x)' to '-x', spaces and apostrophes removed, and the
    comma rules applied: with both ',' and '.', commas are thousands marks;
    with commas only, several commas are thousands marks, one comma is a
    decimal point when at most two characters follow it.
    """
    s = F.when(~norm.rlike(NUMBER_CHARS), F.trim(F.regexp_replace(norm, CURRENCY_RE, "")))
    s = F.regexp_replace(s, "^\\((.+)\\)$", "-$1")
    s = F.regexp_replace(s, "[ ']", "")
    return F.replace(F.regexp_replace(s, DECIMAL_COMMA, "$1.$2"), F.lit(","), F.lit(""))


def _drop_pct(s: Column) -> Column:
    return F.regexp_replace(s, "%$", "")


def looks_number_norm(norm: Column) -> Column:
    return _drop_pct(number_text_norm(norm)).rlike(NUMBER_RE)


def _amount_expr(s: Column) -> Column:
    d = s.try_cast("decimal(38,10)")
    return F.round(d, 6).try_cast("decimal(20,6)")


def parse_amount_from_numtext(numtext: Column) -> Column:
    """decimal(20,6) from canonical number text (see ``number_text_norm``)."""
    s = _drop_pct(numtext)
    return F.when(s.rlike(NUMBER_RE), _amount_expr(s))


def parse_amount_from_norm(norm: Column) -> Column:
    return parse_amount_from_numtext(number_text_norm(norm))


def parse_amount(col: Column) -> Column:
    return parse_amount_from_norm(normalize_text(col))


def looks_percentage_norm(norm: Column) -> Column:
    """Ends in '%' and the rest is a number."""
    return norm.endswith("%") & looks_number_norm(F.regexp_replace(norm, "%$", ""))


def parse_percentage_from_numtext(numtext: Column) -> Column:
    """Fraction: trailing '%' divides by 100; otherwise values above 1 do."""
    n = parse_amount_from_numtext(numtext).cast("double")
    explicit = numtext.endswith("%")
    return F.when(n.isNull(), F.lit(None).cast("double")).when(explicit | (n > 1), n / 100.0).otherwise(n)


def parse_percentage_from_norm(norm: Column) -> Column:
    return parse_percentage_from_numtext(number_text_norm(norm))


def parse_percentage(col: Column) -> Column:
    return parse_percentage_from_norm(normalize_text(col))


def _make_date(y: Column, m: Column, d: Column) -> Column:
    ts = F.try_make_timestamp_ntz(
        y.try_cast("int"), m.try_cast("int"), d.try_cast("int"), F.lit(0), F.lit(0), F.lit(0)
    )
    return ts.cast("date")


_MONTH_ALTERNATION = "(" + "|".join(
    name for name, _ in sorted(ARABIC_MONTHS, key=lambda kv: -len(kv[0]))
) + ")"


def _month_number(name: Column) -> Column:
    return F.create_map(*[F.lit(x) for n, num in ARABIC_MONTHS for x in (n, num)])[name]


def _arabic_month_date(norm: Column) -> Column:
    """Date from '<day> <Arabic month> <year>' style text, else NULL."""
    t = F.lower(norm)
    name = F.regexp_extract(t, _NB + _MONTH_ALTERNATION + _NA, 1)
    year = F.regexp_extract(t, _NB + "([0-9]{4})" + _NA, 1)
    day = F.regexp_extract(t, _NB + "(0?[1-9]|[12][0-9]|3[01])" + _NA, 1)
    return F.when((name != "") & (year != "") & (day != ""), _make_date(year, _month_number(name), day))


def _may_hold_arabic_month_date(norm: Column) -> Column:
    """Necessary conditions (Arabic letters and a 4-digit year), cheap to test first."""
    return norm.rlike("[\\u0621-\\u064A]") & norm.rlike("[0-9]{4}")


def arabic_month_hit(norm: Column) -> Column:
    return _may_hold_arabic_month_date(norm) & _arabic_month_date(norm).isNotNull()


def parse_date_from_norm(norm: Column) -> Column:
    """Calendar date from a normalised value, NULL unless day, month, year exist.

    Year-first text reads Y-M-D (a time part is dropped); eight digits read
    yyyyMMdd; other A?B?Y forms with a 4-digit year read day first, and month
    first only when B exceeds 12 and A does not; Arabic month names are read
    with a day and a 4-digit year. Impossible dates give NULL.
    """
    ymd = _make_date(
        F.regexp_extract(norm, YMD_RE, 1), F.regexp_extract(norm, YMD_RE, 2), F.regexp_extract(norm, YMD_RE, 3)
    )
    compact = _make_date(
        F.regexp_extract(norm, COMPACT_RE, 1), F.regexp_extract(norm, COMPACT_RE, 2),
        F.regexp_extract(norm, COMPACT_RE, 3),
    )
    a = F.regexp_extract(norm, ABY_RE, 1).try_cast("int")
    b = F.regexp_extract(norm, ABY_RE, 2).try_cast("int")
    y = F.regexp_extract(norm, ABY_RE, 3)
    month_first = (b > 12) & (a <= 12)
    aby = F.when(month_first, _make_date(y, a, b)).otherwise(_make_date(y, b, a))
    return (
        F.when(norm.rlike(YMD_RE), ymd)
        .when(norm.rlike(COMPACT_RE), compact)
        .when(norm.rlike(ABY_RE), aby)
        .when(_may_hold_arabic_month_date(norm), _arabic_month_date(norm))
    )


def parse_date(col: Column) -> Column:
    return parse_date_from_norm(normalize_text(col))


def looks_date_norm(norm: Column) -> Column:
    """Date-shaped text (digits and separators, optional time) or an Arabic-month date."""
    return norm.rlike(DATE_SHAPE_RE) | arabic_month_hit(norm)
