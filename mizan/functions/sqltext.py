"""The text, parsing and cleaning rules as Spark SQL expression text.

Building a deep expression tree through the Python Column API costs one
round trip to the JVM per node; a cleaned table of ten columns needs
thousands. The same rules written as SQL text are handed to ``F.expr`` once
per output column and parsed inside the JVM. Results are identical to the
Column functions in ``text`` and ``parsing`` (the tests compare them).
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from mizan.functions import parsing as P
from mizan.functions import text as T

NORMALIZE_FUNCTION = "mizan_normalize"
REPAIR_FUNCTION = "mizan_repair_normalize"
FORMS_FUNCTION = "mizan_text_forms"
_registered: set[int] = set()


def _normalize_function(for_identifier: bool, fold_taa: bool) -> str:
    return NORMALIZE_FUNCTION + "_identifier" * for_identifier + "_taa" * fold_taa


def ensure_functions(spark: SparkSession) -> None:
    """Register the functions for texts beyond ASCII for SQL use (once per session)."""
    key = id(spark)
    if key not in _registered:
        for flags in product((False, True), repeat=2):
            spark.udf.register(_normalize_function(*flags), T.normalizer(*flags))
        spark.udf.register(REPAIR_FUNCTION, T.normalizer(repair=True))
        spark.udf.register(FORMS_FUNCTION, T.text_forms)
        _registered.add(key)


def lit(s: str) -> str:
    """A raw SQL string literal holding ``s`` exactly."""
    if "'" not in s:
        return "r'" + s + "'"
    if '"' not in s:
        return 'r"' + s + '"'
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def in_list(values: list[str]) -> str:
    return "(" + ", ".join(lit(v) for v in values) + ")"


# -- text ---------------------------------------------------------------------

def beyond_ascii(x: str) -> str:
    return f"(octet_length({x}) > length({x}))"


def normalize_text(x: str, for_identifier: bool = False, fold_taa: bool = False) -> str:
    return _normal_form(x, _normalize_function(for_identifier, fold_taa))


def repair_and_normalize(x: str) -> str:
    """The normal form of a text after ``repair_mojibake``."""
    return _normal_form(x, REPAIR_FUNCTION)


def _normal_form(x: str, function: str) -> str:
    other = f"{function}(CASE WHEN {beyond_ascii(x)} THEN {x} END)"
    return f"coalesce({other}, trim(regexp_replace({x}, {lit(T.WS_RUNS_ASCII)}, ' ')), '')"


def strip_ws(x: str) -> str:
    at_edge = f"(substring({x}, 1, 1) RLIKE {lit(T.WS_CLASS)} OR substring({x}, -1, 1) RLIKE {lit(T.WS_CLASS)})"
    stripped = f"regexp_replace({x}, {lit('^' + T.WS_CLASS + '+|' + T.WS_CLASS + '+$')}, '')"
    return f"CASE WHEN {at_edge} THEN {stripped} ELSE {x} END"


def _share(x: str, klass: str) -> str:
    n = f"length(regexp_replace(replace({x}, ' ', ''), {lit(T.WS_FAST + '+')}, ''))"
    count = f"(length({x}) - length(regexp_replace({x}, {lit(klass + '+')}, '')))"
    return f"CASE WHEN coalesce({n}, 0) = 0 THEN 0.0D ELSE CAST({count} AS DOUBLE) / {n} END"


def arabic_ratio(x: str) -> str:
    return f"CASE WHEN {beyond_ascii(x)} THEN {_share(x, T.ARABIC_CLASS)} ELSE 0.0D END"


def english_ratio(x: str) -> str:
    return _share(x, T.ENGLISH_CLASS)


def looks_broken_arabic(x: str) -> str:
    return f"coalesce({beyond_ascii(x)} AND {x} RLIKE {lit(T.MOJIBAKE_HINT)}, false)"


def recode_cp1256(x: str) -> str:
    return f"translate(regexp_replace({x}, {lit('[^\\u0000-\\u00FF]')}, ''), {lit(T.LATIN1_HIGH)}, {lit(T.CP1256_HIGH)})"


# -- parsing ------------------------------------------------------------------

def _is_one_of(norm: str, tokens: list[str]) -> str:
    return f"(length({norm}) <= {max(map(len, tokens))} AND lower({norm}) IN {in_list(tokens)})"


def null_like(norm: str) -> str:
    return _is_one_of(norm, P.NULL_TOKENS)


def parse_boolean(norm: str) -> str:
    return f"CASE WHEN {_is_one_of(norm, P.TRUE_TOKENS)} THEN true WHEN {_is_one_of(norm, P.FALSE_TOKENS)} THEN false END"


_PARENS = "^\\((.+)\\)$"
_SPACES_APOSTROPHES = "[ ']"


def number_text(norm: str) -> str:
    s0 = f"CASE WHEN NOT ({norm} RLIKE {lit(P.NUMBER_CHARS)}) THEN trim(regexp_replace({norm}, {lit(P.CURRENCY_RE)}, '')) END"
    s1 = f"regexp_replace({s0}, {lit(_PARENS)}, '-$1')"
    s = f"regexp_replace({s1}, {lit(_SPACES_APOSTROPHES)}, '')"
    return f"replace(regexp_replace({s}, {lit(P.DECIMAL_COMMA)}, '$1.$2'), ',', '')"


def _drop_pct(s: str) -> str:
    return f"regexp_replace({s}, '%$', '')"


def amount_from_numtext(nt: str) -> str:
    s = _drop_pct(nt)
    return (f"CASE WHEN {s} RLIKE {lit(P.NUMBER_RE)} THEN "
            f"try_cast(round(try_cast({s} AS DECIMAL(38,10)), 6) AS DECIMAL(20,6)) END")


def percentage_from_numtext(nt: str) -> str:
    n = f"CAST({amount_from_numtext(nt)} AS DOUBLE)"
    return (f"CASE WHEN {n} IS NULL THEN CAST(NULL AS DOUBLE) "
            f"WHEN endswith({nt}, '%') OR {n} > 1 THEN {n} / 100.0D ELSE {n} END")


def looks_number(norm: str) -> str:
    return f"({_drop_pct(number_text(norm))} RLIKE {lit(P.NUMBER_RE)})"


def _make_date(y: str, m: str, d: str) -> str:
    return (f"CAST(try_make_timestamp_ntz(try_cast({y} AS INT), try_cast({m} AS INT), try_cast({d} AS INT), "
            f"0, 0, 0) AS DATE)")


def _month_alternation() -> str:
    return "(" + "|".join(n for n, _ in sorted(P.ARABIC_MONTHS, key=lambda kv: -len(kv[0]))) + ")"


def _month_number(name: str) -> str:
    return "map(" + ", ".join(f"{lit(n)}, {num}" for n, num in P.ARABIC_MONTHS) + f")[{name}]"


def _may_hold_month_date(norm: str) -> str:
    return f"({norm} RLIKE {lit('[\\u0621-\\u064A]')} AND {norm} RLIKE {lit('[0-9]{4}')})"


def arabic_month_date(norm: str) -> str:
    t = f"lower({norm})"
    name = f"regexp_extract({t}, {lit(P._NB + _month_alternation() + P._NA)}, 1)"
    year = f"regexp_extract({t}, {lit(P._NB + '([0-9]{4})' + P._NA)}, 1)"
    day = f"regexp_extract({t}, {lit(P._NB + '(0?[1-9]|[12][0-9]|3[01])' + P._NA)}, 1)"
    return f"CASE WHEN {name} <> '' AND {year} <> '' AND {day} <> '' THEN {_make_date(year, _month_number(name), day)} END"


def parse_date(norm: str) -> str:
    def ex(pat: str, i: int) -> str:
        return f"regexp_extract({norm}, {lit(pat)}, {i})"
    ymd = _make_date(ex(P.YMD_RE, 1), ex(P.YMD_RE, 2), ex(P.YMD_RE, 3))
    compact = _make_date(ex(P.COMPACT_RE, 1), ex(P.COMPACT_RE, 2), ex(P.COMPACT_RE, 3))
    a, b = f"try_cast({ex(P.ABY_RE, 1)} AS INT)", f"try_cast({ex(P.ABY_RE, 2)} AS INT)"
    y = ex(P.ABY_RE, 3)
    aby = f"CASE WHEN {b} > 12 AND {a} <= 12 THEN {_make_date(y, a, b)} ELSE {_make_date(y, b, a)} END"
    return (f"CASE WHEN {norm} RLIKE {lit(P.YMD_RE)} THEN {ymd} "
            f"WHEN {norm} RLIKE {lit(P.COMPACT_RE)} THEN {compact} "
            f"WHEN {norm} RLIKE {lit(P.ABY_RE)} THEN {aby} "
            f"WHEN {_may_hold_month_date(norm)} THEN {arabic_month_date(norm)} END")


def looks_date(norm: str) -> str:
    return (f"({norm} RLIKE {lit(P.DATE_SHAPE_RE)} OR ({_may_hold_month_date(norm)} AND "
            f"{arabic_month_date(norm)} IS NOT NULL))")


def expr(sql: str) -> Column:
    return F.expr(sql)


# -- cleaning -----------------------------------------------------------------

SQL_TYPES = {"text": "STRING", "date": "DATE", "amount": "DOUBLE", "fraction": "DOUBLE", "flag": "BOOLEAN",
             "digits": "BIGINT"}


def convert(norm: str, kind: str, numtext: str | None = None) -> str:
    """Typed value of a normalised, non-null-like text; NULL when it fails."""
    nt = numtext or number_text(norm)
    return {
        "text": norm,
        "date": parse_date(norm),
        "amount": f"CAST({amount_from_numtext(nt)} AS DOUBLE)",
        "fraction": percentage_from_numtext(nt),
        "flag": parse_boolean(norm),
        "digits": f"CASE WHEN {norm} RLIKE '^[0-9]+$' THEN try_cast({norm} AS BIGINT) END",
    }[kind]


def hash_text(x: str, kind: str) -> str:
    """Canonical text of a cleaned value inside the clean record hash."""
    if kind in ("amount", "fraction"):
        return f"CAST(CAST({x} AS DECIMAL(20,6)) AS STRING)"
    if kind == "date":
        return f"date_format({x}, 'yyyy-MM-dd')"
    if kind == "flag":
        return f"CASE WHEN {x} THEN 'true' WHEN NOT {x} THEN 'false' END"
    return f"CAST({x} AS STRING)"


def record_hash(texts: list[str]) -> str:
    """SHA-1 over each text (chr(0) for NULL) followed by chr(31)."""
    parts = ", ".join(f"coalesce({t}, chr(0)), chr(31)" for t in texts)
    return f"sha1(CAST(concat({parts}) AS BINARY))"
