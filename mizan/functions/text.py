"""Text normalisation and script measures for mixed Arabic/English values.

Everything here returns a Spark ``Column``. Texts beyond ASCII are normalised
in an Arrow-batched pandas UDF: Unicode NFKC, which Spark lacks, and the
other steps with it, as a regular expression takes longer per character than
the way to Python and back. Plain ASCII never leaves the JVM.
"""

from __future__ import annotations

import re
import unicodedata
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, StringType, StructType


def _u(cp: int) -> str:
    """Java-regex escape for one BMP code point."""
    return "\\u%04X" % cp


def _char_class(codepoints: list[int]) -> str:
    """Compress sorted code points into a Java regex class body of ranges."""
    parts: list[str] = []
    run_start = prev = None
    for cp in sorted(codepoints):
        if run_start is None:
            run_start = prev = cp
            continue
        if cp == prev + 1:
            prev = cp
            continue
        parts.append(_u(run_start) if run_start == prev else f"{_u(run_start)}-{_u(prev)}")
        run_start = prev = cp
    if run_start is not None:
        parts.append(_u(run_start) if run_start == prev else f"{_u(run_start)}-{_u(prev)}")
    return "".join(parts)


# White space as Python's str.isspace() sees it (the definition the
# normalisation rules are written against).
WHITESPACE_CODEPOINTS = [cp for cp in range(0x10000) if chr(cp).isspace()]
WS_CLASS = "[" + _char_class(WHITESPACE_CODEPOINTS) + "]"
_IS_WHITE = np.isin(np.arange(0x10000), WHITESPACE_CODEPOINTS)
NON_WS_CLASS = "[^" + _char_class(WHITESPACE_CODEPOINTS) + "]"
# The same characters for scans of long texts: a class of many ranges is tried range by range for
# every character, so one intersection rules out ASCII and Arabic letters first.
WS_FAST = "[[^\\u0021-\\u0084]&&[^\\u00A1-\\u167F]&&" + WS_CLASS + "]"
WS_ASCII = "[\\x09\\x0A\\x0B\\x0C\\x0D\\x1C\\x1D\\x1E\\x1F\\x20]"

# Runs of white space in ASCII that aren't a single space already.
WS_RUNS_ASCII = f"[{WS_ASCII[1:-1]}&&[^ ]]{WS_ASCII}*+| {WS_ASCII}++"

# Characters that NFKC leaves alone in any context: ASCII plus the Arabic
# block characters that are starters and have no compatibility mapping.
# A value made only of these skips the Python NFKC step.
_NFKC_STABLE = list(range(0x80)) + [
    cp
    for cp in range(0x0600, 0x0700)
    if unicodedata.combining(chr(cp)) == 0 and unicodedata.normalize("NFKC", chr(cp)) == chr(cp)
]
NEEDS_NFKC = "[[^\\u0000-\\u007F]&&[^\\u0620-\\u064A]&&[^" + _char_class(_NFKC_STABLE) + "]]"

# Invisible marks removed by normalisation: zero-width characters,
# bidi embeddings/overrides/isolates and the byte-order mark.
INVISIBLE_MARKS = (
    [chr(c) for c in range(0x200B, 0x2010)]
    + [chr(c) for c in range(0x202A, 0x202F)]
    + [chr(c) for c in range(0x2066, 0x206A)]
    + ["﻿"]
)
# Arabic diacritics (tashkeel) and the tatweel elongation mark.
TASHKEEL = [chr(c) for c in range(0x064B, 0x0660)] + ["ٰ"]
TATWEEL = "ـ"

# Letter variants folded to one form: hamza/madda alef forms to bare alef,
# alef maqsura to yeh, hamza on waw to waw, hamza on yeh to yeh.
LETTER_FROM = "أإآٱىؤئ"
LETTER_TO = "اااايوي"
# Arabic-Indic then Persian (extended) digits, mapped to ASCII 0-9.
DIGITS_FROM = "٠١٢٣٤٥٦٧٨٩" + "۰۱۲۳۴۵۶۷۸۹"
DIGITS_TO = "0123456789" * 2
# Arabic punctuation: comma, semicolon, question mark, percent,
# decimal separator, thousands separator.
PUNCT_FROM = "،؛؟٪٫٬"
PUNCT_TO = ",;?%.,"

# Taa marbuta folding is optional and off by default.
TAA_FROM = "ة"
TAA_TO = "ه"

# Arabic script ranges used for the Arabic share of a text.
ARABIC_RANGES = [(0x0600, 0x06FF), (0x0750, 0x077F), (0x08A0, 0x08FF)]
ARABIC_CLASS = "[" + "".join(f"{_u(a)}-{_u(b)}" for a, b in ARABIC_RANGES) + "]"
ARABIC_LETTER_CLASS = "[\\u0621-\\u064A]"
ENGLISH_RANGES = [(ord("A"), ord("Z")), (ord("a"), ord("z"))]
ENGLISH_CLASS = "[A-Za-z]"
# Typical cp1256-read-as-Latin-1 debris: two or more of Ã Â Ø Ù Ú in a row.
MOJIBAKE_HINT = "[ÃÂØÙÚ]{2,}"


def _translate_tables(for_identifier: bool, fold_taa: bool, remove_tashkeel: bool = True) -> tuple[str, str]:
    src = LETTER_FROM + DIGITS_FROM
    dst = LETTER_TO + DIGITS_TO
    if fold_taa and not for_identifier:
        src += TAA_FROM
        dst += TAA_TO
    if not for_identifier:
        src += PUNCT_FROM
        dst += PUNCT_TO
    # characters with no counterpart in ``dst`` are deleted by translate
    deleted = "".join(INVISIBLE_MARKS) + ("".join(TASHKEEL) if remove_tashkeel else "") + TATWEEL
    return src + deleted, dst


def _nfkc_value(v):
    if v is None or v.isascii():
        return v
    return unicodedata.normalize("NFKC", v)


@pandas_udf(StringType())
def _nfkc_batch(values: pd.Series) -> pd.Series:
    return values.map(_nfkc_value)


def beyond_ascii(col: Column) -> Column:
    """True when a text holds more than ASCII; needs no regular expression."""
    return F.octet_length(col) > F.length(col)


def nfkc(col: Column) -> Column:
    """Unicode NFKC. Values that NFKC cannot change bypass Python."""
    return F.coalesce(_nfkc_batch(F.when(beyond_ascii(col) & col.rlike(NEEDS_NFKC), col)), col)


TEXT_FORMS = (StructType().add("norm", StringType()).add("trimmed", StringType())
              .add("arabic_ratio", DoubleType()).add("english_ratio", DoubleType()))


@cache
def _normalized(for_identifier: bool = False, fold_taa: bool = False, remove_tashkeel: bool = True):
    """``normalize_text`` for one Python string."""
    src, dst = _translate_tables(for_identifier, fold_taa, remove_tashkeel)
    new = dict(zip(src, dst)) | dict.fromkeys(src[len(dst):], "")
    # Far quicker than str.translate, which looks up every character of a text beyond ASCII.
    changed = re.compile("[" + re.escape(src) + "]")

    def normalized(v: str) -> str:
        if not v.isascii():
            v = changed.sub(lambda m: new[m[0]], unicodedata.normalize("NFKC", v))
        return " ".join(v.split())

    return normalized


def _repaired(v: str) -> str:
    """``repair_mojibake`` for one Python string."""
    if not re.search(MOJIBAKE_HINT, v):
        return v
    candidate = re.sub("[^\\x00-\\xFF]", "", v).encode("latin-1").decode("cp1256")
    was, now = _script_shares([v, candidate], ARABIC_RANGES)
    return candidate if now > was else v


def _script_shares(texts: list[str], ranges: list[tuple[int, int]]) -> np.ndarray:
    """Share of each text's characters, white space aside, that lie in ``ranges``."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    ends = np.cumsum([0, *map(len, texts)])

    def per_text(hits: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(hits)])[ends])

    inside = np.zeros(len(codes), dtype=bool)
    for first, last in ranges:
        inside |= (codes >= first) & (codes <= last)
    solid = per_text(~_IS_WHITE[np.minimum(codes, 0xFFFF)])
    return np.where(solid > 0, per_text(inside) / np.maximum(solid, 1), 0.0)


@cache
def normalizer(for_identifier: bool = False, fold_taa: bool = False, remove_tashkeel: bool = True, repair: bool = False):
    """The pandas UDF that normalises texts beyond ASCII, with ``repair`` after ``repair_mojibake``."""
    normalized = _normalized(for_identifier, fold_taa, remove_tashkeel)

    @pandas_udf(StringType())
    def normalize(values: pd.Series) -> pd.Series:
        return pd.Series([None if v is None else normalized(_repaired(v) if repair else v) for v in values], dtype=object)

    return normalize


@pandas_udf(TEXT_FORMS)
def text_forms(values: pd.Series) -> pd.DataFrame:
    """Normal form, trimmed text and script shares of each value, NULL read as ''."""
    texts = ["" if v is None else v for v in values]
    return pd.DataFrame({
        "norm": [*map(_normalized(), texts)], "trimmed": [v.strip() for v in texts],
        "arabic_ratio": _script_shares(texts, ARABIC_RANGES), "english_ratio": _script_shares(texts, ENGLISH_RANGES)})


def normalize_text(
    col: Column,
    for_identifier: bool = False,
    fold_taa: bool = False,
    enabled: bool = True,
    remove_tashkeel: bool = True,
) -> Column:
    """Normalise mixed Arabic/English text; NULL becomes ''.

    Order: NFKC, drop invisible marks, drop tashkeel, drop tatweel, fold
    letter variants, digits to ASCII, Arabic punctuation to ASCII (not for
    identifiers), collapse white space and trim. With ``enabled=False`` the
    value is only trimmed. ``fold_taa`` and ``remove_tashkeel`` mirror the
    settings of ``mizan.config.Config``.
    """
    if not enabled:
        return F.coalesce(strip_ws(col), F.lit(""))
    other = normalizer(for_identifier, fold_taa, remove_tashkeel)(F.when(beyond_ascii(col), col))
    return F.coalesce(other, F.trim(F.regexp_replace(col, WS_RUNS_ASCII, " ")), F.lit(""))


def has_edge_space(col: Column) -> Column:
    """True when a text begins or ends with white space of any kind."""
    return F.substring(col, 1, 1).rlike(WS_CLASS) | F.substring(col, -1, 1).rlike(WS_CLASS)


def strip_ws(col: Column) -> Column:
    """Trim leading and trailing white space of any kind."""
    return F.when(has_edge_space(col), F.regexp_replace(col, "^" + WS_CLASS + "+|" + WS_CLASS + "+$", "")).otherwise(col)


def non_ws_length(col: Column) -> Column:
    return F.length(F.regexp_replace(F.replace(col, F.lit(" "), F.lit("")), WS_FAST + "+", ""))


def _share(col: Column, klass: str) -> Column:
    n = non_ws_length(col)
    count = F.length(col) - F.length(F.regexp_replace(col, klass + "+", ""))
    return F.when(F.coalesce(n, F.lit(0)) == 0, F.lit(0.0)).otherwise(count.cast("double") / n)


def arabic_ratio(col: Column) -> Column:
    """Share of non-white-space characters in the Arabic script ranges."""
    return F.when(beyond_ascii(col), _share(col, ARABIC_CLASS)).otherwise(0.0)


def english_ratio(col: Column) -> Column:
    """Share of non-white-space characters that are A-Z or a-z."""
    return _share(col, ENGLISH_CLASS)


def has_arabic(col: Column) -> Column:
    return F.coalesce(col.rlike(ARABIC_CLASS), F.lit(False))


def looks_broken_arabic(col: Column) -> Column:
    return F.coalesce(beyond_ascii(col) & col.rlike(MOJIBAKE_HINT), F.lit(False))


# Latin-1 code points 0x80-0xFF and what the same bytes mean in cp1256.
# Python's cp1256 codec defines all 256 bytes, so this is an exact re-decode.
LATIN1_HIGH = "".join(chr(b) for b in range(0x80, 0x100))
CP1256_HIGH = bytes(range(0x80, 0x100)).decode("cp1256", errors="ignore")


def recode_cp1256(col: Column) -> Column:
    """Read the text's characters as Latin-1 bytes and decode them as cp1256.

    Characters above U+00FF are dropped first (they cannot be Latin-1 bytes).
    """
    latin = F.regexp_replace(col, "[^\\u0000-\\u00FF]", "")
    return F.translate(latin, LATIN1_HIGH, CP1256_HIGH)


def repair_mojibake(col: Column) -> Column:
    """Undo cp1256-read-as-Latin-1 damage when it makes the text more Arabic.

    Only values carrying the mojibake hint are touched; the re-decoded
    candidate wins when its Arabic share is higher than the original's.
    """
    cand = recode_cp1256(col)
    return F.when(
        looks_broken_arabic(col) & (arabic_ratio(cand) > arabic_ratio(col)), cand
    ).otherwise(col)
