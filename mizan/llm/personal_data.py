"""Personal data in texts, also when disguised.

Plain e-mail addresses, IP addresses, card and phone numbers are found as
written. Then rewriting rules undo common disguises: look-alike letters and
digits, invisible characters, digits spelled as words, and ``at`` and ``dot``
in addresses. What the rewritten text shows beyond that is mapped back to the
characters that hide it.
"""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from mizan.llm.spans import Rewritten, Span, beyond, rewrite, scan
from mizan.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: An e-mail address is characters of MAILBOX before an AT_HOST.
MAILBOX = frozenset(string.ascii_letters + string.digits + "._%+-")
AT_HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
CARD_DIGITS, PHONE_DIGITS = range(14, 20), range(10, 16)

# Cyrillic and Greek letters that look like Latin ones, in alphabetical order of the Latin letters.
LOOK_ALIKES = dict(zip("аΑАВсСеЕΕНіΙІјЈКΚМΜоОοΟрРΡѕЅТΤνхХΧуΥΖ", "aAABcCeEEHiIIjJKKMMoOoOpPPsSTTvxXXyYZ"))
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
DISGUISED = re.compile(f"[{''.join(LOOK_ALIKES)}{INVISIBLE}\uff01-\uff5e\u0660-\u0669\u06f0-\u06f9\u2460-\u2468\U0001d7ce-\U0001d7ff]")
DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_WORD = "|".join(DIGIT_WORDS)
#: At least this many spelled digits in a row are read as digits.
SPELLED = re.compile(rf"(?i)\b(?:(?:plus)[\x20-]+)?(?:{_WORD})(?:[\x20,-]+(?:{_WORD}|[0-9]))" + r"{6,}\b")
AT_DOT = re.compile(r"(?i)(?<=[a-z0-9])\s*(?:[\[({<]\s*(?P<mark>at|dot|@|\.)\s*[\])}>]|\s(?P<word>at|dot)\s)\s*(?=[a-z0-9])")
_NAME, _HOST = r"(?<![a-z0-9._%+-])[a-z0-9._%+-]++", "[a-z0-9-]+"
_HIDDEN_DOT = r"\s*(?:[\[({<]\s*(?:dot|\.)\s*[\])}>]|\sdot\s)\s*"
_MORE = rf"(?:(?:{_HIDDEN_DOT}|\.){_HOST})"
#: Plain "x at y.z" may be a sentence ("look at example.com"), so it counts only if x has a digit or an inner dot, plus or underscore.
ADDRESS = re.compile(rf"(?i){_NAME}(?:\s*(?:[\[({{<]\s*(?:at|@)\s*[\])}}>]|@)\s*{_HOST}{_MORE}+|\s+at\s+{_HOST}(?:\.{_HOST})*{_HIDDEN_DOT}{_HOST}{_MORE}*)"
                     rf"|(?<![a-z0-9._%+-])(?=[a-z][a-z-]*(?:[0-9]|[._+][a-z0-9]))[a-z0-9._%+-]++\s+at\s+{_HOST}(?:\.{_HOST})+")
#: An IP address with at least one spelled or bracketed dot.
NUMBERS = re.compile(rf"(?i)(?<![0-9.])[0-9]{{1,3}}(?:(?:{_HIDDEN_DOT}|\.)[0-9]{{1,3}}){{3}}(?![0-9])")


def luhn(digits: str) -> bool:
    """Whether the check digit fits."""
    double = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(double) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[Span]:
    """Addresses from left to right, each found from its ``@``, so long runs of letters cost no more than others."""
    end = 0
    for m in AT_HOST.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in MAILBOX:
            start -= 1
        if start < m.start():
            end = m.end()
            yield "email", start, end


def plain_spans(text: str) -> list[Span]:
    """Personal data written plainly in ``text``."""
    found: list[Span] = []
    if "@" in text:
        found += _emails(text)
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if len(d := _digits(m[0])) in CARD_DIGITS and luhn(d)]
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if len(_digits(m[0])) in PHONE_DIGITS]
    return found


def _plain_character(m: re.Match[str]) -> str:
    c = m[0]
    return "" if c in INVISIBLE else LOOK_ALIKES.get(c) or unicodedata.normalize("NFKC", str(unicodedata.digit(c, c)))


def _spelled_digits(m: re.Match[str]) -> str:
    words = re.findall(rf"(?i)plus|{_WORD}|[0-9]", m[0])
    return "".join("+" if w.lower() == "plus" else DIGIT_WORDS.get(w.lower(), w) for w in words)


def _address(m: re.Match[str]) -> str:
    return AT_DOT.sub(lambda d: "@" if (d["mark"] or d["word"]).lower() in ("at", "@") else ".", m[0])


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Personal data that only the rewritten text shows, at the place of what hides it."""
    path: list[Rewritten] = []
    now, low = text, None
    # Every match holds one of its pattern's hints.
    for pattern, new, hints in ((DISGUISED, _plain_character, ()), (SPELLED, _spelled_digits, tuple(DIGIT_WORDS)),
                                (ADDRESS, _address, ("at", "@")), (NUMBERS, _address, ("dot", "[", "(", "{", "<"))):
        low = now.lower() if hints else now
        if hints and not any(h in low for h in hints):
            continue
        step = rewrite(now, pattern, new)
        if step:
            path.append(step)
            now = step.text
    if not path:
        return []
    found = []
    for kind, a, b in plain_spans(now):
        for step in reversed(path):
            a, b = step.source(a, b)
        found.append((kind, a, b))
    return beyond(found, plain)


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans`` per row of ``docs`` (``doc_id, text``).

    The counts and the checksum cover data written plainly; ``spans`` adds
    the disguised ones. NULL and empty texts have none. Repeated rows are
    scanned alike; an empty table gives an empty result.
    """
    return scan(docs, plain_spans, disguised_spans, KINDS)


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document, plain and disguised."""
    return personal_data(read_table(spark, base_dir, "documents"))
