"""Secrets in texts, also behind nested encodings.

The text is the first layer of a worklist. Each layer is searched for
secrets and for encoded parts: URL and Unicode escapes, base64, and base64 of
compressed bytes. What they decode to becomes a new layer, until nothing new
appears; layers seen before are not taken again, which ends cycles. Every
span is mapped through its layers back to the characters of the text.
"""

from __future__ import annotations

import base64
import codecs
import re
import zlib
from collections.abc import Iterator
from itertools import islice
from urllib.parse import unquote_to_bytes

from pyspark.sql import DataFrame, SparkSession

from mizan.llm.spans import Rewritten, Span, beyond, replace, rewrite, scan
from mizan.tables import read_table

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
LEAST_VALUE, LEAST_ACCESS = 12, 18

URL_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE_ESCAPES = re.compile(r"\\u\{?([0-9A-Fa-f]{4,6})\}?|\\x([0-9A-Fa-f]{2})|&#x([0-9A-Fa-f]{1,6});|&#([0-9]{1,7});")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: What may go on a base64 part in the next line.
NEXT_LINE = re.compile(r"\r?\n[\t\x20]*(?!--)([A-Za-z0-9+/_-]+={0,2})")
#: Compressed parts are unpacked and searched in pieces of this many bytes; each starts with the last characters of the one before.
PIECE, OVERLAP = 32 << 20, 1 << 20


def plain_spans(text: str) -> list[Span]:
    """Secrets written plainly in ``text``."""
    found: list[Span] = []
    low = text.lower()
    if any(w in low for w in ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def _url(m: re.Match[str]) -> str | None:
    try:
        return unquote_to_bytes(m[0]).decode()
    except UnicodeDecodeError:
        return None


def _unicode(m: re.Match[str]) -> str | None:
    code = int(next(g for g in m.groups()[:3] if g), 16) if not m[4] else int(m[4])
    return chr(code) if 0 < code < 0xD800 or 0xDFFF < code < 0x110000 else None


def unpacked(data: bytes) -> Iterator[bytes]:
    """Gzip or zlib content in pieces, or the bytes themselves."""
    if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and len(data) > 2 and int.from_bytes(data[:2], "big") % 31 == 0:
        reader = zlib.decompressobj(47)
        try:
            piece = reader.decompress(data, PIECE)
            if reader.eof or len(piece) == PIECE:
                while piece:
                    yield piece
                    piece = b"" if reader.eof else reader.decompress(reader.unconsumed_tail, PIECE)
                return
        except zlib.error:
            pass
    yield data


def decoded(part: str) -> Iterator[str]:
    """The text behind a base64 part, in overlapping pieces if it is long; nothing if there is no text."""
    body = part.rstrip("=").replace("-", "+").replace("_", "/")
    if len(body) % 4 == 1 or body.isalpha() and (body.islower() or body.isupper()):
        return
    reader, before = codecs.getincrementaldecoder("utf-8")(), ""
    try:
        for piece in unpacked(base64.b64decode(body + "=" * (-len(body) % 4))):
            # A character may be cut at a piece's end, but not at the end of a text that is one piece.
            text = reader.decode(piece, len(piece) < PIECE)
            if not all(c.isprintable() or c.isspace() for c in text):
                return
            yield before + text
            before = text[-OVERLAP:]
    except (ValueError, UnicodeDecodeError):
        return


def base64_parts(text: str) -> Iterator[tuple[int, int, str]]:
    """``start, end, part`` of what may be base64; lines of one length and a last one up to it are one part if that decodes."""
    at = 0
    while m := BASE64.search(text, at):
        lines, width = [m.span()], len(m[0])
        while text[lines[-1][1] - 1] != "=" and (n := NEXT_LINE.match(text, lines[-1][1])):
            if len(lines) == 1 and m.start() and text[m.start() - 1] not in "\r\n":
                # Other text or an indent may stand before the first line.
                width = max(width, len(n[1]))
            if len(n[1]) > width:
                break
            lines.append(n.span(1))
            if len(n[1]) < width:
                break
        at = lines[-1][1]
        # The last line may be a word of what follows.
        for k in range(len(lines), max(1, len(lines) - 2), -1):
            whole = "".join(text[a:b] for a, b in lines[:k])
            if next(decoded(whole), None) is not None:
                yield lines[0][0], lines[k - 1][1], whole
                at = lines[k - 1][1]
                break
        else:
            yield from ((a, b, text[a:b]) for a, b in lines if BASE64.fullmatch(text, a, b))


def base64_layers(text: str) -> Iterator[Rewritten | None]:
    """``text`` with its base64 parts decoded, then the further pieces of long parts, each alone."""
    long: list[tuple[int, int, str]] = []

    def first(start: int, end: int, part: str) -> tuple[int, int, str | None]:
        piece = next(decoded(part), None)
        if piece is not None and len(piece.encode()) > PIECE - 4:
            long.append((start, end, part))
        return start, end, piece
    yield replace(text, (first(*p) for p in base64_parts(text)))
    for start, end, part in long:
        for piece in islice(decoded(part), 1, None):
            alone = Rewritten()
            alone.add(piece, start, end)
            yield alone


def layers(text: str) -> Iterator[Rewritten | None]:
    """What one step of decoding makes of ``text``."""
    if "%" in text:
        yield rewrite(text, URL_ESCAPES, _url)
    if "\\" in text or "&#" in text:
        yield rewrite(text, UNICODE_ESCAPES, _unicode)
    yield from base64_layers(text)


def hidden_spans(text: str, plain: list[Span]) -> list[Span]:
    """Secrets that appear only once parts of ``text`` are decoded, at the place of what hides them."""
    # Each layer's decodings are taken one by one, so only those on the way to the current one are in memory.
    work: list[tuple[Iterator[Rewritten | None], list[Rewritten]]] = [(layers(text), [])]
    seen, found = {hash(text)}, []
    while work:
        todo, path = work[-1]
        new = next(todo, work)
        if new is work:
            work.pop()
            continue
        if new is None or hash(now := new.text) in seen:
            continue
        seen.add(hash(now))
        for kind, a, b in plain_spans(now):
            for step in (new, *reversed(path)):
                a, b = step.source(a, b)
            found.append((kind, a, b))
        work.append((layers(now), [*path, new]))
    # A secret that was already plain shows up again in each layer.
    return beyond(dict.fromkeys(found), plain)


def secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans`` per row of ``docs`` (``doc_id, text``).

    The counts and the checksum cover secrets written plainly; ``spans`` adds
    the hidden ones. NULL and empty texts have none. Repeated rows are
    scanned alike; an empty table gives an empty result.
    """
    return scan(docs, plain_spans, hidden_spans, KINDS)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document, plain and encoded."""
    return secrets(read_table(spark, base_dir, "documents"))
