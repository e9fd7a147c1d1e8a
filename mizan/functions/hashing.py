"""Record and content hashes used for lineage and de-duplication."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MARK = "\u0000"
FIELD_END = "\u001f"


def record_hash(cols: list[Column]) -> Column:
    """Lower-case hex SHA-1 over each value (U+0000 for NULL) followed by U+001F.

    Values are hashed exactly as given, so callers decide the text form of
    typed values before hashing.
    """
    parts = []
    for c in cols:
        parts.append(F.coalesce(c.cast("string"), F.lit(NULL_MARK)))
        parts.append(F.lit(FIELD_END))
    return F.sha1(F.concat(*parts).cast("binary"))


def short_hash(col: Column, length: int = 8) -> Column:
    """First ``length`` hex digits of the SHA-1 of the text."""
    return F.substring(F.sha1(col.cast("binary")), 1, length)
