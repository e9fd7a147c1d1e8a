"""What several training-data operators share: words, shingles and batch sizes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
#: ASCII white space; every other character belongs to a word.
SPACES = "\t\n\x0b\x0c\r "
#: Rows and bytes that go to a Python worker at once, so long texts fit its memory.
BATCH_ROWS, BATCH_BYTES = 500, 16 << 20


def spaced(text: Column) -> Column:
    """The text with every white-space character as a plain space; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for c in SPACES[:-1]:
        text = F.replace(text, F.lit(c), F.lit(" "))
    return text


def words(text: Column) -> Column:
    """Array of the words of a text, in order."""
    return F.array_remove(F.split(spaced(text), " "), "")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), lambda v: use(v)), F.lit(0))


def map_batches(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """``work`` on Arrow batches of bounded size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                yield work(b)
    bound_batches(df)
    return df.mapInArrow(run, schema)


def bound_batches(df: DataFrame) -> None:
    """Limit what this session sends to Python workers at once."""
    conf = df.sparkSession.conf
    conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


# One random odd-ish number per byte; upper-case ASCII letters hash as lower-case ones, white space as 0.
_BYTE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_BYTE[[ord(c) for c in SPACES]] = 0
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACES = np.multiply.accumulate(np.full(SHINGLE_WORDS, np.uint64(0xD6E8FEB86659FD93)))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of each word in UTF-8 ``data``, and the number of words before each document."""
    value = _BYTE[data]
    solid = value != 0
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    first[heads] = solid[heads]
    starts = np.flatnonzero(first)
    before = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), before
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    # Powers of one number would give long words that repeat a pattern and its mirror image the same hash.
    power = mixed(np.arange(1, place.max() + 2, dtype=np.uint64) * _STEP) | np.uint64(1)
    return mixed(np.add.reduceat(value[starts[0]:] * power[place], starts - starts[0])), before


def shingle_sets(texts: pa.Array, chunk_bytes: int = 4 << 20) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct 64-bit hashes of its five-word shingles.

    A text of one to four words has one shingle, its whole word sequence; a
    text without words has none. Works through the batch in pieces of
    ``chunk_bytes``, or one text where that is longer.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + chunk_bytes, "right")) - 1)
        h, before = _word_hashes(raw[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
        n = len(h)
        padded = np.concatenate([h, np.zeros(SHINGLE_WORDS, np.uint64)])
        whole = sum(padded[k:n + k] * _PLACES[k] for k in range(SHINGLE_WORDS)) if n else h
        whole = mixed(whole)
        for a, b in zip(before[:-1], before[1:]):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(whole[a:b - SHINGLE_WORDS + 1])
            elif b > a:
                yield mixed(np.array([np.sum(h[a:b] * _PLACES[:b - a]) + np.uint64(b - a)], np.uint64))
            else:
                yield h[:0]
        i = j


def lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column from one numpy array per row."""
    ends = np.cumsum([0, *map(len, arrays)])
    flat = np.concatenate(arrays) if arrays else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, kind))
