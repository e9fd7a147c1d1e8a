"""Group spelling variants: words that differ by one letter, and the form each most likely stands for.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Words that could be near are brought together by what they share
outside a window that holds the difference; a group that is too large has its
windows halved until it isn't. Inside a group, a bitset per position and
letter says which words have that letter there. Reading a word letter by
letter, bitwise steps over those sets, shifted by one position for a missing
or an extra letter, keep the set of words without an error so far and the sets
with one. No pair of words is ever written down.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mizan.session import materialize

#: Shortest word that is compared, and how often it must occur.
MIN_LETTERS, MIN_COUNT = 7, 2
#: How many times as frequent as the word its form must be.
FORM_RATIO = 10
#: Words that a group may have before its windows are halved, and words compared at once.
MOST_IN_GROUP, BLOCK_WORDS = 4096, 1024

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
GROUP = ["length", "first", "end", "head", "tail"]


def letter_runs(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``doc_id, word`` for every run of at least so many Latin letters, with A to Z in lower case.

    NULL texts have none.
    """
    runs = F.regexp_extract_all(F.translate("text", UPPER, UPPER.lower()), F.lit(f"[a-zÀ-ÿ]{{{min_letters},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def _halves(rows: DataFrame, hot: Column | None = None) -> DataFrame:
    """Each row once per half of its window; with ``hot``, only rows where it holds."""
    middle = F.expr("(first + end) div 2").cast("int")
    parts = F.array(F.struct("first", middle.alias("end")), F.struct(middle.alias("first"), "end"))
    if hot is not None:
        parts = F.when(hot, parts).otherwise(F.array(F.struct("first", "end")))
    return rows.select("word", "n", "length", F.explode(parts).alias("_w")).select("word", "n", "length", "_w.*")


def _grouped(vocabulary: DataFrame, min_letters: int, most: int) -> DataFrame:
    """Rows of small groups that hold every near pair once: the shared head and tail, and the word's middle.

    The shorter word of a pair has ``length`` letters. The pair's first
    difference lies in one window ``[first, end)`` of positions 0 to
    ``length``; outside it both words are equal. Words that share all but one
    position stay together; the alphabet bounds their number.
    """
    letters = F.length("word")
    lengths = F.when(letters > min_letters, F.array(letters - 1, letters)).otherwise(F.array(letters))
    rows = vocabulary.select("word", "n", F.explode(lengths).alias("length")).select(
        "*", F.lit(0).alias("first"), (F.col("length") + 1).alias("end"))
    rows = _with_edges(_halves(rows))
    while True:
        hot = materialize(rows.where("end - first > 1").groupBy(GROUP).count().where(F.col("count") > most).select(
            *GROUP, F.lit(True).alias("_hot")), "frequent_word_edges")
        if hot.isEmpty():
            return rows
        rows = _with_edges(materialize(_halves(rows.join(hot, GROUP, "left"), F.col("_hot")), "word_windows"))


def _with_edges(rows: DataFrame) -> DataFrame:
    return rows.withColumn("head", F.expr("substring(word, 1, first)")).withColumn(
        "tail", F.expr("right(word, greatest(length - end, 0))"))


def _bits(flags: np.ndarray) -> np.ndarray:
    """Bitsets along the last axis, whose length is a multiple of 64."""
    return np.packbits(flags, axis=-1, bitorder="little").view(np.uint64)


def near_sets(middles: list[str], groups: np.ndarray, width: int, at_end: bool) -> np.ndarray:
    """Bitset of the near words of each word of a block.

    ``middles`` have ``width`` letters, or one more; words are near only
    within their group. Two middles that first differ after ``width`` letters
    count only ``at_end`` of the word, since the next window has them otherwise.
    """
    n = len(middles)
    room = -(-n // 64) * 64
    long = np.fromiter((len(m) > width for m in middles), bool, n)
    letters = np.frombuffer("".join(m.ljust(width + 1, "\0") for m in middles).encode("utf-32-le"), np.uint32)
    alphabet, codes = np.unique(letters, return_inverse=True)
    codes = codes.reshape(n, width + 1)
    has = np.zeros((width + 1, len(alphabet), room), bool)
    has[np.arange(width + 1)[None, :], codes, np.arange(n)[:, None]] = True
    index = _bits(has)
    flags = np.zeros((2, room), bool)
    flags[0, :n], flags[1, :n] = ~long, long
    is_short, is_long = _bits(flags)
    near = np.zeros((n, room // 64), np.uint64)

    for extra, rows in ((0, np.flatnonzero(~long)), (1, np.flatnonzero(long))):
        if not len(rows):
            continue
        same = np.full((len(rows), room // 64), ~np.uint64(0))
        replaced, shifted = np.zeros_like(same), np.zeros_like(same)
        for i in range(width):
            letter = codes[rows, i]
            here = index[i, letter]
            if extra:  # the other word lacks one of the letters read so far
                shifted = (shifted & index[i - 1, letter]) | same if i else same.copy()
            else:  # the other word has one more letter
                shifted = (shifted | same) & index[i + 1, letter]
                replaced = (replaced & here) | (same & ~here)
            same &= here
        if extra:
            shifted = (shifted & index[width - 1, codes[rows, width]]) | same if width else same
        shifted = shifted | same if at_end else shifted & ~same
        near[rows] = shifted & is_short if extra else (replaced & is_short) | (shifted & is_long)
    # Groups are numbered from 0 in row order.
    members = np.zeros((groups[-1] + 1, room), bool)
    members[groups, np.arange(n)] = True
    return near & _bits(members)[groups]


def _block_result(rows: pa.Table, groups: np.ndarray) -> pa.RecordBatch:
    length, first, end = (rows.column(c)[0].as_py() for c in ("length", "first", "end"))
    words = rows.column("word").to_pylist()
    tail = max(length - end, 0)
    near = near_sets([w[first:len(w) - tail] for w in words], groups, length - tail - first, end > length)
    count = np.bitwise_count(near).sum(1, dtype=np.int64)
    found = np.flatnonzero(count)
    near = near[found]
    place = (near != 0).argmax(1)
    lowest = near[np.arange(len(found)), place]
    # Rows of a group stand by falling frequency, so its lowest bit is the most frequent near word.
    best = place * 64 + np.bitwise_count((lowest & -lowest) - np.uint64(1))
    return pa.RecordBatch.from_arrays(
        [rows.column("word").take(found).combine_chunks().cast(pa.string()), pa.array(count[found]),
         rows.column("word").take(best).combine_chunks().cast(pa.string()), rows.column("n").take(best).combine_chunks()],
        names=["word", "n_near", "form", "form_n"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words within each group of a partition sorted by group; holds a few blocks and one group at a time."""
    held: list[pa.RecordBatch] = []

    def results(last: bool) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held).combine_chunks()
        changes = [pc.not_equal(rows.column(c)[1:], rows.column(c)[:-1]).to_numpy() for c in GROUP]
        shape, group = np.logical_or.reduce(changes[:3]), np.logical_or.reduce(changes)
        cuts = np.flatnonzero(group) + 1
        new_shape = set((np.flatnonzero(shape) + 1).tolist())
        numbers = np.concatenate([[0], np.cumsum(group)])
        begin = 0
        stops = [*cuts.tolist(), len(rows)] if last else cuts.tolist()
        for stop, after in zip(stops, [*stops[1:], None]):
            if after is None or stop in new_shape or after - begin > BLOCK_WORDS:
                if stop - begin > 1:
                    yield _block_result(rows.slice(begin, stop - begin), numbers[begin:stop] - numbers[begin])
                begin = stop
        held[:] = rows.slice(begin).to_batches()

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= 8 * BLOCK_WORDS:
            yield from results(False)
    if held and sum(b.num_rows for b in held):
        yield from results(True)


def near_words(vocabulary: DataFrame, min_letters: int = MIN_LETTERS, most_in_group: int = MOST_IN_GROUP) -> DataFrame:
    """``word, n_near, form, form_n`` for each word of ``vocabulary`` (distinct ``word``, ``n``) that has near words.

    ``form`` is the most frequent near word, the first in code-point order if several are.
    """
    rows = _grouped(vocabulary, min_letters, most_in_group).repartition(*GROUP).sortWithinPartitions(*GROUP, F.desc("n"), "word")
    found = rows.mapInArrow(_compare, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("_best")).select(
        "word", "n_near", F.col("_best.form").alias("form"), (-F.col("_best.less")).alias("form_n"))


def spelling_forms(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                   ratio: int = FORM_RATIO) -> DataFrame:
    """The likely intended form of every word that occurs often enough in ``words`` (one ``word`` per occurrence).

    Returns ``word, form, root, n, n_near, form_n``: ``form`` is the most
    frequent near word if it is at least ``ratio`` times as frequent, else
    NULL; ``root`` is where following forms ends, the word itself if it has
    none. NULL words and shorter ones are left out; an empty table gives an
    empty result.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could lead back to themselves")
    vocabulary = materialize(words.where(F.length("word") >= min_letters).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count), "vocabulary")
    best = near_words(vocabulary, min_letters)
    known = F.col("form_n") >= F.col("n") * ratio
    forms = materialize(vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(known, F.col("form")).alias("form"),
        F.when(known, F.col("form_n")).alias("form_n")), "spelling_forms")
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Each hop leads to a word ``ratio`` times as frequent, and each round doubles the hops, so few rounds are needed.
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            break
        roots = materialize(roots.join(ahead, "root", "left").select("word", F.coalesce("_next", "root").alias("root")), "spelling_roots")
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
