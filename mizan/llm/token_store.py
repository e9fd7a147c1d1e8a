"""Token ids in a binary store with random access to any token.

The store is a Parquet table with one row per block of whole documents, in
ascending document order. A block keeps its ids as directly addressable
codes: each id is cut into 8-bit chunks; level 0 holds the lowest chunk of
every id, level 1 the next chunk of those ids that need one, and so on. A
bitmap per level says which ids continue, and a rank directory (set bits
before every 512th) finds an id's place in the next level, so one token is
read without decoding the block.

Blocks are written by Spark's own committer, so a lost or repeated task
leaves neither gaps nor copies.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mizan.llm.common import bound_batches, map_batches
from mizan.operators.sequence import running_offsets
from mizan.session import new_table_path
from mizan.tables import read_table

CHUNK_BITS, RANK_STEP = 8, 512
BLOCK_TOKENS = 1 << 15
END_ID = 0
#: Words whose ids each Python worker remembers.
KNOWN_WORDS = 900_000
SPACE = re.compile(r"\s").search
TOKENIZER_FILE = "byte_bpe_50k.json"
LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
STORE = "part long, block long, doc_ids array<long>, ends array<long>, levels array<struct<chunks: binary, more: binary, ranks: binary>>"


def pack(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Unsigned ids as levels of chunks, continuation bitmaps and rank directories."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest >> CHUNK_BITS > 0
        counts = np.add.reduceat(more, np.arange(0, len(more), RANK_STEP), dtype=np.uint32) if len(more) else np.zeros(0, np.uint32)
        levels.append({"chunks": (rest & 0xFF).astype(np.uint8).tobytes(), "more": np.packbits(more, bitorder="little").tobytes(),
                       "ranks": (np.cumsum(counts, dtype=np.uint32) - counts).astype("<u4").tobytes()})
        rest = rest[more] >> CHUNK_BITS
        if not len(rest):
            return levels


def unpack(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a block."""
    high = None
    for level in reversed(levels):
        ids = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        if high is not None:
            more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(ids), bitorder="little").astype(bool)
            ids[more] |= high << CHUNK_BITS
        high = ids
    return high


def token_at(levels: list[dict[str, bytes]], i: int) -> int:
    """Id number ``i`` of a block, read from one place per level."""
    value, shift = 0, 0
    for level in levels:
        value |= level["chunks"][i] << shift
        if not level["more"][i >> 3] >> (i & 7) & 1:
            break
        block = i // RANK_STEP
        bits = np.frombuffer(level["more"], np.uint8)[block * RANK_STEP // 8:(i >> 3) + 1].copy()
        bits[-1] &= (1 << (i & 7)) - 1
        i = int(np.frombuffer(level["ranks"], "<u4")[block]) + int(np.bitwise_count(bits).sum())
        shift += CHUNK_BITS
    return value


class Encoder:
    """The tokenizer's ids for whole texts, as bytes, with the ids of known words kept.

    The tokenizer splits a text before each single space that a word follows
    and never merges across, so the ids of ``a b`` are those of ``a`` and of
    `` b``. Texts that hold a special token's string are encoded in one go.
    """

    def __init__(self, file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.later: dict[str, bytes] = {}
        space, vocabulary = self.tokenizer.id_to_token(int(self.raw(" ")[0])), self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith(space)]] = True
        self.line_end = int(self.raw("\n")[0])
        self.line = self.raw("\n").tobytes()
        self.marks = {m: self.raw(m).tobytes() if m else b"" for m in ("", ".", ",")}

    def raw(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def learn(self, words: set[str]) -> None:
        """Keep the ids of `` word`` for words not met before, encoded together.

        Only a word's first token begins with the space before it, which shows where to cut.
        """
        known = self.later
        new = [w for w in words if w not in known]
        if len(known) + len(new) > KNOWN_WORDS:
            known.clear()
            new = list(words)
        if plain := [w for w in new if not SPACE(w)]:
            ids = self.raw(" " + " ".join(plain))
            cuts = [*(4 * np.flatnonzero(self.opens[ids])).tolist(), 4 * len(ids)]
            known.update(zip(plain, map(ids.tobytes().__getitem__, map(slice, cuts, cuts[1:])), strict=True))
        if len(plain) < len(new):
            self.learn_lines([w for w in new if SPACE(w)])

    def learn_lines(self, new: list[str]) -> None:
        """Keep the ids of words with white space inside.

        Such a word is put together from its lines and their closing full stop or
        comma, which the tokenizer never merges with letters. New pieces are
        encoded many at once, a line each, and cut again at the line ends' id.
        """
        known, made, fresh = self.later, {}, {}
        for w in new:
            first, *more = w.split("\n")
            lines = [first, *["\n" + x for x in more]]
            if not all(x.strip("\n") and not x[-1].isspace() and not x[1:2].isspace() for x in lines):
                known[w] = self.raw(" " + w).tobytes()
                continue
            made[w] = cores = [x[:-1] if x[-1] in ".," and "A" <= x[-2:-1] < "\u0250" and x[-2].isalpha() else x for x in lines]
            fresh.update((c, None) for c in cores if c not in known)
        if fresh:
            ids = self.raw("".join([(c[1:] if c[0] == "\n" else " " + c) + "\n" for c in fresh]))
            ends = np.flatnonzero(ids == self.line_end).tolist()
            data, at = ids.tobytes(), 0
            for c, end in zip(fresh, ends, strict=True):
                known[c] = data[at:4 * end]
                at = 4 * end + 4
        for w, cores in made.items():
            if w not in known:
                known[w] = self.line.join([known[c] + self.marks[x[len(c) - 1 if i else len(c):]] for i, (c, x) in enumerate(zip(cores, w.split("\n")))])

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; the new words of all of them are encoded together."""
        split = [None if any(s in t for s in self.special) else split_words(t) for t in texts]
        self.learn(set().union(*[words[1:] for words in split if words]))
        return [self.raw(t).tobytes() if words is None else
                self.raw(words[0]).tobytes() + b"".join(map(self.later.__getitem__, words[1:]))
                for t, words in zip(texts, split, strict=True)]

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]


@lru_cache(1)
def encoder(file: str) -> Encoder:
    """One per Python worker, so that later tasks know the words of earlier ones."""
    return Encoder(file)


def split_words(text: str) -> list[str]:
    """Pieces that follow a single space each; a space next to other white space stays inside its piece."""
    parts = text.split(" ")
    if all(parts) and not any(map(str.isspace, {p[0] for p in parts})):
        return parts
    out = parts[:1]
    for p in parts[1:]:
        if p and not p[0].isspace():
            out.append(p)
        else:
            out[-1] += " " + p
    return out


def _store_blocks(file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, part, block = encoder(file), TaskContext.get().partitionId(), 0
        docs, ends, held, n = [], [], [], 0

        def row() -> pa.RecordBatch:
            levels = pack(np.frombuffer(b"".join(held), "<u4"))
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int64()), pa.array([block], pa.int64()), pa.array([docs], pa.list_(pa.int64())),
                pa.array([ends], pa.list_(pa.int64())), pa.array([levels], pa.list_(LEVEL))],
                names=["part", "block", "doc_ids", "ends", "levels"])

        for b in batches:
            texts = [text or "" for text in b.column(1).to_pylist()]
            for doc, ids in zip(b.column(0).to_pylist(), known.encode_all(texts), strict=True):
                held.append(ids + END_ID.to_bytes(4, "little"))
                n += len(held[-1]) // 4
                docs.append(doc)
                ends.append(n)
                if n >= BLOCK_TOKENS:
                    yield row()
                    block, docs, ends, held, n = block + 1, [], [], [], 0
        if docs:
            yield row()
    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Encode every text of ``docs`` (``doc_id, text``) and write the store.

    Each document ends with id 0. NULL and empty texts are that one id.
    Documents follow each other by ascending doc_id, NULL first, repeated ids
    by text; every row is kept. Blocks hold whole documents, so a very long
    text makes a long block. An empty table gives an empty store.
    """
    bound_batches(docs)
    line = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    line.mapInArrow(_store_blocks(tokenizer_file), STORE).write.parquet(path)


def _documents(b: pa.RecordBatch) -> pa.RecordBatch:
    part, docs, start, size, crc = [], [], [], [], []
    for r in b.to_pylist():
        ids, begin = unpack(r["levels"]).astype("<u4"), 0
        for doc, end in zip(r["doc_ids"], r["ends"]):
            part.append((r["part"] << 32) + r["block"])
            docs.append(doc)
            start.append(begin)
            size.append(end - begin)
            crc.append(zlib.crc32(ids[begin:end]))
            begin = end
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (part, docs, start, size, crc)],
                                      names=["place", "doc_id", "begin", "n_tokens", "ids_crc32"])


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` with the end id,
    ``ids_crc32`` (of its ids as little-endian 32-bit integers), and the ``part`` and ``block`` that hold it."""
    store = spark.read.parquet(path)
    blocks = store.select("part", "block", F.element_at("ends", -1).alias("_n"))
    parts = running_offsets(blocks.groupBy("part").agg(F.sum("_n").alias("_n")), "part", "_n", "_parts_before")
    # A window per part over its blocks, then one over one row per part.
    before = running_offsets(blocks, "block", "_n", "_blocks_before", within=["part"]).join(
        parts.select("part", "_parts_before"), "part").select(
        (F.shiftleft("part", 32) + F.col("block")).alias("place"), "part", "block",
        (F.col("_parts_before") + F.col("_blocks_before")).alias("_before"))
    found = map_batches(store, _documents, "place long, doc_id long, begin long, n_tokens long, ids_crc32 long")
    return found.join(before, "place").select(
        "doc_id", (F.col("_before") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32", "part", "block")


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def stored_tokens(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write ``docs`` to a new store under the checkpoint folder and index what was written."""
    path = new_table_path(docs.sparkSession, "tokens")
    write_tokens(docs, path, tokenizer_file or tokenizer_path())
    return read_index(docs.sparkSession, path)


def token_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the written store."""
    return stored_tokens(read_table(spark, base_dir, "documents"))
