"""Document fingerprints from Lempel-Ziv phrases.

A compressor reads a text as phrases, each a known phrase plus one character.
Texts that compress well together share phrases, so the likeness of their
phrase sets stands for how much one helps to compress the other. Each set is
kept as its ``SIGNATURE`` smallest hashes, which estimate the Jaccard
likeness of any two sets, exactly so for short texts.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mizan.llm.common import bound_batches, mixed
from mizan.tables import read_table

SIGNATURE = 96


def phrases(text: str, known: set[str] | None = None, begun: str = "") -> tuple[set[str], str]:
    """Phrases of ``text``, and the known phrase it ends in. With ``known`` and ``begun`` from an earlier call,
    ``text`` continues the earlier one."""
    known = set() if known is None else known
    add = known.add
    for c in text:
        begun += c
        if begun not in known:
            add(begun)
            begun = ""
    return known, begun


def signature(found: set[str]) -> np.ndarray:
    """The smallest 32-bit hashes of the phrases, ascending."""
    if not found:
        return np.zeros(0, np.uint32)
    flat = np.frombuffer("".join(found).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(flat)) - np.repeat(starts, sizes)
    power = np.multiply.accumulate(np.full(sizes.max(), np.uint64(0x9E3779B97F4A7C15)))
    hashes = (mixed(np.add.reduceat(mixed(flat + np.uint64(1)) * power[place], starts)) >> np.uint64(32)).astype(np.uint32)
    return np.unique(hashes)[:SIGNATURE]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard likeness of two phrase sets; two empty ones are alike."""
    both = np.union1d(a, b)[:SIGNATURE]
    return float(np.isin(np.intersect1d(a, b), both).sum() / len(both)) if len(both) else 1.0


def written(s: np.ndarray) -> str:
    """A signature as text."""
    return base64.b64encode(s.astype("<u4").tobytes()).decode()


def with_next(docs: DataFrame, parts: int) -> DataFrame:
    """``docs`` dealt into partitions of neighbouring doc_ids, each followed by the document after its last.

    Adds ``_block``, ``_ahead`` (1 for the borrowed document) and sorts by
    them. The one number per partition that comes to the driver is its first doc_id.
    """
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    docs = docs.withColumn("_key", key).withColumn("_place", F.col("_key").cast("double"))
    cuts = sorted(set(docs.approxQuantile("_place", [i / parts for i in range(1, parts)], 0.2 / parts))) or [0.0]
    cut = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="_place", outputCol="_cut")
    dealt = cut.transform(docs)
    firsts = [(int(r["_cut"]), r["k"]) for r in dealt.groupBy("_cut").agg(F.min("_key").alias("k")).orderBy("_cut").collect()]
    before = [(k, firsts[i - 1][0]) for i, (_, k) in enumerate(firsts)]
    lent = docs.sparkSession.createDataFrame(before, "_key long, _lent int")
    dealt = dealt.join(F.broadcast(lent), "_key", "left")
    at = F.array(F.struct(F.col("_cut").cast("int").alias("block"), F.lit(0).alias("ahead")), F.struct(F.col("_lent").alias("block"), F.lit(1).alias("ahead")))
    dealt = dealt.withColumn("_at", F.explode(F.when(F.col("_lent").isNull(), F.slice(at, 1, 1)).otherwise(at)))
    dealt = dealt.select("doc_id", "text", F.col("_at.block").alias("_block"), F.col("_at.ahead").alias("_ahead"))
    return dealt.repartitionById(len(cuts) + 1, "_block").sortWithinPartitions("_ahead", "doc_id", "text")


RESULT = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])


def _compare(doc: int | None, text: str, after: str, after_mark: np.ndarray | None) -> tuple[list, np.ndarray]:
    """Result row of one document, and its signature."""
    cut = len(text) - len(text) // 4
    known, begun = phrases(text[:cut])
    tail = after[:len(text) // 4]
    edited = signature(phrases(tail, set(known), begun)[0])
    own = signature(phrases(text[cut:], known, begun)[0])
    digest = hashlib.sha256((text[:cut] + tail).encode("utf-8", "surrogatepass")).hexdigest()
    return [doc, len(text), digest, written(own), written(edited), likeness(own, edited), after_mark], own


def fingerprints(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Fingerprint of every text of ``docs`` (``doc_id, text``), compared with an edited copy and with the next document.

    The edited copy ends with the start of the next document instead of the
    last quarter of its own characters. Documents follow each other by
    ascending doc_id, NULL first, repeated ids by text, and the first comes
    after the last. NULL texts are empty; empty texts have an empty
    fingerprint, like each other and unlike any other. An empty table gives
    an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[int | None, str] | None = None
        row, done = None, False
        for b in batches:
            out = []
            for doc, text, ahead in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(3).to_pylist()):
                text = text or ""
                if held and not done:
                    new, own = _compare(*held, text, None)
                    if row:
                        row[-1] = likeness(row_mark, own)
                        out.append(row)
                    row, row_mark = new, own
                if ahead and not done:
                    row[-1] = likeness(row_mark, signature(phrases(text)[0]))
                    out.append(row)
                    done = True
                held = (doc, text)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out) if out else [[]] * len(RESULT), RESULT)], schema=RESULT)
    spark = docs.sparkSession
    bound_batches(docs)
    dealt = with_next(docs.select("doc_id", "text"), parts or int(spark.conf.get("spark.sql.shuffle.partitions")))
    return dealt.mapInArrow(run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document, and how it compares with an edited copy and the next document."""
    return fingerprints(read_table(spark, base_dir, "documents"))
