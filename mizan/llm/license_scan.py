"""Licence notices inside texts, found with DataFrame functions only.

1. Overlapping windows, a little longer than the notices of about one length,
   are laid over each text wherever a word typical of licences stands.
2. A window and a notice are compared when they agree in one of ``BANDS``
   MinHash values of their five-word shingles. A notice at the least
   containment shares at least 0.45 of all shingles with its window, so the
   chance to miss it is below 0.55 ** 16, one in 14 000; for a whole notice
   it is below one in a hundred million.
3. The exact share of the notice's shingles that stand there decides.

Notices of related licences differ in few words, so several may fit one place;
the one with most shingles there counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mizan.llm.common import SHINGLE_WORDS, let, spaced, words
from mizan.llm.license_texts import NOTICES
from mizan.session import materialize
from mizan.tables import read_table

CONTAINMENT = 0.75
#: Without the words that hold one of these, every notice loses more than a quarter of its shingles. So only texts
#: that hold such a word can hold a notice.
STEMS = ("licens", "permi", "distribut", "copyright", "software", "cc0")
PUNCTUATION = ".,;:()\"'*#/<>"
#: MinHash values of a window, each a band of its own: unrelated texts hardly ever share five words in a row.
BANDS = 16
#: Texts are cut into overlapping pieces whose windows begin in this many words, so a very long one takes little memory at once.
PIECE = 1024


def notice_words(text: Column) -> Column:
    """Lower-case words without punctuation."""
    return words(F.translate(F.lower(spaced(text)), PUNCTUATION, ""))


def shingle_hashes(tokens: Column) -> Column:
    """Hash of the five-word shingle at each place; a shorter text has none."""
    last = F.size(tokens) - (SHINGLE_WORDS - 1)
    return F.when(last > 0, F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: F.xxhash64(F.slice(tokens, i, SHINGLE_WORDS))))


def notices(spark: SparkSession, texts: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """``notice, license, length, window, notice_shingles`` of the notices to look for."""
    t = spark.createDataFrame([(k, name, text) for k, (name, text) in enumerate(texts)], "notice int, license string, text string")
    t = t.select("notice", "license", notice_words(F.col("text")).alias("w"))
    places = F.size("w") - (SHINGLE_WORDS - 1)
    window = F.array_min(F.filter(F.lit(window_sizes()), lambda size: size >= places))
    return t.select("notice", "license", F.size("w").alias("length"), window.alias("window"), F.array_distinct(shingle_hashes(F.col("w"))).alias("notice_shingles"))


def window_sizes(longest: int = 1_000_000) -> list[int]:
    """Shingles in a window, each size up to a quarter more than the one before."""
    sizes = [1]
    while sizes[-1] < longest:
        sizes.append(sizes[-1] + max(1, sizes[-1] // 4))
    return sizes


def window_step(size: int) -> int:
    """Shingles from one window to the next. Windows are longer by as much, so each stretch of ``size`` is whole in one."""
    return max(1, size // 8)


def minhashes(shingles: Column) -> Column:
    """The least hash of the shingles under each of ``BANDS`` hash functions."""
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda k: F.array_min(F.transform(shingles, lambda x: F.xxhash64(x, k))))


def windows(docs: DataFrame, sizes: list[int]) -> DataFrame:
    """``doc_id, body, window, start, around, bands``: windows with a stem word; ``around`` has the shingles from ``start`` on, twice as many as the window."""
    beyond = 2 * (max(sizes) + window_step(max(sizes)))
    w = docs.where(_has_stem(F.lower("text"))).select("doc_id", F.xxhash64("text").alias("body"), notice_words(F.col("text")).alias("w"))
    cut = F.transform(F.sequence(F.lit(0), F.size("w"), F.lit(PIECE)), lambda i: F.struct(i.alias("at"), F.slice("w", i + 1, PIECE + beyond).alias("w")))
    pieces = w.select("doc_id", "body", F.explode(cut).alias("p")).select("doc_id", "body", "p.at", "p.w")
    stems = F.array_compact(F.transform("w", lambda word, i: F.when(_has_stem(word), i)))
    pieces = pieces.select("doc_id", "body", "at", shingle_hashes(F.col("w")).alias("h"), stems.alias("stems"))

    def of_size(size: int) -> Column:
        step = window_step(size)
        length = size + step - 1
        first = lambda stem: F.greatest(F.floor((stem - length - SHINGLE_WORDS + 1) / step), F.lit(0)).cast("int")
        starts = F.array_distinct(F.flatten(F.transform("stems", lambda stem: F.sequence(first(stem), F.floor(stem / step).cast("int")))))
        return F.transform(F.filter(starts, lambda i: i * step < PIECE), lambda i: F.struct(
            F.lit(size).alias("window"), (F.col("at") + i * step).alias("start"), F.slice("h", i * step + 1, 2 * length).alias("around"),
            minhashes(F.slice("h", i * step + 1, length)).alias("bands")))
    return pieces.where("h IS NOT NULL").select("doc_id", "body", F.explode(F.flatten(F.array(*map(of_size, sizes)))).alias("s")).select("doc_id", "body", "s.*")


def _has_stem(text: Column) -> Column:
    return reduce(Column.__or__, [F.contains(text, F.lit(s)) for s in STEMS])


def _fullest(hits: Column, places: Column) -> Column:
    """``held, start, stop``: of the stretches of ``places`` places, the one with most different shingles among ``hits`` (``pos, shingle``)."""
    def stretch(first: Column) -> Column:
        near = F.filter(hits, lambda h: (h["pos"] >= first["pos"]) & (h["pos"] < first["pos"] + places))
        return let(near, lambda n: F.struct(F.size(F.array_distinct(n["shingle"])).alias("held"), (-first["pos"]).alias("back"),
                                            (F.array_max(n["pos"]) + SHINGLE_WORDS).alias("stop")))
    return F.array_max(F.transform(hits, stretch))


def _best_apart(found: Column) -> Column:
    """Of notices from the best to the worst, those that overlap no better one."""
    def add(kept: Column, new: Column) -> Column:
        return F.when(F.exists(kept, lambda k: (k["start"] < new["stop"]) & (new["start"] < k["stop"]) & (k["license"] != new["license"])), kept).otherwise(F.concat(kept, F.array(new)))
    return F.aggregate(found, F.slice(found, 1, 0), add)


def licenses(docs: DataFrame, texts: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """``doc_id, license, containment, first_word, n_words``: the fullest notice of each licence in each text.

    ``docs`` has ``doc_id, text``; ``texts`` are notices of five words or
    more. NULL, empty and blank texts hold no notice. Repeated rows give one
    result; an empty table gives an empty one.
    """
    known = materialize(notices(docs.sparkSession, texts), "license_notices")
    sizes = sorted(r.window for r in known.select("window").distinct().collect())
    seen = windows(docs, sizes).select("doc_id", "body", "window", "start", "around", F.posexplode("bands").alias("band", "least"))
    # The notices are a fixed list, which bounds the broadcasts.
    keys = known.select("notice", "window", F.posexplode(minhashes(F.col("notice_shingles"))).alias("band", "least"))
    met = seen.join(F.broadcast(keys), ["window", "band", "least"]).groupBy("doc_id", "body", "start", "notice").agg(F.first("around").alias("around"))
    met = met.join(F.broadcast(known.select("notice", "license", "length", "notice_shingles", F.size("notice_shingles").alias("n"))), "notice")
    met = met.where(F.size(F.array_intersect("around", "notice_shingles")) >= CONTAINMENT * F.col("n"))
    hits = F.filter(F.transform("around", lambda x, i: F.struct((F.col("start") + i).alias("pos"), x.alias("shingle"))),
                    lambda h: F.array_contains("notice_shingles", h["shingle"]))
    # Neighbouring windows mostly show the same hits.
    met = met.select("doc_id", "body", "license", "length", "n", hits.alias("hits")).distinct()
    met = met.withColumn("m", F.explode(F.array(_fullest(F.col("hits"), F.col("length") - (SHINGLE_WORDS - 1)))))
    met = met.select("doc_id", "body", "license", "length", F.col("m.held").alias("held"), (F.col("m.held") / F.col("n")).alias("containment"),
                     (-F.col("m.back")).alias("start"), F.col("m.stop").alias("stop")).where(F.col("containment") >= CONTAINMENT).distinct()
    # Notices that overlap, also by way of others, share a place.
    along = Window.partitionBy("doc_id", "body").orderBy("start", "stop")
    before = F.max("stop").over(along.rowsBetween(Window.unboundedPreceding, -1))
    met = met.withColumn("opens", F.coalesce(F.col("start") >= before, F.lit(True)).cast("int"))
    met = met.withColumn("place", F.sum("opens").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    found = F.sort_array(F.collect_list(F.struct("held", "containment", "license", "length", "start", "stop")), asc=False)
    met = met.groupBy("doc_id", "body", "place").agg(found.alias("found")).select("doc_id", F.explode(_best_apart(F.col("found"))).alias("f")).select("doc_id", "f.*")
    best = met.groupBy("doc_id", "license").agg(F.max(F.struct("containment", "length", (-F.col("start")).alias("back"))).alias("m"))
    return best.select("doc_id", "license", F.col("m.containment").alias("containment"), (-F.col("m.back")).alias("first_word"), F.col("m.length").alias("n_words"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses(read_table(spark, base_dir, "documents"))
