"""Language of documents from several kinds of evidence, fused by Bayes' rule.

Text gives a likelihood per language (byte trigrams). What the page declares,
the suffix of its address and its host each add evidence whose weight is
counted, not assumed: a first look at the text alone says how often each
declared code or suffix comes with each language, and which languages a host
publishes. A host's prior leans on its domain's, and that on the whole
table's, the more the fewer documents it has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mizan.llm.common import map_batches
from mizan.session import materialize
from mizan.tables import read_table

#: Labelled documents per language that train the text model, about.
TRAINING_DOCS = 500
#: Trigram buckets; trigrams that one text may count for, since they aren't independent.
BUCKETS, TEXT_WEIGHT = 1 << 15, 60.0
#: Documents that a domain's prior counts for in its hosts', and the whole table's in a domain's.
PRIOR_WEIGHT = 20.0
LEAST_CONFIDENCE = 0.5


def trigrams(text: str) -> np.ndarray:
    """Buckets of the byte trigrams of the lower-cased letters, each other character counting as a space."""
    b = np.frombuffer(text.lower().encode(), np.uint8).astype(np.uint32)
    b[(b < 97) | ((b > 122) & (b < 128))] = 32
    if len(b) < 3:
        return np.zeros(0, np.uint32)
    t = (b[:-2] << 16 | b[1:-1] << 8 | b[2:])[(b[:-2] != 32) | (b[1:-1] != 32)]
    return (t * np.uint32(2654435761)) >> np.uint32(17)


def train(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and log-likelihood per trigram bucket and language.

    Every language that a document with text declares is there, however rare:
    each gives about ``TRAINING_DOCS`` documents, or all it has.
    """
    labelled = docs.where("declared is not null and text is not null")
    share = labelled.groupBy("declared").agg((TRAINING_DOCS / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    rows = labelled.join(F.broadcast(share), "declared").where(place < F.col("share")).select("declared", "text")
    counts: dict[str, np.ndarray] = {}
    for r in rows.toLocalIterator():
        seen = counts.setdefault(r["declared"], np.zeros(BUCKETS))
        seen += np.bincount(trigrams(r["text"]), minlength=BUCKETS)
    names = sorted(counts)
    table = np.array([(counts[n] + 0.1) / (counts[n] + 0.1).sum() for n in names]).reshape(len(names), BUCKETS)
    return names, np.log(table).T.astype(np.float32)


def text_scores(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """``docs`` without its text, with ``scores``, the text's log-likelihood per language: NULL for a text without letters."""
    names, table = model
    kept = [f for f in docs.schema.fields if f.name != "text"]

    def run(b: pa.RecordBatch) -> pa.RecordBatch:
        scores = []
        for text in b.column(b.num_columns - 1).to_pylist():
            t = trigrams(text or "")
            scores.append((table[t].mean(axis=0) * min(len(t), TEXT_WEIGHT)).tolist() if len(t) and names else None)
        return pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(scores, pa.list_(pa.float64()))], names=[*b.schema.names[:-1], "scores"])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return map_batches(docs.select(*[f.name for f in kept], "text"), run, f"{schema}, scores array<double>")


def _best(scores: Column) -> Column:
    return F.array_position(scores, F.array_max(scores)).cast("int")


def _counts(seen: DataFrame, by: list[str], n: int) -> DataFrame:
    """``by`` and ``counts``, the number of texts there in each of the ``n`` languages."""
    per = seen.where("first is not null").groupBy(*by, "first").count()
    per = per.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("first", "count"))).alias("m"))
    return per.select(*by, F.transform(F.sequence(F.lit(1), F.lit(n)), lambda i: F.coalesce(F.try_element_at("m", i), F.lit(0))).alias("counts"))


def _given_language(seen: DataFrame, value: str, totals: list[int]) -> DataFrame:
    """``value`` and log P(value | language) as an array over the languages, which have ``totals`` texts with a value."""
    counts = _counts(seen.where(F.col(value).isNotNull()), [value], len(totals))
    return counts.select(value, F.zip_with("counts", F.lit(totals), lambda c, t: F.log((c + 0.5) / (t + 50.0))).alias(f"{value}_given"))


def _priors(seen: DataFrame, totals: list[int]) -> DataFrame:
    """``host``, ``domain`` and the log prior of each language there, smoothed by its domain's and the whole table's."""
    n = len(totals)

    def share(counts: str, above: Column) -> Column:
        size = F.aggregate(counts, F.lit(0).cast("long"), lambda a, c: a + c)
        return F.zip_with(counts, above, lambda c, p: (c + PRIOR_WEIGHT * p) / (size + PRIOR_WEIGHT))
    everywhere = F.lit([(t + 1) / (sum(totals) + n) for t in totals])
    hosts = _counts(seen, ["host", "domain"], n)
    domains = _counts(seen, ["domain"], n).select(F.col("domain").alias("_domain"), share("counts", everywhere).alias("above"))
    at = hosts.join(domains, hosts["domain"].eqNullSafe(domains["_domain"]))
    return at.select("host", "domain", F.transform(share("counts", F.col("above")), lambda p: F.log(p)).alias("prior"))


def identify(docs: DataFrame) -> DataFrame:
    """``doc_id, language, confidence, accepted`` and other columns than the evidence, per row of ``docs``.

    ``docs`` has ``doc_id, text`` and evidence, NULL where missing:
    ``declared`` (the page's own language code), ``suffix`` (of its address),
    ``host`` and ``domain``. A text without letters has no language and isn't
    accepted, nor is one whose likeliest language has less than
    ``LEAST_CONFIDENCE``. If no document declares a language, none can be
    told. Repeated rows are judged alike; an empty table gives an empty result.
    """
    evidence = ["doc_id", "declared", "suffix", "host", "domain", "text"]
    others = [c for c in docs.columns if c not in evidence]
    docs = docs.select(*evidence, *others)
    model = names, _ = train(docs)
    if not names:
        return docs.select("doc_id", F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"), F.lit(False).alias("accepted"), *others)
    seen = materialize(text_scores(docs, model).withColumn("first", _best(F.col("scores"))), "text_scores")
    n = len(names)
    sizes = {r["first"]: r for r in seen.groupBy("first").agg(F.count("*").alias("all"), F.count("declared").alias("declared"), F.count("suffix").alias("suffix")).collect()}
    totals = {v: [sizes[i + 1][v] if i + 1 in sizes else 0 for i in range(n)] for v in ("all", "declared", "suffix")}
    priors = materialize(_priors(seen, totals["all"]).withColumnsRenamed({"host": "_host", "domain": "_domain"}), "host_priors")
    # Codes and suffixes are few; hosts may be many, so their join is left to the planner.
    given = [_given_language(seen, value, totals[value]) for value in ("declared", "suffix")]
    for value, table in zip(("declared", "suffix"), given):
        seen = seen.join(F.broadcast(table), value, "left")
    seen = seen.join(priors, seen["host"].eqNullSafe(priors["_host"]) & seen["domain"].eqNullSafe(priors["_domain"]), "left")
    none = F.array_repeat(F.lit(0.0), n)
    total = F.col("scores")
    for extra in ("declared_given", "suffix_given", "prior"):
        total = F.zip_with(total, F.coalesce(extra, none), lambda a, b: a + b)
    seen = seen.select("doc_id", total.alias("total"), *others).withColumn("top", F.array_max("total"))
    sure = 1 / F.aggregate("total", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("top")))
    sure = F.coalesce(sure, F.lit(0.0))
    return seen.select("doc_id", F.get(F.array(*map(F.lit, names)), _best(F.col("total")) - 1).alias("language"), sure.alias("confidence"),
                       (sure >= LEAST_CONFIDENCE).alias("accepted"), *others)


def page_evidence(pages: DataFrame) -> DataFrame:
    """Input of ``identify`` from web pages (``page_id, url, html``)."""
    host = F.lower(F.regexp_extract("url", r"^\w+://([^/:?#]+)", 1))
    return pages.select(
        F.col("page_id").alias("doc_id"), F.regexp_replace(F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>", " "), "<[^>]*>", " ").alias("text"),
        F.nullif(F.lower(F.regexp_extract("html", r'(?i)<html[^>]*\blang="?([a-z]+)', 1)), F.lit("")).alias("declared"),
        F.nullif(F.regexp_extract(host, r"\.([a-z]+)$", 1), F.lit("")).alias("suffix"), host.alias("host"),
        F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"))


def document_evidence(documents: DataFrame) -> DataFrame:
    """Input of ``identify`` from documents, whose source stands for the host."""
    none = F.lit(None).cast("string")
    return documents.select("doc_id", "text", F.col("lang").alias("declared"), none.alias("suffix"), F.col("source").alias("host"), none.alias("domain"))


def in_known_language(documents: DataFrame) -> DataFrame:
    """``documents`` without those whose language can't be told. Rows without a doc_id can't be named and stay."""
    out = materialize(identify(document_evidence(documents)).where("not accepted").select("doc_id").distinct(), "unknown_language")
    return documents.join(out, "doc_id", "left_anti").select(*documents.columns)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document and web page, with its probability, whether to keep it, and the table it is in.

    Both are judged together, so each table's labels also help with the other's texts.
    """
    documents = document_evidence(read_table(spark, base_dir, "documents")).withColumn("source_table", F.lit("documents"))
    pages = page_evidence(read_table(spark, base_dir, "pages")).withColumn("source_table", F.lit("pages"))
    return identify(documents.unionByName(pages))
