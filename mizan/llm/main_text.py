"""Main text of web pages: gradient-boosted trees judge the blocks, a tree search picks a consistent set.

The model learns from pages that mark their article themselves, and from
practice pages: the same paragraphs laid out anew with menus, sidebars,
notices, adverts, forms and comments under many names, so it doesn't lean on
one way to write a page.
"""

from __future__ import annotations

import html
import random

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mizan.llm.common import map_batches
from mizan.llm.page_tree import Page, features, kept_nodes, parse
from mizan.tables import read_table

#: Pages that train the model, and practice pages made from each.
TRAINING_PAGES, PRACTICE = 120, 3
TREES, DEPTH = 12, 4
#: Every page that marks its article matches this.
MARK = r"""(?i)<article|=\s*("[^"]*|'[^']*|[^\s"'>]*)(article|keep)"""
#: Trees as (feature, threshold, left, right, value) arrays.
Model = list[tuple[np.ndarray, ...]]


def practice_page(paragraphs: list[str], rng: random.Random) -> str:
    """A page with ``paragraphs`` as its article (``data-part="keep"``) among made-up surroundings."""
    esc = html.escape

    def few() -> str:
        return " ".join(rng.choice(paragraphs).split()[:rng.randint(2, 12)])

    def links() -> str:
        return "<ul>" + "".join(f'<li><a href="/{i}">{esc(few()[:30])}</a></li>' for i in range(rng.randint(2, 9))) + "</ul>"

    def part(names: str, inner: str) -> str:
        name = rng.choice(names.split())
        return f"<{name}>{inner}</{name}>" if name in ("nav", "header", "footer", "aside", "form") else f'<div {rng.choice(["class", "id"])}="{name}">{inner}</div>'
    around = {
        "top": part("header masthead header banner", few() + (links() if rng.random() < 0.5 else "")), "menu": part("nav menu navbar nav", links()),
        "notice": part("cookie-notice consent alert popup", f"<p>{esc(few())}</p>"), "ad": part("ad advert sponsored ads promo", esc(few())),
        "side": part("aside sidebar widget related", f"<h3>{esc(few()[:20])}</h3>{links()}<p>{esc(few())}</p>"),
        "form": part("form subscribe newsletter", f"<label>{esc(few()[:15])}</label><p>{esc(few())}</p>"),
        "talk": part("comments comment-list replies discussion", "".join(f'<div class="comment"><p>{esc(rng.choice(paragraphs)[:400])}</p></div>' for _ in range(rng.randint(1, 4)))),
        "foot": part("footer footer copyright", f"&copy; {esc(few())}")}
    have = {k: v if rng.random() < 0.6 else "" for k, v in around.items()}
    body = [f"<p>{esc(p)}</p>" for p in paragraphs]
    if rng.random() < 0.4:
        body.insert(rng.randrange(len(body) + 1), around["ad"])
    name = rng.choice(['article', 'main', 'div class="post-content"', 'div id="content"', 'div class="entry"', f'div class="c{rng.randint(1, 99)}"', "div"])
    main = f'<{name} data-part="keep"><h1>{esc(few())}</h1>{"".join(body)}</{name.split()[0]}>'
    rows = [have["top"], have["menu"], have["notice"], have["ad"], main, have["side"], have["talk"], have["form"], have["foot"]]
    inner = "".join(rows)
    return f"<html><body>{f'<div>{inner}</div>' if rng.random() < 0.4 else inner}</body></html>"


def labels(page: Page) -> np.ndarray | None:
    """1 for nodes of the marked article and those around it that hold it; None if the page marks none."""
    marks = {"keep"} if any("keep" in t for t in page.tokens) else {"article"}
    out = np.zeros(len(page.tag))
    for i in range(1, len(out)):
        inside = out[page.parent[i]] or bool(page.tokens[i] & marks)
        out[i] = inside and not page.tokens[i] & {"ad", "advert", "sponsored", "ads", "promo"}
    if not out.any():
        return None
    for i in range(len(out) - 1, 0, -1):
        out[page.parent[i]] = max(out[page.parent[i]], out[i])
    return out


def training_rows(sources: list[str], seed: int = 3) -> list[tuple[float, np.ndarray]]:
    """Label and features of every node of the pages that mark their article, and of practice pages made from them."""
    rng, rows = random.Random(seed), []
    for source in sources:
        page = parse(source)
        marked = labels(page)
        if marked is None:
            continue
        paragraphs = [t for i, t in page.runs if page.tag[i] == "p" and marked[i]] or [t for i, t in page.runs if marked[i]]
        made = [parse(practice_page(paragraphs, rng)) for _ in range(PRACTICE)] if paragraphs else []
        for p in (page, *made):
            # The mark itself is no evidence.
            y = labels(p)
            p.tokens = [t - {"keep"} for t in p.tokens]
            rows += list(zip(y, features(p)))
    return rows


def marked_pages(pages: DataFrame) -> list[str]:
    """At most ``TRAINING_PAGES`` pages that mark their article, drawn from all that do."""
    likely = pages.where(F.col("html").rlike(MARK))
    size = TRAINING_PAGES
    while True:
        ids = likely.select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(size)
        drawn = [(r["page_id"], r["html"]) for r in likely.join(F.broadcast(ids), "page_id").select("page_id", "html").toLocalIterator()]
        marked = sorted(html for _, html in drawn if labels(parse(html)) is not None)
        # The mark may stand in a comment or a script, so some drawn pages may be of no use.
        if len(marked) >= TRAINING_PAGES or len({page for page, _ in drawn}) < size:
            return marked[:TRAINING_PAGES]
        size *= 4


def train(pages: DataFrame) -> Model:
    """Boosted trees from ``TRAINING_PAGES`` of the ``pages`` that mark their article, or all of them if fewer do; none if no page does."""
    spark = pages.sparkSession
    rows = training_rows(marked_pages(pages))
    if len({y for y, _ in rows}) < 2:
        return []
    data = spark.createDataFrame([(float(y), Vectors.dense(x)) for y, x in rows], ["label", "features"]).coalesce(1)
    fitted = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1, stepSize=0.3).fit(data)
    return [_arrays(t._java_obj.rootNode(), w) for t, w in zip(fitted.trees, fitted.treeWeights)]


def _arrays(root, weight: float) -> tuple[np.ndarray, ...]:
    nodes: list[list[float]] = []

    def add(node) -> int:
        at = len(nodes)
        nodes.append([0, np.inf, at, at, 2 * weight * node.prediction()])
        if "InternalNode" in node.getClass().getName():
            nodes[at][:2] = node.split().featureIndex(), node.split().threshold()
            nodes[at][2:4] = add(node.leftChild()), add(node.rightChild())
        return at
    add(root)
    table = np.array(nodes, float)
    return tuple(table[:, i].astype(int) if i in (0, 2, 3) else table[:, i] for i in range(5))


def log_odds(model: Model, x: np.ndarray) -> np.ndarray:
    """Log-odds that a node belongs to the main text."""
    total = np.zeros(len(x))
    for feature, threshold, left, right, value in model:
        at = np.zeros(len(x), int)
        for _ in range(DEPTH):
            at = np.where(x[np.arange(len(x)), feature[at]] <= threshold[at], left[at], right[at])
        total += 2 * value[at]
    return total


def page_text(source: str, model: Model) -> str:
    """Main text of one page, one line per block."""
    page = parse(source)
    keep = kept_nodes(page, log_odds(model, features(page)) if model else np.ones(len(page.tag)))
    return "\n".join(t for i, t in page.runs if keep[i])


def extract(pages: DataFrame, model: Model | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` per row of ``pages`` (``page_id, url, html``).

    NULL and empty pages, and pages without main text, give an empty text. If
    no page marks an article, there is nothing to learn from and every
    block counts as main text. Repeated rows are read alike; an empty table
    gives an empty result.
    """
    model = train(pages) if model is None else model

    def run(b: pa.RecordBatch) -> pa.RecordBatch:
        texts = [page_text(h, model) if h else "" for h in b.column(2).to_pylist()]
        return pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(texts), pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])
    return map_batches(pages.select("page_id", "url", "html"), run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract(read_table(spark, base_dir, "pages"))
