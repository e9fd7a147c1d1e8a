"""Block elements of an HTML page as a tree with features, and its text as runs."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np

#: A tag that isn't closed ends where the next one begins.
MARKUP = re.compile(
    r"(?is)<!--.*?(?:-->|\Z)|<(?P<skip>script|style|noscript|template|svg)\b.*?(?:</(?P=skip)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][\w:-]*)(?P<attrs>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|(?=<))|<[!?][^<>]*+(?:>|(?=<))|(?P<text>[^<]+|<)")
ATTRIBUTE = re.compile(r"""(?i)\b(?:class|id|role|itemprop|data-part)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead
title tr ul button textarea label head""".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 p pre blockquote figcaption".split())
#: Words in tag names and attributes that speak against and for main text.
AROUND = frozenset("""nav navbar navigation menu header masthead footer foot sidebar side aside ad ads advert advertisement adslot sponsor
sponsored banner promo cookie cookies consent gdpr notice alert popup modal overlay comment comments reply replies discussion disqus form
search login signup subscribe newsletter share sharing social related recommended breadcrumb breadcrumbs widget toolbar pagination pager
tags copyright legal button select option textarea title head label dialog""".split())
WITHIN = frozenset("article main content post entry story articlebody text body".split()) - {"body"}


@dataclass
class Page:
    """Nodes in page order, parents first; node 0 is the page."""

    parent: list[int] = field(default_factory=lambda: [-1])
    tag: list[str] = field(default_factory=lambda: ["page"])
    tokens: list[frozenset[str]] = field(default_factory=lambda: [frozenset()])
    chars: list[int] = field(default_factory=lambda: [0])
    linked: list[int] = field(default_factory=lambda: [0])
    runs: list[tuple[int, str]] = field(default_factory=list)


def parse(source: str) -> Page:
    """The page's tree. Unclosed and stray tags are closed and skipped the way browsers do for plain pages."""
    page, stack, run, links = Page(), [0], [], 0
    opened: Counter[str] = Counter()

    def close() -> str:
        tag = page.tag[stack.pop()]
        opened[tag] -= 1
        return tag

    def flush() -> None:
        text = " ".join(html.unescape("".join(run)).split())
        if text:
            page.runs.append((stack[-1], text))
            page.chars[stack[-1]] += len(text)
        run.clear()

    for m in MARKUP.finditer(source):
        if m["text"]:
            run.append(m["text"])
            if links:
                page.linked[stack[-1]] += len(m["text"])
            continue
        tag = (m["tag"] or "").lower()
        if tag == "a":
            links = max(0, links - 1) if m["end"] else links + 1
        if tag == "br":
            run.append(" ")
        if tag not in BLOCKS:
            continue
        flush()
        if m["end"]:
            while opened[tag] and close() != tag:
                pass
            continue
        if page.tag[stack[-1]] in HEADINGS or page.tag[stack[-1]] == tag and tag in ("li", "td", "th", "tr", "dd", "dt", "option"):
            close()
        if tag in EMPTY:
            continue
        names = " ".join(a or b or c for a, b, c in ATTRIBUTE.findall(m["attrs"])) if "=" in m["attrs"] else ""
        page.parent.append(stack[-1])
        page.tag.append(tag)
        page.tokens.append(frozenset([tag, *re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", names).lower())]))
        page.chars.append(0)
        page.linked.append(0)
        stack.append(len(page.tag) - 1)
        opened[tag] += 1
    flush()
    return page


def features(page: Page) -> np.ndarray:
    """One row per node: size and link density of its subtree, place, depth, siblings, and what names say about it,
    its ancestors and its subtree."""
    n = len(page.tag)
    parent = np.array(page.parent)
    text, linked, tags = np.array(page.chars, float), np.array(page.linked, float), np.ones(n)
    prose = np.array([t == "p" for t in page.tag], float)
    around = np.array([bool(t & AROUND) for t in page.tokens], float)
    within = np.array([bool(t & WITHIN) for t in page.tokens], float)
    own, holds, before = text.copy(), within.copy(), np.concatenate([[0], np.cumsum(text)[:-1]])
    for i in range(n - 1, 0, -1):
        p = parent[i]
        text[p] += text[i]
        linked[p] += linked[i]
        tags[p] += tags[i]
        prose[p] += prose[i]
        holds[p] = max(holds[p], holds[i])
    depth, under_around, under_within, place, children = np.zeros(n), around.copy(), within.copy(), np.zeros(n), np.zeros(n)
    for i in range(1, n):
        p = parent[i]
        depth[i] = depth[p] + 1
        under_around[i] = max(under_around[i], under_around[p])
        under_within[i] = max(under_within[i], under_within[p])
        place[i] = children[p]
        children[p] += 1
    siblings = np.where(parent < 0, 1, children[parent])
    up = np.maximum(parent, 0)
    return np.stack([
        np.log1p(own), np.log1p(text), linked / (text + 1), text / tags, text / (text[0] + 1), before / (text[0] + 1), np.log1p(prose),
        depth, place / siblings, siblings, around, within, under_around, under_within, holds, text[up] / (text[0] + 1),
        linked[up] / (text[up] + 1), np.log1p(prose[up])], axis=1)


def kept_nodes(page: Page, odds: np.ndarray) -> np.ndarray:
    """The choice of nodes with the best total log-odds in which no kept node stands in a dropped one."""
    gain = odds.astype(float).copy()
    for i in range(len(gain) - 1, 0, -1):
        gain[page.parent[i]] += max(gain[i], 0)
    keep = np.ones(len(gain), bool)
    for i in range(1, len(gain)):
        keep[i] = keep[page.parent[i]] and gain[i] > 0
    return keep
