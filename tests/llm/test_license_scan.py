"""Altered licence notices against a plain search of every place. All texts around them are made up for the test."""

import random

from mizan.llm import license_scan as L
from mizan.llm.license_texts import NOTICES


def plain_words(text):
    return text.lower().translate(str.maketrans("", "", L.PUNCTUATION)).split()


def shingles(w):
    return [tuple(w[i:i + 5]) for i in range(len(w) - 4)]


def fullest(w, notice):
    """The largest share of the notice's shingles in a stretch as long as the notice."""
    want, have = set(shingles(notice)), shingles(w)
    return max(len(want & set(have[i:i + len(notice) - 4])) for i in range(len(have))) / len(want)


def test_altered_notices_are_found_wherever_they_stand(spark):
    rng = random.Random(11)
    other = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(500)]
    rows, want = [], {}
    for i, (name, text) in enumerate(n for n in NOTICES for _ in range(4)):
        w = text.split()
        cut = int(0.26 * (len(plain_words(text)) - 4) * rng.random())
        if i % 4 == 1:
            w[:cut] = rng.choices(other, k=cut)
        elif i % 4 == 2:
            w[len(w) - cut:] = []
        elif i % 4 == 3 and len(w) > 30:
            w[rng.randrange(len(w))] = "changed"
        before = rng.choice([0, 7, L.PIECE - 20, L.PIECE - 1, 3 * L.PIECE - 60])
        body = " ".join(rng.choices(other, k=before) + w + rng.choices(other, k=30))
        near = plain_words(body)[max(0, before - 5):]
        share = max(fullest(near, plain_words(t)) for n, t in NOTICES if n == name)
        rows.append((i, body))
        if share >= L.CONTAINMENT:
            want[i] = (name, share)
    got = {}
    for r in L.licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        got.setdefault(r.doc_id, {})[r.license] = r.containment
    assert len(want) > 3 * len(NOTICES) and want.keys() <= got.keys()
    # A related notice may hold more of an altered text than the one it was made from.
    assert all(abs(got[i][name] - share) < 1e-9 for i, (name, share) in want.items() if name in got[i])
    assert sum(name in got[i] for i, (name, _) in want.items()) > 0.9 * len(want)


def test_repeated_notice_in_a_long_text(spark):
    name, text = NOTICES[0]
    rows = [(1, f"{text} " * 300), (2, "license " * 20_000), (3, None), (3, ""), (None, text)]
    got = L.licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.license, r.first_word) for r in got) == [(0, name, 0), (1, name, 0)]
