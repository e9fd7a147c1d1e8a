"""Benchmark passages with replaced ends and stretches against a plain comparison. All texts are made up for the test."""

import random
from collections import Counter

from mizan.llm import contamination as C


def likeness(a, b):
    x, y = (Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) for w in (a, b))
    return sum((x & y).values()) / sum((x | y).values())


def test_no_passage_with_replaced_words_is_missed(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(1, 8))) for _ in range(3000)]
    items, docs, want = [], [], {}
    for i in range(600):
        item = rng.choices(words, k=rng.choice([11, 15, 20, 30, 45, 60, 200]))
        items.append((i, " ".join(item)))
        passage, lost = list(item), int(0.145 * (len(item) - 4) * rng.uniform(0.5, 1)) or 1
        head = rng.choice([0, lost, lost // 2])
        if i % 4 == 3 and lost > 6:
            at = rng.randrange(len(item) - lost)
            passage[at:at + lost - 4] = rng.choices(words, k=lost - 4)
        else:
            passage[:head] = rng.choices(words, k=head)
            passage[len(item) - (lost - head):] = rng.choices(words, k=lost - head)
        if i % 5 == 0:
            passage = passage[head:]  # the document begins within the passage
        docs.append((i, " ".join((rng.choices(words, k=30) if i % 5 else []) + passage + rng.choices(words, k=30))))
        share = likeness(item, (passage + docs[-1][1].split()[len(passage):])[:len(item)] if i % 5 == 0 else passage)
        if share >= C.SIMILARITY:
            want[i] = share
    got = {(r.doc_id, r.item_id): r.similarity for r in C.leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert len(want) > 400 and got.keys() == {(i, i) for i in want}
    assert all(got[i, i] >= share - 1e-9 for i, share in want.items())
