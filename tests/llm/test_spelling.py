import random

import pytest

from mizan.llm.spelling import letter_runs, near_words, spelling_forms


def one_letter_apart(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``, by trying every place."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up_words(rng, count, letters="ab", sizes=(4, 9)):
    return sorted({"".join(rng.choices(letters, k=rng.randint(*sizes))) for _ in range(count)})


@pytest.mark.parametrize("most", [4096, 3])
def test_near_words_equal_trying_all_pairs(spark, most):
    rng = random.Random(8)
    counts = {w: rng.randint(2, 9) for w in made_up_words(rng, 250) + made_up_words(rng, 150, "abé÷z", (5, 7))}
    expected = {}
    for w in counts:
        near = [x for x in counts if one_letter_apart(w, x)]
        if near:
            best = min(near, key=lambda x: (-counts[x], x))
            expected[w] = (len(near), best, counts[best])
    got = near_words(spark.createDataFrame(list(counts.items()), "word string, n long"), 4, most)
    assert {r.word: (r.n_near, r.form, r.form_n) for r in got.collect()} == expected


def test_forms_lead_to_the_most_frequent_spelling(spark):
    counts = {"separate": 300, "seperate": 30, "seperatte": 3, "separates": 31, "another": 5, "short": 50, "onlyonce": 1}
    words = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)] + [(None,)], "word string")
    got = {r.word: tuple(r)[1:] for r in spelling_forms(words).collect()}
    assert got == {
        "separate": (None, "separate", 300, 2, None), "seperate": ("separate", "separate", 30, 2, 300),
        "seperatte": ("seperate", "separate", 3, 1, 30), "separates": (None, "separates", 31, 1, None),
        "another": (None, "another", 5, 0, None)}
    assert spelling_forms(words.limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling_forms(words, ratio=1)


def test_runs_keep_accents_and_lower_only_plain_letters(spark):
    docs = spark.createDataFrame([(1, "ÉCOUTEZ-moi, Seventh7Letters tiny"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in letter_runs(docs).collect()] == [(1, "Écoutez"), (1, "seventh"), (1, "letters")]
