import os
import random

import pyarrow as pa
from tokenizers import Tokenizer

from mizan.llm import token_counts
from mizan.llm.token_store import tokenizer_path

PIECES = [*"aabcdestrvlm''' \n\t\r019?.,<|>_-", " ", "　", "٣", "²", "ß", "ж", "中", "\U0001f600", "\x1c", "\x85",
          "'s", "'ll", " 've", "<|endoftext|>", "  ", "\n\n", "the", "ation", "aaaa", "don't"]


def by_tokenizer(texts):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return [len(e.ids) for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_random_texts_count_as_the_tokenizer_encodes_them():
    rng = random.Random(3)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(40))) for _ in range(8000)] + [None, "", "x" * 3000, " " * 3000]
    assert token_counts.count_tokens(pa.array(texts), tokenizer_path()).tolist() == by_tokenizer(texts)


def test_counts_do_not_depend_on_batches_or_on_what_was_seen_before(monkeypatch):
    texts = ["".join(random.Random(i).choices(PIECES, k=60)) for i in range(300)]
    monkeypatch.setattr(token_counts, "PIECE_BYTES", 100)
    monkeypatch.setattr(token_counts, "MOST_WORDS", 50)
    assert token_counts.count_tokens(pa.array(texts).slice(7), tokenizer_path()).tolist() == by_tokenizer(texts[7:])


def test_special_string_over_two_texts_is_not_one():
    texts = ["a<|endof", "text|>b"]
    assert token_counts.count_tokens(pa.array(texts), tokenizer_path()).tolist() == by_tokenizer(texts)


def test_rows_are_kept_with_their_sizes(spark):
    rows = [(1, "one two", "x"), (1, "one two", "x"), (2, None, None), (None, "é" * 600, "y"), (3, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = sorted(map(tuple, token_counts.with_token_counts(docs, limit=100).collect()), key=str)
    long = by_tokenizer([rows[3][1]])[0]
    assert got == sorted([(1, 7, 2, False), (1, 7, 2, False), (2, 0, 0, False), (None, 1200, long, long > 100), (3, 0, 0, False)], key=str)
    assert token_counts.with_token_counts(docs.limit(0)).count() == 0


def test_documents(spark, sf001):
    got = {r.doc_id: r.n_tokens for r in token_counts.document_token_counts(spark, sf001).collect()}
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").collect()
    assert [got[r.doc_id] for r in docs] == by_tokenizer([r.text for r in docs])
