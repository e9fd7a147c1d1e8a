"""Operators over many documents, each against a brute-force version or an exact round trip on rows made for the test."""

import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from mizan.llm import contamination, language, license_scan, main_text, mixing, phrases, token_store
from mizan.llm.common import words
from mizan.llm.license_texts import NOTICES

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size long, start string"


def text(rng, n=60):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a long text, empty and missing ones, repeated rows and clashing column names."""
    rng = random.Random(5)
    base = [text(rng) for _ in range(12)]
    rows = [(i, t) for i, t in enumerate(base)]
    for i in range(12, 60):
        w = rng.choice(base).split()
        for _ in range(rng.randint(0, 4)):
            w[rng.randrange(len(w))] = "changed" + str(i)
        rows.append((i, " ".join(w)))
    rows += [(60, None), (61, ""), (62, " \n"), (63, "two words"), (64, "Two  WORDS"), (65, text(rng, 30_000)), (3, base[3]), (None, None)]
    return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 3}" if i != 7 else None, 0, -1, "x") for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def shingles(t):
    w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_tokens_round_trip(docs, empty):
    encoder = token_store.Encoder(token_store.tokenizer_path())
    start, want = 0, []
    for doc, t in sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1])):
        ids = np.array([*encoder.tokenizer.encode(t, add_special_tokens=False).ids, token_store.END_ID], "<u4")
        want.append((doc, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    got = token_store.stored_tokens(docs).orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens, r.ids_crc32) for r in got] == want
    assert token_store.stored_tokens(empty).count() == 0


def test_any_token_is_found_without_decoding():
    ids = np.random.default_rng(1).choice([0, 3, 255, 256, 50_256, 70_000, 2**32 - 1], 3000).astype(np.uint32)
    levels = token_store.pack(ids)
    assert (token_store.unpack(levels) == ids).all()
    assert [token_store.token_at(levels, i) for i in range(len(ids))] == ids.tolist()


def test_new_words_of_many_texts_are_encoded_together():
    encoder = token_store.Encoder(token_store.tokenizer_path())
    texts = [f"a{i} zig{i}zag, (q{i}) ß{i}é! 12{i}" for i in range(50)] + [""]
    want = [np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    calls, raw = [], encoder.raw
    encoder.raw = lambda text: calls.append(text) or raw(text)
    assert encoder.encode_all(texts) == want
    assert len(calls) == len(texts) + 1  # each text's first word, then all others


def test_words_encode_as_in_their_text():
    encoder, rng = token_store.Encoder(token_store.tokenizer_path()), random.Random(2)
    parts = [" ", "  ", "\n", "\t", "a", "B", "é", "'s", "1", ".", "!?", " ", "日本", "<|endoftext|>", "\r\n", "_", "\x1c", "don't"]
    for _ in range(3000):
        t = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert encoder.encode(t) == np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes(), repr(t)


def test_targets_share_out_what_is_over(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 1000), (None, 100)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # 3300 words by 5, 2, 1, 5: a and the unnamed source stop at 200, b at 2000 of the rest.
    assert got == pytest.approx({"a": 200, None: 200, "b": 2900 * 2 / 3, "c": 2900 / 3})


def test_mix_meets_targets_and_repeats(spark, docs, empty):
    rng = random.Random(4)
    many = spark.createDataFrame([(i, f"s{i % 4}", rng.randint(0, 300)) for i in range(4000)], "doc_id long, source string, words long")
    mix = mixing.mix(many, F.col("words")).cache()
    per = mix.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect()
    assert all(abs(r.taken - r.target) <= 300 for r in per)
    assert mix.agg(F.max("copies")).first()[0] <= 2
    assert sorted(mix.collect()) == sorted(mixing.mix(many.repartition(7), F.col("words")).collect())
    assert mixing.mixed_rows(docs).columns == docs.columns and mixing.mixed_rows(empty).count() == 0


def test_leaks_are_found_and_clean_texts_left(spark, docs, empty):
    rng = random.Random(8)
    items = [(i, text(rng, n)) for i, n in enumerate([5, 15, 40, 60, 300])] + [(98, None), (99, "")]
    near = items[3][1].split()
    near[20] = "other"
    leaked = [(100 + i, f"{text(rng)} {t.upper()} {text(rng)}") for i, t in items[:5]] + [(200, text(rng) + " " + " ".join(near)), (201, text(rng) + " " + " ".join(near[:30]))]
    both = docs.select("doc_id", "text").union(spark.createDataFrame(leaked, "doc_id long, text string"))
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.first_word) for r in contamination.leaks(both, bench).collect()}
    assert got == {*((100 + i, i, 60) for i in range(5)), (200, 3, 60)}
    assert contamination.leaks(empty, bench).count() == contamination.leaks(both, bench.limit(0)).count() == 0


def test_language_from_text_and_other_evidence(spark, empty):
    rng = random.Random(3)
    sound = {"xx": "the and ing tion er ", "yy": "der und ein sch ung "}
    rows = [(i, " ".join(rng.choices(sound[k].split(), k=40)), k, f"h{k}") for i in range(200) for k in [rng.choice(["xx", "yy"])]]
    odd = [(900, None, "xx", "hxx"), (901, "12 34 !!", "yy", "hyy"), (902, rows[0][1], None, None)]
    d = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in language.identify(language.document_evidence(d)).collect()}
    assert all(got[i].language == k and got[i].accepted for i, _, k, _ in rows)
    assert got[902].language == rows[0][2] and not got[900].accepted and not got[901].accepted
    assert {r.doc_id for r in language.in_known_language(d).collect()} == {*range(200), 902}
    assert language.identify(language.document_evidence(empty)).count() == 0


def test_rare_languages_are_learned(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_DOCS", 20)
    rng = random.Random(9)
    sound = {"xx": "the and ing tion er ", "yy": "der und ein sch ung "}
    rows = [(i, " ".join(rng.choices(sound[k].split(), k=40)), k, "h") for i in range(1000) for k in ["yy" if i % 400 == 7 else "xx"]]
    d = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id: r.language for r in language.identify(language.document_evidence(d)).collect()} == {i: k for i, _, k, _ in rows}


def test_page_evidence(spark):
    page = spark.createDataFrame([(1, "https://news.site.example/x", '<html lang="DE"><script>no</script><p>Guten Tag')], "page_id long, url string, html string")
    r = language.page_evidence(page).first()
    assert (r.declared, r.suffix, r.host, r.domain, r.text.split()) == ("de", "example", "news.site.example", "site.example", ["Guten", "Tag"])


def test_pages_and_unlabelled_documents_get_a_language(spark, sf001, tmp_path):
    """Half the documents lose their label, so only text and source can tell."""
    whole, pages = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "pages"))
    whole.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, F.col("lang"))).write.parquet(f"{tmp_path}/documents.parquet")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    got = language.document_languages(spark, str(tmp_path)).collect()
    said = {("documents", r.doc_id): r.lang for r in whole.collect()} | {("pages", r.doc_id): r.declared for r in language.page_evidence(pages).collect()}
    assert len(got) == whole.count() + pages.count()
    for part in ([r for r in got if r.source_table == "documents" and r.doc_id % 2], [r for r in got if r.source_table == "pages"]):
        assert sum(r.language == said[r.source_table, r.doc_id] for r in part) >= 0.95 * len(part) > 0


def test_fingerprints_of_neighbours(docs, empty):
    rows = sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    got = phrases.fingerprints(docs, parts=7).collect()
    want = []
    for i, (doc, t) in enumerate(rows):
        after = rows[(i + 1) % len(rows)][1]
        own, nxt = (phrases.signature(phrases.phrases(x)[0]) for x in (t, after))
        edited = phrases.signature(phrases.phrases(t[:len(t) - len(t) // 4] + after[:len(t) // 4])[0])
        want.append((doc, len(t), phrases.written(own), phrases.written(edited), phrases.likeness(own, edited), phrases.likeness(own, nxt)))
    assert sorted(((r.doc_id, r.n_chars, r.fingerprint, r.edited_fingerprint, r.near_edited, r.near_next) for r in got), key=str) == sorted(want, key=str)
    assert phrases.fingerprints(empty).count() == 0


def test_license_notices(spark, docs, empty):
    rng = random.Random(6)
    rows = [(300 + i, f"{text(rng)}\n{notice}\n{text(rng)}") for i, (_, notice) in enumerate(NOTICES)] + [(400, "a licensed driver of the software"), (401, "License")]
    got = {(r.doc_id, r.license) for r in license_scan.licenses(docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))).collect()}
    assert got == {(300 + i, name) for i, (name, _) in enumerate(NOTICES)}
    assert license_scan.licenses(empty).count() == 0


def test_related_licenses_get_their_own_names(spark):
    gpl2 = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by
        the Free Software Foundation; either version 2 of the License, or (at your option) any later version."""
    rows = [("GPL-2.0", gpl2), ("GPL-3.0", gpl2.replace("version 2", "version 3")), ("GPL-2.0", "It is licensed under the GNU General Public License, version 2."),
            ("LGPL-2.1", gpl2.replace("program", "library").replace("GNU", "GNU Lesser").replace("version 2", "version 2.1")),
            ("AGPL-3.0", gpl2.replace("GNU", "GNU Affero").replace("version 2", "version 3"))]
    both = " ".join(t for _, t in rows[:2])
    d = spark.createDataFrame([*((i, t) for i, (_, t) in enumerate(rows)), (9, both)], "doc_id long, text string")
    got = {(r.doc_id, r.license) for r in license_scan.licenses(d).collect()}
    assert got == {*((i, name) for i, (name, _) in enumerate(rows)), (9, "GPL-2.0"), (9, "GPL-3.0")}


def test_notices_need_their_stems(spark):
    for r in spark.createDataFrame(NOTICES, "license string, text string").select("text", license_scan.notice_words(F.col("text")).alias("w")).collect():
        parts = [r.w[i:i + 5] for i in range(max(1, len(r.w) - 4))]
        without = sum(not any(s in w for w in p for s in license_scan.STEMS) for p in parts)
        assert without < license_scan.CONTAINMENT * len(parts), r.text


def test_main_text_on_held_out_layouts(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.001/pages.parquet")
    model = main_text.train(pages)
    rng, sources = random.Random(77), [r.html for r in pages.collect()]
    same = 0
    for source in sources:
        page = main_text.parse(source)
        made = main_text.practice_page([t for i, t in page.runs if page.tag[i] == "p"][:12] or ["x"], rng)
        tree = main_text.parse(made)
        marked = main_text.labels(tree)
        same += main_text.page_text(made.replace(' data-part="keep"', ""), model) == "\n".join(t for i, t in tree.runs if marked[i])
    assert same >= 0.9 * len(sources)
    odd = spark.createDataFrame([(1, None, None), (2, "u", ""), (None, "u", "<article><p>a &amp; b<p>c\n d</article><footer>f")], "page_id long, url string, html string")
    assert [r.text for r in main_text.extract(odd, model).collect()][:2] == ["", ""]
    assert main_text.extract(odd.limit(0)).count() == 0


def test_few_marked_pages_are_all_learned_from(spark, monkeypatch):
    monkeypatch.setattr(main_text, "TRAINING_PAGES", 4)
    plain = "<html><body><div><p>Words of an article about nothing.</p></div></body></html>"
    marked = "<html><body><nav><a href='/'>Home</a></nav><article><p>Some longer text, with a comma.</p></article></body></html>"
    rows = [(i, "u", marked if i % 100 == 50 else f"{plain}<!-- class=article -->" if i % 3 else plain) for i in range(300)]
    assert main_text.train(spark.createDataFrame(rows, "page_id long, url string, html string"))


def test_words_split_on_ascii_space_only(spark):
    assert spark.createDataFrame([("a\t\x0bb c  d\n",)], "t string").select(words(F.col("t"))).first()[0] == ["a", "b c", "d"]
