from collections import Counter

from pyspark.sql import functions as F

from mizan.llm.mixing import mix, mixed_rows, word_count


def test_rows_appear_as_often_as_the_mix_takes_them(spark):
    rows = [(i, "w " * (i % 9), f"s{i % 3}", i) for i in range(300)] + [(None, None, None, 1), (5, "same", "s0", 1)] + [(7, "a b c", "s1", 2)] * 4
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies long")
    taken = mix(docs.select("doc_id", "text", "source"), word_count())
    expected = {(r.doc_id, r.text, r.source): r.n for r in taken.groupBy("doc_id", "text", "source").agg(F.sum("copies").alias("n")).collect() if r.n}
    got = mixed_rows(docs)
    assert got.columns == docs.columns
    assert Counter((r.doc_id, r.text, r.source) for r in got.collect()) == expected
    assert mixed_rows(docs.limit(0)).count() == 0
