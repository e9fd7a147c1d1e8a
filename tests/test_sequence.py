"""Row numbers stay complete and gapless when the data spans many partitions."""

from pyspark.sql import functions as F

from mizan.operators.profile import weighted_median
from mizan.operators.sequence import dense_rank_ids, number_within


def wide_rows(spark, n=40_000):
    """Rows wide enough that adaptive execution merges partitions by size; one group holds a third."""
    return spark.range(n, numPartitions=40).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 50).alias("grp"),
        (F.col("id") * 7919 % n).alias("place"),
        F.repeat(F.sha2(F.col("id").cast("string"), 256), 8).alias("payload"))


def test_dense_numbers_have_no_gaps(spark):
    df = dense_rank_ids(wide_rows(spark), ["place"], "n")
    r = df.agg(F.count("n"), F.countDistinct("n"), F.min("n"), F.max("n"),
               F.sum((F.col("n") != F.col("place") + 1).cast("int"))).first()
    assert tuple(r) == (40_000, 40_000, 1, 40_000, 0)


def test_numbers_within_groups(spark):
    df = number_within(wide_rows(spark), ["grp"], ["place"], "n")
    per = df.groupBy("grp").agg(F.count("n").alias("c"), F.countDistinct("n").alias("d"), F.max("n").alias("m"))
    assert df.count() == 40_000
    assert per.where("c <> d or c <> m").count() == 0


def test_equal_keys_get_different_numbers(spark):
    df = dense_rank_ids(spark.range(100).select(F.lit(1).alias("k")), ["k"], "n")
    assert sorted(r.n for r in df.collect()) == list(range(1, 101))


def test_median_over_many_partitions(spark):
    nums = spark.range(30_001).select(F.lit("c").alias("column"), F.col("id").cast("double").alias("number"),
                                      F.lit(2).alias("cnt"))
    assert weighted_median(nums, ["column"]).first()["median_value"] == 15_000.0
