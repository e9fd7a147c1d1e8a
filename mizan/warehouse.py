"""Warehouse folder: one Parquet table per layer and name, partitioned by batch."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mizan.session import checkpoint_root


@dataclass
class Warehouse:
    root: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def write(self, df: DataFrame, *parts: str, partition: str | None = None) -> None:
        """Write a table; with ``partition``, replace only the partitions that ``df`` has rows for."""
        if partition:
            # Gathers each partition's rows, in several tasks where they are many, so files stay few.
            w = df.hint("rebalance", partition).write.option("partitionOverwriteMode", "dynamic").partitionBy(partition)
        else:
            w = df.write
        w.mode("overwrite").parquet(self.path(*parts))

    def read(self, spark: SparkSession, *parts: str) -> DataFrame:
        return spark.read.parquet(self.path(*parts))

    def exists(self, spark: SparkSession, *parts: str) -> bool:
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path(*parts))
        return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def land(self, df: DataFrame, *parts: str) -> DataFrame:
        """Write rows that carry a ``batch_id``, a partition per batch, and return them as stored."""
        self.write(df.withColumn("_batch", F.col("batch_id")), *parts, partition="_batch")
        return df.sparkSession.read.schema(df.schema).parquet(self.path(*parts)).select(*df.columns)


def new_warehouse(spark: SparkSession, name: str = "warehouse") -> Warehouse:
    """A fresh warehouse folder under the session's checkpoint folder."""
    return Warehouse(f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}")
