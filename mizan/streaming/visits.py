"""Structured Streaming versions of registration, Bronze, Silver and the monthly trend.

Each function takes a streaming DataFrame (for example
``spark.readStream.schema(s).parquet(landing_dir)``), writes to a sink folder
and keeps its state in a checkpoint folder, so a stopped query resumes
where it left off without losing or repeating rows:

* de-duplication is Spark's stateful ``dropDuplicates`` on the record key;
  its state lives in the checkpoint, so a copy arriving months later (or
  after a restart) is still suppressed;
* the monthly trend is a stateful aggregation keyed by the visit month (a
  few hundred keys), emitted in update mode, so late exports simply update
  their month; no watermark drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mizan.operators import bronze as B
from mizan.operators import silver as S
from mizan.plans.catalog import register_uploads_frame
from mizan.tables import VISIT_COLUMNS

STATE_STORE = {"spark.sql.streaming.stateStore.providerClass":
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
               # A micro-batch saves what it changed, not the whole state again.
               "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"}
#: Rows of one source file that a micro-batch writes together.
FILE_ROWS = 250_000


def use_rocksdb_state(spark) -> None:
    """Keep large de-duplication state in RocksDB rather than on the JVM heap."""
    for k, v in STATE_STORE.items():
        spark.conf.set(k, v)


def _start(df: DataFrame, out: str, checkpoint: str, partition: str | None = None,
           available_now: bool = True) -> StreamingQuery:
    w = df.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    if partition:
        w = w.partitionBy(partition)
    w = w.outputMode("append")
    return (w.trigger(availableNow=True) if available_now else w).start()


def register_uploads_stream(uploads: DataFrame, out: str, checkpoint: str, **kw) -> StreamingQuery:
    """Registry rows arriving continuously; each file_id registered once."""
    return _start(register_uploads_frame(uploads), out, checkpoint, **kw)


def bronze_visits_stream(visits: DataFrame, uploads_static: DataFrame, out: str, checkpoint: str,
                         **kw) -> StreamingQuery:
    """Visit rows landed in Bronze as they arrive, one per (file, row), partitioned by batch.

    ``land_rows`` de-duplicates on the source position; on a stream this is
    stateful, and the registry lookup is a stream-static join.
    """
    bronze = B.land_rows(visits, uploads_static, VISIT_COLUMNS, with_ids=False)
    bronze = bronze.withColumn("_batch_id", F.coalesce("_batch_id", F.lit("__unregistered__")))
    # De-duplication deals the rows of every batch over all tasks, each of which would write a file per batch.
    bronze = bronze.repartition("_batch_id", F.floor(F.col("_source_row_number") / FILE_ROWS))
    return _start(bronze, out, checkpoint, partition="_batch_id", **kw)


def clean_visits(visits: DataFrame, uploads_static: DataFrame) -> DataFrame:
    """Cleaned visits de-duplicated on the clean record hash across all micro-batches."""
    bronze = B.land_rows(visits, uploads_static, VISIT_COLUMNS, with_ids=False)
    rows = S.clean_rows(bronze, S.VISIT_KINDS)
    return rows.dropDuplicates(["_clean_record_hash"]).select(
        "_clean_record_hash", "_source_file_id", "_source_row_number", *S.VISIT_KINDS)


def clean_visits_stream(visits: DataFrame, uploads_static: DataFrame, out: str, checkpoint: str,
                        **kw) -> StreamingQuery:
    return _start(clean_visits(visits, uploads_static), out, checkpoint, **kw)


def monthly_trend_stream(visits: DataFrame, uploads_static: DataFrame, out: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Visits and revenue per visit month, updated as (late) rows arrive.

    Each micro-batch's changed months are merged into the sink table by
    rewriting only those months (foreachBatch with the batch id as the
    idempotence key), so the sink always holds one row per month.
    """
    cleaned = clean_visits(visits, uploads_static).where(F.col("visit_date").isNotNull())
    trend = cleaned.groupBy(F.trunc("visit_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("visit_count"), F.sum("total_amount").alias("total_revenue"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        path = f"{out}/month_start_batches/batch={batch_id}"
        batch.write.mode("overwrite").parquet(path)

    w = (trend.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert))
    return (w.trigger(availableNow=True) if available_now else w).start()


def latest_trend(spark, out: str) -> DataFrame:
    """Current month totals from the update log: the latest batch's row per month."""
    log = spark.read.parquet(f"{out}/month_start_batches")
    latest = log.groupBy("month_start").agg(F.max_by(F.struct("visit_count", "total_revenue"), "batch").alias("r"))
    return latest.select("month_start", "r.visit_count", "r.total_revenue").orderBy("month_start")
