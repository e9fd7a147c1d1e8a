"""Spark session settings for the engine, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENGINE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Text cleaning is CPU-bound per row: keep post-shuffle partitions small
    # enough that every core gets work, instead of merging them by bytes.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.codegen.methodSplitThreshold": "256",
}


def build_session(master: str = "local[*]", app: str = "mizan", shuffle_partitions: int = 8,
                  driver_memory: str = "16g", extra: dict | None = None) -> SparkSession:
    """A session with the engine's settings (used by tests and local runs)."""
    b = SparkSession.builder.master(master).appName(app)
    conf = {**ENGINE_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions),
            "spark.driver.memory": driver_memory, **(extra or {})}
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    It must be a folder that every executor sees. Only a session that runs in
    one local process may leave it unset; it then gets a fresh folder, which
    later steps share.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="mizan-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write a reused intermediate once as Parquet under the checkpoint folder
    and read it back.

    Later plans scan the written table (with column pruning and pushdown)
    instead of recomputing its lineage, and a lost executor costs a re-read,
    not a recomputation of everything upstream.
    """
    return df.sparkSession.read.parquet(write_table(df, name))


def new_table_path(spark: SparkSession, name: str) -> str:
    """A path under the checkpoint folder that nothing uses yet."""
    return f"{checkpoint_root(spark).rstrip('/')}/tables/{name}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, name: str) -> str:
    """Write ``df`` to a new folder under the checkpoint folder; return its path."""
    path = new_table_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return path


_WRITTEN: dict[tuple, str] = {}


def _signature(spark: SparkSession, paths: list[str]) -> tuple:
    """(path, bytes, modification time) of each input, to notice changed inputs."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    sig = []
    for p in sorted(paths):
        hp = jvm.org.apache.hadoop.fs.Path(p)
        fs = hp.getFileSystem(conf)
        st = fs.getContentSummary(hp)
        sig.append((p, st.getLength(), st.getFileCount(), fs.getFileStatus(hp).getModificationTime()))
    return tuple(sig)


def reuse_or_materialize(spark: SparkSession, name: str, inputs: list[str],
                         build: Callable[[], DataFrame]) -> DataFrame:
    """A reused intermediate, written once per session for unchanged inputs.

    Jobs that need the same intermediate (Silver visits, the value
    histogram, a dimension) read the table an earlier job wrote, as a
    pipeline's later steps read the earlier steps' tables. The key includes
    the size and modification time of every input, so changed inputs are
    recomputed.
    """
    key = (id(spark), name, _signature(spark, inputs))
    path = _WRITTEN.get(key)
    if path is not None:
        try:
            return spark.read.parquet(path)
        except Exception:
            _WRITTEN.pop(key, None)
    path = write_table(build(), name)
    _WRITTEN[key] = path
    return spark.read.parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast hint for a lookup proven small: at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows; a larger table is
    returned unhinted, and adaptive execution plans its join from runtime
    sizes instead.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
