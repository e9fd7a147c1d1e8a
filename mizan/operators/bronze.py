"""Bronze: land rows losslessly as text with lineage columns.

One Bronze row per distinct source position (file, row); re-read copies of
the same file row collapse into one. Lineage: batch and file name from the
upload registry, 1-based row number, the raw record hash of the text values
and the load time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mizan.functions.hashing import record_hash

LINEAGE_COLUMNS = [
    "_bronze_id", "_batch_id", "_source_file_id", "_source_file_name",
    "_source_row_number", "_raw_record_hash", "_ingested_at",
]


def registered_files(uploads: DataFrame) -> DataFrame:
    """One registry row per file_id (registry re-runs append exact copies)."""
    return uploads.select("file_id", "batch_id", "file_name").dropDuplicates(["file_id"])


def land_rows(rows: DataFrame, uploads: DataFrame, data_columns: list[str],
              file_col: str = "source_file_id", row_col: str = "source_row", with_ids: bool = True) -> DataFrame:
    """Bronze rows of exported records: data kept as text plus lineage.

    ``with_ids=False`` leaves out the row id and load time (for streams,
    where the sink assigns them).

    The registry join is an equi-join on file id; Spark's adaptive execution
    broadcasts the registry when its runtime size is small and falls back to
    a sort-merge join when it is not.
    """
    distinct_rows = rows.select(file_col, row_col, *data_columns).dropDuplicates([file_col, row_col])
    files = registered_files(uploads).select(
        F.col("file_id").alias("_reg_file_id"),
        F.col("batch_id").alias("_batch_id"),
        F.col("file_name").alias("_source_file_name"),
    )
    joined = distinct_rows.join(files, distinct_rows[file_col] == files["_reg_file_id"], "left")
    ids = [F.monotonically_increasing_id().alias("_bronze_id")] if with_ids else []
    stamp = [F.current_timestamp().alias("_ingested_at")] if with_ids else []
    return joined.select(
        *ids,
        "_batch_id",
        F.col(file_col).cast("bigint").alias("_source_file_id"),
        "_source_file_name",
        F.col(row_col).cast("bigint").alias("_source_row_number"),
        record_hash([F.col(c) for c in data_columns]).alias("_raw_record_hash"),
        *stamp,
        *[F.col(c).cast("string").alias(c) for c in data_columns],
    )


def data_columns(df: DataFrame) -> list[str]:
    """Columns that carry data, not lineage (names not starting with '_')."""
    return [c for c in df.columns if not c.startswith("_")]


def record_hashes(rows: DataFrame, data_columns_: list[str],
                  key: tuple[str, str] = ("source_file_id", "source_row")) -> DataFrame:
    """Raw record hash and 8-digit short hash per distinct source position."""
    d = rows.select(*key, *data_columns_).dropDuplicates(list(key))
    h = record_hash([F.col(c) for c in data_columns_])
    return d.select(*key, h.alias("raw_record_hash"), F.substring(h, 1, 8).alias("short_hash"))
