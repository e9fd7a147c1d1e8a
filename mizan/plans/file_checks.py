"""Quality checks on every uploaded file and sheet, whatever its columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mizan.operators import profile as PR
from mizan.operators import quality as Q
from mizan.session import materialize
from mizan.sources import delimited as D
from mizan.sources import json_files as J
from mizan.sources import sheets as S
from mizan.tables import read_table
from mizan.warehouse import new_warehouse

COLUMN = ["table_name", "ordinal"]
FINDING = ["source", "file_id", "sheet_name", "ordinal", "header_name", "issue_type", "severity", "affected_rows", "affected_percentage", "auto_fix_available"]


def _table(source: str, *key: str) -> Column:
    """Name of a file's or sheet's table; ``_parts`` reads it back."""
    return F.concat_ws("/", F.lit(source), *[F.col(k).cast("string") for k in key]).alias("table_name")


def _parts(findings: DataFrame) -> DataFrame:
    part = F.split("table_name", "/", 3)
    return findings.select("*", F.get(part, F.lit(0)).alias("source"), F.get(part, F.lit(1)).cast("bigint").alias("file_id"),
                           F.get(part, F.lit(2)).alias("sheet_name"))


def file_cells(csv_lines: DataFrame, json_records: DataFrame, sheet_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cells ``table_name, ordinal, record, value``; headers ``table_name, ordinal, header_name``) of all files and sheets."""
    _, csv_names = D.csv_headers(csv_lines)
    sheet_names = S.sheet_headers(sheet_rows)
    csv = D.csv_records(csv_lines)[0].select(_table("csv", "file_id"), "column_name", F.col("source_row_number").alias("record"), "value")
    sheet = S.sheet_records(sheet_rows)[0].select(
        _table("sheet", "file_id", "sheet_name"), "column_name", F.col("source_row_number").alias("record"), "value")
    names = csv_names.select(_table("csv", "file_id"), "safe_name", "ordinal", "original_name").unionByName(
        sheet_names.select(_table("sheet", "file_id", "sheet_name"), "safe_name", "ordinal", "original_name"))
    names = materialize(names.toDF("table_name", "column_name", "ordinal", "header_name"), "file_headers")
    cells = csv.unionByName(sheet).join(names, ["table_name", "column_name"]).select(*COLUMN, "record", "value")

    json = materialize(J.flatten_records(json_records, ordinals=True)[0].withColumn("table_name", _table("json", "file_id")), "json_cells")
    keys = json.select(*COLUMN, F.col("column_name").alias("header_name")).distinct()
    cells = cells.unionByName(json.select(*COLUMN, F.col("record_no").alias("record"), "value"))
    return materialize(cells, "file_cells"), names.select(*COLUMN, "header_name").unionByName(keys)


def row_counts(cells: DataFrame) -> DataFrame:
    """``table_name, row_count, duplicate_row_count``: records are equal if all their cells are."""
    # The cells' hashes carry their column, so their order doesn't matter and a record needs no gathering.
    cell = [F.xxhash64(F.lit(seed), "ordinal", F.col("value").isNull(), "value") for seed in (1, 2)]
    records = cells.groupBy("table_name", "record").agg(F.bit_xor(cell[0]).alias("a"), F.bit_xor(cell[1]).alias("b"))
    different = records.groupBy("table_name", "a", "b").agg(F.count(F.lit(1)).alias("n"))
    return different.groupBy("table_name").agg(
        F.sum("n").alias("row_count"), (F.sum("n") - F.count(F.lit(1))).alias("duplicate_row_count"))


def check_files(csv_lines: DataFrame, json_records: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Findings per column of each file and sheet with data records.

    Columns are told apart by their place, so equal headers don't mix. A check
    that fails is logged and left out.
    """
    cells, headers = file_cells(csv_lines, json_records, sheet_rows)
    # The checks know a column by its name; here that is its place in the header.
    named = cells.withColumn("column_name", F.col("ordinal").cast("string"))
    values = named.groupBy("table_name", "column_name", "ordinal", "value").agg(F.count(F.lit(1)).alias("cnt"), F.min("record").alias("first_pos"))
    values = materialize(PR.classify_values(values), "file_values")
    tables = materialize(row_counts(cells), "file_tables")
    ctx = Q.CheckContext(
        profiles=materialize(PR.column_profiles(values), "file_profiles"), tables=tables, types=materialize(PR.physical_types(values), "file_types"),
        values=values, extra={"headers": headers.withColumn("column_name", F.col("ordinal").cast("string")).drop("ordinal")})
    runner = Q.QualityRunner()
    runner.register_check("text", lambda c: Q.text_issues(c.values, c.tables, samples=0))
    runner.register_check("reserved_words", Q.check_reserved_words)
    found = runner.run_written(ctx).withColumn("ordinal", F.col("column_name").cast("int"))
    return _parts(found.join(headers, COLUMN, "left")).select(*FINDING)


def check_ingested_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Findings of every uploaded file and sheet, as stored by upload batch, to show which uploads need mending."""
    csv, json, sheets, uploads = (read_table(spark, base_dir, t) for t in ("csv_lines", "json_records", "sheet_rows", "upload_files"))
    batches = uploads.select("file_id", "batch_id").dropDuplicates(["file_id"])
    found = check_files(csv, json, sheets).join(batches, "file_id", "left")
    return new_warehouse(spark, "checks").land(found.select("batch_id", *FINDING), "meta", "bronze_file_issues")
