"""End-to-end runs into a warehouse folder: registry, Bronze, profiles, quality,
Silver, suggestions, the approval gate and Gold, with a run log.

Every table is written with dynamic partition overwrite by batch, so a rerun
of a batch replaces its partitions instead of appending. Each step records
its status in the run log; a restarted run skips steps already done and
continues from the first unfinished one.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mizan.operators import approval as A
from mizan.operators import profile as PR
from mizan.operators import silver as S
from mizan.plans import catalog, gold
from mizan.plans.cleaning import (
    clean_patients_silver, clean_visits_silver, silver_patients_table, silver_visits_table,
)
from mizan.plans.profiling import bronze_patients, bronze_visits
from mizan.plans.quality import all_findings
from mizan.plans.relations import clinic_suggestions
from mizan.session import checkpoint_root
from mizan.tables import PATIENT_COLUMNS, VISIT_COLUMNS, read_table
from mizan.warehouse import Warehouse, new_warehouse

log = logging.getLogger(__name__)

STEPS = ["upload", "bronze", "profile", "quality", "silver", "relationships"]
RUN_LOG_SCHEMA = "run_id string, step string, status string, detail string, logged_at timestamp"


class StopRequested(RuntimeError):
    """Raised to stop a run after a given step (used to test restarts)."""


class RunLog:
    """Step statuses of runs, appended to ``<warehouse>/meta/run_log``."""

    def __init__(self, spark: SparkSession, wh: Warehouse, run_id: str):
        self.spark, self.wh, self.run_id = spark, wh, run_id

    def record(self, step: str, status: str, detail: str = "") -> None:
        row = [(self.run_id, step, status, detail, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
        self.spark.createDataFrame(row, RUN_LOG_SCHEMA).write.mode("append").parquet(self.wh.path("meta", "run_log"))

    def done_steps(self) -> set[str]:
        if not self.wh.exists(self.spark, "meta", "run_log"):
            return set()
        rl = self.wh.read(self.spark, "meta", "run_log").where(F.col("run_id") == self.run_id)
        latest = rl.groupBy("step").agg(F.max_by("status", "logged_at").alias("status"))
        return {r["step"] for r in latest.where(F.col("status") == "done").collect()}


def run_until_approval(spark: SparkSession, base_dir: str, wh: Warehouse | None = None,
                       run_id: str = "run", stop_after: str | None = None) -> DataFrame:
    """Registration → Bronze → profiles → quality → Silver → suggestions, then stop
    at the approval gate. Returns one row per stage with row counts."""
    wh = wh or new_warehouse(spark)
    runlog = RunLog(spark, wh, run_id)
    done = runlog.done_steps()

    def step(name: str, fn) -> None:
        if name in done:
            log.info("step %s already done; skipped", name)
        else:
            runlog.record(name, "running")
            try:
                fn()
            except Exception as exc:
                runlog.record(name, "failed", str(exc))
                raise
            runlog.record(name, "done")
        if stop_after == name:
            raise StopRequested(name)

    def upload():
        reg = catalog.register_uploads(spark, base_dir)
        wh.write(reg, "registry", "files")
        wh.write(reg.where(~F.col("accepted")), "registry", "rejected")

    def bronze():
        wh.write(bronze_visits(spark, base_dir), "bronze", "visits", partition="_batch_id")
        wh.write(bronze_patients(spark, base_dir), "bronze", "patients", partition="_batch_id")

    def bronze_sources() -> list[PR.ProfileSource]:
        return [
            PR.ProfileSource("bronze_visits", wh.read(spark, "bronze", "visits"), VISIT_COLUMNS,
                             ["_source_file_id", "_source_row_number"]),
            PR.ProfileSource("bronze_patients", wh.read(spark, "bronze", "patients"), PATIENT_COLUMNS,
                             ["_source_file_id", "_source_row_number"]),
        ]

    def profile():
        srcs = bronze_sources()
        values = PR.classify_values(PR.value_histogram(srcs))
        wh.write(values, "meta", "value_histogram")
        values = wh.read(spark, "meta", "value_histogram")
        prof = PR.column_profiles(values).withColumn("layer", F.lit("bronze"))
        wh.write(prof, "meta", "column_profiles")
        wh.write(PR.table_profiles(srcs, wh.read(spark, "meta", "column_profiles")).withColumn("layer", F.lit("bronze")),
                 "meta", "table_profiles")
        wh.write(PR.physical_types(values), "meta", "physical_types")

    def quality():
        # Findings are about the rows as uploaded: Bronze no longer has the repeated ones.
        wh.write(all_findings(spark, base_dir).withColumn("layer", F.lit("bronze")), "meta", "issues")

    def silver():
        for name, kinds in (("visits", S.VISIT_KINDS), ("patients", S.PATIENT_KINDS)):
            b = wh.read(spark, "bronze", name)
            wh.write(S.with_type_metadata(S.build_silver(b, kinds), kinds), "silver", name, partition="_batch_id")
            stats = S.cleaning_stats(b, kinds)
            wh.write(S.cleaning_findings(stats, f"silver_{name}"), "meta", "cleaning_issues", name)

    def relationships():
        wh.write(clinic_suggestions(spark, base_dir), "meta", "suggestions")

    fns = {"upload": upload, "bronze": bronze, "profile": profile, "quality": quality, "silver": silver,
           "relationships": relationships}
    for name in STEPS:
        step(name, fns[name])
    return stage_summary(spark, wh)


def stage_summary(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Rows per stage of a finished approval run."""
    counts = []
    for name in ("visits", "patients"):
        counts.append(("bronze", name, wh.read(spark, "bronze", name).count()))
        counts.append(("silver", name, wh.read(spark, "silver", name).count()))
    n_issues = wh.read(spark, "meta", "issues").count()
    n_sugg = wh.read(spark, "meta", "suggestions").count()
    counts.append(("quality", None, n_issues))
    counts.append(("relationships", None, n_sugg))
    batch_stage = "awaiting_approval" if n_sugg > 0 else "silver_done"
    rows = [(s, t, int(n), "done", batch_stage) for s, t, n in counts]
    return spark.createDataFrame(rows, "stage string, table_name string, rows bigint, stage_status string, "
                                       "batch_stage string")


def rerun_after_stop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stop a run right after Bronze, restart it, and return the finished run's stages."""
    wh = new_warehouse(spark, "rerun")
    try:
        run_until_approval(spark, base_dir, wh, run_id="r1", stop_after="bronze")
    except StopRequested:
        log.info("run stopped after bronze; restarting")
    return run_until_approval(spark, base_dir, wh, run_id="r1")


def run_until_approval_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approval run into a fresh warehouse under the checkpoint folder."""
    return run_until_approval(spark, base_dir)


def record_decisions(spark: SparkSession, base_dir: str, wh: Warehouse) -> None:
    """Applied decisions (one row per pair, latest wins) and the invalid ones set aside."""
    decisions = read_table(spark, base_dir, "review_decisions")
    wh.write(A.latest_decisions(decisions), "meta", "decisions")
    wh.write(A.invalid_decisions(decisions), "meta", "decisions_rejected")
    wh.write(gold.apply_decisions(spark, base_dir).where(F.col("status").isin(A.APPROVED)), "meta", "approved")


def build_gold(spark: SparkSession, base_dir: str, wh: Warehouse, strict: bool = False) -> DataFrame:
    """Gated Gold build written into the warehouse. Blocked batches get no Gold
    rows and are listed in ``meta/blocked_batches``; with ``strict`` an
    ApprovalRequiredError is raised for them instead."""
    record_decisions(spark, base_dir, wh)
    wh.write(gold.approval_gate(spark, base_dir).where("not gold_allowed"), "meta", "blocked_batches")
    if strict:
        require_all_approved(spark, base_dir)
    tables = gold.gold_tables(spark, base_dir)
    rows = []
    for name, (role, df) in tables.items():
        partition = {"fact": "_batch_id", "view": "batch_id"}.get(role)
        wh.write(df, "gold", name, partition=partition)
        rows.append((name, role, spark.read.schema(df.schema).parquet(wh.path("gold", name)).count()))
    reg = spark.createDataFrame(rows, "table_name string, role string, row_count bigint")
    wh.write(reg, "meta", "gold_tables")
    return reg


def run_gold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold build into a fresh warehouse: one row per table written, with its role and row count."""
    return build_gold(spark, base_dir, new_warehouse(spark, "gold"))


def gold_flat_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every Silver table's rows of allowed batches, written to Gold as a flat table and registered."""
    wh = new_warehouse(spark, "gold_flat")
    ok = gold.allowed_batches(spark, base_dir).withColumnRenamed("batch_id", "_batch_id")
    rows = []
    for name, df in (("visits", silver_visits_table(spark, base_dir)), ("patients", silver_patients_table(spark, base_dir))):
        wh.write(df.join(ok, "_batch_id", "left_semi"), "gold", f"gold_{name}", partition="_batch_id")
        columns = len([c for c in df.columns if not c.startswith("_")])
        # The schema is given because a table without any row has no file to read it from.
        stored = spark.read.schema(df.schema).parquet(wh.path("gold", f"gold_{name}"))
        rows.append((f"gold_{name}", "flat", stored.count(), columns, f"silver_{name}"))
    registry = spark.createDataFrame(
        rows, "table_name string, role string, row_count bigint, column_count int, source_silver_table string")
    wh.write(registry, "meta", "gold_tables")
    wh.write(ok.select(F.col("_batch_id").alias("batch_id"), F.lit("gold_done").alias("stage")), "meta", "batch_stages")
    return registry


def require_all_approved(spark: SparkSession, base_dir: str) -> None:
    """Raise ApprovalRequiredError when any batch is blocked by the gate."""
    A.require_approval(gold.approval_gate(spark, base_dir))


def _batch_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    files = read_table(spark, base_dir, "upload_files").select("file_id", "batch_id").dropDuplicates(["file_id"])
    parts = []
    for t in ("visit_rows", "patient_rows"):
        ids = read_table(spark, base_dir, t).select(F.col("source_file_id").alias("file_id")).distinct()
        parts.append(ids.join(files, "file_id").select("batch_id").distinct().withColumn("t", F.lit(t)))
    u = reduce(DataFrame.unionByName, parts)
    return u.groupBy("batch_id").agg(F.count(F.lit(1)).cast("int").alias("tables"))


def batch_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch: files, tables per layer and the derived stage, newest first."""
    u = read_table(spark, base_dir, "upload_files")
    reg = catalog.register_uploads(spark, base_dir)
    files = u.dropDuplicates(["file_id"]).groupBy("batch_id").agg(
        F.min("uploaded_at").alias("created_at"), F.count(F.lit(1)).cast("bigint").alias("files"))
    acc = reg.where("accepted").groupBy("batch_id").agg(F.count(F.lit(1)).cast("bigint").alias("accepted_files"))
    tables = _batch_tables(spark, base_dir)
    g = gold.approval_gate(spark, base_dir).select("batch_id", F.col("gold_allowed").alias("gold_done"))
    j = files.join(acc, "batch_id", "left").join(tables, "batch_id", "left").join(g, "batch_id", "left")
    n = F.coalesce(F.col("tables"), F.lit(0)).cast("int")
    stage = (F.when(F.col("gold_done"), F.lit("gold_done")).when(n > 1, F.lit("awaiting_approval"))
             .when(n == 1, F.lit("silver_done")).otherwise(F.lit("uploaded")))
    return j.select("batch_id", "created_at", "files", F.coalesce("accepted_files", F.lit(0)).cast("bigint").alias(
        "accepted_files"), n.alias("bronze_tables"), n.alias("silver_tables"),
        F.coalesce("gold_done", F.lit(False)).alias("gold_done"), stage.alias("stage")).orderBy(
        F.col("created_at").desc(), "batch_id")


PROGRESS_STEPS = ["upload", "bronze", "silver", "relationships", "approval", "gold"]


def run_step_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status of each processing step per batch after the approval and Gold runs."""
    bs = batch_status(spark, base_dir)
    steps = F.array(*[F.struct(F.lit(s).alias("step"), F.lit(i + 1).alias("step_order"))
                      for i, s in enumerate(PROGRESS_STEPS)])
    x = bs.select("batch_id", "silver_tables", "gold_done", F.inline(steps))
    st = (F.when(F.col("step").isin("upload", "bronze", "silver"), F.lit("done"))
          .when(F.col("step") == "relationships",
                F.when(F.col("silver_tables") >= 2, F.lit("done")).otherwise(F.lit("skipped")))
          .otherwise(F.when(F.col("gold_done"), F.lit("done")).otherwise(F.lit("pending"))))
    return x.select("batch_id", "step", F.col("step_order").cast("int"), st.alias("status"))


def artifact_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored tables of each batch by layer, with file counts and bytes.

    Runs the approval and Gold runs into a fresh warehouse and lists its
    Parquet files (paths and sizes only; the file contents are not read).
    """
    wh = new_warehouse(spark, "inventory")
    run_until_approval(spark, base_dir, wh)
    build_gold(spark, base_dir, wh)
    return inventory(spark, wh)


LAYER_RANK = {"registry": 0, "bronze": 1, "silver": 2, "gold": 3, "meta": 4}


def inventory(spark: SparkSession, wh: Warehouse) -> DataFrame:
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
             .option("recursiveFileLookup", "true").load(wh.root).select("path", "length"))
    rel = F.regexp_replace("path", "^.*?" + wh.root.rstrip("/").split("/")[-1] + "/", "")
    parts = files.select(rel.alias("rel"), "length")
    parts = parts.select(
        F.split("rel", "/")[0].alias("layer"), F.split("rel", "/")[1].alias("table_name"),
        F.regexp_extract("rel", "_batch_id=([^/]*)", 1).alias("batch"), "length")
    rank = F.create_map(*[F.lit(x) for k, v in LAYER_RANK.items() for x in (k, v)])
    agg = parts.groupBy("layer", "table_name", F.when(F.col("batch") == "", None).otherwise(
        F.col("batch")).alias("batch_id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("file_count"), F.sum("length").cast("bigint").alias("total_bytes"))
    return agg.orderBy(rank[F.col("layer")], "table_name", "batch_id")


def export_csv_bundle(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Non-empty Bronze and Silver tables as CSV with header, data columns only."""
    out = out_dir or f"{checkpoint_root(spark).rstrip('/')}/exports-{uuid.uuid4().hex}"
    tables = [("bronze", "bronze_visits", bronze_visits(spark, base_dir)),
              ("bronze", "bronze_patients", bronze_patients(spark, base_dir)),
              ("silver", "clean_visits_silver", clean_visits_silver(spark, base_dir)),
              ("silver", "clean_patients_silver", clean_patients_silver(spark, base_dir))]
    rows = []
    for layer, name, df in tables:
        data = df.select([c for c in df.columns if not c.startswith("_")])
        if data.isEmpty():
            continue
        path = f"{out}/csv/{layer}/{name}"
        data.write.mode("overwrite").option("header", True).csv(path)
        rows.append((layer, name, spark.read.option("header", True).csv(path).count(), len(data.columns)))
    return spark.createDataFrame(rows, "layer string, table_name string, rows_written bigint, columns_written int")


def export_parquet_bundle(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bronze, Silver and Gold tables of the run as Parquet folders."""
    out = out_dir or f"{checkpoint_root(spark).rstrip('/')}/exports-{uuid.uuid4().hex}"
    tables = [("bronze", "bronze_visits", bronze_visits(spark, base_dir)),
              ("bronze", "bronze_patients", bronze_patients(spark, base_dir)),
              ("silver", "clean_visits_silver", silver_visits_table(spark, base_dir)),
              ("silver", "clean_patients_silver", silver_patients_table(spark, base_dir)),
              ("gold", "gold_dim_patients", gold.gold_dim_patients(spark, base_dir)),
              ("gold", "gold_dim_departments", gold.gold_dim_departments(spark, base_dir)),
              ("gold", "gold_fact_visits", gold.gold_fact_visits(spark, base_dir))]
    rows = []
    for layer, name, df in tables:
        path = f"{out}/parquet/{layer}/{name}"
        df.write.mode("overwrite").parquet(path)
        rows.append((layer, name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "layer string, table_name string, rows_written bigint")


def export_gold_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gold fact rows per allowed batch and the dimensions once, as CSV; a failing
    table is logged and skipped."""
    out = out_dir or f"{checkpoint_root(spark).rstrip('/')}/exports-{uuid.uuid4().hex}"
    ok = gold.allowed_batches(spark, base_dir)
    fact = gold.gold_fact_visits(spark, base_dir).join(ok.withColumnRenamed("batch_id", "_batch_id"), "_batch_id",
                                                       "left_semi")
    rows = []
    try:
        path = f"{out}/gold_csv/gold_fact_visits"
        fact.write.mode("overwrite").partitionBy("_batch_id").option("header", True).csv(path)
        written = spark.read.option("header", True).csv(path).groupBy("_batch_id").count().collect()
        rows += [(r["_batch_id"], "gold_fact_visits", int(r["count"])) for r in written]
    except Exception as exc:  # a failing table is logged and skipped
        log.warning("gold_fact_visits export failed: %s", exc)
    for name, df in (("gold_dim_patients", gold.gold_dim_patients(spark, base_dir)),
                     ("gold_dim_departments", gold.gold_dim_departments(spark, base_dir))):
        try:
            path = f"{out}/gold_csv/{name}"
            df.write.mode("overwrite").option("header", True).csv(path)
            rows.append((None, name, spark.read.option("header", True).csv(path).count()))
        except Exception as exc:  # a failing table is logged and skipped
            log.warning("%s export failed: %s", name, exc)
    return spark.createDataFrame(rows, "batch_id string, table_name string, rows_written bigint")


def export_reports(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quality findings, approved relationships and the data dictionary as JSON reports."""
    out = out_dir or f"{checkpoint_root(spark).rstrip('/')}/exports-{uuid.uuid4().hex}"
    reports = {
        "quality": all_findings(spark, base_dir),
        "relationships": gold.apply_decisions(spark, base_dir).where(F.col("status").isin(A.APPROVED)),
        "dictionary": catalog.data_dictionary(spark, base_dir),
    }
    rows = []
    for name, df in reports.items():
        path = f"{out}/reports/{name}"
        df.write.mode("overwrite").json(path)
        rows.append((name, spark.read.json(path).count()))
    return spark.createDataFrame(rows, "report string, item_count bigint")
