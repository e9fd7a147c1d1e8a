"""Streams over small made-up exports."""

from datetime import datetime
from pathlib import Path

from mizan.streaming import visits as V
from mizan.tables import VISIT_COLUMNS


def test_bronze_stream_writes_one_file_per_batch(spark, tmp_path):
    fields = ", ".join(f"{c} string" for c in VISIT_COLUMNS)
    rows = [(f, r, *[f"{f}-{r}"] * len(VISIT_COLUMNS)) for f in (1, 2, 3) for r in range(1, 41)]
    schema = f"source_file_id bigint, source_row int, {fields}"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "in"))
    uploads = spark.createDataFrame([(f, f"b{f}", f"{f}.csv", datetime(2026, 1, f)) for f in (1, 2)],
                                    "file_id bigint, batch_id string, file_name string, uploaded_at timestamp")
    V.use_rocksdb_state(spark)
    out = tmp_path / "out"
    stream = spark.readStream.schema(schema).parquet(str(tmp_path / "in"))
    V.bronze_visits_stream(stream, uploads, str(out), str(tmp_path / "checkpoint")).awaitTermination()
    assert spark.read.parquet(str(out)).count() == len(rows)
    files = [p.parent.name for p in Path(out).rglob("*.parquet")]
    assert sorted(files) == ["_batch_id=__unregistered__", "_batch_id=b1", "_batch_id=b2"]
