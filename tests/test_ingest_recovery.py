"""An ingest run that dies before its commit is redone without duplicating fact rows."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from tarmac.plans import warehouse as wh
from tarmac.session import checkpoint_root
from tarmac.sources.tables import read_source
from tarmac.streaming import ingest


def _inbox(records, path):
    lines = F.array_sort(F.collect_list(F.struct("line_no", "record")))
    files = records.groupBy("drop_name", "uploaded_at", "file_name").agg(
        F.array_join(F.transform(lines, lambda x: x["record"]), "\n").alias("value")
    )
    files = files.withColumn("upload", ingest.upload_folder_value(F.col("uploaded_at")))
    files.select("drop_name", "upload", "value").write.mode("append").partitionBy("drop_name", "upload").text(path)


def test_interrupted_run_is_redone_cleanly(spark, data_dir, monkeypatch):
    recs = read_source(spark, os.path.join(data_dir, "sf0.001"), "drop_records")
    base = f"{checkpoint_root(spark)}/recovery-{uuid.uuid4().hex[:8]}"
    _inbox(recs, f"{base}/inbox")
    ingest.stream_uploads(spark, f"{base}/inbox", f"{base}/wh/stream_stage", f"{base}/ck")

    real_write = wh.write_table

    def failing_write(df, root, name):
        if name == "fact_flights":
            raise RuntimeError("executor lost")
        return real_write(df, root, name)

    monkeypatch.setattr(wh, "write_table", failing_write)
    with pytest.raises(RuntimeError):
        ingest.apply_pending(spark, f"{base}/wh/stream_stage", f"{base}/wh")
    assert ingest.committed_versions(spark, f"{base}/wh") == []
    monkeypatch.setattr(wh, "write_table", real_write)

    version = ingest.apply_pending(spark, f"{base}/wh/stream_stage", f"{base}/wh")
    assert version == 1
    redone = wh.read_warehouse(spark, f"{base}/wh/v1")["fact_flights"]

    clean = ingest.ingest_incremental(spark, f"{base}/inbox", f"{base}/ck2", f"{base}/wh2")
    assert redone.count() == redone.select("ticket_no", "flight_id").distinct().count()
    assert redone.exceptAll(clean).count() == 0 and clean.exceptAll(redone).count() == 0
    assert ingest.apply_pending(spark, f"{base}/wh/stream_stage", f"{base}/wh") == 1


def test_late_file_of_an_applied_upload_is_loaded(spark, data_dir):
    recs = read_source(spark, os.path.join(data_dir, "odd"), "drop_records").where("drop_name = '12-30-2023.csv'")
    recs = recs.withColumn("file_name", F.concat("file_name", (F.xxhash64(F.substring_index("record", ",", 4)) % 2).cast("string")))
    base = f"{checkpoint_root(spark)}/late-{uuid.uuid4().hex[:8]}"
    first = recs.agg(F.min("file_name")).first()[0]
    facts = []
    for part in (recs.where(F.col("file_name") == first), recs.where(F.col("file_name") != first)):
        _inbox(part, f"{base}/inbox")
        facts.append(ingest.ingest_incremental(spark, f"{base}/inbox", f"{base}/ck", f"{base}/wh").count())
    assert 0 < facts[0] < facts[1]
