"""Streaming reports keep their state across micro-batches and restarts."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from tarmac.functions.typing import drop_date
from tarmac.plans.stage import parse_records
from tarmac.schemas import DROP_RECORDS
from tarmac.session import checkpoint_root
from tarmac.sources.tables import read_source
from tarmac.streaming import reports


def _write_uploads(records, inbox):
    folders = records.withColumn("upload", F.concat(F.date_format("uploaded_at", "yyyyMMddHHmmss"), F.lit("_"), F.col("drop_name")))
    # One task writes the folders in order, so that the uploads arrive in order.
    folders.select(*[f.name for f in DROP_RECORDS.fields], "upload").coalesce(1).write.mode("append").partitionBy("upload").parquet(inbox)


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _copies(records):
    first = F.min(F.struct("uploaded_at", "record_id")).alias("m")
    copies = records.groupBy("drop_name", "record").agg(first, F.count(F.lit(1)).alias("copies"))
    return copies.select("drop_name", "record", F.col("m.uploaded_at").alias("first_seen"), "m.record_id", "copies")


def _bookings(records):
    rows = parse_records(records)[0].where("flight_id is not null")
    return rows.groupBy("flight_id").agg(F.count_distinct("ticket_no").alias("tickets"), F.max("uploaded_at").alias("last_seen"))


def _status(records):
    rows = parse_records(records)[0].where("flight_id is not null")
    fields = ["uploaded_at", "drop_name", "flight_no", "status", "actual_departure", "actual_arrival"]
    return rows.groupBy("flight_id").agg(F.max(F.struct(*fields)).alias("v")).select("flight_id", "v.*")


def _days(records):
    start = F.to_timestamp(drop_date(F.col("drop_name")))
    return parse_records(records)[0].groupBy(start.alias("window_start"), (start + F.expr("interval 1 day")).alias("window_end")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("drop_name", "uploaded_at").alias("uploads"),
        F.count_distinct("flight_id").alias("flights"),
    )


@pytest.mark.parametrize(
    "report, tables, batch",
    [
        (reports.stream_dedupe_records, [], _copies),
        (reports.stream_bookings_per_flight, [], _bookings),
        (reports.stream_latest_status, [], _status),
        (reports.stream_drop_day_counts, ["closed"], _days),
    ],
)
def test_reports_span_batches_and_a_restart(spark, data_dir, report, tables, batch):
    """Uploads arrive in two parts, each read in several micro-batches."""
    recs = read_source(spark, os.path.join(data_dir, "odd"), "drop_records")
    cut = recs.select("uploaded_at").distinct().orderBy("uploaded_at").limit(12)
    base = f"{checkpoint_root(spark)}/stream-test-{uuid.uuid4().hex[:8]}"
    paths = [f"{base}/{name}" for name in [*tables, "checkpoint"]]
    arrived = None
    for part in (recs.join(cut, "uploaded_at", "left_semi"), recs.join(cut, "uploaded_at", "left_anti")):
        _write_uploads(part, f"{base}/inbox")
        arrived = part if arrived is None else arrived.union(part)
        _same(report(reports.record_stream(spark, f"{base}/inbox", 10), *paths), batch(arrived))
