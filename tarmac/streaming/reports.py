"""Streaming reports over the drop-record stream.

The stream is the drop records as their uploads arrive (files of an inbox, read with a
fixed schema). Each report is a running aggregation whose state lives in the query's
checkpoint, so a restart goes on where the last run stopped. The answer is read from
that state as a batch. Every key keeps a few plain values, however often it occurs, and
records of a frequent key are combined before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tarmac.functions.typing import drop_date
from tarmac.plans.stage import parse_records
from tarmac.schemas import DROP_RECORDS

_STATUS_FIELDS = ["uploaded_at", "drop_name", "flight_no", "status", "actual_departure", "actual_arrival"]
WATERMARK_DELAY = "4 days"


def record_stream(spark: SparkSession, inbox: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drop records arriving as files under ``inbox`` (any folder depth), fixed schema."""
    reader = spark.readStream.schema(DROP_RECORDS).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(inbox)


def _process(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything that has arrived."""
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def _state(spark: SparkSession, checkpoint: str, *values: str) -> DataFrame:
    """Grouping columns and aggregates, named ``values``, of the aggregation that ``checkpoint`` holds."""
    stored = spark.read.format("statestore").load(checkpoint).select("key.*", "value.*")
    return stored.toDF(*stored.columns[: -len(values)], *values)


def _running(aggregated: DataFrame, checkpoint: str, *values: str) -> DataFrame:
    """The state of a running aggregation after everything that has arrived."""
    _process(aggregated.writeStream.format("noop").outputMode("update"), checkpoint)
    return _state(aggregated.sparkSession, checkpoint, *values)


def stream_dedupe_records(stream: DataFrame, checkpoint: str) -> DataFrame:
    """One row per distinct (drop, record text): first upload time, its smallest record id, copies."""
    first = F.min(F.struct("uploaded_at", "record_id"))
    copies = _running(stream.groupBy("drop_name", "record").agg(first, F.count(F.lit(1))), checkpoint, "first", "copies")
    return copies.select("drop_name", "record", F.col("first.uploaded_at").alias("first_seen"), "first.record_id", "copies")


def stream_latest_status(stream: DataFrame, checkpoint: str) -> DataFrame:
    """Latest reported state of every exported flight, by upload arrival."""
    rows, _ = parse_records(stream)
    latest = rows.where("flight_id is not null").groupBy("flight_id").agg(F.max(F.struct(*_STATUS_FIELDS)))
    return _running(latest, checkpoint, "latest").select("flight_id", "latest.*")


def stream_bookings_per_flight(stream: DataFrame, checkpoint: str) -> DataFrame:
    """Number of distinct tickets seen with each exported flight, and when it was last seen."""
    rows, _ = parse_records(stream)
    tickets = rows.where("flight_id is not null").groupBy("flight_id", "ticket_no").agg(F.max("uploaded_at"))
    seen = _running(tickets, checkpoint, "last_seen")
    return seen.groupBy("flight_id").agg(F.count("ticket_no").alias("tickets"), F.max("last_seen").alias("last_seen"))


def stream_drop_day_counts(stream: DataFrame, closed: str, checkpoint: str) -> DataFrame:
    """Records, uploads and flights per one-day event-time window of the drop date.

    Event time is the drop date at midnight UTC with a four-day watermark. Counts of
    days that the watermark has passed move from the state to the table ``closed``.
    """
    spark = stream.sparkSession
    rows, _ = parse_records(stream)
    timed = rows.withColumn("event_time", F.to_timestamp(drop_date(F.col("drop_name")))).withWatermark("event_time", WATERMARK_DELAY)
    counts = timed.groupBy(F.window("event_time", "1 day"), "drop_name", "uploaded_at", "flight_id").agg(F.count(F.lit(1)).alias("records"))
    _process(counts.writeStream.format("parquet").option("path", closed).outputMode("append"), checkpoint)
    days = spark.read.schema(counts.schema).parquet(closed).unionByName(_state(spark, checkpoint, "records"))
    return days.groupBy("window").agg(
        F.sum("records").alias("records"),
        F.count_distinct("drop_name", "uploaded_at").alias("uploads"),
        F.count_distinct("flight_id").alias("flights"),
    ).select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "records", "uploads", "flights")
