"""A large drop, upload or flight stays spread over tasks, and nothing is computed twice."""

from __future__ import annotations

import datetime as dt
import re
from contextlib import contextmanager

from pyspark.sql import functions as F
from tarmac.plans.normalise import check_segment_references, in_batches, load_normalised
from tarmac.plans.stage import latest_uploads, split_all
from tarmac.plans.warehouse import sequence_batches, split_latest_drop
from tarmac.schemas import EXTRACT_COLUMNS
from tarmac.streaming.ingest import parsed_upload_stream, stream_uploads

RECORD = "1,p,ANN,7,Economy,5.00,AB1,2016-03-02 10:00:00+00,2016-03-02 10:00:00+00,AAA,A,A,2016-03-02 12:00:00+00,2016-03-02 12:00:00+00,BBB,B,B,Arrived,C1,Jet,9"


@contextmanager
def no_small_tables(spark):
    """Tables as the planner sees them when they are large."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def stage_of(spark):
    fields = [F.lit(value).alias(name) for name, value in zip(EXTRACT_COLUMNS, RECORD.split(","))]
    return spark.range(3).select(F.lit("01-02-2024.csv").alias("drop_name"), F.lit(dt.date(2024, 1, 2)).alias("drop_date"), *fields)


def test_batches_are_numbered_where_their_rows_are(spark):
    with no_small_tables(spark):
        staged, _ = sequence_batches(stage_of(spark), ["drop_name"], ["drop_date"])
        assert "SortMergeJoin" not in plan(staged)
        assert staged.where("_seq = 0").count() == 3


def test_latest_upload_is_found_without_moving_records(spark):
    rows = [("a", 1, "old"), ("a", 2, "new"), ("b", 1, "only")]
    with no_small_tables(spark):
        latest = latest_uploads(spark.createDataFrame(rows, "drop_name string, uploaded_at int, record string"))
        assert "SortMergeJoin" not in plan(latest)
        assert {row.record for row in latest.collect()} == {"new", "only"}


def test_latest_drop_is_cut_out_before_its_records_are_parsed(spark):
    names = ["12-31-2023.csv", "01-02-2024.csv", "01-01-2024.csv", "01-02-2024.csv"]
    records = spark.createDataFrame([(name, i) for i, name in enumerate(names)], "drop_name string, record_id int")
    earlier, latest = split_latest_drop(records)
    assert "Join" not in plan(latest) + plan(earlier)
    assert {row.record_id for row in earlier.collect()} == {0, 2}
    assert {row.record_id for row in latest.collect()} == {1, 3}
    earlier, latest = split_latest_drop(records.limit(0))
    assert earlier.isEmpty() and latest.isEmpty()


def test_cached_in_order_each_table_reads_the_one_before(spark):
    staged, _ = sequence_batches(stage_of(spark), ["drop_name"], ["drop_date"])
    load = load_normalised(split_all(staged))
    frames = load.in_order()
    for df in frames:
        df.persist()
    try:
        # The cached segments read their checked landing rows from the cache, and these read flights and passengers.
        assert plan(load.ticket_flight).count("InMemoryRelation") > 3
        assert load.ticket_flight.count() == 1
    finally:
        for df in frames:
            df.unpersist()


def test_a_row_that_many_batches_hold_is_checked_once(spark):
    batches = [0, 2, 59, 61]
    numbered = spark.createDataFrame([(seq, f"drop {seq}") for seq in batches], "_seq long, drop_name string")
    staged = numbered.crossJoin(stage_of(spark).limit(1).select(*EXTRACT_COLUMNS))
    # The first batch lacks the passenger's name, so it stores no passenger.
    staged = staged.withColumn("passenger_name", F.when(F.col("_seq") > 0, F.col("passenger_name")))
    load = load_normalised(split_all(staged))
    segments = load.typed["ticket_flights"]
    assert segments.count() == 2
    assert {(row._seq, row._reason) for row in in_batches(segments).collect()} == {(0, "foreign_key"), (2, None), (59, None), (61, None)}
    assert [row._first_seq for row in load.ticket_flight.collect()] == [2]


def test_flights_and_passengers_are_not_sent_to_the_driver(spark):
    landed = spark.createDataFrame([(0, None, 7, "p"), (0, None, 8, "p")], "_seq long, _reason string, flight_id long, passenger_id string")
    flights = spark.createDataFrame([(7, 0)], "flight_id long, _first_seq long")
    passengers = spark.createDataFrame([("p", 0)], "passenger_id string, _first_seq long")
    checked = check_segment_references(landed, flights, passengers)
    assert "Broadcast" not in plan(checked)
    assert {(row.flight_id, row._reason) for row in checked.collect()} == {(7, None), (8, "foreign_key")}


def test_upload_stream_reads_a_file_once_and_keeps_malformed_records(spark, tmp_path):
    folder = tmp_path / "inbox" / "drop_name=01-02-2024.csv" / "upload=20240102T000000Z"
    folder.mkdir(parents=True)
    # Made up for the test: a whole record, and one that is cut short.
    (folder / "part-0.csv").write_text(f"{RECORD}\n1,p\n")
    for name, most in (("all", None), ("few", 1)):
        stream = parsed_upload_stream(spark, str(tmp_path / "inbox"), most)
        assert "Union" not in stream._jdf.queryExecution().analyzed().toString()
        writer = stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / f"{name}-log"))
        writer.trigger(availableNow=True).start(str(tmp_path / name)).awaitTermination()
        rows = spark.read.parquet(str(tmp_path / name)).orderBy("record_index").collect()
        assert [(row.record, row.malformed, row.model) for row in rows] == [(RECORD, False, "Jet"), ("1,p", True, None)]


def test_stored_uploads_keep_the_text_of_malformed_records_only(spark, tmp_path):
    folder = tmp_path / "inbox" / "drop_name=01-02-2024.csv" / "upload=20240102T000000Z"
    folder.mkdir(parents=True)
    # Made up for the test: a whole record, and one that is cut short.
    (folder / "part-0.csv").write_text(f"{RECORD}\n1,p\n")
    stream_uploads(spark, str(tmp_path / "inbox"), str(tmp_path / "stage"), str(tmp_path / "log"))
    rows = spark.read.parquet(str(tmp_path / "stage")).orderBy("record_index").collect()
    assert [(row.record, row.malformed, row.model) for row in rows] == [(None, False, "Jet"), ("1,p", True, None)]
