"""Edge cases of the loads: rejects with reasons, two flight versions, id stability, drop order."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tarmac.plans import warehouse as wh
from tarmac.plans.stage import read_latest_drop
from tarmac.schemas import DROP_RECORDS
from tarmac.session import checkpoint_root

UTC = dt.timezone.utc


def _rec(ticket="T1", pid="P1", name="NAME ONE", fid="2", fare="Economy", amount="100.00", fno="FL0002",
         sd="2016-03-02 10:00:00+00", ad="2016-03-02 10:59:00+00", dep="AAA", sa="2016-03-02 12:00:00+00",
         aa="2016-03-02 13:00:00+00", arr="BBB", status="Arrived", craft="J01", model="Jet One", seats="3"):
    # Made-up booking records for the test.
    fields = [ticket, pid, name, fid, fare, amount, fno, sd, ad, dep, "Alpha", "Northtown", sa, aa, arr, "Beta", "Southtown",
              status, craft, model, seats]
    return ",".join(fields)


def _records(spark, rows):
    data = [
        (i + 1, drop, "part-00000.csv", i + 1, dt.datetime(int(drop[6:10]), int(drop[:2]), int(drop[3:5]), 1, tzinfo=UTC), rec)
        for i, (drop, rec) in enumerate(rows)
    ]
    return spark.createDataFrame(data, DROP_RECORDS)


def _run(spark, rows):
    return wh.backfill(_records(spark, rows), f"{checkpoint_root(spark)}/cases-{uuid.uuid4().hex[:8]}")


def test_rejects_carry_reasons(spark):
    rows = [
        ("03-01-2024.csv", _rec()),
        ("03-01-2024.csv", _rec(ticket="T2", fid="12.0")),
        ("03-01-2024.csv", _rec(ticket="T3", amount="100000000")),
        ("03-01-2024.csv", _rec(craft="J02", model="A model name of 21 ch", fid="5", ticket="T5")),
    ]
    run = _run(spark, rows)
    rejects = {(r.table_name, r.reason) for r in run.rejects.collect()}
    assert ("aircraft", "type") in rejects
    assert ("flights", "type") in rejects
    assert ("ticket_flights", "type") in rejects
    assert ("flights", "foreign_key") in rejects
    assert run.tables["ticket_flight"].count() == 1
    for r in run.balance.collect():
        assert r.landing_rows == r.rejected_rows + r.inserted_rows + r.updated_rows + r.skipped_rows


def test_a_violation_can_fail_the_run(spark):
    rows = [("03-01-2024.csv", _rec()), ("03-01-2024.csv", _rec(ticket="T2", fid="12.0"))]
    folder = f"{checkpoint_root(spark)}/cases-{uuid.uuid4().hex[:8]}"
    with pytest.raises(ValueError, match=r"1 of flights \(type\)"):
        wh.backfill(_records(spark, rows), folder, on_violation="fail")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        spark.read.parquet(f"{folder}/warehouse")
    assert wh.backfill(_records(spark, rows[:1]), folder, on_violation="fail").tables["flights"].count() == 1


def test_a_drop_of_malformed_records_has_zero_counts(spark):
    run = _run(spark, [("03-01-2024.csv", "cut,off"), ("03-02-2024.csv", _rec())])
    rows = {(r.drop_name, r.table_name): (r.landing_rows, r.inserted_rows) for r in run.balance.collect()}
    assert len(rows) == 10
    assert rows["03-01-2024.csv", "flights"] == (0, 0) and rows["03-02-2024.csv", "flights"] == (1, 1)


def test_two_versions_of_a_flight_in_one_drop_fail(spark):
    rows = [("03-01-2024.csv", _rec()), ("03-01-2024.csv", _rec(ticket="T2", status="Delayed"))]
    with pytest.raises(Exception, match="two versions"):
        _run(spark, rows)


def test_later_drop_updates_flight_but_not_facts_and_ids_stay(spark):
    first = [("03-01-2024.csv", _rec()), ("03-01-2024.csv", _rec(ticket="T2", pid="P2", name="NAME TWO"))]
    base = _run(spark, first)
    later = _records(spark, [
        ("03-02-2024.csv", _rec(aa="2016-03-02 15:00:00+00")),
        ("03-02-2024.csv", _rec(ticket="T0", pid="P0", name="NEW ONE", aa="2016-03-02 15:00:00+00")),
        ("03-02-2024.csv", _rec(name="RENAMED", aa="2016-03-02 15:00:00+00", amount="999.00")),
    ])
    run = wh.refresh(later, base.root, f"{checkpoint_root(spark)}/cases-{uuid.uuid4().hex[:8]}")
    ids = {r.passenger_id: r.id for r in run.tables["dim_passengers"].collect()}
    assert ids == {"P1": 1, "P2": 2, "P0": 3}
    names = {r.passenger_id: r.passenger_name for r in run.tables["passenger"].collect()}
    assert names["P1"] == "NAME ONE"
    flight = run.tables["flights"].where("flight_id = 2").first()
    assert flight.actual_arrival == dt.datetime(2016, 3, 2, 15, 0)
    fact = {r.ticket_no: r for r in run.tables["fact_flights"].collect()}
    assert fact["T1"].delay_arrival == 1 and fact["T1"].price == 100
    assert fact["T0"].delay_arrival == 3
    assert run.appended.count() == 1


def test_latest_drop_is_by_date_not_name(spark):
    rows = [("12-31-2023.csv", _rec()), ("01-01-2024.csv", _rec(ticket="T9"))]
    got = read_latest_drop(_records(spark, rows)).select("drop_name", "ticket_no").collect()
    assert [(r.drop_name, r.ticket_no) for r in got] == [("01-01-2024.csv", "T9")]


def test_replaced_upload_disappears(spark):
    recs = _records(spark, [("03-01-2024.csv", _rec()), ("03-01-2024.csv", _rec(ticket="T2"))])
    later = recs.where("record_id = 2").withColumn("uploaded_at", F.col("uploaded_at") + F.expr("interval 5 hours"))
    merged = recs.where("record_id = 1").unionByName(later)
    from tarmac.plans.stage import ingest_stage

    stage, _ = ingest_stage(merged)
    assert [r.ticket_no for r in stage.collect()] == ["T2"]
