"""The warehouse: a hand-worked fixture, the batch-by-batch invariant and replays."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tarmac.functions.typing import drop_date
from tarmac.plans import warehouse as wh
from tarmac.schemas import SOURCE_SCHEMAS, WAREHOUSE_TABLES
from tarmac.session import checkpoint_root
from tarmac.sources.tables import read_source

UTC = dt.timezone.utc


def _t(month, day, hour, minute=0):
    return dt.datetime(2016, month, day, hour, minute, tzinfo=UTC)


@pytest.fixture(scope="module")
def golden(spark):
    """Eight flights around the export window with the edge cases of each layer."""
    # Made-up airports, passengers and flights for the test.
    airports = [("AAA", "Alpha", "Northtown"), ("BBB", "Beta, Intl", "Москва"), ("CCC", "Gamma", "Southtown"), ("DDD", "Unused", "Nowhere")]
    aircrafts = [("J01", "Jet One"), ("J02", "Jet Two")]
    seats = [("J01", "1A", "Economy"), ("J01", "1B", "Economy"), ("J01", "2A", "Business")]
    tickets = [("T1", "P1", "NAME ONE"), ("T2", "P2", "NAME TWO"), ("T3", "P1", "NAME ONE"), ("T4", "P3", "   "), ("T5", "P4", "NEVER FLEW")]
    segments = [
        ("T1", 1, "Economy", Decimal("50.00")),
        ("T1", 2, "Economy", Decimal("100.00")),
        ("T2", 2, "Business", Decimal("300.50")),
        ("T3", 3, "Comfort", Decimal("200.00")),
        ("T2", 4, "Economy", Decimal("80.00")),
        ("T2", 7, "Economy", Decimal("120.00")),
        ("T4", 7, "Economy", Decimal("70.00")),
        ("T9", 7, "Economy", Decimal("90.00")),
    ]

    def flight(fid, no, dep, arr, craft, sd, ad, sa, aa, status="Arrived"):
        return (fid, no, sd, sa, dep, arr, status, craft, ad, aa)

    flights = [
        flight(1, "FL0001", "AAA", "BBB", "J01", _t(3, 1, 0), _t(3, 1, 0), _t(3, 1, 2), _t(3, 1, 2)),
        flight(2, "FL0002", "AAA", "BBB", "J01", _t(3, 2, 10), _t(3, 2, 10, 59), _t(3, 2, 12), _t(3, 2, 13)),
        flight(3, "FL0003X", "BBB", "CCC", "J01", _t(3, 3, 23), _t(3, 5, 0, 30), _t(3, 4, 1), _t(3, 5, 2, 30)),
        flight(4, "FL0004", "AAA", "BBB", "J01", _t(3, 4, 10), None, _t(3, 4, 12), None, "Cancelled"),
        flight(5, "FL0005", "AAA", "BBB", "J01", _t(3, 5, 10), _t(3, 5, 10), _t(3, 5, 12), _t(3, 5, 12)),
        flight(6, "FL0006", "AAA", "BBB", "J02", _t(3, 6, 10), _t(3, 6, 10), _t(3, 6, 12), _t(3, 6, 12)),
        flight(7, "FL0007", "BBB", "AAA", "J01", _t(3, 7, 10), _t(3, 7, 8, 30), _t(3, 7, 12), _t(3, 7, 11, 30)),
        flight(8, "FL0008", "AAA", "BBB", "J01", _t(5, 1, 0), _t(5, 1, 0), _t(5, 1, 2), _t(5, 1, 2)),
    ]

    def mk(rows, name):
        return spark.createDataFrame(rows, SOURCE_SCHEMAS[name])

    return {
        "airports": mk(airports, "airports"),
        "aircrafts": mk(aircrafts, "aircrafts"),
        "seats": mk(seats, "seats"),
        "tickets": mk(tickets, "tickets"),
        "ticket_flights": mk(segments, "ticket_flights"),
        "flights": mk(flights, "flights"),
    }


def _scratch(spark):
    return f"{checkpoint_root(spark)}/test-{uuid.uuid4().hex[:10]}"


def test_drop_by_drop_equals_all_at_once(spark, data_dir):
    """Folding the drops one run at a time gives the same warehouse as one run over all."""
    records = read_source(spark, os.path.join(data_dir, "odd"), "drop_records")
    names = ["12-26-2023.csv", "12-27-2023.csv", "12-28-2023.csv", "12-31-2023.csv", "01-01-2024.csv"]
    records = records.where(F.col("drop_name").isin(names))
    base = _scratch(spark)
    whole = wh.backfill(records, f"{base}/whole")
    state_root = None
    for i, name in enumerate(sorted(names, key=lambda n: (n[6:10], n[:5]))):
        one = records.where(F.col("drop_name") == name)
        if state_root is None:
            run = wh.backfill(one, f"{base}/step{i}")
        else:
            run = wh.refresh(one, state_root, f"{base}/step{i}")
        state_root = run.root
    stepped = wh.read_warehouse(spark, state_root)
    for name in WAREHOUSE_TABLES:
        a, b = whole.tables[name], stepped[name]
        assert a.exceptAll(b).count() == 0, name
        assert b.exceptAll(a).count() == 0, name


def test_refresh_on_created_empty_warehouse_equals_backfill(spark, data_dir):
    records = read_source(spark, os.path.join(data_dir, "sf0.001"), "drop_records")
    base = _scratch(spark)
    empty = wh.create_warehouse(spark, f"{base}/empty")
    assert all(df.count() == 0 for df in empty.values())
    fresh = wh.backfill(records, f"{base}/whole")
    onto = wh.refresh(records, f"{base}/empty", f"{base}/onto")
    for name in WAREHOUSE_TABLES:
        assert fresh.tables[name].exceptAll(onto.tables[name]).count() == 0, name
        assert onto.tables[name].exceptAll(fresh.tables[name]).count() == 0, name


def test_fact_prices_reconcile_with_segments(spark, data_dir):
    from tarmac.jobs import warehouse as jobs

    out = jobs.fact_price_reconciliation(spark, os.path.join(data_dir, "odd")).collect()
    assert out
    assert all(r.difference == 0 and r.fact_rows == r.segment_rows for r in out)


def test_trusted_and_checked_state_agree(spark, data_dir):
    records = read_source(spark, os.path.join(data_dir, "odd"), "drop_records")
    earlier = records.where(~F.col("drop_name").isin("01-15-2024.csv", "01-16-2024.csv"))
    later = records.where(F.col("drop_name").isin("01-15-2024.csv", "01-16-2024.csv"))
    base = _scratch(spark)
    state = wh.backfill(earlier, f"{base}/state")
    stage, _ = wh.stage_drops(later, f"{base}/in")
    staged, batches = wh.sequence_batches(stage, ["drop_name"], ["drop_date"])
    trusted = wh.run_batches(staged, batches, f"{base}/t", wh.read_warehouse(spark, state.root), trust_state=True)
    checked = wh.run_batches(staged, batches, f"{base}/c", wh.read_warehouse(spark, state.root), trust_state=False)
    for name in WAREHOUSE_TABLES:
        assert trusted.tables[name].exceptAll(checked.tables[name]).count() == 0, name
        assert checked.tables[name].exceptAll(trusted.tables[name]).count() == 0, name
