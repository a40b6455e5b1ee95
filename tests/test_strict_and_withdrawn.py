"""All-or-nothing loads and withdrawn drops against plain-Python replays."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tarmac.plans import warehouse as wh
from tarmac.plans.strict import load_strictly
from tarmac.schemas import DROP_RECORDS
from tarmac.session import prepare_session, scratch_dir
from tarmac.sources.tables import read_source
from test_warehouse_bruteforce import replay

WITHDRAWN = ["01-01-2024.csv", "12-18-2023.csv", "01-16-2024.csv"]


@pytest.fixture(scope="module")
def built(spark, data_dir):
    prepare_session(spark)
    records = read_source(spark, os.path.join(data_dir, "odd"), "drop_records")
    root = scratch_dir(spark, "withdraw-test")
    return records, root, wh.backfill(records, root)


@pytest.mark.parametrize("drop", WITHDRAWN)
def test_withdrawn_drop_leaves_no_trace(spark, built, drop):
    """Every table equals a replay without the drop, and known members keep their ids."""
    records, root, full = built
    run = wh.withdraw_drop(root, drop, scratch_dir(spark, "withdraw-test"), spark)
    t = run.tables
    calendar = {r["date"]: r["id"] for r in t["dim_calendar"].collect()}
    rows = [r.asDict() for r in records.collect() if r.drop_name != drop]
    pas, port, craft, flights, segs, dims, fact = replay(rows, calendar)
    assert {r.passenger_id: r.passenger_name for r in t["passenger"].collect()} == pas
    assert {r.airport_code: (r.airport_name, r.city) for r in t["airport"].collect()} == port
    assert {r.aircraft_code: (r.model, r.seats_cnt) for r in t["aircraft"].collect()} == craft
    assert {r.flight_id: r.status for r in t["flights"].collect()} == {f: v[7] for f, v in flights.items()}
    assert {(r.ticket_no, r.flight_id): r.amount for r in t["ticket_flight"].collect()} == {k: v[2] for k, v in segs.items()}
    assert not run.rejects.where(run.rejects.drop_name == drop).count()
    to_replay = []
    for name, key, column, replayed in [
        ("dim_passengers", "passenger_id", "id", "p"), ("dim_airports", "airport_code", "airport_id", "a"),
        ("dim_aircrafts", "aircraft_code", "aircraft_id", "c"), ("dim_tariff", "fare_conditions", "id", "t"),
    ]:
        old = {r[key]: r[column] for r in full.tables[name].collect()}
        new = {r[key]: r[column] for r in t[name].collect()}
        assert new.keys() == dims[replayed].keys() and len(set(new.values())) == len(new)
        assert all(new[k] == old[k] if k in old else new[k] > max(old.values()) for k in new)
        to_replay.append({i: dims[replayed][k] for k, i in new.items()} | {None: None})
    p, a, c, tariff = to_replay
    got = {}
    for r in t["fact_flights"].collect():
        got[(r.ticket_no, r.flight_id)] = (
            r.flight_id, r.flight_no, p[r.pass_id], r.date_departure_id, r.date_arrival_id, r.delay_departure, r.delay_arrival,
            a[r.departure_airport_id], a[r.arrival_airport_id], c[r.aircraft_id], tariff[r.tariff], r.price, r.ticket_no,
        )
    assert got == fact


def test_unknown_drop_changes_nothing(spark, built):
    _, root, _ = built
    assert wh.withdraw_drop(root, "02-30-2024.csv", scratch_dir(spark, "withdraw-test"), spark) is None


def record(ticket, flight, name="ANN", amount="10.00", craft="A1", seats="5", port="AAA"):
    at = "2016-03-02 10:00:00+00"
    passenger = f"P{ticket}"
    return (f"T{ticket},{passenger},{name},{flight},Economy,{amount},QX1,{at},{at},{port},Name,City,{at},{at},BBB,Other,Town,Arrived,{craft},Model,{seats}")


def test_strict_loads(spark):
    """Made-up drops: a clean one, one of each fault, and what later drops can still load."""
    drops = {
        "12-30-2023.csv": [record(1, 1), record(2, 1)],
        # An over-long name stops the passengers, whose new segment then lacks its passenger.
        "12-31-2023.csv": [record(1, 1), record(3, 2, name="N" * 26)],
        # Two versions of a flight stop the flights only.
        "01-01-2024.csv": [record(4, 3), record(4, 3, port="CCC")],
        # Seats that are no number stop the aircraft, so its flight and segment fail too.
        "01-02-2024.csv": [record(5, 4, craft="A2", seats="many")],
        "01-03-2024.csv": [record(3, 2), record(6, 5, amount="nine")],
        "01-04-2024.csv": [record(3, 2), record(4, 3)],
        "01-05-2024.csv": ["broken"],
    }
    rows, n = [], 0
    for day, (name, records) in enumerate(drops.items(), 1):
        for line, text in enumerate(records, 1):
            n += 1
            rows.append((n, name, "f.csv", line, dt.datetime(2024, 2, day), text))
    prepare_session(spark)
    run = load_strictly(spark.createDataFrame(rows, DROP_RECORDS), scratch_dir(spark, "strict-test"))
    got = {(r.drop_name[:5], r.table_name): (r.landing_rows, r.bad_rows, r.loaded, r.table_rows) for r in run.loads.collect()}
    want = {
        "12-30": [(2, 0, True, 2), (2, 0, True, 2), (1, 0, True, 1), (1, 0, True, 1), (2, 0, True, 2)],
        "12-31": [(2, 1, False, 2), (2, 0, True, 2), (1, 0, True, 1), (2, 0, True, 2), (2, 1, False, 2)],
        "01-01": [(1, 0, True, 3), (3, 0, True, 3), (1, 0, True, 1), (2, 0, False, 2), (1, 1, False, 2)],
        "01-02": [(1, 0, True, 4), (2, 0, True, 3), (1, 1, False, 1), (1, 1, False, 2), (1, 1, False, 2)],
        "01-03": [(2, 0, True, 6), (2, 0, True, 3), (1, 0, True, 1), (2, 0, True, 3), (2, 1, False, 2)],
        "01-04": [(2, 0, True, 6), (2, 0, True, 3), (1, 0, True, 1), (2, 0, True, 4), (2, 0, True, 4)],
        "01-05": [(0, 0, True, 6), (0, 0, True, 3), (0, 0, True, 1), (0, 0, True, 4), (0, 0, True, 4)],
    }
    names = ["passengers", "airports", "aircraft", "flights", "ticket_flights"]
    assert got == {(day, name): row for day, rows in want.items() for name, row in zip(names, rows)}
    assert {name: table.count() for name, table in run.tables.items()} == dict(
        passenger=6, airport=3, aircraft=1, flights=4, ticket_flight=4
    )
    held = run.held_back.where("drop_name = '12-31-2023.csv' and table_name = 'passengers'").collect()
    assert sorted((r.row_text[:2], r.reason) for r in held) == [("P1", None), ("P3", "type")]
