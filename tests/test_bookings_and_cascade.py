"""Booking changes, the flat mart, cascading deletes and lost segments against plain Python."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from tarmac.jobs import stage, warehouse
from tarmac.plans.bookings import booking_changes
from tarmac.plans.cascade import StillReferenced, delete_airport
from tarmac.session import scratch_dir


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def changes(rows):
    """Changes of (flight, ticket, day, amount) rows, drop by drop."""
    listed = defaultdict(lambda: defaultdict(dict))
    for flight, ticket, day, amount in rows:
        if flight is not None and ticket is not None:
            tickets = listed[flight][day]
            known = [a for a in (tickets.get(ticket), amount) if a is not None]
            tickets[ticket] = min(known, default=None)
    found = set()
    for flight, days in listed.items():
        before = {}
        for day in sorted(days):
            now = days[day]
            found |= {(flight, t, day, "added", None, now[t]) for t in now.keys() - before.keys()}
            found |= {(flight, t, day, "removed", before[t], None) for t in before.keys() - now.keys()}
            found |= {(flight, t, day, "repriced", before[t], now[t]) for t in now.keys() & before.keys() if now[t] != before[t]}
            before = now
    return found


def test_booking_changes_of_the_drops(spark, odd):
    rows = [(r.flight_id, r.ticket_no, r.drop_date, r.amount) for r in stage.ingest_stage(spark, odd).collect()]
    found = [tuple(r) for r in stage.booking_changes(spark, odd).collect()]
    assert len(found) == len(set(found)) and set(found) == changes(rows)


def test_booking_changes_of_rare_cases(spark):
    """Made up: a drop without the flight, a ticket that leaves and returns, missing and double amounts."""
    rows = [
        ("1", "a", 1, "10"), ("1", "b", 1, None), ("1", "b", 1, "7"), ("1", "c", 1, None), ("2", "z", 2, "5"),
        ("1", "a", 3, "10"), ("1", "c", 3, "4"), ("1", "b", 4, "7"), ("1", "b", 4, "7"), ("1", None, 5, "1"), (None, "a", 5, "1"),
    ]
    frame = spark.createDataFrame(rows, "flight_id string, ticket_no string, drop_date int, amount string")
    assert {tuple(r) for r in booking_changes(frame).collect()} == changes(rows)
    assert booking_changes(frame.limit(0)).count() == 0


def test_mart_shows_the_values_behind_every_key(spark, odd):
    star = warehouse.built_warehouse(spark, odd).tables
    members = lambda name, key: {r[key]: r for r in star[name].collect()}
    people, days, ports = members("dim_passengers", "id"), members("dim_calendar", "id"), members("dim_airports", "airport_id")
    craft, fares = members("dim_aircrafts", "aircraft_id"), members("dim_tariff", "id")
    value = lambda table, key, column: table[key][column] if key in table else None
    expected = set()
    for r in star["fact_flights"].collect():
        ends = [value(ports, r[f"{side}_airport_id"], c) for side in ("departure", "arrival") for c in ("airport_code", "airport_name", "city")]
        expected.add((
            r.ticket_no, r.flight_id, r.flight_no, value(people, r.pass_id, "passenger_id"), value(people, r.pass_id, "passenger_name"),
            value(days, r.date_departure_id, "date"), value(days, r.date_arrival_id, "date"), *ends,
            value(craft, r.aircraft_id, "aircraft_code"), value(craft, r.aircraft_id, "model"), value(fares, r.tariff, "fare_conditions"),
            r.delay_departure, r.delay_arrival, r.price,
        ))
    mart = [tuple(r) for r in warehouse.booking_mart(spark, odd).collect()]
    assert expected and len(mart) == len(expected) and set(mart) == expected


def test_deleting_an_airport_leaves_no_orphans(spark, odd):
    tables = warehouse.built_warehouse(spark, odd).tables
    before = {name: df.collect() for name, df in tables.items()}
    code = min(before["flights"], key=lambda r: r.flight_id).departure_airport
    with pytest.raises(StillReferenced):
        delete_airport(tables, code, scratch_dir(spark, "cascade-test"))
    kept, removed = delete_airport(tables, code, scratch_dir(spark, "cascade-test"), cascade=True)
    rows = {name: df.collect() for name, df in kept.items()}
    flights = {r.flight_id for r in before["flights"] if code in (r.departure_airport, r.arrival_airport)}
    member = {r.airport_id for r in before["dim_airports"] if r.airport_code == code}
    gone = {
        "airport": lambda r: r.airport_code == code,
        "dim_airports": lambda r: r.airport_code == code,
        "flights": lambda r: r.flight_id in flights,
        "ticket_flight": lambda r: r.flight_id in flights,
        "fact_flights": lambda r: r.flight_id in flights or {r.departure_airport_id, r.arrival_airport_id} & member,
    }
    key = lambda r: r.airport_code if "airport_code" in r else f"{r.ticket_no}|{r.flight_id}" if "ticket_no" in r else str(r.flight_id)
    assert flights and member
    assert {tuple(r) for r in removed.collect()} == {(n, key(r)) for n, test in gone.items() for r in before[n] if test(r)}
    for name, test in gone.items():
        assert sorted(rows[name], key=repr) == sorted((r for r in before[name] if not test(r)), key=repr)
    _, nothing = delete_airport(tables, "no such code", scratch_dir(spark, "cascade-test"))
    assert nothing.count() == 0
