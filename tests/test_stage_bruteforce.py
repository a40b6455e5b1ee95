"""Stage-derived queries against plain-Python answers computed from the raw records."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re
from collections import defaultdict

import pytest

from tarmac.jobs import reports, stage
from tarmac.sources.tables import read_source

FIELDS = [
    "ticket_no", "passenger_id", "passenger_name", "flight_id", "fare_conditions", "amount", "flight_no",
    "scheduled_departure", "actual_departure", "departure_airport", "airport_departure", "city_departure",
    "scheduled_arrival", "actual_arrival", "arrival_airport", "airport_arrival", "city_arrival", "status",
    "aircraft_code", "model", "seats_cnt",
]


def _parse(record):
    try:
        rows = list(csv.reader(io.StringIO(record, newline=""), strict=True))
    except csv.Error:
        return None
    if len(rows) != 1 or len(rows[0]) != 21:
        return None
    return {k: (v if v != "" else None) for k, v in zip(FIELDS, rows[0])}


def _day(name):
    return dt.datetime.strptime(name[:10], "%m-%d-%Y").date()


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def world(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    recs = [r.asDict() for r in read_source(spark, folder, "drop_records").collect()]
    latest = {}
    for r in recs:
        latest[r["drop_name"]] = max(latest.get(r["drop_name"], r["uploaded_at"]), r["uploaded_at"])
    staged = []
    for r in recs:
        if r["uploaded_at"] == latest[r["drop_name"]]:
            f = _parse(r["record"])
            if f is not None:
                staged.append({"record_id": r["record_id"], "drop_name": r["drop_name"], "drop_date": _day(r["drop_name"]), **f})
    return folder, recs, latest, staged


def test_stage_rows(spark, world):
    folder, _, _, staged = world
    got = sorted(tuple(r) for r in stage.ingest_stage(spark, folder).collect())
    want = sorted(tuple(r[c] for c in ["record_id", "drop_name", "drop_date", *FIELDS]) for r in staged)
    assert got == want


def test_latest_flight_status(spark, world):
    folder, _, _, staged = world
    best = {}
    for r in staged:
        if r["flight_id"] is None:
            continue
        cur = best.get(r["flight_id"])
        if cur is None or r["drop_date"] > cur["drop_date"]:
            best[r["flight_id"]] = r
    want = {k: (v["drop_date"], v["flight_no"], v["status"], v["actual_departure"], v["actual_arrival"], v["aircraft_code"]) for k, v in best.items()}
    got = {r.flight_id: tuple(r)[1:] for r in stage.latest_flight_status(spark, folder).collect()}
    assert got == want


def test_flight_status_history(spark, world):
    folder, _, _, staged = world
    per = defaultdict(dict)
    for r in staged:
        if r["flight_id"] is not None:
            per[r["flight_id"]][r["drop_date"]] = (r["status"], r["actual_departure"], r["actual_arrival"], r["aircraft_code"])
    want = set()
    for fid, days in per.items():
        changes = []
        prev = object()
        for d in sorted(days):
            if days[d] != prev:
                changes.append((d, days[d]))
            prev = days[d]
        for i, (d, state) in enumerate(changes):
            nxt = changes[i + 1][0] if i + 1 < len(changes) else None
            want.add((fid, d, nxt, *state))
    got = {tuple(r) for r in stage.flight_status_history(spark, folder).collect()}
    assert got == want


def test_drop_summary(spark, world):
    folder, recs, latest, _ = world
    want = {}
    by_drop = defaultdict(list)
    for r in recs:
        by_drop[r["drop_name"]].append(r)
    for name, rows in by_drop.items():
        ups = sorted({r["uploaded_at"] for r in rows})
        eff = [r for r in rows if r["uploaded_at"] == latest[name]]
        parsed = [_parse(r["record"]) for r in eff]
        flights = {p["flight_id"] for p in parsed if p is not None and p["flight_id"] is not None}
        deadline = dt.datetime.combine(_day(name) + dt.timedelta(days=1), dt.time())
        want[name] = (_day(name), len(ups), ups[0], ups[-1], len(eff), sum(p is None for p in parsed), len(flights), ups[0] > deadline)
    got = {r.drop_name: tuple(r)[1:] for r in stage.drop_summary(spark, folder).collect()}
    assert got == want


def test_primary_key_duplicates(spark, world):
    folder, _, _, staged = world

    def blank(v):
        return v is None or v.strip() == ""

    specs = {
        "passengers": (["passenger_id", "passenger_name"], ["passenger_id"]),
        "aircraft": (["aircraft_code", "model", "seats_cnt"], ["aircraft_code"]),
        "flights": (["flight_id", "flight_no", "scheduled_departure", "actual_departure", "departure_airport",
                     "scheduled_arrival", "actual_arrival", "arrival_airport", "status", "aircraft_code"], ["flight_id"]),
        "ticket_flights": (["ticket_no", "flight_id", "passenger_id", "fare_conditions", "amount"], ["ticket_no", "flight_id"]),
    }
    want = {}
    for table, (cols, key) in specs.items():
        rows = {(r["drop_name"], tuple(r[c] for c in cols)) for r in staged if not any(blank(r[c]) for c in cols)}
        counts = defaultdict(int)
        for drop, vals in rows:
            counts[(drop, "|".join(vals[cols.index(k)] for k in key))] += 1
        want.update({(table, d, k): n for (d, k), n in counts.items() if n > 1})
    ports = set()
    for r in staged:
        for side in [("departure_airport", "airport_departure", "city_departure"), ("arrival_airport", "airport_arrival", "city_arrival")]:
            vals = tuple(r[c] for c in side)
            if not any(blank(v) for v in vals):
                ports.add((r["drop_name"], vals))
    counts = defaultdict(int)
    for drop, vals in ports:
        counts[(drop, vals[0])] += 1
    want.update({("airports", d, k): n for (d, k), n in counts.items() if n > 1})
    got = {(r.table_name, r.drop_name, r.key_text): r.row_count for r in stage.check_primary_keys(spark, folder).collect()}
    assert got == want


def test_column_types_and_time_readings(spark, world):
    folder, _, _, staged = world
    limits = {"ticket_no": 20, "passenger_id": 20, "passenger_name": 25, "fare_conditions": 20, "departure_airport": 3,
              "airport_departure": 20, "city_departure": 25, "arrival_airport": 3, "airport_arrival": 20, "city_arrival": 25,
              "status": 20, "aircraft_code": 3, "model": 20}
    stamp = re.compile(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d")
    want = set()
    for r in staged:
        rid = r["record_id"]
        for c, n in limits.items():
            if r[c] is not None and len(r[c].rstrip(" ")) > n:
                want.add((rid, c, r[c], "too_long"))
        fid = r["flight_id"]
        if fid is not None and not (re.fullmatch(r"[+-]?[0-9]+", fid) and -(2**63) <= int(fid) < 2**63):
            want.add((rid, "flight_id", fid, "not_integer"))
        seats = r["seats_cnt"]
        if seats is not None and not (re.fullmatch(r"[+-]?[0-9]+", seats) and -(2**31) <= int(seats) < 2**31):
            want.add((rid, "seats_cnt", seats, "not_integer"))
        for c in ["scheduled_departure", "actual_departure", "scheduled_arrival", "actual_arrival"]:
            v = r[c]
            if v is not None:
                ok = bool(stamp.fullmatch(v[:19]))
                if ok:
                    try:
                        dt.datetime.strptime(v[:19], "%Y-%m-%d %H:%M:%S")
                    except ValueError:
                        ok = False
                if not ok:
                    want.add((rid, c, v, "bad_timestamp"))
    got = {tuple(r) for r in stage.check_column_types(spark, folder).collect() if r.column_name != "amount"}
    assert got == want
    readings = stage.parse_flight_times(spark, folder).collect()
    assert len(readings) == sum(r[c] is not None for r in staged for c in ["scheduled_departure", "actual_departure", "scheduled_arrival", "actual_arrival"])
    for row in readings[:200]:
        local = dt.datetime.strptime(row.value[:19], "%Y-%m-%d %H:%M:%S")
        assert row.local_time == local
        off = row.value[19:]
        sign = -1 if off.startswith("-") else 1
        hh, _, mm = off[1:].partition(":")
        assert row.instant == local - sign * dt.timedelta(hours=int(hh), minutes=int(mm or 0))


def test_passenger_name_conflicts(spark, world):
    folder = world[0]
    names = defaultdict(set)
    for r in read_source(spark, folder, "tickets").collect():
        if r.passenger_name is not None and r.passenger_name.strip() != "":
            names[r.passenger_id].add(r.passenger_name)
    want = {p: (len(n), sorted(n)) for p, n in names.items() if len(n) >= 2}
    got = {r.passenger_id: (r.name_count, list(r.names)) for r in reports.passenger_name_conflicts(spark, folder).collect()}
    assert got == want
