"""The warehouse against a plain-Python, drop-by-drop replay of the loading rules.

The replay shares no code with the library: it parses records with Python's
csv module, applies each drop in drop-date order with the insert-if-absent,
upsert, reference and length rules, extends the dimensions and appends fact
rows, then compares every table with the Spark build.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from tarmac.plans import warehouse as wh
from tarmac.session import checkpoint_root
from tarmac.sources.tables import read_source

FIELDS = [
    "ticket_no", "passenger_id", "passenger_name", "flight_id", "fare_conditions", "amount", "flight_no",
    "scheduled_departure", "actual_departure", "departure_airport", "airport_departure", "city_departure",
    "scheduled_arrival", "actual_arrival", "arrival_airport", "airport_arrival", "city_arrival", "status",
    "aircraft_code", "model", "seats_cnt",
]
INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")


def parse(record):
    try:
        rows = list(csv.reader(io.StringIO(record, newline=""), strict=True))
    except csv.Error:
        return None
    if len(rows) != 1 or len(rows[0]) != 21:
        return None
    return {k: (v if v != "" else None) for k, v in zip(FIELDS, rows[0])}


def blank(v):
    return v is None or v.strip() == ""


def fits(v, n):
    return len(v.rstrip(" ")) <= n


def cut(v, n):
    return v[:n] if len(v) > n else v


def clock(v):
    try:
        return dt.datetime.strptime(v[:19], "%Y-%m-%d %H:%M:%S") if re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", v[:19]) else None
    except ValueError:
        return None


def amount(v):
    if not DEC.fullmatch(v):
        return None
    try:
        d = Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal("100000000") else None


def hour_field(a, s):
    if a is None or s is None:
        return None
    total = math.trunc((a - s).total_seconds() / 3600)
    return int(math.fmod(total, 24))


def replay(records, calendar_ids, by_upload=False):
    """Apply drops in drop-date order (latest upload of each), or with ``by_upload``
    every upload in arrival order, each using only its own records."""
    latest = {}
    for r in records:
        latest[r["drop_name"]] = max(latest.get(r["drop_name"], r["uploaded_at"]), r["uploaded_at"])
    by_drop = {}
    for r in records:
        if by_upload or r["uploaded_at"] == latest[r["drop_name"]]:
            row = parse(r["record"])
            if row is not None:
                key = (r["uploaded_at"], r["drop_name"]) if by_upload else r["drop_name"]
                by_drop.setdefault(key, []).append(row)
    if by_upload:
        order = sorted(by_drop)
    else:
        order = sorted(by_drop, key=lambda n: dt.datetime.strptime(n[:10], "%m-%d-%Y"))
    pas, port, craft, flights, segs = {}, {}, {}, {}, {}
    dims = {"p": {}, "a": {}, "c": {}, "t": {}}
    fact = {}
    for name in order:
        rows = by_drop[name]

        def split(cols, src=None):
            out = set()
            for r in rows:
                vals = tuple(r[c] for c in (src or cols))
                if not any(blank(v) for v in vals):
                    out.add(vals)
            return out

        new = {}
        for pid, nm in split(["passenger_id", "passenger_name"]):
            if fits(pid, 20) and fits(nm, 25):
                k = cut(pid, 20)
                if k not in pas:
                    new[k] = min(new.get(k, (cut(nm, 25),)), (cut(nm, 25),))
        pas.update({k: v[0] for k, v in new.items()})
        new = {}
        sides = split(None, ["departure_airport", "airport_departure", "city_departure"]) | split(
            None, ["arrival_airport", "airport_arrival", "city_arrival"]
        )
        for code, nm, city in sides:
            if fits(code, 3) and fits(nm, 20) and fits(city, 25):
                k = cut(code, 3)
                if k not in port:
                    new[k] = min(new.get(k, (cut(nm, 20), cut(city, 25))), (cut(nm, 20), cut(city, 25)))
        port.update(new)
        new = {}
        for code, model, seats in split(["aircraft_code", "model", "seats_cnt"]):
            ok = fits(code, 3) and fits(model, 20) and INT.fullmatch(seats) and -(2**31) <= int(seats) < 2**31
            if ok:
                k = cut(code, 3)
                if k not in craft:
                    new[k] = min(new.get(k, (cut(model, 20), int(seats))), (cut(model, 20), int(seats)))
        craft.update(new)
        fcols = ["flight_id", "flight_no", "scheduled_departure", "actual_departure", "departure_airport",
                 "scheduled_arrival", "actual_arrival", "arrival_airport", "status", "aircraft_code"]
        versions = {}
        for v in split(fcols):
            r = dict(zip(fcols, v))
            if not INT.fullmatch(r["flight_id"]) or not -(2**63) <= int(r["flight_id"]) < 2**63:
                continue
            times = [clock(r[c]) for c in ["scheduled_departure", "actual_departure", "scheduled_arrival", "actual_arrival"]]
            if any(t is None for t in times):
                continue
            if not all(fits(r[c], 20) for c in ["departure_airport", "arrival_airport", "status", "aircraft_code"]):
                continue
            rec = (r["flight_no"][:6].rstrip(" "), times[0], times[1], cut(r["departure_airport"], 20), times[2], times[3],
                   cut(r["arrival_airport"], 20), cut(r["status"], 20), cut(r["aircraft_code"], 20))
            if rec[8] not in craft or rec[3] not in port or rec[6] not in port:
                continue
            fid = int(r["flight_id"])
            assert fid not in versions, "two versions of one flight in a drop"
            versions[fid] = rec
        flights.update(versions)
        new = {}
        for t, f, p, fare, amt in split(["ticket_no", "flight_id", "passenger_id", "fare_conditions", "amount"]):
            if not (fits(t, 20) and fits(p, 20) and fits(fare, 20) and INT.fullmatch(f)):
                continue
            a = amount(amt)
            if a is None:
                continue
            key = (cut(t, 20), int(f))
            val = (cut(p, 20), cut(fare, 20), a)
            if key[1] not in flights or val[0] not in pas or key in segs:
                continue
            new[key] = min(new.get(key, val), val)
        segs.update(new)
        for dim, keys in [("p", pas), ("a", port), ("c", craft), ("t", {v[1]: 1 for v in segs.values()})]:
            fresh = sorted(k for k in keys if k not in dims[dim])
            start = len(dims[dim])
            dims[dim].update({k: start + i + 1 for i, k in enumerate(fresh)})
        for (t, f), (p, fare, a) in segs.items():
            if (t, f) in fact or p not in dims["p"]:
                continue
            fl = flights[f]

            def day(ts):
                return calendar_ids.get(ts.date()) if ts else None

            fact[(t, f)] = (f, fl[0], dims["p"][p], day(fl[2]), day(fl[5]), hour_field(fl[2], fl[1]), hour_field(fl[5], fl[4]),
                            dims["a"].get(fl[3]), dims["a"].get(fl[6]), dims["c"].get(fl[8]), dims["t"].get(fare), a, t)
    return pas, port, craft, flights, segs, dims, fact


@pytest.mark.parametrize("folder_name", ["odd", "sf0.001"])
def test_warehouse_matches_replay(spark, data_dir, folder_name):
    recs = read_source(spark, os.path.join(data_dir, folder_name), "drop_records")
    run = wh.backfill(recs, f"{checkpoint_root(spark)}/replay-{folder_name}-{os.getpid()}")
    t = run.tables
    rows = [r.asDict() for r in recs.collect()]
    calendar = {r["date"]: r["id"] for r in t["dim_calendar"].collect()}
    pas, port, craft, flights, segs, dims, fact = replay(rows, calendar)

    assert {r.passenger_id: r.passenger_name for r in t["passenger"].collect()} == pas
    assert {r.airport_code: (r.airport_name, r.city) for r in t["airport"].collect()} == port
    assert {r.aircraft_code: (r.model, r.seats_cnt) for r in t["aircraft"].collect()} == craft
    got_f = {r.flight_id: (r.flight_no, r.scheduled_departure, r.actual_departure, r.departure_airport, r.scheduled_arrival,
                           r.actual_arrival, r.arrival_airport, r.status, r.aircraft_code) for r in t["flights"].collect()}
    assert got_f == flights
    assert {(r.ticket_no, r.flight_id): (r.passenger_id, r.fare_conditions, r.amount) for r in t["ticket_flight"].collect()} == segs
    assert {r.passenger_id: r.id for r in t["dim_passengers"].collect()} == dims["p"]
    assert {r.airport_code: r.airport_id for r in t["dim_airports"].collect()} == dims["a"]
    assert {r.aircraft_code: r.aircraft_id for r in t["dim_aircrafts"].collect()} == dims["c"]
    assert {r.fare_conditions: r.id for r in t["dim_tariff"].collect()} == dims["t"]
    assert {(r.ticket_no, r.flight_id): tuple(r) for r in t["fact_flights"].collect()} == fact


def test_incremental_ingest_matches_upload_order_replay(spark, data_dir):
    from pyspark.sql import functions as F

    from tarmac.streaming.ingest import committed_versions, ingest_incremental, upload_folder_value

    recs = read_source(spark, os.path.join(data_dir, "odd"), "drop_records")
    base = f"{checkpoint_root(spark)}/inbox-test-{os.getpid()}-{id(recs)}"
    lines = F.array_sort(F.collect_list(F.struct("line_no", "record")))
    files = recs.groupBy("drop_name", "uploaded_at", "file_name").agg(
        F.array_join(F.transform(lines, lambda x: x["record"]), "\n").alias("value")
    )
    files = files.withColumn("upload", upload_folder_value(F.col("uploaded_at")))
    files.repartition("drop_name", "upload").select("drop_name", "upload", "value").write.partitionBy(
        "drop_name", "upload"
    ).text(f"{base}/inbox")
    fact = ingest_incremental(spark, f"{base}/inbox", f"{base}/checkpoint", f"{base}/warehouse")
    t = wh.read_warehouse(spark, f"{base}/warehouse/v{committed_versions(spark, f'{base}/warehouse')[-1]}")
    calendar = {r["date"]: r["id"] for r in t["dim_calendar"].collect()}
    pas, port, craft, flights, segs, dims, want = replay([r.asDict() for r in recs.collect()], calendar, by_upload=True)
    got_f = {r.flight_id: (r.flight_no, r.scheduled_departure, r.actual_departure, r.departure_airport, r.scheduled_arrival,
                           r.actual_arrival, r.arrival_airport, r.status, r.aircraft_code) for r in t["flights"].collect()}
    assert got_f == flights
    assert {r.passenger_id: r.id for r in t["dim_passengers"].collect()} == dims["p"]
    assert {(r.ticket_no, r.flight_id): tuple(r) for r in fact.collect()} == want
