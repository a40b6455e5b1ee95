"""Additional warehouse queries, checked by brute force."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os

from tarmac.jobs import stage
from tarmac.sources.tables import read_source


def _fields(record):
    try:
        rows = list(csv.reader(io.StringIO(record, newline=""), strict=True))
    except csv.Error:
        return None
    if len(rows) != 1 or len(rows[0]) != 21:
        return None
    return [v if v != "" else None for v in rows[0]]


def test_late_drop_rollbacks(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    recs = [r.asDict() for r in read_source(spark, folder, "drop_records").collect()]
    latest = {}
    for r in recs:
        latest[r["drop_name"]] = max(latest.get(r["drop_name"], r["uploaded_at"]), r["uploaded_at"])
    by_arrival, by_date = {}, {}
    for r in recs:
        f = _fields(r["record"])
        if f is None or f[3] is None:
            continue
        state = (f[17], f[8], f[13], f[18])
        key_a = (r["uploaded_at"], r["drop_name"])
        if f[3] not in by_arrival or key_a > by_arrival[f[3]][0]:
            by_arrival[f[3]] = (key_a, state)
        if r["uploaded_at"] == latest[r["drop_name"]]:
            key_d = (dt.datetime.strptime(r["drop_name"][:10], "%m-%d-%Y"), r["drop_name"])
            if f[3] not in by_date or key_d > by_date[f[3]][0]:
                by_date[f[3]] = (key_d, state)
    want = {
        fid: (a[0][1], a[1][0], by_date[fid][0][1], by_date[fid][1][0])
        for fid, a in by_arrival.items()
        if fid in by_date and a[1] != by_date[fid][1]
    }
    got = {
        r.flight_id: (r.arrival_drop, r.arrival_status, r.date_drop, r.date_status)
        for r in stage.late_drop_rollbacks(spark, folder).collect()
    }
    assert got == want


def test_star_delay_by_aircraft(spark, data_dir):
    from tarmac.jobs import warehouse

    folder = os.path.join(data_dir, "sf0.001")
    star = warehouse.built_warehouse(spark, folder).tables
    fact = [r.asDict() for r in star["fact_flights"].collect()]
    craft = {r.aircraft_id: (r.aircraft_code, r.model) for r in star["dim_aircrafts"].collect()}
    groups = {}
    for r in fact:
        groups.setdefault(craft.get(r["aircraft_id"], (None, None)), []).append(r["delay_arrival"])
    want = {}
    for key, delays in groups.items():
        known = [d for d in delays if d is not None]
        avg = sum(known) / len(known) if known else None
        late = sum(1 for d in delays if d is not None and d >= 1) / len(delays)
        want[key] = (len(delays), avg, late)
    got = {
        (r.aircraft_code, r.model): (r.segments, r.avg_delay_arrival, r.late_share)
        for r in warehouse.star_delay_by_aircraft(spark, folder).collect()
    }
    assert set(got) == set(want)
    for key, (n, avg, late) in want.items():
        assert got[key][0] == n
        assert (got[key][1] is None and avg is None) or abs(got[key][1] - avg) < 1e-9
        assert abs(got[key][2] - late) < 1e-9
