"""Network, approximate, sampling and model jobs against brute-force answers."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.jobs import reports
from tarmac.plans.model import delay_features
from tarmac.sources.tables import read_source


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def flights(spark, folder):
    return read_source(spark, folder, "flights").select("departure_airport", "arrival_airport", "status").toPandas()


def test_route_reachability_matches_bfs(spark, folder, flights):
    adj = defaultdict(set)
    for d, a, s in flights.itertuples(index=False):
        if s != "Cancelled":
            adj[d].add(a)
    want = {}
    for origin in list(adj):
        dist = {origin: 0}
        queue = deque([origin])
        while queue:
            x = queue.popleft()
            for y in adj[x]:
                if y not in dist:
                    dist[y] = dist[x] + 1
                    queue.append(y)
        want.update({(origin, y): k for y, k in dist.items() if y != origin})
    got = {(r.origin, r.destination): r.min_legs for r in reports.route_reachability(spark, folder).collect()}
    assert got == want


def test_airport_components_match_union_find(spark, folder, flights):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for d, a, _ in flights.itertuples(index=False):
        ra, rb = find(d), find(a)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.airport_code: (r.component, r.size) for r in reports.airport_components(spark, folder).collect()}
    assert got == want


def test_hub_rank_matches_power_iteration(spark, folder, flights):
    nodes = sorted(set(flights.departure_airport) | set(flights.arrival_airport))
    ix = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for d, a, s in flights.itertuples(index=False):
        if s != "Cancelled":
            w[ix[d], ix[a]] += 1
    out = w.sum(1)
    r = np.ones(n) / n
    for _ in range(5000):
        flow = (r[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(0)
        new = 0.15 / n + 0.85 * (flow + r[out == 0].sum() / n)
        if np.abs(new - r).sum() < 1e-15:
            r = new
            break
        r = new
    got = {row.airport_code: row.rank for row in reports.airport_hub_rank(spark, folder).collect()}
    assert set(got) == set(nodes)
    assert all(math.isclose(got[a], r[ix[a]], rel_tol=1e-4) for a in nodes)


def test_approx_distinct_within_five_percent(spark, folder):
    tf = read_source(spark, folder, "ticket_flights")
    t = read_source(spark, folder, "tickets")
    f = read_source(spark, folder, "flights")
    exact = (
        tf.join(t, "ticket_no").join(f, "flight_id")
        .groupBy(F.date_format("scheduled_departure", "yyyy-MM").alias("month"))
        .agg(F.count_distinct("passenger_id").alias("n"))
    )
    want = {r.month: r.n for r in exact.collect()}
    got = {r.month: r.passengers for r in reports.approx_distinct_passengers_by_month(spark, folder).collect()}
    assert set(got) == set(want)
    assert all(abs(got[m] - want[m]) <= 0.05 * want[m] for m in want)


def test_approx_quantiles_rank_error(spark, folder):
    f = read_source(spark, folder, "flights").where((F.col("status") == "Arrived") & F.col("actual_arrival").isNotNull())
    pdf = f.select(
        "departure_airport", ((F.unix_micros("actual_arrival") - F.unix_micros("scheduled_arrival")) / 6e7).alias("d")
    ).toPandas()
    for r in reports.approx_delay_quantiles(spark, folder).collect():
        vals = np.sort(pdf[pdf.departure_airport == r.departure_airport].d.values)
        assert r.n == len(vals)
        for q, est in [(0.5, r.p50), (0.9, r.p90)]:
            ranks = np.nonzero(np.isclose(vals, est))[0] + 1
            slack = 0.01 * len(vals) + 1
            assert any(abs(k - q * len(vals)) <= slack for k in ranks)


def test_heavy_routes(spark, folder):
    tf = read_source(spark, folder, "ticket_flights")
    f = read_source(spark, folder, "flights")
    counts = tf.join(f, "flight_id").groupBy("departure_airport", "arrival_airport").count().toPandas()
    total = counts["count"].sum()
    got = {(r.departure_airport, r.arrival_airport): r.segments for r in reports.approx_top_routes(spark, folder).collect()}
    for row in counts.itertuples(index=False):
        key = (row.departure_airport, row.arrival_airport)
        if row.count >= 0.01 * total:
            assert abs(got[key] - row.count) <= 0.001 * total
        if row.count < 0.009 * total:
            assert key not in got


def test_sample_is_reproducible_and_within_bounds(spark, folder):
    a = reports.sample_segments_by_fare(spark, folder)
    b = reports.sample_segments_by_fare(spark, folder).repartition(7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    n = read_source(spark, folder, "ticket_flights").groupBy("fare_conditions").count().collect()
    kept = {r.fare_conditions: r["count"] for r in a.groupBy("fare_conditions").count().collect()}
    for r in n:
        exp = 0.01 * r["count"]
        assert abs(kept.get(r.fare_conditions, 0) - exp) <= 4 * math.sqrt(exp) + 1


def test_delay_model_beats_median_by_half(spark, folder):
    feats = delay_features(read_source(spark, folder, "flights"))
    cut = dt.datetime(2016, 3, 15, tzinfo=dt.timezone.utc)
    train = feats.where(F.col("scheduled_departure") < F.lit(cut)).select("label").toPandas()
    test = feats.where(F.col("scheduled_departure") >= F.lit(cut)).select("flight_id", "label").toPandas()
    pred = reports.arrival_delay_model(spark, folder).toPandas().merge(test, on="flight_id")
    assert len(pred) == len(test)
    mae = (pred.predicted_delay_min - pred.label).abs().mean()
    baseline = (test.label - train.label.median()).abs().mean()
    assert mae <= 0.5 * baseline
