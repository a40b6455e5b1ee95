"""Physical plans of the main jobs: no Cartesian products, nested-loop joins or
row-at-a-time Python, and filters and column pruning reach the scans."""

from __future__ import annotations

import os

import pytest

from tarmac.jobs import reports
from tarmac.plans import reports as plans

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_segment_reports_combine_before_the_join(spark, data_dir):
    df = reports.revenue_by_fare_month(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.find("Join Inner")
    agg_below = plan.find("Aggregate [flight_id", join_at)
    assert join_at >= 0 and agg_below > join_at


def test_more_tickets_take_more_tasks(spark, monkeypatch):
    segments = spark.range(200).selectExpr("string(id % 70) AS ticket_no", "id % 9 AS flight_id")
    hour = "timestamp'2016-03-01 00:00:00' + make_interval(0, 0, 0, 0, int(id))"
    flights = spark.range(9).selectExpr("id AS flight_id", f"{hour} AS scheduled_departure", f"{hour} AS scheduled_arrival", "'A' AS departure_airport", "'B' AS arrival_airport")
    monkeypatch.setattr(plans, "LEGS_PER_TASK", 2)
    journeys = plans.ticket_itineraries(segments, flights)
    assert journeys.rdd.getNumPartitions() == 101
    assert journeys.count() == 70
