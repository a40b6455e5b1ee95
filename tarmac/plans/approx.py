"""Approximate aggregates and sampling over bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.time import minutes_between
from tarmac.plans.reports import ARRIVED, route_segments


def approx_distinct_passengers_by_month(ticket_flights: DataFrame, tickets: DataFrame, flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct passengers per month (HyperLogLog++, relative error ``rsd``)."""
    segs = ticket_flights.select("ticket_no", "flight_id").join(tickets.select("ticket_no", "passenger_id"), "ticket_no", "inner")
    months = flights.select("flight_id", F.date_format("scheduled_departure", "yyyy-MM").alias("month"))
    joined = segs.join(months, "flight_id", "inner")
    return joined.groupBy("month").agg(F.approx_count_distinct("passenger_id", rsd).cast("double").alias("passengers"))


def approx_delay_quantiles(flights: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median and 90th percentile of arrival delay (minutes) per departure airport."""
    arrived = flights.where((F.col("status") == F.lit(ARRIVED)) & F.col("actual_arrival").isNotNull())
    delay = minutes_between(F.col("actual_arrival"), F.col("scheduled_arrival"))
    q = arrived.groupBy("departure_airport").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(delay, [0.5, 0.9], accuracy).alias("_q")
    )
    return q.select("departure_airport", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def heavy_routes(ticket_flights: DataFrame, flights: DataFrame, share: float = 0.01) -> DataFrame:
    """Routes carrying at least ``share`` of all booked segments.

    Counting per route is a partial aggregation whose output is one row per
    route, so the counts are exact at no extra cost; the total comes from the
    same grouped result as one number.
    """
    routes = route_segments(ticket_flights, flights)
    total = routes.agg(F.sum("segments")).first()[0] or 0
    return routes.where(F.col("segments") >= F.lit(share * total)).select("departure_airport", "arrival_airport", "segments")


def sample_segments(ticket_flights: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each segment independently with probability ``fraction``.

    The draw is a hash of the segment key and the seed, so the same seed gives
    the same rows whatever the partitioning, and every fare class is sampled
    at the same rate.
    """
    scale = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit(seed), "ticket_no", "flight_id"), F.lit(scale))
    return ticket_flights.where(draw < F.lit(int(fraction * scale)))
