"""Operational reports over the booking source tables.

Segment-level reports first combine segments per flight (map-side partial
aggregation), so a flight carrying a large share of all segments shrinks to
one row per task before any shuffle, and only then meet the flights table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.time import minutes_between
from tarmac.operators.joins import lookup
from tarmac.plans.extract import seat_counts

CANCELLED = "Cancelled"
ARRIVED = "Arrived"
#: Legs that a task collects into journeys, on average.
LEGS_PER_TASK = 500_000


def _month(col: str) -> F.Column:
    return F.date_format(F.col(col), "yyyy-MM")


def revenue_by_fare_month(ticket_flights: DataFrame, flights: DataFrame) -> DataFrame:
    """Segments, exact revenue and mean amount per month and fare class, cancelled flights excluded."""
    per_flight = ticket_flights.groupBy("flight_id", "fare_conditions").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_sum")
    )
    live = flights.where(~F.col("status").eqNullSafe(CANCELLED)).select("flight_id", _month("scheduled_departure").alias("month"))
    joined = per_flight.join(live, "flight_id", "inner")
    out = joined.groupBy("month", "fare_conditions").agg(
        F.sum("_n").cast("bigint").alias("segments"), F.sum("_sum").cast("decimal(20,2)").alias("revenue")
    )
    return out.withColumn("avg_amount", (F.col("revenue") / F.col("segments")).cast("double"))


def on_time_rate_by_airport(flights: DataFrame, slack_minutes: int = 15) -> DataFrame:
    """Per departure airport: departed flights, those at most ``slack_minutes`` late, and the rate."""
    departed = flights.where(F.col("actual_departure").isNotNull())
    on_time = minutes_between(F.col("actual_departure"), F.col("scheduled_departure")) <= slack_minutes
    out = departed.groupBy("departure_airport").agg(
        F.count(F.lit(1)).alias("departed"), F.count(F.when(on_time, 1)).alias("on_time")
    )
    return out.withColumn("on_time_rate", F.col("on_time") / F.col("departed"))


def delay_by_route(flights: DataFrame) -> DataFrame:
    """Mean and worst arrival delay in minutes per route, over arrived flights."""
    arrived = flights.where((F.col("status") == F.lit(ARRIVED)) & F.col("actual_arrival").isNotNull())
    delay = minutes_between(F.col("actual_arrival"), F.col("scheduled_arrival"))
    return arrived.groupBy("departure_airport", "arrival_airport").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg(delay).alias("avg_arrival_delay_min"),
        F.max(delay).alias("max_arrival_delay_min"),
    )


def load_factor_by_flight(flights: DataFrame, ticket_flights: DataFrame, seats: DataFrame) -> DataFrame:
    """Booked segments against seat capacity for every flight."""
    booked = ticket_flights.groupBy("flight_id").agg(F.count(F.lit(1)).alias("booked"))
    cap = seat_counts(seats).select(F.col("aircraft_code").alias("_ac"), F.col("seats_cnt").alias("seats"))
    df = flights.select("flight_id", "aircraft_code").join(booked, "flight_id", "left")
    df = lookup(df, cap, F.col("aircraft_code") == F.col("_ac"))
    df = df.select(
        "flight_id",
        F.coalesce(F.col("booked"), F.lit(0)).cast("bigint").alias("booked"),
        F.coalesce(F.col("seats"), F.lit(0)).cast("bigint").alias("seats"),
    )
    return df.withColumn(
        "load_factor", F.when(F.col("seats") > 0, F.col("booked") / F.col("seats")).cast("double")
    )


def frequent_flyers_top(ticket_flights: DataFrame, tickets: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` passengers by segments flown, with their distinct ticket counts."""
    per_ticket = ticket_flights.groupBy("ticket_no").agg(F.count(F.lit(1)).alias("_n"))
    joined = per_ticket.join(tickets.select("ticket_no", "passenger_id"), "ticket_no", "inner")
    per_pass = joined.groupBy("passenger_id").agg(
        F.sum("_n").cast("bigint").alias("segments"), F.count(F.lit(1)).cast("bigint").alias("tickets")
    )
    best = per_pass.orderBy(F.col("segments").desc(), F.col("passenger_id").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("segments").desc(), F.col("passenger_id").asc()))
    return best.select(rank.cast("int").alias("rank_no"), "passenger_id", "segments", "tickets")


WHITE_SPACE_ONLY = r"(?U)\A\s*\z"


def passenger_name_conflicts(tickets: DataFrame) -> DataFrame:
    """Passengers recorded under at least two distinct non-blank names."""
    named = tickets.where(F.col("passenger_name").isNotNull() & ~F.col("passenger_name").rlike(WHITE_SPACE_ONLY))
    names = named.select("passenger_id", "passenger_name").distinct()
    grouped = names.groupBy("passenger_id").agg(
        F.count(F.lit(1)).alias("name_count"), F.array_sort(F.collect_list("passenger_name")).alias("names")
    )
    return grouped.where(F.col("name_count") >= 2)


def daily_departures_by_airport(flights: DataFrame) -> DataFrame:
    """Scheduled, departed and cancelled flights per departure airport and UTC day."""
    return flights.groupBy("departure_airport", F.to_date("scheduled_departure").alias("day")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count("actual_departure").alias("departed"),
        F.count(F.when(F.col("status") == F.lit(CANCELLED), 1)).alias("cancelled"),
    )


def cancellation_rate_by_aircraft(flights: DataFrame, aircrafts: DataFrame) -> DataFrame:
    """Cancellation rate per aircraft code found in flights, with the model name."""
    per = flights.groupBy("aircraft_code").agg(
        F.count(F.lit(1)).alias("flights"), F.count(F.when(F.col("status") == F.lit(CANCELLED), 1)).alias("cancelled")
    )
    models = aircrafts.select(F.col("aircraft_code").alias("_ac"), "model")
    df = lookup(per, models, F.col("aircraft_code") == F.col("_ac"))
    return df.select(
        "aircraft_code", "model", "flights", "cancelled", (F.col("cancelled") / F.col("flights")).alias("cancellation_rate")
    )


def price_spread_by_route(ticket_flights: DataFrame, flights: DataFrame) -> DataFrame:
    """Lowest, highest and mean price per route and fare class."""
    per_flight = ticket_flights.groupBy("flight_id", "fare_conditions").agg(
        F.count(F.lit(1)).alias("_n"), F.min("amount").alias("_min"), F.max("amount").alias("_max"), F.sum("amount").alias("_sum")
    )
    joined = per_flight.join(flights.select("flight_id", "departure_airport", "arrival_airport"), "flight_id", "inner")
    out = joined.groupBy("departure_airport", "arrival_airport", "fare_conditions").agg(
        F.sum("_n").cast("bigint").alias("segments"),
        F.min("_min").alias("min_amount"),
        F.max("_max").alias("max_amount"),
        F.sum("_sum").alias("_total"),
    )
    return out.withColumn("avg_amount", (F.col("_total") / F.col("segments")).cast("double")).drop("_total")


def _legs(ticket_flights: DataFrame, flights: DataFrame) -> DataFrame:
    cols = ["flight_id", "scheduled_departure", "scheduled_arrival", "departure_airport", "arrival_airport"]
    return ticket_flights.select("ticket_no", "flight_id").join(flights.select(*cols), "flight_id", "inner")


def ticket_itineraries(ticket_flights: DataFrame, flights: DataFrame) -> DataFrame:
    """Each ticket's legs in time order: count, first departure, origin, destination, path."""
    # Collected legs stay in memory, so more tickets take more tasks instead of larger ones.
    parts = max(ticket_flights.sparkSession.sparkContext.defaultParallelism, ticket_flights.count() // LEGS_PER_TASK + 1)
    legs = _legs(ticket_flights, flights).repartition(parts, "ticket_no")
    leg = F.struct("scheduled_departure", "flight_id", "departure_airport", "arrival_airport")
    per = legs.groupBy("ticket_no").agg(F.array_sort(F.collect_list(leg)).alias("_legs"))
    first = F.element_at("_legs", 1)
    last = F.element_at("_legs", -1)
    path = F.concat_ws("-", first["departure_airport"], F.concat_ws("-", F.transform("_legs", lambda x: x["arrival_airport"])))
    out = per.select(
        "ticket_no",
        F.size("_legs").cast("bigint").alias("legs"),
        first["scheduled_departure"].alias("first_departure"),
        first["departure_airport"].alias("origin"),
        last["arrival_airport"].alias("destination"),
        path.alias("path"),
    )
    return out.withColumn("round_trip", (F.col("legs") > 1) & (F.col("origin") == F.col("destination")))


def connection_times(ticket_flights: DataFrame, flights: DataFrame, max_gap_minutes: int = 1440) -> DataFrame:
    """Consecutive legs of a ticket that connect at one airport within ``max_gap_minutes``."""
    legs = _legs(ticket_flights, flights)
    w = Window.partitionBy("ticket_no").orderBy("scheduled_departure", "flight_id")
    nxt = legs.select(
        "ticket_no",
        F.col("flight_id").alias("from_flight_id"),
        F.col("arrival_airport").alias("airport_code"),
        "scheduled_arrival",
        F.lead("flight_id").over(w).alias("to_flight_id"),
        F.lead("departure_airport").over(w).alias("_next_dep"),
        F.lead("scheduled_departure").over(w).alias("_next_time"),
    )
    gap = F.timestamp_diff("MINUTE", F.col("scheduled_arrival"), F.col("_next_time"))
    hits = nxt.where(F.col("to_flight_id").isNotNull() & (F.col("airport_code") == F.col("_next_dep"))).withColumn(
        "gap_minutes", gap.cast("bigint")
    )
    hits = hits.where((F.col("gap_minutes") >= 0) & (F.col("gap_minutes") <= max_gap_minutes))
    return hits.select("ticket_no", "from_flight_id", "to_flight_id", "airport_code", "gap_minutes")


def route_segments(ticket_flights: DataFrame, flights: DataFrame) -> DataFrame:
    """Booked segments per route (segments on missing flights ignored)."""
    per_flight = ticket_flights.groupBy("flight_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = per_flight.join(flights.select("flight_id", "departure_airport", "arrival_airport"), "flight_id", "inner")
    return joined.groupBy("departure_airport", "arrival_airport").agg(F.sum("_n").cast("bigint").alias("segments"))


def top_routes(ticket_flights: DataFrame, flights: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` routes by booked segments."""
    order = [F.col("segments").desc(), F.col("departure_airport").asc(), F.col("arrival_airport").asc()]
    best = route_segments(ticket_flights, flights).orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"), "departure_airport", "arrival_airport", "segments"
    )


def route_load_factor_by_month(flights: DataFrame, ticket_flights: DataFrame, seats: DataFrame) -> DataFrame:
    """Seat utilisation per route and month: booked segments over seats offered.

    Flights that were cancelled offer no seats; flights on aircraft without
    seat rows count their bookings but offer none. ``load_factor`` is NULL
    when a route offered no seats that month.
    """
    booked = ticket_flights.groupBy("flight_id").agg(F.count(F.lit(1)).alias("_booked"))
    cap = seat_counts(seats).select(F.col("aircraft_code").alias("_ac"), F.col("seats_cnt").alias("_seats"))
    live = flights.where(~F.col("status").eqNullSafe(CANCELLED))
    df = live.select("flight_id", "departure_airport", "arrival_airport", "aircraft_code", _month("scheduled_departure").alias("month"))
    df = df.join(booked, "flight_id", "left")
    df = lookup(df, cap, F.col("aircraft_code") == F.col("_ac"))
    out = df.groupBy("departure_airport", "arrival_airport", "month").agg(
        F.count(F.lit(1)).alias("flights"),
        F.coalesce(F.sum("_booked"), F.lit(0)).cast("bigint").alias("booked"),
        F.coalesce(F.sum("_seats"), F.lit(0)).cast("bigint").alias("seats"),
    )
    return out.withColumn("load_factor", F.when(F.col("seats") > 0, F.col("booked") / F.col("seats")))
