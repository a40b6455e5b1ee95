"""Report jobs over the booking source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans import approx, model, network, reports
from tarmac.session import prepare_session
from tarmac.sources.tables import read_sources


def _src(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    prepare_session(spark)
    tables = read_sources(spark, root, *names)
    return [tables[n] for n in names]


def revenue_by_fare_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue and segments per fare class over flights not cancelled."""
    return reports.revenue_by_fare_month(*_src(spark, root, "ticket_flights", "flights"))


def on_time_rate_by_airport(spark: SparkSession, root: str) -> DataFrame:
    """Share of departed flights per airport that left at most 15 minutes late."""
    return reports.on_time_rate_by_airport(*_src(spark, root, "flights"))


def delay_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Mean and worst arrival delay per route over arrived flights."""
    return reports.delay_by_route(*_src(spark, root, "flights"))


def load_factor_by_flight(spark: SparkSession, root: str) -> DataFrame:
    """Booked segments against seat capacity for every flight."""
    return reports.load_factor_by_flight(*_src(spark, root, "flights", "ticket_flights", "seats"))


def frequent_flyers_top(spark: SparkSession, root: str) -> DataFrame:
    """The hundred passengers with the most segments."""
    return reports.frequent_flyers_top(*_src(spark, root, "ticket_flights", "tickets"))


def passenger_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Passengers recorded under more than one name."""
    return reports.passenger_name_conflicts(*_src(spark, root, "tickets"))


def daily_departures_by_airport(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled, departed and cancelled flights per airport and day."""
    return reports.daily_departures_by_airport(*_src(spark, root, "flights"))


def cancellation_rate_by_aircraft(spark: SparkSession, root: str) -> DataFrame:
    """Cancellation rate per aircraft code with its model."""
    return reports.cancellation_rate_by_aircraft(*_src(spark, root, "flights", "aircrafts"))


def price_spread_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Price range and mean per route and fare class."""
    return reports.price_spread_by_route(*_src(spark, root, "ticket_flights", "flights"))


def ticket_itineraries(spark: SparkSession, root: str) -> DataFrame:
    """Each ticket's journey: legs, origin, destination and airport path."""
    return reports.ticket_itineraries(*_src(spark, root, "ticket_flights", "flights"))


def connection_times(spark: SparkSession, root: str) -> DataFrame:
    """Connections within tickets and their layover minutes."""
    return reports.connection_times(*_src(spark, root, "ticket_flights", "flights"))


def top_routes(spark: SparkSession, root: str) -> DataFrame:
    """The twenty routes with the most booked segments."""
    return reports.top_routes(*_src(spark, root, "ticket_flights", "flights"))


def route_reachability(spark: SparkSession, root: str) -> DataFrame:
    """Airports reachable from each airport and the fewest legs needed."""
    return network.route_reachability(*_src(spark, root, "flights"))


def airport_components(spark: SparkSession, root: str) -> DataFrame:
    """Airports grouped into networks connected by flights."""
    return network.airport_components(*_src(spark, root, "flights"))


def airport_hub_rank(spark: SparkSession, root: str) -> DataFrame:
    """Hub rank of each airport (PageRank over flight counts)."""
    return network.airport_hub_rank(*_src(spark, root, "flights"))


def approx_distinct_passengers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct passengers flying per month."""
    return approx.approx_distinct_passengers_by_month(*_src(spark, root, "ticket_flights", "tickets", "flights"))


def approx_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and 90th-percentile arrival delay per departure airport."""
    return approx.approx_delay_quantiles(*_src(spark, root, "flights"))


def approx_top_routes(spark: SparkSession, root: str) -> DataFrame:
    """Routes carrying at least one percent of booked segments."""
    return approx.heavy_routes(*_src(spark, root, "ticket_flights", "flights"))


def sample_segments_by_fare(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible one-percent sample of booked segments."""
    return approx.sample_segments(*_src(spark, root, "ticket_flights"))


def arrival_delay_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted arrival delay of flights from 2016-03-15 on, trained on earlier ones."""
    return model.arrival_delay_model(*_src(spark, root, "flights"))


def flight_delay_hours(spark: SparkSession, root: str) -> DataFrame:
    """Departure and arrival delay of every flight as hour field and as total hours."""
    from pyspark.sql import functions as F

    from tarmac.functions.time import delay_hour_field, delay_total_hours

    (flights,) = _src(spark, root, "flights")
    return flights.select(
        "flight_id",
        delay_hour_field(F.col("actual_departure"), F.col("scheduled_departure")).alias("delay_departure"),
        delay_hour_field(F.col("actual_arrival"), F.col("scheduled_arrival")).alias("delay_arrival"),
        delay_total_hours(F.col("actual_departure"), F.col("scheduled_departure")).cast("bigint").alias("delay_departure_total"),
        delay_total_hours(F.col("actual_arrival"), F.col("scheduled_arrival")).cast("bigint").alias("delay_arrival_total"),
    )


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Source rows whose references point at a missing aircraft, airport, flight or ticket."""
    from pyspark.sql import functions as F

    from tarmac.operators.quality import missing_references

    flights, tf, tickets, aircrafts, airports = _src(spark, root, "flights", "ticket_flights", "tickets", "aircrafts", "airports")
    checks = [
        ("flights.aircraft_code", missing_references(flights, "aircraft_code", aircrafts, "aircraft_code"), "aircraft_code"),
        ("flights.departure_airport", missing_references(flights, "departure_airport", airports, "airport_code"), "departure_airport"),
        ("flights.arrival_airport", missing_references(flights, "arrival_airport", airports, "airport_code"), "arrival_airport"),
    ]
    out = None
    for relation, bad, col in checks:
        part = bad.select(F.lit(relation).alias("relation"), F.col("flight_id").cast("string").alias("child_id"), F.col(col).cast("string").alias("missing_value"))
        out = part if out is None else out.unionByName(part)
    seg_id = F.concat_ws("|", F.col("ticket_no"), F.col("flight_id").cast("string"))
    for relation, bad, col in [
        ("ticket_flights.flight_id", missing_references(tf, "flight_id", flights, "flight_id"), "flight_id"),
        ("ticket_flights.ticket_no", missing_references(tf, "ticket_no", tickets, "ticket_no"), "ticket_no"),
    ]:
        out = out.unionByName(bad.select(F.lit(relation).alias("relation"), seg_id.alias("child_id"), F.col(col).cast("string").alias("missing_value")))
    return out


def route_load_factor_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Booked segments over seats offered per route and month, cancelled flights excluded."""
    return reports.route_load_factor_by_month(*_src(spark, root, "flights", "ticket_flights", "seats"))
