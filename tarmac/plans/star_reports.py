"""Reports read from the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.joins import lookup


def _airport_codes(fact: DataFrame, airports: DataFrame) -> DataFrame:
    dep = airports.select(F.col("airport_id").alias("_dep_id"), F.col("airport_code").alias("departure_code"))
    arr = airports.select(F.col("airport_id").alias("_arr_id"), F.col("airport_code").alias("arrival_code"))
    df = lookup(fact, dep, F.col("departure_airport_id") == F.col("_dep_id"))
    return lookup(df, arr, F.col("arrival_airport_id") == F.col("_arr_id"))


def revenue_by_route(star: dict[str, DataFrame]) -> DataFrame:
    """Segments and exact revenue per (departure code, arrival code, fare class)."""
    df = _airport_codes(star["fact_flights"], star["dim_airports"])
    tariff = star["dim_tariff"].select(F.col("id").alias("_tariff_id"), "fare_conditions")
    df = lookup(df, tariff, F.col("tariff") == F.col("_tariff_id"))
    return df.groupBy("departure_code", "arrival_code", "fare_conditions").agg(
        F.count(F.lit(1)).alias("segments"), F.sum("price").cast("decimal(20,2)").alias("revenue")
    )


def delay_profile(star: dict[str, DataFrame]) -> DataFrame:
    """Per departure airport code: segments, mean arrival delay hours, share at least one hour late."""
    df = _airport_codes(star["fact_flights"], star["dim_airports"])
    late = F.when(F.col("delay_arrival") >= 1, 1.0).otherwise(0.0)
    return df.groupBy("departure_code").agg(
        F.count(F.lit(1)).alias("segments"),
        F.avg(F.col("delay_arrival").cast("double")).alias("avg_delay_arrival"),
        F.avg(late).alias("late_share"),
    )


def passenger_activity(star: dict[str, DataFrame]) -> DataFrame:
    """Per passenger of the fact: distinct flights, spend, first and last departure dates."""
    fact = star["fact_flights"]
    cal = star["dim_calendar"].select(F.col("id").alias("_cal_id"), F.col("date").alias("_date"))
    df = lookup(fact, cal, F.col("date_departure_id") == F.col("_cal_id"))
    per = df.groupBy("pass_id").agg(
        F.count_distinct("flight_id").alias("flights"),
        F.sum("price").cast("decimal(20,2)").alias("spend"),
        F.min("_date").alias("first_date"),
        F.max("_date").alias("last_date"),
    )
    pas = star["dim_passengers"].select(F.col("id").alias("pass_id"), "passenger_id")
    return per.join(pas, "pass_id", "left").select("pass_id", "passenger_id", "flights", "spend", "first_date", "last_date")


def price_reconciliation(star: dict[str, DataFrame]) -> DataFrame:
    """Per flight of the fact: fact prices against the stored amounts of the same segments."""
    fact = star["fact_flights"]
    per_fact = fact.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("price").cast("decimal(20,2)").alias("fact_price")
    )
    segs = star["ticket_flight"].join(fact.select("ticket_no", "flight_id"), ["ticket_no", "flight_id"], "left_semi")
    per_seg = segs.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("segment_rows"), F.sum("amount").cast("decimal(20,2)").alias("segment_amount")
    )
    out = per_fact.join(per_seg, "flight_id", "left")
    return out.select(
        "flight_id",
        "fact_rows",
        "fact_price",
        F.coalesce(F.col("segment_rows"), F.lit(0)).cast("bigint").alias("segment_rows"),
        F.coalesce(F.col("segment_amount"), F.lit(0)).cast("decimal(20,2)").alias("segment_amount"),
        (F.col("fact_price") - F.coalesce(F.col("segment_amount"), F.lit(0))).cast("decimal(20,2)").alias("difference"),
    )


def delay_by_aircraft(star: dict[str, DataFrame]) -> DataFrame:
    """Per aircraft of the fact (code and model from the aircraft dimension, NULL when
    missing): segments, mean arrival delay hours and the share at least one hour late."""
    craft = star["dim_aircrafts"].select(F.col("aircraft_id").alias("_ac_id"), "aircraft_code", "model")
    df = lookup(star["fact_flights"], craft, F.col("aircraft_id") == F.col("_ac_id"))
    late = F.when(F.col("delay_arrival") >= 1, 1.0).otherwise(0.0)
    return df.groupBy("aircraft_code", "model").agg(
        F.count(F.lit(1)).alias("segments"),
        F.avg(F.col("delay_arrival").cast("double")).alias("avg_delay_arrival"),
        F.avg(late).alias("late_share"),
    )


def booking_mart(star: dict[str, DataFrame]) -> DataFrame:
    """The fact with every surrogate key replaced by the values of the member it points to.

    Each fact row gives one row. A key that is NULL or has no member gives NULLs.
    """
    days = star["dim_calendar"]
    df = star["fact_flights"].join(star["dim_passengers"].select(F.col("id").alias("pass_id"), "passenger_id", "passenger_name"), "pass_id", "left")
    for side in ("departure", "arrival"):
        day = days.select(F.col("id").alias(f"date_{side}_id"), F.col("date").alias(f"{side}_date"))
        port = star["dim_airports"].select(
            F.col("airport_id").alias(f"{side}_airport_id"),
            F.col("airport_code").alias(f"{side}_code"),
            F.col("airport_name").alias(f"{side}_airport"),
            F.col("city").alias(f"{side}_city"),
        )
        df = lookup(lookup(df, day, f"date_{side}_id"), port, f"{side}_airport_id")
    df = lookup(df, star["dim_aircrafts"].select("aircraft_id", "aircraft_code", "model"), "aircraft_id")
    df = lookup(df, star["dim_tariff"].select(F.col("id").alias("tariff"), "fare_conditions"), "tariff")
    ends = [f"{side}_{value}" for side in ("departure", "arrival") for value in ("code", "airport", "city")]
    return df.select(
        "ticket_no", "flight_id", "flight_no", "passenger_id", "passenger_name", "departure_date", "arrival_date", *ends,
        "aircraft_code", "model", "fare_conditions", "delay_departure", "delay_arrival", "price",
    )
