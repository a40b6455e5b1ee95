"""Checks and histories over the stage: types, keys, timestamps, drops, flight versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.text import fits_length
from tarmac.functions.typing import (
    DECIMAL_PATTERN,
    clock_timestamp,
    drop_date,
    offset_timestamp,
    parse_int32,
    parse_int64,
)
from tarmac.operators.quality import duplicate_keys
from tarmac.plans.stage import latest_uploads, parse_records
from tarmac.sources.records import is_well_formed, parse_fields

# Stage fields checked against the length of the normalised column they feed.
STAGE_LENGTH_LIMITS = {
    "ticket_no": 20,
    "passenger_id": 20,
    "passenger_name": 25,
    "fare_conditions": 20,
    "departure_airport": 3,
    "airport_departure": 20,
    "city_departure": 25,
    "arrival_airport": 3,
    "airport_arrival": 20,
    "city_arrival": 25,
    "status": 20,
    "aircraft_code": 3,
    "model": 20,
}
STAGE_TIMESTAMPS = ["scheduled_departure", "actual_departure", "scheduled_arrival", "actual_arrival"]


def _problem(column: str, reason: Column) -> Column:
    return F.when(
        F.col(column).isNotNull() & reason.isNotNull(),
        F.struct(F.lit(column).alias("column_name"), F.col(column).alias("value"), reason.alias("reason")),
    )


def column_type_violations(stage: DataFrame) -> DataFrame:
    """One row per stage field that does not fit the type or length of its normalised column.

    All checks of a row are evaluated in one projection and exploded, so the
    stage is scanned once.
    """
    checks = [
        _problem(c, F.when(~fits_length(F.col(c), n), F.lit("too_long"))) for c, n in STAGE_LENGTH_LIMITS.items()
    ]
    checks.append(_problem("flight_id", F.when(parse_int64(F.col("flight_id")).isNull(), F.lit("not_integer"))))
    checks.append(_problem("seats_cnt", F.when(parse_int32(F.col("seats_cnt")).isNull(), F.lit("not_integer"))))
    amount = F.col("amount")
    # The limit applies to the value as written; a text too large even for the
    # widest decimal overflows as well.
    too_large = F.coalesce(F.abs(amount.try_cast("decimal(38,10)")) >= F.lit(100_000_000), F.lit(True))
    checks.append(
        _problem(
            "amount",
            F.when(~amount.rlike(DECIMAL_PATTERN), F.lit("not_decimal")).when(too_large, F.lit("decimal_overflow")),
        )
    )
    checks += [_problem(c, F.when(clock_timestamp(F.col(c)).isNull(), F.lit("bad_timestamp"))) for c in STAGE_TIMESTAMPS]
    found = stage.select("record_id", F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("p"))
    return found.select("record_id", "p.column_name", "p.value", "p.reason")


def flight_time_readings(stage: DataFrame) -> DataFrame:
    """Each non-NULL stage timestamp read as clock time (offset ignored) and as an instant."""
    fields = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in STAGE_TIMESTAMPS])
    rows = stage.select("record_id", F.explode(fields).alias("t")).where(F.col("t.value").isNotNull())
    return rows.select(
        "record_id",
        "t.column_name",
        "t.value",
        clock_timestamp(F.col("t.value")).alias("local_time"),
        offset_timestamp(F.col("t.value")).alias("instant"),
    )


def landing_key_duplicates(landing: dict[str, DataFrame]) -> DataFrame:
    """Keys found in more than one landing row of the same drop, per entity table."""
    keys = {
        "passengers": F.col("passenger_id"),
        "airports": F.col("airport_code"),
        "aircraft": F.col("aircraft_code"),
        "flights": F.col("flight_id"),
        "ticket_flights": F.concat_ws("|", F.col("ticket_no"), F.col("flight_id")),
    }
    out = None
    for name, key in keys.items():
        dup = duplicate_keys(landing[name].select("drop_name", key.alias("key_text")), ["key_text"], ["drop_name"])
        dup = dup.select(F.lit(name).alias("table_name"), "drop_name", "key_text", "row_count")
        out = dup if out is None else out.unionByName(dup)
    return out


def drop_summary(drop_records: DataFrame) -> DataFrame:
    """Per drop: uploads, first and latest upload, record and malformed counts of the
    latest upload, flights covered, and whether the first upload came late."""
    uploads = drop_records.groupBy("drop_name").agg(
        F.count_distinct("uploaded_at").alias("uploads"),
        F.min("uploaded_at").alias("first_upload"),
        F.max("uploaded_at").alias("latest_upload"),
    )
    checked = latest_uploads(drop_records).withColumn("_ok", is_well_formed(F.col("record")))
    # A malformed record parses as NULL and so names no flight.
    parsed = parse_fields(checked.withColumn("record", F.when(F.col("_ok"), F.col("record"))))
    counts = parsed.groupBy("drop_name").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(~F.col("_ok")).alias("malformed"), F.count_distinct("flight_id").alias("flights")
    )
    out = uploads.join(counts, "drop_name", "left")
    day = drop_date(F.col("drop_name"))
    deadline = F.to_timestamp(F.date_add(day, 1))
    return out.select(
        "drop_name",
        day.alias("drop_date"),
        "uploads",
        "first_upload",
        "latest_upload",
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.col("malformed"), F.lit(0)).cast("bigint").alias("malformed"),
        F.coalesce(F.col("flights"), F.lit(0)).cast("bigint").alias("flights"),
        (F.col("first_upload") > deadline).alias("late"),
    )


STATE_FIELDS = ["status", "actual_departure", "actual_arrival", "aircraft_code"]


def latest_flight_status(stage: DataFrame) -> DataFrame:
    """Each exported flight as of the latest drop (by name date) that mentions it."""
    fields = ["flight_no", "status", "actual_departure", "actual_arrival", "aircraft_code"]
    best = (
        stage.where(F.col("flight_id").isNotNull())
        .groupBy("flight_id")
        .agg(F.max(F.struct("drop_date", *fields)).alias("_v"))
    )
    return best.select("flight_id", F.col("_v.drop_date").alias("drop_date"), *[F.col(f"_v.{c}").alias(c) for c in fields])


def flight_status_history(stage: DataFrame) -> DataFrame:
    """Versioned history of each flight: a row per drop where its state changed, with validity.

    Stage rows first collapse to one row per flight and drop (combined
    map-side), so the window over a flight holds at most one row per drop.
    """
    per_drop = (
        stage.where(F.col("flight_id").isNotNull())
        .groupBy("flight_id", "drop_date")
        .agg(F.min(F.struct(*STATE_FIELDS)).alias("_s"))
    )
    w = Window.partitionBy("flight_id").orderBy("drop_date")
    prev = F.lag("_s").over(w)
    first = F.row_number().over(w) == 1
    marked = per_drop.withColumn("_changed", first | ~F.col("_s").eqNullSafe(prev))
    changes = marked.where("_changed")
    valid_to = F.lead("drop_date").over(Window.partitionBy("flight_id").orderBy("drop_date"))
    return changes.select(
        "flight_id",
        F.col("drop_date").alias("valid_from"),
        valid_to.alias("valid_to"),
        *[F.col(f"_s.{c}").alias(c) for c in STATE_FIELDS],
    )


def late_drop_rollbacks(drop_records: DataFrame) -> DataFrame:
    """Flights whose state by upload arrival differs from their state by drop date.

    Applying uploads in arrival order lets a late or re-sent drop overwrite a
    newer flight version; this lists every exported flight where that order
    leaves another state than the drop-date order, with both states.
    """
    rows, _ = parse_records(drop_records)
    fields = ["status", "actual_departure", "actual_arrival", "aircraft_code"]
    flights = rows.where(F.col("flight_id").isNotNull())
    by_arrival = flights.groupBy("flight_id").agg(F.max(F.struct("uploaded_at", "drop_name", *fields)).alias("a"))
    effective = latest_uploads(drop_records).select("record_id")
    by_date = (
        flights.join(effective, "record_id", "left_semi")
        .groupBy("flight_id")
        .agg(F.max(F.struct("drop_date", "drop_name", *fields)).alias("d"))
    )
    both = by_arrival.join(by_date, "flight_id", "inner")
    differs = F.lit(False)
    for c in fields:
        differs = differs | ~F.col(f"a.{c}").eqNullSafe(F.col(f"d.{c}"))
    return both.where(differs).select(
        "flight_id",
        F.col("a.drop_name").alias("arrival_drop"),
        F.col("a.uploaded_at").alias("arrival_uploaded_at"),
        F.col("a.status").alias("arrival_status"),
        F.col("d.drop_name").alias("date_drop"),
        F.col("d.status").alias("date_status"),
    )
