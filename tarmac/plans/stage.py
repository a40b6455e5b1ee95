"""From raw drop records to the all-text stage and the five landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.text import all_present
from tarmac.functions.typing import drop_date
from tarmac.schemas import EXTRACT_COLUMNS, LANDING_COLUMNS
from tarmac.sources.records import is_well_formed, parse_fields

UPLOAD_KEYS = ["drop_name", "uploaded_at"]


def latest_uploads(records: DataFrame) -> DataFrame:
    """Records of the latest upload of each drop; a later upload replaces earlier ones.

    The latest upload time per drop is a tiny grouped result (one row per
    drop) broadcast into a semi-join, so the records stay where they are and a
    large drop is never gathered into one task.
    """
    latest = records.groupBy("drop_name").agg(F.max("uploaded_at").alias("uploaded_at"))
    return records.join(F.broadcast(latest), UPLOAD_KEYS, "left_semi")


def parse_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into parsed rows and malformed ones.

    Returns ``(rows, malformed)``: rows keep every input column except
    ``record`` and gain ``drop_date`` and the 21 text fields; malformed rows
    keep the input columns and gain ``reason``.
    """
    checked = records.withColumn("_ok", is_well_formed(F.col("record")))
    good = parse_fields(checked.where(F.col("_ok")).drop("_ok"))
    good = good.withColumn("drop_date", drop_date(F.col("drop_name")))
    bad = checked.where(~F.col("_ok")).drop("_ok").withColumn("reason", F.lit("malformed"))
    return good, bad


def stage_columns() -> list[str]:
    return ["record_id", "drop_name", "drop_date", *EXTRACT_COLUMNS]


def ingest_stage(drop_records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stage of every drop (latest upload only) and its quarantine of malformed records."""
    effective = latest_uploads(drop_records)
    rows, bad = parse_records(effective)
    return rows.select(*stage_columns()), bad.select("record_id", "drop_name", "uploaded_at", "record", "reason")


def latest_drop_name(drop_records: DataFrame) -> DataFrame:
    """A one-row frame with the name of the drop whose name date is greatest."""
    names = drop_records.select("drop_name").distinct().withColumn("drop_date", drop_date(F.col("drop_name")))
    return names.orderBy(F.col("drop_date").desc_nulls_last(), F.col("drop_name").desc()).limit(1).select("drop_name")


def read_latest_drop(drop_records: DataFrame) -> DataFrame:
    """Stage rows of the most recent drop by the date in its name (not its name order)."""
    latest = latest_drop_name(drop_records)
    stage, _ = ingest_stage(drop_records.join(F.broadcast(latest), "drop_name", "left_semi"))
    return stage


# --- landing tables -------------------------------------------------------

BATCH_COLS = ["_seq", "drop_name"]


def _complete(stage: DataFrame, cols: list[str]) -> DataFrame:
    keep = [c for c in BATCH_COLS if c in stage.columns]
    return stage.select(*keep, *cols).where(all_present(cols))


def split_flights(stage: DataFrame) -> DataFrame:
    """Distinct complete flight rows per drop (ten text columns)."""
    return _complete(stage, LANDING_COLUMNS["flights"]).distinct()


def split_passengers(stage: DataFrame) -> DataFrame:
    """Distinct complete (passenger_id, passenger_name) rows per drop."""
    return _complete(stage, LANDING_COLUMNS["passengers"]).distinct()


def split_aircraft(stage: DataFrame) -> DataFrame:
    """Distinct complete (aircraft_code, model, seats_cnt) rows per drop."""
    return _complete(stage, LANDING_COLUMNS["aircraft"]).distinct()


def split_ticket_flights(stage: DataFrame) -> DataFrame:
    """Distinct complete segments per drop, with passenger, fare class and amount."""
    return _complete(stage, LANDING_COLUMNS["ticket_flights"]).distinct()


def _airports(stage: DataFrame) -> DataFrame:
    keep = [c for c in BATCH_COLS if c in stage.columns]
    dep = stage.select(
        *keep,
        F.col("departure_airport").alias("airport_code"),
        F.col("airport_departure").alias("airport_name"),
        F.col("city_departure").alias("city"),
    )
    arr = stage.select(
        *keep,
        F.col("arrival_airport").alias("airport_code"),
        F.col("airport_arrival").alias("airport_name"),
        F.col("city_arrival").alias("city"),
    )
    both = dep.unionByName(arr)
    return both.where(all_present(LANDING_COLUMNS["airports"]))


def split_airports(stage: DataFrame) -> DataFrame:
    """Distinct complete airports per drop, from both the departure and arrival side."""
    return _airports(stage).distinct()


def split_all(stage: DataFrame) -> dict[str, DataFrame]:
    """The five landing tables of a stage, keyed by entity name."""
    return {
        "passengers": split_passengers(stage),
        "airports": split_airports(stage),
        "aircraft": split_aircraft(stage),
        "flights": split_flights(stage),
        "ticket_flights": split_ticket_flights(stage),
    }


def landing_rows(stage: DataFrame) -> dict[str, DataFrame]:
    """The rows of the five landing tables as often as the stage holds them, for loads that group them anyway."""
    names = ["passengers", "airports", "aircraft", "flights", "ticket_flights"]
    return {name: _airports(stage) if name == "airports" else _complete(stage, LANDING_COLUMNS[name]) for name in names}


def payload_rows(payloads: DataFrame) -> DataFrame:
    """Parse whole CSV payload texts (one per uploaded file) into 21-field rows.

    ``payloads`` has ``payload`` plus any identifying columns, which are kept.
    Each record gets its 1-based ``record_index`` in the payload; a quoted
    field may span lines, empty lines are skipped and malformed records give
    no row.
    """
    from tarmac.sources.records import payload_records

    records = payload_records(payloads)
    rows, _ = parse_records(records)
    return rows.drop("drop_date")
