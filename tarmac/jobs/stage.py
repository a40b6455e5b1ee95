"""Jobs over the raw drop records: stage, landing splits, checks and histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans import audit, bookings
from tarmac.plans import stage as st
from tarmac.plans.warehouse import write_table
from tarmac.session import scratch_dir, prepare_session
from tarmac.sources.tables import read_source


def _records(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return read_source(spark, root, "drop_records")


def _stage(spark: SparkSession, root: str) -> DataFrame:
    stage, _ = st.ingest_stage(_records(spark, root))
    return stage


def ingest_stage(spark: SparkSession, root: str) -> DataFrame:
    """Parse the drops (latest upload of each) into the written all-text stage.

    Malformed records are written to a quarantine table beside it.
    """
    out = scratch_dir(spark, "stage")
    stage, bad = st.ingest_stage(_records(spark, root))
    write_table(bad, out, "malformed")
    return write_table(stage, out, "stage")


def read_latest_drop(spark: SparkSession, root: str) -> DataFrame:
    """Stage rows of the drop whose name carries the greatest date."""
    return st.read_latest_drop(_records(spark, root))


def _landing(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        split = st.split_all(_stage(spark, root))[name]
        return split.drop("_seq") if "_seq" in split.columns else split

    job.__name__ = f"split_{name}"
    job.__doc__ = f"Distinct complete landing rows of {name.replace('_', ' ')} per drop."
    return job


split_flights = _landing("flights")
split_passengers = _landing("passengers")
split_aircraft = _landing("aircraft")
split_airports = _landing("airports")
split_ticket_flights = _landing("ticket_flights")


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys occurring in more than one landing row of the same drop, per entity table."""
    return audit.landing_key_duplicates(st.split_all(ingest_stage(spark, root)))


def check_column_types(spark: SparkSession, root: str) -> DataFrame:
    """Stage fields that do not fit the type or length of the normalised column they feed."""
    return audit.column_type_violations(_stage(spark, root))


def parse_flight_times(spark: SparkSession, root: str) -> DataFrame:
    """Every stage timestamp read as clock time and as an offset-honouring instant."""
    return audit.flight_time_readings(_stage(spark, root))


def drop_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per drop: uploads, timing, record and malformed counts, flights, lateness."""
    return audit.drop_summary(_records(spark, root))


def latest_flight_status(spark: SparkSession, root: str) -> DataFrame:
    """Each exported flight as of the latest drop that mentions it."""
    return audit.latest_flight_status(_stage(spark, root))


def flight_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Versioned history of each exported flight across drops."""
    return audit.flight_status_history(_stage(spark, root))


def csv_payload_rows_from(payloads: DataFrame) -> DataFrame:
    """Parsed 21-field rows of whole payload texts (see ``tarmac.plans.stage.payload_rows``)."""
    rows = st.payload_rows(payloads)
    return rows.select(
        "drop_name", "file_name", "uploaded_at", "record_index", *[c for c in rows.columns if c not in {"drop_name", "file_name", "uploaded_at", "record_index", "record_id"}]
    )


__all__ = [
    "check_column_types",
    "check_primary_keys",
    "csv_payload_rows_from",
    "drop_summary",
    "flight_status_history",
    "ingest_stage",
    "latest_flight_status",
    "parse_flight_times",
    "read_latest_drop",
    "split_aircraft",
    "split_airports",
    "split_flights",
    "split_passengers",
    "split_ticket_flights",
]



def late_drop_rollbacks(spark: SparkSession, root: str) -> DataFrame:
    """Flights whose state by upload arrival differs from their state by drop date."""
    return audit.late_drop_rollbacks(_records(spark, root))


def booking_changes(spark: SparkSession, root: str) -> DataFrame:
    """Tickets added, removed or repriced on each flight from drop to drop."""
    return bookings.booking_changes(ingest_stage(spark, root))
