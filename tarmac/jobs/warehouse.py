"""Jobs that build the warehouse from the drops and read its tables."""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.merge import delete_where
from tarmac.operators.quality import singleton_keys
from tarmac.plans import appending, erasure
from tarmac.plans import warehouse as wh
from tarmac.plans.cascade import StillReferenced, delete_airport
from tarmac.plans.normalise import merge_insert_only, type_airports
from tarmac.plans.stage import split_airports
from tarmac.plans.star import current_fact
from tarmac.plans.strict import load_strictly
from tarmac.schemas import WAREHOUSE_TABLES
from tarmac.session import scratch_dir, prepare_session
from tarmac.sources.tables import read_source

# Built warehouses of this process, by source folder and its files, so that
# several jobs over the same drops share one build.
_BUILT: dict[str, wh.WarehouseRun] = {}


def _records(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return read_source(spark, root, "drop_records")


def built_warehouse(spark: SparkSession, root: str) -> wh.WarehouseRun:
    """The warehouse of every drop in date order, built once for the same drop files."""
    prepare_session(spark)
    files = spark.read.format("binaryFile").load(f"{root}/drop_records.parquet").select("path", "modificationTime", "length")
    state = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    key = f"{spark.sparkContext.applicationId}:{root}:{tuple(state)}"
    run = _BUILT.get(key)
    if run is None:
        run = wh.backfill(_records(spark, root), scratch_dir(spark, "backfill"))
        _BUILT[key] = run
    return run


def _table(name: str, cols: list[str] | None = None):
    def job(spark: SparkSession, root: str) -> DataFrame:
        df = built_warehouse(spark, root).tables[name]
        return df.select(*cols) if cols else df

    return job


load_passengers = _table("passenger")
load_airports = _table("airport")
load_aircraft = _table("aircraft")
load_flights = _table("flights")
load_ticket_flights = _table("ticket_flight")
dim_passengers = _table("dim_passengers")
dim_airports = _table("dim_airports")
dim_aircrafts = _table("dim_aircrafts")
dim_tariff = _table("dim_tariff")
dim_calendar = _table("dim_calendar")
load_fact = _table("fact_flights")
for _name, _fn, _doc in [
    ("load_passengers", load_passengers, "The normalised passenger table after every drop."),
    ("load_airports", load_airports, "The normalised airport table after every drop."),
    ("load_aircraft", load_aircraft, "The normalised aircraft table after every drop."),
    ("load_flights", load_flights, "The normalised flight table after every drop (latest versions)."),
    ("load_ticket_flights", load_ticket_flights, "The normalised segment table after every drop."),
    ("dim_passengers", dim_passengers, "The passenger dimension after every drop."),
    ("dim_airports", dim_airports, "The airport dimension after every drop."),
    ("dim_aircrafts", dim_aircrafts, "The aircraft dimension after every drop."),
    ("dim_tariff", dim_tariff, "The fare-class dimension after every drop."),
    ("dim_calendar", dim_calendar, "Every day of the years in which flights were planned or flown."),
    ("load_fact", load_fact, "The fact table appended drop by drop; stored rows never restated."),
]:
    _fn.__name__ = _name
    _fn.__doc__ = _doc


def fact_flights(spark: SparkSession, root: str) -> DataFrame:
    """The fact as the final normalised layer and dimensions define it."""
    t = built_warehouse(spark, root).tables
    return current_fact(t["flights"], t["ticket_flight"], t)


def quarantine_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every landing row rejected while loading the drops, with table, drop and reason."""
    return built_warehouse(spark, root).rejects


def batch_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per drop and entity table: landing rows split into rejected, inserted, updated, skipped."""
    return built_warehouse(spark, root).balance.drop("_seq")


def backfill_all_drops(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every warehouse table after applying all drops in date order."""
    t = built_warehouse(spark, root).tables
    parts = [t[name].select(F.lit(name).alias("table_name")) for name in WAREHOUSE_TABLES]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Apply the latest drop on top of the warehouse of all earlier drops; the appended fact rows."""
    records = _records(spark, root)
    earlier, latest = wh.split_latest_drop(records)
    base = scratch_dir(spark, "refresh")
    state = wh.backfill(earlier, f"{base}/state")
    run = wh.refresh(latest, state.root, f"{base}/latest")
    return run.appended


def append_drops(spark: SparkSession, root: str) -> DataFrame:
    """Load every drop into an appending warehouse; per drop and table, rows before and after and older files changed.

    The history is loaded first and the latest drop on top of it, as on any later day.
    """
    earlier, latest = wh.split_latest_drop(_records(spark, root))
    base = scratch_dir(spark, "append")
    appending.append_drops(earlier, f"{base}/warehouse")
    before = wh.write_table(appending.data_files(spark, f"{base}/warehouse"), base, "files_before")
    last = appending.append_drops(latest, f"{base}/warehouse").agg(F.max("load")).first()[0]
    gone = before.join(appending.data_files(spark, f"{base}/warehouse"), before.columns, "left_anti")
    gone = gone.groupBy("table_name").agg(F.count(F.lit(1)).alias("changed")).withColumn("load", F.lit(last).cast("long"))
    history = appending.load_history(spark, f"{base}/warehouse").join(gone, ["load", "table_name"], "left")
    changed = F.coalesce("changed", F.lit(0).cast("long")).alias("files_changed")
    return history.select("drop_name", "table_name", "rows_before", "rows_after", changed)


def withdraw_drop(spark: SparkSession, root: str, drop_name: str = "01-01-2024.csv") -> DataFrame:
    """The fact after one faulty drop was taken back out of the finished warehouse."""
    full = built_warehouse(spark, root)
    run = wh.withdraw_drop(full.root.rsplit("/", 1)[0], drop_name, scratch_dir(spark, "withdraw"), spark)
    return (run or full).tables["fact_flights"]


def erase_passengers(spark: SparkSession, root: str, asked: DataFrame | None = None, secret: str | None = None) -> DataFrame:
    """The passenger dimension after the asked passengers were erased from every stored table.

    ``asked`` holds their ``passenger_id``; without it, those whose id ends in 7 are erased.
    Keep the ``secret`` to recognise erased passengers in later drops; by default there is a new one for each run.
    """
    full = built_warehouse(spark, root)
    if asked is None:
        asked = full.tables["dim_passengers"].where(F.col("passenger_id").endswith("7"))
    built = full.root.rsplit("/", 1)[0]
    tables, erased = erasure.erase_passengers(spark, built, asked, secret or secrets.token_hex(16), scratch_dir(spark, "erasure"))
    marked = erased.select(F.col("token").alias("passenger_id"), F.lit(True).alias("erased"))
    return tables["dim_passengers"].join(marked, "passenger_id", "left").select(
        "id", "passenger_id", "passenger_name", F.coalesce("erased", F.lit(False)).alias("erased")
    )


def load_drops_strict(spark: SparkSession, root: str) -> DataFrame:
    """Load the drops all or nothing per table; per drop and table, whether it loaded and its rows after it."""
    return load_strictly(_records(spark, root), scratch_dir(spark, "strict")).loads


def replay_is_noop(spark: SparkSession, root: str) -> DataFrame:
    """Apply the latest drop again to the finished warehouse; per table, whether anything changed."""
    records = _records(spark, root)
    full = built_warehouse(spark, root)
    _, latest = wh.split_latest_drop(records)
    again = wh.refresh(latest, full.root, scratch_dir(spark, "replay"))
    return wh.table_changes(full.tables, again.tables)


def reset_landing_tables(spark: SparkSession, root: str) -> DataFrame:
    """Empty the stage and the five landing tables after a load, keeping their schemas."""
    from tarmac.plans.stage import split_all
    from tarmac.schemas import EXTRACT_COLUMNS

    records = _records(spark, root)
    base = scratch_dir(spark, "landing")
    stage, _ = wh.stage_drops(records, base)
    landing = {"stage": stage.select(*EXTRACT_COLUMNS)}
    for name, df in split_all(stage).items():
        landing[{"passengers": "passenger", "airports": "airport", "ticket_flights": "ticket_flight"}.get(name, name)] = df.drop("drop_name")
    out = None
    for name in ["stage", "flights", "passenger", "aircraft", "airport", "ticket_flight"]:
        loaded = wh.write_table(landing[name], base, f"landing_{name}")
        emptied = wh.write_table(spark.createDataFrame([], loaded.schema), base, f"landing_{name}")
        row = emptied.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(emptied.columns)).cast("int").alias("column_count")
        )
        out = row if out is None else out.unionByName(row)
    return out


def flights_after_date(spark: SparkSession, root: str, after: dt.datetime = dt.datetime(2015, 12, 30, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Normalised flights scheduled strictly after a date (the load-range check)."""
    flights = built_warehouse(spark, root).tables["flights"]
    return flights.where(F.col("scheduled_departure") > F.lit(after))


def distinct_departure_times(spark: SparkSession, root: str) -> DataFrame:
    """The distinct scheduled departure instants of the normalised flights."""
    return built_warehouse(spark, root).tables["flights"].select("scheduled_departure").distinct()


def singleton_passengers(spark: SparkSession, root: str) -> DataFrame:
    """One row with ``pas = 1`` per passenger_id found exactly once in the normalised table."""
    return singleton_keys(built_warehouse(spark, root).tables["passenger"], "passenger_id")


def _smallest_airport_code(airports: DataFrame) -> DataFrame:
    return airports.agg(F.min("airport_code").alias("_code"))


def airport_by_code(spark: SparkSession, root: str, code: str | None = None) -> DataFrame:
    """The normalised airport with exactly the given code (default: the smallest code)."""
    airports = built_warehouse(spark, root).tables["airport"]
    if code is None:
        return airports.join(F.broadcast(_smallest_airport_code(airports)), F.col("airport_code") == F.col("_code"), "left_semi")
    return airports.where(F.col("airport_code") == F.lit(code))


def delete_airport_and_restore(spark: SparkSession, root: str, code: str | None = None) -> DataFrame:
    """Delete one airport, write that, then reload every drop's airports; the row comes back."""
    from tarmac.plans.stage import stage_columns

    run = built_warehouse(spark, root)
    airports = run.tables["airport"]
    if code is None:
        code = airports.agg(F.min("airport_code")).first()[0]
    base = scratch_dir(spark, "restore")
    deleted = wh.write_table(delete_where(airports, F.col("airport_code") == F.lit(code)), base, "airport_deleted")
    stage = spark.read.parquet(wh.table_path(f"{run.root.rsplit('/', 1)[0]}/input", "stage")).select(*stage_columns())
    staged, _ = wh.sequence_batches(stage, ["drop_name"], ["drop_date"])
    typed = type_airports(split_airports(staged))
    restored = merge_insert_only(deleted, typed, ["airport_code"], ["airport_name", "city"])
    return wh.write_table(restored.select("airport_code", "airport_name", "city"), base, "airport")


def _star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return built_warehouse(spark, root).tables


def star_revenue_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and segments per route and fare class, read through the star's dimensions."""
    from tarmac.plans.star_reports import revenue_by_route

    return revenue_by_route(_star(spark, root))


def star_delay_profile(spark: SparkSession, root: str) -> DataFrame:
    """Segment-weighted arrival delay profile per departure airport, from the fact."""
    from tarmac.plans.star_reports import delay_profile

    return delay_profile(_star(spark, root))


def passenger_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per passenger in the star: flights, spend, first and last travel dates."""
    from tarmac.plans.star_reports import passenger_activity as activity

    return activity(_star(spark, root))


def fact_price_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per flight: fact price total against the amounts of the segments that reached the fact."""
    from tarmac.plans.star_reports import price_reconciliation

    return price_reconciliation(_star(spark, root))




def star_delay_by_aircraft(spark: SparkSession, root: str) -> DataFrame:
    """Segment-weighted arrival delay profile per aircraft, from the fact and aircraft dimension."""
    from tarmac.plans.star_reports import delay_by_aircraft

    return delay_by_aircraft(_star(spark, root))


def booking_mart(spark: SparkSession, root: str) -> DataFrame:
    """The star as one written flat table for analysts, one row per booked segment."""
    from tarmac.plans.star_reports import booking_mart as flat

    return wh.write_table(flat(_star(spark, root)), scratch_dir(spark, "mart"), "booking_mart")


def delete_airport_cascade(spark: SparkSession, root: str, code: str | None = None) -> DataFrame:
    """Delete an airport with all that depends on it; the removed rows.

    By default it is the one that the flight with the smallest id leaves from. It is deleted
    alone where nothing depends on it.
    """
    tables = built_warehouse(spark, root).tables
    if code is None:
        code = tables["flights"].agg(F.min_by("departure_airport", "flight_id")).first()[0]
    base = scratch_dir(spark, "cascade")
    try:
        return delete_airport(tables, code, base)[1]
    except StillReferenced:
        return delete_airport(tables, code, base, cascade=True)[1]
