"""Running batches of drops through every layer and writing the warehouse.

A run reads the stage, splits it, merges all its batches into the
normalised layer in one pass (see ``tarmac.plans.normalise``), extends the
dimensions, appends new fact rows and writes every table as a new version
under one folder. The previous version is only read, so a failed run leaves
it intact and a rerun of the same run overwrites its own output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.typing import drop_date
from tarmac.plans.normalise import batch_balance, landed_rows, load_normalised, rejected_rows
from tarmac.plans.stage import ingest_stage, landing_rows
from tarmac.plans.star import appended_fact, extend_dimensions, keep_ids
from tarmac.schemas import FACT_COLUMNS, WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES
from tarmac.session import checkpoint_root

NORMALISED = ["passenger", "airport", "aircraft", "flights", "ticket_flight"]
DIMENSION_TABLES = ["dim_passengers", "dim_airports", "dim_aircrafts", "dim_tariff"]


@dataclass
class WarehouseRun:
    """What a run wrote: the eleven tables, the appended fact rows and the audit tables."""

    root: str
    tables: dict[str, DataFrame]
    appended: DataFrame
    rejects: DataFrame
    balance: DataFrame


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write one table and read it back.

    The folder belongs to the run that names it: a redone run (after a
    failure) replaces its own partial output there, which is what makes runs
    restartable. Callers give each run a folder of its own.
    """
    spark = df.sparkSession
    path = table_path(root, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_warehouse(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The eleven warehouse tables of a written version."""
    return {name: spark.read.schema(WAREHOUSE_SCHEMAS[name]).parquet(table_path(root, name)) for name in WAREHOUSE_TABLES}


def create_warehouse(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Write the eleven warehouse tables empty, with their schemas, as a starting version."""
    return {
        name: write_table(spark.createDataFrame([], WAREHOUSE_SCHEMAS[name]), root, name) for name in WAREHOUSE_TABLES
    }


def stage_drops(drop_records: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Parse drop records once into a written stage and a written quarantine of malformed records."""
    stage, bad = ingest_stage(drop_records)
    return write_table(stage, root, "stage"), write_table(bad, root, "malformed")


def sequence_batches(
    stage: DataFrame, batch_cols: list[str], order_cols: list[str], malformed: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Number the batches of a stage in application order.

    Returns the stage with ``_seq`` and the batch list ``(_seq, drop_name)``,
    which also has the batches that hold nothing but ``malformed`` records.
    There is one row per batch (a drop or an upload), so ranking them in a
    single window is bounded by the number of batches, not by the data. The list is
    computed once and broadcast: a join by shuffle would bring each batch into one task.
    """
    extra = [c for c in order_cols if c not in batch_cols]
    keys = stage.select(*batch_cols, *extra)
    if malformed is not None:
        dated = malformed.withColumn("drop_date", drop_date(F.col("drop_name")))
        keys = keys.unionByName(dated.select(*batch_cols, *extra))
    keys = keys.distinct()
    ranked = keys.withColumn(
        "_seq", (F.dense_rank().over(Window.orderBy(*order_cols, *batch_cols)) - 1).cast("bigint")
    )
    checkpoint_root(stage.sparkSession)
    ranked = ranked.checkpoint()
    seq = ranked.select(*batch_cols, "_seq")
    staged = stage.join(F.broadcast(seq), batch_cols, "inner")
    batches = ranked.select("_seq", "drop_name")
    return staged, batches


def calendar_for(flights: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Calendar days covering whole years of every scheduled or actual flight time and stored day.

    The year range is a one-row aggregate expanded into days inside Spark;
    with no flights the calendar is empty.
    """
    cols = ["scheduled_departure", "actual_departure", "scheduled_arrival", "actual_arrival"]
    years = flights.agg(
        F.min(F.least(*[F.year(c) for c in cols])).alias("lo"), F.max(F.greatest(*[F.year(c) for c in cols])).alias("hi")
    )
    if stored is not None:
        years = years.unionByName(stored.agg(F.min(F.year("date")).alias("lo"), F.max(F.year("date")).alias("hi")))
    years = years.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).where(F.col("lo").isNotNull())
    days = years.select(
        F.explode(F.sequence(F.make_date("lo", F.lit(1), F.lit(1)), F.make_date("hi", F.lit(12), F.lit(31)), F.expr("interval 1 day"))).alias("date")
    )
    return days.select(F.date_format("date", "yyyyMMdd").cast("int").alias("id"), "date")


def _raise_violations(rejects: DataFrame) -> None:
    """Fail with the number of rejected rows per table and reason, if there are any."""
    found = rejects.groupBy("table_name", "reason").count().orderBy("table_name", "reason").collect()
    if found:
        raise ValueError("rows that cannot be loaded: " + ", ".join(f"{r['count']} of {r.table_name} ({r.reason})" for r in found))


def run_batches(
    stage: DataFrame,
    batches: DataFrame,
    root: str,
    state: dict[str, DataFrame] | None = None,
    trust_state: bool = True,
    on_violation: str = "reject",
    given_ids: dict[str, DataFrame] | None = None,
) -> WarehouseRun:
    """Apply every batch of ``stage`` (which carries ``_seq``) on top of ``state``.

    Parents load before children and dimensions are written before the fact
    reads them. All eleven tables, the appended fact rows, the quarantine of
    rejected landing rows and the batch balance are written under ``root``.
    ``trust_state`` says the state was written by these jobs (every stored
    key has its dimension member and fact row), which lets the dimension and
    fact steps touch only keys the batches store; pass ``False`` for a state
    of other origin. With ``on_violation="fail"`` a landing row that doesn't fit
    its table or lacks its parent ends the run before any table is written.
    ``given_ids`` are dimensions whose members keep their ids in a rebuilt warehouse.
    """
    if on_violation not in ("reject", "fail"):
        raise ValueError(f"on_violation must be 'reject' or 'fail', not {on_violation!r}")
    spark = stage.sparkSession
    state = {k: v for k, v in (state or {}).items() if not v.isEmpty()}
    load = load_normalised(landing_rows(stage), {k: state[k] for k in NORMALISED if k in state})
    kept = load.in_order()
    for df in kept:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if on_violation == "fail":
            _raise_violations(rejected_rows(landed_rows(load, batches)))
        written: dict[str, DataFrame] = {}
        with_seq = load.tables()
        for name in NORMALISED:
            cols = [f.name for f in WAREHOUSE_SCHEMAS[name].fields]
            written[name] = write_table(with_seq[name].select(*cols), root, name)

        dims = extend_dimensions(with_seq, {k: state[k] for k in DIMENSION_TABLES if k in state}, trust_state)
        for name in DIMENSION_TABLES:
            dim = keep_ids(name, dims[name], given_ids[name]) if given_ids else dims[name]
            written[name] = write_table(dim, root, name)
        # Every version counts: a day stays even if a later drop moves its flight.
        times = ["scheduled_departure", "actual_departure", "scheduled_arrival", "actual_arrival"]
        versions = load.flight_versions.select(*times).unionByName(written["flights"].select(*times))
        calendar = calendar_for(versions, state.get("dim_calendar"))
        written["dim_calendar"] = write_table(calendar, root, "dim_calendar")

        star = {name: written[name] for name in [*DIMENSION_TABLES, "dim_calendar"]}
        new_rows = appended_fact(
            load.ticket_flight, load.flight_versions, state.get("flights"), star, state.get("fact_flights"), trust_state
        )
        if state.get("fact_flights") is None:
            appended = write_table(new_rows, root, "fact_flights")
            written["fact_flights"] = appended
        else:
            appended = write_table(new_rows, root, "fact_appended")
            fact = state["fact_flights"].select(*FACT_COLUMNS).unionByName(appended)
            written["fact_flights"] = write_table(fact, root, "fact_flights")

        rejects = write_table(rejected_rows(landed_rows(load, batches)), root, "quarantine")
        balance = write_table(batch_balance(load, batches), root, "batch_balance")
    finally:
        for df in kept:
            df.unpersist()
    return WarehouseRun(root, written, appended, rejects, balance)


def backfill(drop_records: DataFrame, root: str, on_violation: str = "reject") -> WarehouseRun:
    """Build the warehouse from every drop, applied in drop-date order, on an empty warehouse."""
    stage, malformed = stage_drops(drop_records, f"{root}/input")
    staged, batches = sequence_batches(stage, ["drop_name"], ["drop_date"], malformed)
    return run_batches(staged, batches, f"{root}/warehouse", on_violation=on_violation)


def refresh(drop_records: DataFrame, state_root: str, root: str, on_violation: str = "reject") -> WarehouseRun:
    """Apply the drops in ``drop_records`` on top of the warehouse written at ``state_root``."""
    state = read_warehouse(drop_records.sparkSession, state_root)
    stage, malformed = stage_drops(drop_records, f"{root}/input")
    staged, batches = sequence_batches(stage, ["drop_name"], ["drop_date"], malformed)
    return run_batches(staged, batches, f"{root}/warehouse", state, on_violation=on_violation)


def withdraw_drop(built_root: str, drop_name: str, root: str, spark: SparkSession) -> WarehouseRun | None:
    """Rebuild the warehouse that ``backfill`` wrote under ``built_root`` as if a drop had never been delivered.

    Every table is settled anew from the stored stage of the other drops: rows that
    only the drop gave go, and where it gave the first or latest values the next drop's
    take their place. Dimension members keep their ids; members that only now appear get
    ids above all given before. Returns None, and writes nothing, if there is no such drop.
    """
    stage, malformed = (spark.read.parquet(table_path(f"{built_root}/input", name)) for name in ("stage", "malformed"))
    gone = F.col("drop_name") == F.lit(drop_name)
    if stage.where(gone).isEmpty() and malformed.where(gone).isEmpty():
        return None
    stage = write_table(stage.where(~gone), f"{root}/input", "stage")
    malformed = write_table(malformed.where(~gone), f"{root}/input", "malformed")
    staged, batches = sequence_batches(stage, ["drop_name"], ["drop_date"], malformed)
    before = read_warehouse(spark, f"{built_root}/warehouse")
    return run_batches(staged, batches, f"{root}/warehouse", given_ids=before)


def split_latest_drop(drop_records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(earlier, latest)``: records of all drops but the latest by name date, and of the latest.

    The latest drop's name is looked up at once: filtered by a known name, records of other
    drops are left out before any of them is parsed, which a join would do only after.
    """
    from tarmac.plans.stage import latest_drop_name

    found = latest_drop_name(drop_records).first()
    latest = F.col("drop_name") == F.lit(found and found["drop_name"])
    return drop_records.where(~F.coalesce(latest, F.lit(False))), drop_records.where(latest)


def table_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows before, rows after and whether any row was added, removed or altered.

    Each table pair is compared as a bag in one aggregation: rows of both
    versions are grouped by all their columns, counting copies on each side;
    the table changed when any group's counts differ.
    """
    parts = []
    for name in WAREHOUSE_TABLES:
        cols = before[name].columns
        tagged = before[name].select(*cols, F.lit(1).alias("_b"), F.lit(0).alias("_a")).unionByName(
            after[name].select(*cols, F.lit(0).alias("_b"), F.lit(1).alias("_a"))
        )
        per_row = tagged.groupBy(*cols).agg(F.sum("_b").alias("_b"), F.sum("_a").alias("_a"))
        parts.append(
            per_row.agg(
                F.coalesce(F.sum("_b"), F.lit(0)).cast("bigint").alias("rows_before"),
                F.coalesce(F.sum("_a"), F.lit(0)).cast("bigint").alias("rows_after"),
                F.coalesce(F.max(F.col("_b") != F.col("_a")), F.lit(False)).alias("changed"),
            ).select(F.lit(name).alias("table_name"), "rows_before", "rows_after", "changed")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
