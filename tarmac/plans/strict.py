"""Loading drops all or nothing: one bad row stops a table's load of that drop.

Whether a load fails depends on its own rows and on the parent tables as they then
stand, never on the table itself. Tables are therefore settled one after the other,
parents first, each for all drops at once: find the drops whose load fails, leave them
out, and merge the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.joins import lookup
from tarmac.plans import normalise as nda
from tarmac.plans.stage import split_all
from tarmac.plans.warehouse import sequence_batches, stage_drops, write_table
from tarmac.schemas import WAREHOUSE_SCHEMAS


@dataclass
class StrictRun:
    """The five tables, an account of every load, and the landing rows of failed loads with what is wrong with them."""

    tables: dict[str, DataFrame]
    loads: DataFrame
    held_back: DataFrame


def _failures(typed: DataFrame, once: str | None) -> DataFrame:
    """Per batch the landing rows, the bad ones and whether a key that may occur ``once`` is repeated."""
    if once is None:
        counts = typed.groupBy("_seq").agg(F.count(F.lit(1)).alias("landing_rows"), F.count("_reason").alias("bad_rows"))
        return counts.withColumn("repeated", F.lit(False))
    per_key = typed.groupBy("_seq", once).agg(F.count(F.lit(1)).alias("n"), F.count("_reason").alias("bad"))
    twice = (F.col("n") > 1) & F.col(once).isNotNull()
    return per_key.groupBy("_seq").agg(F.sum("n").alias("landing_rows"), F.sum("bad").alias("bad_rows"), F.max(twice).alias("repeated"))


def load_strictly(drop_records: DataFrame, root: str) -> StrictRun:
    """Load every drop in drop-date order into empty tables, each table's load whole or not at all.

    A load fails if a landing row breaks a type or length rule or refers to a row that the
    parent tables don't hold by then, or if two landing rows have the same flight; its
    table then stays as it was, and later loads go on. ``loads`` has a row per drop and
    table: ``drop_name``, ``table_name``, ``landing_rows``, ``bad_rows``, ``loaded`` and
    ``table_rows`` after it. ``held_back`` has the failed loads' landing rows, each
    with its ``reason``, which is null where a row is good itself.
    """
    stage, malformed = stage_drops(drop_records, f"{root}/input")
    staged, batches = sequence_batches(stage, ["drop_name"], ["drop_date"], malformed)
    landing, tables, accounts, held, kept = split_all(staged), {}, None, None, []

    def settle(name: str, typed: DataFrame, once: str | None = None) -> DataFrame:
        """Account for the loads of one table; the rows of those that succeed."""
        nonlocal accounts, held
        kept.append(typed.persist(StorageLevel.MEMORY_AND_DISK))
        found = write_table(_failures(typed, once).withColumn("table_name", F.lit(name)), root, f"failures_{name}")
        accounts = found if accounts is None else accounts.unionByName(found)
        failed = found.where("bad_rows > 0 or repeated").select("_seq")
        rows = lookup(typed, failed, "_seq", "left_semi").select(
            F.lit(name).alias("table_name"), "drop_name", F.col("_row_text").alias("row_text"), F.col("_reason").alias("reason")
        )
        held = rows if held is None else held.unionByName(rows)
        return lookup(typed, failed, "_seq", "left_anti")

    def store(table: str, rows: DataFrame) -> None:
        columns = [f.name for f in WAREHOUSE_SCHEMAS[table].fields]
        tables[table] = write_table(rows.select(*columns, "_first_seq"), root, table)

    good = settle("passengers", nda.type_passengers(landing["passengers"]))
    store("passenger", nda.merge_insert_only(None, good, ["passenger_id"], ["passenger_name"]))
    good = settle("airports", nda.type_airports(landing["airports"]))
    store("airport", nda.merge_insert_only(None, good, ["airport_code"], ["airport_name", "city"]))
    good = settle("aircraft", nda.type_aircraft(landing["aircraft"]))
    store("aircraft", nda.merge_insert_only(None, good, ["aircraft_code"], ["model", "seats_cnt"]))
    flights = nda.check_flight_references(nda.type_flights(landing["flights"]), tables["aircraft"], tables["airport"])
    store("flights", nda.merge_flights(None, nda.flight_versions(settle("flights", flights, once="flight_id"))))
    segments = nda.check_segment_references(nda.type_ticket_flights(landing["ticket_flights"]), tables["flights"], tables["passenger"])
    good = settle("ticket_flights", segments)
    store("ticket_flight", nda.merge_insert_only(None, good, ["ticket_no", "flight_id"], ["passenger_id", "fare_conditions", "amount"]))

    held = write_table(held, root, "held_back")
    added = None
    for name, table in nda.NORMALISED_OF.items():
        new = tables[table].groupBy(F.col("_first_seq").alias("_seq")).agg(F.count(F.lit(1)).alias("added"))
        new = new.withColumn("table_name", F.lit(name))
        added = new if added is None else added.unionByName(new)
    names = F.explode(F.array(*(F.lit(name) for name in nda.NORMALISED_OF))).alias("table_name")
    grid = batches.select("_seq", "drop_name", names).join(accounts, ["_seq", "table_name"], "left").join(added, ["_seq", "table_name"], "left")
    # One row a drop in every table.
    so_far = Window.partitionBy("table_name").orderBy("_seq")
    none = F.lit(0).cast("long")
    loads = grid.select(
        "drop_name",
        "table_name",
        F.coalesce("landing_rows", none).alias("landing_rows"),
        F.coalesce("bad_rows", none).alias("bad_rows"),
        (~F.coalesce((F.col("bad_rows") > 0) | F.col("repeated"), F.lit(False))).alias("loaded"),
        F.sum(F.coalesce("added", none)).over(so_far).alias("table_rows"),
    )
    loads = write_table(loads, root, "loads")
    for df in kept:
        df.unpersist()
    return StrictRun({name: table.drop("_first_seq") for name, table in tables.items()}, loads, held)
