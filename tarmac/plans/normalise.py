"""Typing the landing tables and merging them into the normalised layer.

Batches (drops or uploads) are numbered by ``_seq`` in the order they apply.
Because every normalised table is either insert-only (stored rows win) or
last-writer-wins (flights), the table after any sequence of batches has a
closed form, so all batches are merged in one distributed pass instead of a
loop of per-batch jobs:

* insert-only tables keep, per key, the row of the earliest batch that holds
  a valid row for it (rows already stored count as batch -1);
* flights keep, per flight, the valid version of the latest batch;
* a reference is valid in batch ``b`` when its parent was first stored in a
  batch ``<= b`` (parents are never deleted), and parents load before
  children within a batch.

Each merged table carries ``_first_seq``, the batch that first stored the key.

Drops export again most of what earlier ones held. So each different landing row
is typed, checked and moved once for many batches, with a bit for every batch that
has it, and is told apart by batch only where that matters.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.text import cut_fixed_char, fits_length, stored_text
from tarmac.functions.typing import clock_timestamp, parse_amount, parse_int32, parse_int64
from tarmac.schemas import LANDING_COLUMNS, LIMITS

STATE_SEQ = -1
#: Batches that share one number, a bit for each; a number has 63 bits besides its sign.
SPAN = 60
TIMESTAMP_COLUMNS = ["scheduled_departure", "actual_departure", "scheduled_arrival", "actual_arrival"]


def _row_text(cols: list[str]) -> Column:
    return F.concat_ws(",", *[F.col(c) for c in cols]).alias("_row_text")


def _fits(cols_limits: list[tuple[str, int]]) -> Column:
    cond = F.lit(True)
    for c, n in cols_limits:
        cond = cond & fits_length(F.col(c), n)
    return cond


def _stored_texts(cols_limits: list[tuple[str, int]]) -> list[Column]:
    return [stored_text(F.col(c), n).alias(c) for c, n in cols_limits]


# --- rows that many batches hold ----------------------------------------------


def held_once(landing: DataFrame) -> DataFrame:
    """Each different landing row once for every ``SPAN`` batches.

    ``_base`` is the first of these batches; bit ``i`` of ``_held`` is set if batch ``_base + i`` has the row.
    """
    columns = [c for c in landing.columns if c not in ("_seq", "drop_name")]
    base = (F.col("_seq") - F.col("_seq") % SPAN).cast("bigint").alias("_base")
    bit = F.expr(f"shiftleft(1L, cast(_seq % {SPAN} as int))")
    return landing.groupBy(base, *columns).agg(F.bit_or(bit).alias("_held"))


def in_batches(rows: DataFrame) -> DataFrame:
    """Checked rows of ``held_once`` once for every batch ``_seq`` that has them, with the reason of that batch."""
    places = rows.withColumn("_place", F.explode(F.sequence(F.lit(0), F.lit(SPAN - 1))))
    held = places.where(F.getbit("_held", F.col("_place")) == 1).withColumn("_seq", F.col("_base") + F.col("_place"))
    early = F.when(F.col("_from") > F.col("_seq"), F.lit("foreign_key"))
    return held.withColumn("_reason", F.coalesce("_reason", early)).drop("_place", "_base", "_held", "_from")


def first_loads(rows: DataFrame) -> DataFrame:
    """Checked rows of ``held_once`` that load in any batch, with the first such batch as ``_seq``."""
    late = F.greatest(F.col("_from") - F.col("_base"), F.lit(0)).cast("int")
    timely = rows.where(F.col("_reason").isNull()).withColumn("_late", late).where(F.col("_late") < SPAN)
    timely = timely.withColumn("_held", F.expr("shiftleft(shiftright(_held, _late), _late)")).where("_held != 0")
    # The bits below the lowest one that is set.
    return timely.withColumn("_seq", F.expr("_base + bit_count((_held & -_held) - 1)")).drop("_late", "_base", "_held", "_from")


# --- typing of landing rows -------------------------------------------------


def _batch_columns(landing: DataFrame) -> list[str]:
    return [c for c in ("_seq", "drop_name", "_base", "_held") if c in landing.columns]


def type_passengers(landing: DataFrame) -> DataFrame:
    limits = [("passenger_id", LIMITS["passenger_id"]), ("passenger_name", LIMITS["passenger_name"])]
    return landing.select(
        *_batch_columns(landing),
        _row_text(LANDING_COLUMNS["passengers"]),
        F.when(~_fits(limits), F.lit("type")).alias("_reason"),
        *_stored_texts(limits),
    )


def type_airports(landing: DataFrame) -> DataFrame:
    limits = [
        ("airport_code", LIMITS["airport_code"]),
        ("airport_name", LIMITS["airport_name"]),
        ("city", LIMITS["city"]),
    ]
    return landing.select(
        *_batch_columns(landing),
        _row_text(LANDING_COLUMNS["airports"]),
        F.when(~_fits(limits), F.lit("type")).alias("_reason"),
        *_stored_texts(limits),
    )


def type_aircraft(landing: DataFrame) -> DataFrame:
    limits = [("aircraft_code", LIMITS["aircraft_code"]), ("model", LIMITS["model"])]
    seats = parse_int32(F.col("seats_cnt"))
    bad = ~_fits(limits) | seats.isNull()
    return landing.select(
        *_batch_columns(landing),
        _row_text(LANDING_COLUMNS["aircraft"]),
        F.when(bad, F.lit("type")).alias("_reason"),
        *_stored_texts(limits),
        seats.alias("seats_cnt"),
    )


def type_flights(landing: DataFrame) -> DataFrame:
    limits = [
        ("departure_airport", LIMITS["departure_airport"]),
        ("arrival_airport", LIMITS["arrival_airport"]),
        ("status", LIMITS["status"]),
        ("aircraft_code", LIMITS["flight_aircraft_code"]),
    ]
    fid = parse_int64(F.col("flight_id"))
    times = {c: clock_timestamp(F.col(c)) for c in TIMESTAMP_COLUMNS}
    bad = fid.isNull() | ~_fits(limits)
    for c, parsed in times.items():
        bad = bad | (F.col(c).isNotNull() & parsed.isNull())
    return landing.select(
        *_batch_columns(landing),
        _row_text(LANDING_COLUMNS["flights"]),
        F.when(bad, F.lit("type")).alias("_reason"),
        fid.alias("flight_id"),
        cut_fixed_char(F.col("flight_no"), 6).alias("flight_no"),
        times["scheduled_departure"].alias("scheduled_departure"),
        times["actual_departure"].alias("actual_departure"),
        stored_text(F.col("departure_airport"), LIMITS["departure_airport"]).alias("departure_airport"),
        times["scheduled_arrival"].alias("scheduled_arrival"),
        times["actual_arrival"].alias("actual_arrival"),
        stored_text(F.col("arrival_airport"), LIMITS["arrival_airport"]).alias("arrival_airport"),
        stored_text(F.col("status"), LIMITS["status"]).alias("status"),
        stored_text(F.col("aircraft_code"), LIMITS["flight_aircraft_code"]).alias("aircraft_code"),
    )


def segment_fits() -> Column:
    """Whether a landing segment fits the types and lengths of the normalised segment table."""
    limits = [(c, LIMITS[c]) for c in ("ticket_no", "passenger_id", "fare_conditions")]
    return _fits(limits) & parse_int64(F.col("flight_id")).isNotNull() & parse_amount(F.col("amount")).isNotNull()


def type_ticket_flights(landing: DataFrame) -> DataFrame:
    return landing.select(
        *_batch_columns(landing),
        _row_text(LANDING_COLUMNS["ticket_flights"]),
        F.when(~segment_fits(), F.lit("type")).alias("_reason"),
        stored_text(F.col("ticket_no"), LIMITS["ticket_no"]).alias("ticket_no"),
        parse_int64(F.col("flight_id")).alias("flight_id"),
        stored_text(F.col("passenger_id"), LIMITS["passenger_id"]).alias("passenger_id"),
        stored_text(F.col("fare_conditions"), LIMITS["fare_conditions"]).alias("fare_conditions"),
        parse_amount(F.col("amount")).alias("amount"),
    )


# --- merges -----------------------------------------------------------------


def merge_insert_only(
    state: DataFrame | None, typed: DataFrame, keys: list[str], values: list[str]
) -> DataFrame:
    """Insert-if-absent over all batches at once.

    Per key the smallest ``(_seq, values)`` wins: stored rows (batch -1) first,
    then the earliest batch, then the smallest values in code-point order.
    Returns the table with ``_first_seq``.
    """
    valid = typed.where(F.col("_reason").isNull())
    packed = [F.col("_seq").cast("bigint").alias("_seq"), *[F.col(c) for c in values]]
    cand = valid.select(*keys, F.struct(*packed).alias("_v"))
    if state is not None:
        stored = state.select(*keys, F.struct(F.lit(STATE_SEQ).cast("bigint").alias("_seq"), *[F.col(c) for c in values]).alias("_v"))
        cand = stored.unionByName(cand)
    best = cand.groupBy(*keys).agg(F.min("_v").alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values], F.col("_v._seq").alias("_first_seq"))


def _parent_seq(df: DataFrame, parent: DataFrame, child_col: str, parent_col: str, alias: str) -> DataFrame:
    """Add the batch that first stored a row's parent. Give parents that grow with the data a ``merge`` hint."""
    ref = parent.select(F.col(parent_col).alias(f"_k{alias}"), F.col("_first_seq").alias(alias))
    return df.join(ref, df[child_col] == ref[f"_k{alias}"], "left").drop(f"_k{alias}")


def _loads_from(df: DataFrame, parents: list[tuple[DataFrame, str, str]]) -> DataFrame:
    """Add ``_from``, the first batch by which all parents of a row are stored; null if one never is.

    ``parents`` are tables, each with the row's column that refers to it and its key.
    """
    names = [f"_seq_{i}" for i in range(len(parents))]
    for name, (parent, child_col, parent_col) in zip(names, parents):
        df = _parent_seq(df, parent, child_col, parent_col, name)
    stored = reduce(lambda a, b: a & b, [F.col(name).isNotNull() for name in names])
    return df.withColumn("_from", F.when(stored, F.greatest(*names))).drop(*names)


def _flights_from(typed: DataFrame, aircraft: DataFrame, airports: DataFrame) -> DataFrame:
    ports = [(airports, c, "airport_code") for c in ("departure_airport", "arrival_airport")]
    return _loads_from(typed, [(aircraft, "aircraft_code", "aircraft_code"), *ports])


def _segments_from(typed: DataFrame, flights: DataFrame, passengers: DataFrame) -> DataFrame:
    return _loads_from(
        typed, [(flights.hint("merge"), "flight_id", "flight_id"), (passengers.hint("merge"), "passenger_id", "passenger_id")]
    )


def _mark_orphans(df: DataFrame) -> DataFrame:
    loaded = F.col("_from").isNotNull() & (F.col("_from") <= F.col("_seq"))
    return df.withColumn("_reason", F.coalesce("_reason", F.when(~loaded, F.lit("foreign_key")))).drop("_from")


def check_flight_references(typed: DataFrame, aircraft: DataFrame, airports: DataFrame) -> DataFrame:
    """Mark type-valid flights whose aircraft or airports were not stored by their batch."""
    return _mark_orphans(_flights_from(typed, aircraft, airports))


def check_segment_references(typed: DataFrame, flights: DataFrame, passengers: DataFrame) -> DataFrame:
    """Mark type-valid segments whose flight or passenger was not stored by their batch."""
    return _mark_orphans(_segments_from(typed, flights, passengers))


FLIGHT_VALUES = [
    "flight_no",
    "scheduled_departure",
    "actual_departure",
    "departure_airport",
    "scheduled_arrival",
    "actual_arrival",
    "arrival_airport",
    "status",
    "aircraft_code",
]


def flight_versions(checked: DataFrame) -> DataFrame:
    """One valid version per flight and batch; two different ones fail the job."""
    valid = checked.where(F.col("_reason").isNull())
    grouped = valid.groupBy("flight_id", "_seq").agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct(*FLIGHT_VALUES)).alias("_v")
    )
    guarded = grouped.where(
        F.when(
            F.col("_n") > 1,
            F.raise_error(F.concat(F.lit("two versions of flight "), F.col("flight_id").cast("string"), F.lit(" in one batch"))),
        ).otherwise(F.lit(True))
    )
    return guarded.select("flight_id", F.col("_seq").cast("bigint").alias("_seq"), *[F.col(f"_v.{c}").alias(c) for c in FLIGHT_VALUES])


def merge_flights(state: DataFrame | None, versions: DataFrame) -> DataFrame:
    """Upsert over all batches: per flight, the version of the latest batch wins."""
    allv = versions
    if state is not None:
        stored = state.select("flight_id", F.lit(STATE_SEQ).cast("bigint").alias("_seq"), *FLIGHT_VALUES)
        allv = stored.unionByName(versions)
    last = allv.groupBy("flight_id").agg(
        F.max(F.struct("_seq", *FLIGHT_VALUES)).alias("_v"), F.min("_seq").alias("_first_seq")
    )
    return last.select("flight_id", *[F.col(f"_v.{c}").alias(c) for c in FLIGHT_VALUES], "_first_seq")


@dataclass
class NormalisedLoad:
    """The normalised tables after all batches, with the bookkeeping of the load.

    ``typed`` has the checked landing rows of ``held_once``.
    """

    passenger: DataFrame
    airport: DataFrame
    aircraft: DataFrame
    flights: DataFrame
    ticket_flight: DataFrame
    flight_versions: DataFrame
    typed: dict[str, DataFrame]

    def tables(self) -> dict[str, DataFrame]:
        return {
            "passenger": self.passenger,
            "airport": self.airport,
            "aircraft": self.aircraft,
            "flights": self.flights,
            "ticket_flight": self.ticket_flight,
        }

    def in_order(self) -> list[DataFrame]:
        """All frames, each after those that it is computed from.

        Cached in this order, each is computed once: a cached frame only reads others that were cached before it.
        """
        typed = self.typed
        return [
            *(typed[name] for name in ("passengers", "airports", "aircraft")),
            self.passenger,
            self.airport,
            self.aircraft,
            typed["flights"],
            self.flight_versions,
            self.flights,
            typed["ticket_flights"],
            self.ticket_flight,
        ]


def _typed_text(name: str) -> Column:
    return F.concat_ws(",", *[F.col(c).cast("string") for c in LANDING_COLUMNS[name]])


def _short_text(typed: DataFrame, name: str) -> DataFrame:
    """Leave out the text of rows whose typed values give it again."""
    return typed.withColumn("_row_text", F.nullif("_row_text", _typed_text(name)))


def load_normalised(landing: dict[str, DataFrame], state: dict[str, DataFrame] | None = None) -> NormalisedLoad:
    """Merge the five landing tables of all batches into the normalised layer.

    ``landing`` maps entity names to split rows carrying ``_seq``, which may
    repeat; ``state`` holds the normalised tables already stored.
    """
    state = state or {}
    rows = {name: held_once(df) for name, df in landing.items()}
    always = F.lit(STATE_SEQ).cast("bigint")
    t_pass = _short_text(type_passengers(rows["passengers"]), "passengers").withColumn("_from", always)
    t_port = type_airports(rows["airports"]).withColumn("_from", always)
    t_craft = type_aircraft(rows["aircraft"]).withColumn("_from", always)
    passenger = merge_insert_only(state.get("passenger"), first_loads(t_pass), ["passenger_id"], ["passenger_name"])
    airport = merge_insert_only(state.get("airport"), first_loads(t_port), ["airport_code"], ["airport_name", "city"])
    aircraft = merge_insert_only(state.get("aircraft"), first_loads(t_craft), ["aircraft_code"], ["model", "seats_cnt"])

    never = F.coalesce("_reason", F.when(F.col("_from").isNull(), F.lit("foreign_key")))
    t_flights = _flights_from(type_flights(rows["flights"]), aircraft, airport).withColumn("_reason", never)
    versions = flight_versions(in_batches(t_flights))
    flights = merge_flights(state.get("flights"), versions)

    t_seg = _short_text(type_ticket_flights(rows["ticket_flights"]), "ticket_flights")
    t_seg = _segments_from(t_seg, flights, passenger).withColumn("_reason", never)
    segments = merge_insert_only(
        state.get("ticket_flight"), first_loads(t_seg), ["ticket_no", "flight_id"], ["passenger_id", "fare_conditions", "amount"]
    )
    typed = {
        "passengers": t_pass,
        "airports": t_port,
        "aircraft": t_craft,
        "flights": t_flights,
        "ticket_flights": t_seg,
    }
    return NormalisedLoad(passenger, airport, aircraft, flights, segments, versions, typed)


NORMALISED_OF = {
    "passengers": "passenger",
    "airports": "airport",
    "aircraft": "aircraft",
    "flights": "flights",
    "ticket_flights": "ticket_flight",
}


def landed_rows(load: NormalisedLoad, batches: DataFrame) -> dict[str, DataFrame]:
    """The checked landing rows of every batch, with the name of its drop."""
    names = F.broadcast(batches.select("_seq", "drop_name"))
    return {
        name: in_batches(rows).join(names, "_seq").withColumn("_row_text", F.coalesce("_row_text", _typed_text(name)))
        for name, rows in load.typed.items()
    }


def rejected_rows(landed: dict[str, DataFrame]) -> DataFrame:
    """Every landing row rejected by the loads, with table, drop and reason."""
    parts = [
        typed.where(F.col("_reason").isNotNull()).select(
            F.lit(name).alias("table_name"), "drop_name", F.col("_row_text").alias("row_text"), F.col("_reason").alias("reason")
        )
        for name, typed in landed.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_balance(load: NormalisedLoad, batches: DataFrame) -> DataFrame:
    """Per batch and table: landing, rejected, inserted, updated and skipped rows.

    ``batches`` holds ``(_seq, drop_name)`` of every batch. All counts are
    small grouped results; the grid of batches times five tables is tiny.
    """
    out = None
    for name, typed in load.typed.items():
        table = getattr(load, NORMALISED_OF[name])
        landed = in_batches(typed).groupBy("_seq").agg(
            F.count(F.lit(1)).alias("landing_rows"),
            F.count(F.col("_reason")).alias("rejected_rows"),
        )
        inserted = (
            table.where(F.col("_first_seq") >= 0)
            .groupBy(F.col("_first_seq").alias("_seq"))
            .agg(F.count(F.lit(1)).alias("inserted_rows"))
        )
        if name == "flights":
            firsts = table.select("flight_id", F.col("_first_seq"))
            updated = (
                load.flight_versions.join(firsts, "flight_id")
                .where(F.col("_seq") > F.col("_first_seq"))
                .groupBy("_seq")
                .agg(F.count(F.lit(1)).alias("updated_rows"))
            )
        else:
            updated = None
        grid = batches.select("_seq", "drop_name", F.lit(name).alias("table_name"))
        row = grid.join(landed, "_seq", "left").join(inserted, "_seq", "left")
        if updated is not None:
            row = row.join(updated, "_seq", "left")
        else:
            row = row.withColumn("updated_rows", F.lit(0).cast("bigint"))
        row = row.select(
            "_seq",
            "drop_name",
            "table_name",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["landing_rows", "rejected_rows", "inserted_rows", "updated_rows"]],
        )
        row = row.withColumn(
            "skipped_rows",
            F.col("landing_rows") - F.col("rejected_rows") - F.col("inserted_rows") - F.col("updated_rows"),
        )
        out = row if out is None else out.unionByName(row)
    return out
