"""Dimensions with stable surrogate ids and the flight-segment fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.time import delay_hour_field
from tarmac.operators.joins import lookup
from tarmac.operators.keys import assign_surrogate_ids, date_key
from tarmac.plans.normalise import FLIGHT_VALUES, STATE_SEQ
from tarmac.schemas import FACT_COLUMNS

DIMENSIONS = {
    # dimension: (normalised table, natural key, id column, attribute columns)
    "dim_passengers": ("passenger", "passenger_id", "id", ["passenger_name"]),
    "dim_airports": ("airport", "airport_code", "airport_id", ["airport_name", "city"]),
    "dim_aircrafts": ("aircraft", "aircraft_code", "aircraft_id", ["model", "seats_cnt"]),
}


def _max_id(dim: DataFrame | None, id_col: str) -> int:
    if dim is None:
        return 0
    value = dim.agg(F.max(id_col)).first()[0]
    return int(value or 0)


def extend_dimension(
    dim: DataFrame | None, members: DataFrame, key: str, id_col: str, attrs: list[str], check_stored: bool = True
) -> DataFrame:
    """Append members not yet in the dimension; stored ids and attributes never change.

    ``members`` carries ``_first_seq``, the batch that first stored the member;
    new members get ids after the stored maximum in ``(_first_seq, key)``
    order, so a member seen in an earlier batch always has a smaller id. With
    ``check_stored=False`` the members are known to be absent from the
    dimension and the anti-join against it is skipped.
    """
    fresh = members if dim is None or not check_stored else members.join(dim.select(key), key, "left_anti")
    start = _max_id(dim, id_col)
    numbered = assign_surrogate_ids(fresh.select(key, *attrs, "_first_seq"), ["_first_seq", key], id_col, start)
    cols = [id_col, key, *attrs]
    added = numbered.select(*cols)
    return added if dim is None else dim.select(*cols).unionByName(added)


def keep_ids(name: str, rebuilt: DataFrame, given: DataFrame) -> DataFrame:
    """A rebuilt dimension whose members have the ids that ``given`` holds for them.

    Members without one get ids above all given before, in the order of their new ids.
    """
    _, key, id_col, attrs = DIMENSIONS.get(name, (None, "fare_conditions", "id", []))
    known = given.select(key, F.col(id_col).alias("_given"))
    matched = rebuilt.join(known, key, "left")
    fresh = assign_surrogate_ids(matched.where(F.col("_given").isNull()), [id_col], "_given", _max_id(given, id_col))
    both = matched.where(F.col("_given").isNotNull()).unionByName(fresh.select(*matched.columns))
    return both.select(F.col("_given").alias(id_col), key, *attrs)


def tariff_members(ticket_flight: DataFrame) -> DataFrame:
    """Distinct fare classes of the normalised segments, with the batch that first stored each."""
    return ticket_flight.groupBy("fare_conditions").agg(F.min("_first_seq").alias("_first_seq"))


def extend_dimensions(
    normalised: dict[str, DataFrame], dims: dict[str, DataFrame] | None, trust_state: bool = True
) -> dict[str, DataFrame]:
    """The four dimensions after the load, extended from the normalised tables.

    In a state this library wrote, every stored normalised key is already a
    dimension member, so with ``trust_state`` only keys first stored by the
    batches (``_first_seq >= 0``) are considered and the full normalised and
    dimension tables are not shuffled against each other. Fare classes of new
    segments may already be tariffs, so that small dimension is always checked.
    """
    dims = dims or {}
    out = {}
    for name, (table, key, id_col, attrs) in DIMENSIONS.items():
        members = normalised[table]
        if trust_state:
            members = members.where(F.col("_first_seq") >= 0)
        out[name] = extend_dimension(dims.get(name), members, key, id_col, attrs, check_stored=not trust_state)
    out["dim_tariff"] = extend_dimension(dims.get("dim_tariff"), tariff_members(normalised["ticket_flight"]), "fare_conditions", "id", [])
    return out


def fact_rows(segments: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows of segments that already carry their flight's columns.

    Only segments whose passenger is in the passenger dimension give a row;
    every other lookup leaves NULL when it misses. Delays are the hour field
    of actual minus scheduled time. The passenger dimension grows with the
    data and is joined by shuffle; the others are lookups the planner
    broadcasts while they are small.
    """
    pas = dims["dim_passengers"].select("passenger_id", F.col("id").alias("pass_id"))
    df = segments.join(pas.hint("merge"), "passenger_id", "inner")
    cal = dims["dim_calendar"].select(F.col("id").alias("_cal_id"))
    df = df.withColumn("_dep_key", date_key(F.col("actual_departure"))).withColumn(
        "_arr_key", date_key(F.col("actual_arrival"))
    )
    dep_cal = cal.select(F.col("_cal_id").alias("date_departure_id"))
    arr_cal = cal.select(F.col("_cal_id").alias("date_arrival_id"))
    df = lookup(df, dep_cal, F.col("_dep_key") == F.col("date_departure_id"))
    df = lookup(df, arr_cal, F.col("_arr_key") == F.col("date_arrival_id"))
    ports = dims["dim_airports"]
    dep = ports.select(F.col("airport_code").alias("_dep_code"), F.col("airport_id").alias("departure_airport_id"))
    arr = ports.select(F.col("airport_code").alias("_arr_code"), F.col("airport_id").alias("arrival_airport_id"))
    df = lookup(df, dep, F.col("departure_airport") == F.col("_dep_code"))
    df = lookup(df, arr, F.col("arrival_airport") == F.col("_arr_code"))
    craft = dims["dim_aircrafts"].select(F.col("aircraft_code").alias("_ac_code"), "aircraft_id")
    df = lookup(df, craft, F.col("aircraft_code") == F.col("_ac_code"))
    tariff = dims["dim_tariff"].select(F.col("fare_conditions").alias("_fare"), F.col("id").alias("tariff"))
    df = lookup(df, tariff, F.col("fare_conditions") == F.col("_fare"))
    return df.select(
        "flight_id",
        "flight_no",
        "pass_id",
        "date_departure_id",
        "date_arrival_id",
        delay_hour_field(F.col("actual_departure"), F.col("scheduled_departure")).alias("delay_departure"),
        delay_hour_field(F.col("actual_arrival"), F.col("scheduled_arrival")).alias("delay_arrival"),
        "departure_airport_id",
        "arrival_airport_id",
        "aircraft_id",
        "tariff",
        F.col("amount").alias("price"),
        "ticket_no",
    ).select(*FACT_COLUMNS)


def current_fact(flights: DataFrame, ticket_flight: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The fact as the current normalised state defines it: every segment with
    its flight's current version."""
    segs = ticket_flight.select("ticket_no", "flight_id", "passenger_id", "fare_conditions", "amount")
    joined = segs.join(flights.select("flight_id", *FLIGHT_VALUES).hint("merge"), "flight_id", "inner")
    return fact_rows(joined, dims)


def flights_as_of(versions: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each ``(flight_id, _at)`` in ``wanted``, the latest version with ``_seq <= _at``.

    Versions and requests of one flight are ordered in a window over the
    flight; a flight has at most one version and one request per batch, so no
    window partition grows with the data.
    """
    vtype = F.struct(*FLIGHT_VALUES)
    vers = versions.select("flight_id", F.col("_seq").alias("_at"), F.lit(0).alias("_tag"), vtype.alias("_v"))
    reqs = wanted.select("flight_id", "_at", F.lit(1).alias("_tag"), F.lit(None).cast(vers.schema["_v"].dataType).alias("_v"))
    w = Window.partitionBy("flight_id").orderBy("_at", "_tag").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tagged = vers.unionByName(reqs).withColumn("_cur", F.last("_v", ignorenulls=True).over(w))
    hits = tagged.where(F.col("_tag") == 1).where(F.col("_cur").isNotNull())
    return hits.select("flight_id", "_at", *[F.col(f"_cur.{c}").alias(c) for c in FLIGHT_VALUES])


def appended_fact(
    ticket_flight: DataFrame,
    versions: DataFrame,
    stored_flights: DataFrame | None,
    dims: dict[str, DataFrame],
    fact: DataFrame | None,
    trust_state: bool = True,
) -> DataFrame:
    """Fact rows appended by the batches: segments without a stored fact row,
    each built from its flight as it stood when the segment was stored.

    ``ticket_flight`` carries ``_first_seq``; ``versions`` are the valid
    flight versions of the batches and ``stored_flights`` the flights stored
    before them. Stored fact rows are never restated. In a state this library
    wrote, exactly the stored segments have fact rows, so with
    ``trust_state`` only segments first stored by the batches are built and
    the stored fact is not read; otherwise every segment is anti-joined
    against the stored fact's grain.
    """
    segs = ticket_flight.select("ticket_no", "flight_id", "passenger_id", "fare_conditions", "amount", "_first_seq")
    if trust_state:
        segs = segs.where(F.col("_first_seq") >= 0)
    elif fact is not None:
        segs = segs.join(fact.select("ticket_no", "flight_id"), ["ticket_no", "flight_id"], "left_anti")
    segs = segs.withColumn("_at", F.greatest(F.col("_first_seq"), F.lit(0)).cast("bigint"))
    allv = versions
    if stored_flights is not None:
        allv = stored_flights.select(
            "flight_id", F.lit(STATE_SEQ).cast("bigint").alias("_seq"), *FLIGHT_VALUES
        ).unionByName(versions)
    wanted = segs.select("flight_id", "_at").distinct()
    asof = flights_as_of(allv, wanted)
    joined = segs.join(asof.hint("merge"), ["flight_id", "_at"], "inner")
    return fact_rows(joined, dims)
