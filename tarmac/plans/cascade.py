"""Deleting an airport without leaving rows that refer to it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.plans.warehouse import write_table

#: Tables that hold an airport or depend on one, parents first.
DEPENDENT_TABLES = ["airport", "flights", "ticket_flight", "dim_airports", "fact_flights"]


class StillReferenced(ValueError):
    """A row can't be deleted alone, as others depend on it."""


def _marked(tables: dict[str, DataFrame], code: str) -> dict[str, DataFrame]:
    """The five tables with ``gone``: whether a row is the airport or depends on it."""
    is_code = lambda column: F.col(column).eqNullSafe(code)
    flights = tables["flights"].withColumn("gone", is_code("departure_airport") | is_code("arrival_airport"))
    flown = flights.where("gone").select("flight_id", F.lit(True).alias("_flown"))
    # Codes are unique in the dimension, so this is one id or none.
    member = tables["dim_airports"].where(is_code("airport_code")).select("airport_id").first()
    points = lambda column: F.col(column).eqNullSafe(member.airport_id if member else None) & F.lit(member is not None)

    def of_flights(name: str, also=F.lit(False)) -> DataFrame:
        found = tables[name].join(flown, "flight_id", "left")
        return found.select(*tables[name].columns, (F.col("_flown").isNotNull() | also).alias("gone"))

    return {
        "airport": tables["airport"].withColumn("gone", is_code("airport_code")),
        "flights": flights,
        "ticket_flight": of_flights("ticket_flight"),
        "dim_airports": tables["dim_airports"].withColumn("gone", is_code("airport_code")),
        "fact_flights": of_flights("fact_flights", points("departure_airport_id") | points("arrival_airport_id")),
    }


def delete_airport(tables: dict[str, DataFrame], code: str, root: str, cascade: bool = False) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete an airport from a warehouse; the five tables as written under ``root``, and the rows removed.

    With ``cascade`` everything that depends on the airport goes too: its flights, their
    segments, its dimension member, and the fact rows of those segments or of that
    member. Without it, ``StillReferenced`` is raised if there is any such row, and
    nothing is written. Removed rows come as ``table_name`` and ``row_key``, the airport
    code, the flight id, or ticket number and flight id joined by ``|``. An unknown
    code removes nothing.
    """
    marked = _marked(tables, code)
    keys = {"airport": ["airport_code"], "dim_airports": ["airport_code"], "flights": ["flight_id"]}

    def removed_from(name: str) -> DataFrame:
        key = [F.col(c).cast("string") for c in keys.get(name, ["ticket_no", "flight_id"])]
        return marked[name].where("gone").select(F.lit(name).alias("table_name"), F.concat_ws("|", *key).alias("row_key"))

    removed = reduce(DataFrame.unionByName, map(removed_from, DEPENDENT_TABLES))
    if not cascade and not removed.where(F.col("table_name") != "airport").isEmpty():
        raise StillReferenced(f"other rows depend on airport {code}")
    kept = {name: write_table(marked[name].where(~F.col("gone")).drop("gone"), root, name) for name in DEPENDENT_TABLES}
    return kept, write_table(removed, root, "removed")
