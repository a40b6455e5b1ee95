"""Reading the booking tables straight from the live database over JDBC.

Large tables are read in parallel by splitting a numeric column into ranges,
one query per partition; small catalogs are read in one query. The window
filter on flights is pushed into the database query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans.extract import extract_bookings

# Tables partitioned for parallel reads, with the column that splits them.
PARTITION_COLUMNS = {"flights": "flight_id", "ticket_flights": "flight_id"}


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    num_partitions: int = 64,
    predicates: list[str] | None = None,
) -> DataFrame:
    """Read one table; with a partition column and bounds, in ``num_partitions`` parallel range queries."""
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=properties)
    if partition_column and bounds:
        lo, hi = bounds
        return spark.read.jdbc(
            url, table, column=partition_column, lowerBound=lo, upperBound=hi, numPartitions=num_partitions, properties=properties
        )
    return spark.read.jdbc(url, table, properties=properties)


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str]) -> tuple[int, int]:
    """Smallest and largest value of a key column, asked of the database itself."""
    q = f"(SELECT min({column}) AS lo, max({column}) AS hi FROM {table}) AS b"
    row = spark.read.jdbc(url, q, properties=properties).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def extract_from_database(
    spark: SparkSession,
    url: str,
    properties: dict[str, str],
    d1: dt.datetime,
    d2: dt.datetime,
    schema: str = "bookings",
    num_partitions: int = 64,
) -> DataFrame:
    """The window extract computed from the live database's tables with partitioned reads."""
    tables = {}
    for name in ["flights", "ticket_flights", "tickets", "aircrafts", "seats", "airports"]:
        full = f"{schema}.{name}"
        col = PARTITION_COLUMNS.get(name)
        bounds = key_bounds(spark, url, full, col, properties) if col else None
        tables[name] = read_jdbc_table(spark, url, full, properties, col, bounds, num_partitions)
    return extract_bookings(
        tables["flights"], tables["ticket_flights"], tables["tickets"], tables["aircrafts"], tables["seats"], tables["airports"], d1, d2
    )
