"""Reading the booking source tables with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.schemas import SOURCE_SCHEMAS


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table ``{root}/{name}.parquet`` with its fixed schema.

    The schema is given, never inferred, so a changed file fails loudly and
    only the declared columns are scanned.
    """
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_sources(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    """Read several source tables at once, by name."""
    return {name: read_source(spark, root, name) for name in names}
