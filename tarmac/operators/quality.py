"""Data-quality checks that replace database constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, keys: list[str], group_cols: list[str] | None = None) -> DataFrame:
    """Keys that occur in more than one row (within each group), with the row count."""
    cols = (group_cols or []) + keys
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count"))
    return counted.where(F.col("row_count") > 1)


def missing_references(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key exactly."""
    keys = parent.select(F.col(parent_col).alias("_ref")).distinct()
    present = child.where(F.col(child_col).isNotNull())
    return present.join(keys, present[child_col] == keys["_ref"], "left_anti")


def singleton_keys(df: DataFrame, key: str) -> DataFrame:
    """One row per key value that occurs exactly once, holding only the count ``pas``."""
    counted = df.groupBy(key).agg(F.count(F.col(key)).alias("pas"))
    return counted.where(F.col("pas") == 1).select("pas")
