"""Table merges expressed as DataFrame plans.

Plain Parquet tables have no MERGE, so each operator returns the next state
of the table as a DataFrame; callers write it as a new table version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order_cols: list[str], value_cols: list[str]) -> DataFrame:
    """One row per key: the one smallest by ``order_cols``.

    Written as a grouped ``min`` over a struct, so Spark combines map-side and
    a hot key never gathers all its rows in one task.
    """
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)], *[F.col(c).alias(c) for c in value_cols])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in value_cols])


def insert_ignore(target: DataFrame, batch: DataFrame, keys: list[str], order_cols: list[str] | None = None) -> DataFrame:
    """``INSERT ... ON CONFLICT DO NOTHING``: stored rows win, one row per new key.

    Among batch rows of one new key the smallest by ``order_cols`` (default:
    the non-key columns) is inserted.
    """
    values = [c for c in target.columns if c not in keys]
    order = order_cols if order_cols is not None else values
    fresh = batch.select(*target.columns).join(target.select(*keys), keys, "left_anti")
    return target.unionByName(first_per_key(fresh, keys, order, values))


def upsert(target: DataFrame, batch: DataFrame, keys: list[str], order_by: list[str] | None = None) -> DataFrame:
    """``INSERT ... ON CONFLICT DO UPDATE``: a batch row replaces every non-key column.

    Two batch versions of one key raise an error unless ``order_by`` names the
    columns whose greatest value wins.
    """
    values = [c for c in target.columns if c not in keys]
    if order_by is None:
        counted = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct(*values)).alias("_v"))
        checked = counted.where(
            F.when(F.col("_n") > 1, F.raise_error(F.lit("upsert: two versions of one key in a batch"))).otherwise(F.lit(True))
        )
        winners = checked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
    else:
        packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)], *values)
        best = batch.groupBy(*keys).agg(F.max(packed).alias("_v"))
        winners = best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
    return target.join(winners.select(*keys), keys, "left_anti").unionByName(winners.select(*target.columns))


def delete_where(target: DataFrame, predicate: Column) -> DataFrame:
    """``DELETE ... WHERE``: rows where the predicate is true go; NULL keeps the row."""
    return target.where(~F.coalesce(predicate, F.lit(False)))
