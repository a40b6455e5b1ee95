"""Lookup joins against reference tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def lookup(df: DataFrame, ref: DataFrame, on: Column | str | list[str], how: str = "left") -> DataFrame:
    """Join ``df`` to a reference table (catalog, dimension, small aggregate).

    No broadcast is forced: the planner broadcasts the reference side only
    when its estimated size is under ``spark.sql.autoBroadcastJoinThreshold``,
    and adaptive execution re-checks the measured size of shuffled sides at
    run time (``spark.sql.adaptive.autoBroadcastJoinThreshold``). A reference
    table that grows past the limit is joined by shuffle, with adaptive skew
    splitting, so it never overloads an executor.
    """
    return df.join(ref, on, how)
