"""Surrogate keys and the calendar dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.session import checkpoint_root


def assign_surrogate_ids(df: DataFrame, order_by: list[str], id_col: str, start: int = 0) -> DataFrame:
    """Number the rows ``start + 1, start + 2, ...`` in ``order_by`` order.

    A global ``row_number()`` would pull every row into one task. The rows are
    range-partitioned on the order instead, numbered within each partition, and
    shifted by the row counts of the partitions before them; only the
    per-partition counts (one row per partition) are combined centrally. The
    range bounds are sampled, so the numbered rows are checkpointed before the
    counts are taken, keeping both passes on the same partitioning.
    """
    ordered = [F.col(c).asc_nulls_first() for c in order_by]
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *ordered).withColumn("_part", F.spark_partition_id())
    numbered = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*ordered)))
    numbered = numbered.checkpoint(eager=True)
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    out = numbered.join(F.broadcast(offsets), "_part")
    return out.withColumn(id_col, (F.lit(start) + F.col("_before") + F.col("_local")).cast("bigint")).drop(
        "_part", "_local", "_before"
    )


def calendar_dimension(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive; ``id`` is ``yyyyMMdd``."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("date")
    )
    return days.select(F.date_format("date", "yyyyMMdd").cast("int").alias("id"), "date")


def date_key(col) -> F.Column:
    """The calendar id (``yyyyMMdd``) of a date or timestamp, in the session zone."""
    return F.date_format(F.to_date(col), "yyyyMMdd").cast("int")
