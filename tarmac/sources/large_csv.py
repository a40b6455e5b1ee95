"""Reading one large CSV file in parallel although quoted fields may span lines.

Spark splits a text file at line feeds, so a split may start inside a quoted field.
Whether it does depends on all quotes before it: an odd number means that a field is
open. Every split therefore counts its quotes and, for both cases, its records; the few
counts are added up over the splits, which gives every line its place and every record
its number. Only the lines of records that span several are brought together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.sources.records import parse_fields


def numbered_records(spark: SparkSession, path: str) -> DataFrame:
    """``record_no``, ``first_line`` and the text ``record`` of every CSV record of a file.

    Both numbers start at 1. Every line feed ends a line, also one inside a quoted field;
    a carriage return alone doesn't. Empty lines between records are counted as lines
    only. A quote that is never closed takes in the rest of the file, as in any CSV
    reader. A folder of files is read like one file, in the order of their names.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    split = F.struct(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("at")).alias("split")
    odd = (F.length("value") - F.length(F.replace("value", F.lit('"')))) % 2
    lines = text.select("value", split, F.monotonically_increasing_id().alias("id"), odd.cast("long").alias("odd"))
    # A split is at most as large as one task reads.
    before = Window.partitionBy("split").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    until = Window.partitionBy("split").orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = lines.withColumn("open", F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2)
    starts = [((F.col("open") == case) & (F.col("value") != "")).cast("long") for case in (0, 1)]
    lines = lines.select("*", *(start.alias(f"starts_{case}") for case, start in enumerate(starts)))
    totals = lines.groupBy("split").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("odd").alias("odd"), F.sum("starts_0").alias("starts_0"), F.sum("starts_1").alias("starts_1")
    )
    # One row a split.
    earlier = Window.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("inside", F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2)
    totals = totals.withColumn("starts", F.when(F.col("inside") == 0, F.col("starts_0")).otherwise(F.col("starts_1")))
    places = totals.select(
        "split",
        "inside",
        F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("lines_before"),
        F.coalesce(F.sum("starts").over(earlier), F.lit(0)).alias("records_before"),
    )
    lines = lines.withColumn("line", F.row_number().over(Window.partitionBy("split").orderBy("id")))
    for case in (0, 1):
        lines = lines.withColumn(f"started_{case}", F.sum(f"starts_{case}").over(until))
    placed = lines.join(F.broadcast(places), "split").select(
        "value",
        "odd",
        F.when(F.col("inside") == 0, F.col("starts_0")).otherwise(F.col("starts_1")).alias("starts"),
        ((F.col("open") + F.col("inside")) % 2 == 1).alias("continues"),
        (F.col("lines_before") + F.col("line")).alias("line"),
        (F.col("records_before") + F.when(F.col("inside") == 0, F.col("started_0")).otherwise(F.col("started_1"))).alias("record_no"),
    )
    whole = placed.where("starts = 1 and odd = 0").select("record_no", F.col("line").alias("first_line"), F.col("value").alias("record"))
    pieces = placed.where("continues or (starts = 1 and odd = 1)").groupBy("record_no").agg(
        F.min("line").alias("first_line"), F.array_sort(F.collect_list(F.struct("line", "value"))).alias("pieces")
    )
    return whole.unionByName(pieces.select("record_no", "first_line", F.array_join("pieces.value", "\n").alias("record")))


def load_large_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Every record of the file as text fields under the given names, an empty field as NULL, with its number and first line."""
    return parse_fields(numbered_records(spark, path), columns=columns)
