"""Erasing passengers from everything that a warehouse stores.

A token takes the place of an erased passenger's id, and the name next to it goes. The
token is a hash of the id with a secret that the caller keeps and the warehouse never
stores: one passenger has the same token in every table, and loads that know the secret
recognise erased passengers in later drops, while the warehouse alone tells nobody who they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.text import stored_text
from tarmac.operators.joins import lookup
from tarmac.plans import warehouse as wh
from tarmac.plans.stage import ingest_stage
from tarmac.schemas import LIMITS, WAREHOUSE_TABLES

WITH_PASSENGERS = ["passenger", "ticket_flight", "dim_passengers"]
#: What parts the fields of a record's text.
EDGES = r'[^,"\r\n]'
#: In the text of a record, the name after an id.
NAME_AFTER = r'(,("[^"]*"|[^,\r\n]*))?'


def _token(passenger_id: Column, secret: str) -> Column:
    """As long as a stored id may be; no id starts with a tilde."""
    digest = F.sha2(F.concat(F.lit(secret), stored_text(passenger_id, LIMITS["passenger_id"])), 256)
    return F.concat(F.lit("~"), F.substring(digest, 1, LIMITS["passenger_id"] - 1))


def mask_columns(rows: DataFrame, erased: DataFrame, secret: str) -> DataFrame:
    """The rows with a token instead of every erased ``passenger_id``, and without the name beside it."""
    known = erased.select(F.col("token").alias("_erased"))
    found = lookup(rows.withColumn("_token", _token(F.col("passenger_id"), secret)), known, F.col("_token") == F.col("_erased"))
    masked = {"passenger_id": F.coalesce("_erased", "passenger_id")}
    if "passenger_name" in rows.columns:
        masked["passenger_name"] = F.when(F.col("_erased").isNull(), F.col("passenger_name"))
    return found.withColumns(masked).select(*rows.columns)


def mask_text(rows: DataFrame, column: str, after: Column, erased: DataFrame, secret: str) -> DataFrame:
    """The same for ids that are fields of a text; what matches ``after`` behind an id goes with it."""
    fields = F.explode(F.array_distinct(F.split(column, r'[,"\r\n]')))
    ids = rows.select(column).distinct().select(column, fields.alias("id")).withColumn("token", _token(F.col("id"), secret))
    found = lookup(ids, erased, "token", "inner").groupBy(column).agg(F.collect_list(F.struct("id", "token")).alias("_found"))

    def replace(text: Column, one: Column) -> Column:
        literal = F.replace(one["id"], F.lit("\\E"), F.lit("\\E\\\\E\\Q"))
        pattern = F.concat(F.lit(f"(?<!{EDGES})\\Q"), literal, F.lit(f"\\E(?!{EDGES})"), after)
        return F.regexp_replace(text, pattern, one["token"])

    text = F.when(F.col("_found").isNull(), F.col(column)).otherwise(F.aggregate("_found", F.col(column), replace))
    return lookup(rows, found, column).withColumn(column, text).select(*rows.columns)


def _mask_malformed(malformed: DataFrame, erased: DataFrame, secret: str) -> DataFrame:
    return mask_text(malformed, "record", F.lit(NAME_AFTER), erased, secret)


def erase_passengers(
    spark: SparkSession, built_root: str, asked: DataFrame, secret: str, root: str, earlier: DataFrame | None = None
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write the warehouse that ``backfill`` wrote under ``built_root`` anew without the asked passengers.

    ``asked`` holds their ``passenger_id``. Stage, malformed records, quarantine and tables are all
    written under ``root``, so that the folder that still names the passengers can
    be deleted. Every table keeps its rows, and facts their keys. Returns the eleven tables
    and the tokens of all erased passengers, those of ``earlier`` erasures included.
    """
    tokens = asked.where(F.col("passenger_id").isNotNull()).select(_token(F.col("passenger_id"), secret).alias("token"))
    erased = wh.write_table((tokens if earlier is None else tokens.unionByName(earlier)).distinct(), root, "erased")

    def stored(part: str, name: str) -> DataFrame:
        return spark.read.parquet(wh.table_path(f"{built_root}/{part}", name))

    wh.write_table(mask_columns(stored("input", "stage"), erased, secret), f"{root}/input", "stage")
    wh.write_table(_mask_malformed(stored("input", "malformed"), erased, secret), f"{root}/input", "malformed")
    # A rejected passenger's text ends with the name; other tables' rows hold no name.
    after = F.when(F.col("table_name") == "passengers", F.lit("(?s),.*")).otherwise(F.lit(""))
    rejects = mask_text(stored("warehouse", "quarantine"), "row_text", after, erased, secret)
    wh.write_table(rejects, f"{root}/warehouse", "quarantine")
    wh.write_table(stored("warehouse", "batch_balance"), f"{root}/warehouse", "batch_balance")
    before, tables = wh.read_warehouse(spark, f"{built_root}/warehouse"), {}
    for name in WAREHOUSE_TABLES:
        rows = mask_columns(before[name], erased, secret) if name in WITH_PASSENGERS else before[name]
        tables[name] = wh.write_table(rows, f"{root}/warehouse", name)
    return tables, erased


def refresh_erased(drop_records: DataFrame, erased_root: str, secret: str, root: str) -> wh.WarehouseRun:
    """Apply drops to a warehouse that ``erase_passengers`` wrote; erased passengers in them stay erased."""
    spark = drop_records.sparkSession
    erased = wh.write_table(spark.read.parquet(wh.table_path(erased_root, "erased")), root, "erased")
    stage, malformed = ingest_stage(drop_records)
    stage = wh.write_table(mask_columns(stage, erased, secret), f"{root}/input", "stage")
    malformed = wh.write_table(_mask_malformed(malformed, erased, secret), f"{root}/input", "malformed")
    staged, batches = wh.sequence_batches(stage, ["drop_name"], ["drop_date"], malformed)
    return wh.run_batches(staged, batches, f"{root}/warehouse", wh.read_warehouse(spark, f"{erased_root}/warehouse"))
