"""A warehouse that grows by appending: a load stores what is new and leaves older files alone.

Every table is a set of data files that a manifest lists. A load reads the stored keys
that its drops may touch, writes only new rows to files of its own, and commits them
for all tables at once by adding one file to the manifest; files that no manifest
entry names, such as those of a failed load, are never read.

Insert-only tables hold every row once. Flights are kept as versions: a drop that
changes a flight adds a version, and readers take the latest. Rows carry ``load``, the
number of the drop that stored them, so the tables can also be read as of any load.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tarmac.operators.keys import assign_surrogate_ids
from tarmac.plans import normalise as nda
from tarmac.plans.stage import split_all
from tarmac.plans.star import DIMENSIONS, appended_fact
from tarmac.plans.warehouse import sequence_batches, stage_drops
from tarmac.schemas import WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES

#: The column whose range the manifest keeps for every file of a table.
RANGE_KEYS = {
    "passenger": "passenger_id",
    "airport": "airport_code",
    "aircraft": "aircraft_code",
    "flights": "flight_id",
    "ticket_flight": "ticket_no",
    "dim_passengers": "id",
    "dim_airports": "airport_id",
    "dim_aircrafts": "aircraft_id",
    "dim_tariff": "id",
    "dim_calendar": "id",
    "fact_flights": "ticket_no",
}
#: Tables whose stored keys every load looks up.
GROWING = ["passenger", "flights", "ticket_flight"]
MANIFEST = "load long, drop_name string, table_name string, path string, stored_rows long, new_keys long, low string, high string"
VALUES = {
    "passenger": (["passenger_id"], ["passenger_name"]),
    "airport": (["airport_code"], ["airport_name", "city"]),
    "aircraft": (["aircraft_code"], ["model", "seats_cnt"]),
    "ticket_flight": (["ticket_no", "flight_id"], ["passenger_id", "fare_conditions", "amount"]),
}


def _sortable(table: str) -> Column:
    """A table's range key as text that sorts like the key."""
    key = RANGE_KEYS[table]
    if isinstance(WAREHOUSE_SCHEMAS[table][key].dataType, StringType):
        return F.col(key)
    return F.lpad((F.col(key).cast("decimal(20,0)") + F.lit(str(2**63)).cast("decimal(20,0)")).cast("string"), 20, "0")


def manifest(spark: SparkSession, root: str) -> DataFrame:
    """The committed files: one row per load, table and file; a load that added nothing has a row without a path."""
    try:
        return spark.read.schema(MANIFEST).parquet(f"{root}/manifest")
    except AnalysisException as error:
        # Only a folder that isn't there means that nothing was loaded.
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], MANIFEST)


@dataclass
class Stored:
    """The committed files of a warehouse, as of one moment. Their list is as long as the one Spark keeps to read them."""

    spark: SparkSession
    root: str
    files: list

    def rows(self, table: str, low: str | None = None, high: str | None = None) -> DataFrame:
        """Stored rows with their ``load``, from the files whose range key may lie between ``low`` and ``high``."""
        fields = [*WAREHOUSE_SCHEMAS[table].fields, StructField("load", LongType())]
        paths = {
            f"{self.root}/{f.path}"
            for f in self.files
            if f.table_name == table and f.path and (low is None or f.high >= low) and (high is None or f.low <= high)
        }
        if not paths:
            return self.spark.createDataFrame([], StructType(fields))
        return self.spark.read.schema(StructType(fields)).parquet(*sorted(paths))

    def near(self, table: str, batch: DataFrame) -> DataFrame:
        """Stored rows from the files that may hold keys of ``batch``."""
        low, high = batch.agg(F.min(_sortable(table)), F.max(_sortable(table))).first()
        # A batch without rows needs no file.
        return self.rows(table, low or "\U0010ffff", high or "")

    def last_id(self, table: str) -> int:
        """The largest id given so far, read from the manifest."""
        return max((int(f.high) - 2**63 for f in self.files if f.table_name == table and f.path), default=0)


def _latest(versions: DataFrame) -> DataFrame:
    """Per flight the version of the last load."""
    last = versions.groupBy("flight_id").agg(F.max(F.struct("load", *nda.FLIGHT_VALUES)).alias("v"))
    return last.select("flight_id", *(F.col(f"v.{c}").alias(c) for c in nda.FLIGHT_VALUES))


def read_tables(spark: SparkSession, root: str, as_of: int | None = None) -> dict[str, DataFrame]:
    """The eleven warehouse tables after the last committed load, or after load ``as_of``."""
    stored, out = Stored(spark, root, manifest(spark, root).collect()), {}
    for table in WAREHOUSE_TABLES:
        rows = stored.rows(table)
        if as_of is not None:
            rows = rows.where(F.col("load") <= as_of)
        columns = [f.name for f in WAREHOUSE_SCHEMAS[table].fields]
        out[table] = (_latest(rows) if table == "flights" else rows).select(*columns)
    return out


def _unseen(typed: DataFrame, stored: Stored, table: str) -> DataFrame:
    """First valid row of every key that isn't stored, with ``_first_seq``."""
    keys, values = VALUES[table]
    found = nda.merge_insert_only(None, typed, keys, values).persist(StorageLevel.MEMORY_AND_DISK)
    return found.join(stored.near(table, found).select(*keys), keys, "left_anti")


def _known(stored: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Keys with the batch that first stored them; those of earlier loads come before every batch."""
    earlier = stored.select(key, F.lit(nda.STATE_SEQ).cast("long").alias("_first_seq")).distinct()
    return earlier.unionByName(new.select(key, "_first_seq"))


def _changed_versions(versions: DataFrame, current: DataFrame) -> DataFrame:
    """Versions that differ from the one before, with ``_is_new`` where there is none."""
    earlier = current.select("flight_id", F.lit(nda.STATE_SEQ).cast("long").alias("_seq"), *nda.FLIGHT_VALUES)
    # A flight has one version a batch at most, which bounds the window.
    before = F.lag(F.struct(*nda.FLIGHT_VALUES)).over(Window.partitionBy("flight_id").orderBy("_seq"))
    tracked = earlier.unionByName(versions).withColumn("_before", before)
    changed = tracked.where((F.col("_seq") >= 0) & ~F.struct(*nda.FLIGHT_VALUES).eqNullSafe(F.col("_before")))
    return changed.withColumn("_is_new", F.col("_before").isNull()).drop("_before")


def _new_days(changed: DataFrame, calendar: DataFrame) -> DataFrame:
    """Days of whole years that the calendar lacks, with the batch whose flights first need them."""
    times = [F.year(c) for c in nda.TIMESTAMP_COLUMNS]
    years = changed.groupBy("_seq").agg(F.min(F.least(*times)).alias("low"), F.max(F.greatest(*times)).alias("high"))
    known = calendar.agg(F.min(F.year("date")).alias("low"), F.max(F.year("date")).alias("high"))
    years = years.unionByName(known.where("low is not null").select(F.lit(nda.STATE_SEQ).cast("long").alias("_seq"), "low", "high"))
    # One row a batch; the calendar spans all years up to it.
    so_far = Window.orderBy("_seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = years.select("_seq", F.make_date(F.min("low").over(so_far), F.lit(1), F.lit(1)).alias("low"), F.make_date(F.max("high").over(so_far), F.lit(12), F.lit(31)).alias("high"))
    days = spans.select("_seq", F.explode(F.sequence("low", "high", F.expr("interval 1 day"))).alias("date"))
    first = days.groupBy("date").agg(F.min("_seq").alias("_first_seq")).where("_first_seq >= 0")
    return first.withColumn("id", F.date_format("date", "yyyyMMdd").cast("int"))


def _commit(written: dict[str, DataFrame], part: str, batches: DataFrame, first_load: int, root: str) -> None:
    """Add one file to the manifest, which makes the rows of all tables visible at once."""
    found = None
    for table, rows in written.items():
        new = F.count_if("_is_new") if "_is_new" in rows.columns else F.count(F.lit(1))
        per_file = rows.groupBy("load", F.concat(F.lit(f"{table}/{part}/"), F.col("_metadata.file_name")).alias("path")).agg(
            F.count(F.lit(1)).alias("stored_rows"), new.alias("new_keys"), F.min(_sortable(table)).alias("low"), F.max(_sortable(table)).alias("high")
        )
        per_file = per_file.withColumn("table_name", F.lit(table))
        found = per_file if found is None else found.unionByName(per_file)
    tables = F.explode(F.array(*(F.lit(table) for table in WAREHOUSE_TABLES))).alias("table_name")
    loads = batches.select((F.col("_seq") + first_load).alias("load"), "drop_name", tables)
    columns = [column.split()[0] for column in MANIFEST.split(", ")]
    loads.join(found, ["load", "table_name"], "left").select(*columns).coalesce(1).write.mode("append").parquet(f"{root}/manifest")


def append_drops(drop_records: DataFrame, root: str) -> DataFrame:
    """Load the drops in drop-date order, each as a load of its own, and return their manifest rows.

    Every drop gives the same rows as in ``tarmac.plans.warehouse.backfill``: bad rows
    go to a quarantine, stored rows are never restated. Drops that follow each other are
    merged in one pass. What is written grows with what the drops add; loading a drop
    again adds nothing. Of the stored tables only keys are read, from the files whose key range the drops touch.
    """
    spark = drop_records.sparkSession
    stored = Stored(spark, root, manifest(spark, root).collect())
    first_load = max((f.load for f in stored.files), default=0) + 1
    part = uuid.uuid4().hex
    stage, malformed = stage_drops(drop_records, f"{root}/input/{part}")
    staged, batches = sequence_batches(stage, ["drop_name"], ["drop_date"], malformed)
    landing, kept = split_all(staged), []

    def keep(df: DataFrame) -> DataFrame:
        kept.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return df

    def write(table: str, rows: DataFrame, load: Column) -> DataFrame:
        columns = [f.name for f in WAREHOUSE_SCHEMAS[table].fields]
        path = f"{root}/{table}/{part}"
        extra = ["_is_new"] if table == "flights" else []
        out = rows.select(*columns, (load + first_load).cast("long").alias("load"), *extra)
        if table in GROWING:
            # Files of neighbouring keys let later loads skip most of them.
            out = out.repartitionByRange(RANGE_KEYS[table])
        out.write.parquet(path)
        return spark.read.schema(out.schema).parquet(path)

    typed = {
        "passengers": nda.type_passengers(landing["passengers"]),
        "airports": nda.type_airports(landing["airports"]),
        "aircraft": nda.type_aircraft(landing["aircraft"]),
    }
    new = {table: keep(_unseen(typed[name], stored, table)) for name, table in nda.NORMALISED_OF.items() if name in typed}
    aircraft = _known(stored.rows("aircraft"), new["aircraft"], "aircraft_code")
    airports = _known(stored.rows("airport"), new["airport"], "airport_code")
    typed["flights"] = keep(nda.check_flight_references(nda.type_flights(landing["flights"]), aircraft, airports))
    versions = keep(nda.flight_versions(typed["flights"]))
    named = keep(nda.type_ticket_flights(landing["ticket_flights"]))
    touched = named.select("flight_id").distinct()
    # Flights of the drops' versions and of their segments.
    history = stored.near("flights", versions.select("flight_id").union(touched))
    current = keep(_latest(history))
    changed = keep(_changed_versions(versions, current.join(versions.select("flight_id").distinct(), "flight_id", "left_semi")))
    born = changed.where("_is_new").select("flight_id", F.col("_seq").alias("_first_seq"))
    flights = _known(current, born, "flight_id")
    passengers = _known(stored.near("passenger", named), new["passenger"], "passenger_id")
    typed["ticket_flights"] = keep(nda.check_segment_references(named, flights, passengers))
    new["ticket_flight"] = keep(_unseen(typed["ticket_flights"], stored, "ticket_flight"))

    at = F.col("_first_seq")
    written = {table: write(table, rows, at) for table, rows in new.items()}
    written["flights"] = write("flights", changed, F.col("_seq"))
    # From here on the stored rows serve, whose plans are short.
    batch = F.col("load") - first_load
    new = {table: written[table].withColumn("_first_seq", batch) for table in new}
    changed = written["flights"].withColumn("_seq", batch)
    members = {name: (new[table], key, id_col, attrs) for name, (table, key, id_col, attrs) in DIMENSIONS.items()}
    fares = new["ticket_flight"].groupBy("fare_conditions").agg(F.min("_first_seq").alias("_first_seq"))
    fares = fares.join(stored.rows("dim_tariff"), "fare_conditions", "left_anti")
    members["dim_tariff"] = (fares, "fare_conditions", "id", [])
    for name, (rows, key, id_col, attrs) in members.items():
        numbered = assign_surrogate_ids(rows.select(key, *attrs, "_first_seq"), ["_first_seq", key], id_col, stored.last_id(name))
        written[name] = write(name, numbered, at)
    days = _new_days(changed, stored.rows("dim_calendar"))
    written["dim_calendar"] = write("dim_calendar", days, at)
    star = {name: stored.rows(name).unionByName(written[name]).drop("load") for name in [*members, "dim_calendar"]}
    fact = appended_fact(new["ticket_flight"], changed.select("flight_id", "_seq", *nda.FLIGHT_VALUES), current, star, None)
    stored_by = new["ticket_flight"].select("ticket_no", "flight_id", "_first_seq")
    written["fact_flights"] = write("fact_flights", fact.join(stored_by, ["ticket_no", "flight_id"]), at)

    nda.rejected_rows(typed).write.parquet(f"{root}/quarantine/{part}")
    _commit(written, part, batches, first_load, root)
    for df in kept:
        df.unpersist()
    return manifest(spark, root).where(F.col("load") >= first_load)


def load_history(spark: SparkSession, root: str) -> DataFrame:
    """Per load and table the rows that readers see before and after it."""
    added = manifest(spark, root).groupBy("load", "drop_name", "table_name").agg(F.coalesce(F.sum("new_keys"), F.lit(0)).alias("added"))
    # One row a load in every table.
    after = F.sum("added").over(Window.partitionBy("table_name").orderBy("load"))
    return added.withColumn("rows_after", after).select(
        "load", "drop_name", "table_name", (F.col("rows_after") - F.col("added")).alias("rows_before"), "rows_after"
    )


def data_files(spark: SparkSession, root: str) -> DataFrame:
    """Every data file below the tables' folders with its size and time of change."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    found = files.load([f"{root}/{table}" for table in WAREHOUSE_TABLES]).select("path", "modificationTime", "length")
    return found.withColumn("table_name", F.regexp_extract("path", r"/([^/]+)/[^/]+/[^/]+$", 1))
