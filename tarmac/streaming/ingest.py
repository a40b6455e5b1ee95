"""Consuming drop uploads from an inbox as a file stream, exactly once.

Inbox layout: one folder per upload, ``{inbox}/drop_name=<name>/upload=<yyyyMMddTHHmmssZ>/``,
holding the CSV files of that upload. Two steps, both restartable:

1. ``stream_uploads`` reads new files as whole texts (a quoted field may span
   lines), parses their records and appends them to a Parquet stage with a
   checkpoint. The file sink's commit log makes every file land exactly once,
   also across restarts.
2. ``apply_pending`` merges the stage's uploads that no committed warehouse
   version holds yet, as ordered steps by arrival time, into a new version
   ``v<n>`` and then writes its commit marker. A run that dies before the
   marker is redone under the same ``n`` and overwrites its partial output,
   so no fact row is ever appended twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tarmac.functions.typing import drop_date
from tarmac.plans import warehouse as wh
from tarmac.schemas import EXTRACT_COLUMNS, WAREHOUSE_SCHEMAS
from tarmac.sources.records import is_well_formed, parse_fields, payload_records

UPLOAD_FORMAT = "yyyyMMdd'T'HHmmss'Z'"
PATH_PATTERN = r"drop_name=([^/]+)/upload=([^/]+)/([^/]+)$"
#: What identifies an upload file.
FILE = ["drop_name", "uploaded_at", "file_name"]
STAGE_COLUMNS = ["drop_name", "uploaded_at", "file_name", "record_index", "record", "malformed", *EXTRACT_COLUMNS]
COMMITS = StructType([StructField("version", LongType(), False)])


def upload_folder_value(col) -> F.Column:
    """The ``upload=`` folder value of an upload time."""
    return F.date_format(col, UPLOAD_FORMAT)


def parsed_upload_stream(
    spark: SparkSession, inbox: str, max_files_per_trigger: int | None = None, archive_dir: str | None = None
) -> DataFrame:
    """A streaming frame of the inbox's records, one row per CSV record.

    Rows carry the upload (drop name and time, from the folder names), the
    file, the record's position in the file, its text, whether it is
    malformed and its 21 text fields.
    """
    reader = spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    raw = reader.load(inbox).select(F.col("value").alias("payload"), F.col("_metadata.file_path").alias("_path"))
    files = raw.select(
        F.regexp_extract("_path", PATH_PATTERN, 1).alias("drop_name"),
        F.to_timestamp(F.regexp_extract("_path", PATH_PATTERN, 2), UPLOAD_FORMAT).alias("uploaded_at"),
        F.regexp_extract("_path", PATH_PATTERN, 3).alias("file_name"),
        "payload",
    )
    records = payload_records(files)
    if max_files_per_trigger:
        # So few files would keep only as many tasks busy.
        records = records.repartition(spark.sparkContext.defaultParallelism, "record_index")
    checked = records.withColumn("malformed", ~is_well_formed(F.col("record")))
    # A malformed record has no fields.
    return parse_fields(checked.withColumn("_text", F.when(~F.col("malformed"), F.col("record"))), "_text").select(*STAGE_COLUMNS)


def stream_uploads(
    spark: SparkSession,
    inbox: str,
    stage_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    archive_dir: str | None = None,
) -> None:
    """Append every new inbox file's records to the Parquet stage, then stop.

    Only malformed records keep their text.

    With ``archive_dir`` the file source moves each inbox file there once the
    batch that read it is committed (Spark does this one batch behind, so the
    files of the last batch stay until the next run).
    """
    stream = parsed_upload_stream(spark, inbox, max_files_per_trigger, archive_dir)
    # The fields hold all that the text of other records says.
    stream = stream.withColumn("record", F.when(F.col("malformed"), F.col("record")))
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", stage_path)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions of the warehouse whose commit marker exists."""
    try:
        rows = spark.read.schema(COMMITS).parquet(f"{root}/_commits").collect()
    except AnalysisException as error:
        # Only a folder that isn't there means that nothing was committed.
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted(r.version for r in rows)


def apply_pending(spark: SparkSession, stage_path: str, root: str) -> int | None:
    """Merge upload files not yet in the warehouse into a new committed version.

    Uploads apply one after another in arrival (upload time) order, each as
    one step: a re-sent drop comes after its earlier upload and a late drop
    after what arrived before it. A file that arrives after others of its
    upload were applied is applied in the next run. Returns the version now
    current, None before the first.
    """
    versions = committed_versions(spark, root)
    current = versions[-1] if versions else None
    text = {name: "string" for name in STAGE_COLUMNS}
    kinds = text | {"uploaded_at": "timestamp", "record_index": "long", "malformed": "boolean"}
    staged = spark.read.schema(", ".join(f"{name} {kind}" for name, kind in kinds.items())).parquet(stage_path)
    uploads = staged.select(*FILE).distinct()
    if current is not None:
        applied = spark.read.parquet(f"{root}/v{current}/applied")
        uploads = uploads.join(applied, FILE, "left_anti")
    if uploads.limit(1).count() == 0:
        return current
    version = (current or 0) + 1
    out = f"{root}/v{version}"
    # One row a file: a join by shuffle would bring each file's records into one task.
    pending = staged.join(F.broadcast(uploads), FILE, "left_semi")
    malformed = pending.where("malformed").select("drop_name", "uploaded_at", "file_name", "record_index", "record")
    malformed = wh.write_table(malformed, out, "malformed")
    stage = pending.where(~F.col("malformed")).select(
        "drop_name", "uploaded_at", drop_date(F.col("drop_name")).alias("drop_date"), *EXTRACT_COLUMNS
    )
    stage = wh.write_table(stage, out, "stage")
    seqd, batches = wh.sequence_batches(stage, ["drop_name", "uploaded_at"], ["uploaded_at"], malformed)
    state = wh.read_warehouse(spark, f"{root}/v{current}") if current is not None else None
    wh.run_batches(seqd, batches, out, state)
    done = uploads if current is None else spark.read.parquet(f"{root}/v{current}/applied").unionByName(uploads)
    wh.write_table(done, out, "applied")
    marker = spark.createDataFrame([(version,)], COMMITS)
    marker.write.mode("append").parquet(f"{root}/_commits")
    return version


def ingest_incremental(
    spark: SparkSession,
    inbox: str,
    checkpoint: str,
    root: str,
    max_files_per_trigger: int | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Consume every new upload of the inbox through all warehouse layers; the fact table after it."""
    stage_path = f"{root}/stream_stage"
    stream_uploads(spark, inbox, stage_path, f"{checkpoint}/stage", max_files_per_trigger, archive_dir)
    version = apply_pending(spark, stage_path, root)
    if version is None:
        return spark.createDataFrame([], WAREHOUSE_SCHEMAS["fact_flights"])
    return wh.read_warehouse(spark, f"{root}/v{version}")["fact_flights"]


def consumed_files(spark: SparkSession, inbox: str, archive_dir: str) -> DataFrame:
    """Upload files by location: ``archived`` once moved out of the inbox, else ``inbox``.

    The file source archives a batch's files after the next batch commits, so
    the files of the last batch stay in the inbox until a later run.
    """

    def listing(path: str, where: str) -> DataFrame:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length")
        return files.select(
            F.regexp_extract("path", PATH_PATTERN, 1).alias("drop_name"),
            F.to_timestamp(F.regexp_extract("path", PATH_PATTERN, 2), UPLOAD_FORMAT).alias("uploaded_at"),
            F.regexp_extract("path", PATH_PATTERN, 3).alias("file_name"),
            F.lit(where).alias("location"),
            "length",
        )

    out = listing(inbox, "inbox")
    try:
        out = out.unionByName(listing(archive_dir, "archived"))
    except AnalysisException as error:
        # Nothing was archived yet.
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return out.where(~F.col("file_name").startswith("_") & ~F.col("file_name").startswith("."))
