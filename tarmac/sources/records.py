"""Parsing CSV records of the 21-field booking extract.

A record is comma separated; a field holding a comma, quote or line break is
enclosed in double quotes with inner quotes doubled; an empty field, quoted
or not, is NULL. A record is well formed when it is exactly 21 such fields.
Spark's ``from_csv`` does the parsing; a regular expression over the same
grammar decides well-formedness first, because ``from_csv`` silently pads,
drops or swallows fields of a broken record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.schemas import EXTRACT_COLUMNS

# One CSV field: a quoted field with doubled inner quotes, or plain text
# without quote, comma or line break.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
WELL_FORMED_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{20}}\z"

# One record inside a payload text: a run of quoted sections and plain
# characters up to an unquoted line feed. An unterminated quote swallows the
# rest of the payload, as it would in any CSV reader.
PAYLOAD_RECORD_PATTERN = r'(?:"(?:[^"]++|"")*+"|"(?:[^"]++|"")*+\z|[^"\r\n]++|\r(?!\n))++'

CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def is_well_formed(record: Column) -> Column:
    """True when the text is exactly one CSV record of 21 fields."""
    return F.coalesce(record.rlike(WELL_FORMED_PATTERN), F.lit(False))


def parse_fields(df: DataFrame, record_col: str = "record", columns: list[str] = EXTRACT_COLUMNS) -> DataFrame:
    """Replace ``record_col`` by the text fields of the record, by default the extract's 21.

    Fields keep their text unchanged (no trimming); an empty field becomes NULL.
    Call it on well-formed records only.
    """
    parsed = F.from_csv(F.col(record_col), ", ".join(f"{name} string" for name in columns), CSV_OPTIONS).alias("_fields")
    others = [c for c in df.columns if c != record_col]
    out = df.select(*others, parsed)
    return out.select(
        *others,
        *[F.nullif(F.col(f"_fields.{name}"), F.lit("")).alias(name) for name in columns],
    )


def split_payload(payload: Column) -> Column:
    """The records of a whole CSV payload text, in order, empty lines skipped."""
    return F.regexp_extract_all(payload, F.lit(PAYLOAD_RECORD_PATTERN), 0)


def payload_records(df: DataFrame, payload_col: str = "payload") -> DataFrame:
    """One row per record of each payload, with its 1-based ``record_index``.

    The payload column is replaced by ``record``; other columns are kept.
    """
    others = [c for c in df.columns if c != payload_col]
    exploded = df.select(*others, F.posexplode(split_payload(F.col(payload_col))).alias("_pos", "record"))
    return exploded.select(*others, (F.col("_pos") + 1).cast("bigint").alias("record_index"), "record")
