"""Strict parsing of stage text into typed values.

Spark's casts trim white space and accept forms the normalised layer rejects,
so every parse first checks the exact text shape, then casts with ``try_cast``
so that a bad value becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
CLOCK_FORMAT = "yyyy-MM-dd HH:mm:ss"
DROP_NAME_FORMAT = "MM-dd-yyyy"


def parse_int64(col: Column) -> Column:
    """Optional sign and digits within the 64-bit range, else NULL."""
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast("bigint"))


def parse_int32(col: Column) -> Column:
    """Optional sign and digits within the 32-bit range, else NULL."""
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast("int"))


def parse_amount(col: Column) -> Column:
    """A decimal number rounded half away from zero to cents; NULL when it
    does not parse or does not fit decimal(10,2)."""
    return F.when(col.rlike(DECIMAL_PATTERN), col.try_cast("decimal(10,2)"))


def clock_timestamp(col: Column) -> Column:
    """The first 19 characters read as ``yyyy-MM-dd HH:mm:ss`` clock time.

    The offset that follows is ignored, so ``2016-03-02 10:00:00+03`` reads as
    10:00 in the session zone (UTC).
    """
    return F.try_to_timestamp(F.substring(col, 1, 19), F.lit(CLOCK_FORMAT))


OFFSET_TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?[+-][0-9]{2}(?::?[0-9]{2})?\z"


def offset_timestamp(col: Column) -> Column:
    """The whole text read with its offset (``+03`` or ``+05:30``) as an instant.

    A text without an offset does not say which instant it is and gives NULL,
    as does any other text that does not parse.
    """
    return F.when(col.rlike(OFFSET_TIMESTAMP_PATTERN), col.try_cast("timestamp"))


def drop_date(drop_name: Column) -> Column:
    """The date in a drop name ``MM-DD-YYYY.csv``."""
    return F.try_to_date(F.substring(drop_name, 1, 10), DROP_NAME_FORMAT)
