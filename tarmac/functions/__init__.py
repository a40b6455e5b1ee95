"""Column expressions used across the warehouse jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from tarmac.functions.text import all_present, cut_fixed_char, fits_length, is_blank, stored_text
from tarmac.functions.typing import (
    clock_timestamp,
    drop_date,
    offset_timestamp,
    parse_amount,
    parse_int32,
    parse_int64,
)
from tarmac.functions.time import delay_hour_field, delay_total_hours, minutes_between

__all__ = [
    "all_present",
    "clock_timestamp",
    "cut_fixed_char",
    "delay_hour_field",
    "delay_total_hours",
    "drop_date",
    "fits_length",
    "is_blank",
    "minutes_between",
    "offset_timestamp",
    "parse_amount",
    "parse_int32",
    "parse_int64",
    "stored_text",
]
