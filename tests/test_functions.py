"""Column expressions: blank test, strict typing, timestamps, delays, storage rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tarmac.functions import (
    clock_timestamp,
    cut_fixed_char,
    delay_hour_field,
    delay_total_hours,
    drop_date,
    fits_length,
    is_blank,
    offset_timestamp,
    parse_amount,
    parse_int32,
    parse_int64,
    stored_text,
)


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_blank_matches_python_strip(spark):
    samples = ["", " ", "\t", " 　 ", "\x1c\x1f", " ", " a ", "x", "​"]
    df = spark.createDataFrame([(s,) for s in samples], "v string")
    got = [r["b"] for r in df.select(is_blank(F.col("v")).alias("b")).collect()]
    assert got == [s.strip() == "" for s in samples]
    assert _one(spark, is_blank, None) is True
    assert _one(spark, lambda c: is_blank(c, null_is_blank=False), None) is False


def test_integers_are_strict(spark):
    assert _one(spark, parse_int64, "+12") == 12
    assert _one(spark, parse_int64, " 12") is None
    assert _one(spark, parse_int64, "12.0") is None
    assert _one(spark, parse_int32, "2147483648") is None
    assert _one(spark, parse_int64, "9223372036854775807") == 9223372036854775807


def test_amount_rounds_half_away_and_rejects_overflow(spark):
    assert _one(spark, parse_amount, "1.005") == Decimal("1.01")
    assert _one(spark, parse_amount, "-1.005") == Decimal("-1.01")
    assert _one(spark, parse_amount, "100000000") is None
    assert _one(spark, parse_amount, "99999999.99") == Decimal("99999999.99")
    assert _one(spark, parse_amount, "abc") is None


def test_timestamp_readings(spark):
    assert _one(spark, clock_timestamp, "2016-03-02 10:00:00+03") == dt.datetime(2016, 3, 2, 10, 0)
    assert _one(spark, offset_timestamp, "2016-03-02 10:00:00+03") == dt.datetime(2016, 3, 2, 7, 0)
    assert _one(spark, offset_timestamp, "2016-03-02 10:00:00+05:30") == dt.datetime(2016, 3, 2, 4, 30)
    assert _one(spark, clock_timestamp, "2016-3-02 10:00:00") is None
    assert _one(spark, offset_timestamp, "2016-03-02 10:00:00") is None
    assert _one(spark, offset_timestamp, "2016-03-02 10:00:00-0100") == dt.datetime(2016, 3, 2, 11, 0)
    assert _one(spark, offset_timestamp, "garbage") is None
    assert _one(spark, drop_date, "01-16-2024.csv") == dt.date(2024, 1, 16)


def test_delay_hour_field_keeps_sign(spark):
    base = dt.datetime(2016, 3, 2, 10, 0)
    cases = {59: (0, 0), 60: (1, 1), -90: (-1, -1), 1440: (0, 24), 1530: (1, 25), -30: (0, 0)}
    rows = [(base + dt.timedelta(minutes=m), base) for m in cases]
    df = spark.createDataFrame(rows, "a timestamp, s timestamp")
    got = df.select(
        delay_hour_field(F.col("a"), F.col("s")).alias("h"), delay_total_hours(F.col("a"), F.col("s")).alias("t")
    ).collect()
    assert [(r["h"], r["t"]) for r in got] == list(cases.values())


def test_varchar_and_char_storage(spark):
    assert _one(spark, lambda c: fits_length(c, 3), "AB   ") is True
    assert _one(spark, lambda c: fits_length(c, 3), "ABCD") is False
    assert _one(spark, lambda c: stored_text(c, 3), "AB   ") == "AB "
    assert _one(spark, lambda c: cut_fixed_char(c, 6), "FL0003X") == "FL0003"
    assert _one(spark, lambda c: cut_fixed_char(c, 6), "AB  ") == "AB"


def test_amount_check_uses_the_written_value(spark):
    from tarmac.plans.audit import column_type_violations
    from tarmac.schemas import EXTRACT_COLUMNS

    # Made-up amounts for the test.
    amounts = ["99999999.995", "100000000", "-100000000.00", "12.5", "1e9", "abc", None]
    rows = [tuple([i] + [a if c == "amount" else None for c in EXTRACT_COLUMNS]) for i, a in enumerate(amounts)]
    schema = "record_id long, " + ", ".join(f"{c} string" for c in EXTRACT_COLUMNS)
    got = {r.record_id: r.reason for r in column_type_violations(spark.createDataFrame(rows, schema)).collect()}
    assert got == {1: "decimal_overflow", 2: "decimal_overflow", 4: "decimal_overflow", 5: "not_decimal"}
