"""CSV record parsing: well-formedness, quoting, payload splitting."""

from __future__ import annotations

from pyspark.sql import functions as F

from tarmac.sources.records import is_well_formed, parse_fields, payload_records

FIELDS = 21


def _record(fields):
    out = []
    for f in fields:
        if f is None:
            out.append("")
        elif any(ch in f for ch in ',"\r\n'):
            out.append('"' + f.replace('"', '""') + '"')
        else:
            out.append(f)
    return ",".join(out)


def test_parse_round_trip_of_odd_values(spark):
    # Made-up field values for the test.
    values = ["a,b", 'say "hi"', "two\nlines", "  padded  ", None, "Москва", "back\\slash"]
    fields = (values * 3)[:FIELDS]
    rec = _record(fields)
    df = spark.createDataFrame([(1, rec)], "id long, record string")
    assert df.select(is_well_formed(F.col("record"))).first()[0] is True
    row = parse_fields(df).first()
    assert list(row)[1:] == fields


def test_malformed_records(spark):
    good = _record(["x"] * FIELDS)
    bad = [good + ",extra", ",".join(["x"] * 20), good[:-1] + '"unterminated', 'a"b' + good[1:]]
    df = spark.createDataFrame([(r,) for r in [good, *bad]], "record string")
    flags = [r[0] for r in df.select(is_well_formed(F.col("record"))).collect()]
    assert flags == [True, False, False, False, False]


def test_payload_split_keeps_multiline_fields_and_skips_empty_lines(spark):
    r1 = _record(["one\ntwo"] + ["x"] * (FIELDS - 1))
    r2 = _record(["y"] * FIELDS)
    payload = r1 + "\n\n" + r2 + "\n"
    df = spark.createDataFrame([("f", payload)], "file_name string, payload string")
    out = payload_records(df).orderBy("record_index").collect()
    assert [(r["record_index"], r["record"]) for r in out] == [(1, r1), (2, r2)]


def test_unterminated_quote_swallows_rest_of_payload(spark):
    r1 = _record(["y"] * FIELDS)
    payload = r1 + '\n"broken,' + "\n" + r1
    df = spark.createDataFrame([(payload,)], "payload string")
    out = payload_records(df).orderBy("record_index").collect()
    assert len(out) == 2
    assert out[0]["record"] == r1
