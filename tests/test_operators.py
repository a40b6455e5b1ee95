"""Generic operators: merges, surrogate ids, quality checks."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tarmac.operators.keys import assign_surrogate_ids, calendar_dimension
from tarmac.operators.merge import delete_where, insert_ignore, upsert
from tarmac.operators.quality import duplicate_keys, missing_references, singleton_keys


def test_surrogate_ids_match_global_row_number(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") * 7919 % 5000).cast("string").alias("key"), (F.col("id") % 3).alias("grp")
    )
    got = assign_surrogate_ids(df, ["grp", "key"], "sid", start=10)
    oracle = df.withColumn("sid", F.row_number().over(Window.orderBy("grp", "key")) + 10)
    assert got.select("key", "grp", "sid").exceptAll(oracle.select("key", "grp", "sid")).count() == 0
    assert got.count() == 5000


def test_ids_match_global_row_number(spark):
    df = spark.range(0, 3000).select((F.col("id") * 7919 % 3000).cast("string").alias("key"))
    got = assign_surrogate_ids(df, ["key"], "sid", start=3)
    oracle = df.withColumn("sid", F.row_number().over(Window.orderBy("key")) + 3)
    assert got.select("key", "sid").exceptAll(oracle.select("key", "sid")).count() == 0
    assert got.count() == 3000


def test_surrogate_ids_on_empty_input(spark):
    df = spark.createDataFrame([], "key string")
    assert assign_surrogate_ids(df, ["key"], "sid").count() == 0


def test_insert_ignore_keeps_stored_rows_and_smallest_new(spark):
    target = spark.createDataFrame([("P1", "NAME ONE")], "pid string, name string")
    batch = spark.createDataFrame([("P1", "RENAMED"), ("P0", "ZED"), ("P0", "ADA")], "pid string, name string")
    out = {r["pid"]: r["name"] for r in insert_ignore(target, batch, ["pid"]).collect()}
    assert out == {"P1": "NAME ONE", "P0": "ADA"}


def test_upsert_replaces_and_rejects_two_versions(spark):
    target = spark.createDataFrame([(1, "Scheduled"), (2, "Arrived")], "fid long, status string")
    batch = spark.createDataFrame([(1, None), (3, "On Time")], "fid long, status string")
    out = {r["fid"]: r["status"] for r in upsert(target, batch, ["fid"]).collect()}
    assert out == {1: None, 2: "Arrived", 3: "On Time"}
    twice = spark.createDataFrame([(1, "A"), (1, "B")], "fid long, status string")
    with pytest.raises(Exception):
        upsert(target, twice, ["fid"]).collect()
    ordered = spark.createDataFrame([(1, "A", 1), (1, "B", 2)], "fid long, status string, v int")
    tgt = spark.createDataFrame([(1, "X", 0)], "fid long, status string, v int")
    assert upsert(tgt, ordered, ["fid"], order_by=["v"]).first()["status"] == "B"


def test_delete_where_keeps_null_predicate(spark):
    df = spark.createDataFrame([("AAA",), ("BBB",), (None,)], "code string")
    assert sorted(r[0] or "" for r in delete_where(df, F.col("code") == "AAA").collect()) == ["", "BBB"]


def test_quality_checks(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "k string, v int")
    assert [(r["k"], r["row_count"]) for r in duplicate_keys(df, ["k"]).collect()] == [("a", 2)]
    assert [r["pas"] for r in singleton_keys(df, "k").collect()] == [1]
    parent = spark.createDataFrame([("a",)], "k string")
    child = spark.createDataFrame([("a",), ("A",), (None,)], "ref string")
    assert [r["ref"] for r in missing_references(child, "ref", parent, "k").collect()] == ["A"]


def test_calendar(spark):
    import datetime as dt

    cal = calendar_dimension(spark, dt.date(2016, 1, 1), dt.date(2016, 12, 31))
    assert cal.count() == 366
    assert cal.where("id = 20160229").count() == 1
