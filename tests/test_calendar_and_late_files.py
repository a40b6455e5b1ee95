"""Loads after the first one: a new year's dates, files that arrive late, and an empty inbox."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from tarmac.plans import network
from tarmac.plans import warehouse as wh
from tarmac.session import checkpoint_root
from tarmac.sources.tables import read_source
from tarmac.streaming.ingest import committed_versions, ingest_incremental


@pytest.fixture
def base(spark):
    return f"{checkpoint_root(spark)}/later-{uuid.uuid4().hex[:8]}"


def test_calendar_grows_with_a_new_year(spark, data_dir, base):
    """The second drop's flights are moved to 2017 for the test."""
    records = read_source(spark, os.path.join(data_dir, "odd"), "drop_records")
    first = records.where("drop_name = '12-30-2023.csv'")
    second = records.where("drop_name = '01-02-2024.csv'").withColumn("record", F.replace("record", F.lit("2016-"), F.lit("2017-")))
    once = wh.backfill(first.unionByName(second), f"{base}/once").tables
    wh.backfill(first, f"{base}/a")
    later = wh.refresh(second, f"{base}/a/warehouse", f"{base}/b").tables
    assert later["dim_calendar"].exceptAll(once["dim_calendar"]).isEmpty()
    assert later["dim_calendar"].count() == once["dim_calendar"].count() == 366 + 365
    assert later["fact_flights"].where("date_departure_id is null").isEmpty()


def test_empty_inbox_gives_an_empty_fact(spark, base):
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{base}/inbox")
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)
    assert ingest_incremental(spark, f"{base}/inbox", f"{base}/check", f"{base}/root").isEmpty()
    assert committed_versions(spark, f"{base}/root") == []


def test_unconverged_ranks_are_an_error(spark, sf001):
    with pytest.raises(RuntimeError, match="converged"):
        network.airport_hub_rank(read_source(spark, sf001, "flights"), max_iter=4)
