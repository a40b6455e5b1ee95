"""The appending warehouse: same tables as a full build, older files untouched, few files read."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tarmac.plans import appending, warehouse
from tarmac.session import prepare_session, scratch_dir
from tarmac.sources.tables import read_source


def files(spark, root):
    return set(map(tuple, appending.data_files(spark, root).collect()))


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def loaded(spark, data_dir):
    """All drops but the latest two in one pass, then one of the two, then the other."""
    prepare_session(spark)
    records = read_source(spark, os.path.join(data_dir, "odd"), "drop_records")
    earlier, latest = warehouse.split_latest_drop(records)
    history, second = warehouse.split_latest_drop(earlier)
    root, seen = scratch_dir(spark, "append-test"), []
    for part in (history, second, latest):
        appending.append_drops(part, root)
        seen.append(files(spark, root))
    return records, latest, root, seen


def test_tables_equal_full_build(spark, loaded):
    records, _, root, _ = loaded
    want = warehouse.backfill(records, scratch_dir(spark, "append-test")).tables
    for name, table in appending.read_tables(spark, root).items():
        assert same(table, want[name]), name


def test_older_files_stay(loaded):
    *_, seen = loaded
    assert seen[0] < seen[1] < seen[2]


def test_repeated_drop_adds_nothing(spark, loaded):
    _, latest, root, seen = loaded
    before = {name: table.count() for name, table in appending.read_tables(spark, root).items()}
    added = appending.append_drops(latest, root)
    assert added.where("path is not null").count() == 0
    assert files(spark, root) >= seen[2]
    assert before == {name: table.count() for name, table in appending.read_tables(spark, root).items()}


def test_uncommitted_files_are_not_read(spark, loaded):
    *_, root, _ = loaded
    before = appending.read_tables(spark, root)["passenger"].count()
    stray = spark.createDataFrame([("9999 999999", "NOBODY", 99)], "passenger_id string, passenger_name string, load long")
    stray.write.parquet(f"{root}/passenger/interrupted")
    assert appending.read_tables(spark, root)["passenger"].count() == before


def test_few_files_are_read_for_a_small_batch(spark, loaded):
    """Files whose key range a batch misses are left out, and none that holds its keys."""
    *_, root, _ = loaded
    stored = appending.Stored(spark, root, appending.manifest(spark, root).collect())
    everything = stored.rows("ticket_flight")
    keys = everything.select("ticket_no").distinct().orderBy("ticket_no").limit(3)
    near = stored.near("ticket_flight", keys)
    assert same(near.join(keys, "ticket_no", "left_semi"), everything.join(keys, "ticket_no", "left_semi"))
    beyond = spark.createDataFrame([("\U0010fffe",)], "ticket_no string")
    assert stored.near("ticket_flight", beyond).isEmpty() and not stored.near("ticket_flight", beyond).inputFiles()


def test_as_of_a_load(spark, loaded):
    *_, root, _ = loaded
    history = appending.load_history(spark, root).where(F.col("load") == 5)
    tables = appending.read_tables(spark, root, as_of=5)
    assert {r.table_name: r.rows_after for r in history.collect()} == {name: t.count() for name, t in tables.items()}
