"""Warehouse jobs over a table folder: restore after delete, landing reset, replay, audits."""

from __future__ import annotations

import os

import pytest

from tarmac.jobs import warehouse


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_deleted_airport_comes_back(spark, folder):
    loaded = warehouse.load_airports(spark, folder)
    restored = warehouse.delete_airport_and_restore(spark, folder)
    assert loaded.exceptAll(restored).count() == 0 and restored.exceptAll(loaded).count() == 0
    smallest = sorted(r.airport_code for r in loaded.collect())[0]
    assert [r.airport_code for r in warehouse.airport_by_code(spark, folder).collect()] == [smallest]


def test_reset_landing_tables_keeps_schemas(spark, folder):
    got = {r.table_name: (r.row_count, r.column_count) for r in warehouse.reset_landing_tables(spark, folder).collect()}
    assert got == {
        "stage": (0, 21),
        "flights": (0, 10),
        "passenger": (0, 2),
        "aircraft": (0, 3),
        "airport": (0, 3),
        "ticket_flight": (0, 5),
    }


def test_replaying_the_latest_drop_changes_nothing(spark, folder):
    rows = warehouse.replay_is_noop(spark, folder).collect()
    assert len(rows) == 11
    assert all(r.rows_before == r.rows_after and not r.changed for r in rows)


def test_backfill_counts_and_singletons(spark, folder):
    counts = {r.table_name: r.row_count for r in warehouse.backfill_all_drops(spark, folder).collect()}
    tables = warehouse.built_warehouse(spark, folder).tables
    assert counts == {name: df.count() for name, df in tables.items()}
    assert warehouse.singleton_passengers(spark, folder).count() == counts["passenger"]
    assert warehouse.distinct_departure_times(spark, folder).count() == tables["flights"].select("scheduled_departure").distinct().count()


def test_refresh_appends_only_new_segments(spark, folder):
    appended = warehouse.refresh_warehouse(spark, folder)
    final = warehouse.load_fact(spark, folder)
    assert appended.select("ticket_no", "flight_id").exceptAll(final.select("ticket_no", "flight_id")).count() == 0
    assert appended.count() == appended.select("ticket_no", "flight_id").distinct().count()
