"""Erased passengers: no stored table names them, and nothing else changes."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tarmac.plans import warehouse as wh
from tarmac.plans.erasure import erase_passengers, mask_text, refresh_erased
from tarmac.session import prepare_session, scratch_dir
from tarmac.sources.tables import read_source

SECRET = "made up for the test"


def test_erased_passengers_leave_every_table_and_stay_away(spark, data_dir):
    prepare_session(spark)
    records = read_source(spark, os.path.join(data_dir, "odd"), "drop_records")
    built, root = scratch_dir(spark, "erasure-test"), scratch_dir(spark, "erasure-test")
    full = wh.backfill(records, built)
    asked = full.tables["dim_passengers"].where(F.col("passenger_id").endswith("7"))
    ids = {r.passenger_id: r.passenger_name for r in asked.collect()}
    tables, erased = erase_passengers(spark, built, asked, SECRET, root)
    assert ids and erased.count() == len(ids)

    for part, names in (("input", ["stage", "malformed"]), ("warehouse", [*tables, "quarantine", "batch_balance"])):
        for name in names:
            old, new = (spark.read.parquet(f"{folder}/{part}/{name}") for folder in (built, root))
            assert old.count() == new.count()
            for row in new.collect():
                for value in row:
                    fields = str(value).replace('"', ",").split(",") if isinstance(value, str) else []
                    assert not ids.keys() & set(fields), (name, row)

    before = {r.id: (r.passenger_id, r.passenger_name) for r in full.tables["dim_passengers"].collect()}
    after = {r.id: (r.passenger_id, r.passenger_name) for r in tables["dim_passengers"].collect()}
    for i, (passenger, name) in before.items():
        assert after[i] == (passenger, name) if passenger not in ids else after[i][0].startswith("~") and after[i][1] is None
    assert len({passenger for passenger, _ in after.values()}) == len(before)
    same = {r.table_name for r in wh.table_changes(full.tables, tables).collect() if not r.changed}
    assert same == set(tables) - {"passenger", "ticket_flight", "dim_passengers"}

    _, latest = wh.split_latest_drop(records)
    again = refresh_erased(latest, root, SECRET, scratch_dir(spark, "erasure-test"))
    assert not [r.table_name for r in wh.table_changes(tables, again.tables).collect() if r.changed]


def test_ids_in_texts(spark):
    """Made-up records: only whole fields count, and a name goes with its id."""
    from tarmac.plans.erasure import NAME_AFTER, _token

    texts = ['T1,P7,"ANN, B",5', "T2,P7", "T3,P77,BOB", None, "", "P7,ANN\nP8,EVE", "a\\Eb,ANN,x"]
    rows = spark.createDataFrame([(t,) for t in texts], "record string")
    erased = spark.createDataFrame([("P7",), ("P8",), ("a\\Eb",)], "id string").select(_token(F.col("id"), SECRET).alias("token"))
    tokens = [r.token for r in erased.collect()]
    got = {r.record for r in mask_text(rows, "record", F.lit(NAME_AFTER), erased, SECRET).collect()}
    p7, p8, odd = tokens
    assert got == {f"T1,{p7},5", f"T2,{p7}", "T3,P77,BOB", None, "", f"{p7}\n{p8}", f"{odd},x"}
