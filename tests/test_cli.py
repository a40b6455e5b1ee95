"""The command line runs export, backfill and refresh end to end."""

from __future__ import annotations

import os
import uuid

from tarmac.__main__ import main
from tarmac.plans import warehouse as wh
from tarmac.schemas import WAREHOUSE_TABLES
from tarmac.session import checkpoint_root


def test_export_backfill_refresh(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    base = f"{checkpoint_root(spark)}/cli-{uuid.uuid4().hex[:8]}"
    drop = main(["export", "--sources", folder, "--bucket", f"{base}/bucket", "--run-date", "2024-01-05"], spark)
    assert drop.endswith("/01-05-2024.csv")
    records = os.path.join(folder, "drop_records.parquet")
    first = main(["backfill", "--drop-records", records, "--out", f"{base}/v1"], spark)
    second = main(["refresh", "--drop-records", records, "--state", first, "--out", f"{base}/v2"], spark)
    a, b = wh.read_warehouse(spark, first), wh.read_warehouse(spark, second)
    # Applying every drop again can admit rows whose parent was stored only by a
    # later drop, but stored dimension members and fact rows never change.
    for name in ["dim_passengers", "dim_airports", "dim_aircrafts", "dim_tariff", "fact_flights", "passenger", "ticket_flight"]:
        assert a[name].exceptAll(b[name]).count() == 0, name
    assert set(WAREHOUSE_TABLES) == set(a) == set(b)
