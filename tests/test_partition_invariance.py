"""Results do not depend on the number of partitions or on the numbering path."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from tarmac.plans import warehouse as wh
from tarmac.schemas import WAREHOUSE_TABLES
from tarmac.session import checkpoint_root
from tarmac.sources.tables import read_source


def test_backfill_is_partition_independent(spark, data_dir):
    records = read_source(spark, os.path.join(data_dir, "odd"), "drop_records")
    records = records.where(F.col("drop_name").isin("12-30-2023.csv", "12-31-2023.csv", "01-01-2024.csv", "01-02-2024.csv"))
    base = f"{checkpoint_root(spark)}/partitions-{uuid.uuid4().hex[:8]}"
    default = wh.backfill(records, f"{base}/a")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = wh.backfill(records.repartition(5), f"{base}/b")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for name in WAREHOUSE_TABLES:
        a, b = default.tables[name], other.tables[name]
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
