"""Records of a CSV file with fields over several lines, against Python's reader. The rows are made up."""

from __future__ import annotations

import csv
import io
import random

import pytest

from tarmac.sources.large_csv import load_large_csv

FIELDS = ["a", "b", "c"]


def write(path, records):
    out, line, want = io.StringIO(newline=""), 1, []
    writer = csv.writer(out, lineterminator="\n")
    for number, record in enumerate(records, 1):
        before = out.tell()
        writer.writerow(record)
        out.seek(before)
        text = out.read()
        want.append((number, line, *(field or None for field in record)))
        line += text.count("\n")
    path.write_text(out.getvalue(), encoding="utf-8", newline="")
    return want


@pytest.mark.parametrize("split_bytes", [64, 1_000, 128_000_000])
def test_equal_however_the_file_is_split(spark, tmp_path, split_bytes):
    rng = random.Random(7)
    texts = ["x", "", 'say "hi"', "two\nlines", "a\n\n\nb", "\n", "c,d", "été", ' "', "a" * 90, "\ncut\n" * 9, "end\rhere"]
    want = write(tmp_path / "all.csv", [[f"r{i}", rng.choice(texts), rng.choice(texts)] for i in range(400)])
    settings = {"spark.sql.files.maxPartitionBytes": str(split_bytes), "spark.sql.files.openCostInBytes": "1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        if split_bytes < 1_000_000:
            assert spark.read.text(str(tmp_path / "all.csv")).rdd.getNumPartitions() > 5
        found = load_large_csv(spark, str(tmp_path / "all.csv"), FIELDS).orderBy("record_no").collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert [tuple(row) for row in found] == want


def test_empty_file(spark, tmp_path):
    (tmp_path / "none.csv").write_text("")
    assert load_large_csv(spark, str(tmp_path / "none.csv"), FIELDS).count() == 0
