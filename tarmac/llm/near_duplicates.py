"""Near-duplicate documents by b-bit MinHash.

Each document's shingle set is sketched by the minima of 128 hash functions. Bands of
four minima propose candidates; the low four bits of all minima, packed into whole
words, give a similarity estimate by counting equal positions and correcting for
chance collisions; what may be similar is confirmed on the full sets.

Equal sets stand for one node from the start. A bucket of candidates is never
expanded into all its pairs: first its members are compared with one centre, and only
where a bucket still falls into several components its members are compared across
them, by a signature four times as long. That tests every candidate pair that could
still join two components.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.shingles import mix, shingle_set
from tarmac.llm.workers import ship_package
from tarmac.session import checkpoint_root, scratch_dir

BANDS, ROWS = 24, 4


class Signature(NamedTuple):
    """The low ``bits`` of the minima of the first ``hashes`` functions."""

    hashes: int
    bits: int
    #: Estimates may fall this far below the similarity asked for: over four standard errors.
    slack: float


SHORT = Signature(128, 4, 0.15)
#: Told apart with this one: members of one bucket that are in different components.
LONG = Signature(512, 2, 0.09)
#: Turns in which every bucket's members are compared with one centre only.
STAR_ROUNDS = 3
_RANDOM = np.random.RandomState(7_919)
_FACTORS = _RANDOM.randint(1, 2**63, LONG.hashes).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_WEIGHTS = _RANDOM.randint(1, 2**63, (BANDS, ROWS)).astype(np.uint64) * np.uint64(2) + np.uint64(1)
#: Positions of a signature that fit one word.
_WORD = 64
#: Shingles hashed together, so that the arrays stay in the processor's cache.
_CHUNK = 32_768


def _minima(sets: list[np.ndarray], hashes: int) -> np.ndarray:
    """The least value of the first ``hashes`` functions over each non-empty set."""
    out = np.empty((len(sets), hashes), np.uint64)
    start = 0
    while start < len(sets):
        end, total = start + 1, len(sets[start])
        while end < len(sets) and total + len(sets[end]) <= _CHUNK:
            total += len(sets[end])
            end += 1
        flat = np.concatenate(sets[start:end])
        starts = np.cumsum([0] + [len(s) for s in sets[start : end - 1]])
        for i, factor in enumerate(_FACTORS[:hashes]):
            out[start:end, i] = np.minimum.reduceat(flat * factor, starts)
        start = end
    return out


def _pack(minima: np.ndarray, bits: int) -> np.ndarray:
    """Low bits of the minima: for every 64 positions one word a bit."""
    low = mix(minima)
    places = np.uint64(1) << np.arange(_WORD, dtype=np.uint64)
    planes = [
        (((low[:, start : start + _WORD] >> np.uint64(bit)) & np.uint64(1)) * places).sum(axis=1, dtype=np.uint64)
        for start in range(0, low.shape[1], _WORD)
        for bit in range(bits)
    ]
    return np.stack(planes, axis=1).view(np.int64)


def sketch(docs: DataFrame, words: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (equal for equal sets), band ``keys`` and packed ``bits``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1_000):
                batch = whole.slice(at, 1_000)
                sets = [shingle_set(text, words) for text in batch.column(1).to_pylist()]
                full = [i for i, s in enumerate(sets) if len(s)]
                keys, bits = [None] * len(sets), [None] * len(sets)
                if full:
                    minima = _minima([sets[i] for i in full], SHORT.hashes)
                    bands = (minima[:, : BANDS * ROWS].reshape(-1, BANDS, ROWS) * _BAND_WEIGHTS).sum(axis=2, dtype=np.uint64)
                    for i, k, b in zip(full, mix(bands).view(np.int64), _pack(minima, SHORT.bits)):
                        keys[i], bits[i] = k, b
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([xxhash.xxh128_digest(s.tobytes()) for s in sets], pa.binary()),
                        pa.array(keys, pa.list_(pa.int64())),
                        pa.array(bits, pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "set_id", "keys", "bits"],
                )

    schema = "doc_id long, n_shingles long, set_id binary, keys array<long>, bits array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def _shingle_sets(texts: DataFrame, words: int) -> DataFrame:
    """``node``, its ``shingles`` and the ``long_bits`` of its longer signature; texts have words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1_000):
                batch = whole.slice(at, 1_000)
                found = [shingle_set(text, words) for text in batch.column(1).to_pylist()]
                bits = _pack(_minima(found, LONG.hashes), LONG.bits)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64())),
                        pa.array(list(bits), pa.list_(pa.int64())),
                    ],
                    ["node", "shingles", "long_bits"],
                )

    return texts.select("node", "text").mapInArrow(run, "node long, shingles array<long>, long_bits array<long>")


def _may_be_similar(a: str, b: str, similarity: float, signature: Signature) -> Column:
    """Sizes and packed minima allow the similarity."""
    equal = F.lit(0)
    for start in range(0, signature.hashes // _WORD * signature.bits, signature.bits):
        same = F.lit(-1).cast("long")
        for bit in range(start, start + signature.bits):
            same = same.bitwiseAND(F.bitwise_not(F.col(f"{a}.bits")[bit].bitwiseXOR(F.col(f"{b}.bits")[bit])))
        equal = equal + F.bit_count(same)
    by_chance = 2.0**-signature.bits
    estimate = (equal / signature.hashes - by_chance) / (1 - by_chance)
    small, large = F.least(f"{a}.n", f"{b}.n"), F.greatest(f"{a}.n", f"{b}.n")
    return (estimate >= similarity - signature.slack) & (small >= F.lit(similarity - 1e-9) * large)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable over links ``a``-``b``, for every linked node."""
    edges = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")).checkpoint()
    while True:
        near = edges.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        moved = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component")
        )
        # A label is itself a node: follow it to that node's own label.
        ahead = moved.select(F.col("node").alias("label"), F.col("component").alias("ahead"))
        new = (
            moved.join(ahead, F.col("component") == F.col("label"), "left")
            .select("node", "old", F.least("component", "ahead").alias("component"))
            .checkpoint()
        )
        if new.where("component < old").isEmpty():
            return new.select("node", "component")
        labels = new.select("node", "component")


def near_duplicates(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Documents are linked if their sets of ``words``-word shingles have at least
    ``percent`` hundredths of their union in common. ``component_id`` is the smallest
    ``doc_id`` reachable over links, and ``kept`` marks the rows that carry it. Null
    or empty texts are linked with nothing. Rows with the same ``doc_id`` are one
    document; a row without one is linked with nothing, has no component and is kept.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    folder, similarity = scratch_dir(spark, "near-duplicates"), percent / 100

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sketches = stored(sketch(docs, words), "sketches")
    first = F.min(F.struct("doc_id", F.col("n_shingles").alias("n"), "keys", "bits")).alias("first")
    sets = sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_id").agg(first)
    nodes = sets.select(F.col("first.doc_id").alias("node"), "first.n", "first.keys", "first.bits")
    spread = nodes.select("node", "n", "bits", F.explode("keys").alias("key"))
    shared = spread.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1").select("key")
    # Only what shares a bucket can have links.
    members = stored(spread.join(shared, "key", "left_semi"), "members")
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    full = stored(_shingle_sets(texts.join(members.select("node").distinct(), "node", "left_semi"), words), "sets")

    def confirm(pairs: DataFrame) -> DataFrame:
        a = full.select(F.col("node").alias("a"), F.col("shingles").alias("s"))
        b = full.select(F.col("node").alias("b"), F.col("shingles").alias("t"))
        common = F.size(F.array_intersect("s", "t"))
        alike = 100 * common >= percent * (F.size("s") + F.size("t") - common)
        return pairs.distinct().join(a, "a").join(b, "b").where(alike).select("a", "b")

    def across(x: DataFrame, y: DataFrame, signature: Signature = SHORT, once: Column | bool = True) -> DataFrame:
        """Likely pairs of two components in the same bucket."""
        same_bucket = (F.col("x.key") == F.col("y.key")) & (F.col("x.label") != F.col("y.label"))
        met = x.alias("x").join(y.alias("y"), same_bucket & _may_be_similar("x", "y", similarity, signature) & F.lit(once))
        return met.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))

    # Rows of one document link its different sets, which share the node.
    links, found, apart = None, None, members.withColumn("label", F.col("node"))
    for turn in range(STAR_ROUNDS + 1):
        if turn < STAR_ROUNDS:
            # Another centre for every bucket and turn; at first the smallest document, often the original.
            order = F.xxhash64("node", "key", F.lit(turn)) if turn else F.col("node")
            centre = F.min(F.struct(order.alias("order"), "node", "n", "bits", "label")).alias("centre")
            pairs = across(apart.groupBy("key").agg(centre).select("key", "centre.*"), apart)
        else:
            main = apart.groupBy("key").agg(F.mode("label").alias("main"))
            # A pair that shares several buckets is compared in the first of them.
            everywhere = apart.drop("bits").join(apart.groupBy("node").agg(F.collect_set("key").alias("keys")), "node")
            # Rows that share a doc_id but not their text have a signature each.
            everywhere = everywhere.join(full.select("node", F.col("long_bits").alias("bits")).distinct(), "node")
            first_bucket = F.array_min(F.array_intersect("x.keys", "y.keys")) == F.col("x.key")
            pairs = across(everywhere.join(main, "key").where("label != main"), everywhere, LONG, first_bucket)
        new = stored(confirm(pairs), f"links-{turn}")
        links = new if links is None else links.union(new)
        found = components(links)
        if turn < STAR_ROUNDS:
            labelled = members.join(found, "node", "left").withColumn("label", F.coalesce("component", "node")).drop("component")
            split = labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
            apart = labelled.join(split.select("key"), "key", "left_semi").checkpoint()
    smallest = sets.select("set_id", F.col("first.doc_id").alias("node")).join(found, "node", "left")
    smallest = smallest.select("set_id", F.coalesce("component", "node").alias("of_set"))
    return sketches.join(smallest, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("of_set", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
