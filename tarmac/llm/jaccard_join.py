"""Exact similarity join of documents by the Jaccard similarity of their word n-grams.

All possible shingles are dealt to segments by their hash, more segments for larger
sets. Similar sets differ in fewer shingles than there are segments, so they agree on
at least one of them: a document probes just enough of its segments, the cheapest
ones, for sets with the same shingles there. A probed segment may also count twice if
it is compared with one shingle missing on either side; that saves small sets from
probing segments of a single shingle, which common phrases share.

Equal sets are one node. The sets that share a key are never expanded into all pairs:
they are first compared with one centre, and then only across the components that
still meet. A bit per shingle hash bounds the difference of two sets from below, so
the filter before the exact comparison loses no link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.near_duplicates import components
from tarmac.llm.shingles import mix, shingle_set
from tarmac.llm.workers import ship_package
from tarmac.session import checkpoint_root, scratch_dir, shuffles_freed

#: Sets up to this size also index their segments with one shingle missing.
SMALL_SET = 100
#: Cost of probing an empty segment, which many sets have in common; others cost a row a shingle.
_EMPTY = 1_000.0
#: Turns in which the sets of every key are compared with one centre only.
STAR_ROUNDS = 2
#: What a key is for; probes of the size band below are marked.
INDEXED, PROBED, BELOW = 1, 2, 4
#: Bits of the sketch that bounds the difference of two sets.
SKETCH_BITS = 1_024
_SEGMENT, _BAND = np.uint64(0x9E3779B97F4A7C15), 0xC2B2AE3D27D4EB4F
_HALF = np.uint64(32)


def most_apart(a: int, b: int, percent: int) -> int:
    """Shingles in only one of two similar sets of these sizes, at most."""
    return (a + b) * (100 - percent) // (100 + percent)


@lru_cache
def size_bands(percent: int) -> tuple[np.ndarray, list[int], list[int]]:
    """Least and largest size of every band, and its segments.

    A set's smaller partners are in its own band or in the one below.
    """
    least, largest, segments = [1], [], []
    while least[-1] < 2**40:
        # As wide as two steps of similar sizes: half of the sets then have no partner below.
        largest.append(least[-1] * 100 // percent * 100 // percent)
        apart = most_apart(largest[-1], largest[-1] * 100 // percent, percent)
        # An eighth more than needed, so that small segments can be left out.
        segments.append(apart + apart // 8 + 1)
        least.append(largest[-1] + 1)
    return np.array(least[:-1]), largest, segments


def _key(sums: np.ndarray, numbers: np.ndarray, band: int) -> np.ndarray:
    return mix(sums + (numbers + 1).astype(np.uint64) * _SEGMENT + np.uint64(band * _BAND % 2**64))


def signature(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Keys of a set, what each is for, and how many probes it can spare in its own size band and the one below."""
    n = len(shingles)
    least, largest, segments = size_bands(percent)
    own = int(least.searchsorted(n, side="right")) - 1
    keys, roles, spare = [], [], [0, 0]
    below = own > 0 and largest[own - 1] * 100 >= n * percent
    for band in (own, own - 1) if below else (own,):
        # Shingles are sorted by their hash, so a segment's stand together.
        of = (((shingles >> _HALF) * np.uint64(segments[band])) >> _HALF).astype(np.int64)
        sizes = np.bincount(of, minlength=segments[band])
        filled = sizes.nonzero()[0]
        sums = np.zeros(len(sizes), np.uint64)
        sums[filled] = np.add.reduceat(shingles, sizes.cumsum()[filled] - sizes[filled])
        # Partners are no larger than the set itself.
        need = most_apart(min(n, largest[band]), n, percent) + 1
        small = largest[band] <= SMALL_SET
        probe, twice = sizes > 0, np.zeros(len(sizes), bool)
        spare[own - band] = max(0, len(filled) - need)
        if len(filled) < need:
            # Segments of several shingles count twice where these are indexed, then empty ones help out.
            more = np.concatenate([np.where(small & (sizes > 2), sizes, np.inf), np.where(sizes == 0, _EMPTY, np.inf)])
            chosen = more.argsort(kind="stable")[: need - len(filled)]
            twice[chosen[chosen < len(sizes)]] = True
            probe[chosen[chosen >= len(sizes)] - len(sizes)] = True
        marked = PROBED if band == own else PROBED | BELOW
        sent = np.arange(len(sizes)) if band == own else probe.nonzero()[0]
        keys.append(_key(sums[sent], sent, band))
        roles.append(np.where(probe[sent], marked, 0) | (INDEXED if band == own else 0))
        # One shingle missing in turn, of small sets' segments and of those that count twice.
        for which, role in ((sizes > 3) & (small and band == own), INDEXED), (twice, marked):
            if which.any():
                taken = which[of]
                keys.append(_key(sums[of[taken]] - shingles[taken], of[taken], band))
                roles.append(np.full(taken.sum(), role))
    return np.concatenate(keys).view(np.int64), np.concatenate(roles).astype(np.int8), spare


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """For every bit whether an odd number of shingles falls on it."""
    odd = np.bincount((shingles & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def signatures(docs: DataFrame, percent: int, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (equal for equal sets, null without words), ``bits``, ``keys``, ``roles`` and ``spare``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                sets = [shingle_set(text, words) for text in batch.column(1).to_pylist()]
                made = [signature(s, percent) if len(s) else (None, None, None) for s in sets]
                columns = [
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array([_sketch(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
                    pa.array([keys for keys, _, _ in made], pa.list_(pa.int64())),
                    pa.array([roles for _, roles, _ in made], pa.list_(pa.int8())),
                    pa.array([spare for _, _, spare in made], pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_shingles", "set_id", "bits", "keys", "roles", "spare"])

    schema = "doc_id long, n_shingles long, set_id binary, bits array<long>, keys array<long>, roles array<byte>, spare array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def _full_sets(texts: DataFrame, words: int) -> DataFrame:
    """``node`` and ``shingles`` of texts with words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                sets = [shingle_set(text, words).view(np.int64) for text in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])

    return texts.select("node", "text").mapInArrow(run, "node long, shingles array<long>")


def _near_enough(percent: int) -> Column:
    """The sketches of ``x`` and ``y`` differ in no more bits than similar sets differ in shingles."""
    bits = sum((F.bit_count(F.col("x.bits")[i].bitwiseXOR(F.col("y.bits")[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))
    return bits * (100 + percent) <= (F.col("x.n") + F.col("y.n")) * (100 - percent)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the stored pairs ``a``, ``b`` of nodes whose ``shingles`` are similar enough."""
    # Few sets are in any pair, and only these need to move.
    paired = sets.join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node", "left_semi")
    a = paired.select(F.col("node").alias("a"), F.col("shingles").alias("s"))
    b = paired.select(F.col("node").alias("b"), F.col("shingles").alias("t"))
    common = F.size(F.array_intersect("s", "t"))
    alike = 100 * common >= percent * (F.size("s") + F.size("t") - common)
    return pairs.join(a, "a").join(b, "b").where(alike).select("a", "b")


def similar_groups(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    Documents are linked if their sets of ``words``-word shingles have at least
    ``percent`` hundredths of their union in common; a shorter text is one shingle.
    ``component_id`` is the smallest ``doc_id`` reachable over links. Null and empty
    texts are linked with nothing. Rows with the same ``doc_id`` are one document; a row
    without one is linked with nothing and has no component.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    folder = scratch_dir(spark, "jaccard-join")

    def stored(table: DataFrame, name: str) -> DataFrame:
        with shuffles_freed(spark):
            table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def emptied(name: str) -> None:
        """Give back the disk of a table stored here that nothing reads any more."""
        schema = spark.read.parquet(f"{folder}/{name}").schema
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{folder}/{name}")

    made = stored(signatures(docs, percent, words), "signatures")
    rows = stored(made.select("doc_id", "n_shingles", "set_id"), "rows")
    # The smallest doc_id stands for its set.
    nodes = rows.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("node"))
    nodes = stored(nodes, "nodes")
    # Keys take about as much disk as the texts, so they are stored once and only while they are needed.
    first = stored(made.join(nodes.withColumnRenamed("node", "doc_id"), ["set_id", "doc_id"], "left_semi"), "first")
    emptied("signatures")
    spread = first.select(F.col("doc_id").alias("node"), F.explode(F.arrays_zip("keys", "roles")).alias("at")).select("at.*", "node")
    # These are most of the rows that move, so they are dealt by key only once.
    same = Window.partitionBy("key")
    found = spread.toDF("key", "role", "node").select(
        "*", F.min("node").over(same).alias("low"), F.max("node").over(same).alias("high"), F.count(F.lit(1)).over(same).alias("cost")
    )
    met = found.where("low < high").select("key", "role", "node", "cost")
    # A set spares its most frequent keys; those that no other set has cost nothing and count as probed.
    is_probe, is_below = F.col("role").bitwiseAND(PROBED) > 0, F.col("role").bitwiseAND(BELOW) > 0
    dearest = Window.partitionBy("node", is_probe, is_below).orderBy(F.desc("cost"), "key")
    ranked = met.withColumn("place", F.row_number().over(dearest)).join(first.select(F.col("doc_id").alias("node"), "spare"), "node")
    probed = is_probe & (F.col("place") > F.when(is_below, F.col("spare")[1]).otherwise(F.col("spare")[0]))
    settled = ranked.select("key", "node", probed.alias("probed"), (F.col("role").bitwiseAND(INDEXED) > 0).alias("indexed")).where("probed or indexed")
    settled = stored(settled, "settled")
    used = settled.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.max("probed").alias("probed"))
    members = stored(settled.join(used.where("low < high and probed").select("key"), "key", "left_semi"), "members")
    met = members.select("node").distinct()
    shared = stored(first.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("n"), "bits").join(met, "node", "left_semi"), "shared")
    emptied("first")
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    full = stored(_full_sets(texts.join(shared, "node", "left_semi"), words), "sets")

    def across(x: DataFrame, y: DataFrame) -> DataFrame:
        """Possible pairs of two components with the same key."""
        apart = (F.col("x.key") == F.col("y.key")) & (F.col("x.label") != F.col("y.label"))
        pairs = x.alias("x").join(y.alias("y"), apart & _near_enough(percent))
        return pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))

    links, found, apart = None, None, members.withColumn("label", F.col("node"))
    for turn in range(STAR_ROUNDS + 1):
        marked = apart.join(shared, "node")
        if turn < STAR_ROUNDS:
            # Another centre for every key and turn.
            centre = F.min_by(F.struct("node", "label", "n", "bits"), F.xxhash64("node", F.lit(turn))).alias("centre")
            pairs = across(marked.groupBy("key").agg(centre).select("key", "centre.*"), marked)
        else:
            pairs = across(marked.where("probed"), marked.where("indexed"))
        new = stored(confirmed(stored(pairs.distinct(), f"pairs-{turn}"), full, percent), f"links-{turn}")
        links = new if links is None else links.union(new)
        found = components(links)
        if turn < STAR_ROUNDS:
            labelled = members.join(found, "node", "left").withColumn("label", F.coalesce("component", "node")).drop("component")
            split = labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
            apart = stored(labelled.join(split.select("key"), "key", "left_semi"), f"apart-{turn}")
    groups = nodes.join(found, "node", "left").select("set_id", F.coalesce("component", "node").alias("of_set"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("of_set", "doc_id")).alias("component_id")
    return rows.join(groups, "set_id", "left").select("doc_id", "n_shingles", component)
