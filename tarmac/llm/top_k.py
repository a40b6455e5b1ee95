"""Exact top-k search by inner product.

The k-th best score of every query is located with global histograms: each round
scores all candidates, counts scores by bin, and zooms into the bin that holds the
k-th one until a bin is a single score. A last round returns the scores above it and
as many equal ones as are missing, smallest ids first. Vectors travel in packed
blocks; of a block only bins that can matter leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.workers import ship_package
from tarmac.session import checkpoint_root

QUERIES_PER_BLOCK = 1_024
CANDIDATES_PER_BLOCK = 8_192
#: Candidate blocks that one task compares with all queries.
BLOCKS_PER_PART = 32
BINS = 4_096


def quantise(vectors: DataFrame, scale: int = 1_024) -> DataFrame:
    """``vec_id`` and integer vector ``v`` = floor(scale * x) of vectors whose components are all finite numbers."""
    x = F.col("embedding")
    fit = F.forall(x, lambda y: y.isNotNull() & ~F.isnan(y) & (F.abs(y) < F.lit(float("inf"))))
    whole = F.transform(x, lambda y: F.floor(F.lit(scale) * y.cast("double")))
    return vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & fit).select("vec_id", whole.alias("v"))


def _pack(rows: DataFrame, per_block: int, extra: tuple[str, ...] = ()) -> DataFrame:
    """Blocks of equally long vectors, as one row of bytes each."""
    fields = ["ids", "m", *extra]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column(1).offsets.to_numpy())
            for size in np.unique(lengths):
                part = batch.take(pa.array(np.flatnonzero(lengths == size)))
                columns = [part.column(0), part.column(1).flatten(), *part.columns[2:]]
                data = [pa.array([column.to_numpy(zero_copy_only=False).astype(np.int64).tobytes()]) for column in columns]
                yield pa.RecordBatch.from_arrays([pa.array([int(size)], pa.int32()), *data], ["size", *fields])

    n = max(1, -(-rows.count() // per_block))
    return rows.repartition(n, "vec_id").mapInArrow(pack, "size int, " + ", ".join(f"{f} binary" for f in fields))


def _scores(row: dict, prefix: str = "") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, candidate ids and their score matrix; a query's own row gets the least value."""
    q_ids, c_ids = np.frombuffer(row["q_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
    q = np.frombuffer(row["q_m"], np.int64).reshape(len(q_ids), -1)
    c = np.frombuffer(row["m"], np.int64).reshape(len(c_ids), -1)
    bound = float(np.abs(q).max(initial=0)) * float(np.abs(c).max(initial=0)) * q.shape[1]
    # Floating point is exact for whole numbers below 2^53, and much faster.
    scores = (q.astype(float) @ c.T.astype(float)).astype(np.int64) if bound < 2**53 else q @ c.T
    scores[q_ids[:, None] == c_ids[None, :]] = np.iinfo(np.int64).min
    return q_ids, c_ids, scores


def _least_needed(scores: np.ndarray, k: int) -> np.ndarray:
    """Per query the k-th best score of the block: the k-th best of all can't be less."""
    n = scores.shape[1]
    return np.partition(scores, n - k, axis=1)[:, n - k] if n > k else np.full(len(scores), np.iinfo(np.int64).min + 1)


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's k best candidates.

    Both sides hold ``vec_id`` and whole-number vectors ``v``. Ties go to the
    smaller ``vec_id``; candidates with the query's own id don't count. A query with
    fewer candidates gets them all, one without any gets no row. Vectors meet only
    vectors of their length. Repeated query ids count once, repeated candidates
    each count.
    """
    spark = queries.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    queries = queries.dropDuplicates(["vec_id"])
    blocks = _pack(candidates, CANDIDATES_PER_BLOCK).checkpoint()
    parts = max(1, -(-blocks.count() // BLOCKS_PER_PART))
    blocks = blocks.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)))
    longest = lambda df: df.agg(F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x))).first()[0]
    reach = int(((longest(queries) or 0) ** 0.5) * ((longest(candidates) or 0) ** 0.5)) + 2
    # low: least score of the bin in question; rest: how many of its best scores are wanted.
    state = queries.select("vec_id", "v", F.lit(-reach).cast("long").alias("low"), F.lit(k).cast("long").alias("rest"))
    width = 2 * reach

    def pairs(state: DataFrame) -> DataFrame:
        packed = _pack(state, QUERIES_PER_BLOCK, ("low", "rest"))
        named = packed.select("size", *(F.col(c).alias(f"q_{c}") for c in packed.columns if c != "size"))
        if parts == 1:
            return blocks.join(named, "size").drop("size", "part")
        # Every part of the candidates gets a copy of the queries, which the planner doesn't see in its size.
        copies = named.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
        return blocks.join(copies.hint("merge"), ["part", "size"]).drop("size", "part")

    while width > 1:
        step = -(-width // BINS)

        def count(batches: Iterator[pa.RecordBatch], width=width, step=step) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                ids, _, scores = _scores(row)
                low = np.frombuffer(row["q_low"], np.int64)[:, None]
                least = np.maximum(low, _least_needed(scores, k)[:, None])
                at, column = np.nonzero((scores >= least) & (scores < low + width))
                bins = (scores[at, column] - low[at, 0]) // step
                key, n = np.unique(at * BINS + bins, return_counts=True)
                yield pa.RecordBatch.from_pydict({"vec_id": ids[key // BINS], "bin": key % BINS, "n": n})

        counted = pairs(state).mapInArrow(count, "vec_id long, bin long, n long")
        above = Window.partitionBy("vec_id").orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)
        bins = counted.groupBy("vec_id", "bin").agg(F.sum("n").alias("n"))
        bins = bins.withColumn("above", F.coalesce(F.sum("n").over(above), F.lit(0)))
        # The bin that holds the last wanted score; the lowest one if there are too few scores.
        place = bins.join(state.select("vec_id", "rest"), "vec_id").where(F.col("above") < F.col("rest"))
        place = place.groupBy("vec_id").agg(F.min(F.struct("bin", "above")).alias("at"))
        state = state.join(place, "vec_id").select(
            "vec_id", "v", (F.col("low") + F.col("at.bin") * step).alias("low"), (F.col("rest") - F.col("at.above")).alias("rest")
        )
        state = state.checkpoint()
        width = step

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            ids, others, scores = _scores(row)
            order = np.argsort(others, kind="stable")
            others, scores = others[order], scores[:, order]
            low, rest = (np.frombuffer(row[c], np.int64)[:, None] for c in ("q_low", "q_rest"))
            equal = scores == low
            at, column = np.nonzero((scores > low) | equal & (np.cumsum(equal, axis=1) <= rest))
            yield pa.RecordBatch.from_pydict({"query_id": ids[at], "vec_id": others[column], "score": scores[at, column]})

    best = pairs(state).mapInArrow(select, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
