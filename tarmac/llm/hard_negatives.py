"""Hard negatives: rows of another label that score almost as high as a positive.

Inner products of whole-number vectors are computed exactly in single precision: both
sides are reduced modulo a few small primes, multiplied modulo each of them, and the
signed scores are put together again from their remainders. Anchors travel in packed
blocks to every part of the candidates; of a block only what can be among the first
few leaves a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.workers import ship_package
from tarmac.session import checkpoint_root

ANCHORS_PER_BLOCK = 256
#: Candidates that get one copy of the anchors.
PART_ROWS = 16_384
#: Rows of a block of candidates at most.
CANDIDATES_PER_BLOCK = 4_096
#: Whole numbers up to this size are exact in single precision, with room for one reduction.
_EXACT = 2**23
#: The largest primes first: the fewer, the faster.
PRIMES = [p for p in range(1_023, 256, -2) if all(p % q for q in range(3, 32, 2))]
_NONE = np.iinfo(np.int64).min


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``v`` = floor(scale * x), one row an id.

    Rows without an id, a label or a vector take no part, nor do vectors that hold null
    or non-finite components or are so long that scores wouldn't fit a long. Of rows
    with the same id the one with the smallest label, then vector, counts.
    """
    x = F.col("embedding")
    fit = F.forall(x, lambda y: y.isNotNull() & ~F.isnan(y) & (F.abs(y) < F.lit(float("inf"))))
    whole = F.transform(x, lambda y: F.floor(F.lit(scale) * y.cast("double")).cast("long"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & fit)
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("v"))
    rows = rows.where(_squared_length() < 2.0**62)
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("row")).select("vec_id", "row.*")


def _squared_length():
    return F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)


def _pack(rows: DataFrame, per_block: int, prefix: str = "") -> DataFrame:
    """Rows of the same ``part`` and length as blocks: every other column as the bytes of its whole numbers."""
    fields = [c for c in rows.columns if c != "part"]
    names = ["part", "size", *(prefix + field for field in fields)]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("part").to_numpy()
            sizes = np.diff(batch.column("v").offsets.to_numpy())
            for part, size in np.unique(np.stack([parts, sizes], axis=1), axis=0):
                of = np.flatnonzero((parts == part) & (sizes == size))
                for at in range(0, len(of), per_block):
                    block = batch.take(pa.array(of[at : at + per_block]))
                    columns = (block.column(field) for field in fields)
                    flat = (c.flatten() if pa.types.is_list(c.type) else c for c in columns)
                    data = [pa.array([c.to_numpy(zero_copy_only=False).tobytes()]) for c in flat]
                    yield pa.RecordBatch.from_arrays([pa.array([int(part)]), pa.array([int(size)]), *data], names)

    schema = "part long, size long, " + ", ".join(f"{name} binary" for name in names[2:])
    return rows.mapInArrow(pack, schema)


def _balance(x: np.ndarray, prime: int) -> np.ndarray:
    """Remainders nearest to zero of whole numbers up to ``_EXACT``."""
    x = x.astype(np.float32, copy=False)
    return x - np.float32(prime) * np.rint(x * np.float32(1 / prime))


def exact_products(a: np.ndarray, b: np.ndarray, primes: list[int]) -> np.ndarray:
    """``a @ b.T`` of whole numbers; twice the largest product must be less than the primes' product."""
    remainders = []
    for prime in primes:
        half = prime // 2
        # Nearest to zero, so that long sums stay exact.
        left, right = (((m + half) % prime - half).astype(np.float32) for m in (a, b))
        step, total = _EXACT // (half + 1) ** 2, np.zeros((len(a), len(b)), np.float32)
        for at in range(0, a.shape[1], step):
            total = _balance(total + _balance(left[:, at : at + step] @ right[:, at : at + step].T, prime), prime)
        remainders.append(total)
    # Mixed-radix digits: x = d0 + p0 * (d1 + p1 * (d2 + ...)).
    digits: list[np.ndarray] = []
    for k, prime in enumerate(primes):
        digit = remainders[k]
        for before, earlier in zip(digits, primes):
            inverse = pow(earlier, -1, prime)
            inverse -= prime if inverse > prime // 2 else 0
            digit = _balance((digit - before) * np.float32(inverse), prime)
        digits.append(digit)
    out = np.zeros(digits[0].shape, np.int64)
    for digit, prime in zip(reversed(digits), reversed(primes)):
        out *= prime
        out += digit.astype(np.int64)
    return out


def _first(scores: np.ndarray, fit: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the k best fitting scores of every row, ties to the left."""
    masked = np.where(fit, scores, _NONE)
    n = masked.shape[1]
    least = np.partition(masked, n - k, axis=1)[:, n - k, None] if n > k else np.full((len(masked), 1), _NONE)
    above, equal = masked > least, fit & (masked == least)
    return np.nonzero(above | equal & (np.cumsum(equal, axis=1) <= k - above.sum(axis=1, keepdims=True)))


def _scored(row: dict, primes: list[int]) -> tuple[dict, np.ndarray]:
    """The numbers of a pair of blocks, candidates in the order of their ids, and the scores."""
    data = {name: np.frombuffer(value, np.int64) for name, value in row.items() if name not in ("part", "size")}
    order = np.argsort(data["vec_id"], kind="stable")
    v = data["v"].reshape(len(order), -1)[order]
    data |= {"vec_id": data["vec_id"][order], "label": data["label"][order]}
    return data, exact_products(data["a_v"].reshape(len(data["a_vec_id"]), -1), v, primes)


def _share(percent: int, score: np.ndarray, up: bool) -> np.ndarray:
    """``percent`` hundredths of scores, rounded, without leaving the range of a long."""
    return score // 100 * percent + (score % 100 * percent + (99 if up else 0)) // 100


def mine_hard_negatives(
    anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100
) -> DataFrame:
    """Hard negatives of every anchor and each of its best positives.

    Both sides come from ``whole_vectors``. An anchor's positives are the rows of its label
    with the highest inner products; a positive's negatives are the highest-scoring rows
    of other labels with ``low`` to ``high`` hundredths of the positive's score. Ties go
    to the smaller id, and an anchor's own id is never its partner. An anchor with fewer
    partners gets those there are, so without any it has no row. Vectors meet only
    vectors of their length. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    spark = rows.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    rows = rows.checkpoint()
    n, longest = rows.agg(F.count(F.lit(1)), F.max(_squared_length())).first()
    parts = max(1, -(-n // PART_ROWS))
    most = max(longest or 0.0, anchors.agg(F.max(_squared_length())).first()[0] or 0.0)
    primes, product = [], 1
    while product <= 2 * int(most * 1.001) + 2:
        primes.append(PRIMES[len(primes)])
        product *= primes[-1]
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts))).repartition(parts, "part")
    blocks = _pack(dealt, CANDIDATES_PER_BLOCK).checkpoint()

    def meet(anchors: DataFrame) -> DataFrame:
        """Every block of anchors beside every block of rows as long."""
        spread = -(-n // (PART_ROWS * 16)) or 1
        packed = _pack(anchors.withColumn("part", F.lit(0).cast("long")).repartition(spread, "vec_id"), ANCHORS_PER_BLOCK, "a_")
        copies = packed.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
        return blocks.join(copies, ["part", "size"])

    def best_positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            of, scores = _scored(row, primes)
            fit = (of["a_label"][:, None] == of["label"]) & (of["a_vec_id"][:, None] != of["vec_id"])
            a, b = _first(scores, fit, positives)
            found = {"anchor_id": of["a_vec_id"][a], "positive_id": of["vec_id"][b], "score": scores[a, b]}
            yield pa.RecordBatch.from_pydict(found)

    found = meet(anchors).mapInArrow(best_positives, "anchor_id long, positive_id long, score long")
    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    found = found.withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= positives)
    chosen = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("place", "positive_id", "score"))).alias("p"))
    # Every anchor gets as many places; those without a positive hold the least number.
    filled = [
        F.array(*(F.coalesce(F.get(F.col(f"p.{name}"), F.lit(i)), F.lit(_NONE)) for i in range(positives))).alias(name)
        for name in ("positive_id", "score")
    ]
    wanted = anchors.join(chosen, "vec_id").select("vec_id", "label", "v", *filled)

    def best_negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            of, scores = _scored(row, primes)
            others = (of["a_label"][:, None] != of["label"]) & (of["a_vec_id"][:, None] != of["vec_id"])
            ids, tops = (of[name].reshape(-1, positives) for name in ("a_positive_id", "a_score"))
            for place in range(positives):
                top = tops[:, place, None]
                fit = others & (top > _NONE) & (scores >= _share(low, top, up=True)) & (scores <= _share(high, top, up=False))
                a, b = _first(scores, fit, negatives)
                found = {"anchor_id": of["a_vec_id"][a], "positive_id": ids[a, place], "negative_id": of["vec_id"][b]}
                yield pa.RecordBatch.from_pydict(found | {"positive_score": top[a, 0], "negative_score": scores[a, b]})

    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    found = meet(wanted.checkpoint()).mapInArrow(best_negatives, schema)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
