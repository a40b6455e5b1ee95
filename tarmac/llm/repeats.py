"""Removal of long passages that occur more than once in a corpus.

Every window of the least length is assigned to a bucket by the smallest hash of the
short strings inside it, so equal windows meet in one bucket. Neighbouring windows of
a bucket travel as one segment. Segments that occur several times are repeated as a
whole; where different segments share a bucket, an enhanced suffix array over them is
scanned with a stack for intervals of common prefixes whose occurrences differ on the
left: the maximal repeats, each with all its occurrences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.shingles import mix
from tarmac.llm.workers import ship_package, slices
from tarmac.session import checkpoint_root, scratch_dir

#: Length of the strings whose hashes choose the bucket.
GRAM = 64
#: Windows that may share a segment.
LONGEST_RUN = 512
#: Different segments up to which a bucket is one suffix array; larger ones are split by window.
BUCKET_SEGMENTS = 1_024
#: Bytes of segments sorted together.
BLOCK_BYTES = 1 << 19
#: Bytes of texts that a task works on at a time.
SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)


class WindowHashes:
    """Hashes of any substring of a text, from one pass over it."""

    def __init__(self, text: bytes):
        data = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
        powers = np.full(len(data), _BASE, np.uint64)
        np.cumprod(powers, out=powers)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * powers, out=self.sums[1:])
        self.back = np.full(len(data), _INVERSE, np.uint64)
        np.cumprod(self.back, out=self.back)

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start])

    def all(self, size: int) -> np.ndarray:
        n = len(self.sums) - size
        return self.of(slice(0, n), slice(size, size + n))


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbouring values."""
    reach = 1
    while 2 * reach <= size:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (size - reach)], values[size - reach :])


def segments_of(text: bytes, least: int) -> tuple[np.ndarray, ...]:
    """Buckets, content hashes, starts and numbers of windows of a text's segments.

    Last comes whether a segment may repeat itself: whether its smallest hash comes
    twice, as in a line that is copied over and over.
    """
    hashes = WindowHashes(text)
    grams, span = hashes.all(GRAM), least - GRAM + 1
    buckets = sliding_minimum(grams, span)
    starts = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
    lengths = np.diff(np.append(starts, len(buckets)))
    if lengths.max() > LONGEST_RUN:
        pieces = -(-lengths // LONGEST_RUN)
        within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(starts, pieces) + within * LONGEST_RUN
        lengths = np.diff(np.append(starts, len(buckets)))
    # A hash is the smallest of some window if it equals the greatest minimum around it.
    edge = np.zeros(span - 1, np.uint64)
    around = ~sliding_minimum(~np.concatenate([edge, buckets, edge]), span)
    smallest = np.flatnonzero(grams == around)
    twice = np.flatnonzero(grams[smallest[1:]] == grams[smallest[:-1]])
    first, second = smallest[twice], np.append(smallest[twice + 1], len(text))
    itself = second[np.searchsorted(first, starts)] < starts + lengths + span - 1
    return buckets[starts], hashes.of(starts, starts + lengths + least - 1), starts, lengths, itself


class MaximalRepeats(NamedTuple):
    """Occurrences in suffix order, and the repeats as intervals of them.

    The repeat ``(length, begin, end)`` occurs at ``offset[i]`` of segment ``segment[i]``
    for every ``i`` from ``begin`` to before ``end``. Repeats within repeats share
    occurrences, so listing intervals keeps the result as small as the text.
    """

    segment: np.ndarray
    offset: np.ndarray
    intervals: list[tuple[int, int, int]]


def maximal_repeats(segments: list[bytes], least: int) -> MaximalRepeats:
    """Repeats of ``least`` bytes or more that no common byte on the left or right extends.

    A repeat that reaches a segment's start counts as maximal there.
    """
    sizes = np.array([len(s) for s in segments])
    width = int(sizes.max()) + 8
    data = np.zeros((len(segments), width), np.uint8)
    for row, segment in zip(data, segments):
        row[: len(segment)] = np.frombuffer(segment, np.uint8)
    n = data.size
    flat = np.append(data.ravel(), np.zeros(8, np.uint8))
    column = np.tile(np.arange(width), len(segments))
    room = np.repeat(sizes, width) - column

    def ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(keys)
        steps = keys[order]
        rank = np.empty(n, np.int32)
        rank[order] = np.cumsum(np.append(1, steps[1:] != steps[:-1]))
        return order, rank

    # Ranks of the first 8 bytes, then of twice as many each time.
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | flat[i : i + n]
    key[room <= 0] = 0
    order, rank = ranked(key)
    levels, depth = [(8, rank)], 8
    while depth < width:
        further = np.zeros(n, np.int64)
        further[: n - depth] = rank[depth:]
        further[column + depth >= width] = 0
        order, rank = ranked(rank.astype(np.int64) * (n + 1) + further)
        depth *= 2
        levels.append((depth, rank))

    # Suffixes long enough, in order, and the common prefix of each with the one before.
    order = order[room[order] >= least]
    a, b = order[:-1].copy(), order[1:].copy()
    common = np.zeros(len(a), np.int64)
    for depth, rank in reversed(levels):
        inside = (column[order[:-1]] + common + depth <= width) & (column[order[1:]] + common + depth <= width)
        same = inside & (rank[np.minimum(a, n - 1)] == rank[np.minimum(b, n - 1)])
        common += same * depth
        a, b = a + same * depth, b + same * depth
    for i in range(7):
        same = (flat[np.minimum(a, n)] == flat[np.minimum(b, n)]) & (common % 8 == i)
        common, a, b = common + same, a + same, b + same
    common = np.minimum(common, np.minimum(room[order[:-1]], room[order[1:]]))

    # Byte to the left; each segment's start is unlike all others.
    left = np.where(column[order] > 0, flat[order - 1], 256 + order)
    changes = np.cumsum(np.append(0, left[1:] != left[:-1])[: len(order)]).tolist()
    intervals = []
    stack: list[tuple[int, int]] = []
    common[common < least] = 0
    for i, length in enumerate([*common.tolist(), 0][: len(order)]):
        begin = i
        while stack and stack[-1][0] > length:
            deep, begin = stack.pop()
            if changes[i] > changes[begin]:
                intervals.append((deep, begin, i + 1))
        if length and (not stack or stack[-1][0] < length):
            stack.append((length, begin))
    return MaximalRepeats(order // width, order % width, intervals)


def covered(repeats: MaximalRepeats) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segments, starts and ends of the maximal stretches that the repeats cover."""
    longest = np.zeros(len(repeats.offset), np.int64)
    for length, begin, end in repeats.intervals:
        np.maximum(longest[begin:end], length, out=longest[begin:end])
    at = np.flatnonzero(longest)
    at = at[np.lexsort((repeats.offset[at], repeats.segment[at]))]
    # Segments lie far apart on one line, so that one running maximum serves all.
    segment, start = repeats.segment[at], repeats.offset[at]
    far = segment << 32
    reach = np.maximum.accumulate(far + start + longest[at]) if len(at) else at
    new = np.append(True, (far + start)[1:] > reach[:-1])[: len(at)]
    last = np.append(new[1:], True)[: len(at)]
    return segment[new], start[new], (reach - far)[last]


def _repeated_spans(least: int):
    """Spans of segments that also occur elsewhere, from segments sorted by bucket."""

    def block(rows: list[dict]) -> pa.RecordBatch:
        segment, start, end = covered(maximal_repeats([row["data"] for row in rows], least))
        texts = pa.array([rows[i]["text_id"] for i in segment.tolist()], pa.binary())
        before = np.array([row["start"] for row in rows])[segment]
        return pa.RecordBatch.from_arrays([texts, pa.array(before + start), pa.array(before + end)], ["text_id", "from", "to"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        size = 0
        for batch in batches:
            for row in batch.to_pylist():
                if size >= BLOCK_BYTES and row["bucket"] != rows[-1]["bucket"]:
                    yield block(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row["data"])
        if rows:
            yield block(rows)

    return run


def _split_windows(least: int):
    """Window hashes of segments in a large bucket, dealt out by their value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                hashes = WindowHashes(row["data"]).all(least)
                part = (hashes % np.uint64(row["parts"])).astype(np.int64)
                for p in np.unique(part).tolist():
                    at = np.flatnonzero(part == p)
                    out.append({k: row[k] for k in ("bucket", "text_id", "start")} | {"part": p, "at": at, "hashes": hashes[at].view(np.int64)})
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    number, numbers = pa.int64(), pa.list_(pa.int64())
    schema = pa.schema(
        [("bucket", number), ("part", number), ("text_id", pa.binary()), ("start", number), ("at", numbers), ("hashes", numbers)]
    )
    return run


def _repeated_windows(least: int):
    """Spans of windows whose hash comes twice in a part of a large bucket."""

    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        at, hashes = (group[c].combine_chunks() for c in ("at", "hashes"))
        owner = np.repeat(np.arange(len(group)), np.diff(at.offsets.to_numpy()))
        _, which, times = np.unique(hashes.flatten().to_numpy(), return_inverse=True, return_counts=True)
        again = times[which] > 1
        owner, start = owner[again], group["start"].to_numpy()[owner[again]] + at.flatten().to_numpy()[again]
        # One span for windows that overlap.
        new = np.append(True, (owner[1:] != owner[:-1]) | (start[1:] > start[:-1] + least))[: len(start)]
        last = np.append(new[1:], True)[: len(start)]
        ids = group["text_id"].combine_chunks().take(pa.array(owner[new]))
        return pa.table([ids, pa.array(start[new]), pa.array(start[last] + least)], ["text_id", "from", "to"])

    return run


def remove_repeats(docs: DataFrame, least: int = 400) -> DataFrame:
    """``n_bytes``, removed ``spans`` and ``kept`` bytes of every text, beside its ``row``'s other columns.

    Removed is each byte covered by a string of ``least`` bytes (more than 64) that
    also starts anywhere else, in the same text or another row. Spans are maximal, as
    start and end in the text's UTF-8 bytes. A null text counts as empty; repeated
    rows are repeats of each other.
    """
    if least <= GRAM:
        raise ValueError(f"passages must be longer than {GRAM} bytes")
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    folder = scratch_dir(spark, "repeats")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0, SLICE_BYTES):
            rows = []
            for text in batch.column(0).to_pylist():
                buckets, hashes, starts, lengths, itself = segments_of(text, least)
                rows.append(
                    {
                        "text_id": hashlib.md5(text, usedforsecurity=False).digest(),
                        "segments": pa.StructArray.from_arrays(
                            [pa.array(x) for x in (buckets.view(np.int64), hashes.view(np.int64), starts, lengths, itself)],
                            ["bucket", "content", "start", "windows", "itself"],
                        ),
                    }
                )
            offsets = np.concatenate([[0], np.cumsum([len(row["segments"]) for row in rows])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(offsets, pa.concat_arrays([row["segments"] for row in rows]))
            yield pa.RecordBatch.from_arrays([pa.array([row["text_id"] for row in rows], pa.binary()), lists], ["text_id", "segments"])

    row = F.struct(*(F.col(f"`{name}`") for name in docs.columns if name != "text"))
    texts = docs.select(row.alias("row"), F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    named = texts.withColumn("text_id", F.unhex(F.md5("data")))
    long = texts.where(F.length("data") >= least)
    shape = "text_id binary, segments array<struct<bucket:long,content:long,start:long,windows:long,itself:boolean>>"
    long.select("data").mapInArrow(cut, shape).write.parquet(f"{folder}/segments")
    segments = spark.read.parquet(f"{folder}/segments").select("text_id", F.inline("segments"))

    place = F.min(F.struct("text_id", "start", "windows")).alias("place")
    contents = segments.groupBy("bucket", "content").agg(F.count(F.lit(1)).alias("times"), F.max("itself").alias("itself"), place)
    different = contents.groupBy("bucket").agg(F.count(F.lit(1)).alias("different"))
    contents.join(different, "bucket").where("times > 1 or different > 1 or itself").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")

    # Segments that occur again as a whole.
    again = segments.join(shared.where("times > 1").select("bucket", "content"), ["bucket", "content"], "left_semi")
    whole = again.select("text_id", F.col("start").alias("from"), (F.col("start") + F.col("windows") + least - 1).alias("to"))

    # One copy of each different segment that shares its bucket with others or may repeat itself.
    wanted = shared.where("different > 1 or itself and times = 1").select("bucket", "different", "place.*")
    lists = wanted.groupBy("text_id").agg(F.collect_list(F.struct("bucket", "different", "start", "windows")).alias("wanted"))
    one_copy = named.drop("row").where(F.length("data") >= least).join(lists, "text_id").dropDuplicates(["text_id"])
    data = one_copy.select("text_id", "data", F.inline("wanted")).select(
        "bucket", "text_id", "start", "different", F.expr(f"substring(data, int(start + 1), int(windows + {least - 1}))").alias("data")
    )
    data.write.parquet(f"{folder}/compared")
    compared = spark.read.parquet(f"{folder}/compared")
    spans = "text_id binary, from long, to long"
    small = compared.where(F.col("different") <= BUCKET_SEGMENTS).drop("different")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partly = small.repartition(parts, "bucket").sortWithinPartitions("bucket").mapInArrow(_repeated_spans(least), spans)
    large = compared.where(F.col("different") > BUCKET_SEGMENTS)
    dealt = large.withColumn("parts", F.ceil(F.col("different") / BUCKET_SEGMENTS)).mapInArrow(
        _split_windows(least), "bucket long, part long, text_id binary, start long, at array<long>, hashes array<long>"
    )
    by_window = dealt.groupBy("bucket", "part").applyInArrow(_repeated_windows(least), spans)

    found = whole.union(partly).union(by_window).groupBy("text_id").agg(F.array_sort(F.collect_set(F.struct("from", "to"))).alias("found"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, SLICE_BYTES):
            spans, kept = [], []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                merged: list[dict] = []
                for span in found or ():
                    if merged and span["from"] <= merged[-1]["to"]:
                        merged[-1]["to"] = max(merged[-1]["to"], span["to"])
                    else:
                        merged.append(span)
                cuts = [0, *(edge for span in merged for edge in (span["from"], span["to"])), len(text)]
                spans.append(merged)
                kept.append(b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
            lengths = pa.array([len(text) for text in batch.column(1).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), lengths, pa.array(spans, span_type), pa.array(kept, pa.binary())],
                ["row", "n_bytes", "spans", "kept"],
            )

    kind = texts.schema["row"].dataType.simpleString()
    span_type = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
    return (
        named.join(found, "text_id", "left")
        .select("row", "data", "found")
        .mapInArrow(remove, f"row {kind}, n_bytes long, spans array<struct<from:long,to:long>>, kept binary")
    )


def digests(removed: DataFrame) -> DataFrame:
    """Bytes and spans removed from every document, and what is left: its SHA-256 and its text."""
    return removed.select(
        "row.doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        kept_text().alias("text"),
    )


def kept_text() -> Column:
    """What is left as text; a character that a span cuts in two goes as a whole."""
    text = F.col("kept").cast("string")
    return F.when(F.size("spans") == 0, text).otherwise(F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit("")))
