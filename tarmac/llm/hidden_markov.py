"""A hidden Markov language model over words.

Latent states emit words. Baum-Welch trains on all training documents: tasks sum
expected counts over their part of the corpus, the sums meet in one small table a
round. In all rounds but the last, rare words share one symbol; the last round counts
every word of the corpus by state, in a distributed table. The scaled forward recursion
then gives the exact likelihood of every whole text.

States emit a word at a *ratio* to its plain probability, which add-one counts give. With
``e`` expected occurrences in a state that holds the share ``a`` of all tokens, and ``c``
occurrences in all, the ratio is ``(e / a + 1) / (c + 1)``; for an unseen word it is 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.shingles import word_hashes
from tarmac.llm.workers import ship_package
from tarmac.session import checkpoint_root, scratch_dir

#: Byte-sized shares of eight states fit into one 64-bit number.
STATES, ROUNDS = 8, 6
#: Words with a symbol of their own in every round.
SYMBOLS = 20_000
#: Words whose counts are broadcast, 12 MB; the others are joined.
TABLE = 500_000
#: Training cuts texts into runs of this many words.
RUN = 256
#: Tokens worked on at once, or one text if it is longer.
SLICE = 250_000
#: The end of a text counts as a word.
END = np.uint64(1)


def _tokens(text: str | None) -> np.ndarray:
    return np.append(word_hashes(text), END)


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (a hash) and its count ``c`` over all texts, ends included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_tokens(text) for text in batch.column(0).to_pylist()]
            if found:
                words, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "c"])

    return texts.select("text").mapInArrow(run, "word long, c long").groupBy("word").agg(F.sum("c").alias("c"))


def _by_time(begin: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequences side by side, the longest first: how many reach each step, and every step's places and sequences."""
    order = np.argsort(-lengths, kind="stable")
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max()), side="left")
    step = np.repeat(np.arange(len(active)), active)
    owner = order[np.arange(len(step)) - np.repeat(np.cumsum(active) - active, active)]
    return active, begin[owner] + step, owner


def _forward(local: np.ndarray, active: np.ndarray, start: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scaled forward probabilities, one line a state, and the scales; the sequences' likelihoods are their products."""
    forward, scale = np.empty_like(local), np.empty(local.shape[1], local.dtype)
    onward, at = np.ascontiguousarray(move.T), 0
    for t, n in enumerate(active.tolist()):
        now = (onward @ before[:, :n] if t else start) * local[:, at : at + n]
        total = now.sum(axis=0)
        now /= total
        forward[:, at : at + n], scale[at : at + n] = now, total
        before, at = now, at + n
    return forward, scale


def _posterior(local: np.ndarray, active: np.ndarray, start: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each place's probability of every state, and the expected moves between states."""
    places, scale = _forward(local, active, start, move)
    local = local / scale
    back, moves, end = np.ones((len(move), active[0]), local.dtype), np.zeros(move.shape), local.shape[1]
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = end - n
        ahead = local[:, at:end] * back[:, :n]
        if t:
            moves += places[:, at - active[t - 1] : at - active[t - 1] + n] @ ahead.T
        places[:, at:end] *= back[:, :n]
        back[:, :n] = move @ ahead
        end = at
    return places, moves * move


def _slices(lengths: np.ndarray) -> Iterator[slice]:
    """Runs of texts with about ``SLICE`` tokens."""
    part = np.cumsum(lengths) // SLICE
    cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(lengths)]
    yield from (slice(a, b) for a, b in zip(cuts, cuts[1:]) if b > a)


def _lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All elements of a column of lists, and each list's length."""
    return column.flatten().to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy())


def _training_runs(symbols: np.ndarray, lengths: np.ndarray, model: tuple) -> Iterator[tuple]:
    """Places, state probabilities, moves and starts of all texts, cut into runs."""
    start, usual, move, ratio = model
    ends = np.cumsum(lengths)
    for part in _slices(lengths):
        size, first = lengths[part], (ends - lengths)[part]
        runs = -(-size // RUN)
        number = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
        begin = np.repeat(first, runs) + number * RUN
        length = np.minimum(RUN, np.repeat(first + size, runs) - begin)
        active, places, owner = _by_time(begin, length)
        local = np.take(ratio, np.minimum(symbols[places], ratio.shape[1] - 1), axis=1)
        # Only a text's first run starts it; the others begin in any state.
        opening = number[owner[: active[0]]] == 0
        found, moves = _posterior(local, active, np.where(opening, start[:, None], usual[:, None]), move)
        yield places, found, moves, found[:, : active[0]][:, opening].sum(axis=1)


def _ratios(c: np.ndarray, packed: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """Ratios of words that occur ``c`` times, one line a word, from their packed shares of states."""
    shares = packed.astype("<i8").view(np.uint8).reshape(-1, STATES)
    return ((c[:, None] * shares / (255 * usual) + 1) / (c[:, None] + 1)).astype(np.float32)


def score_texts(docs: DataFrame, held_out) -> DataFrame:
    """Log10 probabilities of every row's whole text under the model and under word counts alone.

    ``held_out`` is a column expression; rows where it holds don't train. Words are
    separated by ASCII white space, with A-Z in lower case, and each text ends with an end
    token, the only one of a null or empty text. Returned are ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` with add-one smoothed counts, and the model's ``score``. Repeated rows
    are scored each; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    folder = scratch_dir(spark, "language-model")
    rows = docs.select("doc_id", held_out.alias("held_out"), "text")
    count_words(rows.where(~F.col("held_out"))).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    size = counts.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    whole = size.n + size.v + 1

    # The table holds all words above some count: eighths of powers of two, from the top, as far as they fit.
    level = F.floor(8 * F.log2("c"))
    least, room = float("inf"), TABLE
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            break
        least = row.level
    frequent = counts.where(level >= F.lit(least)).toPandas().sort_values(["c", "word"], ascending=[False, True])
    words, times = frequent["word"].to_numpy(np.int64), frequent["c"].to_numpy(np.int64)
    known, own = len(words), min(SYMBOLS, len(words))
    by_hash = np.argsort(words.view(np.uint64))
    table = spark.sparkContext.broadcast((words.view(np.uint64)[by_hash], by_hash.astype(np.int32)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_words, symbol = table.value
        for whole_batch in batches:
            for at in range(0, len(whole_batch), 1_000):
                batch = whole_batch.slice(at, 1_000)
                texts = [_tokens(text) for text in batch.column(3).to_pylist()]
                flat, ends = np.concatenate(texts), np.cumsum([0, *map(len, texts)])
                symbols = np.full(len(flat), known, np.int32)
                if known:
                    place = np.minimum(np.searchsorted(sorted_words, flat), known - 1)
                    symbols = np.where(sorted_words[place] == flat, symbol[place], symbols)
                other = symbols == known
                others = np.append(0, np.cumsum(other))[ends]
                yield pa.RecordBatch.from_arrays(
                    [
                        *batch.columns[:3],
                        pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(symbols)),
                        pa.ListArray.from_arrays(pa.array(others.astype(np.int32)), pa.array(flat[other].view(np.int64))),
                    ],
                    ["row", "doc_id", "held_out", "symbols", "others"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    shape = f"row long, doc_id {kind}, held_out boolean, symbols array<int>, others array<long>"
    numbered = rows.select(F.monotonically_increasing_id().alias("row"), "*")
    numbered.mapInArrow(encode, shape).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    training = texts.where(~F.col("held_out"))

    # Start near the plain word counts, each state off them in its own way; states tend to last.
    ratio = np.random.RandomState(1).gamma(2.0, 0.5, size=(STATES, own + 1))
    move = np.full((STATES, STATES), 0.05 / (STATES - 1)) + np.eye(STATES) * (0.95 - 0.05 / (STATES - 1))
    start = usual = np.full(STATES, 1 / STATES)
    c = np.append(times[:own], size.n - times[:own].sum())
    kinds = np.append(np.ones(own), size.v - own + 1)  # last: all words without a symbol, and the unseen one

    def share_model():
        return spark.sparkContext.broadcast(tuple(part.astype(np.float32) for part in (start, usual, move, ratio)))

    columns = [f"s{k}" for k in range(STATES)]
    for _ in range(ROUNDS - 1 if size.n else 0):

        def expect(batches: Iterator[pa.RecordBatch], model=share_model()) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((1 + STATES + own + 1, STATES))
            for batch in batches:
                symbols, lengths = _lists(batch.column(0))
                for places, found, moves, starts in _training_runs(symbols, lengths, model.value):
                    sums[0] += starts
                    sums[1 : 1 + STATES] += moves
                    here = np.minimum(symbols[places], own)
                    for k in range(STATES):
                        sums[1 + STATES :, k] += np.bincount(here, found[k], own + 1)
            used = np.flatnonzero(sums.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(sums[used, k]) for k in range(STATES))], ["line", *columns])

        expected = training.select("symbols").mapInArrow(expect, "line long, " + ", ".join(f"{s} double" for s in columns))
        summed = expected.groupBy("line").agg(*(F.sum(s).alias(s) for s in columns)).toPandas()
        sums = np.zeros((1 + STATES + own + 1, STATES))
        sums[summed["line"].to_numpy()] = summed[columns].to_numpy()
        start = (sums[0] + 1) / (sums[0] + 1).sum()
        move = (sums[1 : STATES + 1] + 1) / (sums[1 : STATES + 1] + 1).sum(axis=1, keepdims=True)
        emitted = sums[STATES + 1 :].T
        usual = (emitted.sum(axis=1) + 1) / (emitted.sum() + STATES)
        ratio = (emitted / usual[:, None] + kinds) / (c + kinds)

    def count_by_state(batches: Iterator[pa.RecordBatch], model=share_model()) -> Iterator[pa.RecordBatch]:
        sorted_words, symbol = table.value
        by_symbol = np.empty(known, np.uint64)
        by_symbol[symbol] = sorted_words
        for batch in batches:
            symbols, lengths = _lists(batch.column(0))
            hashes = np.empty(len(symbols), np.uint64)
            other = symbols == known
            hashes[~other], hashes[other] = by_symbol[symbols[~other]], _lists(batch.column(1))[0].view(np.uint64)
            for places, found, _, _ in _training_runs(symbols, lengths, model.value):
                here = hashes[places]
                order = np.argsort(here)
                first = np.flatnonzero(np.append(True, here[order][1:] != here[order][:-1]))
                sums = np.rint(255 * np.add.reduceat(found[:, order], first, axis=1)).astype(np.int64)
                arrays = [here[order][first].view(np.int64), np.diff(np.append(first, len(here))), *sums]
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], ["word", "c", *columns])

    shape = "word long, c long, " + ", ".join(f"{s} long" for s in columns)
    by_state = training.select("symbols", "others").mapInArrow(count_by_state, shape).groupBy("word")
    summed = by_state.agg(F.sum("c").alias("c"), *(F.sum(s).alias(s) for s in columns))
    total = sum(F.col(s) for s in columns)
    packed = [F.shiftleft(F.floor(255 * F.col(s) / total).cast("long"), 8 * k) for k, s in enumerate(columns)]
    summed.select("word", "c", sum(packed[1:], packed[0]).alias("states")).write.parquet(f"{folder}/words")
    trained = spark.read.parquet(f"{folder}/words")
    held = [F.sum(F.col("c") * F.shiftrightunsigned("states", 8 * k).bitwiseAND(255)) for k in range(STATES)]
    # The states' shares of all tokens, from the counts as they are stored, so that each state's words add up to 1.
    usual = np.maximum(np.array([float(n or 0) for n in trained.agg(*held).first()]) / (255 * max(size.n, 1)), 1e-9)
    mine = trained.where(F.col("c") >= (int(times[-1]) if known else 1)).toPandas().set_index("word").reindex(words)
    own_counts = spark.sparkContext.broadcast((times, mine["states"].to_numpy(np.int64)))
    model = share_model()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, _, move, _ = model.value
        times, states = own_counts.value
        ratio = np.vstack([_ratios(times, states, usual), np.ones((1, STATES), np.float32)])
        plain = np.append(times, 0)
        for batch in batches:
            symbols, lengths = _lists(batch.column(2))
            others, missing = _lists(batch.column(3))
            begin, other_begin = np.cumsum(lengths) - lengths, np.cumsum(missing) - missing
            rare = batch.column(4)
            for part in _slices(lengths):
                size_here, first = lengths[part], begin[part.start]
                flat = symbols[first : first + size_here.sum()]
                local, c = ratio[flat], plain[flat]
                at = np.flatnonzero(flat == known)
                done = 0
                for i in range(part.start, part.stop):
                    n = missing[i]
                    if n and rare[i].is_valid:
                        found = rare[i].values
                        word, times_here, states_here = (found.field(k).to_numpy() for k in range(3))
                        order = np.argsort(word)
                        wanted = others[other_begin[i] : other_begin[i] + n]
                        place = order[np.minimum(np.searchsorted(word, wanted, sorter=order), len(word) - 1)]
                        seen = word[place] == wanted
                        here = at[done : done + n][seen]
                        c[here] = times_here[place[seen]]
                        local[here] = _ratios(times_here, states_here, usual)[place[seen]]
                    done += n
                active, places, owner = _by_time(begin[part] - first, size_here)
                _, scale = _forward(np.ascontiguousarray(local[places].T), active, start[:, None], move)
                base = np.add.reduceat(np.log10((c + 1) / whole), begin[part] - first)
                gain = np.bincount(owner, np.log10(scale.astype(float)), len(size_here))
                seen = np.add.reduceat((c > 0).astype(np.int64), begin[part] - first)
                rows = batch.slice(part.start, part.stop - part.start)
                arrays = [*rows.columns[:2], *map(pa.array, (size_here.astype(np.int64), seen, base, base + gain))]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    # Words beyond the broadcast table: none of them is frequent in training, and unseen ones find no partner.
    pairs = texts.select("row", F.explode(F.array_distinct("others")).alias("word"))
    rare = pairs.join(trained, "word").groupBy("row").agg(F.collect_list(F.struct("word", "c", "states")).alias("rare"))
    shape = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    scored = texts.join(rare, "row", "left").select("doc_id", "held_out", "symbols", "others", "rare").mapInArrow(score, shape)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(size.n).cast("long").alias("train_tokens"), "base_score", "score")
