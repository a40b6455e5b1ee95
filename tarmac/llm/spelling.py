"""Groups of words that are spelling variants of each other.

Letters are hashed to a few symbols, so that a word has few reduced neighbours. All
reduced words one edit away are generated as hashes and joined with the reduced
vocabulary; the words behind two neighbouring reduced words are then compared as
written. An edit of a letter changes at most one symbol, so no near pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.shingles import mix
from tarmac.llm.workers import ship_package
from tarmac.session import checkpoint_root, scratch_dir

LETTERS = "a-zÀ-ÿ"
SYMBOLS = 6
_RANDOM = np.random.RandomState(4_001)
#: Symbol of every code point up to U+00FF, and a number for every symbol.
_SYMBOL_OF = (mix(np.arange(256, dtype=np.uint64)) % np.uint64(SYMBOLS)).astype(np.int64)
_VALUES = _RANDOM.randint(1, 2**63, SYMBOLS).astype(np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 2**64))
#: Letters hashed together, so that the arrays stay small.
_CHUNK = 65_536


def letter_words(docs: DataFrame, least_length: int = 7) -> DataFrame:
    """``doc_id`` and ``word`` of every run of at least ``least_length`` letters in the texts, A-Z lower-cased."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all(F.translate("text", upper, upper.lower()), F.lit(f"[{LETTERS}]{{{least_length},}}+"), 0)
    return docs.select("doc_id", F.explode(runs).alias("word"))


def _slices(words: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of words with about ``_CHUNK`` letters each."""
    ends = np.cumsum([len(word) for word in words.to_pylist()])
    start = 0
    while start < len(words):
        taken = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, taken + _CHUNK, side="right")))
        yield start, end
        start = end


class _Reduced:
    """Reduced forms of some words as flat arrays; their hashes are polynomials of the symbols."""

    def __init__(self, words: list[str]):
        self.length = np.array([len(word) for word in words])
        self.start = np.cumsum(self.length) - self.length
        self.symbol = _SYMBOL_OF[np.frombuffer("".join(words).encode("latin-1"), np.uint8)]
        self.word = np.repeat(np.arange(len(words)), self.length)
        powers = np.full(int(self.length.max()) + 1, _BASE, np.uint64)
        powers[0] = 1
        self.power = np.cumprod(powers, dtype=np.uint64)[np.arange(len(self.symbol)) - self.start[self.word]]
        terms = _VALUES[self.symbol] * self.power
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        self.before = sums[:-1] - sums[self.start][self.word]
        self.total = sums[self.start + self.length] - sums[self.start]
        self.after = self.total[self.word] - self.before - terms

    def hashes(self) -> np.ndarray:
        return _finish(self.total, self.length)

    def neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """``(word, hash)`` of every reduced word with one symbol less, or with a smaller symbol in one place.

        Longer words and greater symbols meet their pairs from the other side.
        """
        # Deleting any symbol of a run of equal ones gives the same word.
        first = np.ones(len(self.symbol), bool)
        first[1:] = (self.symbol[1:] != self.symbol[:-1]) | (self.word[1:] != self.word[:-1])
        of = [self.word[first]]
        found = [_finish(self.before[first] + self.after[first] * _INVERSE, self.length[self.word[first]] - 1)]
        for symbol in range(SYMBOLS - 1):
            greater = self.symbol > symbol
            change = (_VALUES[symbol] - _VALUES[self.symbol[greater]]) * self.power[greater]
            of.append(self.word[greater])
            found.append(_finish(self.total[of[-1]] + change, self.length[of[-1]]))
        return np.concatenate(of), np.concatenate(found)


def _finish(polynomial: np.ndarray, length: np.ndarray) -> np.ndarray:
    return mix(polynomial + length.astype(np.uint64) * np.uint64(_BASE)).view(np.int64)


def _reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in _slices(batch.column(0)):
            part = batch.slice(start, end - start)
            hashes = _Reduced(part.column(0).to_pylist()).hashes()
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(hashes)], ["word", "n", "reduced"])


def _expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in _slices(batch.column(0)):
            part = batch.slice(start, end - start)
            of, found = _Reduced(part.column(0).to_pylist()).neighbours()
            yield pa.RecordBatch.from_arrays([part.column(1).take(pa.array(of)), pa.array(found)], ["reduced", "neighbour"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of words that differ by one inserted, deleted or replaced letter, each pair once.

    ``vocabulary`` has distinct ``word``, their counts ``n`` and hashes ``reduced``; the
    result carries the counts as ``n_a`` and ``n_b``.
    """
    forms = vocabulary.groupBy("reduced").agg(F.min("word").alias("word"))
    around = forms.select("word", "reduced").mapInArrow(_expand, "reduced long, neighbour long")
    known = vocabulary.select(F.col("reduced").alias("neighbour")).distinct()
    met = around.join(known, "neighbour", "left_semi").select(F.col("reduced").alias("x"), F.col("neighbour").alias("y"))
    a = vocabulary.select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.col("reduced").alias("x"))
    b = vocabulary.select(F.col("word").alias("b"), F.col("n").alias("n_b"), F.col("reduced").alias("y"))
    one_edit = F.levenshtein("a", "b", 1) == 1
    apart = met.join(a, "x").join(b, "y").where(one_edit)
    same = a.join(b, F.col("x") == F.col("y")).where((F.col("a") < F.col("b")) & one_edit)
    return apart.select("a", "n_a", "b", "n_b").union(same.select("a", "n_a", "b", "n_b"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the last form reached from it; a form is ten times as frequent, so chains are short."""
    while True:
        ahead = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = forms.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        forms = moved.select("word", "root")
        if moved.where("next is not null").isEmpty():
            return forms


def spelling_variants(words: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every frequent enough word.

    ``words`` has one row an occurrence, of letters up to U+00FF as ``letter_words`` gives them.
    ``n_near`` counts the words one edit away. ``form`` is the most frequent of them
    (ties: the first in code-point order) if it is at least ``ratio`` times as frequent
    as the word, else null; ``root`` is where following forms ends. Null words and those
    of fewer than ``least_length`` letters or ``least_count`` occurrences take no part.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variant")
    spark = words.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    folder = scratch_dir(spark, "spelling")
    counts = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts.where(F.col("n") >= least_count).mapInArrow(_reduce, "word string, n long, reduced long").write.parquet(f"{folder}/vocabulary")
    vocabulary = spark.read.parquet(f"{folder}/vocabulary")
    pairs = near_words(vocabulary)
    sides = (F.struct(F.col(x).alias("word"), F.struct((-F.col(f"n_{y}")).alias("n"), F.col(y).alias("word")).alias("near")) for x, y in ("ab", "ba"))
    both = pairs.select(F.explode(F.array(*sides)).alias("side")).select("side.*")
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min("near").alias("near"))
    joined = vocabulary.drop("reduced").join(best, "word", "left")
    chosen = -F.col("near.n") >= ratio * F.col("n")
    joined.select(
        "word",
        F.when(chosen, F.col("near.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(chosen, -F.col("near.n")).alias("form_n"),
    ).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    roots = _roots(forms.where("form is not null").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
