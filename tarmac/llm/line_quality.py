"""Document quality from line labels.

A linear-chain conditional random field labels every line good or bad from the line's
own form, its neighbours' form and its neighbours' labels. Forward-backward gives each
line's probability of being good; their mean, weighted by length, is the document's.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarmac.llm.workers import ship_package

_SYMBOLS = re.compile(r"[^\w\s.,;:'\"()?-]")
_DIGITS = re.compile(r"\d")
STEPS, RATE, PENALTY = 150, 0.1, 1e-3


class QualityModel(NamedTuple):
    weights: np.ndarray
    #: Log potentials from one line's label (row) to the next one's.
    moves: np.ndarray


def _form(line: str, copies: int) -> list[float]:
    words = line.split()
    n, size = len(words), max(1, len(line))
    symbols = len(_SYMBOLS.findall(line))
    return [
        1.0,
        np.log1p(n) / 5,
        min(len(line) / max(1, n), 30) / 10,
        sum(map(str.isupper, words)) / max(1, n),
        symbols / size * 5,
        float(symbols > 2),
        len(_DIGITS.findall(line)) / size,
        1 - len(set(words)) / max(1, n),
        float(copies > 1),
        float(line.rstrip()[-1:] in tuple(".!?")),
    ]


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features and lengths of a text's non-blank lines; an empty text is one empty line."""
    lines = [line for line in (text or "").split("\n") if line.strip()] or [""]
    copies = Counter(lines)
    own = np.array([_form(line, copies[line]) for line in lines])
    around = np.zeros_like(own)
    around[1:] += own[:-1] / 2
    around[:-1] += own[1:] / 2
    return np.hstack([own, around]), np.array([len(line) + 1.0 for line in lines])


def _marginals(unary: list[np.ndarray], moves: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Each line's probability of being good, and the expected number of moves between labels."""
    order = np.argsort([-len(u) for u in unary], kind="stable")
    lengths = np.array([len(unary[i]) for i in order])
    starts = np.cumsum(lengths) - lengths
    flat = np.zeros((lengths.sum(), 2))
    flat[:, 1] = np.concatenate([unary[i] for i in order])
    local = np.exp(flat - flat.max(axis=1, keepdims=True))
    go = np.exp(moves - moves.max())
    # All texts advance together, the longest first; those that have ended drop off the end.
    forward, backward = np.empty_like(local), np.ones_like(local)
    active = [int(np.searchsorted(-lengths, -t)) for t in range(lengths[0])]
    for t, n in enumerate(active):
        at = starts[:n] + t
        state = local[at] * (forward[at - 1] @ go if t else 1)
        forward[at] = state / state.sum(axis=1, keepdims=True)
    expected = np.zeros((2, 2))
    for t in range(lengths[0] - 1, 0, -1):
        at = starts[: active[t]] + t
        ahead = local[at] * backward[at]
        pair = forward[at - 1][:, :, None] * go * ahead[:, None, :]
        expected += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        behind = ahead @ go.T
        backward[at - 1] = behind / behind.sum(axis=1, keepdims=True)
    both = forward * backward
    good = both[:, 1] / both.sum(axis=1)
    out: list[np.ndarray] = [good] * len(unary)
    for i, start, length in zip(order, starts, lengths):
        out[i] = good[start : start + length]
    return out, expected


def fit(texts: list[tuple[str, int]]) -> QualityModel:
    """Maximise the likelihood of lines labelled as their document is: 1 for good, 0 for bad.

    Every document weighs the same. Without both labels no line tells anything.
    """
    features = [line_features(text)[0] for text, _ in texts]
    labels = np.array([label for _, label in texts])
    width = line_features("")[0].shape[1]
    parameters = np.zeros(width + 4)
    if len(set(labels.tolist())) < 2:
        return QualityModel(parameters[:width], parameters[width:].reshape(2, 2))
    lengths = np.array([len(x) for x in features])
    flat, truth = np.concatenate(features), np.repeat(labels, lengths)
    ends = np.cumsum(lengths)[:-1]
    seen = np.diag([(lengths - 1)[labels == label].sum() for label in (0, 1)])
    speed, size = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, STEPS + 1):
        weights, moves = parameters[:width], parameters[width:].reshape(2, 2)
        good, expected = _marginals(np.split(flat @ weights, ends), moves)
        slope = np.concatenate([(truth - np.concatenate(good)) @ flat, (seen - expected).ravel()]) / len(flat)
        slope -= PENALTY * parameters
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        parameters = parameters + RATE * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    return QualityModel(parameters[:width], parameters[width:].reshape(2, 2))


def quality(texts: list[str | None], model: QualityModel) -> np.ndarray:
    """Length-weighted mean probability of good lines, for each text."""
    if not texts:
        return np.zeros(0)
    found = [line_features(text) for text in texts]
    good, _ = _marginals([features @ model.weights for features, _ in found], model.moves)
    return np.array([np.average(g, weights=lengths) for g, (_, lengths) in zip(good, found)])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and a quality ``score`` from 0 to 1 for every row.

    A null or empty text is scored as one empty line. Repeated rows score alike.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = QualityModel(*shared.value)
        for whole in batches:
            for at in range(0, len(whole), 1_000):
                batch = whole.slice(at, 1_000)
                scores = pa.array(quality(batch.column(1).to_pylist(), known), pa.float64())
                yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
