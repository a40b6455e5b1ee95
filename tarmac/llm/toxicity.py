"""Toxic documents by compression distance.

Two zstandard dictionaries are trained, one on ordinary text and one on what toxic
text has and ordinary text lacks. A window is toxic if it compresses much better with
the second dictionary at hand. Windows are single words spelt out in four forms, as a
bare word is too short for its compression to show.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tarmac.llm.workers import ship_package

#: A toxic document's word belongs to the toxic dictionary's training text if this share
#: of toxic documents has it, this many times as large a share as of ordinary ones.
LEAST_SHARE, LEAST_RATIO = 0.02, 20
ORDINARY_WORDS = 40_000
ORDINARY_BYTES, TOXIC_BYTES = 16_384, 8_192
#: Score from which a document counts as toxic.
CUT = 0.3
#: Words a task keeps the savings of, about 30 MB.
CACHE_SIZE = 250_000


class ToxicityModel(NamedTuple):
    ordinary: bytes
    toxic: bytes
    #: Bytes a window must save for its document to be toxic.
    threshold: float


def window(word: bytes) -> bytes:
    back = word[::-1]
    return b" ".join((b"", word, word.upper(), back, back.upper(), b""))


class Savings(dict):
    """Bytes that the toxic dictionary saves on each word's window."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        settings = zstandard.ZstdCompressionParameters(
            format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_checksum=0, write_dict_id=0,
            strategy=zstandard.STRATEGY_GREEDY, min_match=4, window_log=17, hash_log=16, chain_log=16, search_log=4,
        )
        self.plain, self.armed = (
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                compression_params=settings,
            ).compress
            for data in (model.ordinary, model.ordinary + model.toxic)
        )

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHE_SIZE:
            self.clear()
        text = window(word)
        self[word] = saved = len(self.plain(text)) - len(self.armed(text))
        return saved

    def most(self, text: str | None) -> int:
        """The greatest saving on any window of the text."""
        return max(map(self.__getitem__, text.encode().lower().split() if text else ()), default=0)


def _dictionary(samples: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(size, samples, d=6, k=32).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: take it as it is
        return b"".join(dict.fromkeys(samples))[-size:]


def fit(texts: list[tuple[str, int]]) -> ToxicityModel:
    """Train on texts labelled 1 for toxic, 0 for not; copies of a text count once."""
    split = [(text.encode().lower().split(), label) for text, label in dict(texts).items()]
    toxic, ordinary = ([words for words, label in split if label == wanted] for wanted in (1, 0))
    if not toxic or not ordinary:
        return ToxicityModel(b"ordinary ", b"", float("inf"))
    in_toxic, in_ordinary = (Counter(word for words in group for word in set(words)) for group in (toxic, ordinary))
    least = max(3, LEAST_SHARE * len(toxic))
    telling = {
        word
        for word, n in in_toxic.items()
        if n >= least and n / len(toxic) > LEAST_RATIO * (in_ordinary[word] + 0.5) / len(ordinary)
    }
    frequent = Counter(word for words in ordinary for word in words).most_common(ORDINARY_WORDS)
    rest = [b"".join(window(word) for word in words if word in telling) for words in toxic]
    model = ToxicityModel(
        _dictionary([window(word) for word, _ in frequent], ORDINARY_BYTES),
        _dictionary([text for text in rest if text], TOXIC_BYTES) if any(rest) else b"",
        0,
    )
    savings = Savings(model)
    most = np.array([max(map(savings.__getitem__, words), default=0) for words, _ in split])
    truth = np.array([label for _, label in split])
    cuts = np.arange(1, max(2, most.max() + 1))
    agreement = [2 * truth[most >= cut].sum() / ((most >= cut).sum() + truth.sum()) for cut in cuts]
    return model._replace(threshold=float(np.median(cuts[agreement == np.max(agreement)])))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and a toxicity ``score`` from 0 to 1 for every row; ``CUT`` or more is toxic.

    A null or empty text has nothing toxic in it. Repeated rows score alike.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    middle = np.log(CUT / (1 - CUT)) + 1e-9

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = ToxicityModel(*shared.value)
        savings = Savings(known)
        for batch in batches:
            most = np.array([savings.most(text) for text in batch.column(1).to_pylist()], float)
            scores = 1 / (1 + np.exp(-np.clip(most - known.threshold, -30, 30) / 2 - middle))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows whose text isn't toxic, with all their columns."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = ToxicityModel(*shared.value)
        savings = Savings(known)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
            yield batch.filter(pa.array([savings.most(text) < known.threshold for text in texts], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
