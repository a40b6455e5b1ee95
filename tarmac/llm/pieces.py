"""Sub-word encoding and decoding with a sentencepiece BPE model.

Pieces never hold a space after another character, so a text falls into words
(a run of spaces and what follows it) that merge independently. All new words of
a batch merge together in flat numpy arrays: each round finds every word's best
pair, merges it, closes the gaps, and drops words that have no pair left.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.repeats import sliding_minimum
from tarmac.llm.workers import ship_package

SPACE = "▁"
#: Words a worker keeps encoded before it starts afresh.
CACHE_SIZE = 500_000
#: Characters from which a word merges by itself.
LONG_WORD = 256
NONE = np.iinfo(np.int64).max
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6


class PieceModel:
    """Encodes and decodes like the sentencepiece library does with the same model."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as layout

        proto = layout.ModelProto.FromString(model)
        form = proto.normalizer_spec
        kinds = {piece.type for piece in proto.pieces}
        if (
            proto.trainer_spec.model_type != 2
            or form.precompiled_charsmap
            or form.remove_extra_whitespaces
            or not (form.add_dummy_prefix and form.escape_whitespaces and proto.trainer_spec.byte_fallback)
            or kinds - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}
        ):
            raise ValueError("only BPE models with byte fallback that leave texts as they are can be used")
        normal = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == _NORMAL}
        if any(SPACE in piece.lstrip(SPACE) for piece in normal):
            raise ValueError("a piece goes on past the end of a word")
        self.ids = normal
        self.bytes_at = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == _BYTE}
        self.surface = [
            bytes([int(p.piece[3:5], 16)])
            if p.type == _BYTE
            else {_UNKNOWN: proto.trainer_spec.unk_surface, _CONTROL: ""}.get(p.type, p.piece).replace(SPACE, " ").encode()
            for p in proto.pieces
        ]
        self.size = len(proto.pieces)
        order = sorted(normal.values(), key=lambda i: -proto.pieces[i].score)
        rank = np.full(self.size, NONE)
        rank[order] = np.arange(len(order))
        pairs = {}
        for piece, i in normal.items():
            for cut in range(1, len(piece)):
                left, right = normal.get(piece[:cut]), normal.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = i
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_piece = np.array([pairs[key] for key in self.pair_keys.tolist()], np.int64)
        self.pair_rank = rank[self.pair_piece]
        # A piece is settled if no pair that holds it ranks before it: then all its
        # occurrences in a word merge before anything that they give rise to.
        self.settled = np.ones(self.size, bool)
        for part in (self.pair_keys // self.size, self.pair_keys % self.size):
            self.settled[part[self.pair_rank < rank[part]]] = False
        self.longest = max(map(len, normal), default=1)
        self.cache: dict[str, bytes] = {}

    def merge_long(self, word: str) -> np.ndarray:
        """Like ``merge`` for one word of any length, in a number of rounds that doesn't grow with it.

        A pair merges if it comes first among all pairs around it. What merges before it
        farther away gives pieces that are too short to reach it, so it needn't wait for them.
        """
        chars = {c: self.ids.get(c, -1 - ord(c)) for c in set(word)}
        symbols = np.fromiter(map(chars.__getitem__, word), np.int64, len(word))
        reach = 2 * self.longest + 2
        while len(symbols) > 1:
            left, right = symbols[:-1], symbols[1:]
            key = np.where((left >= 0) & (right >= 0), left * self.size + right, -1)
            at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            open_pairs = np.flatnonzero(self.pair_keys[at] == key)
            if not len(open_pairs):
                break
            rank, piece, order = self.pair_rank[at[open_pairs]], self.pair_piece[at[open_pairs]], np.arange(len(open_pairs))
            around = np.full(len(key) + 2 * reach, NONE)
            around[open_pairs + reach] = rank
            due = rank == sliding_minimum(around, 2 * reach + 1)[open_pairs]
            # Of pairs that overlap, as in a row of equal characters, every second one merges,
            # once all before it in the row are due.
            run = np.maximum.accumulate(np.where(np.append(True, (np.diff(open_pairs) > 1) | (np.diff(rank) != 0)), order, 0))
            waiting = np.append(0, np.cumsum(~due))
            take = (waiting[1:] == waiting[run]) & ((order - run) % 2 == 0) & self.settled[piece]
            if not self.settled[piece[due]].all():
                # Other pieces merge one at a time: the leftmost of those around.
                around[open_pairs + reach] = rank * len(key) + open_pairs
                take |= around[open_pairs + reach] == sliding_minimum(around, 2 * reach + 1)[open_pairs]
            symbols[open_pairs[take]] = piece[take]
            symbols = np.delete(symbols, open_pairs[take] + 1)
        return symbols

    def merge(self, words: list[str]) -> list[np.ndarray]:
        """The pieces' ids of each word, -1 - code point for characters without a piece."""
        text = "".join(words)
        chars = {c: self.ids.get(c, -1 - ord(c)) for c in set(text)}
        symbols = np.fromiter(map(chars.__getitem__, text), np.int64, len(text))
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done_symbols, done_words = [], []
        while len(symbols):
            left, right = symbols[:-1], symbols[1:]
            key = np.where((word[:-1] == word[1:]) & (left >= 0) & (right >= 0), left * self.size + right, -1)
            at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            found = self.pair_keys[at] == key
            rank = np.append(np.where(found, self.pair_rank[at], NONE), NONE)
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(starts, len(word)))
            least = np.minimum.reduceat(rank, starts)
            best = np.flatnonzero((rank == np.repeat(least, sizes)) & (rank != NONE))
            # Of each word's best pairs the leftmost merges; further ones too if the piece
            # is settled, every second one where they overlap.
            piece = self.pair_piece[at[best]]
            first = np.append(True, word[best[1:]] != word[best[:-1]])[: len(best)]
            run = np.append(True, best[1:] != best[:-1] + 1)[: len(best)] | first
            in_run = np.arange(len(best)) - np.maximum.accumulate(np.where(run, np.arange(len(best)), 0))
            take = first | (self.settled[piece] & (in_run % 2 == 0))
            symbols[best[take]] = piece[take]
            keep = np.ones(len(symbols), bool)
            keep[best[take] + 1] = False
            active = np.repeat(least != NONE, sizes)
            done_symbols.append(symbols[~active])
            done_words.append(word[~active])
            symbols, word = symbols[keep & active], word[keep & active]
        if not done_symbols:
            return []
        flat, owner = np.concatenate(done_symbols), np.concatenate(done_words)
        flat = flat[np.argsort(owner, kind="stable")]
        return np.split(flat, np.cumsum(np.bincount(owner, minlength=len(words)))[:-1])

    def _learn(self, words: list[str]) -> None:
        if len(self.cache) + len(words) > CACHE_SIZE:
            self.cache = {}
        short, long = ([word for word in words if (len(word) > LONG_WORD) == wanted] for wanted in (False, True))
        for word, ids in chain(zip(short, self.merge(short)), zip(long, map(self.merge_long, long))):
            if len(ids) and ids.min() < 0:
                spelt = [[i] if i >= 0 else [self.bytes_at[b] for b in chr(-1 - i).encode()] for i in ids.tolist()]
                ids = np.array([i for part in spelt for i in part])
            self.cache[word] = ids.astype(np.int32).tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each whole text, without begin or end ids; none for an empty or null text."""
        split = [_WORDS((SPACE + text).replace(" ", SPACE)) if text else [] for text in texts]
        known = self.cache.keys()
        new = list({word for words in split for word in words if word not in known})
        if len(new) + len(self.cache) > CACHE_SIZE:
            new = list({word for words in split for word in words})
        if new:
            self._learn(new)
        ids = [np.frombuffer(b"".join(map(self.cache.__getitem__, words)), np.int32) for words in split]
        # Long words hardly come again, and the cache's bound is a number of words.
        for word in new:
            if len(word) > LONG_WORD:
                del self.cache[word]
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; the space that encoding puts before a text is taken off."""
        text = b"".join(map(self.surface.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
_MODELS: dict[int, PieceModel] = {}


def _model(data: bytes) -> PieceModel:
    if hash(data) not in _MODELS:
        _MODELS.clear()
        _MODELS[hash(data)] = PieceModel(data)
    return _MODELS[hash(data)]


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, the ``ids`` of every row's whole text, and the text ``decoded`` from them.

    A null or empty text has no ids and decodes to an empty text. Repeated rows
    each keep their result; columns other than ``doc_id`` and ``text`` play no part.
    """
    ship_package(docs.sparkSession)
    with open(model_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(shared.value)
        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                ids = model.encode(batch.column(1).to_pylist())
                offsets = np.concatenate([[0], np.cumsum([len(one) for one in ids])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(offsets, np.concatenate(ids))
                decoded = pa.array([model.decode(one) for one in ids], pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0), lists, decoded], ["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>, decoded string")


def digests(encoded: DataFrame) -> DataFrame:
    """Token count and SHA-256 of ids and decoded text, to compare encodings without storing them."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
