"""Token counts of whole texts, without encoding them as a whole.

A text's token count is the sum of its pre-tokens' lengths, because merges never
cross a pre-token. Lengths come from two tiers: a broadcast table of frequent
pre-tokens, and behind it a cache in each worker process that encodes what the
table lacks. No pre-token is ever shuffled for the counts.
"""

from __future__ import annotations

import json
import unicodedata
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.workers import ship_package

#: Rows, and characters of each, whose pre-tokens fill the broadcast table. Only speed depends on them.
SAMPLE_ROWS, SAMPLE_CHARS = 2_000, 4_000
#: Entries of the broadcast table, about 1 MB.
TABLE_SIZE = 50_000
#: Entries a worker's cache may hold before it starts afresh.
CACHE_SIZE = 500_000


class PreTokenLengths:
    """Counts tokens for a tokenizer file that lower-cases words and marks word ends."""

    def __init__(self, spec: str, frequent: dict[str, int] | None = None):
        from tokenizers import Tokenizer

        layout = json.loads(spec)
        steps = [step["type"] for step in layout["normalizer"]["normalizers"]]
        if steps != ["NFC", "Replace", "Lowercase"]:
            raise ValueError(f"unsupported text normalisation: {steps}")
        pattern = layout["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        # The tokenizer's white space leaves out the separators 0x1C to 0x1F.
        self.pre_tokens = regex.compile(pattern.replace(r"\s", r"\p{White_Space}")).findall
        special = [regex.escape(token["content"]) for token in layout["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None
        self.tokenizer = Tokenizer.from_str(spec)
        self.frequent = frequent or {}
        self.cache: dict[str, int] = {}

    def split(self, text: str) -> list[str]:
        """The pre-tokens of a text that holds no special token."""
        if not text.isascii():
            # Lower-casing works on single characters, so a final sigma is like any other.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self.pre_tokens(text.lower())

    def lengths(self, pre_tokens: list[str]) -> list[int]:
        """Tokens of each distinct pre-token, encoded together in one call."""
        found = self.tokenizer.encode(" ".join(pre_tokens), add_special_tokens=False).word_ids
        counts = Counter(found)
        if len(counts) == len(pre_tokens):
            return [counts[i] for i in range(len(pre_tokens))]
        return [len(self.tokenizer.encode(one, add_special_tokens=False).ids) for one in pre_tokens]

    def count(self, text: str) -> int:
        total, parts = 0, [text]
        if self.special is not None and "<" in text:
            parts = self.special.split(text)
            total = len(parts) - 1
        for part in parts:
            words = self.split(part)
            known = list(map(self.frequent.get, words))
            misses = [word for word, length in zip(words, known) if length is None]
            total += sum(length for length in known if length is not None) if misses else sum(known)
            if misses:
                new = list({word for word in misses if word not in self.cache})
                if new:
                    if len(self.cache) + len(new) > CACHE_SIZE:
                        self.cache = {}
                        new = list(set(misses))
                    self.cache.update(zip(new, self.lengths(new)))
                total += sum(map(self.cache.__getitem__, misses))
        return total


_COUNTERS: dict[int, PreTokenLengths] = {}


def _counter(spec: str, frequent: dict[str, int]) -> PreTokenLengths:
    key = hash((spec, len(frequent)))
    if key not in _COUNTERS:
        _COUNTERS.clear()
        _COUNTERS[key] = PreTokenLengths(spec, frequent)
    return _COUNTERS[key]


def frequent_lengths(docs: DataFrame, spec: str) -> dict[str, int]:
    """Lengths of the pre-tokens seen most often in a bounded sample: the starts of some rows' texts."""
    counter, seen = PreTokenLengths(spec), Counter()
    for row in docs.select(F.substring("text", 1, SAMPLE_CHARS).alias("text")).take(SAMPLE_ROWS):
        seen.update(counter.split(row.text or ""))
    words = sorted(seen, key=lambda word: (-seen[word], word))[:TABLE_SIZE]
    return dict(zip(words, counter.lengths(words))) if words else {}


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row's whole text.

    A null text counts as empty: no bytes, no tokens. Repeated rows each keep
    their own result; columns other than ``doc_id`` and ``text`` play no part.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()
    shared = spark.sparkContext.broadcast((spec, frequent_lengths(docs, spec)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(*shared.value)
        for batch in batches:
            n_tokens = [counter.count(text) if text else 0 for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(n_tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    rows = docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), "text")
    return rows.mapInArrow(count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
