"""The operators of this package applied to a folder of corpus tables.

Every function takes the session and the folder, works on whole tables and
returns one result. Tokenizer files are found in the folder ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import contamination, hidden_markov, html_text, jaccard_join, line_quality, near_duplicates, pieces, repeats, token_counts, top_k, toxicity
from tarmac.llm.labels import fold, labelled_texts

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2_048


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_main_text(_table(spark, folder, "pages"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products of every hundredth embedding against all others."""
    vectors = top_k.quantise(_table(spark, folder, "embeddings"))
    return top_k.exact_top_k(vectors.where(F.col("vec_id") % 100 == 0), vectors, k=10)


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's piece ids and of the text decoded from them."""
    return pieces.digests(pieces.encode_documents(_table(spark, folder, "documents"), _tokenizer(PIECE_MODEL)))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a model's context."""
    counts = token_counts.count_tokens(_table(spark, folder, "documents"), _tokenizer(WORD_TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return contamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated 400-byte strings takes from every document, and the text that is left."""
    return repeats.digests(repeats.remove_repeats(_table(spark, folder, "documents"), least=400))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), percent=85, words=5)


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by at least 80 % of their five-word shingles, found by an exact join."""
    return jaccard_join.similar_groups(_table(spark, folder, "documents"), percent=80, words=5)


def _held_out(scores: DataFrame, folds: int, held: int, cut: float) -> DataFrame:
    return scores.select(
        "doc_id", (fold("doc_id", folds) == held).alias("held_out"), "score", (F.col("score") >= cut).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labels of two folds in three."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = line_quality.fit(labelled_texts(docs, labels.where(fold("doc_id", 3) != 1), "quality"))
    return _held_out(line_quality.score_quality(docs, model), 3, 1, 0.5)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of three folds in four."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.fit(labelled_texts(docs, labels.where(fold("doc_id", 4) != 2), "toxic"))
    return _held_out(toxicity.score_toxicity(docs, model), 4, 2, toxicity.CUT)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a language model trained on six folds in seven."""
    return hidden_markov.score_texts(_table(spark, folder, "documents"), fold("doc_id", 7) == 2)
