"""Preparing a document corpus for training, stage by stage.

Each stage takes the session, the documents its predecessor kept and the folder of the
corpus tables. All but the last return documents in the input's columns; the last
returns their token ids. ``run`` writes every stage's result to shared storage and
hands the stored documents on, so a lost executor costs no finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.contamination import find_leaks
from tarmac.llm.labels import labelled_texts
from tarmac.llm.near_duplicates import near_duplicates
from tarmac.llm.pieces import encode_documents
from tarmac.llm.repeats import kept_text, remove_repeats
from tarmac.llm.toxicity import fit, without_toxic
from tarmac.session import scratch_dir

#: Bytes of a passage that may not repeat: about 50 short words.
REPEATED_BYTES = 250


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that aren't toxic, as learnt from the labelled ones."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return without_toxic(docs, fit(labelled_texts(docs, labels, "toxic")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, and one of equal rows."""
    copies = near_duplicates(docs, percent=80, words=5).where(~F.col("kept")).select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").withColumn("_text", F.xxhash64("text"))
    return kept.dropDuplicates(["doc_id", "_text"]).select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents without the passages that repeat in the corpus."""
    cut = remove_repeats(docs, REPEATED_BYTES).select("row.*", kept_text().alias("text"))
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's piece ids, with the text that they decode to."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("piece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of all stages over the folder's documents."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
