"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, root) and returns a DataFrame, which ``run`` writes
as Parquet and reads again as the next stage's documents. All stages but the last
return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweather.llm.jaccard import keep_one_of_each
from gridweather.llm.language import fit_languages, keep_identified
from gridweather.llm.line_dedup import remove_repeated_lines
from gridweather.llm.packing import pack_documents
from gridweather.llm.queries import table, tokenizer_file
from gridweather.llm.secret_scan import redact_secrets
from gridweather.session import scratch_dir


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a language: no text, no letters, or words that fit none. lang is what the text says."""
    return keep_identified(docs, fit_languages(docs))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take passages that stand in an earlier document out of text; documents of which nothing stays go."""
    return remove_repeated_lines(docs).where(F.length("text") > 0)


def drop_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return keep_one_of_each(docs)


def redact(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put a mark in place of passwords, keys and random strings."""
    return redact_secrets(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents in sequences of 2048."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", remove_repeated_passages),
    ("near-duplicate documents", drop_similar),
    ("secret redaction", redact),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over documents; what each returns stays in the shared work folder."""
    docs = table(spark, root, "documents")
    folder = scratch_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
