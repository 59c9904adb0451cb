"""The operators of this package with production settings, each over a whole table in ``root``.

``tokenizers`` is a folder of tokenizer files that every executor has; it
defaults to the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweather.llm.jaccard import jaccard_components
from gridweather.llm.language import fit_languages, identify_languages
from gridweather.llm.line_dedup import remove_repeated_lines
from gridweather.llm.near_vectors import near_duplicate_vectors
from gridweather.llm.neighbour_graph import nearest_neighbours
from gridweather.llm.packing import pack_documents
from gridweather.llm.pieces import decode_pieces, encode_pieces
from gridweather.llm.quality_rules import judge_quality
from gridweather.llm.secret_scan import secret_report


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document with passages that stand in an earlier one, or earlier in itself, taken out of text."""
    docs = table(spark, root, "documents").select("doc_id", "text", "source")
    return remove_repeated_lines(docs, removed="removed_lines")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document's text; a fifth of documents, chosen by id, is held out of the fit."""
    docs = table(spark, root, "documents")
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(5)) == 0
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens in sequences of 2048: where each piece goes, and a checksum of its ids."""
    packed = pack_documents(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return jaccard_components(table(spark, root, "documents"), words=4, similarity=0.85)


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.95 or more."""
    return near_duplicate_vectors(table(spark, root, "embeddings"))


def secrets_in_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Passwords, keys and random strings in every document."""
    return secret_report(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.tiktoken", tokenizers))


def piece_ids(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and a digest of the text that they decode to."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizers)
    encoded = encode_pieces(table(spark, root, "documents"), model)
    return decode_pieces(encoded, model).select("doc_id", "n_ids", "ids", F.sha2("text", 256).alias("decoded_sha256"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """For every fiftieth vector, the five nearest of all others."""
    vectors = table(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Length, symbol, stop-word and repetition counts of every document, and whether it meets all quality rules."""
    return judge_quality(table(spark, root, "documents"))
