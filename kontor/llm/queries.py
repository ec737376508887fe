"""Corpus jobs over a tables folder: each takes ``(spark, tables_dir)`` and returns its whole result.

Tokenizer files are looked up in the folder that the environment variable
TOKENIZER_DIR names, unless a folder is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm import (
    contamination,
    language_model,
    line_chunks,
    near_duplicates,
    pieces,
    repeats,
    secrets,
    surrogates,
    token_counts,
    top_k,
)
from kontor.sources.tables import read_table

CONTEXT_TOKENS = 1024


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of one tokenizer file."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def hex_digest(column: F.Column | str) -> F.Column:
    """Lower-case SHA-256 of a text's UTF-8 bytes or of a binary value."""
    return F.sha2(F.col(column) if isinstance(column, str) else column, 256)


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: ids under the 32k piece model and the text they decode to, as digests."""
    coded = pieces.encode_and_decode(
        read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model")
    )
    return coded.select(
        "doc_id",
        "n_tokens",
        hex_digest("ids").alias("ids_sha256"),
        hex_digest("decoded").alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: bytes, tokens, and whether the tokens exceed a context of 1024."""
    counts = token_counts.count_tokens(
        read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, the items found, and the verdict."""
    found = contamination.find_contamination(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        hex_digest(F.array_join("item_ids", ",")).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"),
    )


def repeated_line_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages (several lines, or a long one) that occurred earlier in the corpus."""
    return line_chunks.remove_repeated_chunks(read_table(spark, tables_dir, "documents"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: credentials by kind, the recognized forms as a digest, and all spans as text."""
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("forms", lambda x: x["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind, *_ in secrets.FORMS],
        hex_digest(secrets.listed(F.col("forms"))).alias("base_sha256"),
        secrets.listed(F.array_sort(F.concat("forms", "random"))).alias("spans"),
    )


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by surrogates; the key comes from the session's settings."""
    key = spark.conf.get("spark.kontor.surrogateKey", "kontor")
    return surrogates.replace_personal_data(read_table(spark, tables_dir, "documents"), key)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: perplexity under the model of trusted text, its language's limit, and the verdict."""
    return language_model.judged(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others, in steps of 1/64."""
    vectors = top_k.whole_vectors(
        read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", scale=64
    )
    found = top_k.search(vectors.filter("id % 20 = 0"), vectors, k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its number of shingles and the lowest document id of its group of near duplicates."""
    found = near_duplicates.near_duplicate_components(read_table(spark, tables_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id")
    )


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: bytes, bytes and runs removed as repeats of 200 bytes or more, and a digest of the rest."""
    found = repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        hex_digest("kept").alias("kept_sha256"),
    )
