"""Turn a folder of raw documents into token ids for training, in five stored stages.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` are the documents
that the stage before has kept and ``sf_dir`` holds the other tables. All but
the last return the columns of ``documents``. ``run`` writes each stage's result
as Parquet in the shared folder and reads it back for the next one.

Null and empty texts pass all stages, null ids are allowed, and of a row that
was delivered twice one copy stays. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm import contamination, language_model, line_chunks, near_duplicates, pieces
from kontor.llm.queries import tokenizer_file
from kontor.llm.rows import row_key
from kontor.session import new_output_path
from kontor.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity is beyond the limit of their language."""
    keyed = docs.withColumn("key", row_key("doc_id", "text"))
    found = language_model.judged(keyed, read_table(spark, sf_dir, "labels"), carried=("key",))
    bad = found.filter("not keep").select("key").distinct()
    return keyed.join(bad.hint("shuffle_hash"), "key", "left_anti").select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of several lines that occurred earlier; drop documents that have no other lines."""
    others = [name for name in docs.columns if name not in ("doc_id", "text", "n_chars")]
    cut = line_chunks.remove_repeated_chunks(docs, carried=[*others, "n_chars"])
    size = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.filter("n_removed < n_lines or n_removed = 0").withColumn("n_chars", size).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the row that is stored first.

    Rows are told apart by their place in the stored table, so a row that was
    delivered twice, or has no id, is treated like any other copy.
    """
    placed = docs.withColumn("place", F.monotonically_increasing_id())
    groups = near_duplicates.near_duplicate_components(placed, id_column="place")
    surplus = groups.filter("id <> component").select(F.col("id").alias("place"))
    return placed.join(surplus.hint("shuffle_hash"), "place", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a twentieth or more."""
    keyed = docs.withColumn("key", row_key("doc_id", "text"))
    found = contamination.find_contamination(
        keyed, read_table(spark, sf_dir, "benchmark"), id_column="key"
    )
    bad = found.filter(contamination.is_contaminated()).select("key").distinct()
    return keyed.join(bad.hint("shuffle_hash"), "key", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return pieces.encode_and_decode(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_good_quality),
    ("repeated lines", remove_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("benchmark passages", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder; the result is read from its stored form."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = new_output_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
