"""Join per-document findings back to the whole texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_key(id_column: str, text_column: str) -> F.Column:
    """Tells documents apart by id and text; null ids and repeated ids need no special care.

    The struct itself is never null, so rows with a null id join as well.
    """
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(F.col(text_column)).alias("text"))


def attach(texts: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join on ``key`` that hashes the smaller findings, so that the texts needn't be sorted."""
    return texts.join(findings.hint("shuffle_hash"), "key", "left")
