"""Delimited text files: semicolon-separated, Latin-1, with a header line.

Party lists arrive as such files. Every column is read as text (identifiers
included, so a code ``0`` stays ``'0'``), except columns given a type. Column
names come from the header; the schema handed to the reader is built from
them, so the data is never type-inferred. Empty fields and NULL both read as
NULL. Leading and trailing spaces are kept, quoted fields may hold the
separator, quotes (doubled) and line breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def header_columns(
    spark: SparkSession, path: str, sep: str = ";", encoding: str = "ISO-8859-1"
) -> list[str]:
    """Column names from the header line (only the first line is read)."""
    reader = spark.read.options(**CSV_OPTIONS).option("sep", sep).option("encoding", encoding)
    return reader.csv(path).columns


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = ";",
    encoding: str = "ISO-8859-1",
    types: dict[str, T.DataType] | None = None,
) -> DataFrame:
    """Read delimited files with a header; text unless ``types`` says otherwise."""
    names = header_columns(spark, path, sep, encoding)
    types = types or {}
    schema = T.StructType([T.StructField(n, types.get(n, T.StringType()), True) for n in names])
    df = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    text = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in text})


def write_delimited(
    df: DataFrame, path: str, sep: str = ";", encoding: str = "ISO-8859-1"
) -> None:
    """Write ``df`` as delimited text files with a header line into ``path``.

    Each task writes one file; every file carries the header and can be read
    alone or together with the others.
    """
    (
        df.write.options(**CSV_OPTIONS)
        .option("sep", sep)
        .option("encoding", encoding)
        .mode("errorifexists")
        .csv(path)
    )
