"""Report sinks: written tables, column-listed reports and per-sheet outputs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kontor.session import new_output_path

log = logging.getLogger(__name__)


def write_table(df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as a table in a fresh folder of the shared work folder and
    return the table read back.

    Reading the written table back cuts the lineage, so later steps (and a
    retry after a lost executor) start from stored files, not from a
    recomputation of the whole plan.
    """
    spark = df.sparkSession
    path = new_output_path(spark, name)
    df.write.format(fmt).mode("errorifexists").save(path)
    return spark.read.schema(df.schema).format(fmt).load(path)


def existing_columns(df: DataFrame, columns: list[str]) -> list[str]:
    """The listed columns that exist in ``df``, in listed order; logs the others."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    for c in missing:
        log.warning("report column %s does not exist and is skipped", c)
    return [c for c in columns if c in present]


def write_report(
    df: DataFrame,
    path: str,
    columns: list[str],
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> list[str]:
    """Write the listed columns that exist, in listed order, to ``path``.

    Missing columns are skipped with a warning. Returns the written columns.
    ``path`` must not exist yet.
    """
    cols = existing_columns(df, columns)
    writer = df.select(*cols).write.format(fmt).mode("errorifexists")
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save(path)
    return cols


def write_report_by_sheet(
    df: DataFrame, path: str, sheet_col: str = "sheet", fmt: str = "parquet"
) -> None:
    """Write one output per sheet below ``path`` (``<path>/<sheet_col>=<name>``).

    A sheet without rows writes nothing. Rows are sorted by sheet inside each
    task, not shuffled by sheet: with a handful of sheets a shuffle would send
    a whole sheet (possibly a large share of all rows) to one task. Each task
    writes at most one file per sheet.
    """
    (
        df.sortWithinPartitions(sheet_col)
        .write.format(fmt)
        .mode("errorifexists")
        .partitionBy(sheet_col)
        .save(path)
    )


def read_report_by_sheet(
    spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None
) -> DataFrame:
    """Read a per-sheet output back; the sheet comes back as a column.

    Pass the schema (sheet column included) so sheet names are not re-typed
    from folder names and an output with no sheets still reads as empty.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
