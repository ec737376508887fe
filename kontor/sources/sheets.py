"""Sheet sets: several named datasets of one report whose columns may differ.

A workbook of sheets becomes a set of datasets, one per sheet name, each
stored in its own folder. Loading tags every dataset with its sheet name;
appending aligns columns by name, filling a column a sheet lacks with NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_sheet_set(
    spark: SparkSession,
    paths_by_sheet: dict[str, str],
    fmt: str = "parquet",
    sheet_col: str = "sheet",
    options: dict[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Load every sheet under its name, tagged with ``sheet_col``."""
    frames = {}
    for sheet, path in paths_by_sheet.items():
        reader = spark.read.format(fmt)
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        df = reader.load(path)
        if sheet_col in df.columns:
            df = df.drop(sheet_col)
        frames[sheet] = df.withColumn(sheet_col, F.lit(sheet))
    return frames


def append_sheets(frames: dict[str, DataFrame]) -> DataFrame:
    """Append sheets by column name; columns a sheet lacks become NULL."""
    if not frames:
        raise ValueError("no sheets to append")
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), frames.values()
    )
