"""Running totals over groups that are too large to be sorted in one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(
    df: DataFrame,
    group: str,
    order: list[Column],
    value: str,
    store: Callable[[DataFrame, str], DataFrame],
    out: str = "before",
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows before this one in its group, 0 for the first.

    Rows are sorted over all tasks by group and ``order``, which must tell the
    rows of a group apart. A task adds up its own rows; what the tasks before it
    hold of the group comes from one small row per group and task.
    ``store(df, name)`` writes a table and returns it read back, which fixes the
    division into tasks.
    """
    sort = [F.asc_nulls_first(group), *order]
    dealt = store(
        df.repartitionByRange(*sort).withColumn("_part", F.spark_partition_id()), "sorted_rows"
    )
    own = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("_group").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        dealt.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_at")).agg(F.sum(value).alias("_sum"))
        .select("_group", "_at", F.sum("_sum").over(earlier).alias("_earlier"))
    )
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_at"))
    total = F.coalesce(F.sum(value).over(own), F.lit(0)) + F.coalesce("_earlier", F.lit(0))
    return dealt.join(parts, same).select(*df.columns, total.alias(out))
