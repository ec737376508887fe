"""Join helpers for skewed keys and for keys that may be NULL.

``pairs_on_key`` emits every left-right pair that shares a key. When one key
holds many rows on both sides its pairs grow quadratically, yet its input
bytes stay small, so AQE's skew handling (which looks at bytes) does not see
it. Keys whose pair count passes a bound are therefore salted in two
dimensions: the left rows of a hot key are spread over ``a`` buckets and the
right rows over ``b`` buckets, each left row is copied to all ``b`` right
buckets and each right row to all ``a`` left buckets, and the join runs on
(key, left bucket, right bucket). Every pair meets in exactly one cell and
each cell holds about ``bound`` pairs. Nothing is dropped or capped.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Rows that one task is to sort at once.
TASK_ROWS = 500_000


def deal_rows(df: DataFrame, key: str | Column, total: int) -> DataFrame:
    """Deal rows evenly by ``key``, a column of many values, before an aggregate that sorts them.

    ``total`` is about the number of rows. Tasks then stay small however many
    rows there are, and however many of them one group of the aggregate has. The
    number of tasks is fixed: joined by their compressed size, they would hold
    more rows the better these compress.
    """
    if not total:
        return df.repartition(key)
    return df.repartition(max(-(-total // TASK_ROWS), df.sparkSession.sparkContext.defaultParallelism), key)


def look_up(left: DataFrame, right: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Left join to a table that has each key once and few rows per task.

    Its rows are hashed and the left ones pass by unsorted, so no task holds all rows of a frequent key.
    """
    return left.join(right.hint("shuffle_hash"), list(keys), "left")


def join_null_safe(left: DataFrame, right: DataFrame, keys: tuple[str, ...], how: str = "left") -> DataFrame:
    """Join on ``keys`` where NULL equals NULL; the keys appear once, from the left side.

    The right side has each key once and is hashed, as in :func:`look_up`.
    """
    other = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    same = reduce(and_, [F.col(key).eqNullSafe(F.col(f"_right_{key}")) for key in keys])
    return left.join(other.hint("shuffle_hash"), same, how).drop(*[f"_right_{key}" for key in keys])


def _salts(left_counts: DataFrame, right_counts: DataFrame, key: str, bound: int) -> DataFrame:
    """Bucket counts (a, b) for the keys whose pair count reaches ``bound``.

    A side has at most as many buckets as rows; the other side then takes more,
    so that a cell holds about ``bound`` pairs whatever the two sizes.
    """
    cells = F.col("nl") * F.col("nr") / F.lit(float(bound))
    return (
        left_counts.join(right_counts, key)
        .where(cells >= 1)
        .withColumn("_a", F.least(F.ceil(F.sqrt(cells)), F.col("nl")))
        .withColumn("_b", F.least(F.ceil(cells / F.col("_a")), F.col("nr")))
        .withColumn("_a", F.least(F.ceil(cells / F.col("_b")), F.col("nl")))
        .select(key, F.col("_a").cast("int").alias("_a"), F.col("_b").cast("int").alias("_b"))
    )


def pairs_on_key(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_id: str,
    right_id: str,
    bound: int = 250_000,
) -> DataFrame:
    """Inner equi-join of ``left`` and ``right`` on ``key``, salted for hot keys.

    ``left_id`` and ``right_id`` identify rows (they spread a hot key's rows
    over buckets). Both inputs must carry ``key``; the output holds the
    columns of both sides (the key once) and no salt columns.
    """
    if bound <= 0:
        raise ValueError("bound must be positive")
    lc = left.groupBy(key).agg(F.count(F.lit(1)).alias("nl"))
    rc = right.groupBy(key).agg(F.count(F.lit(1)).alias("nr"))
    hot = _salts(lc, rc, key, bound)

    l = left.join(hot, key, "left").select(
        "*",
        F.coalesce(F.col("_a"), F.lit(1)).alias("_na"),
        F.coalesce(F.col("_b"), F.lit(1)).alias("_nb"),
    )
    l = l.select(
        *[c for c in left.columns],
        F.pmod(F.xxhash64(F.col(left_id)), F.col("_na")).cast("int").alias("_sl"),
        F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("_sr"),
    )
    r = right.join(hot, key, "left").select(
        "*",
        F.coalesce(F.col("_a"), F.lit(1)).alias("_na"),
        F.coalesce(F.col("_b"), F.lit(1)).alias("_nb"),
    )
    r = r.select(
        *[c for c in right.columns],
        F.explode(F.sequence(F.lit(0), F.col("_na") - 1)).alias("_sl"),
        F.pmod(F.xxhash64(F.col(right_id)), F.col("_nb")).cast("int").alias("_sr"),
    )
    joined = l.join(r, [key, "_sl", "_sr"], "inner")
    return joined.drop("_sl", "_sr")

