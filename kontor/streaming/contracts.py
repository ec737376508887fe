"""Contract tables that are kept up to date while contract rows arrive in batches.

Two tables can be kept: each customer's latest versions (:func:`merge_latest`),
or the history of which version was current when (:func:`merge_history`). The
table lies in buckets of customers, and a batch rewrites only the buckets that
its customers fall into.

A batch is merged in two steps. The new content of its buckets is written beside
the table and recorded in a commit log; then it replaces the buckets, which is
recorded as well. A restart reads the log: it repeats a replacement that was
not finished and skips the batches already merged. No batch is lost or applied
twice, and the result does not depend on the order of the batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from kontor.operators.contracts import GROUP, latest_contracts
from kontor.operators.joins import join_null_safe

# Stands for an unknown start, which is before every date.
ALWAYS = "0001-01-01"
PERIOD = ("current_from", "current_to", "ever_current")
_LOG = "step long, delivery string, batch string, path string"
STAGED = "staged"


def merge_latest(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge one batch of contract rows into the latest-version target.

    The target holds only the top-version rows of each group, so the merged
    target is the top-version rows of target and batch together: a higher
    version in the batch replaces the group's rows, an equal one joins them,
    a lower one drops out, and untouched groups keep their rows. One partial
    aggregate and one join, with no pass over the target per touched group.
    """
    rows = batch if target is None else target.unionByName(batch)
    return latest_contracts(rows).drop("rownum")


def version_periods(contracts: DataFrame) -> DataFrame:
    """Distinct contract rows with the days on which their version was the customer's current one.

    A version starts on the earliest ``gueltig_ab`` of its rows, an unknown one
    before all dates. The current version is the highest one that has started.
    ``current_from`` and ``current_to`` are its first and last day; they are open
    where NULL. ``ever_current`` is false for a version that started no earlier
    than a higher one. NULL is the lowest version.
    """
    rows = contracts.distinct()
    # A customer has few versions, however many rows they hold.
    versions = rows.groupBy(*GROUP, "x_index").agg(F.min(F.coalesce("gueltig_ab", F.lit(ALWAYS).cast("date"))).alias("_start"))
    higher = Window.partitionBy(*GROUP).orderBy(F.desc_nulls_last("x_index")).rowsBetween(Window.unboundedPreceding, -1)
    until = F.min("_start").over(higher)
    periods = versions.withColumn("_until", until).select(
        *GROUP, "x_index",
        F.nullif(F.col("_start"), F.lit(ALWAYS).cast("date")).alias("current_from"),
        F.date_sub(F.when(F.col("_until") > F.col("_start"), F.col("_until")), 1).alias("current_to"),
        (F.col("_until").isNull() | (F.col("_start") < F.col("_until"))).alias("ever_current"),
    )
    return join_null_safe(rows, periods, (*GROUP, "x_index"), "inner")


def merge_history(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge one batch of contract rows into the version history.

    Versions that are not current on any day are kept too, because a later row can
    move their start.
    """
    return version_periods(batch if target is None else target.drop(*PERIOD).unionByName(batch))


def _commit_log(spark: SparkSession, work_dir: str) -> list[Row]:
    """What was committed in ``work_dir``, in order (one small row each)."""
    try:
        rows = spark.read.schema(_LOG).json(f"{work_dir}/commits").collect()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return []
        raise
    return sorted(rows, key=lambda r: r["step"])


def delivery_id(contracts: DataFrame) -> str:
    """Tells one delivery of rows from another by what it holds, whatever the order of its rows."""
    row_hash = F.xxhash64(*contracts.columns)
    count, total = contracts.agg(
        F.count(F.lit(1)), F.sum(row_hash.cast("decimal(38,0)"))
    ).first()
    return f"{count}:{total}"


def run_contract_merge(
    spark: SparkSession,
    contracts: DataFrame,
    work_dir: str,
    batch_key: Column | None = None,
    descending: bool = False,
    stop_after: int | None = None,
    merge: Callable[[DataFrame | None, DataFrame], DataFrame] = merge_latest,
    buckets: int = 16,
) -> DataFrame:
    """Merge ``contracts`` batch by batch into the table in ``work_dir``.

    Batches are the distinct values of ``batch_key`` (default: year of
    ``gueltig_ab``), oldest first and NULL last, or reversed with
    ``descending``. The input is staged once, partitioned by batch key, so
    each batch reads only its own partition. ``stop_after`` stops after that
    many batches (a planned stop). ``buckets`` is fixed when the table is first
    written; take as many as keep a bucket small against the time of a batch.

    Calling again with the same rows and ``work_dir`` resumes after the last
    committed batch. Calling with other rows merges them as a new delivery; it
    should hold only rows that weren't delivered before, since equal versions
    are joined. Returns the current table.
    """
    table = f"{work_dir}/table"
    log = _commit_log(spark, work_dir)
    delivery = delivery_id(contracts)
    step = len(log)

    def commit(batch: str, path: str) -> None:
        nonlocal step
        entry = spark.createDataFrame([(step, delivery, batch, path)], _LOG)
        entry.write.mode("append").json(f"{work_dir}/commits")
        step += 1

    def replace(path: str) -> None:
        # Only the buckets that occur in the written rows are replaced.
        spark.read.parquet(path).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_bucket").parquet(table)
        commit("replaced", path)

    if log and log[-1]["batch"].startswith("batch "):
        replace(log[-1]["path"])
    own = {r["batch"]: r["path"] for r in log if r["delivery"] == delivery}
    if STAGED not in own:
        key = batch_key if batch_key is not None else F.year("gueltig_ab")
        own[STAGED] = f"{work_dir}/staged/{uuid.uuid4().hex}"
        contracts.withColumn("_batch", key).write.partitionBy("_batch").parquet(own[STAGED])
        commit(STAGED, own[STAGED])

    filled = any(r["batch"].startswith("batch ") for r in log)
    columns = merge(None, contracts.limit(0)).schema
    if not contracts.isEmpty():
        staged = spark.read.parquet(own[STAGED])
        # The batch keys (years) are few; only they come to the driver.
        keys = [r["_batch"] for r in staged.select("_batch").distinct().collect()]
        known = sorted((k for k in keys if k is not None), reverse=descending)
        waiting = [k for k in known + [None] * (None in keys) if f"batch {k}" not in own]
        bucket = F.pmod(F.xxhash64(*GROUP), F.lit(buckets)).cast("int")
        for k in waiting[:stop_after]:
            cond = F.col("_batch").isNull() if k is None else F.col("_batch") == k
            batch = staged.where(cond).select(*[F.col(f.name).cast(f.dataType) for f in contracts.schema])
            touched = [r[0] for r in batch.select(bucket).distinct().collect()]
            target = _stored(spark, table, columns).where(F.col("_bucket").isin(touched)).drop("_bucket") if filled else None
            path = f"{work_dir}/merged/{uuid.uuid4().hex}"
            # Rows are dealt by bucket, and a very large bucket to several tasks.
            merge(target, batch).select(*columns.names, bucket.alias("_bucket")).hint("rebalance", "_bucket").write.parquet(path)
            commit(f"batch {k}", path)
            replace(path)
            filled = True
    return _stored(spark, table, columns).drop("_bucket") if filled else spark.createDataFrame([], columns)


def _stored(spark: SparkSession, table: str, columns) -> DataFrame:
    return spark.read.schema(f"{columns.toDDL()}, _bucket INT").parquet(table)


def version_history(history: DataFrame) -> DataFrame:
    """The rows of a merged history whose version was ever current."""
    return history.where("ever_current").drop("ever_current")
