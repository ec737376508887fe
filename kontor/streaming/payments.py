"""Daily payment rates kept current while ledger files arrive.

The ledger is read as a file stream. Each micro-batch updates running
per-date totals (flags summed, known and all rows counted) held in Spark's
state store; there is no watermark, so a row with an invoice date long past
still counts. The totals of the dates a batch touched are appended to an
updates table, tagged with the batch id. The current rates are, per date,
the totals of its latest batch.

Restarting from the same work folder resumes from the checkpoint: a batch
that ran but was not committed runs again with the same input and state,
and appends the same totals, so no row is lost or counted twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kontor.operators.payments import INVOICE, RATE_COLUMNS, days_before_due
from kontor.sources.tables import PA_EXPORT

_TOTALS = ("early", "late", "on_time", "known", "rows")


def start_payment_rates_stream(
    spark: SparkSession,
    source_dir: str,
    work_dir: str,
    start: dt.date,
    end: dt.date,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over the ledger files in ``source_dir``.

    ``work_dir`` holds the checkpoint and the updates table; it should lie in
    the shared checkpoint folder. With ``available_now`` the query processes
    what is there and stops.
    """
    reader = spark.readStream.schema(PA_EXPORT)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.parquet(source_dir)
    n = days_before_due()
    totals = (
        rows.where(F.col(INVOICE).between(F.lit(start), F.lit(end)))
        .groupBy(INVOICE)
        .agg(
            F.sum((n > 0).cast("long")).alias("early"),
            F.sum((n < 0).cast("long")).alias("late"),
            F.sum((n == 0).cast("long")).alias("on_time"),
            F.count(n).alias("known"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    updates = f"{work_dir}/updates"

    def append_updates(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("append")
            .parquet(updates)
        )

    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .foreachBatch(append_updates)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_payment_rates(spark: SparkSession, work_dir: str) -> DataFrame:
    """The current daily rates from the updates table of ``work_dir``."""
    schema = (
        f"{INVOICE} date, early long, late long, on_time long, known long, rows long, batch_id long"
    )
    updates = spark.read.schema(schema).parquet(f"{work_dir}/updates")
    latest = updates.groupBy(INVOICE).agg(
        F.max_by(F.struct(*_TOTALS), F.col("batch_id")).alias("t")
    )
    known = F.col("t.known")

    def rate(c: str):
        return F.when(known > 0, F.col(f"t.{c}") / known)

    return latest.select(
        INVOICE,
        rate("early").alias(RATE_COLUMNS[0]),
        rate("late").alias(RATE_COLUMNS[1]),
        rate("on_time").alias(RATE_COLUMNS[2]),
        F.col("t.rows").alias("_weight"),
    )
