"""Each item's stock position, kept current while ledger rows arrive in any order.

The ledger is read as a file stream. Spark's state store holds one small row per
item: its latest movement so far and the sum of its usage. There is no watermark,
so a late row counts whenever it comes. The rows of the items that a batch
touched are appended to an updates table with the batch's number; the current
position of an item is its row of the highest number. A batch that is repeated
after a stop appends the same rows again, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kontor.operators.inventory.demand import ITEM
from kontor.sources.tables import PA_EXPORT

# What makes a movement the latest one, in this order; a missing value is the lowest.
LATEST = (
    "mvmt_object_i_d", "mvmt_creation_date_time", "mvmt_on_hand", "mvmt_average_costs_total_corp_cur",
    "mvmt_m_l_m_safety_stock",
)


def item_totals(ledger: DataFrame) -> DataFrame:
    """Per item, its latest movement and its usage over all rows; works on a table and on a stream."""
    return ledger.where("part_i_d IS NOT NULL").groupBy(*ITEM).agg(
        F.max(F.struct(*LATEST)).alias("latest"),
        F.sum("mvmt_usage").cast("decimal(38,4)").alias("total_usage"),
    )


def positions(totals: DataFrame) -> DataFrame:
    """Stock, cost, value and safety stock of every item, and whether its stock is below the safety stock."""
    on_hand, cost, safety = (F.col(f"latest.{name}") for name in LATEST[2:])
    return totals.select(
        *ITEM, "latest.mvmt_object_i_d", on_hand.alias("on_hand"), cost.alias("unit_cost"), safety.alias("safety_stock"),
        (on_hand * cost).cast("double").alias("stock_value"), (on_hand < safety).alias("below_safety"), "total_usage",
    )


def start_stock_stream(
    spark: SparkSession, source_dir: str, work_dir: str, file_glob: str | None = None,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over the ledger files in ``source_dir``.

    ``work_dir`` holds the checkpoint and the updates table, and belongs in
    shared storage. With ``available_now`` the query takes in what is there and stops.
    """
    reader = spark.readStream.schema(PA_EXPORT)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def append(batch: DataFrame, number: int) -> None:
        batch.withColumn("batch", F.lit(number).cast("long")).write.mode("append").parquet(f"{work_dir}/updates")

    writer = (
        item_totals(reader.parquet(source_dir)).writeStream.outputMode("update")
        .option("checkpointLocation", f"{work_dir}/checkpoint").foreachBatch(append)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_positions(spark: SparkSession, work_dir: str) -> DataFrame:
    """The current position of every item, from the updates table of ``work_dir``."""
    latest = ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in (PA_EXPORT[name] for name in LATEST))
    schema = f"{', '.join(f'{c} string' for c in ITEM)}, latest struct<{latest}>, total_usage decimal(38,4), batch long"
    updates = spark.read.schema(schema).parquet(f"{work_dir}/updates")
    newest = updates.groupBy(*ITEM).agg(F.max_by(F.struct("latest", "total_usage"), "batch").alias("row"))
    return positions(newest.select(*ITEM, "row.*"))
