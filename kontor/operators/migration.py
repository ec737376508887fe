"""Release staged customer records to the target system, or quarantine them with the reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.operators.quality import CUSTOMER_NUMBER, validate_records

NUMBER_CONFLICT = "customer number used by several records"


def judge_records(staged: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Every distinct staged record with ``reason``: its fired rules, a number conflict, or NULL if it may be released.

    Records without a fault that share a customer number are in conflict, and
    none of them may be released, because nothing tells which one is right.
    Faulty records cause no conflict.
    """
    checked = validate_records(staged.distinct(), verdicts)
    shared = (
        checked.where("status = 'ok'").groupBy(F.col(CUSTOMER_NUMBER).alias("_number")).agg(F.count("*").alias("n"))
        .where("n > 1").select("_number")
    )
    conflict = F.col("_number").isNotNull() & (F.col("status") == "ok")
    return checked.join(shared, F.col(CUSTOMER_NUMBER) == F.col("_number"), "left").select(
        *staged.columns,
        F.when(F.col("status") != "ok", F.col("deficiency_message")).when(conflict, NUMBER_CONFLICT).alias("reason"),
    )


def split_released(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The records to release, as they were staged, and those to quarantine with their ``reason``."""
    return judged.where("reason IS NULL").drop("reason"), judged.where("reason IS NOT NULL")
