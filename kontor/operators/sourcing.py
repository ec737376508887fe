"""Single sourcing: which parts had exactly one supplier in the recent past.

For a probe (part, as-of date) the suppliers counted are the distinct
non-NULL suppliers of ledger rows of that exact part id (any company, any
part type) whose process date is on or after one year before the as-of date.
There is no upper bound. One supplier gives TRUE, several FALSE, none NULL; a
NULL or blank part id always gives NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _supplier_last_seen(ledger: DataFrame) -> DataFrame:
    """One row per (part, supplier) with its latest process date.

    Reducing the ledger to distinct pairs before the join keeps a part that
    holds a large share of the ledger from fanning out against the probes.
    """
    return (
        ledger.where(
            F.col("part_i_d").isNotNull()
            & F.col("supplier_i_d").isNotNull()
            & F.col("process_date").isNotNull()
        )
        .groupBy("part_i_d", "supplier_i_d")
        .agg(F.max("process_date").alias("last_seen"))
    )


def single_source_flag(probes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Flag each distinct (part_i_d, as_of) probe; see the module docstring."""
    seen = _supplier_last_seen(ledger).alias("s")
    p = probes.select("part_i_d", F.col("as_of").cast("date").alias("as_of")).distinct().alias("p")
    joined = p.join(
        seen,
        (F.col("p.part_i_d") == F.col("s.part_i_d"))
        & (F.col("s.last_seen") >= F.add_months(F.col("p.as_of"), -12)),
        "left",
    )
    counted = joined.groupBy(F.col("p.part_i_d").alias("part_i_d"), F.col("p.as_of").alias("as_of")).agg(
        F.count(F.col("s.supplier_i_d")).alias("n")
    )
    blank = F.col("part_i_d").isNull() | F.col("part_i_d").rlike(r"^\s*$")
    flag = (
        F.when(blank | (F.col("n") == 0), F.lit(None).cast("boolean"))
        .when(F.col("n") == 1, F.lit(True))
        .otherwise(F.lit(False))
    )
    return counted.select("part_i_d", "as_of", flag.alias("part_is_single_sourced"))


def probes_for_dates(parts: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Every distinct part id (NULL included) paired with each as-of date.

    The dates become an array that is exploded per part: a generator, not a
    join, so no product of two tables is planned.
    """
    return (
        parts.select("part_i_d")
        .distinct()
        .select("part_i_d", F.explode(F.array(*[F.lit(d) for d in dates])).alias("as_of"))
    )


def single_source_report(
    ledger: DataFrame, as_of: dt.date | None = None, part_type: int = 10
) -> DataFrame:
    """Flag every distinct part of ``part_type`` as of ``as_of`` (default today).

    The type picks the parts; suppliers are counted over the whole ledger.
    """
    day = F.lit(as_of) if as_of is not None else F.current_date()
    parts = ledger.where(F.col("part_type") == part_type).select("part_i_d").distinct()
    probes = parts.select("part_i_d", day.alias("as_of"))
    return single_source_flag(probes, ledger).select("part_i_d", "part_is_single_sourced")


def single_source_history(
    ledger: DataFrame, part_type: int = 10, window_months: int = 12
) -> DataFrame:
    """Single-source flag of every part of ``part_type`` at each month end the
    ledger's process dates cover, counting the distinct suppliers seen in
    the window ``[as_of - window_months, as_of]`` (both ends included).

    Unlike :func:`single_source_flag` the window has an upper bound, so the
    flags form a history. Each distinct (part, supplier, date) is expanded
    to the at most ``window_months + 1`` month ends whose window holds it (a
    generator, not a join), and suppliers are counted per part and month
    end. The month ends of each part come from a sequence between the
    ledger's first and last process month (scalar subqueries), so no product
    of two tables is planned. A NULL or blank part id gives NULL.
    """
    step = F.expr("INTERVAL 1 MONTH")
    seen = (
        ledger.where(
            F.col("part_i_d").isNotNull()
            & F.col("supplier_i_d").isNotNull()
            & F.col("process_date").isNotNull()
        )
        .select("part_i_d", "supplier_i_d", "process_date")
        .distinct()
    )
    months = F.sequence(
        F.trunc("process_date", "month"),
        F.trunc(F.add_months("process_date", window_months), "month"),
        step,
    )
    active = (
        seen.select("part_i_d", "supplier_i_d", "process_date", F.explode(months).alias("_m"))
        .select("part_i_d", "supplier_i_d", "process_date", F.last_day("_m").alias("as_of"))
        .where(F.add_months("as_of", -window_months) <= F.col("process_date"))
        .select("part_i_d", "supplier_i_d", "as_of")
        .distinct()
    )
    counts = active.groupBy("part_i_d", "as_of").agg(F.count("supplier_i_d").alias("n"))

    dates = ledger.where(F.col("process_date").isNotNull())
    first = dates.select(F.min(F.trunc("process_date", "month"))).scalar()
    last = dates.select(F.max(F.trunc("process_date", "month"))).scalar()
    parts = ledger.where(F.col("part_type") == part_type).select("part_i_d").distinct()
    probes = parts.select("part_i_d", F.explode(F.sequence(first, last, step)).alias("_m")).select(
        "part_i_d", F.last_day("_m").alias("as_of")
    )
    joined = probes.join(counts, ["part_i_d", "as_of"], "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    blank = F.col("part_i_d").isNull() | F.col("part_i_d").rlike(r"^\s*$")
    flag = (
        F.when(blank | (n == 0), F.lit(None).cast("boolean"))
        .when(n == 1, F.lit(True))
        .otherwise(F.lit(False))
    )
    return joined.select("part_i_d", "as_of", n.cast("long").alias("supplier_count"),
                         flag.alias("part_is_single_sourced"))
