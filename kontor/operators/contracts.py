"""Contract reporting: the latest version of each customer's contracts.

Contracts live in several same-shaped shards and are versioned by
``x_index``. The latest version of a (company, customer) group is the highest
index; every row carrying it is kept, so ties keep all tied rows and repeated
rows stay repeated. NULL company or customer is a group of its own, and a
NULL index ranks after every number.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP = ("firma_vertrag", "kunde")


def union_contract_shards(*shards: DataFrame) -> DataFrame:
    """Append shards by column position, keeping duplicates."""
    if not shards:
        raise ValueError("at least one shard is needed")
    return reduce(DataFrame.union, shards)


def _latest_index(contracts: DataFrame) -> DataFrame:
    """Highest ``x_index`` per group; NULL when every index of the group is NULL."""
    return contracts.groupBy(*GROUP).agg(F.max("x_index").alias("_top"))


def latest_contracts(contracts: DataFrame) -> DataFrame:
    """Every contract row of rank 1 by ``x_index`` descending in its group,
    with ``rownum`` (the dense rank, always 1).

    Planned as a partial aggregate (highest index per group) joined back with
    null-safe keys rather than a window: a group holding a large share of the
    rows then needs no single task to sort it, and AQE can split that join
    partition.
    """
    top = _latest_index(contracts).alias("t")
    c = contracts.alias("c")
    cond = (
        F.col("c.firma_vertrag").eqNullSafe(F.col("t.firma_vertrag"))
        & F.col("c.kunde").eqNullSafe(F.col("t.kunde"))
        & F.col("c.x_index").eqNullSafe(F.col("t._top"))
    )
    return c.join(top, cond, "inner").select(
        *[F.col(f"c.{name}") for name in contracts.columns], F.lit(1).alias("rownum")
    )


def customer_since_dates(ledger: DataFrame) -> DataFrame:
    """Distinct (company, customer, two customer-since dates) of the ledger."""
    return ledger.select(
        "company", "customer_i_d", "customer_since", "x_xbestandskunde_seit"
    ).distinct()


def contracts_with_customers(contracts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Latest contracts left-joined to the customers' since-dates.

    A customer with several distinct date pairs yields one row per pair;
    NULL keys never match.
    """
    latest = latest_contracts(contracts).alias("c")
    cust = customer_since_dates(ledger).alias("p")
    joined = latest.join(
        cust,
        (F.col("c.firma_vertrag") == F.col("p.company"))
        & (F.col("c.kunde") == F.col("p.customer_i_d")),
        "left",
    )
    return joined.select(
        *[F.col(f"c.{name}") for name in latest.columns],
        F.col("p.customer_since"),
        F.col("p.x_xbestandskunde_seit"),
    )


def customer_contract_value(contracts: DataFrame) -> DataFrame:
    """Per company, customer and currency, over the latest contract versions:
    the number of contract rows and of distinct contract numbers, the summed
    annual value and the number of rows without an end date.

    Rows that were delivered twice count once. Currency codes are compared trimmed and in upper case, so ``'eur'`` and
    ``'EUR'`` add up; a NULL currency is a group of its own.
    """
    latest = latest_contracts(contracts.distinct())
    currency = F.upper(F.trim(F.col("waehrung")))
    return latest.groupBy(*GROUP, currency.alias("currency")).agg(
        F.count(F.lit(1)).alias("contract_rows"),
        F.count_distinct("vertrag_nr").alias("contracts"),
        F.sum("jahreswert").alias("annual_value"),
        F.count(F.when(F.col("gueltig_bis").isNull(), F.lit(1))).alias("open_ended_rows"),
    )


def contract_renewal_outlook(contracts: DataFrame, as_of: dt.date, months: int = 12) -> DataFrame:
    """What expires in each of the next ``months`` calendar months, per company and currency,
    and the annual value still under contract after each month.

    Only latest contract versions count, repeated rows once. A contract without
    a start date has begun, and one without an end date never ends; a missing
    annual value counts as 0. Every company and currency has a row for every month.
    Each task sums its own contracts first, so only sums per month are shuffled.
    """
    first = F.trunc(F.lit(as_of), "month")
    month = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda n: F.add_months(first, n)))
    last_day = F.last_day("month")
    ends, begins = F.col("gueltig_bis"), F.col("gueltig_ab")
    expires = F.coalesce(ends.between(F.col("month"), last_day), F.lit(False))
    remains = F.coalesce(begins <= last_day, F.lit(True)) & F.coalesce(ends > last_day, F.lit(True))
    value = F.coalesce("jahreswert", F.lit(0).cast("decimal(18,2)"))
    nothing = F.lit(0).cast("decimal(18,2)")
    return (
        latest_contracts(contracts)
        .distinct()
        .withColumn("currency", F.upper(F.btrim("waehrung", F.lit(" \t\n\r\x0b\x0c"))))
        .withColumn("month", month)
        .groupBy(F.col("firma_vertrag").alias("company"), "currency", "month")
        .agg(
            F.count_distinct(F.when(expires, F.col("vertrag_nr"))).alias("expiring_contracts"),
            F.sum(F.when(expires, value).otherwise(nothing)).cast("decimal(38,2)").alias("expiring_value"),
            F.sum(F.when(remains, value).otherwise(nothing)).cast("decimal(38,2)").alias("remaining_value"),
        )
    )
