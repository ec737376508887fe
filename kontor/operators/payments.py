"""Payment timeliness: how many supplier invoices are paid early, late, on time.

``n`` is the number of days from the last payment to the net due date. A
positive ``n`` means paid early, a negative one late, zero on time. Unpaid
invoices (no payment date) have no ``n``; they count in a date's weight but
not in its rates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DUE = "payment_netto_due_date"
PAID = "payment_last_pay_date"
INVOICE = "pur_inv_doc_date"

RATE_COLUMNS = (
    "conservative_paid_early_boolean",
    "conservative_paid_late_boolean",
    "conservative_paid_on_time_boolean",
)
ROLLUP_COLUMNS = (
    "conservative_early_payments_rate",
    "conservative_late_payments_rate",
    "conservative_on_time_payments_rate",
)


def days_before_due() -> Column:
    """Days from payment to due date; NULL if either date is missing."""
    return F.datediff(F.col(DUE), F.col(PAID))


def _flags(n: Column) -> tuple[Column, Column, Column]:
    return (
        (n > 0).cast("int"),
        (n < 0).cast("int"),
        (n == 0).cast("int"),
    )


def payment_flags(ledger: DataFrame) -> DataFrame:
    """Per ledger row: paid_early, paid_late, paid_on_time as 1/0 (NULL if unknown)."""
    early, late, on_time = _flags(days_before_due())
    return ledger.select(
        "mvmt_object_i_d",
        INVOICE,
        DUE,
        PAID,
        early.alias("paid_early"),
        late.alias("paid_late"),
        on_time.alias("paid_on_time"),
    )


def payment_rates(
    ledger: DataFrame, start: dt.date | str, end: dt.date | str
) -> DataFrame:
    """Per invoice date in ``[start, end]``: mean of each flag and the row count.

    Means skip unpaid rows; ``_weight`` counts every row of the date. The
    aggregation is partial (map-side), so a date holding a large share of
    the ledger costs one small record per task in the shuffle.
    """
    n = days_before_due()
    early, late, on_time = _flags(n)
    return (
        ledger.where(F.col(INVOICE).between(F.lit(start).cast("date"), F.lit(end).cast("date")))
        .groupBy(INVOICE)
        .agg(
            F.avg(early).alias(RATE_COLUMNS[0]),
            F.avg(late).alias(RATE_COLUMNS[1]),
            F.avg(on_time).alias(RATE_COLUMNS[2]),
            F.count(F.lit(1)).alias("_weight"),
        )
    )


def payment_rate_rollup(
    rates: DataFrame, by: str | Column = INVOICE, by_name: str | None = None
) -> DataFrame:
    """Roll daily rates up to the grouping ``by``, weighted by each date's count.

    Dates with an unknown rate are dropped first. A rate is
    ``sum(rate * w) / sum(w)``, or the plain mean when the weights sum to 0.
    """
    key = F.col(by) if isinstance(by, str) else by
    name = by_name or (by if isinstance(by, str) else "group")
    known = rates.dropna(subset=[*RATE_COLUMNS, "_weight"])
    w = F.col("_weight")
    total = F.sum(w)
    rolled = [
        F.when(total != 0, F.sum(F.col(r) * w) / total).otherwise(F.avg(r)).alias(out)
        for r, out in zip(RATE_COLUMNS, ROLLUP_COLUMNS)
    ]
    return known.groupBy(key.alias(name)).agg(*rolled, total.cast("long").alias("_weight"))


def monthly_payment_rates(rates: DataFrame) -> DataFrame:
    """Daily rates rolled up to calendar months (month given as its first day)."""
    return payment_rate_rollup(
        rates, F.trunc(F.col(INVOICE), "month"), by_name="invoice_month"
    )


SUPPLIER = "supplier_i_d"


def supplier_payment_rates(
    ledger: DataFrame, start: dt.date | str, end: dt.date | str
) -> DataFrame:
    """Per supplier and invoice month in ``[start, end]``: the shares of
    invoices paid early, late and on time among those with a known payment,
    the number of such invoices (``paid_rows``) and all rows (``_weight``).

    Rows without a supplier form their own group. The aggregate is partial,
    so a supplier holding a large share of the ledger adds one record per
    task and month to the shuffle.
    """
    n = days_before_due()
    early, late, on_time = _flags(n)
    return (
        ledger.where(F.col(INVOICE).between(F.lit(start).cast("date"), F.lit(end).cast("date")))
        .groupBy(F.col(SUPPLIER), F.trunc(F.col(INVOICE), "month").alias("invoice_month"))
        .agg(
            F.avg(early).alias("early_rate"),
            F.avg(late).alias("late_rate"),
            F.avg(on_time).alias("on_time_rate"),
            F.count(n).alias("paid_rows"),
            F.count(F.lit(1)).alias("_weight"),
        )
    )
