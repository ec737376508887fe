"""Payment timeliness jobs over the process ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from kontor.operators import payments as pay
from kontor.session import new_output_path
from kontor.sources.reports import write_table
from kontor.sources.tables import read_table, stream_source
from kontor.streaming.payments import current_payment_rates, start_payment_rates_stream

# Invoice-date window of the daily report, both ends included.
REPORT_START = dt.date(2022, 6, 11)
REPORT_END = dt.date(2024, 5, 31)
# Invoice-date window of the whole-ledger rates.
LEDGER_START = dt.date(2021, 1, 1)
LEDGER_END = dt.date(2025, 12, 31)


def payment_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ledger row, whether its invoice was paid early, late or on time."""
    return pay.payment_flags(read_table(spark, tables_dir, "pa_export"))


def payment_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily early/late/on-time rates and row counts over the whole ledger."""
    ledger = read_table(spark, tables_dir, "pa_export")
    return pay.payment_rates(ledger, LEDGER_START, LEDGER_END)


def payment_rate_rollup_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rates rolled up to calendar months, weighted by daily row counts."""
    return pay.monthly_payment_rates(payment_rates(spark, tables_dir))


def early_payment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily payment report for invoice dates 2022-06-11 to 2024-05-31,
    written as a table and returned from it."""
    ledger = read_table(spark, tables_dir, "pa_export")
    rates = pay.payment_rates(ledger, REPORT_START, REPORT_END)
    report = pay.payment_rate_rollup(rates, pay.INVOICE)
    return write_table(report, "early_payment_report")


def supplier_payment_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly early/late/on-time shares per supplier over the whole ledger."""
    ledger = read_table(spark, tables_dir, "pa_export")
    return pay.supplier_payment_rates(ledger, LEDGER_START, LEDGER_END)


_FLAGS_SQL = """
    CAST(date_diff('day', payment_last_pay_date, payment_netto_due_date) > 0 AS INT) AS e,
    CAST(date_diff('day', payment_last_pay_date, payment_netto_due_date) < 0 AS INT) AS l,
    CAST(date_diff('day', payment_last_pay_date, payment_netto_due_date) = 0 AS INT) AS o
"""

# DuckDB: one row per ledger row with the three payment flags.
PAYMENT_FLAGS_SQL = """
SELECT mvmt_object_i_d, pur_inv_doc_date, payment_netto_due_date, payment_last_pay_date,
       CAST(date_diff('day', payment_last_pay_date, payment_netto_due_date) > 0 AS INT) AS paid_early,
       CAST(date_diff('day', payment_last_pay_date, payment_netto_due_date) < 0 AS INT) AS paid_late,
       CAST(date_diff('day', payment_last_pay_date, payment_netto_due_date) = 0 AS INT) AS paid_on_time
FROM pa_export
"""

# DuckDB: daily rates over invoice dates 2021-01-01..2025-12-31.
PAYMENT_RATES_SQL = f"""
SELECT pur_inv_doc_date,
       AVG(e)::DOUBLE AS conservative_paid_early_boolean,
       AVG(l)::DOUBLE AS conservative_paid_late_boolean,
       AVG(o)::DOUBLE AS conservative_paid_on_time_boolean,
       COUNT(*)::BIGINT AS _weight
FROM (SELECT pur_inv_doc_date, {_FLAGS_SQL} FROM pa_export
      WHERE pur_inv_doc_date BETWEEN DATE '2021-01-01' AND DATE '2025-12-31')
GROUP BY pur_inv_doc_date
"""

# DuckDB: monthly roll-up of the daily rates, weighted by daily counts.
PAYMENT_RATE_ROLLUP_MONTHLY_SQL = f"""
WITH daily AS ({PAYMENT_RATES_SQL})
SELECT date_trunc('month', pur_inv_doc_date)::DATE AS invoice_month,
       (SUM(conservative_paid_early_boolean * _weight) / SUM(_weight))::DOUBLE AS conservative_early_payments_rate,
       (SUM(conservative_paid_late_boolean * _weight) / SUM(_weight))::DOUBLE AS conservative_late_payments_rate,
       (SUM(conservative_paid_on_time_boolean * _weight) / SUM(_weight))::DOUBLE AS conservative_on_time_payments_rate,
       SUM(_weight)::BIGINT AS _weight
FROM daily
WHERE conservative_paid_early_boolean IS NOT NULL
GROUP BY 1
"""

# DuckDB: the daily report for invoice dates 2022-06-11..2024-05-31.
EARLY_PAYMENT_REPORT_SQL = f"""
SELECT pur_inv_doc_date,
       AVG(e)::DOUBLE AS conservative_early_payments_rate,
       AVG(l)::DOUBLE AS conservative_late_payments_rate,
       AVG(o)::DOUBLE AS conservative_on_time_payments_rate,
       COUNT(*)::BIGINT AS _weight
FROM (SELECT pur_inv_doc_date, {_FLAGS_SQL} FROM pa_export
      WHERE pur_inv_doc_date BETWEEN DATE '2022-06-11' AND DATE '2024-05-31')
GROUP BY pur_inv_doc_date
HAVING COUNT(e) > 0
"""


# DuckDB: monthly shares per supplier over invoice dates 2021-01-01..2025-12-31.
SUPPLIER_PAYMENT_RATES_SQL = f"""
SELECT supplier_i_d, date_trunc('month', pur_inv_doc_date)::DATE AS invoice_month,
       AVG(e)::DOUBLE AS early_rate, AVG(l)::DOUBLE AS late_rate, AVG(o)::DOUBLE AS on_time_rate,
       COUNT(e)::BIGINT AS paid_rows, COUNT(*)::BIGINT AS _weight
FROM (SELECT supplier_i_d, pur_inv_doc_date, {_FLAGS_SQL} FROM pa_export
      WHERE pur_inv_doc_date BETWEEN DATE '2021-01-01' AND DATE '2025-12-31')
GROUP BY 1, 2
"""


def payment_rates_stream(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Daily rates over the whole ledger kept by a stream over the ledger
    files; runs until every file present is processed, then returns the
    current rates.

    A later call
    with the same ``work_dir`` resumes and reads only new files.
    """
    source, only = stream_source(tables_dir, "pa_export")
    work = work_dir or new_output_path(spark, "payment_rates_stream")
    query = start_payment_rates_stream(
        spark, source, work, LEDGER_START, LEDGER_END, file_glob=only
    )
    query.awaitTermination()
    return current_payment_rates(spark, work)
