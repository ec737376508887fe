import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import assert_matches_sql, tables_dir
from kontor.operators import payments as pay
from kontor.plans import payments as jobs

CASES = [
    (jobs.payment_flags, jobs.PAYMENT_FLAGS_SQL),
    (jobs.payment_rates, jobs.PAYMENT_RATES_SQL),
    (jobs.payment_rate_rollup_monthly, jobs.PAYMENT_RATE_ROLLUP_MONTHLY_SQL),
    (jobs.early_payment_report, jobs.EARLY_PAYMENT_REPORT_SQL),
    (jobs.supplier_payment_rates, jobs.SUPPLIER_PAYMENT_RATES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_duckdb_sql(spark, job, sql, folder):
    d = tables_dir(folder)
    assert_matches_sql(job(spark, d), sql, d, f"{job.__name__}@{folder}")


def _ledger(spark, rows):
    schema = (
        "mvmt_object_i_d bigint, pur_inv_doc_date date, "
        "payment_netto_due_date date, payment_last_pay_date date"
    )
    return spark.createDataFrame(rows, schema)


def test_worked_example_two_early_one_on_time_one_unpaid(spark):
    day = dt.date(2023, 3, 1)
    due = dt.date(2023, 3, 31)
    ledger = _ledger(
        spark,
        [
            (1, day, due, dt.date(2023, 3, 20)),
            (2, day, due, dt.date(2023, 3, 30)),
            (3, day, due, due),
            (4, day, due, None),
        ],
    )
    rates = pay.payment_rates(ledger, "2023-01-01", "2023-12-31").collect()
    assert len(rates) == 1
    r = rates[0]
    assert r["conservative_paid_early_boolean"] == pytest.approx(2 / 3)
    assert r["conservative_paid_late_boolean"] == 0
    assert r["conservative_paid_on_time_boolean"] == pytest.approx(1 / 3)
    assert r["_weight"] == 4


def test_flags_null_when_a_date_is_missing_and_exactly_one_otherwise(spark):
    ledger = _ledger(
        spark,
        [
            (1, None, dt.date(2023, 1, 10), None),
            (2, None, None, dt.date(2023, 1, 10)),
            (3, None, dt.date(2023, 1, 10), dt.date(2023, 1, 12)),
        ],
    )
    out = {r["mvmt_object_i_d"]: r for r in pay.payment_flags(ledger).collect()}
    for i in (1, 2):
        assert (out[i]["paid_early"], out[i]["paid_late"], out[i]["paid_on_time"]) == (None,) * 3
    assert (out[3]["paid_early"], out[3]["paid_late"], out[3]["paid_on_time"]) == (0, 1, 0)


def test_rollup_drops_unknown_dates_and_weights_by_count(spark):
    rates = spark.createDataFrame(
        [
            (dt.date(2023, 1, 1), 1.0, 0.0, 0.0, 3),
            (dt.date(2023, 1, 2), 0.0, 1.0, 0.0, 1),
            (dt.date(2023, 1, 3), None, None, None, 5),
        ],
        "pur_inv_doc_date date, conservative_paid_early_boolean double, "
        "conservative_paid_late_boolean double, conservative_paid_on_time_boolean double, "
        "_weight bigint",
    )
    out = pay.monthly_payment_rates(rates).collect()
    assert len(out) == 1
    assert out[0]["conservative_early_payments_rate"] == pytest.approx(0.75)
    assert out[0]["_weight"] == 4


def test_report_is_written_and_independent_of_partitioning(spark):
    d = tables_dir("sf0.01")
    a = jobs.early_payment_report(spark, d)
    ledger = spark.read.parquet(f"{d}/pa_export.parquet").repartition(13, F.rand(7))
    b = pay.payment_rate_rollup(pay.payment_rates(ledger, jobs.REPORT_START, jobs.REPORT_END))
    assert sorted(a.collect()) == sorted(b.collect())
