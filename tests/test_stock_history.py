"""Month-end stock, part classes and forecast accuracy against plain loops over made-up movements."""

import datetime as dt
import random
import statistics
from decimal import Decimal

import pytest

from helpers import assert_matches_sql, tables_dir
from kontor.operators.inventory import demand, history
from kontor.plans import quality
from kontor.plans import stock_history as jobs
from kontor.sources.reports import write_table

CASES = [
    (jobs.month_end_stock_value, jobs.MONTH_END_STOCK_VALUE_SQL),
    (jobs.part_abc_xyz, jobs.PART_ABC_XYZ_SQL),
    (jobs.forecast_accuracy, jobs.FORECAST_ACCURACY_SQL),
    (quality.customer_migration_load, quality.CUSTOMER_MIGRATION_LOAD_SQL),
]
LEDGER = (
    "company string, part_i_d string, mvmt_m_r_p_area string, mvmt_object_i_d long, mvmt_creation_date_time timestamp_ntz, "
    "mvmt_on_hand decimal(18,4), mvmt_average_costs_total_corp_cur decimal(18,4), mvmt_usage decimal(18,4)"
)
AMOUNT = lambda x: None if x is None else Decimal(x)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_duckdb_sql(spark, job, sql, folder):
    assert_matches_sql(job(spark, tables_dir(folder)), sql, tables_dir(folder), folder)


def _ledger(spark, rows):
    return spark.createDataFrame([(*r[:5], *map(AMOUNT, r[5:])) for r in rows], LEDGER)


def test_an_item_at_rest_keeps_its_value(spark):
    day = dt.datetime
    rows = [
        ("1", "a", None, 1, day(2022, 1, 5), 10, 2, 0), ("1", "a", None, 2, day(2022, 1, 31, 23), 5, 2, 0),
        ("1", "a", None, 3, day(2022, 1, 31, 23), 7, 2, 0),  # the higher id counts at the same time
        ("1", "b", None, 4, day(2022, 3, 1), 0, 9, 0), ("1", "b", None, 5, day(2023, 2, 1), 1, 9, 0),
        ("1", "b", None, 5, day(2023, 2, 1), 1, 9, 0),
        ("2", "a", "X", 6, day(2023, 4, 2), None, 2, 0), ("2", None, "X", 7, day(2023, 5, 2), 4, 2, 0),
        ("2", "c", "X", 8, day(2023, 1, 2), 3, 3, 0),
    ]
    found = {(r.company, r.mvmt_m_r_p_area, r.month_end): (r.stock_value, r["items"])
             for r in history.month_end_stock_value(_ledger(spark, rows)).collect()}
    months = [dt.date(2022 + m // 12, m % 12 + 1, 1) for m in range(15)]
    last = lambda d: (d.replace(day=28) + dt.timedelta(4)).replace(day=1) - dt.timedelta(1)
    expected = {("1", None, last(m)): (14.0, 1) for m in months[:13]}
    expected[("1", None, dt.date(2023, 2, 28))] = (23.0, 2)
    expected |= {("2", "X", last(m)): (9.0, 1) for m in months[12:14]}
    assert found == expected


def test_part_classes_with_one_company_holding_most_parts(spark):
    rng = random.Random(3)
    rows = []
    for part in range(700):
        company = "big" if part % 20 else str(part % 3)
        for _ in range(rng.randint(1, 5)):
            when = dt.datetime(2023, rng.randint(1, 8), rng.randint(1, 28))
            usage = rng.choice([None, 0, 1, 5, 5, 40, -3])
            rows.append((company, f"p{part}", None, 1, when, 1, rng.choice([None, 1, 2, 30]), usage))
    rows += [("one", "x", None, 1, dt.datetime(2023, 1, 1), 1, 1, 5), ("none", "y", None, 1, None, 1, 1, 5)]
    found = {(r.company, r.part_i_d): tuple(r)[2:] for r in history.part_classes(_ledger(spark, rows), write_table).collect()}

    expected = {}
    for company in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == company]
        months = [r[4].month for r in own if r[4]]
        span = range(min(months, default=1), max(months, default=0) + 1)
        values = {p: sum((r[7] or 0) * (r[6] or 0) for r in own if r[1] == p) for p in {r[1] for r in own}}
        total, before = sum(v for v in values.values() if v > 0), 0
        for part, value in sorted(values.items(), key=lambda x: (-x[1], x[0])):
            abc = "C" if value <= 0 else "A" if before < 0.8 * total else "B" if before < 0.95 * total else "C"
            used = [sum(r[7] or 0 for r in own if r[1] == part and r[4] and r[4].month == m) for m in span]
            spread = statistics.stdev(used) / statistics.mean(used) if len(used) > 1 and sum(used) > 0 else None
            xyz = "Z" if spread is None or spread > 1 else "Y" if spread > 0.5 else "X"
            expected[company, part] = (value, abc, spread and pytest.approx(spread), xyz)
            before += value
    assert found == expected


def test_forecast_weeks_of_overlapping_runs(spark):
    rng = random.Random(8)
    start = dt.date(2024, 1, 3)
    moves = [("1", rng.choice("ab"), None, 1, dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randint(0, 1400)), 1, 1,
              rng.choice([None, 1, 2, 7])) for _ in range(300)]
    runs = [(part, start + dt.timedelta(days=9 * run), week, rng.choice([None, -1, 4, 20]))
            for part in "abc" for run in range(4) for week in range(6)]
    forecast = spark.createDataFrame(
        [("part_consumption", "week", "company", "1", "part_i_d", p, n, d, AMOUNT(v)) for p, d, n, v in runs]
        + [("part_consumption", "month", "company", "1", "part_i_d", "a", 0, start, Decimal(5))],
        "metric string, frequency string, categorical_column string, categorical_value string, group_by_column string, "
        "group_by_value string, prediction_num int, prediction_date date, prediction_value_raw decimal(18,4)",
    )
    latest = max(m[4] for m in moves).date()
    expected = {}
    for part, day, week, value in runs:
        first = day + dt.timedelta(days=7 * week)
        if value is None or first + dt.timedelta(days=6) >= latest:
            continue
        actual = sum(m[7] or 0 for m in moves if m[1] == part and 0 <= (m[4].date() - first).days < 7)
        row = expected.setdefault(("1", part), [0, 0, 0, 0])
        for i, x in enumerate((1, value, actual, abs(value - actual))):
            row[i] += x
    found = {tuple(r)[:2]: list(r)[2:] for r in history.forecast_accuracy(forecast, _ledger(spark, moves)).collect()}
    assert found == expected and len(found) == 3


def test_released_and_quarantined_customers_are_the_distinct_staged_ones(spark):
    folder = tables_dir("odd")
    released, held = quality.customer_migration_tables(spark, folder)
    staged = spark.read.parquet(f"{folder}/customer_staging.parquet").distinct()
    both = released.unionByName(held.drop("reason"))
    assert both.exceptAll(staged).isEmpty() and staged.exceptAll(both).isEmpty()
    assert held.where("reason IS NULL OR reason = ''").isEmpty() and not held.isEmpty()
    number = "s_kunde_kunde__001_"
    assert released.groupBy(number).count().where("count > 1").isEmpty()


def test_lead_time_quantiles_stay_within_the_stated_error(spark):
    rng = random.Random(6)
    start = dt.date(2022, 1, 1)
    rows = [("1", "p", None, int(rng.paretovariate(1.2) * 5), start + dt.timedelta(days=rng.randint(0, 900))) for _ in range(60_000)]
    rows += [("1", "q", "A", days, dt.date(2023, month, 3)) for month, days in ((1, 4), (1, 9), (1, 9), (6, 30), (12, 5))]
    rows += [("1", "q", "A", None, start), ("1", "q", "A", 7, dt.date(2024, 1, 1)), ("1", "q", "A", 8, dt.date(2024, 12, 31))]
    table = spark.createDataFrame(rows, "company string, part_i_d string, area string, lead_days int, finished date")
    found = demand.lead_time_quantiles(table).collect()
    number = lambda day: day.year * 12 + day.month
    assert len(found) == len({(r[1], number(r[4])) for r in rows if r[3] is not None})
    for row in found:
        days = [r[3] for r in rows if r[1] == row.part_i_d and r[3] is not None and 0 <= number(row.month) - number(r[4]) < 12]
        assert row.observations == len(days) and row.lead_p50 <= row.lead_p95
        for share, value in ((0.5, row.lead_p50), (0.95, row.lead_p95)):
            assert value in days
            assert sum(d < value for d in days) <= (share + 0.01) * len(days)
            assert sum(d <= value for d in days) >= (share - 0.01) * len(days)
