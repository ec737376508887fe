import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import assert_matches_sql, tables_dir
from kontor.operators import anomalies as an
from kontor.operators import contracts as con
from kontor.operators import sourcing as src
from kontor.plans import anomalies as an_jobs
from kontor.plans import contracts as con_jobs
from kontor.plans import sourcing as src_jobs

CASES = [
    (src_jobs.single_source_flag, src_jobs.SINGLE_SOURCE_FLAG_SQL),
    (src_jobs.single_source_report, src_jobs.SINGLE_SOURCE_REPORT_SQL),
    (src_jobs.single_source_history, src_jobs.SINGLE_SOURCE_HISTORY_SQL),
    (con_jobs.union_contract_shards, con_jobs.UNION_CONTRACT_SHARDS_SQL),
    (con_jobs.latest_contracts, con_jobs.LATEST_CONTRACTS_SQL),
    (con_jobs.contracts_with_customers, con_jobs.CONTRACTS_WITH_CUSTOMERS_SQL),
    (con_jobs.customer_contract_value, con_jobs.CUSTOMER_CONTRACT_VALUE_SQL),
    (con_jobs.contract_renewal_outlook, con_jobs.CONTRACT_RENEWAL_OUTLOOK_SQL),
    (an_jobs.revenue_series, an_jobs.REVENUE_SERIES_SQL),
    (an_jobs.isolated_anomalies, an_jobs.ISOLATED_ANOMALIES_SQL),
    (an_jobs.revenue_anomaly_report, an_jobs.REVENUE_ANOMALY_REPORT_SQL),
    (an_jobs.recurring_revenue_bridge, an_jobs.RECURRING_REVENUE_BRIDGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_duckdb_sql(spark, job, sql, folder):
    d = tables_dir(folder)
    assert_matches_sql(job(spark, d), sql, d, f"{job.__name__}@{folder}")


def _ledger(spark, rows):
    return spark.createDataFrame(
        rows, "part_i_d string, supplier_i_d string, process_date date, part_type int"
    )


def test_single_source_worked_example(spark):
    rows = [
        ("P1", "S1", dt.date(2023, 5, 31), 10),
        ("P1", "S2", dt.date(2023, 6, 1), 10),
    ]
    probes = spark.createDataFrame([("P1", dt.date(2024, 6, 1))], "part_i_d string, as_of date")
    out = src.single_source_flag(probes, _ledger(spark, rows)).collect()
    assert out[0]["part_is_single_sourced"] is True
    rows.append(("P1", "S3", dt.date(2025, 1, 1), 10))
    out = src.single_source_flag(probes, _ledger(spark, rows)).collect()
    assert out[0]["part_is_single_sourced"] is False


def test_single_source_blank_and_unknown_parts_are_null(spark):
    rows = [
        ("  ", "S1", dt.date(2024, 1, 1), 10),
        (None, "S1", dt.date(2024, 1, 1), 10),
        ("P2", None, dt.date(2024, 1, 1), 10),
    ]
    out = src.single_source_report(_ledger(spark, rows), as_of=dt.date(2024, 6, 1)).collect()
    assert len(out) == 3
    assert all(r["part_is_single_sourced"] is None for r in out)


def test_later_as_of_never_counts_more(spark):
    d = tables_dir("sf0.01")
    flags = src_jobs.single_source_flag(spark, d)
    early = flags.where(F.col("as_of") == dt.date(2023, 6, 30)).alias("e")
    late = flags.where(F.col("as_of") == dt.date(2024, 12, 31)).alias("l")
    # a part single-sourced early cannot have several suppliers later
    bad = early.join(late, F.col("e.part_i_d").eqNullSafe(F.col("l.part_i_d"))).where(
        (F.col("e.part_is_single_sourced").isNull()) & (F.col("l.part_is_single_sourced").isNotNull())
    )
    assert bad.count() == 0


def test_latest_contracts_keeps_ties_and_null_groups(spark):
    rows = [
        ("vk", "1", "100", "K1", 1),
        ("vk", "2", "100", "K1", 2),
        ("sv", "3", "100", "K1", 2),
        ("wv", "4", "100", None, None),
        ("wv", "5", "100", None, None),
        ("mv", "6", "200", "K2", None),
        ("mv", "7", "200", "K2", 3),
    ]
    df = spark.createDataFrame(
        rows, "shard string, vertrag_nr string, firma_vertrag string, kunde string, x_index int"
    )
    out = sorted(r["vertrag_nr"] for r in con.latest_contracts(df).collect())
    assert out == ["2", "3", "4", "5", "7"]


@pytest.mark.parametrize(
    "values,flagged",
    [
        (["100", "100", "150", "100"], [3]),
        (["100", "100", "150", "150"], []),
        (["100", "110", "121"], [2]),
        (["100", None, "100"], [2]),
        (["100", "n/a", "100"], [2]),
    ],
)
def test_anomaly_worked_examples(spark, values, flagged):
    cols = [f"m{i}" for i in range(len(values))]
    wide = spark.createDataFrame([(1, *values)], ", ".join(["row_id long"] + [f"{c} string" for c in cols]))
    out = an.wide_isolated_anomalies(wide, ["row_id"], cols).where("is_anomaly").collect()
    assert sorted(r["pos"] for r in out) == flagged


def test_long_form_anomalies_equal_wide_form(spark):
    d = tables_dir("sf0.01")
    wide = spark.read.parquet(f"{d}/revenue_sheet.parquet")
    from kontor.sources.tables import REVENUE_MONTH_COLUMNS

    series = an.revenue_series(wide, ["row_id"], REVENUE_MONTH_COLUMNS)
    long_flags = an.isolated_anomalies(series, ["row_id"]).select("row_id", "pos", "is_anomaly")
    wide_flags = an.wide_isolated_anomalies(wide, ["row_id"], REVENUE_MONTH_COLUMNS).select(
        "row_id", "pos", "is_anomaly"
    )
    assert sorted(long_flags.collect()) == sorted(wide_flags.collect())


def test_repeated_value_never_flagged(spark):
    d = tables_dir("sf0.01")
    flags = an_jobs.isolated_anomalies(spark, d).alias("f")
    series = an_jobs.revenue_series(spark, d)
    cur = series.alias("c")
    nxt = series.alias("n")
    joined = (
        flags.join(cur, (F.col("f.row_id") == F.col("c.row_id")) & (F.col("f.pos") == F.col("c.pos")))
        .join(nxt, (F.col("n.row_id") == F.col("c.row_id")) & (F.col("n.pos") == F.col("c.pos") + 1))
        .where((F.col("c.value") == F.col("n.value")) & F.col("f.is_anomaly"))
    )
    assert joined.count() == 0


def test_contract_value_counts_only_latest_rows_and_merges_currency_case(spark):
    schema = (
        "firma_vertrag string, kunde string, x_index int, vertrag_nr string, "
        "waehrung string, jahreswert decimal(18,2), gueltig_bis date"
    )
    rows = [
        ("100", "K1", 1, "V1", "EUR", 100, None),  # an older version: not counted
        ("100", "K1", 2, "V1", "EUR", 200, None),
        ("100", "K1", 2, "V2", " eur", 50, dt.date(2025, 1, 1)),
        ("100", "K1", 2, "V2", "CHF", 10, None),
    ]
    df = spark.createDataFrame(
        [(a, b, c, d, e, Decimal(f), g) for a, b, c, d, e, f, g in rows], schema
    )
    got = {r["currency"]: r for r in con.customer_contract_value(df).collect()}
    assert got["EUR"]["contract_rows"] == 2 and got["EUR"]["contracts"] == 2
    assert float(got["EUR"]["annual_value"]) == 250.0 and got["EUR"]["open_ended_rows"] == 1
    assert got["CHF"]["contract_rows"] == 1


def test_single_source_history_window_is_bounded_on_both_sides(spark):
    ledger = _ledger(
        spark,
        [
            ("P", "S1", dt.date(2023, 1, 15), 10),
            ("P", "S2", dt.date(2023, 3, 31), 10),
            ("P", "S1", dt.date(2024, 2, 29), 10),
            (" ", "S1", dt.date(2023, 2, 1), 10),
        ],
    )
    got = {
        (r["part_i_d"], r["as_of"]): (r["supplier_count"], r["part_is_single_sourced"])
        for r in src.single_source_history(ledger).collect()
    }
    assert got[("P", dt.date(2023, 1, 31))] == (1, True)
    assert got[("P", dt.date(2023, 2, 28))] == (1, True)  # S2 is not seen yet
    assert got[("P", dt.date(2023, 3, 31))] == (2, False)
    assert got[("P", dt.date(2024, 1, 31))] == (1, True)  # S1 of 2023-01-15 has left the window
    assert got[("P", dt.date(2024, 2, 29))] == (2, False)  # window from 2023-02-28
    assert got[(" ", dt.date(2023, 2, 28))] == (1, None)  # a blank part is never flagged
    assert min(a for _, a in got) == dt.date(2023, 1, 31)
    assert max(a for _, a in got) == dt.date(2024, 2, 29)


def test_renewal_outlook_by_hand(spark):
    """Made-up contracts: an end inside and at the edge of a month, open dates, a repeat, no value."""
    day = lambda text: text and dt.date.fromisoformat(text)
    rows = [
        ("A", day("2024-01-01"), day("2025-01-31"), 10, "EUR"), ("A", day("2024-01-01"), day("2025-01-31"), 10, "EUR"),
        ("B", None, day("2025-02-01"), 5, " eur"), ("C", day("2025-02-15"), None, 7, "EUR"),
        ("D", None, None, None, "EUR"), ("E", None, None, 3, None),
    ]
    contracts = spark.createDataFrame(
        [("1", "k", 1, nr, begin, end, value, currency) for nr, begin, end, value, currency in rows],
        "firma_vertrag string, kunde string, x_index int, vertrag_nr string, gueltig_ab date, "
        "gueltig_bis date, jahreswert int, waehrung string",
    ).withColumn("jahreswert", F.col("jahreswert").cast("decimal(18,2)"))
    found = {
        (r.currency, r.month.month): (r.expiring_contracts, int(r.expiring_value), int(r.remaining_value))
        for r in con.contract_renewal_outlook(contracts, dt.date(2025, 1, 1), months=3).collect()
    }
    assert found == {
        ("EUR", 1): (1, 10, 5), ("EUR", 2): (1, 5, 7), ("EUR", 3): (0, 0, 7),
        (None, 1): (0, 0, 3), (None, 2): (0, 0, 3), (None, 3): (0, 0, 3),
    }


def test_revenue_bridge_by_hand(spark):
    """Made-up customers: one in two rows, two without an id, one with an unknown cell."""
    rows = [
        (1, "a", "10", "15.005"), (2, "a", "5", ""), (3, None, "", "7"), (4, None, "8", None),
        (5, "b", "n/a", "3"), (6, "c", "4", "1"),
    ]
    wide = spark.createDataFrame([("S", *row) for row in rows], "sheet string, row_id long, customer_id string, m1 string, m2 string")
    got = an.recurring_revenue_bridge(wide, ["sheet"], ["m1", "m2"]).collect()
    want = ("S", "m2", *map(Decimal, ("27", "7", "0.01", "-3", "-8", "23.01")), 1)
    assert [tuple(row) for row in got] == [want]
