"""Incremental jobs: streamed payment rates and the batch-wise contract merge."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from helpers import assert_matches_sql, assert_same_rows, tables_dir
from kontor.operators import contracts as con
from kontor.operators import payments as pay
from kontor.plans import contracts as contract_jobs
from kontor.plans import payments as payment_jobs
from kontor.plans import stock_history as history_jobs
from kontor.sources.tables import PA_EXPORT, read_table
from kontor.streaming.contracts import merge_history, merge_latest, run_contract_merge, version_periods
from kontor.streaming.payments import current_payment_rates, start_payment_rates_stream
from kontor.streaming.stock import current_positions, item_totals, positions, start_stock_stream

START, END = payment_jobs.LEDGER_START, payment_jobs.LEDGER_END


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_job_equals_batch_rates(spark, folder):
    d = tables_dir(folder)
    assert_matches_sql(
        payment_jobs.payment_rates_stream(spark, d), payment_jobs.PAYMENT_RATES_SQL, d, folder
    )


def _split_ledger(spark, folder, scratch, parts):
    """Write the ledger as ``parts`` files, rows dealt out by a hash."""
    ledger = read_table(spark, tables_dir(folder), "pa_export")
    bucket = F.pmod(F.xxhash64(*ledger.columns), F.lit(parts))
    paths = []
    for i in range(parts):
        path = os.path.join(scratch, f"in-{i}")
        ledger.where(bucket == i).write.parquet(path)
        paths.append(path)
    return ledger, paths


def test_stream_restart_counts_every_row_once(spark, scratch):
    ledger, paths = _split_ledger(spark, "sf0.01", scratch, 3)
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    work = os.path.join(scratch, "work")

    def arrive(i):
        for f in os.listdir(paths[i]):
            if f.endswith(".parquet"):
                os.link(os.path.join(paths[i], f), os.path.join(source, f"{i}-{f}"))

    arrive(0)
    arrive(1)
    start_payment_rates_stream(spark, source, work, START, END, max_files_per_trigger=1).awaitTermination()
    # A stop, then more files (with invoice dates long past) and a restart.
    arrive(2)
    start_payment_rates_stream(spark, source, work, START, END, max_files_per_trigger=1).awaitTermination()
    # A restart with nothing new changes nothing.
    start_payment_rates_stream(spark, source, work, START, END).awaitTermination()
    got = current_payment_rates(spark, work)
    expected = pay.payment_rates(ledger, START, END)
    assert_same_rows(got.collect(), expected.select(*got.columns).collect(), got.columns, "restart")


def test_stream_reads_with_declared_schema(spark, scratch):
    _, paths = _split_ledger(spark, "odd", scratch, 1)
    work = os.path.join(scratch, "work")
    start_payment_rates_stream(spark, paths[0], work, START, END).awaitTermination()
    rates = current_payment_rates(spark, work)
    assert rates.schema["_weight"].dataType.simpleString() == "bigint"
    assert PA_EXPORT["pur_inv_doc_date"].dataType.simpleString() == "date"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merge_job_equals_latest_contracts(spark, folder):
    d = tables_dir(folder)
    got = contract_jobs.latest_contracts_merge(spark, d)
    assert_matches_sql(got, contract_jobs.LATEST_CONTRACTS_MERGE_SQL, d, folder)


def test_merge_is_independent_of_batch_order_and_resumes(spark, scratch):
    contracts = contract_jobs.union_contract_shards(spark, tables_dir("odd"))
    expected = con.latest_contracts(contracts).drop("rownum").collect()
    cols = contracts.columns
    newest_first = run_contract_merge(spark, contracts, os.path.join(scratch, "a"), descending=True)
    assert_same_rows(newest_first.collect(), expected, cols, "descending")
    # A planned stop after two batches, then a resume in the same folder.
    work = os.path.join(scratch, "b")
    partial = run_contract_merge(spark, contracts, work, stop_after=2)
    assert partial.count() <= len(expected) + contracts.count()
    resumed = run_contract_merge(spark, contracts, work)
    assert_same_rows(resumed.collect(), expected, cols, "resumed")
    # Resuming a finished merge applies no batch twice.
    again = run_contract_merge(spark, contracts, work)
    assert_same_rows(again.collect(), expected, cols, "again")


def test_merge_takes_in_later_deliveries(spark, scratch):
    contracts = contract_jobs.union_contract_shards(spark, tables_dir("odd"))
    later = F.crc32(F.coalesce("kunde", F.lit(""))) % 3 == 0
    work = os.path.join(scratch, "kept")
    run_contract_merge(spark, contracts.where(~later), work)
    got = run_contract_merge(spark, contracts.where(later), work)
    expected = con.latest_contracts(contracts).drop("rownum")
    assert_same_rows(got.collect(), expected.collect(), contracts.columns, "two deliveries")


def test_merge_rules_higher_replaces_equal_joins_lower_ignored(spark):
    schema = "firma_vertrag string, kunde string, x_index int, vertrag_nr string"
    target = spark.createDataFrame(
        [("100", "K1", 2, "a"), ("100", "K2", 1, "b"), ("100", None, None, "c")], schema
    )
    batch = spark.createDataFrame(
        [
            ("100", "K1", 2, "d"),  # same index: joins
            ("100", "K1", 1, "e"),  # lower: ignored
            ("100", "K2", 3, "f"),  # higher: replaces
            ("100", None, 0, "g"),  # a number beats an unknown index
            ("200", "K9", None, "h"),  # new group
        ],
        schema,
    )

    def key(row):
        return tuple((v is None, str(v)) for v in row)

    got = sorted((tuple(r) for r in merge_latest(target, batch).collect()), key=key)
    assert got == sorted(
        [
            ("100", "K1", 2, "a"),
            ("100", "K1", 2, "d"),
            ("100", "K2", 3, "f"),
            ("100", None, 0, "g"),
            ("200", "K9", None, "h"),
        ],
        key=key,
    )


def test_stream_job_reads_a_ledger_stored_as_a_folder(spark, scratch):
    ledger = read_table(spark, tables_dir("odd"), "pa_export")
    ledger.repartition(3).write.parquet(os.path.join(scratch, "pa_export.parquet"))
    got = payment_jobs.payment_rates_stream(spark, scratch)
    expected = pay.payment_rates(ledger, START, END)
    assert_same_rows(got.collect(), expected.select(*got.columns).collect(), got.columns, "folder")


def _bucket_files(work):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f))
            for d, _, files in os.walk(os.path.join(work, "table")) for f in files if f.endswith(".parquet")}


@pytest.mark.parametrize("merge", [merge_latest, merge_history])
def test_a_batch_for_one_customer_rewrites_one_bucket(spark, scratch, merge):
    contracts = contract_jobs._all_contracts(spark, tables_dir("sf0.001"))
    run_contract_merge(spark, contracts, scratch, merge=merge)
    before = _bucket_files(scratch)
    one = contracts.where("kunde IS NOT NULL").limit(1).withColumn("x_index", F.lit(99)).withColumn("gueltig_ab", F.lit(None).cast("date"))
    row = one.first()
    after_merge = run_contract_merge(spark, spark.createDataFrame([row], contracts.schema), scratch, merge=merge)
    after = _bucket_files(scratch)
    gone = {os.path.dirname(f) for f in before.keys() - after.keys()}
    assert len(before) > 5 and len(gone) == 1 and {os.path.dirname(f) for f in after.keys() - before.keys()} == gone
    expected = merge(None, contracts.unionByName(spark.createDataFrame([row], contracts.schema)))
    assert after_merge.exceptAll(expected).isEmpty() and expected.exceptAll(after_merge).isEmpty()


def test_an_unfinished_replacement_is_repeated(spark, scratch, monkeypatch):
    """Stop right after a batch is recorded and before its buckets are replaced."""
    contracts = contract_jobs._all_contracts(spark, tables_dir("sf0.001"))
    run_contract_merge(spark, contracts, scratch, stop_after=2)
    reader = type(spark.read)
    parquet = reader.parquet

    def stop(self, *paths, **options):
        if "/merged/" in str(paths[0]):
            raise KeyboardInterrupt
        return parquet(self, *paths, **options)

    monkeypatch.setattr(reader, "parquet", stop)
    with pytest.raises(KeyboardInterrupt):
        run_contract_merge(spark, contracts, scratch)
    monkeypatch.undo()
    found = run_contract_merge(spark, contracts, scratch)
    expected = merge_latest(None, contracts)
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_version_history_matches_duckdb_sql(spark, folder):
    found = contract_jobs.contract_version_history(spark, tables_dir(folder))
    assert_matches_sql(found, contract_jobs.CONTRACT_VERSION_HISTORY_SQL, tables_dir(folder), folder)


def test_versions_that_start_late_are_never_current(spark):
    day = lambda text: text and dt.date.fromisoformat(text)
    rows = [("c", None, "2020-01-01"), ("c", 1, None), ("c", 2, "2022-01-01"), ("c", 3, "2021-06-01"), ("c", 3, "2023-01-01"),
            (None, 1, "2020-01-01"), (None, 1, "2020-01-01")]
    table = spark.createDataFrame([("1", k, x, day(d)) for k, x, d in rows], "firma_vertrag string, kunde string, x_index int, gueltig_ab date")
    found = {(r.kunde, r.x_index, r.gueltig_ab): (r.current_from, r.current_to, r.ever_current) for r in version_periods(table).collect()}
    last = (day("2021-06-01"), None, True)
    assert found == {
        ("c", None, day("2020-01-01")): (day("2020-01-01"), None, False), ("c", 1, None): (None, day("2021-05-31"), True),
        ("c", 2, day("2022-01-01")): (day("2022-01-01"), None, False), ("c", 3, day("2021-06-01")): last,
        ("c", 3, day("2023-01-01")): last, (None, 1, day("2020-01-01")): (day("2020-01-01"), None, True),
    }


def test_live_stock_is_right_for_any_arrival_and_after_a_restart(spark, scratch):
    ledger, paths = _split_ledger(spark, "sf0.01", scratch, 4)
    expected = positions(item_totals(ledger))
    for order in ([0, 1, 2, 3], [3, 1, 0, 2]):
        source, work = os.path.join(scratch, f"source{order[0]}"), os.path.join(scratch, f"work{order[0]}")
        os.makedirs(source)
        for n, i in enumerate(order):
            for f in os.listdir(paths[i]):
                if f.endswith(".parquet"):
                    os.link(os.path.join(paths[i], f), os.path.join(source, f"{n}-{f}"))
            if n in (1, 3):  # two files at a time, with a stop between
                start_stock_stream(spark, source, work, max_files_per_trigger=1).awaitTermination()
        start_stock_stream(spark, source, work).awaitTermination()
        found = current_positions(spark, work)
        assert_same_rows(found.collect(), expected.collect(), found.columns, str(order))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_live_stock_matches_duckdb_sql(spark, folder):
    found = history_jobs.live_stock_position(spark, tables_dir(folder))
    assert_matches_sql(found, history_jobs.LIVE_STOCK_POSITION_SQL, tables_dir(folder), folder)
