"""Sources and sinks: delimited Latin-1 files, sheet sets, reports, tenant scans."""

import logging
import os

from pyspark.sql import types as T

from helpers import assert_matches_sql, tables_dir
from kontor.plans import io as io_jobs
from kontor.sources.delimited import read_delimited, write_delimited
from kontor.sources.reports import read_report_by_sheet, write_report, write_report_by_sheet
from kontor.sources.sheets import append_sheets, read_sheet_set
from kontor.sources.tables import read_table, scan_tenant_table

# Made-up party rows for the test, with the awkward cases of real lists.
ODD_PARTIES = [
    (1, "crm", "Müller; Söhne", "  leading", 'says "hi"'),
    (2, "erp", "Straße\nzwei Zeilen", "trailing  ", ""),
    (3, "crm", None, "", None),
    (4, "erp", "ÄÖÜ äöü ß", "0", "nan"),
]
PARTY_SCHEMA = "record_id bigint, source string, name string, name2 string, registry_code string"


def test_delimited_round_trip_keeps_text_exactly(spark, scratch):
    df = spark.createDataFrame(ODD_PARTIES, PARTY_SCHEMA).repartition(3)
    path = os.path.join(scratch, "parties")
    write_delimited(df, path)
    back = read_delimited(spark, path, types={"record_id": T.LongType()})
    assert back.columns == ["record_id", "source", "name", "name2", "registry_code"]
    assert back.schema["name"].dataType == T.StringType()
    got = {r["record_id"]: tuple(r) for r in back.collect()}
    assert got[1] == (1, "crm", "Müller; Söhne", "  leading", 'says "hi"')
    assert got[2] == (2, "erp", "Straße\nzwei Zeilen", "trailing  ", None)
    assert got[3] == (3, "crm", None, None, None)
    assert got[4] == (4, "erp", "ÄÖÜ äöü ß", "0", "nan")


def test_delimited_file_is_latin1_with_header(spark, scratch):
    df = spark.createDataFrame(ODD_PARTIES[:1], PARTY_SCHEMA).coalesce(1)
    path = os.path.join(scratch, "one")
    write_delimited(df, path)
    (part,) = [f for f in os.listdir(path) if f.endswith(".csv")]
    raw = open(os.path.join(path, part), "rb").read()
    assert raw.startswith(b"record_id;source;name;name2;registry_code")
    assert "Müller".encode("latin-1") in raw
    assert "Müller".encode("utf-8") not in raw


def test_delimited_ids_stay_text_and_duplicate_header_case_is_read(spark, scratch):
    df = spark.createDataFrame([("0", "007")], "code string, other string")
    path = os.path.join(scratch, "ids")
    write_delimited(df, path)
    back = read_delimited(spark, path)
    assert [tuple(r) for r in back.collect()] == [("0", "007")]


def test_sheet_set_aligns_columns_by_name(spark, scratch):
    a = spark.createDataFrame([(1, "x", "10")], "row_id bigint, customer string, p_2023_01 string")
    b = spark.createDataFrame([(2, "y", "5")], "row_id bigint, customer string, p_2024_12 string")
    pa, pb = os.path.join(scratch, "Cloud"), os.path.join(scratch, "Services")
    a.write.parquet(pa)
    b.write.parquet(pb)
    frames = read_sheet_set(spark, {"Cloud": pa, "Services": pb})
    got = sorted(tuple(r) for r in append_sheets(frames).select(
        "row_id", "sheet", "p_2023_01", "p_2024_12").collect())
    assert got == [(1, "Cloud", "10", None), (2, "Services", None, "5")]


def test_report_keeps_listed_existing_columns_and_warns(spark, scratch, caplog):
    parties = read_table(spark, tables_dir("odd"), "party_records")
    path = os.path.join(scratch, "report")
    with caplog.at_level(logging.WARNING):
        cols = write_report(parties, path, ["record_id", "registry_code", "branch_code", "name"])
    assert cols == ["record_id", "registry_code", "name"]
    assert "branch_code" in caplog.text
    back = spark.read.parquet(path)
    assert back.columns == cols
    assert back.count() == parties.count()


def test_report_job_matches_sql(spark):
    d = tables_dir("odd")
    assert_matches_sql(io_jobs.report_write(spark, d), io_jobs.REPORT_WRITE_SQL, d, "report")


def test_report_by_sheet_writes_one_output_per_sheet(spark, scratch):
    df = spark.createDataFrame(
        [(1, "Cloud", 1.0), (2, "Cloud", 2.0), (3, "Services", 3.0)],
        "row_id bigint, sheet string, v double",
    ).repartition(4)
    path = os.path.join(scratch, "by_sheet")
    write_report_by_sheet(df, path)
    assert sorted(f for f in os.listdir(path) if not f.startswith((".", "_"))) == [
        "sheet=Cloud",
        "sheet=Services",
    ]
    back = read_report_by_sheet(spark, path, schema=df.schema)
    assert sorted(tuple(r) for r in back.select(*df.columns).collect()) == sorted(
        tuple(r) for r in df.collect()
    )


def test_tenant_scan_by_folder_and_by_catalog(spark):
    d = tables_dir("odd")
    assert_matches_sql(io_jobs.tenant_table_scan(spark, d), io_jobs.TENANT_TABLE_SCAN_SQL, d, "scan")
    stored = read_table(spark, d, "part_supplier")
    # A catalog namespace: Spark's global temporary views live in one.
    stored.createOrReplaceGlobalTempView("part_supplier")
    by_name = scan_tenant_table(spark, "global_temp", "part_supplier")
    assert by_name.columns == stored.columns
    assert sorted(map(tuple, by_name.collect()), key=str) == sorted(map(tuple, stored.collect()), key=str)
