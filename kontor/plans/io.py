"""Source and sink jobs: tenant table scans and column-listed report writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kontor.session import new_output_path
from kontor.sources.reports import write_report
from kontor.sources.tables import read_table, scan_tenant_table

# Columns of the party report, in report order (a missing one is skipped).
PARTY_REPORT_COLUMNS = ["record_id", "registry_code", "branch_code", "name", "source"]


def tenant_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The part-supplier master of the tenant whose tables live in ``tables_dir``."""
    return scan_tenant_table(spark, tables_dir, "part_supplier")


def report_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the party report's existing columns in order, and read it back."""
    parties = read_table(spark, tables_dir, "party_records")
    path = new_output_path(spark, "party_report")
    written = write_report(parties, path, PARTY_REPORT_COLUMNS)
    return spark.read.parquet(path).select(*written)


# DuckDB: the tenant's part-supplier master as stored.
TENANT_TABLE_SCAN_SQL = "SELECT * FROM part_supplier"

# DuckDB: the party report's existing columns.
REPORT_WRITE_SQL = "SELECT record_id, registry_code, name, source FROM party_records"
