"""Single-sourcing jobs over the process ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from kontor.operators import sourcing as src
from kontor.sources.reports import write_table
from kontor.sources.tables import read_table

# As-of dates probed for every part.
PROBE_DATES = [dt.date(2023, 6, 30), dt.date(2024, 12, 31)]
# As-of date of the part-type report (the operator's default is today).
REPORT_AS_OF = dt.date(2025, 1, 1)


def single_source_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-source flag of every ledger part id at each probe date."""
    ledger = read_table(spark, tables_dir, "pa_export")
    probes = src.probes_for_dates(ledger, PROBE_DATES)
    return src.single_source_flag(probes, ledger)


def single_source_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-source flags of the purchased parts (type 10), written as a table."""
    ledger = read_table(spark, tables_dir, "pa_export")
    report = src.single_source_report(ledger, as_of=REPORT_AS_OF, part_type=10)
    return write_table(report, "single_source_report")


def single_source_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly single-source history of the purchased parts (type 10)."""
    return src.single_source_history(read_table(spark, tables_dir, "pa_export"), part_type=10)


# DuckDB: suppliers seen in the year up to each month end, per type-10 part.
SINGLE_SOURCE_HISTORY_SQL = """
WITH parts AS (SELECT DISTINCT part_i_d FROM pa_export WHERE part_type = 10),
ends AS (
  SELECT last_day(m) AS as_of
  FROM (SELECT unnest(generate_series(date_trunc('month', min(process_date)),
                                      date_trunc('month', max(process_date)),
                                      INTERVAL 1 MONTH)) AS m
        FROM pa_export WHERE process_date IS NOT NULL)),
s AS (
  SELECT DISTINCT part_i_d, supplier_i_d, process_date FROM pa_export
  WHERE part_i_d IS NOT NULL AND supplier_i_d IS NOT NULL AND process_date IS NOT NULL),
c AS (
  SELECT p.part_i_d, CAST(e.as_of AS DATE) AS as_of, count(DISTINCT s.supplier_i_d) AS n
  FROM parts p CROSS JOIN ends e
  LEFT JOIN s ON s.part_i_d = p.part_i_d AND s.process_date <= e.as_of
             AND s.process_date >= CAST(e.as_of - INTERVAL 12 MONTH AS DATE)
  GROUP BY 1, 2)
SELECT part_i_d, as_of, n::BIGINT AS supplier_count,
       CASE WHEN part_i_d IS NULL OR regexp_matches(part_i_d, '^\\s*$') OR n = 0 THEN NULL
            WHEN n = 1 THEN TRUE ELSE FALSE END AS part_is_single_sourced
FROM c
"""


_FLAG_SQL = """
CASE WHEN p.part_i_d IS NULL OR regexp_matches(p.part_i_d, '^\\s*$') THEN NULL
     ELSE CASE (SELECT count(DISTINCT l.supplier_i_d) FROM pa_export l
                WHERE l.part_i_d = p.part_i_d
                  AND l.process_date >= CAST(p.as_of - INTERVAL 1 YEAR AS DATE))
          WHEN 0 THEN NULL WHEN 1 THEN TRUE ELSE FALSE END
END
"""

# DuckDB: the flag of every (distinct part, probe date), as a correlated count.
SINGLE_SOURCE_FLAG_SQL = f"""
WITH p AS (
  SELECT DISTINCT part_i_d, a.as_of
  FROM pa_export, (VALUES (DATE '2023-06-30'), (DATE '2024-12-31')) a(as_of)
)
SELECT p.part_i_d, p.as_of, {_FLAG_SQL} AS part_is_single_sourced FROM p
"""

# DuckDB: flags of the distinct type-10 parts as of 2025-01-01.
SINGLE_SOURCE_REPORT_SQL = f"""
WITH p AS (
  SELECT DISTINCT part_i_d, DATE '2025-01-01' AS as_of FROM pa_export WHERE part_type = 10
)
SELECT p.part_i_d, {_FLAG_SQL} AS part_is_single_sourced FROM p
"""
