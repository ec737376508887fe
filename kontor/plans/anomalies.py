"""Revenue anomaly jobs over the revenue sheet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kontor.operators import anomalies as an
from kontor.session import new_output_path
from kontor.sources.reports import read_report_by_sheet, write_report_by_sheet
from kontor.sources.tables import (
    REVENUE_IDENTITY_COLUMNS,
    REVENUE_MONTH_COLUMNS,
    read_table,
)

TOLERANCE = 0.02


def revenue_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each revenue row as a monthly series (pos, period, value)."""
    wide = read_table(spark, tables_dir, "revenue_sheet")
    return an.revenue_series(wide, ["row_id", "sheet"], REVENUE_MONTH_COLUMNS)


def isolated_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomaly flag of every interior month of every revenue row."""
    wide = read_table(spark, tables_dir, "revenue_sheet")
    flagged = an.wide_isolated_anomalies(wide, ["row_id"], REVENUE_MONTH_COLUMNS, TOLERANCE)
    return flagged.select("row_id", "pos", "is_anomaly")


def revenue_anomaly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomalous months per sheet and row, written as one output per sheet
    and returned from the written outputs."""
    wide = read_table(spark, tables_dir, "revenue_sheet")
    report = an.revenue_anomaly_report(wide, REVENUE_IDENTITY_COLUMNS, REVENUE_MONTH_COLUMNS, TOLERANCE)
    path = new_output_path(spark, "revenue_anomaly_report")
    write_report_by_sheet(report, path, "sheet")
    schema = T.StructType(
        [f for f in report.schema.fields if f.name != "sheet"]
        + [report.schema["sheet"]]
    )
    return read_report_by_sheet(spark, path, schema=schema).select(*report.columns)


def _parse_sql(cell: str) -> str:
    t = f"regexp_replace({cell}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN {cell} IS NULL OR {t} = '' THEN 0.0 "
        f"WHEN regexp_matches({t}, '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN CAST({t} AS DOUBLE) "
        f"ELSE NULL END"
    )


def _series_sql(extra_cols: str) -> str:
    parts = [
        f"SELECT row_id, sheet, {extra_cols}{i} AS pos, '{c}' AS period, {_parse_sql(c)} AS value "
        f"FROM revenue_sheet"
        for i, c in enumerate(REVENUE_MONTH_COLUMNS, start=1)
    ]
    return " UNION ALL ".join(parts)


_IDS = ", ".join(REVENUE_IDENTITY_COLUMNS)

# DuckDB: one row per (row, month) with the parsed value.
REVENUE_SERIES_SQL = f"""
SELECT row_id, sheet, CAST(pos AS INT) AS pos, period, value FROM ({_series_sql('')})
"""

_NEIGHBOURS_SQL = f"""
SELECT *,
  LAG(value) OVER (PARTITION BY row_id ORDER BY pos) AS previous,
  LEAD(value) OVER (PARTITION BY row_id ORDER BY pos) AS next
FROM ({_series_sql(_IDS + ', ')})
"""

_NEAR = "({a} IS NOT NULL AND {b} IS NOT NULL AND abs({a} - {b}) / greatest({b}, 1.0) <= 0.02)"
_ANOMALY = (
    "NOT (coalesce(" + _NEAR.format(a="value", b="previous") + ", false) OR coalesce("
    + _NEAR.format(a="value", b="next") + ", false))"
)

# DuckDB: the anomaly flag of every interior month (positions 2..23).
ISOLATED_ANOMALIES_SQL = f"""
SELECT row_id, CAST(pos AS INT) AS pos, {_ANOMALY} AS is_anomaly
FROM ({_NEIGHBOURS_SQL}) WHERE pos BETWEEN 2 AND {len(REVENUE_MONTH_COLUMNS) - 1}
"""

# DuckDB: anomalous interior months with identity columns and neighbours.
REVENUE_ANOMALY_REPORT_SQL = f"""
SELECT row_id, sheet, {_IDS}, period AS bp, previous, value AS actual, next
FROM ({_NEIGHBOURS_SQL})
WHERE pos BETWEEN 2 AND {len(REVENUE_MONTH_COLUMNS) - 1} AND {_ANOMALY}
"""


BRIDGE_GROUP = ["sheet", "version_type", "revenue_stream"]


def recurring_revenue_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue bridge per sheet, version type and revenue stream."""
    wide = read_table(spark, tables_dir, "revenue_sheet")
    return an.recurring_revenue_bridge(wide, BRIDGE_GROUP, REVENUE_MONTH_COLUMNS)


# DuckDB: customers' months in long form, each joined to the month before.
RECURRING_REVENUE_BRIDGE_SQL = f"""
WITH series AS ({_series_sql("version_type, revenue_stream, customer_id, ")}),
sums AS (
  SELECT sheet, version_type, revenue_stream, customer_id, own_row, pos, period,
         CASE WHEN COUNT(value) = COUNT(*) THEN SUM(ROUND(CAST(CAST(value AS VARCHAR) AS DECIMAL(38,18)), 2)) END AS c
  FROM (SELECT *, CASE WHEN customer_id IS NULL THEN row_id END AS own_row FROM series)
  GROUP BY sheet, version_type, revenue_stream, customer_id, own_row, pos, period
),
pairs AS (
  SELECT *, LAG(c) OVER (PARTITION BY sheet, version_type, revenue_stream, customer_id, own_row ORDER BY pos) AS p
  FROM sums
)
SELECT sheet, version_type, revenue_stream, period,
  COALESCE(SUM(p) FILTER (c IS NOT NULL), 0)::DECIMAL(38,2) AS opening,
  COALESCE(SUM(c - p) FILTER (p = 0), 0)::DECIMAL(38,2) AS new_revenue,
  COALESCE(SUM(c - p) FILTER (p <> 0 AND c <> 0 AND c > p), 0)::DECIMAL(38,2) AS expansion,
  COALESCE(SUM(c - p) FILTER (p <> 0 AND c <> 0 AND c < p), 0)::DECIMAL(38,2) AS contraction,
  COALESCE(SUM(c - p) FILTER (p <> 0 AND c = 0), 0)::DECIMAL(38,2) AS churned,
  COALESCE(SUM(c) FILTER (p IS NOT NULL), 0)::DECIMAL(38,2) AS closing,
  (COUNT(*) FILTER (p IS NULL OR c IS NULL))::BIGINT AS unknown_customers
FROM pairs WHERE pos > 1
GROUP BY sheet, version_type, revenue_stream, period
"""
