"""Jobs over the months of the ledger: stock value, part classes and forecast accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kontor.operators.inventory import history
from kontor.session import new_output_path
from kontor.sources.reports import write_table
from kontor.sources.tables import read_table, stream_source
from kontor.streaming.stock import current_positions, start_stock_stream


def month_end_stock_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock value per company and planning area at every month end, to see how tied-up capital develops."""
    return history.month_end_stock_value(read_table(spark, tables_dir, "pa_export"))


def part_abc_xyz(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's parts by consumption value (ABC) and by the steadiness of their use (XYZ)."""
    return history.part_classes(read_table(spark, tables_dir, "pa_export"), write_table)


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly forecasts against the consumption that followed, to see for which parts they can be trusted."""
    return history.forecast_accuracy(
        read_table(spark, tables_dir, "forecast"), read_table(spark, tables_dir, "pa_export")
    )


def live_stock_position(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Each item's stock position, kept by a stream over the ledger files, to see what falls below its safety stock.

    Runs until every file present is taken in. A later call with the same ``work_dir`` reads only new files."""
    work = work_dir or new_output_path(spark, "live_stock_position")
    source, only = stream_source(tables_dir, "pa_export")
    start_stock_stream(spark, source, work, file_glob=only).awaitTermination()
    return current_positions(spark, work)


# DuckDB: the latest row of every item and its usage over all rows.
LIVE_STOCK_POSITION_SQL = """
WITH r AS (
  SELECT company, part_i_d, mvmt_m_r_p_area, mvmt_object_i_d, mvmt_on_hand AS on_hand,
         mvmt_average_costs_total_corp_cur AS unit_cost, mvmt_m_l_m_safety_stock AS safety_stock,
         sum(mvmt_usage) OVER (PARTITION BY company, part_i_d, mvmt_m_r_p_area)::DECIMAL(38,4) AS total_usage,
         row_number() OVER (PARTITION BY company, part_i_d, mvmt_m_r_p_area
           ORDER BY mvmt_object_i_d DESC NULLS LAST, mvmt_creation_date_time DESC NULLS LAST, mvmt_on_hand DESC NULLS LAST,
                    mvmt_average_costs_total_corp_cur DESC NULLS LAST, mvmt_m_l_m_safety_stock DESC NULLS LAST) AS rk
  FROM pa_export WHERE part_i_d IS NOT NULL)
SELECT company, part_i_d, mvmt_m_r_p_area, mvmt_object_i_d, on_hand, unit_cost, safety_stock,
       (on_hand * unit_cost)::DOUBLE AS stock_value, on_hand < safety_stock AS below_safety, total_usage
FROM r WHERE rk = 1
"""

# DuckDB: for every month end and item, the value of the latest row up to then.
MONTH_END_STOCK_VALUE_SQL = """
WITH m AS (
  SELECT company, part_i_d, mvmt_m_r_p_area, mvmt_creation_date_time AS t, mvmt_object_i_d AS id,
         mvmt_on_hand * mvmt_average_costs_total_corp_cur AS value
  FROM pa_export
  WHERE part_i_d IS NOT NULL AND mvmt_on_hand IS NOT NULL
    AND mvmt_average_costs_total_corp_cur IS NOT NULL AND mvmt_creation_date_time IS NOT NULL),
months AS (
  SELECT company, mvmt_m_r_p_area,
         unnest(generate_series(date_trunc('month', min(t)), (SELECT date_trunc('month', max(t)) FROM m),
                                INTERVAL 1 MONTH)) AS month
  FROM m GROUP BY company, mvmt_m_r_p_area),
held AS (
  SELECT company, part_i_d, mvmt_m_r_p_area, date_trunc('month', t) AS since,
         max_by(value, (t, id, value)) AS value
  FROM m GROUP BY ALL),
spans AS (
  SELECT *, lead(since) OVER (PARTITION BY company, part_i_d, mvmt_m_r_p_area ORDER BY since) AS until FROM held)
SELECT o.company, o.mvmt_m_r_p_area, last_day(o.month) AS month_end,
       sum(s.value)::DOUBLE AS stock_value, count(*) FILTER (s.value <> 0) AS items
FROM months o JOIN spans s
  ON s.company = o.company AND s.mvmt_m_r_p_area IS NOT DISTINCT FROM o.mvmt_m_r_p_area
 AND s.since <= o.month AND (s.until IS NULL OR o.month < s.until)
GROUP BY o.company, o.mvmt_m_r_p_area, o.month
"""

# DuckDB: running totals by window; every part and month of its company with its use.
PART_ABC_XYZ_SQL = """
WITH m AS (
  SELECT company, part_i_d, date_trunc('month', mvmt_creation_date_time) AS month, mvmt_usage,
         mvmt_usage * mvmt_average_costs_total_corp_cur AS value
  FROM pa_export WHERE part_i_d IS NOT NULL),
p AS (SELECT company, part_i_d, coalesce(sum(value), 0) AS value FROM m GROUP BY ALL),
r AS (
  SELECT *, coalesce(sum(value) OVER (PARTITION BY company ORDER BY value DESC, part_i_d
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::DOUBLE AS s,
         (sum(greatest(value, 0)) OVER (PARTITION BY company))::DOUBLE AS t
  FROM p),
months AS (
  SELECT company, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM m GROUP BY company),
used AS (SELECT company, part_i_d, month, sum(mvmt_usage) AS used FROM m GROUP BY ALL),
v AS (
  SELECT p.company, p.part_i_d,
         CASE WHEN avg(coalesce(u.used, 0)) > 0
              THEN stddev_samp(coalesce(u.used, 0)::DOUBLE) / avg(coalesce(u.used, 0)::DOUBLE) END AS variation
  FROM p JOIN months o USING (company)
  LEFT JOIN used u ON u.company = p.company AND u.part_i_d = p.part_i_d AND u.month = o.month
  GROUP BY ALL)
SELECT r.company, r.part_i_d, r.value::DOUBLE AS usage_value,
       CASE WHEN r.value <= 0 THEN 'C' WHEN s < 0.8 * t THEN 'A' WHEN s < 0.95 * t THEN 'B' ELSE 'C' END AS abc,
       v.variation,
       CASE WHEN v.variation <= 0.5 THEN 'X' WHEN v.variation <= 1 THEN 'Y' ELSE 'Z' END AS xyz
FROM r LEFT JOIN v USING (company, part_i_d)
"""

# DuckDB: every compared forecast week with the consumption of its days.
FORECAST_ACCURACY_SQL = """
WITH f AS (
  SELECT categorical_value AS company, group_by_value AS part_i_d, prediction_value_raw AS p,
         prediction_date + 7 * prediction_num AS first
  FROM forecast
  WHERE metric = 'part_consumption' AND frequency = 'week' AND categorical_column = 'company'
    AND group_by_column = 'part_i_d' AND prediction_value_raw IS NOT NULL),
c AS (SELECT company, max(mvmt_creation_date_time)::DATE AS latest FROM pa_export GROUP BY company),
g AS (SELECT row_number() OVER () AS n, f.* FROM f JOIN c USING (company) WHERE first + 6 < latest),
a AS (
  SELECT g.n, g.company, g.part_i_d, g.p, coalesce(sum(m.mvmt_usage), 0) AS a
  FROM g LEFT JOIN pa_export m ON m.company = g.company AND m.part_i_d = g.part_i_d
   AND m.mvmt_creation_date_time::DATE BETWEEN g.first AND g.first + 6
  GROUP BY ALL)
SELECT company, part_i_d, count(*) AS weeks, sum(p)::DOUBLE AS predicted, sum(a)::DOUBLE AS actual,
       sum(abs(p - a))::DOUBLE AS abs_error
FROM a GROUP BY company, part_i_d
"""
