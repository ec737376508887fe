"""Stock optimization jobs over the ledger, supplier master and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.operators.inventory import demand, policy, position, reports
from kontor.operators.inventory.params import DEFAULT_PARAMS
from kontor.sources.reports import write_table
from kontor.sources.tables import read_table

# Company and part of the one-part drill-down report.
DRILLDOWN_COMPANY = "100"
DRILLDOWN_PART = "9000001"


def _inputs(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "pa_export"),
        read_table(spark, tables_dir, "part_supplier"),
        read_table(spark, tables_dir, "forecast"),
        read_table(spark, tables_dir, "forecast_validation"),
    )


def _stages(spark: SparkSession, tables_dir: str, stored: bool = True) -> reports.StockStages:
    """The model's stages; with ``stored`` the per-item stages that the
    policy and reports read several times are written once and read back."""
    store = write_table if stored else None
    return reports.stock_stages(*_inputs(spark, tables_dir), DEFAULT_PARAMS, store=store)


def _movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger = read_table(spark, tables_dir, "pa_export")
    supp = read_table(spark, tables_dir, "part_supplier")
    return demand.prepare_movements(ledger, demand.order_constraints(supp))


def order_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest order multiple and minimum order quantity per part."""
    return demand.order_constraints(read_table(spark, tables_dir, "part_supplier"))


def prepare_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger movements with a part, delivery cost, weighted days and constraints."""
    return _movements(spark, tables_dir).select(
        "mvmt_object_i_d",
        "company",
        "part_i_d",
        "delivery_costs",
        "dio_days_weighted",
        "order_multiple",
        "min_order_qty",
    )


def forecast_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly and secure monthly forecast demand per part."""
    return demand.forecast_demand(
        read_table(spark, tables_dir, "forecast"),
        read_table(spark, tables_dir, "forecast_validation"),
        DEFAULT_PARAMS,
    )


def default_planning_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent planning area per part."""
    ledger = read_table(spark, tables_dir, "pa_export").where(F.col("part_i_d").isNotNull())
    return demand.default_planning_area(ledger)


def _observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger = read_table(spark, tables_dir, "pa_export").where(F.col("part_i_d").isNotNull())
    return demand.lead_time_observations(ledger, demand.default_planning_area(ledger))


def lead_time_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed replenishment days per movement with the planning area filled in."""
    return _observations(spark, tables_dir).select(
        "mvmt_object_i_d", "company", "part_i_d", "area", "part_type", "lead_days"
    )


def lead_time_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned and observed lead-time statistics per item and part type."""
    return demand.lead_time_stats(_observations(spark, tables_dir))


def lead_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days that half and 95% of an item's replenishments of the past year took, month by month."""
    return demand.lead_time_quantiles(_observations(spark, tables_dir))


def lookback_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start of the consumption look-back window per item."""
    return demand.lookback_start(demand.lead_time_stats(_observations(spark, tables_dir)))


def part_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct descriptive attributes of each described item."""
    ledger = read_table(spark, tables_dir, "pa_export").where(F.col("part_i_d").isNotNull())
    return reports.part_attributes(ledger)


def part_master_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest MRP group, its description and minimum quantity per part."""
    ledger = read_table(spark, tables_dir, "pa_export")
    return reports.part_master_summary(ledger, read_table(spark, tables_dir, "part_supplier"), total=ledger.count())


def movement_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item and movement: stock, price, value, usage and lead-time figures."""
    return _stages(spark, tables_dir, stored=False).snapshots


def inventory_outstanding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days and cash of inventory outstanding per movement."""
    return position.inventory_outstanding(_stages(spark, tables_dir, stored=False).snapshots)


def history_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole months between first and last surviving movement per part id."""
    return _stages(spark, tables_dir, stored=False).months


def periodic_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage, postings and mean stock per item since its look-back start."""
    return _stages(spark, tables_dir, stored=False).periodic


def stock_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stock, value, price, order status, lead time and monthly use per item."""
    st = _stages(spark, tables_dir, stored=False)
    return position.stock_position(st.snapshots, st.periodic, total=st.total)


def impute_delivery_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery cost per item, or the mean over all items when missing."""
    return _stages(spark, tables_dir).position.select(
        *position.ITEM_ATTRIBUTES, "last_delivery_costs", "delivery_costs"
    )


def select_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model inputs per item: demand, basis and rounded stock and lead times."""
    return _stages(spark, tables_dir).items


def order_policy_multiple(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order quantity by multiple, interval, targets, values, reorder level,
    time to next order and horizon per item."""
    return policy.order_policy(_stages(spark, tables_dir).items, policy.MULTIPLE)


def next_order_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next order date per item, capped at the largest date offset."""
    st = _stages(spark, tables_dir)
    pol = policy.order_policy(st.items, policy.MULTIPLE)
    return reports.next_order_date(pol, reports.latest_descriptions(st.movements, st.total), DEFAULT_PARAMS)


def stock_optimization_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full stock model with quantities rounded to the order multiple."""
    inputs = _inputs(spark, tables_dir)
    return reports.stock_model(
        *inputs, DEFAULT_PARAMS, policy.MULTIPLE, stages=_stages(spark, tables_dir)
    )


def stock_model_min_order_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full stock model with quantities rounded to the minimum order quantity."""
    inputs = _inputs(spark, tables_dir)
    return reports.stock_model(
        *inputs, DEFAULT_PARAMS, policy.MIN_ORDER, stages=_stages(spark, tables_dir)
    )


def supplier_lead_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed against planned lead time of purchase lines, per supplier."""
    return demand.supplier_lead_times(read_table(spark, tables_dir, "pa_export"))


def excess_capital_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capital in excess stock per company, part group and MRP group."""
    return reports.excess_capital_by_group(stock_optimization_model(spark, tables_dir))


def stock_savings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead-time delta, multiple minus minimum quantity and potential savings."""
    inputs = _inputs(spark, tables_dir)
    return reports.savings_report(*inputs, DEFAULT_PARAMS, stages=_stages(spark, tables_dir))


def master_data_delta_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stock model compared with the part-master summary."""
    ledger, supp, fc, val = _inputs(spark, tables_dir)
    st = _stages(spark, tables_dir)
    model = reports.stock_model(ledger, supp, fc, val, DEFAULT_PARAMS, stages=st)
    summary = reports.part_master_summary(ledger, supp, total=st.total)
    return reports.master_data_delta_report(model, summary, total=st.total)


def part_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The master-data delta report with product manager for one part."""
    ledger, supp, fc, val = _inputs(spark, tables_dir)
    st = _stages(spark, tables_dir)
    model = reports.stock_model(ledger, supp, fc, val, DEFAULT_PARAMS, stages=st)
    summary = reports.part_master_summary(ledger, supp, ("s_artikel_sb_produktmanager",), st.total)
    return reports.part_drilldown(model, summary, DRILLDOWN_COMPANY, DRILLDOWN_PART, st.total)


# ---- DuckDB SQL stating what each job returns -------------------------------

def _half_up(x: str, places: int) -> str:
    return f"CAST(round(CAST({x} AS DECIMAL(38,9)), {places}) AS DOUBLE)"


# DuckDB: largest multiple and minimum quantity per part.
ORDER_CONSTRAINTS_SQL = """
SELECT company, part_i_d, max(part_supp_order_multiple) AS order_multiple,
       max(part_supp_min_order_qty) AS min_order_qty
FROM part_supplier WHERE part_i_d IS NOT NULL AND part_supp_o_i_d IS NOT NULL
GROUP BY company, part_i_d
"""

# DuckDB: movements with delivery cost, weighted days and constraints.
PREPARE_MOVEMENTS_SQL = f"""
SELECT p.mvmt_object_i_d, p.company, p.part_i_d,
       p.mvmt_average_costs_del_costs_fix + p.mvmt_average_costs_del_costs_var AS delivery_costs,
       CAST(p.mvmt_on_hand AS DOUBLE) / NULLIF(CAST(p.mvmt_usage AS DOUBLE), 0)
         * CAST(p.mvmt_average_costs_total_corp_cur AS DOUBLE) AS dio_days_weighted,
       coalesce(c.order_multiple, 1)::DECIMAL(18,4) AS order_multiple,
       coalesce(c.min_order_qty, 1)::DECIMAL(18,4) AS min_order_qty
FROM pa_export p LEFT JOIN ({ORDER_CONSTRAINTS_SQL}) c
  ON p.company = c.company AND p.part_i_d = c.part_i_d
WHERE p.part_i_d IS NOT NULL
"""

# DuckDB: forecast demand per part with an adequate R2.
FORECAST_DEMAND_SQL = f"""
WITH f AS (
  SELECT * FROM forecast
  WHERE metric = 'part_consumption' AND frequency = 'week' AND categorical_column = 'company'
    AND group_by_column = 'part_i_d' AND historic_data_filled >= 40 AND prediction_num < 6),
v AS (
  SELECT * FROM forecast_validation
  WHERE metric = 'part_consumption' AND frequency = 'week' AND categorical_column = 'company'
    AND historic_data_filled >= 40),
g AS (
  SELECT f.categorical_value AS company, f.group_by_value AS part_i_d,
         CAST(sum(f.prediction_value_raw) AS DOUBLE) / 6 * 4 AS monthly,
         stddev_samp(CAST(f.prediction_value_raw AS DOUBLE)) AS sd,
         count(f.prediction_value_raw) AS cnt,
         CAST(max(abs(v.r2_score)) AS DOUBLE) AS r2
  FROM f LEFT JOIN v ON f.categorical_value = v.categorical_value
    AND f.group_by_value = v.group_by_value AND f.prediction_date = v.prediction_date
  GROUP BY 1, 2)
SELECT company, part_i_d, monthly AS pred_consumption_per_month,
       {_half_up('monthly + 3 * sd', 3)} AS pred_consumption_per_month_secure,
       cnt::BIGINT AS cnt_prediction_value, r2 AS r2_score
FROM g WHERE r2 >= 0.1
"""

# DuckDB: most frequent area per part, ties to the smallest area.
DEFAULT_PLANNING_AREA_SQL = """
WITH c AS (
  SELECT company, part_i_d, mvmt_m_r_p_area AS area, count(*) AS n
  FROM pa_export WHERE part_i_d IS NOT NULL GROUP BY 1, 2, 3),
r AS (
  SELECT *, row_number() OVER (PARTITION BY company, part_i_d
                               ORDER BY area IS NULL, n DESC, area) AS rk FROM c)
SELECT company, part_i_d, area AS default_area FROM r WHERE rk = 1
"""

# DuckDB: the ledger with missing planning areas filled from the part's default.
PLACED_LEDGER_SQL = f"""
SELECT p.* REPLACE (coalesce(p.mvmt_m_r_p_area, d.default_area) AS mvmt_m_r_p_area)
FROM pa_export p LEFT JOIN ({DEFAULT_PLANNING_AREA_SQL}) d
  ON p.company = d.company AND p.part_i_d = d.part_i_d
WHERE p.part_i_d IS NOT NULL
"""

# DuckDB: observed lead days per movement.
LEAD_TIME_OBSERVATIONS_SQL = f"""
SELECT p.mvmt_object_i_d, p.company, p.part_i_d,
       coalesce(p.mvmt_m_r_p_area, d.default_area) AS area, p.part_type,
       CAST(CASE WHEN p.part_type > 9 AND p.part_type < 20
                 THEN date_diff('day', p.pur_order_line_creation_date, p.pur_stock_rec_line_creation_date)
                 WHEN p.part_type >= 0 AND p.part_type <= 9
                 THEN date_diff('day', p.prod_order_start_date, p.prod_order_end_date) END + 1 AS INT) AS lead_days,
       p.export_date_to, p.part_replenishment_time
FROM pa_export p LEFT JOIN ({DEFAULT_PLANNING_AREA_SQL}) d
  ON p.company = d.company AND p.part_i_d = d.part_i_d
WHERE p.part_i_d IS NOT NULL
  AND ((p.pur_order_line_creation_date IS NOT NULL AND p.pur_stock_rec_line_creation_date IS NOT NULL)
    OR (p.prod_order_start_date IS NOT NULL AND p.prod_order_end_date IS NOT NULL))
"""

_OBS_COLS = "mvmt_object_i_d, company, part_i_d, area, part_type, lead_days"
LEAD_TIME_OBSERVATIONS_OUT_SQL = f"SELECT {_OBS_COLS} FROM ({LEAD_TIME_OBSERVATIONS_SQL})"

# DuckDB: lead-time statistics per item and part type.
LEAD_TIME_STATS_SQL = f"""
SELECT company, part_i_d, area, part_type, min(export_date_to) AS export_date_to,
       {_half_up('avg(part_replenishment_time)', 0)} AS replenishment_time,
       {_half_up('avg(lead_days)', 0)} AS avg_lead_days,
       {_half_up('stddev_samp(lead_days)', 2)} AS stddev_lead_days
FROM ({LEAD_TIME_OBSERVATIONS_SQL}) GROUP BY 1, 2, 3, 4
"""

# DuckDB: look-back start per item.
LOOKBACK_START_SQL = f"""
SELECT company, part_i_d, area,
       min(export_date_to - CAST(CASE WHEN coalesce(avg_lead_days, replenishment_time) * 3 < 365
                                      THEN coalesce(avg_lead_days, replenishment_time) * 3
                                      ELSE 365 END AS INT)) AS start_date
FROM ({LEAD_TIME_STATS_SQL}) GROUP BY 1, 2, 3
"""

# DuckDB: distinct attributes of described items.
PART_ATTRIBUTES_SQL = """
SELECT DISTINCT company, part_i_d, mvmt_m_r_p_area, part_desc1, part_group, part_group_desc,
       part_type, part_type_description, export_date_to
FROM pa_export WHERE part_i_d IS NOT NULL AND part_desc1 IS NOT NULL
"""

# DuckDB: part master summary, written as the plain join-then-aggregate.
PART_MASTER_SUMMARY_SQL = """
SELECT pe.company, pe.part_i_d, pe.part_type, pe.part_selection, pe.part_desc1, pe.part_desc2,
       pe.part_replenishment_time, max(pe.mvmt_m_r_p_group) AS mvmt_m_r_p_group,
       max(pe.mvmt_m_r_p_group_desc) AS mvmt_m_r_p_group_desc,
       max(s.part_supp_min_order_qty) AS part_supp_min_order_qty
FROM pa_export pe JOIN part_supplier s ON pe.company = s.company AND pe.part_i_d = s.part_i_d
WHERE pe.part_i_d IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6, 7
"""

_ITEM_KEYS = (
    "company, part_i_d, mvmt_m_r_p_area, part_group, part_type, part_desc1, "
    "mvmt_m_r_p_group, mvmt_m_r_p_group_desc"
)
_SNAPSHOT_KEYS = f"{_ITEM_KEYS}, mvmt_object_i_d, mvmt_creation_date_time, avg_lead_days, stddev_lead_days"
# Order of the lines of one movement, NULLs first, as in the Spark struct keys.
_LINE_ORDER = (
    "mvmt_object_i_d NULLS FIRST, mvmt_on_hand NULLS FIRST, "
    "mvmt_average_costs_total_corp_cur NULLS FIRST, mvmt_m_l_m_safety_stock NULLS FIRST, "
    "delivery_costs NULLS FIRST"
)
_LISTED_TYPES = "4, 6, 7, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19"

# DuckDB: one row per item, movement and lead-time statistics, kept when
# the movement's summed cost is positive.
MOVEMENT_SNAPSHOTS_SQL = f"""
WITH m AS (
  SELECT p.*,
         p.mvmt_average_costs_del_costs_fix + p.mvmt_average_costs_del_costs_var AS delivery_costs,
         CASE WHEN CAST(p.mvmt_usage AS DOUBLE) <> 0
              THEN CAST(p.mvmt_on_hand AS DOUBLE) / CAST(p.mvmt_usage AS DOUBLE) END
           * CAST(p.mvmt_average_costs_total_corp_cur AS DOUBLE) AS dio_days_weighted,
         coalesce(c.order_multiple, 1) AS order_multiple,
         coalesce(c.min_order_qty, 1) AS min_order_qty
  FROM ({PLACED_LEDGER_SQL}) p LEFT JOIN ({ORDER_CONSTRAINTS_SQL}) c
    ON p.company = c.company AND p.part_i_d = c.part_i_d
  WHERE p.part_i_d IS NOT NULL),
s AS (SELECT company, part_i_d, area, part_type, avg_lead_days, stddev_lead_days FROM ({LEAD_TIME_STATS_SQL})),
j AS (
  SELECT m.*, s.avg_lead_days, s.stddev_lead_days
  FROM m LEFT JOIN s
    ON m.company = s.company AND m.part_i_d = s.part_i_d AND m.mvmt_m_r_p_area IS NOT DISTINCT FROM s.area
   AND m.part_type IS NOT DISTINCT FROM s.part_type
  WHERE m.mvmt_m_r_p_group IS NOT NULL),
g AS (
  SELECT {_SNAPSHOT_KEYS},
         last(pur_order_doc_open ORDER BY pur_order_doc_date NULLS FIRST,
              pur_order_doc_open NULLS FIRST) AS pur_order_doc_open,
         max(pur_order_doc_date) AS last_order_date,
         last(mvmt_average_costs_total_corp_cur ORDER BY {_LINE_ORDER}) AS cost_l,
         last(mvmt_on_hand ORDER BY {_LINE_ORDER}) AS on_hand_l,
         last(delivery_costs ORDER BY {_LINE_ORDER}) AS delivery_l,
         last(mvmt_m_l_m_safety_stock ORDER BY {_LINE_ORDER}) AS safety_l,
         first(mvmt_on_hand ORDER BY {_LINE_ORDER}) AS first_stock_amount,
         max(mvmt_usage) AS mvmt_usage,
         sum(mvmt_usage) AS part_consumption,
         sum(dio_days_weighted) AS sum_dio,
         sum(mvmt_average_costs_total_corp_cur) AS sum_cost,
         max(order_multiple) AS part_supp_order_multiple,
         max(min_order_qty) AS part_supp_min_order_qty
  FROM j GROUP BY {_SNAPSHOT_KEYS})
SELECT {_SNAPSHOT_KEYS}, pur_order_doc_open, last_order_date,
       cost_l * on_hand_l AS last_stock_value, cost_l AS unit_price,
       delivery_l AS last_delivery_costs, mvmt_usage, first_stock_amount,
       on_hand_l AS last_stock_amount, safety_l AS last_safety_stock, part_consumption,
       CASE WHEN part_type IN ({_LISTED_TYPES})
            THEN CAST({_half_up('sum_dio / CAST(sum_cost AS DOUBLE)', 2)} AS DECIMAL(38,2)) END
         AS days_inventory_outstanding,
       CASE WHEN part_type IN ({_LISTED_TYPES})
            THEN CAST(sum_cost AS DECIMAL(38,2)) END AS cash_inventory_outstanding,
       part_supp_order_multiple, part_supp_min_order_qty
FROM g WHERE sum_cost > 0
"""

# DuckDB: days and cash outstanding of the listed part types.
INVENTORY_OUTSTANDING_SQL = f"""
SELECT {_SNAPSHOT_KEYS}, days_inventory_outstanding, cash_inventory_outstanding
FROM ({MOVEMENT_SNAPSHOTS_SQL}) WHERE part_type IN ({_LISTED_TYPES})
"""

# DuckDB: whole months between the first and last surviving movement per part id.
HISTORY_MONTHS_SQL = f"""
WITH t AS (
  SELECT part_i_d, min(mvmt_creation_date_time) AS first_movement,
         max(mvmt_creation_date_time) AS last_movement
  FROM ({MOVEMENT_SNAPSHOTS_SQL}) GROUP BY part_i_d)
SELECT part_i_d, first_movement, last_movement,
       CAST((year(last_movement) - year(first_movement)) * 12
            + month(last_movement) - month(first_movement)
            - CASE WHEN day(last_movement) < day(first_movement) THEN 1 ELSE 0 END AS INT)
         AS number_of_months
FROM t
"""

# DuckDB: usage since the item's own look-back start.
PERIODIC_CONSUMPTION_SQL = f"""
SELECT p.company, p.part_i_d, p.mvmt_m_r_p_area,
       min(coalesce(l.start_date, p.export_date_to - 365)) AS min_period_date,
       sum(p.mvmt_usage)::DECIMAL(28,4) AS consumption_periodic,
       count(p.mvmt_usage)::BIGINT AS number_of_movements_postings_periodic,
       {_half_up('avg(p.mvmt_on_hand)', 0)} AS avg_stock_periodic
FROM ({PLACED_LEDGER_SQL}) p LEFT JOIN ({LOOKBACK_START_SQL}) l
  ON p.company = l.company AND p.part_i_d = l.part_i_d AND l.area IS NOT DISTINCT FROM p.mvmt_m_r_p_area
WHERE p.part_i_d IS NOT NULL AND p.mvmt_usage IS NOT NULL
  AND coalesce(l.start_date, p.export_date_to - 365) <= p.mvmt_creation_date_time
GROUP BY 1, 2, 3
"""

_ORDER_KEY = (
    "last_order_date NULLS FIRST, mvmt_object_i_d NULLS FIRST, mvmt_creation_date_time NULLS FIRST, "
    "avg_lead_days NULLS FIRST, stddev_lead_days NULLS FIRST"
)
_ID_KEY = (
    "mvmt_object_i_d NULLS FIRST, mvmt_creation_date_time NULLS FIRST, "
    "avg_lead_days NULLS FIRST, stddev_lead_days NULLS FIRST"
)

_CHANGING = ("part_group", "part_type", "part_desc1", "mvmt_m_r_p_group", "mvmt_m_r_p_group_desc")


def _stock_position_sql(per_item: bool) -> str:
    """DuckDB: per item (and its attributes, unless ``per_item``), the latest order status,
    stock and price, mean lead times, monthly use over the part id's whole history and periodic figures."""
    further = "".join(f", {c} NULLS FIRST" for c in _CHANGING) if per_item else ""
    order_key, id_key = _ORDER_KEY + further, _ID_KEY + further
    keys = "company, part_i_d, mvmt_m_r_p_area" if per_item else _ITEM_KEYS
    current = "".join(f"last({c} ORDER BY {id_key}) AS {c}, " for c in _CHANGING) if per_item else ""
    return f"""
WITH j AS (
  SELECT s.*, p.min_period_date, p.consumption_periodic,
         p.number_of_movements_postings_periodic, p.avg_stock_periodic
  FROM ({MOVEMENT_SNAPSHOTS_SQL}) s LEFT JOIN ({PERIODIC_CONSUMPTION_SQL}) p
    ON s.company = p.company AND s.part_i_d = p.part_i_d
   AND s.mvmt_m_r_p_area IS NOT DISTINCT FROM p.mvmt_m_r_p_area),
g AS (
  SELECT {keys}, {current}
         last(pur_order_doc_open ORDER BY {order_key}) AS pur_order_doc_open,
         max(last_order_date) AS last_order_date,
         avg(CAST(avg_lead_days AS DECIMAL(30,10)))::DOUBLE AS avg_general_replenishment_time,
         avg(CAST(stddev_lead_days AS DECIMAL(30,10)))::DOUBLE AS stddev_repl_time,
         last(last_stock_value ORDER BY {id_key})::DECIMAL(37,8) AS last_stock_value,
         last(last_safety_stock ORDER BY {id_key}) AS last_safety_stock,
         last(last_stock_amount ORDER BY {id_key}) AS last_stock_amount,
         last(unit_price ORDER BY {id_key}) AS last_unit_price,
         last(last_delivery_costs ORDER BY {id_key}) AS last_delivery_costs,
         sum(part_consumption) AS consumption,
         min(mvmt_creation_date_time) AS first_t, max(mvmt_creation_date_time) AS last_t,
         count(mvmt_usage)::BIGINT AS number_of_consumption_postings,
         min(min_period_date) AS min_period_date,
         min(consumption_periodic) AS consumption_periodic,
         min(number_of_movements_postings_periodic) AS number_of_movements_postings_periodic,
         min(avg_stock_periodic) AS avg_stock_periodic,
         max(part_supp_order_multiple) AS part_supp_order_multiple,
         max(part_supp_min_order_qty) AS part_supp_min_order_qty
  FROM j GROUP BY {keys}),
t AS (SELECT part_i_d, min(first_t) AS f, max(last_t) AS l FROM g GROUP BY part_i_d),
mo AS (
  SELECT part_i_d,
         (year(l) - year(f)) * 12 + month(l) - month(f)
           - CASE WHEN day(l) < day(f) THEN 1 ELSE 0 END AS months
  FROM t)
SELECT {_ITEM_KEYS}, pur_order_doc_open, last_order_date, avg_general_replenishment_time,
       stddev_repl_time, last_stock_value, last_safety_stock, last_stock_amount, last_unit_price,
       last_delivery_costs,
       CASE WHEN mo.months <> 0 THEN CAST(consumption AS DOUBLE) / mo.months END AS consumption_per_month,
       number_of_consumption_postings, min_period_date, consumption_periodic,
       number_of_movements_postings_periodic, avg_stock_periodic,
       part_supp_order_multiple, part_supp_min_order_qty
FROM g LEFT JOIN mo USING (part_i_d)
"""


# DuckDB: the stock position per item and attributes.
STOCK_POSITION_SQL = _stock_position_sql(per_item=False)
# DuckDB: the stock position per item, which the stock model uses.
_ITEM_POSITION_SQL = _stock_position_sql(per_item=True)

# DuckDB: the item's own delivery cost (2 places), else the mean over all items.
IMPUTE_DELIVERY_COSTS_SQL = f"""
WITH p AS ({_ITEM_POSITION_SQL})
SELECT {_ITEM_KEYS}, last_delivery_costs,
       CASE WHEN last_delivery_costs IS NOT NULL THEN {_half_up('last_delivery_costs', 2)}
            ELSE (SELECT avg(CAST(last_delivery_costs AS DOUBLE)) FROM p) END AS delivery_costs
FROM p
"""

# DuckDB: the model's inputs per item, demand from the secure forecast or history.
SELECT_DEMAND_SQL = f"""
WITH p AS (
  SELECT *, CASE WHEN last_delivery_costs IS NOT NULL THEN {_half_up('last_delivery_costs', 2)}
                 ELSE (SELECT avg(CAST(last_delivery_costs AS DOUBLE)) FROM ({_ITEM_POSITION_SQL})) END
              AS delivery_costs,
         greatest(coalesce(consumption_per_month, 0), 0) AS used,
         sum(used) OVER (PARTITION BY company, part_i_d) AS part_used,
         CASE WHEN part_used > 0 THEN used / part_used
              ELSE 1.0 / count(*) OVER (PARTITION BY company, part_i_d) END AS share
  FROM ({_ITEM_POSITION_SQL})),
f AS (SELECT company, part_i_d, pred_consumption_per_month_secure AS secure FROM ({FORECAST_DEMAND_SQL}))
SELECT p.company, p.part_i_d, mvmt_m_r_p_area, part_group, part_type, part_desc1,
       mvmt_m_r_p_group, mvmt_m_r_p_group_desc, pur_order_doc_open, last_order_date,
       CAST(last_unit_price AS DOUBLE) AS last_unit_price, CAST(delivery_costs AS DOUBLE) AS delivery_costs,
       {_half_up('avg_general_replenishment_time', 0)} AS avg_general_replenishment_time,
       {_half_up('stddev_repl_time', 2)} AS stddev_replenishment_time,
       {_half_up('last_stock_value', 2)} AS last_stock_value,
       {_half_up('last_stock_amount', 1)} AS last_stock_amount,
       {_half_up('last_safety_stock', 2)} AS last_safety_stock,
       number_of_consumption_postings,
       {_half_up('coalesce(f.secure * p.share, p.consumption_per_month)', 1)}
         AS consumption_per_month,
       CASE WHEN f.secure IS NOT NULL THEN 'Zukunft' ELSE 'Vergangenheit' END AS som_base_indicator,
       min_period_date, CAST(consumption_periodic AS DOUBLE) AS consumption_periodic,
       number_of_movements_postings_periodic, CAST(avg_stock_periodic AS DOUBLE) AS avg_stock_periodic,
       34.5::DOUBLE AS order_process_costs, 5 AS min_order_interval, 0.1::DOUBLE AS annual_return,
       CAST(part_supp_order_multiple AS DOUBLE) AS part_supp_order_multiple,
       CAST(part_supp_min_order_qty AS DOUBLE) AS part_supp_min_order_qty
FROM p LEFT JOIN f ON p.company = f.company AND p.part_i_d = f.part_i_d
"""


def _trunc(x: str) -> str:
    return f"CAST(trunc({x}) AS BIGINT)"


def _order_policy_sql(rounding: str) -> str:
    """DuckDB: the order policy; ``rounding`` is ``multiple`` or ``min_order``."""
    m, moq, eoq = "part_supp_order_multiple", "part_supp_min_order_qty", "opt_order_qty_som"
    by_multiple = (
        f"CASE WHEN {eoq} <= {m} THEN {m} "
        f"WHEN {eoq} > {m} THEN {m} * (floor({eoq} / NULLIF({m}, 0)) + 1) END"
    )
    whole = f"{m} * {_trunc(f'{eoq} / NULLIF({m}, 0)')}"
    by_min = (
        f"CASE WHEN {eoq} <= {moq} THEN {moq} "
        f"WHEN {eoq} > {moq} AND {eoq} > {whole} THEN {m} * ({_trunc(f'{eoq} / NULLIF({m}, 0)')} + 1) "
        f"WHEN {eoq} > {moq} AND {eoq} <= {whole} THEN {whole} END"
    )
    q = "q_multiple" if rounding == "multiple" else "q_min"
    return f"""
WITH i AS ({SELECT_DEMAND_SQL}),
a AS (
  SELECT *, consumption_per_month / 30.0 AS d,
         (order_process_costs + delivery_costs) * consumption_per_month * 365
           / NULLIF(30 * annual_return * last_unit_price, 0) AS rad
  FROM i),
b AS (SELECT *, CASE WHEN rad > 0 THEN {_half_up('sqrt(rad)', 0)} END AS {eoq} FROM a),
c AS (SELECT *, {by_multiple} AS q_multiple, {by_min} AS q_min FROM b),
e AS (
  SELECT *, {q} AS q, {_half_up(f'{q} / NULLIF(d, 0)', 0)} AS ratio,
         {q} + d * (3 * stddev_replenishment_time) + last_safety_stock AS target,
         d * (avg_general_replenishment_time + 3 * stddev_replenishment_time) + last_safety_stock AS base,
         last_unit_price + (order_process_costs + delivery_costs) / NULLIF({q}, 0) AS unit_value
  FROM c),
f AS (
  SELECT *, CASE WHEN min_order_interval < ratio THEN ratio
                 ELSE CAST(min_order_interval AS DOUBLE) END AS order_interval,
         {_half_up('(last_stock_amount - base) / NULLIF(d, 0)', 0)} AS t
  FROM e)
SELECT company, part_i_d, mvmt_m_r_p_area, part_group, part_type, part_desc1,
       mvmt_m_r_p_group, mvmt_m_r_p_group_desc, pur_order_doc_open, last_order_date,
       last_unit_price, delivery_costs, avg_general_replenishment_time, stddev_replenishment_time,
       last_stock_value, last_stock_amount, last_safety_stock, number_of_consumption_postings,
       consumption_per_month, som_base_indicator, min_period_date, consumption_periodic,
       number_of_movements_postings_periodic, avg_stock_periodic, order_process_costs,
       min_order_interval, annual_return, part_supp_order_multiple, part_supp_min_order_qty,
       {eoq}, q AS opt_order_qty, order_interval,
       {_half_up('target', 0)} AS recommended_min_stock_value,
       {_half_up('(last_stock_amount - target) * unit_value', 2)} AS optimization_value,
       {_half_up('(avg_stock_periodic - target) * unit_value', 2)}
         AS periodic_optimization_value,
       {_half_up(f"""CASE WHEN avg_general_replenishment_time <= order_interval
                 THEN base - {_trunc('avg_general_replenishment_time / NULLIF(order_interval, 0)')}
                             * d * order_interval
                 WHEN avg_general_replenishment_time > order_interval
                 THEN base - {_trunc('avg_general_replenishment_time / NULLIF(q, 0) * d')} * q END""", 0)}
         AS reporting_stock_level,
       CASE WHEN t < 0 AND pur_order_doc_open THEN avg_general_replenishment_time ELSE t END
         AS time_to_next_order,
       {_half_up('order_interval + avg_general_replenishment_time + stddev_replenishment_time', 0)}
         AS viewing_horizon
FROM f
"""


# DuckDB: the order policy with quantities rounded to the order multiple.
ORDER_POLICY_MULTIPLE_SQL = _order_policy_sql("multiple")

_POLICY_COLS = (
    "mvmt_m_r_p_group, mvmt_m_r_p_group_desc, consumption_per_month, som_base_indicator, "
    "min_period_date, consumption_periodic, number_of_movements_postings_periodic, "
    "last_safety_stock, delivery_costs, order_process_costs, min_order_interval, order_interval, "
    "last_unit_price, part_supp_order_multiple, part_supp_min_order_qty, "
    "avg_general_replenishment_time, stddev_replenishment_time, last_stock_amount, opt_order_qty, "
    "optimization_value, periodic_optimization_value, recommended_min_stock_value, "
    "time_to_next_order, reporting_stock_level, viewing_horizon"
)
_ATTR_COLS = "part_desc1, part_group, part_group_desc, part_type, part_type_description, export_date_to"
_SAVINGS_EXTRA_COLS = (
    "part_desc2, part_selection, s_artikel_sb_produktmanager, part_replenishment_time"
)


def _next_order_date_sql(rounding: str, extra: str = "") -> str:
    """DuckDB: policy rows with the attributes of the item's latest described movement, next order date."""
    attrs = f"{_ATTR_COLS}, {extra}" if extra else _ATTR_COLS
    pol_cols = ", ".join(f"p.{c.strip()}" for c in _POLICY_COLS.split(","))
    attr_cols = ", ".join(f"a.{c.strip()}" for c in attrs.split(","))
    shown = f"part_desc1, part_group, part_group_desc, part_type, part_type_description, {extra}"
    others = [c.strip() for c in shown.split(",") if c.strip()]
    latest = ", ".join(
        f"{c} DESC NULLS LAST"
        for c in ("export_date_to", "mvmt_creation_date_time", "mvmt_object_i_d", *others)
    )
    item = ("company", "part_i_d", "mvmt_m_r_p_area")
    same = " AND ".join(f"p.{c} IS NOT DISTINCT FROM a.{c}" for c in item)
    return f"""
SELECT p.company, p.part_i_d, p.mvmt_m_r_p_area, {attr_cols}, {pol_cols},
       a.export_date_to + CAST(CASE WHEN p.time_to_next_order IS NULL THEN NULL
                                    ELSE least(p.time_to_next_order, 5000.0) END AS INTEGER)
         AS next_order_date
FROM ({_order_policy_sql(rounding)}) p
JOIN (SELECT * FROM ({PLACED_LEDGER_SQL}) WHERE part_desc1 IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY {", ".join(item)} ORDER BY {latest}) = 1) a
  ON {same}
"""


# DuckDB: next order date per item with the order-multiple policy.
NEXT_ORDER_DATE_SQL = _next_order_date_sql("multiple")


def _date_text_sql(x: str) -> str:
    return f"coalesce(strftime({x}, '%Y-%m-%d'), '')"


def _stock_model_sql(rounding: str) -> str:
    """DuckDB: the 34-column stock model."""
    return f"""
SELECT company, part_i_d, mvmt_m_r_p_area, part_desc1, part_group, part_group_desc,
       part_type, part_type_description, mvmt_m_r_p_group, consumption_per_month,
       som_base_indicator, min_period_date, consumption_periodic,
       number_of_movements_postings_periodic, last_safety_stock, delivery_costs,
       order_process_costs, min_order_interval, order_interval, last_unit_price,
       part_supp_order_multiple, part_supp_min_order_qty, avg_general_replenishment_time,
       stddev_replenishment_time, {_half_up('last_stock_amount', 0)} AS last_stock_amount,
       recommended_min_stock_value, opt_order_qty,
       CASE WHEN optimization_value < 0 THEN 0.0 ELSE optimization_value END AS optimization_value,
       CASE WHEN periodic_optimization_value < 0 THEN 0.0 ELSE periodic_optimization_value END
         AS periodic_optimization_value,
       time_to_next_order, reporting_stock_level, viewing_horizon,
       {_date_text_sql('next_order_date')} AS next_order_point_calc,
       {_date_text_sql('CASE WHEN next_order_date < export_date_to THEN export_date_to ELSE next_order_date END')}
         AS next_order_point
FROM ({_next_order_date_sql(rounding)})
"""


# DuckDB: the stock model with quantities rounded to the order multiple.
STOCK_OPTIMIZATION_MODEL_SQL = _stock_model_sql("multiple")

# DuckDB: the stock model with quantities rounded to the minimum order quantity.
STOCK_MODEL_MIN_ORDER_POLICY_SQL = _stock_model_sql("min_order")

# DuckDB: lead-time delta, multiple minus minimum quantity and potential savings.
STOCK_SAVINGS_REPORT_SQL = f"""
SELECT company, part_i_d, mvmt_m_r_p_area, part_group, part_type, part_selection, part_desc1,
       part_desc2, mvmt_m_r_p_group, mvmt_m_r_p_group_desc, s_artikel_sb_produktmanager, part_replenishment_time,
       avg_general_replenishment_time,
       avg_general_replenishment_time - part_replenishment_time AS diff_replenishment_time,
       part_supp_min_order_qty, part_supp_order_multiple,
       part_supp_order_multiple - part_supp_min_order_qty AS diff_moq,
       (part_supp_order_multiple - part_supp_min_order_qty)
         * last_unit_price AS potential_savings
FROM ({_next_order_date_sql("multiple", _SAVINGS_EXTRA_COLS)})
"""


def _delta_sql(extra: str = "") -> str:
    """DuckDB: the stock model with the part-master row of the longest planned lead time."""
    extra_sel = f"s.{extra}, " if extra else ""
    keys = f"part_selection, part_desc2, {extra}" if extra else "part_selection, part_desc2"
    others = ["part_replenishment_time", "part_selection", "part_desc2", "mvmt_m_r_p_group_desc"]
    longest = ", ".join(f"{c} DESC NULLS LAST" for c in (*others, *([extra] if extra else [])))
    return f"""
WITH g AS (
  SELECT company, part_i_d, part_type, part_desc1, {keys}, part_replenishment_time,
         max(mvmt_m_r_p_group_desc) AS mvmt_m_r_p_group_desc
  FROM pa_export WHERE part_i_d IS NOT NULL GROUP BY ALL),
s AS (
  SELECT g.*, q.moq
  FROM g JOIN (SELECT company, part_i_d, max(part_supp_min_order_qty) AS moq
               FROM part_supplier WHERE part_i_d IS NOT NULL GROUP BY ALL) q
    ON g.company = q.company AND g.part_i_d = q.part_i_d
  QUALIFY row_number() OVER (PARTITION BY g.company, g.part_i_d, part_type, part_desc1 ORDER BY {longest}) = 1)
SELECT m.company, m.part_i_d, m.mvmt_m_r_p_area, m.part_group, m.part_type, s.part_selection,
       m.part_desc1, s.part_desc2, m.mvmt_m_r_p_group, s.mvmt_m_r_p_group_desc, {extra_sel}s.part_replenishment_time,
       m.avg_general_replenishment_time,
       m.avg_general_replenishment_time - s.part_replenishment_time AS delta_part_replenishment_time,
       s.moq AS part_supp_min_order_qty, m.part_supp_order_multiple,
       m.part_supp_order_multiple - CAST(s.moq AS DOUBLE) AS delta_part_supp_order_multiple,
       m.optimization_value
FROM ({STOCK_OPTIMIZATION_MODEL_SQL}) m JOIN s
  ON m.company = s.company AND m.part_i_d = s.part_i_d AND m.part_desc1 = s.part_desc1
 AND m.part_type IS NOT DISTINCT FROM s.part_type
"""


# DuckDB: the stock model compared with the part-master summary.
MASTER_DATA_DELTA_REPORT_SQL = _delta_sql()

# DuckDB: the delta report with product manager for company 100, part 9000001.
PART_DRILLDOWN_SQL = (
    f"SELECT * FROM ({_delta_sql('s_artikel_sb_produktmanager')}) "
    f"WHERE company = '{DRILLDOWN_COMPANY}' AND part_i_d = '{DRILLDOWN_PART}'"
)

_ITEM = "struct_pack(part := part_i_d, area := mvmt_m_r_p_area)"
# DuckDB: the stock model's excess capital per company, part group and MRP group.
EXCESS_CAPITAL_BY_GROUP_SQL = f"""
SELECT company, part_group, mvmt_m_r_p_group, count(DISTINCT {_ITEM})::BIGINT AS items,
       count(DISTINCT {_ITEM}) FILTER (WHERE optimization_value > 0)::BIGINT AS items_with_excess,
       sum(optimization_value)::DOUBLE AS excess_capital,
       sum(periodic_optimization_value)::DOUBLE AS periodic_excess_capital
FROM ({STOCK_OPTIMIZATION_MODEL_SQL})
GROUP BY 1, 2, 3
"""

# DuckDB: observed against planned lead time of purchase lines, per supplier.
SUPPLIER_LEAD_TIMES_SQL = """
WITH r AS (
  SELECT supplier_i_d,
         date_diff('day', pur_order_line_creation_date, pur_stock_rec_line_creation_date) + 1 AS obs,
         part_replenishment_time AS plan
  FROM pa_export
  WHERE part_type BETWEEN 10 AND 19 AND pur_order_line_creation_date IS NOT NULL
    AND pur_stock_rec_line_creation_date IS NOT NULL)
SELECT supplier_i_d, count(*)::BIGINT AS lines, avg(obs)::DOUBLE AS avg_observed_days,
       avg(plan)::DOUBLE AS avg_planned_days, avg(obs - plan)::DOUBLE AS avg_delay_days,
       avg(CASE WHEN plan IS NOT NULL THEN CAST(obs > plan AS INT) END)::DOUBLE AS late_share
FROM r GROUP BY supplier_i_d
"""
