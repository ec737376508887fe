"""Stock position per item: movement snapshots, history length, the latest
stock and price, historic monthly use, delivery costs and the demand used.

"First" and "last" values follow the movement id. The lines of one movement
share its id, so among them the order is made total by the line values
themselves; the results are deterministic whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kontor.functions.expr import round_half_up, whole_months_between
from kontor.operators.inventory.demand import ITEM
from kontor.operators.inventory.params import (
    BASIS_FORECAST,
    BASIS_HISTORY,
    DEFAULT_PARAMS,
    OUTSTANDING_PART_TYPES,
    StockParams,
)
from kontor.operators.joins import deal_rows, join_null_safe

ITEM_ATTRIBUTES = (
    "company",
    "part_i_d",
    "mvmt_m_r_p_area",
    "part_group",
    "part_type",
    "part_desc1",
    "mvmt_m_r_p_group",
    "mvmt_m_r_p_group_desc",
)
MOVEMENT_KEYS = (*ITEM_ATTRIBUTES, "mvmt_object_i_d", "mvmt_creation_date_time")
SNAPSHOT_KEYS = (*MOVEMENT_KEYS, "avg_lead_days", "stddev_lead_days")


def movement_snapshots(movements: DataFrame, lead_stats: DataFrame, total: int = 0) -> DataFrame:
    """One row per item, attributes, movement and time, with lead-time statistics.

    Movements with an MRP group are aggregated; a group is kept when its summed
    cost is positive. It takes the lead-time statistics of its own item and part
    type (at most one row, so no movement repeats). ``total`` is about the number
    of movements, see :func:`kontor.operators.joins.deal_rows`.
    """
    stats = lead_stats.select(
        "company",
        "part_i_d",
        F.col("area").alias("mvmt_m_r_p_area"),
        "part_type",
        "avg_lead_days",
        "stddev_lead_days",
    )
    grouped = deal_rows(movements.where(F.col("mvmt_m_r_p_group").isNotNull()), "mvmt_object_i_d", total)
    cost = F.col("mvmt_average_costs_total_corp_cur")
    line_order = F.struct(
        "mvmt_object_i_d",
        "mvmt_on_hand",
        "mvmt_average_costs_total_corp_cur",
        "mvmt_m_l_m_safety_stock",
        "delivery_costs",
    )
    line = F.struct(
        cost.alias("cost"),
        F.col("mvmt_on_hand").alias("on_hand"),
        F.col("delivery_costs").alias("delivery"),
        F.col("mvmt_m_l_m_safety_stock").alias("safety"),
    )
    agg = grouped.groupBy(*MOVEMENT_KEYS).agg(
        F.max_by(
            "pur_order_doc_open", F.struct("pur_order_doc_date", "pur_order_doc_open")
        ).alias("pur_order_doc_open"),
        F.max("pur_order_doc_date").alias("last_order_date"),
        F.max_by(line, line_order).alias("_last"),
        F.min_by("mvmt_on_hand", line_order).alias("first_stock_amount"),
        F.max("mvmt_usage").alias("mvmt_usage"),
        F.sum("mvmt_usage").alias("part_consumption"),
        F.sum("dio_days_weighted").alias("sum_dio_days_weighted"),
        F.sum(cost).alias("sum_cost"),
        F.max("order_multiple").alias("part_supp_order_multiple"),
        F.max("min_order_qty").alias("part_supp_min_order_qty"),
    )
    kept = join_null_safe(agg.where(F.col("sum_cost") > 0), stats, (*ITEM, "part_type"))
    listed = F.col("part_type").isin(*OUTSTANDING_PART_TYPES)
    days_out = F.try_divide(F.col("sum_dio_days_weighted"), F.col("sum_cost").cast("double"))
    return kept.select(
        *SNAPSHOT_KEYS,
        "pur_order_doc_open",
        "last_order_date",
        (F.col("_last.cost") * F.col("_last.on_hand")).alias("last_stock_value"),
        F.col("_last.cost").alias("unit_price"),
        F.col("_last.delivery").alias("last_delivery_costs"),
        "mvmt_usage",
        "first_stock_amount",
        F.col("_last.on_hand").alias("last_stock_amount"),
        F.col("_last.safety").alias("last_safety_stock"),
        "part_consumption",
        F.when(listed, round_half_up(days_out, 2).cast("decimal(38,2)")).alias(
            "days_inventory_outstanding"
        ),
        F.when(listed, F.col("sum_cost").cast("decimal(38,2)")).alias("cash_inventory_outstanding"),
        "part_supp_order_multiple",
        "part_supp_min_order_qty",
    )


def inventory_outstanding(snapshots: DataFrame) -> DataFrame:
    """Days and cash of inventory outstanding per movement, for the listed
    part types (4, 6, 7 and 9-19)."""
    return snapshots.where(F.col("part_type").isin(*OUTSTANDING_PART_TYPES)).select(
        *SNAPSHOT_KEYS, "days_inventory_outstanding", "cash_inventory_outstanding"
    )


def history_months(snapshots: DataFrame) -> DataFrame:
    """Per part id (any company): first and last surviving movement time and
    the whole months between them.

    A grouped aggregate, not a window over the part: a part holding a large
    share of the movements is reduced map-side instead of sorted in one task.
    """
    return (
        snapshots.groupBy("part_i_d")
        .agg(
            F.min("mvmt_creation_date_time").alias("first_movement"),
            F.max("mvmt_creation_date_time").alias("last_movement"),
        )
        .withColumn("number_of_months", whole_months_between("first_movement", "last_movement"))
    )


def stock_position(
    snapshots: DataFrame, periodic: DataFrame, keys: tuple[str, ...] = ITEM_ATTRIBUTES, total: int = 0
) -> DataFrame:
    """Per item and attributes: latest order status and date, mean lead time
    and deviation, latest stock, value, price, safety stock and delivery cost,
    historic monthly use (usage / history months of the part id), posting
    count, the periodic figures and the largest order multiple and minimum
    quantity.

    A tie on the latest order date goes to the highest movement id. With
    ``keys=ITEM`` there is one row per item, whatever its description and groups
    were over time; it carries those of its latest movement.

    The history length of a part id spans all its items (every company and
    area). It is taken from the first and last movement time of each item,
    reduced per part id over the item rows after the item aggregate, so the
    movement snapshots are computed once and no task ever holds all
    movements of one part. ``total`` is about the number of snapshots, see
    :func:`kontor.operators.joins.deal_rows`.
    """
    per = periodic.select(
        "company",
        "part_i_d",
        "mvmt_m_r_p_area",
        "min_period_date",
        "consumption_periodic",
        "number_of_movements_postings_periodic",
        "avg_stock_periodic",
    )
    changing = [c for c in ITEM_ATTRIBUTES if c not in keys]
    movement = ("mvmt_object_i_d", "mvmt_creation_date_time", "avg_lead_days", "stddev_lead_days", *changing)
    order_key = F.struct("last_order_date", *movement)
    id_key = F.struct(*movement)
    latest = F.struct(
        "last_stock_value", "last_safety_stock", "last_stock_amount", "unit_price", "last_delivery_costs", *changing
    )
    agg = deal_rows(snapshots, "mvmt_object_i_d", total).groupBy(*keys).agg(
        F.max_by("pur_order_doc_open", order_key).alias("pur_order_doc_open"),
        F.max("last_order_date").alias("last_order_date"),
        # The lead times are already rounded (0 and 2 places); averaged as
        # decimals the result does not depend on the order of summation.
        F.avg(F.col("avg_lead_days").cast("decimal(30,10)")).cast("double").alias(
            "avg_general_replenishment_time"
        ),
        F.avg(F.col("stddev_lead_days").cast("decimal(30,10)")).cast("double").alias("stddev_repl_time"),
        F.max_by(latest, id_key).alias("_l"),
        F.sum("part_consumption").alias("_consumption"),
        F.min("mvmt_creation_date_time").alias("_first"),
        F.max("mvmt_creation_date_time").alias("_last"),
        F.count("mvmt_usage").alias("number_of_consumption_postings"),
        F.max("part_supp_order_multiple").alias("part_supp_order_multiple"),
        F.max("part_supp_min_order_qty").alias("part_supp_min_order_qty"),
    )
    # A window over the item rows (not the movements) of each part id: the
    # item aggregate is computed once, and a part has few items however many
    # movements it holds.
    part = Window.partitionBy("part_i_d")
    with_months = join_null_safe(agg, per, ITEM).withColumn(
        "_months",
        whole_months_between(F.min("_first").over(part), F.max("_last").over(part)),
    )
    per_month = F.when(F.col("_months") != 0, F.col("_consumption").cast("double") / F.col("_months"))
    return with_months.select(
        *[F.col(f"_l.{c}").alias(c) if c in changing else c for c in ITEM_ATTRIBUTES],
        "pur_order_doc_open",
        "last_order_date",
        "avg_general_replenishment_time",
        "stddev_repl_time",
        F.col("_l.last_stock_value").alias("last_stock_value"),
        F.col("_l.last_safety_stock").alias("last_safety_stock"),
        F.col("_l.last_stock_amount").alias("last_stock_amount"),
        F.col("_l.unit_price").alias("last_unit_price"),
        F.col("_l.last_delivery_costs").alias("last_delivery_costs"),
        per_month.alias("consumption_per_month"),
        "number_of_consumption_postings",
        "min_period_date",
        "consumption_periodic",
        "number_of_movements_postings_periodic",
        "avg_stock_periodic",
        "part_supp_order_multiple",
        "part_supp_min_order_qty",
    )


def impute_delivery_costs(position: DataFrame) -> DataFrame:
    """Add ``delivery_costs``: the item's latest delivery cost (2 places), or
    the unrounded mean of the latest delivery costs over all items of all
    companies when it has none.

    The mean is a scalar subquery (one aggregate job whose single value is
    inlined), not a window over all rows and not a join.
    """
    mean = position.select(F.avg(F.col("last_delivery_costs").cast("double"))).scalar()
    own = round_half_up(F.col("last_delivery_costs"), 2)
    return position.withColumn(
        "delivery_costs",
        F.when(F.col("last_delivery_costs").isNotNull(), own).otherwise(mean),
    )


def select_demand(
    position: DataFrame, forecast: DataFrame, params: StockParams = DEFAULT_PARAMS
) -> DataFrame:
    """The model's inputs per item.

    Monthly demand ``C`` is the item's share of the part's secure forecast, or
    else its historic monthly use, rounded to 1 place; the basis names which. The
    areas of a part share its forecast in proportion to their past use, and evenly
    if none of them has used it. Lead time ``L`` is rounded to 0 places, its
    deviation ``sigma``, the stock value and safety stock ``SS`` to 2, stock
    ``S`` to 1. ``K``, ``Imin`` and ``r`` come from the parameters.
    """
    fc = forecast.select(
        "company",
        "part_i_d",
        F.col("pred_consumption_per_month_secure").alias("_secure"),
    )
    # A part has few areas, however many movements it holds.
    areas = Window.partitionBy("company", "part_i_d")
    used = F.greatest(F.coalesce("consumption_per_month", F.lit(0.0)), F.lit(0.0))
    total = F.sum(used).over(areas)
    share = F.when(total > 0, used / F.nullif(total, F.lit(0.0))).otherwise(1 / F.count("*").over(areas))
    joined = position.withColumn("_share", share).join(fc, ["company", "part_i_d"], "left")
    return joined.select(
        *ITEM_ATTRIBUTES,
        "pur_order_doc_open",
        "last_order_date",
        F.col("last_unit_price").cast("double").alias("last_unit_price"),
        F.col("delivery_costs").cast("double").alias("delivery_costs"),
        round_half_up("avg_general_replenishment_time", 0).alias("avg_general_replenishment_time"),
        round_half_up("stddev_repl_time", 2).alias("stddev_replenishment_time"),
        round_half_up("last_stock_value", 2).alias("last_stock_value"),
        round_half_up("last_stock_amount", 1).alias("last_stock_amount"),
        round_half_up("last_safety_stock", 2).alias("last_safety_stock"),
        "number_of_consumption_postings",
        round_half_up(F.coalesce(F.col("_secure") * F.col("_share"), F.col("consumption_per_month")), 1).alias(
            "consumption_per_month"
        ),
        F.when(F.col("_secure").isNotNull(), F.lit(BASIS_FORECAST))
        .otherwise(F.lit(BASIS_HISTORY))
        .alias("som_base_indicator"),
        "min_period_date",
        F.col("consumption_periodic").cast("double").alias("consumption_periodic"),
        "number_of_movements_postings_periodic",
        F.col("avg_stock_periodic").cast("double").alias("avg_stock_periodic"),
        F.lit(params.order_process_cost).alias("order_process_costs"),
        F.lit(params.min_order_interval).alias("min_order_interval"),
        F.lit(params.annual_return).alias("annual_return"),
        F.col("part_supp_order_multiple").cast("double").alias("part_supp_order_multiple"),
        F.col("part_supp_min_order_qty").cast("double").alias("part_supp_min_order_qty"),
    )
