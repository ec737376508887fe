"""Inputs of the stock model: order constraints, movements, forecast demand,
planning areas, lead times and periodic consumption.

A *part* is (company, part id); an *item* is a part in one planning (MRP)
area. Text keys are compared exactly; aggregations are partial (map-side),
so a part holding a large share of the ledger adds one record per task to a
shuffle, and joins of movements to per-part tables rely on AQE to split a
skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kontor.functions.expr import round_half_up
from kontor.operators.joins import join_null_safe, look_up
from kontor.operators.inventory.params import DEFAULT_PARAMS, StockParams

PART = ("company", "part_i_d")
ITEM = (*PART, "mvmt_m_r_p_area")


def order_constraints(part_supplier: DataFrame) -> DataFrame:
    """Per part: the largest order multiple and minimum order quantity over
    master rows that name both a part and a supplier."""
    return (
        part_supplier.where(F.col("part_i_d").isNotNull() & F.col("part_supp_o_i_d").isNotNull())
        .groupBy(*PART)
        .agg(
            F.max("part_supp_order_multiple").alias("order_multiple"),
            F.max("part_supp_min_order_qty").alias("min_order_qty"),
        )
    )


def prepare_movements(ledger: DataFrame, constraints: DataFrame) -> DataFrame:
    """Ledger rows with a part id, with ``delivery_costs`` (fixed + variable),
    ``dio_days_weighted`` (on hand / usage x cost; NULL for zero usage) and the
    part's ``order_multiple`` and ``min_order_qty`` (1 when unknown)."""
    usage = F.col("mvmt_usage").cast("double")
    dio = F.when(usage != 0, F.col("mvmt_on_hand").cast("double") / usage) * F.col(
        "mvmt_average_costs_total_corp_cur"
    ).cast("double")
    moves = ledger.where(F.col("part_i_d").isNotNull()).withColumns(
        {
            "delivery_costs": F.col("mvmt_average_costs_del_costs_fix")
            + F.col("mvmt_average_costs_del_costs_var"),
            "dio_days_weighted": dio,
        }
    )
    one = F.lit(1).cast("decimal(18,4)")
    joined = look_up(moves, constraints, PART)
    return joined.withColumns(
        {
            "order_multiple": F.coalesce(F.col("order_multiple"), one),
            "min_order_qty": F.coalesce(F.col("min_order_qty"), one),
        }
    )


def forecast_demand(
    forecast: DataFrame, validation: DataFrame, params: StockParams = DEFAULT_PARAMS
) -> DataFrame:
    """Monthly and secure monthly demand per part from the usable forecasts.

    Usable forecast rows match the metric, frequency and column selectors,
    have at least ``min_history`` history points and a step below ``H``. Each
    is left-joined to every validation row of its series and date (repeated
    matches repeat the row). A part is kept when the largest ``|R2|`` reaches
    ``min_r2``. Monthly demand is ``sum(raw) / H * 4``; the secure demand adds
    ``sigma_multiplier`` sample standard deviations, rounded to 3 places.
    """
    p = params
    f = forecast.where(
        (F.col("metric") == p.forecast_metric)
        & (F.col("frequency") == p.forecast_frequency)
        & (F.col("categorical_column") == p.forecast_category_column)
        & (F.col("group_by_column") == p.forecast_group_column)
        & (F.col("historic_data_filled") >= p.min_history)
        & (F.col("prediction_num") < p.horizon_steps)
    ).select("categorical_value", "group_by_value", "prediction_date", "prediction_value_raw")
    v = validation.where(
        (F.col("metric") == p.forecast_metric)
        & (F.col("frequency") == p.forecast_frequency)
        & (F.col("categorical_column") == p.forecast_category_column)
        & (F.col("historic_data_filled") >= p.min_history)
    ).select("categorical_value", "group_by_value", "prediction_date", "r2_score")
    joined = f.join(v, ["categorical_value", "group_by_value", "prediction_date"], "left")
    raw = F.col("prediction_value_raw").cast("double")
    agg = joined.groupBy(
        F.col("categorical_value").alias("company"), F.col("group_by_value").alias("part_i_d")
    ).agg(
        (F.sum("prediction_value_raw").cast("double") / p.horizon_steps * 4).alias(
            "pred_consumption_per_month"
        ),
        F.stddev_samp(raw).alias("_sd"),
        F.count("prediction_value_raw").alias("cnt_prediction_value"),
        F.max(F.abs(F.col("r2_score"))).cast("double").alias("r2_score"),
    )
    secure = round_half_up(
        F.col("pred_consumption_per_month") + p.sigma_multiplier * F.col("_sd"), 3
    )
    return agg.where(F.col("r2_score") >= p.min_r2).select(
        "company",
        "part_i_d",
        "pred_consumption_per_month",
        secure.alias("pred_consumption_per_month_secure"),
        "cnt_prediction_value",
        "r2_score",
    )


def default_planning_area(movements: DataFrame) -> DataFrame:
    """Per part, the non-NULL planning area with the most rows; a tie goes to
    the smallest area (code-point order); NULL if the part has no area."""
    counts = movements.groupBy(*PART, "mvmt_m_r_p_area").agg(F.count(F.lit(1)).alias("n"))
    order = F.struct(
        F.col("mvmt_m_r_p_area").isNull().alias("missing"),
        (-F.col("n")).alias("neg_n"),
        F.col("mvmt_m_r_p_area").alias("area"),
    )
    return counts.groupBy(*PART).agg(F.min_by("mvmt_m_r_p_area", order).alias("default_area"))


def place_movements(movements: DataFrame, default_area: DataFrame) -> DataFrame:
    """Movements with a missing planning area filled from their part's default,
    so that each belongs to an item. It stays NULL for parts without any area."""
    area = F.coalesce(F.col("mvmt_m_r_p_area"), F.col("default_area"))
    return (
        look_up(movements, default_area, PART)
        .withColumn("mvmt_m_r_p_area", area)
        .drop("default_area")
    )


def lead_time_observations(movements: DataFrame, default_area: DataFrame) -> DataFrame:
    """Movements with a complete purchase or production date pair, with the
    planning area filled from the part's default and the observed days
    (+1, so same-day counts 1): receipt minus order line for part types
    10-19, production end minus start for 0-9, otherwise NULL. ``finished`` is
    the receipt or the production end."""
    pur = F.col("pur_order_line_creation_date").isNotNull() & F.col(
        "pur_stock_rec_line_creation_date"
    ).isNotNull()
    prod = F.col("prod_order_start_date").isNotNull() & F.col("prod_order_end_date").isNotNull()
    t = F.col("part_type")
    days = (
        F.when(
            (t > 9) & (t < 20),
            F.datediff("pur_stock_rec_line_creation_date", "pur_order_line_creation_date"),
        ).when(
            (t >= 0) & (t <= 9), F.datediff("prod_order_end_date", "prod_order_start_date")
        )
        + 1
    )
    obs = look_up(movements.where(pur | prod), default_area, PART)
    return obs.select(
        "mvmt_object_i_d",
        *PART,
        F.coalesce(F.col("mvmt_m_r_p_area"), F.col("default_area")).alias("area"),
        "part_type",
        days.cast("int").alias("lead_days"),
        F.when(t > 9, F.col("pur_stock_rec_line_creation_date")).otherwise(F.col("prod_order_end_date")).alias("finished"),
        "export_date_to",
        "part_replenishment_time",
    )


def lead_time_stats(observations: DataFrame) -> DataFrame:
    """Per (part, area, part type): earliest export date, mean planned lead
    time and mean observed lead time (0 places), and the sample standard
    deviation of the observed lead time (2 places)."""
    return observations.groupBy(*PART, "area", "part_type").agg(
        F.min("export_date_to").alias("export_date_to"),
        round_half_up(F.avg("part_replenishment_time"), 0).alias("replenishment_time"),
        round_half_up(F.avg("lead_days"), 0).alias("avg_lead_days"),
        round_half_up(F.stddev_samp("lead_days"), 2).alias("stddev_lead_days"),
    )


def lead_time_quantiles(observations: DataFrame, accuracy: int = 800) -> DataFrame:
    """Per item and month with a receipt: how many days half and 95% of the cases of the past year took.

    Each month of an item is reduced to a quantile sketch of bounded size, and the
    sketches of the twelve months up to it are merged. So no observation is read
    more than once, and no task holds all those of a part. ``accuracy`` is the
    number of values that a sketch keeps in full; at 800, the share of values
    below a quantile is off by less than 0.01.
    """
    month = F.trunc("finished", "month")
    monthly = observations.where("lead_days IS NOT NULL").groupBy(*PART, "area", month.alias("month")).agg(
        F.kll_sketch_agg_bigint(F.col("lead_days").cast("long"), accuracy).alias("sketch")
    )
    number = F.year("month") * 12 + F.month("month")
    year = Window.partitionBy(*PART, "area").orderBy("number").rangeBetween(-11, 0)
    merged = monthly.withColumn("number", number).select(
        *PART, "area", "month", F.kll_merge_agg_bigint("sketch", accuracy).over(year).alias("sketch")
    )
    quantile = lambda share: F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)).cast("int")
    return merged.select(
        *PART, "area", "month", F.kll_sketch_get_n_bigint("sketch").alias("observations"),
        quantile(0.5).alias("lead_p50"), quantile(0.95).alias("lead_p95"),
    )


def lookback_start(lead_stats: DataFrame, params: StockParams = DEFAULT_PARAMS) -> DataFrame:
    """Per item: the start of the consumption look-back window, the earliest
    ``export date - min(factor x lead time, cap)`` over its part types.

    The lead time is the observed mean, else the planned one; with neither
    the window is ``cap`` days.
    """
    t = F.coalesce(F.col("avg_lead_days"), F.col("replenishment_time"))
    span = t * params.lookback_factor
    days = F.when(span < params.lookback_cap_days, span).otherwise(F.lit(params.lookback_cap_days))
    start = F.date_sub(F.col("export_date_to"), days.cast("int"))
    return lead_stats.groupBy(*PART, "area").agg(F.min(start).alias("start_date"))


def periodic_consumption(
    movements: DataFrame, lookback: DataFrame, params: StockParams = DEFAULT_PARAMS
) -> DataFrame:
    """Per item (part and planning area): usage since the item's look-back start.

    Every movement with a usage counts at most once, in the window of its own
    area. An item without a look-back start has the longest window, up to its
    export date. Gives the earliest start, the usage sum and count and the mean
    stock (0 places).
    """
    windows = lookback.select(*PART, F.col("area").alias("mvmt_m_r_p_area"), "start_date")
    longest = F.date_sub("export_date_to", params.lookback_cap_days)
    joined = (
        join_null_safe(movements.where(F.col("mvmt_usage").isNotNull()), windows, ITEM)
        .withColumn("start_date", F.coalesce("start_date", longest))
        .where(F.col("start_date") <= F.col("mvmt_creation_date_time"))
    )
    return joined.groupBy(*ITEM).agg(
        F.min("start_date").alias("min_period_date"),
        F.sum("mvmt_usage").alias("consumption_periodic"),
        F.count("mvmt_usage").alias("number_of_movements_postings_periodic"),
        round_half_up(F.avg("mvmt_on_hand"), 0).alias("avg_stock_periodic"),
    )


def supplier_lead_times(ledger: DataFrame) -> DataFrame:
    """Per supplier, over purchase rows (part types 10-19) with both the order
    line and the receipt date: the number of lines, the mean observed lead
    time (receipt minus order line plus 1 day), the mean planned lead time,
    their mean difference and the share of lines with a known plan that took
    longer than planned. Rows without a supplier form their own group; the
    aggregate is partial, so a large supplier adds one record per task."""
    observed = F.datediff("pur_stock_rec_line_creation_date", "pur_order_line_creation_date") + 1
    planned = F.col("part_replenishment_time")
    rows = ledger.where(
        F.col("part_type").between(10, 19)
        & F.col("pur_order_line_creation_date").isNotNull()
        & F.col("pur_stock_rec_line_creation_date").isNotNull()
    ).select("supplier_i_d", observed.alias("_obs"), planned.alias("_plan"))
    late = F.when(F.col("_plan").isNotNull(), (F.col("_obs") > F.col("_plan")).cast("int"))
    return rows.groupBy("supplier_i_d").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("_obs").alias("avg_observed_days"),
        F.avg("_plan").alias("avg_planned_days"),
        F.avg(F.col("_obs") - F.col("_plan")).alias("avg_delay_days"),
        F.avg(late).alias("late_share"),
    )
