"""Stock model reports: the full per-item model, next order dates, the
savings report and the comparison with the part master."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.functions.expr import least_keep_null
from kontor.operators.inventory import demand, policy, position
from kontor.operators.inventory.demand import ITEM
from kontor.operators.inventory.params import DEFAULT_PARAMS, StockParams
from kontor.operators.joins import deal_rows, join_null_safe

# Descriptive attributes of an item, and the extras of the savings report.
ATTRIBUTES = (
    "company",
    "part_i_d",
    "mvmt_m_r_p_area",
    "part_desc1",
    "part_group",
    "part_group_desc",
    "part_type",
    "part_type_description",
    "export_date_to",
)
SAVINGS_EXTRAS = (
    "part_desc2",
    "part_selection",
    "s_artikel_sb_produktmanager",
    "part_replenishment_time",
)

MODEL_COLUMNS = (
    "company",
    "part_i_d",
    "mvmt_m_r_p_area",
    "part_desc1",
    "part_group",
    "part_group_desc",
    "part_type",
    "part_type_description",
    "mvmt_m_r_p_group",
    "consumption_per_month",
    "som_base_indicator",
    "min_period_date",
    "consumption_periodic",
    "number_of_movements_postings_periodic",
    "last_safety_stock",
    "delivery_costs",
    "order_process_costs",
    "min_order_interval",
    "order_interval",
    "last_unit_price",
    "part_supp_order_multiple",
    "part_supp_min_order_qty",
    "avg_general_replenishment_time",
    "stddev_replenishment_time",
    "last_stock_amount",
    "recommended_min_stock_value",
    "opt_order_qty",
    "optimization_value",
    "periodic_optimization_value",
    "time_to_next_order",
    "reporting_stock_level",
    "viewing_horizon",
    "next_order_point_calc",
    "next_order_point",
)

# Policy columns carried into the reports (from the policy frame).
_POLICY_COLUMNS = (
    "mvmt_m_r_p_group",
    "mvmt_m_r_p_group_desc",
    "consumption_per_month",
    "som_base_indicator",
    "min_period_date",
    "consumption_periodic",
    "number_of_movements_postings_periodic",
    "last_safety_stock",
    "delivery_costs",
    "order_process_costs",
    "min_order_interval",
    "order_interval",
    "last_unit_price",
    "part_supp_order_multiple",
    "part_supp_min_order_qty",
    "avg_general_replenishment_time",
    "stddev_replenishment_time",
    "last_stock_amount",
    "opt_order_qty",
    "optimization_value",
    "periodic_optimization_value",
    "recommended_min_stock_value",
    "time_to_next_order",
    "reporting_stock_level",
    "viewing_horizon",
)


@dataclass
class StockStages:
    """Intermediate results of one stock-model run, for reports and checks."""

    movements: DataFrame
    forecast: DataFrame
    lead_stats: DataFrame
    snapshots: DataFrame
    months: DataFrame
    periodic: DataFrame
    position: DataFrame
    items: DataFrame
    total: int


def stock_stages(
    ledger: DataFrame,
    part_supplier: DataFrame,
    forecast: DataFrame,
    validation: DataFrame,
    params: StockParams = DEFAULT_PARAMS,
    store: Callable[[DataFrame, str], DataFrame] | None = None,
) -> StockStages:
    """Build every stage of the stock model up to the policy inputs.

    ``store(df, name)`` materializes a stage and returns it read back (for
    example :func:`kontor.sources.reports.write_table`). It is applied to the
    small stages that several later stages read: the default planning areas, the
    lead-time statistics and the stock position. Each is then computed once per run,
    and a retry after a lost executor restarts from the stored table instead
    of from the ledger. Without ``store`` the whole model stays one lazy plan.
    """
    keep = store or (lambda df, name: df)
    total = ledger.count()
    moves = demand.prepare_movements(ledger, demand.order_constraints(part_supplier))
    fc = demand.forecast_demand(forecast, validation, params)
    default_area = keep(demand.default_planning_area(moves), "default_planning_area")
    stats = keep(
        demand.lead_time_stats(demand.lead_time_observations(moves, default_area)),
        "lead_time_stats",
    )
    moves = demand.place_movements(moves, default_area)
    periodic = demand.periodic_consumption(moves, demand.lookback_start(stats, params))
    snaps = position.movement_snapshots(moves, stats, total)
    months = position.history_months(snaps)
    pos = position.impute_delivery_costs(
        keep(position.stock_position(snaps, periodic, ITEM, total), "stock_position")
    )
    items = position.select_demand(pos, fc, params)
    return StockStages(moves, fc, stats, snaps, months, periodic, pos, items, total)


def part_attributes(movements: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct descriptive attributes and export date of every item that
    has a description (plus any ``extra`` columns)."""
    return (
        movements.where(F.col("part_desc1").isNotNull())
        .select(*ATTRIBUTES, *extra)
        .distinct()
    )


def latest_descriptions(movements: DataFrame, total: int = 0, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per item that has a description: the attributes of its latest described
    movement (latest export date, then time, then movement id). ``total`` is about
    the number of movements, see :func:`kontor.operators.joins.deal_rows`."""
    shown = [c for c in (*ATTRIBUTES, *extra) if c not in (*ITEM, "export_date_to")]
    latest = F.struct("export_date_to", "mvmt_creation_date_time", "mvmt_object_i_d", *shown)
    return (
        deal_rows(movements.where(F.col("part_desc1").isNotNull()), "mvmt_object_i_d", total)
        .groupBy(*ITEM)
        .agg(F.max(latest).alias("_latest"))
        .select(*ITEM, *[F.col(f"_latest.{c}").alias(c) for c in (*shown, "export_date_to")])
    )


def next_order_date(
    policy_df: DataFrame,
    descriptions: DataFrame,
    params: StockParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Every described item, once, with its policy, latest attributes and the next order date
    ``export date + least(T, max_date_delta)`` (NULL when ``T`` is)."""
    further = [c for c in descriptions.columns if c not in ATTRIBUTES]
    rows = policy_df.select(*ITEM, *_POLICY_COLUMNS)
    days = least_keep_null(F.col("time_to_next_order"), F.lit(float(params.max_date_delta)))
    return join_null_safe(rows, descriptions, ITEM, "inner").select(
        *ATTRIBUTES,
        *further,
        *_POLICY_COLUMNS,
        F.date_add(F.col("export_date_to"), days.try_cast("int")).alias("next_order_date"),
    )


def _date_text(c) -> F.Column:
    return F.coalesce(F.date_format(c, "yyyy-MM-dd"), F.lit(""))


def stock_model(
    ledger: DataFrame,
    part_supplier: DataFrame,
    forecast: DataFrame,
    validation: DataFrame,
    params: StockParams = DEFAULT_PARAMS,
    order_policy: str = policy.MULTIPLE,
    stages: StockStages | None = None,
) -> DataFrame:
    """The full per-item stock model (34 columns).

    Negative optimization values show as 0 (NULL stays NULL); stock shows at
    0 places. The next order date is given as computed and floored at the
    export date, both as ``yyyy-MM-dd`` text, ``''`` when unknown.
    """
    st = stages or stock_stages(ledger, part_supplier, forecast, validation, params)
    pol = policy.order_policy(st.items, order_policy)
    dated = next_order_date(pol, latest_descriptions(st.movements, st.total), params)
    raw = F.col("next_order_date")
    floored = F.when(raw < F.col("export_date_to"), F.col("export_date_to")).otherwise(raw)

    def not_negative(c: str) -> F.Column:
        return F.when(F.col(c) < 0, F.lit(0.0)).otherwise(F.col(c)).alias(c)

    return dated.select(
        *MODEL_COLUMNS[:24],
        F.round("last_stock_amount", 0).alias("last_stock_amount"),
        "recommended_min_stock_value",
        "opt_order_qty",
        not_negative("optimization_value"),
        not_negative("periodic_optimization_value"),
        "time_to_next_order",
        "reporting_stock_level",
        "viewing_horizon",
        _date_text(raw).alias("next_order_point_calc"),
        _date_text(floored).alias("next_order_point"),
    )


def savings_report(
    ledger: DataFrame,
    part_supplier: DataFrame,
    forecast: DataFrame,
    validation: DataFrame,
    params: StockParams = DEFAULT_PARAMS,
    stages: StockStages | None = None,
) -> DataFrame:
    """Per item: observed minus planned lead time, order multiple minus
    minimum quantity and the potential savings ``(m - moq) * latest unit cost``."""
    st = stages or stock_stages(ledger, part_supplier, forecast, validation, params)
    pol = policy.order_policy(st.items, policy.MULTIPLE)
    dated = next_order_date(pol, latest_descriptions(st.movements, st.total, SAVINGS_EXTRAS), params)
    m, moq = F.col("part_supp_order_multiple"), F.col("part_supp_min_order_qty")
    return dated.select(
        "company",
        "part_i_d",
        "mvmt_m_r_p_area",
        "part_group",
        "part_type",
        "part_selection",
        "part_desc1",
        "part_desc2",
        "mvmt_m_r_p_group",
        "mvmt_m_r_p_group_desc",
        "s_artikel_sb_produktmanager",
        "part_replenishment_time",
        "avg_general_replenishment_time",
        (F.col("avg_general_replenishment_time") - F.col("part_replenishment_time")).alias(
            "diff_replenishment_time"
        ),
        "part_supp_min_order_qty",
        "part_supp_order_multiple",
        (m - moq).alias("diff_moq"),
        ((m - moq) * F.col("last_unit_price")).alias(
            "potential_savings"
        ),
    )


SUMMARY_KEYS = (
    "company",
    "part_i_d",
    "part_type",
    "part_selection",
    "part_desc1",
    "part_desc2",
    "part_replenishment_time",
)


def part_master_summary(
    ledger: DataFrame, part_supplier: DataFrame, extra: tuple[str, ...] = (), total: int = 0
) -> DataFrame:
    """For ledger parts present in the supplier master: per part and
    attributes, the largest MRP group, the largest MRP group description
    (taken separately) and the largest minimum order quantity.

    Each side is aggregated before the join (maxima distribute over the
    inner join), so a part with many ledger rows and several suppliers is
    never multiplied out. ``total`` is about the number of ledger rows, see
    :func:`kontor.operators.joins.deal_rows`.
    """
    keys = (*SUMMARY_KEYS[:6], *extra, SUMMARY_KEYS[6])
    parts = (
        deal_rows(ledger.where(F.col("part_i_d").isNotNull()), "mvmt_object_i_d", total)
        .groupBy(*keys)
        .agg(
            F.max("mvmt_m_r_p_group").alias("mvmt_m_r_p_group"),
            F.max("mvmt_m_r_p_group_desc").alias("mvmt_m_r_p_group_desc"),
        )
    )
    moq = part_supplier.where(F.col("part_i_d").isNotNull()).groupBy("company", "part_i_d").agg(
        F.max("part_supp_min_order_qty").alias("part_supp_min_order_qty")
    )
    # Hashed, so that the rows of a frequent part pass by unsorted.
    return parts.join(moq.hint("shuffle_hash"), ["company", "part_i_d"], "inner").select(
        *keys, "mvmt_m_r_p_group", "mvmt_m_r_p_group_desc", "part_supp_min_order_qty"
    )


def master_data_delta_report(
    model: DataFrame, summary: DataFrame, extra: tuple[str, ...] = (), total: int = 0
) -> DataFrame:
    """The stock model compared with the part master, one row per model row:
    lead-time delta, order multiple minus minimum quantity, optimization value.

    Of several master rows with the same part, type and description, the one
    with the longest planned lead time counts. ``total`` is about the number of
    master rows at most, see :func:`kontor.operators.joins.deal_rows`.
    """
    keys = ("company", "part_i_d", "part_type", "part_desc1")
    shown = ("part_selection", "part_desc2", "mvmt_m_r_p_group_desc", *extra)
    # A part has as many master rows as its attributes had values over time.
    master = (
        deal_rows(summary, F.xxhash64(*summary.columns), total)
        .groupBy(*keys)
        .agg(
            F.max(F.struct("part_replenishment_time", *shown)).alias("_master"),
            F.max("part_supp_min_order_qty").alias("_moq"),
        )
        .select(*keys, "_master.*", "_moq")
    )
    rows = model.select(
        *ITEM,
        "part_desc1",
        "part_group",
        "part_type",
        "mvmt_m_r_p_group",
        "avg_general_replenishment_time",
        "part_supp_order_multiple",
        "optimization_value",
    )
    return join_null_safe(rows, master, keys, "inner").select(
        "company",
        "part_i_d",
        "mvmt_m_r_p_area",
        "part_group",
        "part_type",
        "part_selection",
        "part_desc1",
        "part_desc2",
        "mvmt_m_r_p_group",
        "mvmt_m_r_p_group_desc",
        *extra,
        "part_replenishment_time",
        "avg_general_replenishment_time",
        (F.col("avg_general_replenishment_time") - F.col("part_replenishment_time")).alias(
            "delta_part_replenishment_time"
        ),
        F.col("_moq").alias("part_supp_min_order_qty"),
        "part_supp_order_multiple",
        (F.col("part_supp_order_multiple") - F.col("_moq").cast("double")).alias(
            "delta_part_supp_order_multiple"
        ),
        "optimization_value",
    )


def part_drilldown(
    model: DataFrame, summary_with_manager: DataFrame, company: str, part_id: str, total: int = 0
) -> DataFrame:
    """The master-data delta report with the product manager, for one part.

    The filter applies to the result: filtering the inputs would change the
    history months and the mean delivery cost, which span all parts.
    """
    report = master_data_delta_report(
        model, summary_with_manager, extra=("s_artikel_sb_produktmanager",), total=total
    )
    return report.where((F.col("company") == company) & (F.col("part_i_d") == part_id))


def excess_capital_by_group(model: DataFrame) -> DataFrame:
    """Capital in excess stock per company, part group and MRP group: the
    distinct items, those with excess (optimization value above 0), and the
    summed optimization values, current and periodic (NULL values are skipped)."""
    opt = F.col("optimization_value")
    return (
        model.groupBy("company", "part_group", "mvmt_m_r_p_group", "part_i_d", "mvmt_m_r_p_area")
        .agg(
            F.max(F.coalesce(opt > 0, F.lit(False))).alias("_excess"),
            F.sum(opt).alias("_now"),
            F.sum("periodic_optimization_value").alias("_periodic"),
        )
        .groupBy("company", "part_group", "mvmt_m_r_p_group")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.count_if("_excess").alias("items_with_excess"),
            F.sum("_now").alias("excess_capital"),
            F.sum("_periodic").alias("periodic_excess_capital"),
        )
    )
