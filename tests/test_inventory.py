import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import assert_matches_sql, assert_same_rows, tables_dir
from kontor.operators import joins
from kontor.operators.inventory import demand, policy, position
from kontor.plans import inventory as jobs

CASES = [
    (jobs.order_constraints, jobs.ORDER_CONSTRAINTS_SQL),
    (jobs.prepare_movements, jobs.PREPARE_MOVEMENTS_SQL),
    (jobs.forecast_demand, jobs.FORECAST_DEMAND_SQL),
    (jobs.default_planning_area, jobs.DEFAULT_PLANNING_AREA_SQL),
    (jobs.lead_time_observations, jobs.LEAD_TIME_OBSERVATIONS_OUT_SQL),
    (jobs.lead_time_stats, jobs.LEAD_TIME_STATS_SQL),
    (jobs.lookback_start, jobs.LOOKBACK_START_SQL),
    (jobs.part_attributes, jobs.PART_ATTRIBUTES_SQL),
    (jobs.part_master_summary, jobs.PART_MASTER_SUMMARY_SQL),
    (jobs.movement_snapshots, jobs.MOVEMENT_SNAPSHOTS_SQL),
    (jobs.inventory_outstanding, jobs.INVENTORY_OUTSTANDING_SQL),
    (jobs.history_months, jobs.HISTORY_MONTHS_SQL),
    (jobs.periodic_consumption, jobs.PERIODIC_CONSUMPTION_SQL),
    (jobs.stock_position, jobs.STOCK_POSITION_SQL),
    (jobs.impute_delivery_costs, jobs.IMPUTE_DELIVERY_COSTS_SQL),
    (jobs.select_demand, jobs.SELECT_DEMAND_SQL),
    (jobs.order_policy_multiple, jobs.ORDER_POLICY_MULTIPLE_SQL),
    (jobs.next_order_date, jobs.NEXT_ORDER_DATE_SQL),
    (jobs.stock_optimization_model, jobs.STOCK_OPTIMIZATION_MODEL_SQL),
    (jobs.stock_model_min_order_policy, jobs.STOCK_MODEL_MIN_ORDER_POLICY_SQL),
    (jobs.stock_savings_report, jobs.STOCK_SAVINGS_REPORT_SQL),
    (jobs.excess_capital_by_group, jobs.EXCESS_CAPITAL_BY_GROUP_SQL),
    (jobs.supplier_lead_times, jobs.SUPPLIER_LEAD_TIMES_SQL),
    (jobs.master_data_delta_report, jobs.MASTER_DATA_DELTA_REPORT_SQL),
    (jobs.part_drilldown, jobs.PART_DRILLDOWN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_duckdb_sql(spark, job, sql, folder):
    d = tables_dir(folder)
    assert_matches_sql(job(spark, d), sql, d, f"{job.__name__}@{folder}")


ITEM = (
    "company string, part_i_d string, mvmt_m_r_p_area string, pur_order_doc_open boolean, "
    "consumption_per_month double, last_unit_price double, delivery_costs double, "
    "order_process_costs double, annual_return double, min_order_interval int, "
    "part_supp_order_multiple double, part_supp_min_order_qty double, "
    "avg_general_replenishment_time double, stddev_replenishment_time double, "
    "last_stock_amount double, avg_stock_periodic double, last_safety_stock double, "
    "consumption_periodic double"
)


@pytest.mark.parametrize(
    "policy_name,lead,q,i,rec,opt,periodic,reorder,t,horizon",
    [
        (policy.MULTIPLE, 10, 400, 40, 480, 5252.00, 3232.00, 180, 82, 52),
        (policy.MULTIPLE, 90, 400, 40, 480, 5252.00, 3232.00, 180, 2, 132),
        (policy.MIN_ORDER, 10, 500, 50, 580, 4233.60, 2217.60, 180, 82, 62),
        (policy.MIN_ORDER, 90, 500, 50, 580, 4233.60, 2217.60, 480, 2, 142),
    ],
)
def test_order_policy_worked_example(spark, policy_name, lead, q, i, rec, opt, periodic, reorder, t, horizon):
    items = spark.createDataFrame(
        [("100", "P", "A", False, 300.0, 10.0, 5.5, 34.5, 0.1, 5, 50.0, 500.0, float(lead), 2.0,
          1000.0, 800.0, 20.0, 450.0)],
        ITEM,
    )
    row = policy.order_policy(items, policy_name).collect()[0]
    assert row["opt_order_qty_som"] == 382
    assert row["opt_order_qty"] == q
    assert row["order_interval"] == i
    assert row["recommended_min_stock_value"] == rec
    assert row["optimization_value"] == pytest.approx(opt)
    assert row["periodic_optimization_value"] == pytest.approx(periodic)
    assert row["reporting_stock_level"] == reorder
    assert row["time_to_next_order"] == t
    assert row["viewing_horizon"] == horizon


def test_quantity_rounding_examples(spark):
    df = spark.createDataFrame(
        [(100.0, 50.0, 10.0)], "eoq double, part_supp_order_multiple double, part_supp_min_order_qty double"
    )
    row = df.select(
        policy.round_to_min_order(F.col("eoq")).alias("by_min"),
        policy.round_to_multiple(F.col("eoq")).alias("by_multiple"),
    ).collect()[0]
    assert (row["by_min"], row["by_multiple"]) == (100, 150)


def test_forecast_demand_worked_example(spark):
    fc = spark.createDataFrame(
        [
            ("part_consumption", "week", "company", "100", "part_i_d", "P1", n, 50, dt.date(2024, 1, 1), v)
            for n, v in enumerate([10, 12, 8, 10, 14, 6])
        ],
        "metric string, frequency string, categorical_column string, categorical_value string, "
        "group_by_column string, group_by_value string, prediction_num int, historic_data_filled int, "
        "prediction_date date, prediction_value_raw int",
    ).withColumn("prediction_value_raw", F.col("prediction_value_raw").cast("decimal(18,4)"))
    val = spark.createDataFrame(
        [("part_consumption", "week", "company", "100", "P1", 50, dt.date(2024, 1, 1), -0.5)],
        "metric string, frequency string, categorical_column string, categorical_value string, "
        "group_by_value string, historic_data_filled int, prediction_date date, r2_score double",
    )
    row = demand.forecast_demand(fc, val).collect()[0]
    assert row["pred_consumption_per_month"] == pytest.approx(40.0)
    assert row["pred_consumption_per_month_secure"] == pytest.approx(48.485)


def test_whole_months_between(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 31), dt.date(2024, 2, 29), 0), (dt.date(2024, 1, 15), dt.date(2024, 3, 15), 2),
         (dt.date(2023, 12, 20), dt.date(2024, 1, 19), 0)],
        "a date, b date, expected int",
    )
    from kontor.functions.expr import whole_months_between

    for row in df.select(whole_months_between("a", "b").alias("m"), "expected").collect():
        assert row["m"] == row["expected"]


def test_stock_model_runs_and_has_34_columns(spark):
    d = tables_dir("sf0.01")
    model = jobs.stock_optimization_model(spark, d)
    assert len(model.columns) == 34
    rows = model.collect()
    assert rows
    assert all(r["optimization_value"] is None or r["optimization_value"] >= 0 for r in rows)
    assert all(r["next_order_point"] >= r["next_order_point_calc"] or r["next_order_point_calc"] == ""
               for r in rows)
    assert {r["som_base_indicator"] for r in rows} <= {"Zukunft", "Vergangenheit"}


def test_history_months_ignore_company_and_use_surviving_movements(spark):
    d = tables_dir("sf0.01")
    months = jobs.history_months(spark, d)
    assert months.count() == months.select("part_i_d").distinct().count()
    assert months.where(F.col("number_of_months") < 0).count() == 0


def test_model_is_independent_of_partitioning(spark):
    d = tables_dir("sf0.01")
    a = jobs.stock_optimization_model(spark, d)
    ledger = spark.read.parquet(f"{d}/pa_export.parquet").repartition(7, F.rand(3))
    from kontor.operators.inventory import reports
    from kontor.sources.tables import read_table

    b = reports.stock_model(
        ledger,
        read_table(spark, d, "part_supplier"),
        read_table(spark, d, "forecast"),
        read_table(spark, d, "forecast_validation"),
    )
    assert_same_rows([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()], a.columns, "model")


def test_snapshot_days_outstanding_only_for_listed_types(spark):
    d = tables_dir("sf0.01")
    snaps = jobs.movement_snapshots(spark, d)
    unlisted = snaps.where(~F.col("part_type").isin(*position.OUTSTANDING_PART_TYPES))
    assert unlisted.where(F.col("cash_inventory_outstanding").isNotNull()).count() == 0
    assert snaps.where(F.col("last_stock_value").isNull() & F.col("unit_price").isNotNull()
                       & F.col("last_stock_amount").isNotNull()).count() == 0


def test_missing_delivery_cost_takes_the_unrounded_mean_of_all_items(spark):
    pos = spark.createDataFrame(
        [("100", "A", 1.004), ("200", "B", 2.0), ("100", "C", None)],
        "company string, part_i_d string, last_delivery_costs double",
    )
    got = {r["part_i_d"]: r["delivery_costs"] for r in position.impute_delivery_costs(pos).collect()}
    assert got["A"] == pytest.approx(1.0)
    assert got["B"] == pytest.approx(2.0)
    assert got["C"] == pytest.approx(1.502)


def test_demand_comes_from_the_secure_forecast_else_from_history(spark):
    attrs = {c: None for c in position.ITEM_ATTRIBUTES}
    base = dict(
        attrs, pur_order_doc_open=None, last_order_date=None, last_unit_price=1.0, delivery_costs=1.0,
        avg_general_replenishment_time=10.4, stddev_repl_time=1.005, last_stock_value=2.0,
        last_stock_amount=3.25, last_safety_stock=1.0, number_of_consumption_postings=1,
        consumption_per_month=12.34, min_period_date=None, consumption_periodic=1.0,
        number_of_movements_postings_periodic=1, avg_stock_periodic=1.0,
        part_supp_order_multiple=1.0, part_supp_min_order_qty=1.0,
    )
    schema = (
        "company string, part_i_d string, mvmt_m_r_p_area string, part_group string, part_type int, "
        "part_desc1 string, mvmt_m_r_p_group string, mvmt_m_r_p_group_desc string, "
        "pur_order_doc_open boolean, last_order_date date, last_unit_price double, delivery_costs double, "
        "avg_general_replenishment_time double, stddev_repl_time double, last_stock_value double, "
        "last_stock_amount double, last_safety_stock double, number_of_consumption_postings bigint, "
        "consumption_per_month double, min_period_date date, consumption_periodic double, "
        "number_of_movements_postings_periodic bigint, avg_stock_periodic double, "
        "part_supp_order_multiple double, part_supp_min_order_qty double"
    )
    rows = [dict(base, company="100", part_i_d="F"), dict(base, company="100", part_i_d="H")]
    pos = spark.createDataFrame([tuple(r[c] for c in [f.split()[0] for f in schema.split(", ")]) for r in rows], schema)
    fc = spark.createDataFrame(
        [("100", "F", 99.96, 0.5)], "company string, part_i_d string, pred_consumption_per_month_secure double, r2_score double"
    )
    got = {r["part_i_d"]: r for r in position.select_demand(pos, fc).collect()}
    assert got["F"]["consumption_per_month"] == pytest.approx(100.0)
    assert got["F"]["som_base_indicator"] == "Zukunft"
    assert got["H"]["consumption_per_month"] == pytest.approx(12.3)
    assert got["H"]["som_base_indicator"] == "Vergangenheit"
    assert got["H"]["stddev_replenishment_time"] == pytest.approx(1.01)
    assert got["H"]["avg_general_replenishment_time"] == pytest.approx(10.0)
    assert got["H"]["last_stock_amount"] == pytest.approx(3.3)


def test_min_order_policy_and_periodic_value_helpers(spark):
    items = spark.createDataFrame(
        [("100", "P", "A", False, 300.0, 10.0, 5.5, 34.5, 0.1, 5, 50.0, 500.0, 10.0, 2.0,
          1000.0, 800.0, 20.0, 450.0)],
        ITEM,
    )
    row = policy.min_order_policy(items).collect()[0]
    assert row["opt_order_qty"] == 500
    value = items.select(policy.periodic_optimization_value(F.lit(400.0)).alias("v")).collect()[0]["v"]
    assert value == pytest.approx(3232.00)


def test_model_is_right_when_one_part_holds_a_third_of_the_ledger(spark, scratch):
    import os

    from helpers import assert_matches_sql as matches

    src = tables_dir("sf0.01")
    ledger = spark.read.parquet(f"{src}/pa_export.parquet")
    hot = ledger.where(F.col("part_i_d") == "9000001")
    n_hot, n_all = hot.count(), ledger.count()
    copies = max(1, (n_all - n_hot) // (2 * max(n_hot, 1)) - 1)
    # Extra movements of the hot part with new ids, so it holds about a third of all rows.
    extra = hot.select("*", F.explode(F.sequence(F.lit(1), F.lit(copies))).alias("_k"))
    extra = extra.withColumn("mvmt_object_i_d", F.col("mvmt_object_i_d") + F.col("_k").cast("long") * 10**9)
    skewed = ledger.unionByName(extra.drop("_k"))
    skewed.write.parquet(os.path.join(scratch, "pa_export.parquet"))
    for t in ("part_supplier", "forecast", "forecast_validation"):
        spark.read.parquet(f"{src}/{t}.parquet").write.parquet(os.path.join(scratch, f"{t}.parquet"))
    written = spark.read.parquet(os.path.join(scratch, "pa_export.parquet"))
    assert written.where(F.col("part_i_d") == "9000001").count() / written.count() > 0.25
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        matches(jobs.stock_optimization_model(spark, scratch), jobs.STOCK_OPTIMIZATION_MODEL_SQL, scratch, "skewed")
        matches(jobs.stock_savings_report(spark, scratch), jobs.STOCK_SAVINGS_REPORT_SQL, scratch, "skewed")
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.floats(min_value=-1e9, max_value=1e9, allow_nan=False, allow_infinity=False),
            st.integers(min_value=-10**6, max_value=10**6).map(lambda n: n / 1000 + 0.0005),
        ),
        min_size=1,
        max_size=50,
    ),
    st.integers(min_value=0, max_value=3),
)
def test_round_half_up_equals_decimal_rounding(spark, values, places):
    from decimal import ROUND_HALF_UP, Decimal

    from kontor.functions.expr import round_half_up

    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r["r"] for r in df.select(round_half_up("x", places).alias("r")).collect()]
    step = Decimal(1).scaleb(-places)
    for v, r in zip(values, got):
        nine = Decimal(repr(v)).quantize(Decimal("1e-9"), rounding=ROUND_HALF_UP)
        assert r == float(nine.quantize(step, rounding=ROUND_HALF_UP)), v


def test_periodic_consumption_counts_each_movement_once(spark):
    """One part in three areas: each movement counts in the window of its own area only."""
    day = "2024-06-{:02d} 12:00:00".format
    moves = spark.createDataFrame(
        [("1", "p", area, 1.0, 5.0, day(n), "2024-06-30") for n, area in enumerate(["a", "b", "b", None, "c"], 1)],
        "company string, part_i_d string, mvmt_m_r_p_area string, mvmt_usage double, mvmt_on_hand double, "
        "mvmt_creation_date_time string, export_date_to string",
    ).selectExpr("* except (mvmt_creation_date_time, export_date_to)",
                 "timestamp(mvmt_creation_date_time) mvmt_creation_date_time", "date(export_date_to) export_date_to")
    windows = spark.createDataFrame(
        [("1", "p", "a", "2024-01-01"), ("1", "p", "b", "2024-06-03")],
        "company string, part_i_d string, area string, start_date string",
    ).selectExpr("company", "part_i_d", "area", "date(start_date) start_date")
    got = demand.periodic_consumption(moves, windows).collect()
    counts = {r["mvmt_m_r_p_area"]: r["number_of_movements_postings_periodic"] for r in got}
    assert counts == {"a": 1, "b": 1, None: 1, "c": 1}


def test_reports_have_one_row_per_described_item(spark):
    from kontor.operators.inventory import reports
    from kontor.sources.tables import read_table

    d = tables_dir("sf0.01")
    ledger, supp, fc, val = [
        read_table(spark, d, t) for t in ("pa_export", "part_supplier", "forecast", "forecast_validation")
    ]
    stages = jobs._stages(spark, d)
    items = policy.order_policy(stages.items).where(F.col("part_desc1").isNotNull()).cache()
    model = reports.stock_model(ledger, supp, fc, val, stages=stages).cache()
    assert model.count() == items.count() == model.select(*demand.ITEM).distinct().count()
    latest = position.stock_position(stages.snapshots, stages.periodic, demand.ITEM)
    assert items.select(F.sum("last_stock_value")).first()[0] == pytest.approx(
        latest.where("part_desc1 IS NOT NULL").select(F.sum("last_stock_value").cast("double")).first()[0], abs=1
    )
    groups = reports.excess_capital_by_group(model)
    excess = items.select(F.sum(F.greatest("optimization_value", F.lit(0.0))
                                + F.col("optimization_value") * 0)).collect()[0][0]
    assert groups.select(F.sum("excess_capital")).collect()[0][0] == pytest.approx(excess)
    savings = reports.savings_report(ledger, supp, fc, val, stages=stages)
    delta = reports.master_data_delta_report(model, reports.part_master_summary(ledger, supp))
    for report in (savings, delta):
        rows = [tuple(r) for r in report.collect()]
        assert len(rows) == len(set(rows)) <= items.count()


def test_movements_take_the_lead_time_of_their_own_area_and_part_type(spark):
    """One part with two part types; the movement without an area belongs to the part's default area."""
    names = ("company string, part_i_d string, mvmt_m_r_p_area string, part_type int, part_group string, "
             "part_desc1 string, mvmt_m_r_p_group string, mvmt_m_r_p_group_desc string, mvmt_object_i_d bigint, "
             "mvmt_creation_date_time string, pur_order_doc_open boolean, pur_order_doc_date string, "
             "mvmt_average_costs_total_corp_cur double, mvmt_on_hand double, delivery_costs double, "
             "mvmt_m_l_m_safety_stock double, mvmt_usage double, dio_days_weighted double, "
             "order_multiple double, min_order_qty double")
    rest = ("g", "d", "m", "md")
    line = (True, "2024-01-01", 2.0, 3.0, 1.0, 0.0, 5.0, 1.0, 1.0, 1.0)
    moves = spark.createDataFrame(
        [("1", "p", "a", 5, *rest, 1, "2024-01-01", *line), ("1", "p", None, 12, *rest, 2, "2024-01-02", *line)],
        names,
    )
    placed = demand.place_movements(moves, demand.default_planning_area(moves))
    stats = spark.createDataFrame(
        [("1", "p", "a", 5, 7.0, 1.0), ("1", "p", "a", 12, 30.0, 2.0)],
        "company string, part_i_d string, area string, part_type int, avg_lead_days double, stddev_lead_days double",
    )
    got = position.movement_snapshots(placed, stats).collect()
    found = {(r["mvmt_object_i_d"], r["mvmt_m_r_p_area"], r["avg_lead_days"], r["part_consumption"]) for r in got}
    assert len(got) == 2
    assert found == {(1, "a", 7.0, 5.0), (2, "a", 30.0, 5.0)}


def _positions(spark, rows):
    """Item positions as the demand step reads them: area and monthly use vary, the rest is equal."""
    schema = (
        "company string, part_i_d string, mvmt_m_r_p_area string, consumption_per_month double, part_group string, "
        "part_type int, part_desc1 string, mvmt_m_r_p_group string, mvmt_m_r_p_group_desc string"
    )
    numbers = ("last_unit_price", "delivery_costs", "avg_general_replenishment_time", "stddev_repl_time", "last_stock_value",
               "last_stock_amount", "last_safety_stock", "consumption_periodic", "avg_stock_periodic",
               "part_supp_order_multiple", "part_supp_min_order_qty")
    items = spark.createDataFrame([("1", part, area, used, "g", 1, "d", "m", "md") for part, area, used in rows], schema)
    return items.selectExpr(
        "*", *[f"1.0D AS {n}" for n in numbers], "true AS pur_order_doc_open", "date'2024-01-01' AS last_order_date",
        "date'2024-01-01' AS min_period_date", "1L AS number_of_consumption_postings",
        "1L AS number_of_movements_postings_periodic",
    )


def test_the_areas_of_a_part_share_its_forecast(spark):
    rows = [("p", "a", 60.0), ("p", "b", 30.0), ("p", None, 10.0), ("q", "a", None), ("q", "b", 0.0), ("r", "a", 5.0), ("r", "b", -5.0),
            ("s", "a", 7.0)]
    forecast = spark.createDataFrame(
        [("1", "p", 200.0, None), ("1", "q", 8.0, 0.9), ("1", "r", 4.0, 0.9), ("1", "s", None, 0.9)],
        "company string, part_i_d string, pred_consumption_per_month_secure double, r2_score double",
    )
    found = {(r.part_i_d, r.mvmt_m_r_p_area): (r.consumption_per_month, r.som_base_indicator)
             for r in position.select_demand(_positions(spark, rows), forecast).collect()}
    ahead, back = "Zukunft", "Vergangenheit"
    assert found == {
        ("p", "a"): (120.0, ahead), ("p", "b"): (60.0, ahead), ("p", None): (20.0, ahead), ("q", "a"): (4.0, ahead),
        ("q", "b"): (4.0, ahead), ("r", "a"): (4.0, ahead), ("r", "b"): (0.0, ahead), ("s", "a"): (7.0, back),
    }


def test_an_item_keeps_one_position_when_its_description_changes(spark):
    snapshot = ("company string, part_i_d string, mvmt_m_r_p_area string, part_group string, part_type int, part_desc1 string, "
                "mvmt_m_r_p_group string, mvmt_m_r_p_group_desc string, mvmt_object_i_d long, mvmt_creation_date_time timestamp_ntz, "
                "last_stock_value double, last_stock_amount double, part_consumption double")
    time = lambda month: dt.datetime(2024, month, 1)
    rows = [("1", "p", "a", "g1", 1, "old name", "m", "md", 1, time(1), 500.0, 50.0, 8.0),
            ("1", "p", "a", "g2", 1, "new name", "m", "md", 2, time(5), 90.0, 9.0, 4.0)]
    zeros = ("avg_lead_days", "stddev_lead_days", "last_safety_stock", "unit_price", "last_delivery_costs", "mvmt_usage",
             "part_supp_order_multiple", "part_supp_min_order_qty")
    snapshots = spark.createDataFrame(rows, snapshot).selectExpr(
        "*", *[f"0.0D AS {n}" for n in zeros], "true AS pur_order_doc_open", "date'2024-01-01' AS last_order_date"
    )
    periodic = spark.createDataFrame([], "company string, part_i_d string, mvmt_m_r_p_area string, min_period_date date, "
                                     "consumption_periodic double, number_of_movements_postings_periodic long, avg_stock_periodic double")
    found = position.stock_position(snapshots, periodic, demand.ITEM).collect()
    assert [(r.part_desc1, r.part_group, r.last_stock_value, r.consumption_per_month) for r in found] == [("new name", "g2", 90.0, 3.0)]
    assert position.stock_position(snapshots, periodic).count() == 2


def test_tasks_stay_small_however_many_movements_there_are(spark):
    """Movements of one item are dealt to several tasks, and their number follows that of the movements."""
    moves = spark.range(2000).selectExpr("id AS mvmt_object_i_d", "'P' AS part_i_d")
    dealt = joins.deal_rows(moves, "mvmt_object_i_d", 20 * joins.TASK_ROWS)
    sizes = [row["count"] for row in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 20 and max(sizes) < 200


def test_rows_are_dealt_to_a_fixed_number_of_tasks(spark):
    # Equal rows compress to almost nothing, which must not put them all into one task.
    rows = spark.range(1000).selectExpr("id AS movement", "repeat('x', 50) AS text")
    dealt = joins.deal_rows(rows, "movement", 40 * joins.TASK_ROWS)
    assert dealt.groupBy("movement").count().select(F.spark_partition_id().alias("task")).distinct().count() == 40


def test_master_rows_of_a_frequent_part_are_sorted_in_several_tasks(spark):
    """Neither the movements nor the master rows of one part come to one task to be sorted."""
    from kontor.operators.inventory import reports

    ledger = spark.range(2000).selectExpr(
        "id AS mvmt_object_i_d", "'1' AS company", "'P' AS part_i_d", "10 AS part_type", "'s' AS part_selection",
        "'d' AS part_desc1", "concat('text ', id) AS part_desc2", "CAST(id AS INT) AS part_replenishment_time",
        "'m' AS mvmt_m_r_p_group", "'md' AS mvmt_m_r_p_group_desc", "concat('manager ', id) AS s_artikel_sb_produktmanager",
    )
    supplier = spark.createDataFrame([("1", "P", 5.0)], "company string, part_i_d string, part_supp_min_order_qty double")
    model = spark.createDataFrame(
        [("1", "P", "a", "d", "g", 10, "m", 4.0, 7.0, 1.0)],
        "company string, part_i_d string, mvmt_m_r_p_area string, part_desc1 string, part_group string, part_type int, "
        "mvmt_m_r_p_group string, avg_general_replenishment_time double, part_supp_order_multiple double, optimization_value double",
    )
    summary = reports.part_master_summary(ledger, supplier, total=20 * joins.TASK_ROWS)
    report = reports.master_data_delta_report(model, summary, total=20 * joins.TASK_ROWS)
    assert [(r.part_desc2, r.part_replenishment_time, r.delta_part_supp_order_multiple) for r in report.collect()] == [("text 1999", 1999, 2.0)]
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(mvmt_object_i_d" in plan and plan.count(", 20), REPARTITION_BY_NUM") >= 2
    assert "SortMergeJoin" not in plan

    managed = reports.part_master_summary(ledger, supplier, ("s_artikel_sb_produktmanager",), 20 * joins.TASK_ROWS)
    drilldown = reports.part_drilldown(model, managed, "1", "P", 20 * joins.TASK_ROWS)
    assert [r.s_artikel_sb_produktmanager for r in drilldown.collect()] == ["manager 1999"]
    assert drilldown._jdf.queryExecution().executedPlan().toString().count(", 20), REPARTITION_BY_NUM") >= 2
