"""How stock and consumption develop over the months, and how well forecasts met them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kontor.operators.running import running_totals

Store = Callable[[DataFrame, str], DataFrame]

AREA = ("company", "mvmt_m_r_p_area")
ITEM = ("company", "part_i_d", "mvmt_m_r_p_area")
MOVED = "mvmt_creation_date_time"
COST = "mvmt_average_costs_total_corp_cur"


def month_end_stock_value(ledger: DataFrame) -> DataFrame:
    """Stock value and number of stocked items per company and planning area at every month end.

    An item's value at a month end is that of its latest movement so far, however
    long ago. Its movements are first reduced to one value per month. The changes
    from one such value to the next are then added up over time, so an item that
    doesn't move costs nothing, and months without a movement are filled in. Each
    area runs from its first movement to the last one of the ledger. Movements
    without a part, quantity, cost or time are left out; repeated rows change nothing.
    """
    known = ledger.select(*ITEM, "mvmt_object_i_d", MOVED, "mvmt_on_hand", COST).dropna(
        subset=["part_i_d", MOVED, "mvmt_on_hand", COST]
    )
    value = F.col("mvmt_on_hand") * F.col(COST)
    monthly = known.groupBy(*ITEM, F.trunc(MOVED, "month").alias("month")).agg(
        F.max(F.struct(F.col(MOVED), F.col("mvmt_object_i_d"), value.alias("value"))).alias("latest")
    ).select(*ITEM, "month", F.col("latest.value").alias("value"))
    # One row per month at most, whatever the number of the item's movements.
    before = F.coalesce(F.lag("value").over(Window.partitionBy(*ITEM).orderBy("month")), F.lit(0))
    stocked = lambda x: (x != 0).cast("long")
    changes = monthly.select(
        *AREA, "month", (F.col("value") - before).alias("value"), (stocked(F.col("value")) - stocked(before)).alias("items")
    )
    last = known.select(F.trunc(F.max(MOVED), "month")).scalar()
    months = changes.groupBy(*AREA).agg(F.min("month").alias("first")).select(
        *AREA, F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("month"),
        F.lit(0).alias("value"), F.lit(0).alias("items"),
    )
    so_far = Window.partitionBy(*AREA).orderBy("month")
    return (
        changes.unionByName(months).groupBy(*AREA, "month").agg(F.sum("value").alias("value"), F.sum("items").alias("items"))
        .select(
            *AREA, F.last_day("month").alias("month_end"),
            F.sum("value").over(so_far).cast("double").alias("stock_value"), F.sum("items").over(so_far).alias("items"),
        )
    )


def _variation(sums: Column, months: Column) -> Column:
    """Sample standard deviation by mean of monthly sums; months that are not listed count as 0."""
    mean = F.aggregate(sums, F.lit(0.0), lambda s, x: s + x) / F.nullif(months, F.lit(0))
    squares = F.aggregate(sums, F.lit(0.0), lambda s, x: s + (x - mean) * (x - mean))
    spread = F.sqrt((squares + (months - F.size(sums)) * mean * mean) / F.nullif(months - 1, F.lit(0)))
    return F.when((months > 1) & (mean > 0), spread / mean)


def part_classes(ledger: DataFrame, store: Store) -> DataFrame:
    """Each company's parts by consumption value (``abc``) and by the steadiness of their use (``xyz``).

    A part is A while the parts before it, in falling order of value, hold less
    than 80% of the company's consumption value, B below 95%, else C; parts of no
    value are C. Its ``variation`` is the standard deviation of its monthly use by
    the mean, over all months of the company's movements: X up to 0.5, Y up to 1, else Z.

    A company may hold most of the parts: values are added up by
    :func:`running_totals`, not in one task per company.
    """
    part = ["company", "part_i_d"]
    month = F.trunc(MOVED, "month")
    moves = ledger.where("part_i_d IS NOT NULL").select(
        *part, month.alias("month"), "mvmt_usage", (F.col("mvmt_usage") * F.col(COST)).alias("value")
    )
    monthly = store(
        moves.groupBy(*part, "month").agg(
            F.coalesce(F.sum("mvmt_usage"), F.lit(0)).cast("double").alias("used"),
            F.coalesce(F.sum("value"), F.lit(0)).alias("value"),
        ),
        "monthly_use",
    )
    # As many entries as the ledger has months.
    parts = monthly.groupBy(*part).agg(
        F.sum("value").alias("value"), F.collect_list(F.when(F.col("month").isNotNull(), F.col("used"))).alias("used")
    )
    span = F.months_between(F.max("month"), F.min("month")).cast("int") + 1
    companies = monthly.groupBy("company").agg(span.alias("months"))
    positive = parts.groupBy("company").agg(F.sum(F.greatest("value", F.lit(0))).alias("total"))
    order = [F.desc("value"), F.asc("part_i_d")]
    ranked = running_totals(parts, "company", order, "value", store)
    share = F.col("before").cast("double")
    total = F.col("total").cast("double")
    classified = ranked.join(companies, "company").join(positive, "company").select(
        *part, F.col("value").cast("double").alias("usage_value"),
        F.when(F.col("value") <= 0, "C").when(share < 0.8 * total, "A").when(share < 0.95 * total, "B").otherwise("C").alias("abc"),
        _variation(F.col("used"), F.coalesce("months", F.lit(0))).alias("variation"),
    )
    steady = F.when(F.col("variation") <= 0.5, "X").when(F.col("variation") <= 1, "Y").otherwise("Z")
    return classified.withColumn("xyz", steady)


def forecast_accuracy(forecast: DataFrame, ledger: DataFrame) -> DataFrame:
    """Weekly consumption forecasts against the consumption of the same seven days, per company and part.

    Forecast weeks start on any day, and forecast runs overlap. Consumption is
    added up per day first. Each day lies in one span of seven days and each
    forecast week in two at most; weeks and days meet by these spans, and days
    outside the week are left out. Weeks that end on or after the day of the company's latest
    movement are not compared.
    """
    key = ["company", "part_i_d"]
    weekly = forecast.where(
        "metric = 'part_consumption' AND frequency = 'week' AND categorical_column = 'company' "
        "AND group_by_column = 'part_i_d' AND prediction_value_raw IS NOT NULL"
    ).select(
        F.col("categorical_value").alias("company"), F.col("group_by_value").alias("part_i_d"),
        F.date_add("prediction_date", F.col("prediction_num") * 7).alias("start"), "prediction_value_raw",
    )
    latest = ledger.groupBy("company").agg(F.to_date(F.max(MOVED)).alias("latest"))
    compared = weekly.join(latest, "company").where(F.date_add("start", 6) < F.col("latest")).drop("latest")

    span = lambda day: F.floor(F.unix_date(day) / 7)
    daily = (
        ledger.where(F.col("mvmt_usage").isNotNull())
        .groupBy(*key, F.to_date(MOVED).alias("day")).agg(F.sum("mvmt_usage").alias("used"))
        .withColumn("span", span(F.col("day")))
    )
    weeks = compared.select(*key, "start").distinct().withColumn(
        "span", F.explode(F.array_distinct(F.array(span(F.col("start")), span(F.date_add("start", 6)))))
    )
    actual = (
        weeks.join(daily, [*key, "span"])
        .where((F.col("day") >= F.col("start")) & (F.col("day") <= F.date_add("start", 6)))
        .groupBy(*key, "start").agg(F.sum("used").alias("actual"))
    )
    known = F.coalesce("actual", F.lit(0))
    return compared.join(actual, [*key, "start"], "left").groupBy(*key).agg(
        F.count("*").alias("weeks"),
        F.sum("prediction_value_raw").cast("double").alias("predicted"),
        F.sum(known).cast("double").alias("actual"),
        F.sum(F.abs(F.col("prediction_value_raw") - known)).cast("double").alias("abs_error"),
    )
