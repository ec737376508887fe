"""Order policy of the stock model.

Symbols per item: ``C`` monthly demand, ``d = C / 30`` daily demand, ``P``
unit price, ``D`` delivery cost, ``K`` order cost, ``r`` annual return,
``m`` order multiple, ``moq`` minimum order quantity, ``L`` lead time and
``sigma`` its deviation (days), ``S`` stock, ``Sp`` mean periodic stock,
``SS`` safety stock, ``Imin`` minimum order interval.

Every division gives NULL on a zero divisor; operand order follows the
formulas because truncations depend on it. Rounding is half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontor.functions.expr import round_half_up, trunc_to_long


class _Symbols:
    """Model columns by their formula symbol, built on use."""

    NAMES = {
        "C": "consumption_per_month",
        "P": "last_unit_price",
        "D": "delivery_costs",
        "K": "order_process_costs",
        "R": "annual_return",
        "M": "part_supp_order_multiple",
        "MOQ": "part_supp_min_order_qty",
        "L": "avg_general_replenishment_time",
        "SIGMA": "stddev_replenishment_time",
        "S": "last_stock_amount",
        "SP": "avg_stock_periodic",
        "SS": "last_safety_stock",
        "IMIN": "min_order_interval",
        "OPEN": "pur_order_doc_open",
    }

    def __getattr__(self, symbol: str) -> Column:
        return F.col(self.NAMES[symbol])


x = _Symbols()


MULTIPLE = "multiple"
MIN_ORDER = "min_order"


def div(a: Column, b: Column) -> Column:
    """``a / b``, NULL when ``b`` is 0 or NULL."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def daily_demand() -> Column:
    return div(x.C, F.lit(30.0))


def economic_order_qty() -> Column:
    """``round(sqrt((K + D) * C * 365 / (30 * r * P)))``; NULL unless the
    radicand is positive. (The model's formula has no factor 2.)"""
    radicand = div((x.K + x.D) * x.C * 365, F.lit(30) * x.R * x.P)
    return F.when(radicand > 0, round_half_up(F.sqrt(radicand), 0))


def round_to_multiple(eoq: Column) -> Column:
    """``m`` if ``EOQ <= m``, else ``m * (floor(EOQ / m) + 1)`` (an exact
    multiple above ``m`` still gains one more ``m``)."""
    return F.when(eoq <= x.M, x.M).when(eoq > x.M, x.M * (F.floor(div(eoq, x.M)) + 1))


def round_to_min_order(eoq: Column) -> Column:
    """``moq`` if ``EOQ <= moq``; otherwise ``EOQ`` rounded up to a multiple of ``m``."""
    whole = x.M * trunc_to_long(div(eoq, x.M))
    return (
        F.when(eoq <= x.MOQ, x.MOQ)
        .when((eoq > x.MOQ) & (eoq > whole), x.M * (trunc_to_long(div(eoq, x.M)) + 1))
        .when((eoq > x.MOQ) & (eoq <= whole), whole)
    )


def order_interval(q: Column) -> Column:
    """``I = max(Imin, round(Q / d))``; ``Imin`` when the ratio is unknown."""
    ratio = round_half_up(div(q, daily_demand()), 0)
    return F.when(x.IMIN < ratio, ratio).otherwise(x.IMIN.cast("double"))


def _stock_target(q: Column) -> Column:
    return q + daily_demand() * (F.lit(3) * x.SIGMA) + x.SS


def recommended_stock(q: Column) -> Column:
    """``round(Q + d * 3 * sigma + SS)`` (a quantity)."""
    return round_half_up(_stock_target(q), 0)


def optimization_value(q: Column, stock: Column | None = None) -> Column:
    """Capital in excess stock: ``round((stock - target) * (P + (K + D) / Q), 2)``;
    ``stock`` defaults to ``S``."""
    stock = x.S if stock is None else stock
    return round_half_up((stock - _stock_target(q)) * (x.P + div(x.K + x.D, q)), 2)


def periodic_optimization_value(q: Column) -> Column:
    """The optimization value with the mean periodic stock ``Sp`` in place of ``S``."""
    return optimization_value(q, x.SP)


def reorder_base() -> Column:
    """``B = d * (L + 3 * sigma) + SS``."""
    return daily_demand() * (x.L + F.lit(3) * x.SIGMA) + x.SS


def reorder_level(q: Column, interval: Column) -> Column:
    """``round(B - trunc(L / I) * d * I)`` if ``L <= I``, else
    ``round(B - trunc(L / Q * d) * Q)``."""
    d = daily_demand()
    b = reorder_base()
    short = b - trunc_to_long(div(x.L, interval)) * d * interval
    long_ = b - trunc_to_long(div(x.L, q) * d) * q
    return round_half_up(F.when(x.L <= interval, short).when(x.L > interval, long_), 0)


def time_to_next_order() -> Column:
    """``T = round((S - B) / d)``; ``L`` instead when ``T`` is negative while
    a purchase order is open."""
    t = round_half_up(div(x.S - reorder_base(), daily_demand()), 0)
    return F.when((t < 0) & (x.OPEN == F.lit(True)), x.L).otherwise(t)


def viewing_horizon(interval: Column) -> Column:
    """``round(I + L + sigma)``."""
    return round_half_up(interval + x.L + x.SIGMA, 0)


def order_policy(items: DataFrame, policy: str = MULTIPLE) -> DataFrame:
    """Apply the order policy to the model inputs of :func:`select_demand`.

    ``multiple`` rounds the order quantity to the order multiple;
    ``min_order`` rounds it to the minimum order quantity. All values of a row
    follow from that quantity and the row's own demand.
    """
    rounding = {MULTIPLE: round_to_multiple, MIN_ORDER: round_to_min_order}
    if policy not in rounding:
        raise ValueError(f"unknown policy {policy}")
    q, i = F.col("opt_order_qty"), F.col("order_interval")
    return (
        items.withColumn("opt_order_qty_som", economic_order_qty())
        .withColumn("opt_order_qty", rounding[policy](F.col("opt_order_qty_som")))
        .withColumn("order_interval", order_interval(q))
        .withColumns(
            {
                "recommended_min_stock_value": recommended_stock(q),
                "optimization_value": optimization_value(q),
                "periodic_optimization_value": periodic_optimization_value(q),
                "reporting_stock_level": reorder_level(q, i),
                "time_to_next_order": time_to_next_order(),
                "viewing_horizon": viewing_horizon(i),
            }
        )
    )


def min_order_policy(items: DataFrame) -> DataFrame:
    """The order policy with quantities rounded to the minimum order quantity."""
    return order_policy(items, MIN_ORDER)
