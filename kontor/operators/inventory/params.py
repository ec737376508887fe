"""Parameters of the stock-optimization model."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class StockParams:
    """Constants of the stock model; the defaults are the usual settings.

    order_process_cost  K, cost of placing one order
    min_order_interval  Imin, days
    annual_return       r, return on capital per year
    max_date_delta      cap on the days added to the export date
    forecast_metric, forecast_group_column, forecast_category_column,
    forecast_frequency  selectors of the usable forecast series
    lookback_factor     look-back = factor x lead time ...
    lookback_cap_days   ... but at most this many days
    min_history         minimum filled history points of a forecast series
    sigma_multiplier    weight of the forecast's standard deviation in the
                        secure monthly demand
    horizon_steps       H, forecast steps used (weekly steps)
    min_r2              minimum |R2| of a series to trust its forecast
    """

    order_process_cost: float = 34.5
    min_order_interval: int = 5
    annual_return: float = 0.1
    max_date_delta: int = 5000
    forecast_metric: str = "part_consumption"
    forecast_group_column: str = "part_i_d"
    forecast_category_column: str = "company"
    forecast_frequency: str = "week"
    lookback_factor: int = 3
    lookback_cap_days: int = 365
    min_history: int = 40
    sigma_multiplier: int = 3
    horizon_steps: int = 6
    min_r2: float = 0.10


DEFAULT_PARAMS = StockParams()

# Part types whose movements count for days and cash of inventory outstanding.
OUTSTANDING_PART_TYPES = (4, 6, 7, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19)

# Demand basis labels of the model: forecast ("future") or history ("past").
BASIS_FORECAST = "Zukunft"
BASIS_HISTORY = "Vergangenheit"
