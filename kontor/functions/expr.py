"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: str | Column, places: int = 0) -> Column:
    """Round a number half away from zero, returning a double.

    Doubles are rounded through ``decimal(38,9)`` so that values such as 1.005
    stored as 1.00499999... still round up, the way a decimal engine rounds
    them. Values too large for that decimal fall back to plain ``round``.
    """
    x = col(c)
    via_decimal = F.round(x.try_cast("decimal(38,9)"), places).cast("double")
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(via_decimal, F.round(x.cast("double"), places))
    )


def trunc_to_long(c: str | Column) -> Column:
    """Cut the fraction toward zero (a cast to an integer type); NULL on overflow."""
    return col(c).cast("double").try_cast("long")


def whole_months_between(start: str | Column, end: str | Column) -> Column:
    """Whole calendar months from ``start`` to ``end`` (dates or timestamps).

    ``12 * years + months``, less one when the end day-of-month lies before
    the start day-of-month. 31 Jan to 29 Feb is 0; 15 Jan to 15 Mar is 2.
    """
    s, e = col(start), col(end)
    raw = (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))
    return raw - F.when(F.dayofmonth(e) < F.dayofmonth(s), 1).otherwise(0)


def least_keep_null(a: str | Column, b: str | Column) -> Column:
    """``least(a, b)`` that is NULL when either input is NULL.

    Spark's ``least`` skips NULLs, which would turn an unknown value into the
    other bound.
    """
    x, y = col(a), col(b)
    return F.when(x.isNull() | y.isNull(), F.lit(None)).otherwise(F.least(x, y))


def as_double(c: str | Column) -> Column:
    return col(c).cast("double")
