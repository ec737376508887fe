"""Revenue anomalies: monthly revenues unlike both neighbouring months.

A revenue row holds one text cell per month. A cell that is NULL or blank is
0; a plain decimal number (optional sign, digits, optional '.' and digits) is
its value; any other text is unknown. An interior month with value ``c`` is
near a neighbour ``v`` when both are known and ``|c - v| / max(v, 1) <= tol``.
The month is an anomaly when it is near neither neighbour, so a value
repeated in the next month is never flagged and an unknown value always is.

The series of a row sit side by side in its columns, so previous and next
values are read from adjacent cells of the same row: the whole computation is
map-side, with no shuffle. :func:`isolated_anomalies` also accepts a series
already in long form and then uses ``lag``/``lead`` windows per series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def parse_revenue_cell(cell: str | Column) -> Column:
    """Blank or NULL -> 0.0; plain decimal text -> its value; other text -> NULL."""
    c = F.col(cell) if isinstance(cell, str) else cell
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return (
        F.when(c.isNull() | (trimmed == ""), F.lit(0.0))
        .when(trimmed.rlike(PLAIN_NUMBER), trimmed.try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )


def is_near(c: Column, v: Column, tolerance: float) -> Column:
    """TRUE when both values are known and ``|c - v| / max(v, 1) <= tolerance``."""
    return F.coalesce(
        c.isNotNull() & v.isNotNull() & (F.abs(c - v) / F.greatest(v, F.lit(1.0)) <= tolerance),
        F.lit(False),
    )


def revenue_series(
    wide: DataFrame, id_cols: list[str], period_cols: list[str]
) -> DataFrame:
    """One row per (revenue row, month column): ``pos`` (1-based, column
    order), ``period`` (the column name) and the parsed ``value``."""
    cells = F.array(
        *[
            F.struct(
                F.lit(i).alias("pos"),
                F.lit(name).alias("period"),
                parse_revenue_cell(name).alias("value"),
            )
            for i, name in enumerate(period_cols, start=1)
        ]
    )
    return wide.select(*id_cols, F.inline(cells))


def neighbour_triples(
    wide: DataFrame, id_cols: list[str], period_cols: list[str]
) -> DataFrame:
    """One row per interior month of each revenue row with its previous,
    actual and next values, read from adjacent cells of the row."""
    # Parse every cell once; each parsed value then feeds up to three triples.
    parsed = wide.select(
        *id_cols,
        *[parse_revenue_cell(name).alias(f"_v{i}") for i, name in enumerate(period_cols)],
    )
    triples = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("pos"),
                F.lit(period_cols[i]).alias("bp"),
                F.col(f"_v{i - 1}").alias("previous"),
                F.col(f"_v{i}").alias("actual"),
                F.col(f"_v{i + 1}").alias("next"),
            )
            for i in range(1, len(period_cols) - 1)
        ]
    )
    return parsed.select(*id_cols, F.inline(triples))


def flag_triples(triples: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Add ``is_anomaly`` to rows carrying ``previous``, ``actual`` and ``next``."""
    c = F.col("actual")
    near = is_near(c, F.col("previous"), tolerance) | is_near(c, F.col("next"), tolerance)
    return triples.withColumn("is_anomaly", ~near)


def wide_isolated_anomalies(
    wide: DataFrame, id_cols: list[str], period_cols: list[str], tolerance: float = 0.02
) -> DataFrame:
    """The anomaly flag of every interior month, computed map-side."""
    return flag_triples(neighbour_triples(wide, id_cols, period_cols), tolerance)


def isolated_anomalies(
    series: DataFrame, keys: list[str], tolerance: float = 0.02
) -> DataFrame:
    """Flag interior points of long-form series (``keys``, ``pos``, ``value``).

    Series edges are found by position (first and last ``pos`` of a series),
    not by a NULL neighbour, because unknown values are NULL too.
    """
    w = Window.partitionBy(*keys).orderBy("pos")
    whole = Window.partitionBy(*keys)
    framed = series.select(
        *keys,
        "pos",
        F.lag("value").over(w).alias("previous"),
        F.col("value").alias("actual"),
        F.lead("value").over(w).alias("next"),
        F.min("pos").over(whole).alias("_first"),
        F.max("pos").over(whole).alias("_last"),
    )
    interior = framed.where((F.col("pos") > F.col("_first")) & (F.col("pos") < F.col("_last")))
    return flag_triples(interior.drop("_first", "_last"), tolerance)


def revenue_anomaly_report(
    wide: DataFrame,
    identity_cols: list[str],
    period_cols: list[str],
    tolerance: float = 0.02,
    row_cols: tuple[str, ...] = ("row_id", "sheet"),
) -> DataFrame:
    """Every interior month near neither neighbour, with the identity columns,
    the month's column name ``bp`` and the previous, actual and next values."""
    flagged = wide_isolated_anomalies(wide, [*row_cols, *identity_cols], period_cols, tolerance)
    return flagged.where("is_anomaly").select(
        *row_cols, *identity_cols, "bp", "previous", "actual", "next"
    )


def recurring_revenue_bridge(
    wide: DataFrame, group_cols: list[str], period_cols: list[str],
    customer_col: str = "customer_id", row_col: str = "row_id",
) -> DataFrame:
    """Per group and month from the second on: opening revenue, new, expanded, reduced and lost
    revenue, and closing revenue.

    Cells are rounded half up to cents and summed per customer; a row without a
    customer id is a customer of its own. A customer with an unknown cell in the month or the
    one before only counts in ``unknown_customers``. The months stay side by side until
    each customer is summed, so the first shuffle carries one row per customer.
    """
    own_row = F.when(F.col(customer_col).isNull(), F.col(row_col))
    cells = wide.select(
        *group_cols, F.col(customer_col).alias("_customer"), own_row.alias("_row"),
        *[
            F.round(parse_revenue_cell(name).try_cast("decimal(38,18)"), 2).alias(f"_v{i}")
            for i, name in enumerate(period_cols)
        ],
    )
    # A sum is known only if every cell of the customer is.
    sums = cells.groupBy(*group_cols, "_customer", "_row").agg(
        *[
            F.when(F.count(f"_v{i}") == F.count(F.lit(1)), F.sum(f"_v{i}")).alias(f"_v{i}")
            for i in range(len(period_cols))
        ]
    )
    pairs = F.array(
        *[
            F.struct(F.lit(name).alias("period"), F.col(f"_v{i - 1}").alias("p"), F.col(f"_v{i}").alias("c"))
            for i, name in enumerate(period_cols) if i
        ]
    )
    p, c = F.col("p"), F.col("c")
    known = p.isNotNull() & c.isNotNull()

    def total(condition: Column, value: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(known & condition, value)), F.lit(0)).cast("decimal(38,2)").alias(name)

    always, stays = F.lit(True), (p != 0) & (c != 0)
    return sums.select(*group_cols, F.inline(pairs)).groupBy(*group_cols, "period").agg(
        total(always, p, "opening"),
        total(p == 0, c - p, "new_revenue"),
        total(stays & (c > p), c - p, "expansion"),
        total(stays & (c < p), c - p, "contraction"),
        total((c == 0) & (p != 0), c - p, "churned"),
        total(always, c, "closing"),
        F.count_if(~known).alias("unknown_customers"),
    )
