"""Forecast of posted revenue per product: the trend of all revenue, shared out as in the last years.

Single products have few lines a month, so their own trends are mostly noise; the whole business has a steady
one. All steps after the sums per product and month work on as many rows as there are products. Amounts are
summed as decimals, so the same lines give the same forecast in whatever order they are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARE_MONTHS = 36  # months before the forecast whose revenue is shared out
FORECAST_MONTHS = 12


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Amount per product and calendar month of `lines`, which hold each line once."""
    return lines.groupBy("ProductID", F.trunc("GLDate", "MM").alias("month")).agg(F.sum("Amount").cast("decimal(28,2)").alias("amount"))


def _trend(before: DataFrame, start: dt.date) -> tuple[float, float]:
    """Level at `start` and monthly slope of the line through all months' revenue, months without lines included."""
    totals = before.groupBy("month").agg(F.sum("amount").alias("amount"))
    months = F.months_between(F.lit(start), F.col("month")).cast("int")
    # Sums over all months of 1, x, x squared, y and x times y, where x is the month before `start` and y its revenue.
    sums = totals.agg(F.max(months), F.sum("amount"), F.sum(-months * F.col("amount"))).first()
    if sums[0] is None:
        return 0.0, 0.0
    n, y, xy = sums[0], float(sums[1]), float(sums[2])
    x, xx = -n * (n + 1) / 2, n * (n + 1) * (2 * n + 1) / 6
    slope = (n * xy - x * y) / (n * xx - x * x) if n > 1 else 0.0
    return (y - slope * x) / n, slope


def forecast_revenue(monthly: DataFrame, start: dt.date) -> DataFrame:
    """`forecast` of each product with revenue before `start`, the first day of a month, for the twelve months from then on."""
    before = monthly.where(F.col("month") < F.lit(start))
    level, slope = _trend(before, start)
    recent = F.when(F.col("month") >= F.add_months(F.lit(start), -SHARE_MONTHS), F.col("amount")).otherwise(0)
    products = before.groupBy("ProductID").agg(F.sum(recent).alias("recent"))
    whole = float(products.agg(F.sum("recent")).first()[0] or 0)
    ahead = F.posexplode(F.sequence(F.lit(start), F.add_months(F.lit(start), FORECAST_MONTHS - 1), F.expr("INTERVAL 1 MONTH")))
    months = products.select("ProductID", (F.col("recent").cast("double") / whole if whole > 0 else F.lit(0.0)).alias("share"), ahead.alias("ahead", "month"))
    expected = F.greatest(F.lit(level) + F.lit(slope) * F.col("ahead"), F.lit(0.0))
    return months.select("ProductID", F.date_format("month", "yyyy-MM").alias("month"), (F.col("share") * expected).alias("forecast"))


def held_out_errors(monthly: DataFrame, start: dt.date) -> DataFrame:
    """The twelve months before `start` as forecast from earlier ones: per product `actual`, `forecast` and `repeated`.

    `repeated` is the revenue of the twelve months before those, the plainest forecast there is.
    """
    past = dt.date(start.year - 1, start.month, 1)
    within = lambda first, last: F.sum(F.when((F.col("month") >= F.lit(first)) & (F.col("month") < F.lit(last)), F.col("amount")).otherwise(0)).cast("double")
    sums = monthly.where(F.col("month") < F.lit(start)).groupBy("ProductID").agg(
        within(past, start).alias("actual"), within(dt.date(past.year - 1, past.month, 1), past).alias("repeated")
    )
    expected = forecast_revenue(monthly, past).groupBy(F.col("ProductID").alias("_product")).agg(F.sum("forecast").alias("forecast"))
    joined = sums.join(expected, F.col("ProductID").eqNullSafe(F.col("_product")), "left")
    return joined.select("ProductID", "actual", F.coalesce("forecast", F.lit(0.0)).alias("forecast"), "repeated")
