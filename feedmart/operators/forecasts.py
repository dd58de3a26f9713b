"""Forecasts of revenue from past sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.operators.reports import revenue_exact, valid_sales

LEVEL_DAYS = 112  # a store's share of all revenue is taken over these last days
WEEKDAY_DAYS = 182  # and the pattern of the week over these
YEAR_DAYS = 364  # whole weeks, so that the same weekdays are compared


def _between(last_day: dt.date, first: int, last: int) -> Column:
    """Whether a sale was made from ``first`` to ``last`` days after ``last_day``."""
    return F.col("sale_date").between(F.lit(last_day + dt.timedelta(days=first)), F.lit(last_day + dt.timedelta(days=last)))


def _chain_pattern(daily: DataFrame, last_day: dt.date, days: int) -> tuple[float, list[float]]:
    """How far the coming days should lie above the last ``LEVEL_DAYS``, and a factor for each weekday from Sunday.

    The stores together tell both, as a single store sells too little.  The season is last year's step
    from the same days before to the same days ahead; without sales then, none is assumed.
    """
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("revenue"))), F.lit(0)).cast("double")
    week = [total(_between(last_day, 1 - WEEKDAY_DAYS, 0) & (F.dayofweek("sale_date") == day)) for day in range(1, 8)]
    *weekdays, recent, level, ahead, before, first = daily.agg(
        *week, total(_between(last_day, 1 - days, 0)), total(_between(last_day, 1 - LEVEL_DAYS, 0)),
        total(_between(last_day, 1 - YEAR_DAYS, days - YEAR_DAYS)), total(_between(last_day, 1 - days - YEAR_DAYS, -YEAR_DAYS)), F.min("sale_date"),
    ).first()
    if first is None or (last_day - first).days < LEVEL_DAYS:
        return 1.0, [1.0] * 7  # too short a past to tell a pattern from chance
    season = ahead / before if ahead > 0 and before > 0 else 1.0
    trend = (recent / days) / (level / LEVEL_DAYS) if level > 0 else 1.0
    return season * trend, [7 * day / sum(weekdays) if sum(weekdays) > 0 else 1.0 for day in weekdays]


def forecast_store_revenue(sales: DataFrame, last_day: dt.date, days: int = 28) -> DataFrame:
    """Revenue expected of each store on each of the ``days`` after ``last_day``, from valid sales up to that day.

    A store's own mean revenue a day is scaled by the season and the weekday of all stores.  Sales without
    a store count as one store.  A store that sold nothing lately is expected to sell nothing.
    """
    known = valid_sales(sales).where(F.col("sale_date") <= F.lit(last_day))
    daily = known.groupBy("store_id", "sale_date").agg(F.sum(revenue_exact()).alias("revenue"))
    step, weekdays = _chain_pattern(daily, last_day, days)
    # A store opened lately has fewer days behind it; a few sales on its first ones are no level yet.
    open_days = F.greatest(F.lit(days), F.least(F.lit(LEVEL_DAYS), F.date_diff(F.lit(last_day), F.min("sale_date")) + 1))
    recent = F.coalesce(F.sum(F.when(_between(last_day, 1 - LEVEL_DAYS, 0), F.col("revenue"))), F.lit(0)).cast("double")
    stores = daily.groupBy("store_id").agg((recent / open_days).alias("level"))
    ahead = F.sequence(F.lit(last_day + dt.timedelta(days=1)), F.lit(last_day + dt.timedelta(days=days)))
    factor = F.element_at(F.array(*map(F.lit, weekdays)), F.dayofweek("sale_date"))
    return stores.select("store_id", "level", F.explode(ahead).alias("sale_date")).select(
        "store_id", "sale_date", F.greatest(F.lit(0.0), F.col("level") * F.lit(step) * factor).alias("forecast")
    )
