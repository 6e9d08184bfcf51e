"""Demand forecasts: the units of every product in each of the coming weeks.

A product's forecast is its mean weekly sales over a recent span, in which weeks
without sales count as zero from its first sale on.  A seasonal forecast also
follows how the sales of all products moved at this time a year earlier.  Which
span is used, and whether with the season, is learned: the method that would
have served best in four earlier weeks is taken, and its error is then measured
on the last four full weeks, which had no part in the choice.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Weeks that are forecast, and that each error is measured on.
AHEAD = 4
#: The methods: weeks that the mean is taken over, and whether with the season.
#: Without enough history to compare them, the first is used.
METHODS = ((13, False), (4, False), (52, False), (13, True), (4, True), (52, True))
YEAR = timedelta(weeks=52)


def weekly_units(silver: DataFrame, category: str = "Product") -> DataFrame:
    """Units per product code and week (its Monday), for weeks with sales, with
    the time of the last sale."""
    sold = silver.where(
        (F.col("ProductCategory") == category) & F.col("StockCode").isNotNull() & F.col("InvoiceDate").isNotNull()
    )
    return sold.groupBy("StockCode", F.trunc("InvoiceDate", "week").alias("week")).agg(
        F.coalesce(F.sum("Quantity"), F.lit(0)).cast("double").alias("units"), F.max("InvoiceDate").alias("last")
    )


def seasonal_factor(totals: dict[date, float], end: date, span: int, week: date) -> float:
    """How the units of all products in the week a year before ``week`` compare
    with their mean over the ``span`` weeks a year before ``end``.  1 where the
    history doesn't reach back that far or had no sales then."""
    before = [end - YEAR - timedelta(weeks=k) for k in range(1, span + 1)]
    mean = sum(totals.get(w, 0.0) for w in before) / span
    then = totals.get(week - YEAR, 0.0)
    return then / mean if before[-1] >= min(totals) and mean > 0 and then > 0 else 1.0


def _forecasts(weekly: DataFrame, totals: dict[date, float], end: date, weeks: list[date]) -> DataFrame:
    """Per product, one array for each method with its units in each of the
    ``weeks``, learned from the weeks before ``end``.  A product first sold later
    is taken to go on as it began."""
    age = F.datediff(F.lit(end), F.min("week")) / 7

    def rate(span: int) -> Column:
        recent = F.col("week").between(F.lit(end - timedelta(weeks=span)), F.lit(end - timedelta(days=1)))
        mean = F.coalesce(F.sum(F.when(recent, F.col("units"))), F.lit(0.0)) / F.least(age, F.lit(float(span)))
        return F.greatest(F.when(age > 0, mean).otherwise(F.sum("units")), F.lit(0.0))

    rates = weekly.groupBy("StockCode").agg(*(rate(s).alias(f"rate_{s}") for s in sorted({s for s, _ in METHODS})))
    factors = [[seasonal_factor(totals, end, s, w) if seasonal else 1.0 for w in weeks] for s, seasonal in METHODS]
    return rates.select(
        "StockCode",
        *(F.array(*(F.col(f"rate_{s}") * f for f in factors[i])).alias(f"method_{i}") for i, (s, _) in enumerate(METHODS)),
    )


def _errors(weekly: DataFrame, totals: dict[date, float], start: date) -> list[float | None]:
    """Each method's error over the AHEAD weeks from ``start``, learned from the
    weeks before: the sum over products of how far the forecast of all these
    weeks is off, as a share of the units sold.  None without sales."""
    weeks = [start + timedelta(weeks=k) for k in range(AHEAD)]
    past = {w: units for w, units in totals.items() if w < start}
    if not past:
        return [None] * len(METHODS)
    found = _forecasts(weekly.where(F.col("week") < F.lit(start)), past, start, weeks)
    sold = weekly.where(F.col("week").isin(weeks)).groupBy("StockCode").agg(F.sum("units").alias("sold"))
    both = found.join(sold, "StockCode", "left").fillna({"sold": 0.0})
    total = lambda i: F.aggregate(f"method_{i}", F.lit(0.0), lambda a, x: a + x)
    row = both.agg(*(F.sum(F.abs(total(i) - F.col("sold"))) / F.nullif(F.sum("sold"), F.lit(0.0)) for i in range(len(METHODS)))).first()
    return list(row)


@dataclass
class Demand:
    """Weekly sales with the method learned from them and its errors."""

    weekly: DataFrame
    totals: dict[date, float]
    #: Monday after the last full week, and Monday after the last week with sales.
    full_until: date
    next_week: date
    method: int
    choice_errors: list[float | None]
    held_out_errors: list[float | None]


def learn_demand(silver: DataFrame) -> Demand | None:
    """Choose the method by the four weeks before the last four full ones, and
    measure all methods on the last four.  None without any sale."""
    weekly = weekly_units(silver).checkpoint()
    # one row for each week of the calendar
    by_week = weekly.groupBy("week").agg(F.sum("units").alias("units"), F.max("last").alias("last")).collect()
    if not by_week:
        return None
    totals = {r.week: r.units for r in by_week}
    after = max(r.last for r in by_week).date() + timedelta(days=1)
    full_until = after - timedelta(days=after.weekday())
    chosen_on = _errors(weekly, totals, full_until - timedelta(weeks=2 * AHEAD))
    held_out = _errors(weekly, totals, full_until - timedelta(weeks=AHEAD))
    method = min(range(len(METHODS)), key=lambda i: (chosen_on[i] is None, chosen_on[i] or 0.0, i))
    return Demand(weekly, totals, full_until, max(totals) + timedelta(weeks=1), method, chosen_on, held_out)


def product_demand_forecast(silver: DataFrame, demand: Demand | None) -> DataFrame:
    """Units of every product code in each of the four weeks after the last one
    with sales: StockCode, WeekStart (a Monday), ForecastUnits."""
    if demand is None:
        return silver.sparkSession.createDataFrame([], "StockCode string, WeekStart date, ForecastUnits double")
    weeks = [demand.next_week + timedelta(weeks=k) for k in range(AHEAD)]
    full = {w: units for w, units in demand.totals.items() if w < demand.full_until} or demand.totals
    found = _forecasts(demand.weekly, full, demand.full_until, weeks)
    return found.select("StockCode", F.posexplode(f"method_{demand.method}").alias("k", "ForecastUnits")).select(
        "StockCode", F.date_add(F.lit(weeks[0]), F.col("k") * 7).alias("WeekStart"), "ForecastUnits"
    )


def demand_forecast_errors(silver: DataFrame, demand: Demand | None) -> DataFrame:
    """One row per method: the weeks it averages, whether it follows the season,
    its error where the method was chosen and on the held-out weeks, and whether
    it was chosen.  An error of 1 means off by as many units as were sold."""
    rows = [] if demand is None else [
        (span, seasonal, demand.choice_errors[i], demand.held_out_errors[i], i == demand.method)
        for i, (span, seasonal) in enumerate(METHODS)
    ]
    return silver.sparkSession.createDataFrame(
        rows, "SpanWeeks int, Seasonal boolean, ChoiceError double, HeldOutError double, Chosen boolean"
    )
