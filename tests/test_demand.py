"""Weekly demand forecasts on made-up sales, against a plain restatement."""

from datetime import date, datetime, timedelta

from salesmart.operators import demand

SCHEMA = "StockCode string, Quantity int, InvoiceDate timestamp, ProductCategory string"
MONDAY = datetime(2023, 1, 2, 9)


def forecast(spark, rows):
    silver = spark.createDataFrame(rows, SCHEMA)
    learned = demand.learn_demand(silver)
    return learned, {(r.StockCode, r.WeekStart): r.ForecastUnits for r in demand.product_demand_forecast(silver, learned).collect()}


def test_every_product_has_four_weeks(spark):
    rows = [("steady", 7, MONDAY + timedelta(weeks=k), "Product") for k in range(30)]
    rows += [("new", 5, MONDAY + timedelta(weeks=29, days=1), "Product"), ("old", 9, MONDAY, "Product")]
    rows += [("steady", 1000, MONDAY, "Postage"), (None, 3, MONDAY, "Product"), ("undated", 3, None, "Product")]
    learned, out = forecast(spark, rows)
    weeks = [date(2023, 7, 31) + timedelta(weeks=k) for k in range(4)]
    assert set(out) == {(c, w) for c in ("steady", "new", "old") for w in weeks}
    assert {out["steady", w] for w in weeks} == {7.0}
    # the last week is not over, so a product first sold in it goes on as it began
    assert {out["new", w] for w in weeks} == {5.0}
    assert all(0 <= out["old", w] < 1 for w in weeks)
    assert learned.held_out_errors[learned.method] == 0


def test_the_method_is_chosen_without_the_held_out_weeks(spark):
    # sales double for good: a short span is right soon after, a long one is not
    units = lambda k: 10 if k < 40 else 20
    rows = [("a", units(k), MONDAY + timedelta(weeks=k, days=6), "Product") for k in range(52)]
    learned, out = forecast(spark, rows)
    assert demand.METHODS[learned.method] == (4, False) and set(out.values()) == {20.0}
    held_out = [r.units for r in learned.weekly.orderBy("week").collect()]
    for i, (span, _) in enumerate(demand.METHODS):
        for errors, end in ((learned.choice_errors, 44), (learned.held_out_errors, 48)):
            known = held_out[max(0, end - span) : end]
            assert abs(errors[i] - abs(4 * sum(known) / len(known) - 80) / 80) < 1e-9
    # other sales in the held-out weeks change its errors, not the choice
    changed = [(c, q if k < 48 else 500, t, p) for k, (c, q, t, p) in enumerate(rows)]
    again, _ = forecast(spark, changed)
    assert again.method == learned.method and again.choice_errors == learned.choice_errors


def test_the_season_follows_the_year_before(spark):
    # made-up yearly peak in the last ten weeks of each 52
    units = lambda k: 100 if k % 52 >= 42 else 20
    rows = [("a", units(k), MONDAY + timedelta(weeks=k, days=6), "Product") for k in range(104)]
    learned = demand.learn_demand(spark.createDataFrame(rows, SCHEMA))
    end = learned.full_until
    assert demand.seasonal_factor(learned.totals, end, 4, end) == 0.2
    assert demand.seasonal_factor(learned.totals, end, 104, end) == 1.0


def test_no_sales(spark):
    learned, out = forecast(spark, [("a", 1, None, "Product")])
    assert learned is None and out == {}
