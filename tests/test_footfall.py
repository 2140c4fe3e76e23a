"""Moves between shops and order forecasts: reference SQL, worked examples and held-out days."""

import datetime as dt

import pytest
from compare import assert_same, duck
from pyspark.sql import functions as F

from mallpulse.operators import footfall as operators
from mallpulse.operators.orders import current_orders
from mallpulse.plans import footfall as plans
from mallpulse.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_shop_flow(spark, folder, request):
    folder = request.getfixturevalue(folder)
    assert_same(plans.shop_flow_job(spark, folder), duck(plans.SHOP_FLOW_SQL, folder))


def orders(spark, rows):
    """Orders made up for the test: customer, shop, time, trade date if another."""
    data = [(i, 2, g, s, dt.datetime.fromisoformat(t), dt.date.fromisoformat(d or t[:10]), None) for i, (g, s, t, d) in enumerate(rows)]
    return spark.createDataFrame(data, "order_no long, mid long, gid long, sid long, ctime timestamp_ntz, trade_date date, mtime timestamp_ntz")


def test_moves_are_between_successive_orders_of_one_day(spark):
    seen = orders(spark, [
        (1, 10, "2024-01-01 10:00", None), (1, 10, "2024-01-01 10:10", None), (1, 11, "2024-01-01 10:11:30", None),
        (1, 10, "2024-01-01 11:00", None), (1, 11, "2024-01-02 09:00", None), (2, 10, "2024-01-01 10:00", None),
        (2, 11, "2024-01-01 10:04", None), (None, 10, "2024-01-01 10:00", None), (None, 11, "2024-01-01 10:04", None),
        (3, 10, "2024-01-01 10:00", None), (3, 11, "2024-01-02 00:00", "2024-01-01"),
        (operators.UNKNOWN_CUSTOMER, 10, "2024-01-01 10:00", None), (operators.UNKNOWN_CUSTOMER, 11, "2024-01-01 10:01", None)])
    got = operators.shop_flow(seen.union(seen)).collect()
    assert sorted(map(tuple, got)) == [(2, 10, 11, 2, 2, 2.75), (2, 11, 10, 1, 1, 48.5)]
    assert operators.shop_flow(seen.limit(0)).count() == 0


@pytest.mark.parametrize("first", ["2024-12-04", "2024-09-01"])
def test_forecast_beats_repeating_the_last_week(spark, sf001, first):
    feed = Tables(spark, sf001).shop_orders
    days = current_orders(feed).groupBy("mid", "sid", "trade_date").count().toPandas()
    seen = {(r.mid, r.sid, r.trade_date): r["count"] for _, r in days.iterrows()}
    got = plans.shop_order_forecast_job(spark, sf001, first_day=first).collect()
    start = dt.date.fromisoformat(first)
    shops = {(m, s) for m, s, d in seen if d < start}
    assert len(got) == 28 * len(shops) and {(r.mid, r.sid, r.day) for r in got} == {
        (m, s, start + dt.timedelta(n)) for m, s in shops for n in range(28)}
    ours = plain = 0
    for r in got:
        actual = seen.get((r.mid, r.sid, r.day), 0)
        last = r.day - dt.timedelta(7 * ((r.day - start).days // 7 + 1))
        ours += (r.expected_orders - actual) ** 2
        plain += (seen.get((r.mid, r.sid, last), 0) - actual) ** 2
    assert min(r.expected_orders for r in got) >= 0 and ours <= 0.75 * plain


def test_forecast_ignores_later_orders_and_repeated_rows(spark, sf0001):
    feed = Tables(spark, sf0001).shop_orders
    past = feed.where(F.col("trade_date") < "2024-12-04")
    one, two = ({tuple(r)[:3]: r.expected_orders for r in operators.order_forecast(x, "2024-12-04").collect()}
                for x in (feed.union(feed), past))
    assert one == pytest.approx(two) and one


def test_a_new_shop_is_not_judged_by_its_first_day(spark):
    seen = orders(spark, [(1, 10, "2024-01-07 10:00", None)])
    got = operators.order_forecast(seen, "2024-01-08").collect()
    assert len(got) == 28 and all(0 < r.expected_orders < 0.1 for r in got)
