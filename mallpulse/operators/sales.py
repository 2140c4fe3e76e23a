"""Daily sales and hourly traffic per shop.

Both tables have one row per shop and trade day. They read the current
version of each order (see :mod:`mallpulse.operators.orders`) over an
inclusive date range; the date filter is applied to the bare ``trade_date``
column so Parquet row groups outside the range are skipped.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mallpulse.operators.orders import as_dealt, current_orders, current_orders_flagged, spread

DAY_KEYS = ["stat_date", "mid", "sid"]
CATEGORY_KEYS = ["stat_date", "mid", "sid", "prm_category_1", "prm_category_2"]
HOURS = [f"h{h:02d}" for h in range(24)]


def in_date_range(col: str, beg: dt.date | str | None, end: dt.date | str | None):
    cond = F.lit(True)
    if beg is not None:
        cond = cond & (F.col(col) >= F.lit(beg).cast("date"))
    if end is not None:
        cond = cond & (F.col(col) <= F.lit(end).cast("date"))
    return cond


def orders_in_range(orders: DataFrame, beg, end) -> DataFrame:
    """Current orders whose trade date lies in ``[beg, end]``.

    The range is applied to the raw rows before the version reduction: all
    versions of an order share its trade date, so this is exact and lets the
    scan skip row groups.
    """
    return current_orders(orders.where(in_date_range("trade_date", beg, end)))


DAILY_COLUMNS = ["order_no", "mid", "sid", "gid", "trade_date", "origin_amount", "prm_category_1",
                 "prm_category_2", "mtime"]


def shop_daily_stats(orders: DataFrame, payments: DataFrame, shops: DataFrame, beg, end) -> DataFrame:
    """Sales, orders, distinct payers and refunds per shop, category pair and day.

    Refund figures are per shop-day and repeat on each category row of that
    shop-day; every NULL in the output becomes 0.
    """
    in_range = as_dealt(orders).where(in_date_range("trade_date", beg, end)).select(*DAILY_COLUMNS)
    return daily_stats_from_flagged(current_orders_flagged(in_range, payments), shops)


def daily_stats_from_flagged(flagged: DataFrame, shops: DataFrame) -> DataFrame:
    """``shop_daily_stats`` over current orders that carry ``is_refund``."""
    flagged = flagged.withColumnRenamed("trade_date", "stat_date")
    by_category = flagged.groupBy(
        "stat_date", "mid", "sid",
        F.coalesce("prm_category_1", F.lit(0)).alias("prm_category_1"),
        F.coalesce("prm_category_2", F.lit(0)).alias("prm_category_2"),
    ).agg(
        F.sum("origin_amount").alias("sales_amount"),
        F.count("order_no").alias("order_num"),
        F.countDistinct("gid").alias("pay_person"),
        F.count_if("is_refund").alias("refund_order_part"),
        F.sum(F.when(F.col("is_refund"), F.col("origin_amount"))).alias("refund_amount_part"),
    )
    shop_day = Window.partitionBy(*DAY_KEYS)
    with_refunds = by_category.select(
        *CATEGORY_KEYS, "sales_amount", "order_num", "pay_person",
        F.sum("refund_order_part").over(shop_day).alias("refund_order"),
        F.sum("refund_amount_part").over(shop_day).cast("decimal(22,2)").alias("refund_amount"),
    )
    areas = shops.select("sid", F.col("area"))
    out = with_refunds.join(areas, "sid", "left")
    return out.select(
        "stat_date", "mid", "sid", "prm_category_1", "prm_category_2",
        F.coalesce("area", F.lit(0).cast("decimal(12,2)")).alias("area"),
        F.coalesce("sales_amount", F.lit(0).cast("decimal(22,2)")).alias("sales_amount"),
        "order_num", "pay_person", "refund_order",
        F.coalesce("refund_amount", F.lit(0).cast("decimal(22,2)")).alias("refund_amount"),
    )


def shop_hourly_visits(orders: DataFrame, beg, end) -> DataFrame:
    """Orders with a known customer per shop and day, one column per hour of day."""
    feed = as_dealt(orders).select("order_no", "mid", "sid", "gid", "trade_date", "order_hour", "mtime")
    cur = orders_in_range(feed, beg, end)
    known = F.col("gid").isNotNull()
    return cur.groupBy(F.col("trade_date").alias("stat_date"), "mid", "sid").agg(
        *[F.count_if(known & (F.col("order_hour") == h)).alias(HOURS[h]) for h in range(24)]
    )


def approx_daily_payers(orders: DataFrame, lg_registers: int = 12) -> DataFrame:
    """Approximate distinct payers per shop and day with a HyperLogLog sketch.

    Order counts stay exact; only the distinct-customer count is estimated. With
    2**12 registers about 95% of estimates are within 4%. A sketch starts as a
    short list and grows with its customers, so quiet shops shuffle little.
    """
    cur = current_orders(orders.select("order_no", "mid", "sid", "gid", "trade_date", "mtime"))
    return cur.groupBy(F.col("trade_date").alias("stat_date"), "mid", "sid").agg(
        F.count("order_no").alias("order_num"),
        F.hll_sketch_estimate(F.hll_sketch_agg("gid", lg_registers)).alias("pay_person_approx"),
    )


def shop_sales_trend(orders: DataFrame) -> DataFrame:
    """Sales, orders and distinct payers per shop by week and by month, with the change against the period before.

    Orders of every status count. Each order is tagged with its Monday and its first of the
    month, so both grains come out of one aggregate. ``prev_amount`` is the same shop's sales in the
    calendar week or month directly before, 0 without orders there. ``growth`` is
    the change in percent of that with one place, halves away from 0, and NULL
    if it is 0.
    """
    feed = orders.select("order_no", "mid", "sid", "gid", "trade_date", "origin_amount", "mtime")
    cur = spread(current_orders(spread(feed, "order_no")), "mid", "sid", "gid")
    grains = [F.struct(F.lit(p).alias("period"), F.trunc("trade_date", p).cast("date").alias("period_start")) for p in ("week", "month")]
    totals = cur.select("mid", "sid", "gid", "origin_amount", F.inline(F.array(*grains))).groupBy(
        "mid", "sid", "period", "period_start").agg(
        F.coalesce(F.sum("origin_amount"), F.lit(0)).cast("decimal(22,2)").alias("sales_amount"),
        F.count(F.lit(1)).alias("order_num"), F.count_distinct("gid").alias("pay_person"))

    # One row per period of a shop's history, so the windows stay small.
    history = Window.partitionBy("mid", "sid", "period").orderBy("period_start")
    before = F.when(F.col("period") == "week", F.date_sub("period_start", 7)).otherwise(F.add_months("period_start", -1))
    adjacent = F.lag("period_start").over(history) == before
    compared = totals.withColumn("prev_amount", F.when(adjacent, F.lag("sales_amount").over(history)).otherwise(
        F.lit(0).cast("decimal(22,2)")))
    tenths = F.expr("(2000 * abs(sales_amount - prev_amount) + abs(prev_amount)) div (2 * abs(nullif(prev_amount, 0)))")
    growth = tenths * F.signum(F.col("sales_amount") - F.col("prev_amount")).cast("int") * F.signum("prev_amount").cast("int")
    return compared.withColumn("growth", (growth.cast("decimal(20,0)") * F.lit(Decimal("0.1"))).cast("decimal(22,1)"))
