"""Customer analytics per mall: recency, frequency and spend scores, monthly retention, shop recommendations."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mallpulse.functions.ranks import bin_by_cuts, rank_cuts
from mallpulse.operators.orders import as_dealt, current_orders

PAID = 2
#: Score columns of ``customer_rfm`` and what they rank, greater being better.
METRICS = {"r_score": "-recency_days", "f_score": "frequency", "m_score": "monetary"}


def paid_visits(orders: DataFrame, as_of: str, months: int | None = None, *more: str) -> DataFrame:
    """Paid current orders of known customers before ``as_of``, of the last ``months`` only if given.

    ``more`` names further columns to keep.

    All versions of an order carry the same trade date, so the raw feed is
    filtered before it is reduced.
    """
    end = F.lit(as_of).cast("date")
    within = F.col("trade_date") < end
    if months is not None:
        within &= F.col("trade_date") >= F.add_months(end, -months)
    raw = as_dealt(orders).where(within).select("order_no", "mid", "gid", "trade_date", "status", "pay_amount", "mtime", *more)
    return current_orders(raw).where((F.col("status") == PAID) & F.col("gid").isNotNull())


def customer_rfm(orders: DataFrame, as_of: str, months: int = 12, k: int = 5) -> DataFrame:
    """Recency, frequency and spend of each customer of a mall, each scored 1 (worst) to ``k`` among all of them.

    ``recency_days`` counts from the last day with a paid order, ``frequency``
    is the number of such days, ``monetary`` their total payments, NULL counting
    as 0. With L of a mall's N customers strictly worse, a score is
    1 + floor(k * L / N), so equal values share a score.
    """
    customers = paid_visits(orders, as_of, months).groupBy("mid", "gid").agg(
        F.date_diff(F.lit(as_of).cast("date"), F.max("trade_date")).alias("recency_days"),
        F.count_distinct("trade_date").alias("frequency"),
        F.sum(F.coalesce("pay_amount", F.lit(0).cast("decimal(12,2)"))).alias("monetary"),
    ).checkpoint()

    def comparable(metric: str) -> Column:
        return F.expr(metric).cast("decimal(22,2)")

    values = customers.select("mid", F.explode(F.create_map(
        *[x for name, metric in METRICS.items() for x in (F.lit(name), comparable(metric))])).alias("metric", "value"))
    cuts = rank_cuts(values, ["mid", "metric"], "value", k).groupBy("mid").agg(
        F.map_from_entries(F.collect_list(F.struct("metric", "cuts"))).alias("cuts"))
    return customers.join(cuts, "mid").select(
        *customers.columns, *[bin_by_cuts(comparable(metric), F.col("cuts")[name]).alias(name) for name, metric in METRICS.items()])


def customer_retention(orders: DataFrame, as_of: str) -> DataFrame:
    """How many of the customers first seen in a month come back in each later month, per mall.

    One row for every cohort and every full month from its own (``month_no`` 0)
    to the last before ``as_of``, also where nobody came back. Cohorts of a month
    that is not over yet are left out. ``retention_rate`` is a percentage with one
    place, halves rounded up.
    """
    month = F.trunc("trade_date", "month").alias("month")
    # A customer has at most one entry per month of history, however often they buy.
    customers = paid_visits(orders, as_of).groupBy("mid", "gid").agg(F.collect_set(month).alias("months"))
    seen = (
        customers.select("mid", F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
        .groupBy("mid", "cohort_month", "month").agg(F.count(F.lit(1)).alias("retained")).checkpoint()
    )
    last = F.add_months(F.trunc(F.lit(as_of).cast("date"), "month"), -1)
    grid = (
        seen.where((F.col("month") == F.col("cohort_month")) & (F.col("month") <= last))
        .select("mid", "cohort_month", F.col("retained").alias("customers"),
                F.explode(F.sequence("cohort_month", last, F.expr("interval 1 month"))).alias("month"))
    )
    rate = F.expr("(2000 * retained + customers) div (2 * customers)") * F.lit(Decimal("0.1"))
    return (
        grid.join(seen, ["mid", "cohort_month", "month"], "left")
        .withColumn("retained", F.coalesce("retained", F.lit(0)))
        .select("mid", "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_no"),
                "customers", "retained", rate.cast("decimal(10,1)").alias("retention_rate"))
    )


def recommend_shops(baskets: DataFrame, rules: DataFrame, top: int = 5, drop_sid: int = 0) -> DataFrame:
    """The ``top`` shops that ``rules`` suggest to each customer and that are not in the customer's basket.

    ``baskets`` has one row per mall and customer with its ``shops``. A rule leads
    from a shop in the basket to a candidate of the same mall; the best
    ``confidence`` counts, equal ones go by shop id. Rules from or to ``drop_sid``
    don't count.

    Rules are reduced to one ranked list per shop and one map per mall, whose size
    depends on the number of shops only, so customers are never shuffled. Of each
    list the first ``top`` shops outside the basket are enough: whatever follows
    them there also follows them in the result.
    """
    best = (
        rules.where((F.col("from_sid") != drop_sid) & (F.col("to_sid") != drop_sid))
        .groupBy("mid", "from_sid", "to_sid").agg(F.max("confidence").alias("confidence"))
        .groupBy("mid", "from_sid").agg(F.array_sort(F.collect_list(
            F.struct((-F.col("confidence")).alias("order"), F.col("to_sid").alias("sid")))).alias("ranked"))
        .groupBy("mid").agg(F.map_from_entries(F.collect_list(F.struct("from_sid", "ranked"))).alias("suggested"))
    )

    def unseen(shop: Column) -> Column:
        ranked = F.coalesce(F.col("suggested")[shop], F.array().cast("array<struct<order:double,sid:bigint>>"))
        return F.slice(F.filter(ranked, lambda r: ~F.array_contains("shops", r["sid"])), 1, top)

    found = baskets.join(best, "mid").select("mid", "gid", F.array_sort(F.flatten(F.transform("shops", unseen))).alias("found"))
    # The first entry of a shop is its best one.
    sids = F.transform("found", lambda r: r["sid"])
    first = F.filter("found", lambda r, i: F.array_position("sids", r["sid"]) == i + 1)
    return (
        found.withColumn("sids", sids)
        .select("mid", "gid", F.posexplode(F.slice(first, 1, top)).alias("place", "shop"))
        .select("mid", "gid", (F.col("place") + 1).alias("rank"), "shop.sid", (-F.col("shop.order")).alias("confidence"))
    )
