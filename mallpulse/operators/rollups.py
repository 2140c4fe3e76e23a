"""Order and payment rollups and the reports that read them.

The rollups replace the aggregate-key tables of a warehouse: rows with equal
keys are summed before they are written, and reports read the (much smaller)
rollup instead of the raw feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mallpulse.operators.orders import as_dealt, current_orders
from mallpulse.operators.scorecard import latest_membership

AMOUNTS = ["origin_amount", "pay_amount", "allowance", "score_amount", "ecard_amount"]
SHOP_KEYS = ["mid", "sid", "sales_date", "status", "order_type", "biz_type"]
CUSTOMER_KEYS = ["mid", "gid", "sales_date", "status", "order_type", "biz_type"]
PAYMENT_KEYS = ["mid", "kind", "pay_type", "sales_date", "status"]
PAID = 2
PAY_OK = 1
# Standard pay types of the payment-mix report; 8 is not a standard type.
MIX_PAY_TYPES = [-1, 0, 1, 2, 3, 4, 5, 6, 7, 9, 10, 11, 12, 13]
# Membership tier labels by grade code: silver, gold, platinum card.
GRADE_LABELS = {1: "银卡", 2: "金卡", 3: "白金卡"}


def _amount_sums(width: int = 22):
    return [F.sum(a).cast(f"decimal({width},2)").alias(a) for a in AMOUNTS]


def order_rollup(current: DataFrame, keys: list[str], with_mtime: bool = False) -> DataFrame:
    """Five amounts and an order count per ``keys`` over current orders."""
    aggs = [*_amount_sums(), F.count(F.lit(1)).alias("count")]
    if with_mtime:
        aggs.append(F.max("mtime").alias("mtime"))
    return current.withColumnRenamed("trade_date", "sales_date").groupBy(*keys).agg(*aggs)


def order_rollup_by_shop(orders: DataFrame) -> DataFrame:
    return order_rollup(current_orders(as_dealt(orders)), SHOP_KEYS)


def order_rollup_by_customer(orders: DataFrame) -> DataFrame:
    return order_rollup(current_orders(orders), CUSTOMER_KEYS, with_mtime=True)


def payment_rollup(payments: DataFrame) -> DataFrame:
    return payments.groupBy(*PAYMENT_KEYS).agg(
        F.sum("pay_amount").cast("decimal(22,2)").alias("pay_amount"), F.count(F.lit(1)).alias("count"))


def daily_sales_report(rollup: DataFrame, beg, end, shop_mall: int = 2) -> DataFrame:
    """Paid-order amount and count per day by order type, by mall, and by shop within one mall.

    Each rollup row is tagged with the (dimension, value) pairs it counts
    toward, then one aggregate sums all three breakdowns, so the rollup is
    computed and read once and partial sums are combined map-side.
    """
    paid = rollup.where((F.col("status") == PAID) & F.col("sales_date").between(
        F.lit(beg).cast("date"), F.lit(end).cast("date")))

    def tag(dim: str) -> Column:
        return F.struct(F.lit(dim).alias("dimension"), F.col(dim).cast("bigint").alias("dim_value"))

    tags = F.array(tag("order_type"), tag("mid"), F.when(F.col("mid") == shop_mall, tag("sid")))
    tagged = paid.select("sales_date", "origin_amount", "count", F.explode(tags).alias("d")).where(
        F.col("d").isNotNull())
    return tagged.groupBy("d.dimension", "d.dim_value", "sales_date").agg(
        F.sum("origin_amount").cast("decimal(32,2)").alias("amount"),
        F.sum("count").alias("orders"),
    ).select("dimension", "dim_value", "sales_date", "amount", "orders")


def payment_mix_report(rollup: DataFrame, payments: DataFrame, beg, end) -> DataFrame:
    """Per mall and day, paid-order totals beside count and amount for each standard pay type."""
    in_range = F.col("sales_date").between(F.lit(beg).cast("date"), F.lit(end).cast("date"))
    totals = rollup.where((F.col("status") == PAID) & in_range).groupBy("mid", "sales_date").agg(
        F.sum("origin_amount").cast("decimal(32,2)").alias("total_amount"),
        F.sum("count").alias("total_count"))
    pays = payments.where((F.col("kind") == "pay") & (F.col("status") == PAY_OK) & in_range
                          & F.col("pay_type").isin(MIX_PAY_TYPES))
    mix = pays.groupBy("mid", "sales_date").pivot("pay_type", MIX_PAY_TYPES).agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("pay_amount").cast("decimal(32,2)").alias("amt"))
    cols = []
    for t in MIX_PAY_TYPES:
        suffix = "m1" if t < 0 else str(t)
        cols.append(F.coalesce(F.col(f"{t}_cnt"), F.lit(0)).cast("bigint").alias(f"cnt_{suffix}"))
        amt = F.when(F.col(f"{t}_cnt").isNull() | (F.col(f"{t}_cnt") == 0), F.lit(0)).otherwise(
            F.coalesce(F.col(f"{t}_amt"), F.lit(0)))
        cols.append(amt.cast("decimal(32,2)").alias(f"amt_{suffix}"))
    return totals.join(mix, ["mid", "sales_date"]).select("mid", "sales_date", "total_amount", "total_count", *cols)


def member_spend_report(orders: DataFrame, members: DataFrame, since="2022-01-01", excluded_sid: int = 0) -> DataFrame:
    """Per mall and customer: paid-order count and amount with tier label and points."""
    cur = current_orders(orders.select("order_no", "mid", "sid", "gid", "status", "origin_amount", "ctime", "mtime"))
    paid = cur.where((F.col("status") == PAID) & (F.col("sid") != excluded_sid)
                     & (F.to_date("ctime") >= F.lit(since).cast("date")))
    spend = paid.groupBy("mid", "gid").agg(F.count(F.lit(1)).alias("cnt"),
                                           F.sum("origin_amount").cast("decimal(22,2)").alias("origin_amount"))
    member = latest_membership(members.select("mid", "gid", "grade_code", "point", "ctime", "member_id")).select(
        "mid", "gid", "grade_code", "point")
    labels = F.create_map(*[x for k, v in GRADE_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return spend.join(member, ["mid", "gid"], "left").select(
        "mid", "gid", F.try_element_at(labels, F.col("grade_code")).alias("grade_label"), "point", "cnt",
        "origin_amount")


def reconcile_rollup(rollup: DataFrame, current: DataFrame) -> DataFrame:
    """Per day, the rollup's summed count against the raw order count (full outer match)."""
    a = rollup.groupBy("sales_date").agg(F.sum("count").alias("rollup_count"))
    b = current.groupBy(F.col("trade_date").alias("sales_date")).agg(F.count(F.lit(1)).alias("raw_count"))
    j = a.join(b, "sales_date", "full_outer")
    return j.select(
        "sales_date", F.coalesce("rollup_count", F.lit(0)).cast("bigint").alias("rollup_count"),
        F.coalesce("raw_count", F.lit(0)).cast("bigint").alias("raw_count"),
    ).withColumn("diff", F.col("rollup_count") - F.col("raw_count"))
