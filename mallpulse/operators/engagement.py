"""What outreach brings in, and what messaging contacts buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallpulse.operators.customers import PAID, paid_visits
from mallpulse.operators.orders import current_orders

INVITED = 1


def outreach_effect(orders: DataFrame, invites: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """Customers' purchases in the ``days`` before and after their first invitation, per mall and inviting agent.

    Only the first successful invitation of a customer in a mall counts, and only
    if ``days`` have passed since. The order that prompted it is no purchase.
    """
    length = F.expr(f"interval {int(days)} days")
    first = (
        invites.where(F.col("status") == INVITED).groupBy("mid", "gid")
        .agg(F.min(F.struct("ctime", "log_id", "aid", "order_no")).alias("first"))
        .select("mid", "gid", "first.aid", F.col("first.ctime").alias("t"), F.col("first.order_no").alias("prompt"))
        .where(F.col("t") <= F.lit(as_of).cast("timestamp_ntz") - length)
    )
    bought = current_orders(orders.select("order_no", "mid", "gid", "status", "pay_amount", "ctime", "mtime")).where(F.col("status") == PAID)
    before = (F.col("ctime") >= F.col("t") - length) & (F.col("ctime") < F.col("t"))
    after = (F.col("ctime") >= F.col("t")) & (F.col("ctime") < F.col("t") + length)
    amount = F.coalesce("pay_amount", F.lit(0).cast("decimal(12,2)"))
    # A customer has one agent, so counting customers per agent needs no join of all customers.
    effect = (
        bought.join(first, ["mid", "gid"]).where(~F.col("order_no").eqNullSafe(F.col("prompt")) & (before | after))
        .groupBy("mid", "aid", "gid").agg(F.sum(F.when(before, amount)).alias("before"), F.sum(F.when(after, amount)).alias("after"))
        .groupBy("mid", "aid").agg(F.count("before").alias("buyers_before"), F.count("after").alias("buyers_after"),
                                   F.sum("before").alias("spend_before"), F.sum("after").alias("spend_after"))
    )
    return first.groupBy("mid", "aid").agg(F.count(F.lit(1)).alias("customers")).join(effect, ["mid", "aid"], "left").select(
        "mid", "aid", "customers", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("buyers_before", "buyers_after")],
        *[F.coalesce(c, F.lit(0)).cast("decimal(22,2)").alias(c) for c in ("spend_before", "spend_after")])


def contact_tags(contacts: DataFrame, members: DataFrame, orders: DataFrame, as_of: str, months: int = 12) -> DataFrame:
    """Visits, spend, last visit and favourite category of every messaging contact of a mall.

    A contact's purchases are those of all memberships under the same account.
    They are summed per customer, day and category before they meet the contacts,
    so what follows grows with days and categories, not with orders, and a
    number that many people share is no larger than any other.
    """
    people = contacts.where("unionid is not null").groupBy("mid", "unionid").agg(F.count_distinct("userid").alias("agents"))
    numbers = members.select("mid", F.col("union_id").alias("unionid"), "gid").where("unionid is not null and gid is not null").distinct()
    spend = F.sum(F.coalesce("pay_amount", F.lit(0).cast("decimal(12,2)"))).alias("spend")
    daily = paid_visits(orders, as_of, months, "prm_category_2").groupBy("mid", "gid", "trade_date", "prm_category_2").agg(spend)
    tags = (
        numbers.join(people.select("mid", "unionid"), ["mid", "unionid"], "left_semi").join(daily, ["mid", "gid"])
        .groupBy("mid", "unionid", F.col("prm_category_2").alias("category"))
        .agg(F.sum("spend").alias("spend"), F.collect_set("trade_date").alias("days"))
        .groupBy("mid", "unionid").agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("days")))).alias("visits"), F.sum("spend").alias("spend"),
            F.max(F.array_max("days")).alias("last_visit"),
            F.min(F.when(F.col("category").isNotNull(), F.struct((-F.col("spend")).alias("order"), "category")))["category"]
            .alias("favourite_category"))
    )
    return people.join(tags, ["mid", "unionid"], "left").select(
        "mid", "unionid", "agents", F.coalesce("visits", F.lit(0)).cast("long").alias("visits"),
        F.coalesce("spend", F.lit(0)).cast("decimal(22,2)").alias("spend"), "last_visit", "favourite_category")
