"""Peer-ranked shop scorecard.

Per online shop and active contract, thirteen metrics over all history are
scored 1..k against the other shops of the same category (at both category
levels) with equal-width bins, and summed into a 13..100 composite.

Facts are aggregated to shop grain before any join (daily rows, visits,
first visits, tier spend), so the joins here only ever see one row per shop
or per contract.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mallpulse.functions.binning import equal_width_bin
from mallpulse.operators.orders import current_orders

ACTIVE_STATUS = 23
RENT_FEE_TYPES = [10001, 10018]
RENT_FEE_STATUSES = [0, 4, 5]
TIER_FOR_UNKNOWN = 1

# Metric name, number of bins, whether a higher value is better.
SCORED_METRICS = [
    ("sales", 10, True),
    ("spend_per_payer", 2, True),
    ("sales_efficiency", 8, True),
    ("rent_efficiency", 20, True),
    ("refund", 10, False),
    ("pay_person", 15, True),
    ("new_person", 10, True),
    ("new_person_pay", 5, True),
    ("complaint", 5, False),
    ("comment", 5, True),
    ("vip1", 2, True),
    ("vip2", 3, True),
    ("vip3", 5, True),
]


def contract_rent(fees: Column) -> Column:
    """Sum of paid rent over a contract's fee list; NULL when no amount qualifies."""
    paid = F.filter(
        fees,
        lambda f: f.fee_type.isin(RENT_FEE_TYPES) & f.status.isin(RENT_FEE_STATUSES) & f.paid_acc.isNotNull(),
    )
    total = F.aggregate(paid, F.lit(0).cast("decimal(22,2)"), lambda acc, f: (acc + f.paid_acc).cast("decimal(22,2)"))
    return F.when(F.size(paid) > 0, total.cast("decimal(22,2)"))


def shop_contract_profile(shops: DataFrame, contracts: DataFrame, feedback: DataFrame, as_of) -> DataFrame:
    """Active contracts of both kinds per shop with rent, complaints, rating and day counts."""
    active = contracts.where(
        (F.col("status") == ACTIVE_STATUS)
        & ~((F.col("contract_kind") == 2) & F.col("contract_no").contains("modify"))
    ).select("ext_id", "contract_no", "brand_name", "area", "beg_date", "end_date",
             contract_rent(F.col("fees")).alias("rent"))
    complaints = (
        feedback.where((F.col("kind") == "complaint") & F.col("contract_no").isNotNull())
        .groupBy("contract_no").agg(F.count(F.lit(1)).alias("complaint"))
    )
    ratings = (
        feedback.where(F.col("kind") == "rating")
        .groupBy("sid")
        .agg(F.round(F.sum(F.col("comment_score").cast("decimal(10,0)")) / F.count("comment_score"), 2)
             .cast("decimal(10,2)").alias("comment_score"))
    )
    as_of_date = F.lit(as_of).cast("date")
    prof = (
        shops.select("sid", "mid", "ext_id", "prm_category_1", "prm_category_2")
        .join(active, "ext_id")
        .join(complaints, "contract_no", "left")
        .join(ratings, "sid", "left")
        .select(
            "sid", "mid", "prm_category_1", "prm_category_2", "contract_no", "brand_name", "area", "rent",
            "beg_date", "end_date", "complaint", "comment_score",
            (F.datediff(as_of_date, "beg_date") + 1).alias("online_days"),
            (F.datediff("end_date", "beg_date") + 1).alias("contract_days"),
        )
    )
    return prof.distinct()


def visits(orders: DataFrame) -> DataFrame:
    """Customer visits: one row per (mid, sid, gid, stat_date) with the day's paid amount."""
    cur = current_orders(orders.select("order_no", "mid", "sid", "gid", "trade_date", "pay_amount", "mtime"))
    return visits_from_current(cur)


def visits_from_current(cur: DataFrame) -> DataFrame:
    """``visits`` over orders already reduced to their current versions."""
    return (
        cur.where(F.col("gid").isNotNull())
        .groupBy("mid", "sid", "gid", F.col("trade_date").alias("stat_date"))
        .agg(F.coalesce(F.sum("pay_amount"), F.lit(0).cast("decimal(22,2)")).alias("pay_amount_total"))
    )


def shop_new_customers(visit_rows: DataFrame) -> DataFrame:
    """Per shop, customers whose first visit was there and what that first visit paid."""
    first = visit_rows.groupBy("mid", "sid", "gid").agg(
        F.min_by("pay_amount_total", "stat_date").alias("first_pay")
    )
    return first.groupBy("mid", "sid").agg(
        F.count("gid").alias("new_people"),
        F.sum("first_pay").cast("decimal(32,2)").alias("new_pay_amount"),
    )


def member_order_key() -> Column:
    """``(ctime, member_id)`` ascending, NULL lowest in each part, packed into one ``decimal(38,0)``.

    The high digits hold ctime as microseconds since 0001-01-01 plus one
    (NULL 0), the low twenty member_id shifted to be non-negative plus one
    (NULL 0). A fixed-width key lets Spark hash-aggregate ``max_by`` with
    map-side combining; a struct key would force a sort aggregate.
    """
    dec = "decimal(38,0)"
    zero = F.lit(0).cast(dec)
    micros = F.timestamp_diff("MICROSECOND", F.lit("0001-01-01 00:00:00").cast("timestamp_ntz"), F.col("ctime"))
    high = F.coalesce(micros.cast(dec) + F.lit(1), zero)
    low = F.coalesce(F.col("member_id").cast(dec) + F.lit("9223372036854775809").cast(dec), zero)
    return (high * F.lit("100000000000000000000").cast(dec) + low).cast(dec)


def latest_membership(members: DataFrame) -> DataFrame:
    """One member row per (mid, gid): the latest ``ctime``, then the greatest ``member_id``."""
    keyed = members.withColumn("__order", member_order_key())
    cols = [c for c in members.columns if c not in ("mid", "gid")]
    return keyed.groupBy("mid", "gid").agg(*[F.max_by(c, "__order").alias(c) for c in cols])


def shop_tier_spend(visit_rows: DataFrame, members: DataFrame) -> DataFrame:
    """Per shop, visit spend by membership tier 1..3; unknown customers count as tier 1."""
    tiers = latest_membership(members.select("mid", "gid", "grade_code", "ctime", "member_id")).select(
        "mid", "gid", "grade_code")
    tiered = visit_rows.join(tiers, ["mid", "gid"], "left").withColumn(
        "tier", F.coalesce("grade_code", F.lit(TIER_FOR_UNKNOWN)))
    zero = F.lit(0).cast("decimal(32,2)")
    return tiered.groupBy("mid", "sid").agg(
        *[F.coalesce(F.sum(F.when(F.col("tier") == t, F.col("pay_amount_total"))).cast("decimal(32,2)"), zero)
          .alias(f"vip{t}") for t in (1, 2, 3)]
    )


def _ratio(num: Column, *dens: Column, digits: int | None = 2) -> Column:
    """``num / den1 / den2 ...`` in doubles; 0 for any NULL operand or zero divisor."""
    value = num.cast("double")
    bad = num.isNull()
    for d in dens:
        bad = bad | d.isNull() | (d.cast("double") == 0)
        value = value / d.cast("double")
    value = F.round(value, digits) if digits is not None else value
    return F.when(bad, F.lit(0.0)).otherwise(value)


def visit_summary(visit_rows: DataFrame, members: DataFrame) -> DataFrame:
    """Per shop: visit count, new customers and their first spend, and spend by tier, in one pass.

    The same figures as ``shop_new_customers`` and ``shop_tier_spend`` plus
    the visit count, but the visits are reduced once to one row per customer
    and shop (days, first-day spend, total spend) before the tier join, so
    the large customer-shop-day grain is shuffled once instead of three times
    and the membership join sees one row per customer and shop.
    """
    per_customer = visit_rows.groupBy("mid", "sid", "gid").agg(
        F.count(F.lit(1)).alias("__days"),
        F.min_by("pay_amount_total", "stat_date").alias("__first_pay"),
        F.sum("pay_amount_total").alias("__total"),
    )
    tiers = latest_membership(members.select("mid", "gid", "grade_code", "ctime", "member_id")).select(
        "mid", "gid", "grade_code")
    tier = F.coalesce("grade_code", F.lit(TIER_FOR_UNKNOWN))
    zero = F.lit(0).cast("decimal(32,2)")
    return per_customer.join(tiers, ["mid", "gid"], "left").groupBy("mid", "sid").agg(
        F.sum("__days").alias("n_visits"),
        F.count("gid").alias("new_people"),
        F.sum("__first_pay").cast("decimal(32,2)").alias("new_pay_amount"),
        *[F.coalesce(F.sum(F.when(tier == t, F.col("__total"))).cast("decimal(32,2)"), zero).alias(f"vip{t}")
          for t in (1, 2, 3)],
    )


def shop_value_metrics(profile: DataFrame, shops: DataFrame, daily: DataFrame, visits_by_shop: DataFrame,
                       rent_once: bool = False, excluded_shops=()) -> DataFrame:
    """Thirteen metrics per online shop and active contract, over all history.

    ``visits_by_shop`` is ``visit_summary``. ``rent_efficiency`` multiplies
    rent by the shop's number of daily rows, as the nightly job always has;
    ``rent_once=True`` uses the rent once. ``excluded_shops`` (ids) get no row.
    """
    day_totals = daily.groupBy("mid", "sid").agg(
        F.sum("sales_amount").alias("s_sales"), F.sum("pay_person").alias("s_payers"),
        F.sum("refund_order").alias("s_refunds"), F.sum("order_num").alias("s_orders"),
        F.count(F.lit(1)).alias("n_days"),
    )
    online = shops.where(F.col("is_online")).select("sid")
    base = (
        profile.where(F.col("area").isNotNull() & ~F.col("sid").isin(*excluded_shops))
        .join(online, "sid", "left_semi")
        .join(day_totals, ["mid", "sid"], "left")
        .join(visits_by_shop, ["mid", "sid"], "left")
    )
    days = F.col("online_days")
    rent_terms = F.col("rent") if rent_once else F.col("rent") * F.col("n_days")
    return base.select(
        "mid", "sid", "prm_category_1", "prm_category_2", "contract_no",
        _ratio(F.col("s_sales"), days).alias("sales"),
        _ratio(F.col("s_sales"), F.col("s_payers")).alias("spend_per_payer"),
        _ratio(F.col("s_sales"), F.col("area"), F.col("contract_days")).alias("sales_efficiency"),
        _ratio(rent_terms, F.col("area"), F.col("contract_days")).alias("rent_efficiency"),
        _ratio(F.col("s_refunds"), F.col("s_orders"), digits=None).alias("refund"),
        _ratio(F.col("n_visits"), days).alias("pay_person"),
        _ratio(F.col("new_people"), days).alias("new_person"),
        _ratio(F.col("new_pay_amount"), days).alias("new_person_pay"),
        F.coalesce(F.col("complaint").cast("double"), F.lit(0.0)).alias("complaint"),
        F.coalesce(F.col("comment_score").cast("double"), F.lit(5.0)).alias("comment"),
        *[_ratio(F.col(f"vip{t}"), days).alias(f"vip{t}") for t in (1, 2, 3)],
    )


def peer_categories(shops: DataFrame) -> DataFrame:
    """Categories at either level holding more than one shop in a mall."""
    levels = shops.select(
        "mid", "sid",
        F.explode(F.array(
            F.struct(F.lit(1).alias("category_level"), F.col("prm_category_1").alias("prm_category_id")),
            F.struct(F.lit(2).alias("category_level"), F.col("prm_category_2").alias("prm_category_id")),
        )).alias("lvl"),
    ).select("mid", "sid", "lvl.*")
    return (
        levels.where(F.col("prm_category_id").isNotNull())
        .groupBy("mid", "category_level", "prm_category_id")
        .agg(F.count("sid").alias("shop_count"))
        .where(F.col("shop_count") > 1)
    )


def shop_scorecard(metrics: DataFrame, peers: DataFrame) -> DataFrame:
    """Scores 1..k per metric and a composite, within each peer category at both levels.

    All thirteen scores share one window on (mid, category_level,
    prm_category_id), so the metrics are shuffled once.
    """
    by_level = metrics.select(
        "*",
        F.explode(F.array(
            F.struct(F.lit(1).alias("category_level"), F.col("prm_category_1").alias("prm_category_id")),
            F.struct(F.lit(2).alias("category_level"), F.col("prm_category_2").alias("prm_category_id")),
        )).alias("lvl"),
    ).select(*metrics.columns, "lvl.*")
    peered = by_level.join(peers.select("mid", "category_level", "prm_category_id"),
                           ["mid", "category_level", "prm_category_id"], "left_semi")
    w = Window.partitionBy("mid", "category_level", "prm_category_id")
    scores = []
    for name, k, higher in SCORED_METRICS:
        x = F.col(name)
        scores.append(equal_width_bin(x, F.min(x).over(w), F.max(x).over(w), k, higher).alias(f"{name}_score"))
    scored = peered.select("*", *scores)
    composite = sum((F.col(f"{name}_score") for name, _, _ in SCORED_METRICS), F.lit(0))
    return scored.withColumn("composite_score", composite)
