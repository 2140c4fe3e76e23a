"""Outreach: which customers a shop's sales agent may invite, and how invitations went.

Decisions are made for all candidates at once: every do-not-disturb rule is
a pre-aggregated feature table (one row per key) left-joined to the
candidates, and one ordered ``when`` chain picks the first rule that fires.
Nothing is looked up per customer.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mallpulse.operators.orders import current_orders, version_key
from mallpulse.operators.scorecard import latest_membership

SENT = 1
ACTIVE = 1
INVITE_SEARCH = 2


@dataclasses.dataclass(frozen=True)
class Limits:
    """Do-not-disturb limits; the defaults are the documented ones."""

    max_friends: int = 10
    cooldown_days: int = 7
    recent_days: int = 30
    max_invite_days: int = 3
    max_groups: int = 3
    allow_staff: bool = False
    staff_rule_from_mid: int = 2
    inverted_cooldown: bool = False


def agent_staff(staff: DataFrame) -> DataFrame:
    """Staff usable as agents: an all-digit mobile starting with 1, keyed by that phone."""
    return staff.where(F.col("mobile").rlike("^1[0-9]*$")).select(
        F.col("mobile").alias("aid"), "userid", F.col("name").alias("agent_name"))


def _funnel(joined: DataFrame) -> DataFrame:
    sent = F.count_if(F.col("status") == SENT)
    total = F.count(F.lit(1))
    invited = F.count_if(F.col("__matched"))

    def rate(n: Column) -> Column:
        return F.round(n.cast("decimal(20,0)") * 100 / total.cast("decimal(20,0)"), 1).cast("decimal(10,1)")

    return joined.groupBy(F.to_date("ctime").alias("stat_date"), "mid", "sid", "sname", "aid", "agent_name").agg(
        total.alias("total"), sent.alias("sent"), (total - sent).alias("failed"), rate(sent).alias("sent_rate"),
        invited.alias("invited"), rate(invited).alias("invited_rate"))


def _recent_invites(invite_log: DataFrame, shops: DataFrame, staff: DataFrame, as_of, days: int) -> DataFrame:
    since = F.date_sub(F.lit(as_of).cast("date"), days)
    log = invite_log.where(F.to_date("ctime") >= since)
    return log.join(shops.select("sid", "sname"), "sid").join(agent_staff(staff), "aid")


def invite_funnel_by_id(invite_log, shops, members, staff, contacts, as_of, days: int = 7) -> DataFrame:
    """Funnel with acceptance matched on the messaging account id; repeated contacts each count."""
    base = _recent_invites(invite_log, shops, staff, as_of, days)
    with_member = base.join(members.select("mid", "gid", "union_id"), ["mid", "gid"])
    links = contacts.where(F.col("userid").isNotNull() & F.col("unionid").isNotNull()).select(
        F.col("userid").alias("__uid"), F.col("unionid").alias("__unionid"), F.lit(True).alias("__matched"))
    joined = with_member.join(
        links, (F.col("userid") == F.col("__uid")) & (F.col("union_id") == F.col("__unionid")), "left")
    return _funnel(joined.withColumn("__matched", F.coalesce("__matched", F.lit(False))))


def invite_funnel_by_nickname(invite_log, shops, staff, contacts, as_of, days: int = 7) -> DataFrame:
    """Funnel with acceptance matched on the nickname among contacts added by invitation search."""
    base = _recent_invites(invite_log, shops, staff, as_of, days)
    links = contacts.where((F.col("add_way") == INVITE_SEARCH) & F.col("userid").isNotNull()).select(
        F.col("userid").alias("__uid"), F.col("name").alias("__name")).distinct().withColumn(
        "__matched", F.lit(True))
    joined = base.join(links, (F.col("userid") == F.col("__uid")) & (F.col("nickname") == F.col("__name")), "left")
    return _funnel(joined.withColumn("__matched", F.coalesce("__matched", F.lit(False))))


def agent_shops(shop_agents: DataFrame) -> DataFrame:
    """Distinct (phone, sid) of active agent links."""
    return shop_agents.where(F.col("status") == ACTIVE).select(F.col("phone").alias("aid"), "sid").distinct()


def eligibility_candidates(orders: DataFrame, shop_agents: DataFrame) -> DataFrame:
    """Distinct (mid, sid, gid, aid) of current unhandled orders of known customers in agents' shops."""
    cur = current_orders(orders.select("order_no", "mid", "sid", "gid", "send_status", "mtime"))
    todo = cur.where((F.col("send_status") == 0) & F.col("gid").isNotNull()).select("mid", "sid", "gid").distinct()
    return todo.join(agent_shops(shop_agents), "sid").select("mid", "sid", "gid", "aid").distinct()


def outreach_eligibility(candidates: DataFrame, staff: DataFrame, members: DataFrame, contacts: DataFrame,
                         invite_log: DataFrame, as_of, limits: Limits = Limits()) -> DataFrame:
    """Do-not-disturb code per candidate (mid, sid, gid, aid); the first rule that fires wins.

    Codes: 0 eligible (also for non-members), -2 already this agent's contact,
    -3 too many agent contacts, -4 invited by this agent and shop within the
    cooldown, -5 invited on too many days recently, -6 in too many owners'
    groups, -7 mall staff.
    """
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    userids = staff.select(F.col("mobile").alias("aid"), "userid").groupBy("aid").agg(F.min("userid").alias("userid"))
    member = latest_membership(members.select("mid", "gid", "union_id", "worker", "ctime", "member_id")).select(
        "mid", "gid", "union_id", "worker", F.lit(True).alias("is_member"))
    agent_links = contacts.where(F.col("userid").isNotNull() & F.col("unionid").isNotNull())
    already = agent_links.select("mid", "userid", F.col("unionid").alias("account")).distinct().withColumn(
        "is_contact", F.lit(True))
    # Contact count and group owners share their key, so one aggregate over contacts gives both.
    per_customer = contacts.where(F.col("unionid").isNotNull()).groupBy(
        "mid", F.col("unionid").alias("account")).agg(
        F.count_if(F.col("userid").isNotNull()).alias("n_contacts"),
        F.count_distinct(F.when(F.col("chat_id").isNotNull(), F.col("chat_owner"))).alias("n_owners"))
    sent = invite_log.where(F.col("status") == SENT)
    if limits.inverted_cooldown:
        recent_window = sent.where(F.col("ctime") >= F.timestamp_add("DAY", F.lit(-limits.recent_days), as_of_ts))
        cooldown = recent_window.groupBy("gid", "aid", "sid").agg(F.max("ctime").alias("__last")).where(
            F.col("__last") < F.timestamp_add("DAY", F.lit(-limits.cooldown_days), as_of_ts)).select(
            "gid", "aid", "sid", F.lit(True).alias("in_cooldown"))
    else:
        cooldown = sent.where(F.col("ctime") >= F.timestamp_add("DAY", F.lit(-limits.cooldown_days), as_of_ts)).select(
            "gid", "aid", "sid").distinct().withColumn("in_cooldown", F.lit(True))
    invite_days = sent.where(F.col("ctime") >= F.timestamp_add("DAY", F.lit(-limits.recent_days), as_of_ts)).groupBy(
        "mid", "gid").agg(F.countDistinct(F.to_date("ctime")).alias("n_invite_days"))
    # Customers without an account are many; a key of their own, which no account has, spreads them over the tasks.
    account = F.coalesce("union_id", F.concat(F.lit("\0"), F.col("gid").cast("string")))
    # Joins that share keys are adjacent, so each shuffle of the candidates serves several features.
    c = (
        candidates.join(userids, "aid", "left")
        .join(member, ["mid", "gid"], "left")
        .join(invite_days, ["mid", "gid"], "left")
        .join(cooldown, ["gid", "aid", "sid"], "left")
        .withColumn("account", account)
        .join(per_customer, ["mid", "account"], "left")
        .join(already, ["mid", "userid", "account"], "left")
    )
    code = (
        F.when(F.col("is_member").isNull(), 0)
        .when(F.col("is_contact"), -2)
        .when(F.col("n_contacts") > limits.max_friends, -3)
        .when(F.col("in_cooldown"), -4)
        .when(F.col("n_invite_days") > limits.max_invite_days, -5)
        .when(F.col("n_owners") > limits.max_groups, -6)
        .when(F.lit(not limits.allow_staff) & (F.col("worker") == 1) & (F.col("mid") > limits.staff_rule_from_mid), -7)
        .otherwise(0)
    )
    return c.select("mid", "sid", "gid", "aid", code.cast("int").alias("code"))


def _latest_order(rows_filter: Column | None = None) -> Column:
    """The latest order (by ctime, order_no, version) of a group as a struct, optionally among some rows."""
    best = F.struct(F.col("ctime"), F.col("order_no"), version_key("mtime").alias("mv"), F.col("mid"), F.col("sid"))
    return F.max(best if rows_filter is None else F.when(rows_filter, best))


def _latest_columns() -> list[Column]:
    return ["aid", "gid", F.col("b.order_no").alias("order_no"), F.col("b.mid").alias("mid"),
            F.col("b.sid").alias("sid"), F.col("b.ctime").alias("ctime")]


def _latest_per_agent_customer(rows: DataFrame) -> DataFrame:
    return rows.groupBy("aid", "gid").agg(_latest_order().alias("b")).select(*_latest_columns())


def outreach_candidates(orders: DataFrame, shop_agents: DataFrame, day) -> DataFrame:
    """Per active agent and customer, the latest unhandled order in the agent's shops on ``day``.

    A customer any of whose rows that day in the agent's shops is already
    handled is skipped for that agent. Both facts come from one aggregate
    per agent and customer, so the day's rows are read and shuffled once.
    """
    d = F.lit(day).cast("date")
    todays = orders.where((F.col("ctime") >= d.cast("timestamp_ntz"))
                          & (F.col("ctime") < F.date_add(d, 1).cast("timestamp_ntz")))
    rows = todays.join(agent_shops(shop_agents), "sid").where(F.col("gid").isNotNull())
    per = rows.groupBy("aid", "gid").agg(
        F.bool_or(F.col("send_status") != 0).alias("__handled"),
        _latest_order(F.col("send_status") == 0).alias("b"),
    )
    open_only = ~F.coalesce(F.col("__handled"), F.lit(False)) & F.col("b").isNotNull()
    return per.where(open_only).select(*_latest_columns())


def outreach_from_list(numbers: DataFrame, orders: DataFrame, shop_agents: DataFrame, as_of, days: int,
                       phone_length: int = 11) -> DataFrame:
    """Match listed phone numbers (column ``line``) to their latest recent unhandled order per agent."""
    listed = numbers.where(F.length("line") == phone_length).select(
        F.expr("try_cast(line AS BIGINT)").alias("gid")).where(F.col("gid").isNotNull()).distinct()
    since = F.date_sub(F.lit(as_of).cast("date"), days).cast("timestamp_ntz")
    recent = orders.where((F.col("ctime") >= since) & (F.col("send_status") == 0))
    rows = recent.join(listed, "gid", "left_semi").join(agent_shops(shop_agents), "sid")
    return _latest_per_agent_customer(rows)


def agent_capacity(shop_agents: DataFrame, staff: DataFrame, contacts: DataFrame, max_friends: int = 20) -> DataFrame:
    """Per agent phone: active shops, messaging contacts and whether the cap is reached."""
    shops_per = shop_agents.groupBy("phone").agg(
        F.count_distinct(F.when(F.col("status") == ACTIVE, F.col("sid"))).alias("active_shops"))
    userids = staff.groupBy(F.col("mobile").alias("phone")).agg(F.min("userid").alias("userid"))
    counts = contacts.where(F.col("userid").isNotNull()).groupBy("userid").agg(
        F.count(F.lit(1)).alias("contact_count"))
    j = shops_per.join(userids, "phone", "left").join(counts, "userid", "left")
    n = F.when(F.col("userid").isNull(), F.lit(0)).otherwise(F.coalesce("contact_count", F.lit(0)))
    return j.select("phone", "userid", "active_shops", n.cast("bigint").alias("contact_count"),
                    (F.col("userid").isNotNull() & (n >= max_friends)).alias("at_cap"))


def latest_outcomes(invite_log: DataFrame, shop_agents: DataFrame, day) -> DataFrame:
    """Per (gid, sid): the status of the day's latest invitation by an agent active in that shop."""
    d = F.lit(day).cast("date")
    todays = invite_log.where(F.to_date("ctime") == d).select("log_id", "gid", "aid", "status", "ctime")
    by_shop = todays.join(agent_shops(shop_agents), "aid")
    best = F.struct(F.col("ctime"), F.col("log_id"), F.col("status"))
    return by_shop.groupBy("gid", "sid").agg(F.max(best).alias("b")).select(
        "gid", "sid", F.col("b.status").alias("new_status"))


def apply_outcomes(orders: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every order of a customer in a shop with an outcome takes that outcome's status."""
    j = orders.join(outcomes, ["gid", "sid"], "left")
    return j.withColumn("send_status", F.coalesce("new_status", "send_status")).drop("new_status").select(
        *orders.columns)
