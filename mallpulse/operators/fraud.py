"""Groups of customers and shops tied together by suspicious orders, found by peeling the graph between them.

Organised fraud (orders placed only to be refunded, or refunded beyond what was
paid) needs few customers and few shops with many such orders among them: a
part of the graph that is far denser than the rest. The density of a part is
the weight of its links over the number of its customers and shops. Peeling
removes those with the least weight, again and again, and the densest part seen
on the way is a group.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mallpulse.operators.ledger import REFUNDED, orders_with_ledger
from mallpulse.session import checkpoint_root

#: How far above the least weight one step of peeling reaches.
STEP = 0.25
#: Most customers and shops of a core that is peeled to its end in memory; larger graphs stay in tables.
CORE = 500


def suspicious_links(orders: DataFrame, payments: DataFrame, excluded_customers=()) -> DataFrame:
    """One row per customer and shop with suspicious orders: how many, the money sent back, and the link's weight.

    An order is suspicious if all of its payment was sent back, and counts twice if
    more than that was. A link to a shop with many such customers says little,
    so its weight falls with the logarithm of their number. ``excluded_customers``
    are ids that stand for no single person, such as a till's placeholder.
    """
    both = orders_with_ledger(orders, payments, "gid", "sid").where(
        F.col("gid").isNotNull() & ~F.col("gid").isin(*excluded_customers))
    score = F.when(F.col("refunded") > F.col("paid"), 2).when(
        (F.col("refunded") > 0) & (F.col("refunded") == F.col("paid")) | (F.col("status") == REFUNDED), 1)
    links = both.withColumn("score", score).where("score IS NOT NULL").groupBy("gid", "sid").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("refunded").cast("decimal(32,2)").alias("refunded"), F.sum("score").alias("score"))
    known = links.groupBy("sid").agg(F.count(F.lit(1)).alias("customers"))
    return links.join(known, "sid").select("gid", "sid", "orders", "refunded", (F.col("score") / F.ln(F.col("customers") + 5)).alias("weight"))


def _weights(links: DataFrame) -> DataFrame:
    """``end, id, total``: the weight of each customer (``end`` is gid) and shop (sid) that has links."""
    ends = (F.struct(F.lit(end).alias("end"), F.col(end).alias("id"), "weight") for end in ("gid", "sid"))
    return links.select(F.inline(F.array(*ends))).groupBy("end", "id").agg(F.sum("weight").alias("total"))


def _between(links: DataFrame, members: DataFrame) -> DataFrame:
    """The links that have both their ends among ``members``."""
    for end in ("gid", "sid"):
        links = links.join(members.where(F.col("end") == end).select(F.col("id").alias(end)), end, "left_semi")
    return links


def _limit(density: float, least: float) -> float:
    """The weight up to which customers and shops go in the next step."""
    return (density if least < density * (1 - 1e-9) else least * (1 + STEP)) * (1 - 1e-9)


def densest_of_core(gid: np.ndarray, sid: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The density of the densest part seen while peeling a small core, and which of its links are in it."""
    ends = [np.unique(end, return_inverse=True)[1] for end in (gid, sid)]
    left = np.ones(len(weight), bool)
    best, found = 0.0, left
    while left.any():
        totals = [np.bincount(end[left], weight[left], end.max() + 1)[end] for end in ends]
        density = weight[left].sum() / sum(len(np.unique(end[left])) for end in ends)
        if density > best:
            best, found = density, left
        limit = _limit(density, min(t[left].min() for t in totals))
        left = left & (totals[0] > limit) & (totals[1] > limit)
    return float(best), found


def densest_part(links: DataFrame) -> tuple[float, DataFrame]:
    """The density of the densest part seen while peeling ``links``, and its links.

    While any customer or shop weighs less than the density, all of these go,
    which loses nothing of the densest part. Otherwise those near the least
    weight go. The result has at least about half of the greatest density.

    A step stores who is left, not their links. Those are stored anew when half of
    the members are gone. The last ``CORE`` members are peeled in memory.
    """
    best, found, part, stored = 0.0, links, links, None
    while True:
        totals = _weights(part).checkpoint()
        # Every link counts at both of its ends.
        nodes, twice, least = totals.agg(F.count(F.lit(1)), F.sum("total"), F.min("total")).first()
        if not nodes:
            return best, found
        if nodes <= CORE:
            core = part.select("gid", "sid", "weight").toArrow()
            density, dense = densest_of_core(*(core[c].to_numpy() for c in core.column_names))
            if density <= best:
                return best, found
            members = [(end, i) for end in ("gid", "sid") for i in np.unique(core[end].to_numpy()[dense]).tolist()]
            return density, _between(part, links.sparkSession.createDataFrame(members, "end string, id long"))
        density = twice / 2 / nodes
        if stored is None:
            stored = nodes
        elif nodes <= stored / 2:
            links, stored = part.checkpoint(), nodes
            part = links
        if density > best:
            best, found = density, part
        part = _between(links, totals.where(F.col("total") > _limit(density, least)))


def connected(links: DataFrame) -> DataFrame:
    """Add ``part``: the least customer id that each link is connected with."""
    links = links.withColumn("part", F.col("gid")).checkpoint()
    while True:
        spread = links
        for end in ("sid", "gid"):
            spread = spread.drop("part").join(spread.groupBy(end).agg(F.min("part").alias("part")), end)
        spread = spread.select(*links.columns).checkpoint()
        if spread.agg(F.sum(F.col("part").cast("decimal(38,0)"))).first() == links.agg(F.sum(F.col("part").cast("decimal(38,0)"))).first():
            return spread
        links = spread


def fraud_groups(links: DataFrame, contrast: float = 2.0) -> DataFrame:
    """Members of every group that is at least ``contrast`` times as dense as the whole graph of suspicious links.

    One row per member: ``group_id`` (the group's least customer id), ``kind``
    (customer or shop), ``member_id``, ``links`` inside the group, its suspicious
    ``orders`` there, the money ``refunded`` for them and the group's ``density``.
    A customer or shop belongs to one group at most. Parts that are equally dense but
    not connected are groups of their own.
    """
    spark = links.sparkSession
    checkpoint_root(spark)
    left = links.checkpoint()
    found, overall = None, None
    while True:
        density, part = densest_part(left)
        if overall is None:
            nodes = left.select("gid").distinct().count() + left.select("sid").distinct().count()
            overall = (left.agg(F.sum("weight")).first()[0] or 0.0) / max(nodes, 1)
        if not density or density < contrast * overall:
            break
        group = connected(part)
        found = group if found is None else found.unionByName(group)
        for end in ("gid", "sid"):
            left = left.join(group.select(end).distinct(), end, "left_anti")
        left = left.checkpoint()
    if found is None:
        found = left.limit(0).withColumn("part", F.col("gid"))

    def member(kind: str, end: str) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.col(end).alias("member_id"))
    members = found.select("part", "orders", "refunded", F.inline(F.array(member("customer", "gid"), member("shop", "sid")))).groupBy(
        F.col("part").alias("group_id"), "kind", "member_id").agg(
        F.count(F.lit(1)).alias("links"), F.sum("orders").alias("orders"), F.sum("refunded").cast("decimal(32,2)").alias("refunded"))
    weights = found.groupBy(F.col("part").alias("group_id")).agg(
        (F.sum("weight") / (F.count_distinct("gid") + F.count_distinct("sid"))).alias("density"))
    return members.join(weights, "group_id")
