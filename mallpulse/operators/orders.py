"""The current version of each order in the raw order feed.

The feed repeats rows and re-sends changed orders with a later ``mtime``.
Every analytic reads one row per ``order_no``: the version with the greatest
``mtime``, a NULL ``mtime`` counting as oldest. Rows that tie on
``(order_no, mtime)`` are exact copies, so any of them may stand for the key.

The reduction is a hash aggregate with ``max_by`` per column: every buffer is
fixed width, so Spark combines map-side before the shuffle on ``order_no`` and
exact repeats never cross the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OLDEST = "0001-01-01 00:00:00"


def version_key(mtime: str = "mtime") -> Column:
    """Ordering key of an order version: ``mtime`` with NULL as the oldest."""
    return F.coalesce(F.col(mtime), F.lit(OLDEST).cast("timestamp_ntz"))


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt out by ``keys`` before they are reduced, so that no task holds more than its share in memory.

    The task count is the session's shuffle partition setting. An explicit count is
    not coalesced by adaptive execution, which goes by compressed bytes and would
    give few tasks many more rows than they take up in memory.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def dealt_by_order(orders: DataFrame) -> DataFrame:
    """The feed with all versions of an order in one partition.

    A batch that reduces the feed many times persists this once; the operators
    then find it through ``as_dealt`` and reduce it in place, without a shuffle.
    A task then merges versions twice, as it reads them and as it completes them,
    so there are twice the session's shuffle partitions to keep its memory down.
    """
    return orders.repartition(2 * int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions")), "order_no")


def as_dealt(orders: DataFrame) -> DataFrame:
    """The feed as ``dealt_by_order`` gives it where that is persisted at the moment, or else as it is."""
    dealt = dealt_by_order(orders)
    return dealt if dealt.storageLevel.useDisk else orders


def current_orders(orders: DataFrame, key: str = "order_no", version: str = "mtime") -> DataFrame:
    """One row per ``key``: the newest version, columns in their input order."""
    vkey = "__version"
    other = [c for c in orders.columns if c != key]
    keyed = orders.withColumn(vkey, version_key(version))
    reduced = keyed.groupBy(key).agg(*[F.max_by(c, vkey).alias(c) for c in other])
    return reduced.select(*orders.columns)


def refunded_keys(payments: DataFrame) -> DataFrame:
    """Distinct ``(order_no, mid)`` with any refund row; repeats count once."""
    return payments.where(F.col("kind") == "refund").select("order_no", "mid").distinct()


def current_orders_flagged(orders: DataFrame, payments: DataFrame, key: str = "order_no",
                           version: str = "mtime") -> DataFrame:
    """Current orders plus ``is_refund``: the ledger holds a refund row with the same mall and order.

    The feed is reduced on its own by ``current_orders``, a plain hash aggregate.
    The refunding malls of each order (a handful at most) come from the ledger
    alone and are joined on ``order_no``, by which both sides are partitioned.
    """
    malls = refunded_keys(payments).groupBy(key).agg(F.collect_set("mid").alias("__refund_mids"))
    flag = F.coalesce(F.array_contains("__refund_mids", F.col("mid")), F.lit(False))
    return current_orders(orders, key, version).join(malls, key, "left").select(*orders.columns, flag.alias("is_refund"))
