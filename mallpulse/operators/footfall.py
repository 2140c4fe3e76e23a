"""How customers move between the shops of a mall, and how many orders each shop can expect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mallpulse.operators.orders import current_orders

#: Number that tills enter for customers who give none, so it stands for many people.
UNKNOWN_CUSTOMER = 19900000000


def shop_flow(orders: DataFrame, unknown_customer: int = UNKNOWN_CUSTOMER) -> DataFrame:
    """Moves from one shop straight to another by the same customer on the same day, per mall and direction.

    A walk is a customer's orders of one day in one mall by time, then order
    number. ``median_minutes`` is exact: it is found from counts of equal
    durations, of which a day has a bounded number. Orders without a customer, by
    ``unknown_customer``, or whose time isn't on their trade date don't count.
    """
    walk = Window.partitionBy("mid", "gid", "trade_date").orderBy("ctime", "order_no")
    minutes = F.expr("timestampdiff(MICROSECOND, from_time, ctime)") / 60e6
    return (
        current_orders(orders.select("order_no", "mid", "sid", "gid", "trade_date", "ctime", "mtime"))
        .where((F.col("gid") != unknown_customer) & (F.to_date("ctime") == F.col("trade_date")))
        .select("mid", "gid", "ctime", F.col("sid").alias("to_sid"), F.lag("sid").over(walk).alias("from_sid"),
                F.lag("ctime").over(walk).alias("from_time"))
        .where("from_sid <> to_sid")
        .groupBy("mid", "from_sid", "to_sid")
        .agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("gid").alias("customers"), F.median(minutes).alias("median_minutes"))
    )


def order_forecast(orders: DataFrame, first_day: str, days: int = 28, half_life: int = 56, young: int = 28,
                   prior: float = 20.0) -> DataFrame:
    """Expected orders of every shop on each of ``days`` days from ``first_day``, learnt from earlier orders only.

    A shop's level is its mean number of orders a day, in which a day counts half
    as much as one ``half_life`` days later. It is averaged since the shop's first
    order, or over ``young`` days if that is longer, so one good opening day isn't
    taken for the rule. The level is scaled by how busy the mall is on that day
    of the week; ``prior`` orders on each weekday keep small malls near even.
    """
    start = F.lit(first_day).cast("date")
    age = F.date_diff(start, "trade_date") - 1
    past = orders.where(F.col("trade_date") < start).select("order_no", "mid", "sid", "trade_date", "mtime")
    # One row for each shop and weekday, whatever the number of orders.
    counts = (
        current_orders(past).groupBy("mid", "sid", F.weekday("trade_date").alias("weekday"))
        .agg(F.sum(_decay(age, half_life)).alias("weight"), F.count(F.lit(1)).alias("orders"), F.max(age).alias("oldest")).checkpoint()
    )
    span = F.greatest(F.max("oldest") + 1, F.lit(young))
    level = F.sum("weight") * (1 - _decay(F.lit(1), half_life)) / (1 - _decay(span, half_life))
    shops = counts.groupBy("mid", "sid").agg(level.alias("level"))
    week = F.sum("orders").over(Window.partitionBy("mid"))
    calendar = orders.sparkSession.range(7).select(F.col("id").cast("int").alias("weekday"))
    busy = (
        counts.select("mid").distinct().crossJoin(F.broadcast(calendar))
        .join(counts.groupBy("mid", "weekday").agg(F.sum("orders").alias("orders")), ["mid", "weekday"], "left")
        .na.fill(0, ["orders"]).select("mid", "weekday", (7 * (F.col("orders") + prior) / (week + 7 * prior)).alias("busy"))
    )
    ahead = F.explode(F.sequence(start, F.date_add(start, days - 1))).alias("day")
    return (
        shops.select("mid", "sid", "level", ahead).withColumn("weekday", F.weekday("day")).join(busy, ["mid", "weekday"])
        .select("mid", "sid", "day", (F.col("level") * F.col("busy")).alias("expected_orders"))
    )


def _decay(days: Column, half_life: int) -> Column:
    return F.pow(F.lit(0.5), days / half_life)
