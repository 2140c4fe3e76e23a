"""Exact rank bins of every row within its group, however large one group is.

A rank needs the rows below it, and a window over a whole group would put that
group into one task. Here each distinct value is counted first. The counts are
cut into ranges, summed within each range, and the ranges' totals are added up.
Only the values at which a new bin begins are kept, a few per group, and every
row is then scored by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mallpulse.session import checkpoint_root


def rank_cuts(df: DataFrame, group: list[str], value: str, k: int) -> DataFrame:
    """Per group the ``cuts`` between ``k`` rank bins, ascending, as an array of k - 1 values.

    Of a group's N rows, L lie strictly below a value. Cut i is the least value
    of the group with ``k * L >= i * N``, or NULL where no value has that many
    rows below it. ``value`` must not be NULL.
    """
    checkpoint_root(df.sparkSession)
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("__n"))
    # Two plans read the ranges and must see the same ones, so they are stored.
    ranges = counts.repartitionByRange(*group, value).withColumn("__range", F.spark_partition_id()).checkpoint()

    earlier = Window.partitionBy(*group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy(*group, "__range").agg(F.sum("__n").alias("__own")).select(
        *group, "__range", F.coalesce(F.sum("__own").over(earlier), F.lit(0)).alias("__before"),
        F.sum("__own").over(Window.partitionBy(*group)).alias("__total"))
    lower = Window.partitionBy(*group, "__range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    below = ranges.withColumn("__within", F.coalesce(F.sum("__n").over(lower), F.lit(0))).join(totals, [*group, "__range"])
    ahead = (F.col("__before") + F.col("__within")) * k
    return below.groupBy(*group).agg(
        F.array(*[F.min(F.when(ahead >= F.col("__total") * i, F.col(value))) for i in range(1, k)]).alias("cuts"))


def bin_by_cuts(value: Column, cuts: Column) -> Column:
    """1 + the number of cuts at or below ``value``: 1 for the lowest rank bin."""
    return F.size(F.filter(cuts, lambda cut: cut <= value)) + 1
