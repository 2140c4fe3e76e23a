"""Score values 1..k within groups: equal-width bins and quantile bins.

Both scorers are plain column expressions or one small aggregate joined back,
so they run inside whole-stage code generation and need one shuffle on the
group key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Steps at which quantile sketches are read.
GRID = 1000


def equal_width_bin(x: Column, lo: Column, hi: Column, k: int, ascending: bool = True) -> Column:
    """Bin of ``x`` among ``k`` equal-width, left-closed bins spanning ``[lo, hi]``.

    Interior edges are ``lo + i * ((hi - lo) / k)`` in doubles, and the maximum
    falls in bin k. On a constant group zeros score 1 and any other constant k.
    Descending scores are ``k + 1 - bin``.
    """
    x, lo, hi = x.cast("double"), lo.cast("double"), hi.cast("double")
    width = (hi - lo) / F.lit(float(k))
    above = [F.when(lo + F.lit(float(i)) * width <= x, 1).otherwise(0) for i in range(1, k)]
    spread = F.lit(1)
    for term in above:
        spread = spread + term
    constant = F.when(x == F.lit(0.0), F.lit(1)).otherwise(F.lit(k))
    asc = F.when(x.isNull(), F.lit(None)).when(lo == hi, constant).otherwise(spread)
    return asc if ascending else F.lit(k + 1) - asc


def equal_width_score(x: Column, group: list[str], k: int, ascending: bool = True) -> Column:
    """``equal_width_bin`` with the group's extent taken over a window on ``group``."""
    w = Window.partitionBy(*group)
    xd = x.cast("double")
    return equal_width_bin(xd, F.min(xd).over(w), F.max(xd).over(w), k, ascending)


def quantile_edges(k: int) -> list[float]:
    return [i / k for i in range(k + 1)]


def bin_by_edges(x: Column, edges: Column, k: int) -> Column:
    """1 + number of interior edges (1..k-1) strictly below ``x``: right-closed bins."""
    below = F.size(F.filter(F.slice(edges, 2, k - 1), lambda e: e < x.cast("double")))
    return F.when(x.isNull(), F.lit(None)).otherwise(below + 1)


def quantile_score(df: DataFrame, value: str, group: list[str], k: int, out: str = "score") -> DataFrame:
    """Score ``value`` by exact, linearly interpolated quantile bins of its group.

    A group whose k + 1 edges are not all distinct scores NULL throughout.
    """
    edges = df.groupBy(*group).agg(
        F.percentile(F.col(value).cast("double"), quantile_edges(k)).alias("__edges")
    )
    distinct_edges = F.size(F.array_distinct("__edges")) == k + 1
    scored = df.join(edges, group, "left").withColumn(
        out, F.when(distinct_edges, bin_by_edges(F.col(value), F.col("__edges"), k))
    )
    return scored.drop("__edges")


def approx_quantile_score(df: DataFrame, value: str, group: list[str], k: int, out: str = "score",
                          accuracy: int = 10000) -> DataFrame:
    """Quantile-bin scores whose edges lie within 0.01 x n ranks of the exact ones.

    Every group is summarised map-side by a mergeable sketch, read at a fixed
    grid of ``GRID`` steps. An edge is interpolated between the two grid values
    at its neighbouring ranks: the exact values while a group has at most half
    as many values as the grid has steps, and within about n / ``GRID`` ranks
    of them beyond.
    """
    v = F.col(value).cast("double")
    sketch = df.groupBy(*group).agg(
        F.greatest(F.count(v), F.lit(1)).alias("__n"),
        F.percentile_approx(v, quantile_edges(GRID), accuracy).alias("__grid"),
    )
    n = F.col("__n")

    def at(rank: Column) -> Column:
        return F.element_at("__grid", F.floor((rank - 0.5) * GRID / n).cast("int") + 1)

    def edge(i: int) -> Column:
        place = (n - 1) * i / k
        below = F.floor(place)
        lower, upper = at(below + 1), at(F.least(below + 2, n))
        return lower + (place - below) * (upper - lower)

    edges = sketch.select(*group, F.array(*[edge(i) for i in range(k + 1)]).alias("__edges"))
    scored = df.join(edges, group, "left").withColumn(out, bin_by_edges(F.col(value), F.col("__edges"), k))
    return scored.drop("__edges")
