"""Table sync, backfill, purge, upsert and conform jobs, with their checks.

Every job that replaces stored rows writes the new version to a staging
folder first (see :mod:`mallpulse.plans.storage`), so a failure never
leaves a target emptied, and every job can be rerun with the same result.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mallpulse.operators.orders import current_orders, spread
from mallpulse.plans.storage import (append, files_per_slice, path_exists, replace_slices, staged_overwrite)
from mallpulse.session import checkpoint_root


class MappingError(ValueError):
    """A sync whose column mapping or mode is refused before anything is written."""


def _output_name(expr: str) -> str:
    """Name a select expression produces: its alias, else the column without qualifier."""
    m = re.search(r"\s+(?:as\s+)?([A-Za-z_][A-Za-z0-9_]*)\s*$", expr.strip(), flags=re.IGNORECASE)
    if m and " " in expr.strip():
        return m.group(1)
    return expr.strip().split(".")[-1]


def check_mapping(source_columns: list[str], target_columns: list[str], source_filter: str | None,
                  target_filter: str | None, mode: str) -> None:
    """Refuse a sync unless both column lists agree by position (ignoring case, aliases, qualifiers)."""
    if not source_columns or len(source_columns) != len(target_columns):
        raise MappingError(f"column counts differ: {len(source_columns)} vs {len(target_columns)}")
    for i, (s, t) in enumerate(zip(source_columns, target_columns)):
        if _output_name(s).lower() != _output_name(t).lower():
            raise MappingError(f"column {i + 1}: {s!r} does not map to {t!r}")
    if bool(source_filter) != bool(target_filter):
        raise MappingError("filters must be given on both sides or on neither")
    if mode == "delete" and not target_filter:
        raise MappingError("delete mode needs a filter")
    if mode not in ("truncate", "delete", "append"):
        raise MappingError(f"unknown mode {mode!r}")


def reconcile_counts(source: DataFrame, target: DataFrame, source_filter: str | None,
                     target_filter: str | None) -> DataFrame:
    """One row: source and target row counts under their filters and whether they match."""
    s = source.where(source_filter) if source_filter else source
    t = target.where(target_filter) if target_filter else target
    sides = s.select(F.lit(True).alias("__src")).unionByName(t.select(F.lit(False).alias("__src")))
    counts = sides.agg(F.count_if(F.col("__src")).alias("source_rows"), F.count_if(~F.col("__src")).alias("target_rows"))
    return counts.withColumn("matched", F.col("source_rows") == F.col("target_rows"))


@dataclasses.dataclass
class SyncResult:
    status: str
    source_rows: int
    target_rows: int


def sync_table(spark: SparkSession, source: DataFrame, target: str, source_columns: list[str],
               target_columns: list[str], mode: str, source_filter: str | None = None,
               target_filter: str | None = None, status_table: str | None = None,
               allow_empty_source: bool = True) -> SyncResult:
    """Copy chosen columns and rows of ``source`` into the Parquet table ``target``.

    Modes: ``truncate`` replaces the whole target, ``delete`` replaces the
    target rows matching ``target_filter``, ``append`` adds rows. The
    mapping is checked first; an empty source leaves the target untouched
    (and fails unless ``allow_empty_source``). Counts are compared after the
    copy and a status row is appended to ``status_table``.
    """
    check_mapping(source_columns, target_columns, source_filter, target_filter, mode)
    picked = source.where(source_filter) if source_filter else source
    rows = picked.selectExpr(*source_columns).toDF(*[_output_name(t) for t in target_columns])
    if rows.limit(1).count() == 0:
        if not allow_empty_source:
            raise ValueError("source is empty")
        return SyncResult("skipped", 0, 0)
    if mode == "append":
        append(rows, target)
    elif mode == "truncate" or not path_exists(spark, target):
        staged_overwrite(spark, rows, target)
    else:
        stored = spark.read.schema(rows.schema).parquet(target)
        kept = stored.where(f"NOT coalesce(({target_filter}), false)")
        staged_overwrite(spark, kept.unionByName(rows), target)
    stored = spark.read.schema(rows.schema).parquet(target)
    check = reconcile_counts(rows, stored, None, target_filter).first()
    status = "ok" if check.matched else "mismatch"
    if status_table:
        spark.createDataFrame(
            [(target, mode, int(check.source_rows), int(check.target_rows), status)],
            "target string, mode string, source_rows bigint, target_rows bigint, status string",
        ).withColumn("ctime", F.localtimestamp()).write.mode("append").parquet(status_table)
    return SyncResult(status, int(check.source_rows), int(check.target_rows))


def slice_bounds(rows: int, lo: dt.date, hi: dt.date, slice_rows: int = 2_000_000) -> list[tuple[dt.date, dt.date]]:
    """Half-open date ranges of about ``slice_rows`` rows each, covering ``[lo, hi]``."""
    end = hi + dt.timedelta(days=1)
    if rows < 2 * slice_rows:
        return [(lo, end)]
    days = max((hi - lo).days, 1)
    step = slice_rows // max(rows // days, 1) + 1
    bounds, beg = [], lo
    while beg < end:
        nxt = min(beg + dt.timedelta(days=step), end)
        bounds.append((beg, nxt))
        beg = nxt
    return bounds


def backfill(spark: SparkSession, source: DataFrame, target: str, date_col: str,
             slice_rows: int = 2_000_000) -> DataFrame:
    """Reload ``source`` into ``target`` in date slices of about equal size; report rows per slice.

    Rows are tagged with their slice by arithmetic on the date (no join) and
    written in one job partitioned by ``slice_no``, replacing the whole target.
    The stored total and each slice's loaded count are compared with the
    source, and a mismatch raises.
    """
    stats = source.agg(F.count(F.lit(1)).alias("n"), F.min(date_col).alias("lo"), F.max(date_col).alias("hi")).first()
    if not stats.n:
        return spark.createDataFrame([], "slice_no int, beg_date date, end_date date, rows_loaded bigint")
    bounds = slice_bounds(stats.n, stats.lo, stats.hi, slice_rows)
    step = (bounds[0][1] - bounds[0][0]).days
    table = spark.createDataFrame([(i, b, e) for i, (b, e) in enumerate(bounds)],
                                  "slice_no int, beg_date date, end_date date")
    tagged = source.withColumn("slice_no", F.floor(F.datediff(F.col(date_col), F.lit(stats.lo)) / step).cast("int"))
    staged_overwrite(spark, tagged, target, ["slice_no"], files_per_slice(stats.n, len(bounds)))
    stored = spark.read.schema(tagged.schema).parquet(target)
    if (total := stored.count()) != stats.n:
        raise ValueError(f"{target} holds {total} rows, the source {stats.n}")
    loaded = stored.groupBy("slice_no").agg(
        F.count(F.lit(1)).alias("rows_loaded"))
    expected = tagged.groupBy("slice_no").agg(F.count(F.lit(1)).alias("rows_source"))
    report = table.join(loaded, "slice_no", "left").join(expected, "slice_no", "left").select(
        "slice_no", "beg_date", "end_date", F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.coalesce("rows_source", F.lit(0)).cast("bigint").alias("rows_source"))
    bad = report.where(F.col("rows_loaded") != F.col("rows_source")).limit(1).collect()
    if bad:
        raise ValueError(f"slice {bad[0].slice_no} loaded {bad[0].rows_loaded} of {bad[0].rows_source} rows")
    return report.drop("rows_source")


def jdbc_slice_predicates(bounds: list[tuple[dt.date, dt.date]], date_col: str) -> list[str]:
    """One ``WHERE`` predicate per slice, for parallel JDBC reads."""
    return [f"{date_col} >= DATE '{b}' AND {date_col} < DATE '{e}'" for b, e in bounds]


def purge_date_range(spark: SparkSession, table: str, schema: T.StructType, beg, end,
                     ts_col: str = "ctime") -> tuple[int, int, int]:
    """Rewrite ``table`` without rows whose ``ts_col`` date lies in ``[beg, end]``; NULLs stay.

    Returns (rows before, rows removed, rows after). A rerun removes nothing.
    """
    stored = spark.read.schema(schema).parquet(table)
    in_range = F.to_date(ts_col).between(F.lit(beg).cast("date"), F.lit(end).cast("date"))
    counts = stored.agg(F.count(F.lit(1)).alias("n"), F.count_if(in_range).alias("r")).first()
    if counts.r:
        staged_overwrite(spark, stored.where(~F.coalesce(in_range, F.lit(False))), table)
    return int(counts.n), int(counts.r), int(counts.n - counts.r)


def upsert_latest(spark: SparkSession, batch: DataFrame, target: str, key: str = "order_no",
                  version: str = "mtime", partition_col: str = "trade_date") -> None:
    """Merge ``batch`` into ``target`` keeping one row per ``key``, the newest ``version`` winning.

    Only the target partitions the batch touches are rewritten (all versions
    of a key share its partition value). Replaying a batch changes nothing.
    """
    if path_exists(spark, target):
        stored = spark.read.schema(batch.schema).parquet(target)
        touched = batch.select(partition_col).distinct()
        rows = stored.join(touched, partition_col, "left_semi").unionByName(batch)
    else:
        rows = batch
    checkpoint_root(spark)
    merged = current_orders(spread(rows, key), key, version).checkpoint()
    sizes = merged.agg(F.count(F.lit(1)).alias("n"), F.countDistinct(partition_col).alias("k")).first()
    # The checkpoint holds the merged rows, so the touched partitions can be written directly.
    replace_slices(spark, merged, target, [partition_col], spread=files_per_slice(sizes.n, sizes.k))


def conform(df: DataFrame, required: list[str], defaults: dict[str, object] | None = None) -> DataFrame:
    """A flat version of ``df``: nested columns as JSON text, binary columns dropped, defaults applied.

    Decimal and other flat types keep their precision. Raises before
    anything is written when a ``required`` column holds NULLs (after defaults).
    """
    defaults = defaults or {}
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.BinaryType):
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            c = F.to_json(c)
        if f.name in defaults:
            c = F.coalesce(c, F.lit(defaults[f.name]))
        cols.append(c.alias(f.name))
    flat = df.select(*cols)
    nulls = flat.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required]).first()
    bad = [c for c in required if nulls[c]]
    if bad:
        raise ValueError(f"NULL values in NOT NULL columns: {bad}")
    return flat


def conform_contracts(spark: SparkSession, contracts: DataFrame, target: str, required: list[str]) -> DataFrame:
    """Flatten contracts for a flat target: fees as JSON text, NOT NULL columns checked first."""
    flat = conform(contracts, required)
    staged_overwrite(spark, flat, target)
    return spark.read.schema(flat.schema).parquet(target)


def freshness(tables: dict[str, DataFrame], malls: list[int], as_of, ts_col: str = "ctime") -> DataFrame:
    """Rows created after ``as_of - 1 day`` per expected (table, mall); zero counts are stale."""
    since = F.timestamp_add("DAY", F.lit(-1), F.lit(as_of).cast("timestamp_ntz"))
    counts = reduce(DataFrame.unionByName, [
        df.where(F.col(ts_col) > since).groupBy("mid").agg(F.count(F.lit(1)).alias("rows_new"))
        .withColumn("table_name", F.lit(name)) for name, df in tables.items()])
    spark = next(iter(tables.values())).sparkSession
    expected = spark.createDataFrame([(n, int(m)) for n in tables for m in malls], "table_name string, mid bigint")
    return expected.join(counts, ["table_name", "mid"], "left").select(
        "table_name", "mid", F.coalesce("rows_new", F.lit(0)).cast("bigint").alias("rows_new")
    ).withColumn("is_stale", F.col("rows_new") == 0)


def null_profile(df: DataFrame) -> DataFrame:
    """Missing values per column (NaN counts as missing in floating columns), in one pass."""
    def missing(f: T.StructField):
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            return F.count_if(c.isNull() | F.isnan(c))
        return F.count_if(c.isNull())

    agg = df.agg(F.count(F.lit(1)).alias("__rows"), *[missing(f).alias(f.name) for f in df.schema.fields])
    stacked = agg.select("__rows", F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("missing")) for f in df.schema.fields
    ])).alias("m"))
    return stacked.select("m.column_name", "m.missing", F.col("__rows").alias("rows"),
                          (F.col("m.missing") / F.col("__rows")).alias("missing_ratio"))
