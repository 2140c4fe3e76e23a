"""Table writes that are safe to rerun.

Parquet folders have no DELETE, so replacing part of a table is done in one
of two ways:

* ``replace_slices``: dynamic partition overwrite. Only the partitions that
  the new rows touch, or that a given range covers, are replaced; a rerun with
  the same input rewrites the same partitions with the same rows.
* ``staged_overwrite``: the new version of the whole table is first written
  to a staging folder next to the target and only then moved in, so a failed computation never leaves the target emptied. Staging folders are
  created and removed by the same call.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def _remove_staging(spark: SparkSession, path: str) -> None:
    """Remove a staging folder created earlier in the same call."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def read_table_or_empty(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """The table at ``path`` under ``schema``, or an empty table when it does not exist yet."""
    if path_exists(spark, path):
        return spark.read.format(fmt).schema(schema).load(path)
    return spark.createDataFrame([], schema)


def files_per_slice(rows: int, slices: int, rows_per_file: int = 4_000_000) -> int:
    """How many files each slice should be written as, for about ``rows_per_file`` rows per file."""
    return max(1, -(-rows // max(slices, 1) // rows_per_file))


def replace_slices(spark: SparkSession, df: DataFrame, target: str, partition_cols: list[str],
                   scope_cols: list[str] | None = None, reads_target: bool = False, spread: int = 1,
                   within: Column | None = None) -> None:
    """Write ``df`` into ``target``, replacing only the slices it holds rows for.

    A slice is one value of ``partition_cols`` (a folder) and, when
    ``scope_cols`` is given, one value of those columns inside it: rows of
    other scopes (say, other malls) in a touched folder are carried over.
    ``within``, a condition on stored rows such as a date range, widens the
    replacement to every stored row it holds for in a scope that ``df`` has
    rows of, so slices that became empty go too. Scopes without any new row
    are left alone, and so is the table when ``df`` is empty.

    New and carried-over rows are staged before the touched folders are
    swapped, so ``df`` is computed once and the table is never read and
    written at once; ``reads_target=True`` stages for the same reason when
    ``df`` is itself derived from ``target``. ``spread`` > 1 writes each slice
    as that many files from as many tasks (see ``files_per_slice``), so one
    large slice is not written by a single task.
    """
    if not ((scope_cols or reads_target) and path_exists(spark, target)):
        _dynamic_overwrite(df, target, partition_cols, spread)
        return
    staging = f"{target.rstrip('/')}.__staging-{uuid.uuid4().hex[:12]}"
    _by_slice(df, partition_cols, spread).write.partitionBy(*partition_cols).parquet(f"{staging}/new")
    staged = spark.read.schema(df.schema).parquet(f"{staging}/new")
    emptied: set[tuple] = set()
    if scope_cols:
        def slices(rows: DataFrame) -> set[tuple]:
            return {tuple(row) for row in rows.select(*partition_cols).distinct().collect()}

        old = spark.read.schema(df.schema).parquet(target)
        keys = [*partition_cols, *scope_cols] if within is None else scope_cols
        new_keys = staged.select(*[F.col(c).alias(f"__{c}") for c in keys], F.lit(True).alias("__new")).distinct()
        same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in keys])
        touched = slices(staged)
        if within is not None:
            touched |= slices(old.where(within).join(new_keys, same, "left_semi"))
        replaced = F.coalesce(F.col("__new") & (F.lit(True) if within is None else within), F.lit(False))
        _in_slices(old, partition_cols, touched).join(new_keys, same, "left").where(~replaced).select(
            *df.columns).write.parquet(f"{staging}/kept")
        staged = staged.unionByName(spark.read.schema(df.schema).parquet(f"{staging}/kept"))
        if within is not None:
            emptied = touched - slices(staged)
    _dynamic_overwrite(staged, target, partition_cols, spread)
    # A dynamic overwrite leaves folders without new rows as they are, so those that became empty are overwritten singly.
    nothing = spark.createDataFrame([], df.drop(*partition_cols).schema)
    for values in emptied:
        folder = "/".join(f"{c}={value}" for c, value in zip(partition_cols, values))
        nothing.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{folder}")
    _remove_staging(spark, staging)


def _in_slices(table: DataFrame, partition_cols: list[str], slices: set[tuple]) -> DataFrame:
    """Stored rows of the given slices; the lists of values reach the scan, so other folders aren't read."""
    if not slices:
        return table.limit(0)
    for i, c in enumerate(partition_cols):
        table = table.where(F.col(c).isin(sorted({values[i] for values in slices if values[i] is not None})))
    if len(partition_cols) == 1:
        return table
    kinds = T.StructType([table.schema[c] for c in partition_cols])
    return table.join(table.sparkSession.createDataFrame(list(slices), kinds), partition_cols, "left_semi")


def _by_slice(df: DataFrame, partition_cols: list[str], spread: int = 1) -> DataFrame:
    """Rows grouped into tasks by slice (and spread bucket), so each slice is written by few tasks.

    The task count is the session's shuffle partition setting; an explicit
    count is not coalesced by adaptive execution, so slices are written in
    parallel rather than by one task.
    """
    keys = [F.col(c) for c in partition_cols]
    if spread > 1:
        keys.append(F.pmod(F.xxhash64(*df.columns), F.lit(spread)))
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *keys)


def _dynamic_overwrite(df: DataFrame, target: str, partition_cols: list[str], spread: int = 1) -> None:
    (
        _by_slice(df, partition_cols, spread)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(target)
    )


def staged_overwrite(spark: SparkSession, df: DataFrame, target: str,
                     partition_cols: list[str] | None = None, spread: int = 1) -> None:
    """Replace ``target`` with ``df`` after the new version is completely written.

    ``df`` may read ``target`` itself. Rows are written once, next to the target. Spark then
    empties the target, as an overwrite does, and the new files move in. If that is
    interrupted, the staging folder still holds the whole new version. With
    ``partition_cols``, rows are grouped by slice, in ``spread`` files a slice.
    """
    def writer(rows: DataFrame) -> DataFrameWriter:
        return rows.write.partitionBy(*partition_cols) if partition_cols else rows.write

    staging = f"{target.rstrip('/')}.__staging-{uuid.uuid4().hex[:12]}"
    writer(_by_slice(df, partition_cols, spread) if partition_cols else df).parquet(staging)
    writer(spark.createDataFrame([], df.schema)).mode("overwrite").option("partitionOverwriteMode", "static").parquet(target)
    fs, source = _fs(spark, staging)
    for entry in fs.listStatus(source):
        name = entry.getPath().getName()
        if not name.startswith(("_", ".")) and not fs.rename(entry.getPath(), _fs(spark, f"{target.rstrip('/')}/{name}")[1]):
            raise OSError(f"could not move {name} from {staging} to {target}")
    _remove_staging(spark, staging)


def store_snapshot(spark: SparkSession, df: DataFrame, target: str, day: str) -> DataFrame:
    """Store ``df`` as the snapshot of ``day`` (ISO date) in ``target``, replacing that day's snapshot only.

    Every task writes its own rows, so a large snapshot isn't gathered into one.
    Returns the stored rows.
    """
    written = Observation()
    (
        df.observe(written, F.count(F.lit(1)).alias("rows"))
        .withColumn("snapshot_date", F.lit(day).cast("date"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date").parquet(target)
    )
    if not written.get["rows"]:
        # A dynamic overwrite without rows replaces nothing, so an earlier snapshot of the day is overwritten singly.
        spark.createDataFrame([], df.schema).write.mode("overwrite").parquet(f"{target.rstrip('/')}/snapshot_date={day}")
    schema = T.StructType([*df.schema.fields, T.StructField("snapshot_date", T.DateType())])
    stored = spark.read.schema(schema).parquet(target)
    return stored.where(F.col("snapshot_date") == F.lit(day).cast("date")).select(*df.columns)


def append(df: DataFrame, target: str, partition_cols: list[str] | None = None) -> None:
    """Add rows; with ``partition_cols``, each slice is written by one task."""
    if partition_cols:
        _by_slice(df, partition_cols).write.mode("append").partitionBy(*partition_cols).parquet(target)
    else:
        df.write.mode("append").parquet(target)
