"""File sources and sinks: CSV export and load, ragged text baskets, per-mall folders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
CORRUPT = "_corrupt_record"


def export_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as CSV files with one header line each; NULL is an empty field."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(folder)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """CSV under a fixed schema (no inference)."""
    opts = dict(CSV_OPTIONS, header=str(header).lower())
    return spark.read.schema(schema).options(**opts).option("mode", "FAILFAST").csv(path)


def read_csv_with_rejects(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV under ``schema`` plus ``_corrupt_record``: the raw line when any field fails to parse."""
    with_corrupt = T.StructType([*schema.fields, T.StructField(CORRUPT, T.StringType())])
    return (spark.read.schema(with_corrupt).options(**CSV_OPTIONS).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT).csv(path))


def bulk_load_csv(spark: SparkSession, path: str, schema: T.StructType, target: str, quarantine: str) -> DataFrame:
    """Load a CSV file into a Parquet table, quarantining lines that do not parse.

    Returns one row: total data lines, loaded and rejected. The parsed rows
    are checkpointed once so the file is read a single time.
    """
    parsed = read_csv_with_rejects(spark, path, schema).checkpoint()
    good = parsed.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    bad = parsed.where(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("value"))
    good.write.mode("overwrite").parquet(target)
    bad.write.mode("overwrite").text(quarantine)
    counts = parsed.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col(CORRUPT).isNull()).alias("loaded"),
                        F.count_if(F.col(CORRUPT).isNotNull()).alias("rejected"))
    return spark.createDataFrame([counts.first()], "total bigint, loaded bigint, rejected bigint")


def read_baskets(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Ragged text lines, one basket of ``sep``-separated ids per line, as bigint arrays."""
    lines = spark.read.text(path)
    items = F.transform(F.split("value", sep), lambda x: F.trim(x).cast("bigint"))
    return lines.select(items.alias("items")).withColumn("n_items", F.size("items"))


def union_tenants(spark: SparkSession, folders: dict[int, str], schema: T.StructType, exists) -> DataFrame:
    """One table from per-mall folders of the same table, with ``mid`` restored from the folder.

    ``exists(path)`` decides whether a folder is present; missing malls are skipped.
    """
    parts = [spark.read.schema(schema).parquet(p).withColumn("mid", F.lit(m).cast("bigint"))
             for m, p in sorted(folders.items()) if exists(p)]
    if not parts:
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("mid", T.LongType())]))
    return reduce(DataFrame.unionByName, parts)
