import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from mallpulse.plans import storage, sync
from mallpulse.plans.scorecard import replace_matching
from mallpulse.session import run_folder

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
SCHEMA = "stat_date date, mid bigint, v int"


def rows(spark, path):
    return sorted(tuple(r) for r in spark.read.schema(SCHEMA).parquet(path).select("stat_date", "mid", "v").collect())


def test_replace_slices_per_mall(spark):
    target = run_folder(spark, "slices")
    storage.replace_slices(spark, spark.createDataFrame([(D1, 2, 1), (D1, 3, 1), (D2, 2, 1)], SCHEMA), target,
                           ["stat_date"], ["mid"])
    new = spark.createDataFrame([(D1, 2, 9)], SCHEMA)
    storage.replace_slices(spark, new, target, ["stat_date"], ["mid"])
    want = [(D1, 2, 9), (D1, 3, 1), (D2, 2, 1)]
    assert rows(spark, target) == want
    storage.replace_slices(spark, new, target, ["stat_date"], ["mid"])
    assert rows(spark, target) == want


def test_staged_overwrite_reads_itself(spark):
    target = run_folder(spark, "staged")
    spark.createDataFrame([(D1, 2, 1)], SCHEMA).write.parquet(target)
    current = spark.read.schema(SCHEMA).parquet(target)
    storage.staged_overwrite(spark, current.unionByName(spark.createDataFrame([(D2, 3, 2)], SCHEMA)), target)
    assert rows(spark, target) == [(D1, 2, 1), (D2, 3, 2)]


def test_replace_matching_keeps_unmatched(spark):
    target = run_folder(spark, "scores")
    spark.createDataFrame([(D1, 2, 1), (D1, 3, 1)], SCHEMA).write.parquet(target)
    new = spark.createDataFrame([(D2, 2, 5)], SCHEMA)
    replace_matching(spark, new, target, new, ["mid"])
    assert rows(spark, target) == [(D1, 3, 1), (D2, 2, 5)]


def test_files_per_slice():
    assert storage.files_per_slice(10, 5) == 1
    assert storage.files_per_slice(100_000_000, 10, 4_000_000) == 3


def test_range_without_rows_is_emptied(spark):
    target = run_folder(spark, "ranges")
    within = F.col("stat_date").between(F.lit(D1), F.lit(D2))
    before = spark.createDataFrame([(D1, 2, 1), (D1, 3, 1), (D2, 2, 1), (D3, 2, 1)], SCHEMA)
    storage.replace_slices(spark, before, target, ["stat_date"], ["mid"], within=within)
    for _ in range(2):
        storage.replace_slices(spark, spark.createDataFrame([(D1, 2, 9)], SCHEMA), target, ["stat_date"], ["mid"], within=within)
        assert rows(spark, target) == [(D1, 2, 9), (D1, 3, 1), (D3, 2, 1)]
    storage.replace_slices(spark, spark.createDataFrame([], SCHEMA), target, ["stat_date"], ["mid"], within=within)
    assert len(rows(spark, target)) == 3


def test_backfill_with_larger_slices_stores_each_row_once(spark):
    source = spark.range(400).selectExpr("id", "date_add(DATE'2024-01-01', cast(id % 100 as int)) AS day")
    target = run_folder(spark, "backfill")
    assert sync.backfill(spark, source, target, "day", 50).count() > sync.backfill(spark, source, target, "day", 190).count()
    assert spark.read.parquet(target).count() == 400


def unreadable(target, day):
    """Put a file that no reader accepts, made up for the test, into a day's folder."""
    os.makedirs(f"{target}/stat_date={day}")
    with open(f"{target}/stat_date={day}/part-0.parquet", "w") as file:
        file.write("not a table")


@pytest.mark.parametrize("within", [None, (D1, D2)])
def test_replacing_days_leaves_other_days_unread(spark, within):
    target = run_folder(spark, "pruned")
    spark.createDataFrame([(D1, 2, 1), (D1, 3, 1), (D2, 2, 1)], SCHEMA).write.partitionBy("stat_date").parquet(target)
    unreadable(target, D3)
    condition = within and F.col("stat_date").between(*map(F.lit, within))
    storage.replace_slices(spark, spark.createDataFrame([(D1, 2, 9)], SCHEMA), target, ["stat_date"], ["mid"], within=condition)
    stored = spark.read.schema(SCHEMA).parquet(target).where(F.col("stat_date") < F.lit(D3))
    assert sorted(map(tuple, stored.select("stat_date", "mid", "v").collect())) == [
        (D1, 2, 9), (D1, 3, 1), *([] if within else [(D2, 2, 1)])]


def test_staged_overwrite_replaces_all_slices(spark):
    target = run_folder(spark, "staged-slices")
    for kept in ([(D1, 2, 1), (D2, 2, 1)], [(D2, 3, 5), (D3, 3, 5)], []):
        storage.staged_overwrite(spark, spark.createDataFrame(kept, SCHEMA), target, ["stat_date"])
        assert rows(spark, target) == kept
    assert [name for name in os.listdir(os.path.dirname(target)) if "staged-slices" in name] == [os.path.basename(target)]


def test_slices_of_a_table_with_fewer_rows_than_days():
    bounds = sync.slice_bounds(10, dt.date(2024, 1, 1), dt.date(2024, 12, 31), 2)
    assert bounds[0][0] == dt.date(2024, 1, 1) and bounds[-1][1] == dt.date(2025, 1, 1)
    assert all(a[1] == b[0] for a, b in zip(bounds, bounds[1:]))


def test_sync_modes(spark):
    source = spark.createDataFrame([(D1, 2, 1), (D2, 2, 2), (D2, 3, 3)], SCHEMA)
    target, columns = run_folder(spark, "synced"), ["stat_date", "mid", "v"]

    def sync_rows(mode, where=None):
        result = sync.sync_table(spark, source, target, columns, columns, mode, where, where)
        return result.status, rows(spark, target)
    everything = [(D1, 2, 1), (D2, 2, 2), (D2, 3, 3)]
    assert sync_rows("truncate") == ("ok", everything)
    assert sync_rows("truncate", "mid = 3") == ("ok", [(D2, 3, 3)])
    assert sync_rows("append", "mid = 2") == ("ok", everything)
    assert sync_rows("delete", "mid = 2") == ("ok", everything)
    assert sync_rows("truncate", "mid = 9") == ("skipped", everything)
