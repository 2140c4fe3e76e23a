"""Date and time helpers on small rows, also where the session's own zone changes its clocks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mallpulse.functions import dates


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_times_do_not_depend_on_the_session(spark, zone):
    # New York has no 02:30 on 10 March 2024 and has 01:30 twice on 3 November.
    walls = [dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 10, 10, 30), dt.datetime(2024, 11, 3, 1, 30, 5),
             dt.datetime(2024, 11, 3, 13, 30), dt.datetime(1969, 12, 31, 23, 59, 59, 500000)]
    shanghai = dt.timezone(dt.timedelta(hours=8))
    rows = spark.createDataFrame([(w,) for w in [*walls, None]], "t timestamp_ntz")
    epoch = dates.local_to_epoch(F.col("t"))
    got = rows.select(epoch.alias("s"), dates.epoch_to_local(epoch).alias("back"),
                      dates.to_local_time(F.timestamp_seconds(epoch)).alias("local")).collect()
    for wall, r in zip(walls, got):
        assert r.s == int(wall.replace(tzinfo=shanghai).timestamp() // 1)
        assert r.back == r.local == wall.replace(microsecond=0)
    assert tuple(got[-1]) == (None, None, None)


def test_text_helpers(spark):
    rows = spark.createDataFrame([("202411", "8:1:56"), ("202413", "08:01"), ("2024", ""), (None, None)], "ym string, clock string")
    got = rows.select(dates.shift_year_month(F.col("ym"), 3), dates.shift_year_month(F.col("ym"), -11), dates.pad_clock_time(F.col("clock")),
                      dates.parse_time(F.col("ym"), "yyyyMM")).collect()
    assert [r[0] for r in got] == ["202502", "", "", ""] and [r[1] for r in got] == ["202312", "", "", ""]
    assert [r[2] for r in got] == ["08:01:56", "08:01", "00", None]
    assert [r[3] for r in got] == [dt.datetime(2024, 11, 1), None, None, None]
