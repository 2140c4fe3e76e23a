import os
import tempfile

import pytest
from compare import assert_same, duck
from pyspark.sql import functions as F

from mallpulse.plans import streams


def test_daily_rollup_stream(spark, sf001):
    got = streams.stream_daily_rollup(spark, sf001)
    assert_same(got, duck(streams.STREAM_DAILY_ROLLUP_SQL, sf001))


@pytest.fixture(scope="module")
def feed_in_files(spark, sf001):
    """The warehouse with its order feed stored as a folder of several files."""
    folder = tempfile.mkdtemp(prefix="run-")
    for name in ("shop_agents", "staff", "members", "contacts", "invite_log"):
        os.symlink(f"{sf001}/{name}.parquet", f"{folder}/{name}.parquet")
    spark.read.parquet(f"{sf001}/shop_orders.parquet").repartition(3).write.parquet(f"{folder}/shop_orders.parquet")
    return os.path.abspath(folder)


def test_daily_rollup_of_a_feed_in_several_files(spark, sf001, feed_in_files):
    got = streams.stream_daily_rollup(spark, feed_in_files)
    assert_same(got, duck(streams.STREAM_DAILY_ROLLUP_SQL, sf001))


def test_decisions_on_a_feed_in_several_files(spark, sf001, feed_in_files):
    got = streams.stream_once_per_day(spark, feed_in_files)
    assert_same(got.select("aid", "gid", "day"), duck(streams.STREAM_ONCE_PER_DAY_KEYS_SQL, sf001))
    assert streams.outreach_stream_job(spark, feed_in_files).count() > 0


def test_once_per_day_keys(spark, sf001):
    got = streams.stream_once_per_day(spark, sf001)
    assert got.count() == got.select("aid", "gid", "day").distinct().count()
    assert_same(got.select("aid", "gid", "day"), duck(streams.STREAM_ONCE_PER_DAY_KEYS_SQL, sf001))


def test_outreach_stream(spark, sf001):
    got = streams.outreach_stream_job(spark, sf001)
    n = got.count()
    assert n > 0 and n == got.select("mid", "sid", "gid", "aid").distinct().count()
    assert got.where((F.hour("release_at") < 9) | (F.hour("release_at") >= 21)).count() == 0


def test_daily_rollup_resumes_as_files_arrive(spark, sf001):
    import os

    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    from mallpulse.session import run_folder
    from mallpulse.streaming import orders as streaming

    feed = pq.read_table(os.path.join(sf001, "shop_orders.parquet"))
    ctimes = feed.column("ctime")
    middle = pc.min(ctimes).as_py() + (pc.max(ctimes).as_py() - pc.min(ctimes).as_py()) / 2
    early = pc.less(ctimes, middle)
    folder = run_folder(spark, "stream-arrivals")
    inbox, sink, checkpoint = f"{folder}/inbox", f"{folder}/sink", f"{folder}/checkpoint"
    os.makedirs(inbox)
    pq.write_table(feed.filter(early), f"{inbox}/a.parquet")
    streaming.run_daily_rollup(spark, inbox, sink, checkpoint)
    first = spark.read.parquet(sink).count()
    pq.write_table(feed.filter(pc.invert(early)), f"{inbox}/b.parquet")
    streaming.run_daily_rollup(spark, inbox, sink, checkpoint)
    got = spark.read.parquet(sink).select("mid", "day", "orders", "origin_amount")
    assert 0 < first < got.count()
    assert_same(got, duck(streams.STREAM_DAILY_ROLLUP_SQL, sf001))


def test_one_decision_a_day_over_several_files(spark, sf0001):
    from mallpulse.session import run_folder
    from mallpulse.sources.tables import Tables
    from mallpulse.streaming import orders as streaming

    tables = Tables(spark, sf0001)
    agents = tables.shop_agents.where("status = 1").select("sid").distinct()
    day = tables.shop_orders.where("gid IS NOT NULL").join(agents, "sid", "left_semi").select(*tables.shop_orders.columns).limit(40)
    # Made up for the test: the same customers order again later that day, and a few order for the first time.
    morning = day.withColumn("send_status", F.lit(0)).withColumn("ctime", F.expr("TIMESTAMP_NTZ'2024-12-30 10:00:00'")).checkpoint()
    noon = morning.withColumn("ctime", F.expr("TIMESTAMP_NTZ'2024-12-30 13:00:00'")).withColumn("order_no", F.col("order_no") + 1)
    new = morning.limit(3).withColumn("gid", F.col("gid") + 900000000).withColumn("ctime", F.expr("TIMESTAMP_NTZ'2024-12-30 14:00:00'"))
    folder = run_folder(spark, "stream-decisions")
    used = {n: getattr(tables, n) for n in ("shop_agents", "staff", "members", "contacts", "invite_log")}
    counts = []
    for arrived in (morning, noon.unionByName(new), None):
        if arrived is not None:
            arrived.coalesce(1).write.mode("append").parquet(f"{folder}/inbox")
        streaming.run_outreach_decisions(spark, f"{folder}/inbox", used, f"{folder}/decisions", f"{folder}/outcomes", f"{folder}/checkpoint")
        made = spark.read.parquet(f"{folder}/decisions")
        counts.append(made.count())
        assert counts[-1] == made.select("aid", "gid", "day").distinct().count()
    assert counts[0] < counts[1] == counts[2]
    assert made.select("gid").distinct().count() == morning.unionByName(new).select("gid").distinct().count()


def test_a_batch_reads_recent_decisions_only(spark, sf0001):
    import os

    from mallpulse.session import run_folder
    from mallpulse.sources.tables import Tables
    from mallpulse.streaming import orders as streaming

    tables = Tables(spark, sf0001)
    folder = run_folder(spark, "stream-recent")
    tables.shop_orders.where("trade_date >= DATE'2024-12-20'").coalesce(1).write.parquet(f"{folder}/inbox")
    # A file that no reader accepts, made up for the test, as the decisions of a day long past.
    os.makedirs(f"{folder}/decisions/day=2024-01-05/batch_id=0")
    with open(f"{folder}/decisions/day=2024-01-05/batch_id=0/part-0.parquet", "w") as file:
        file.write("not a table")
    used = {n: getattr(tables, n) for n in ("shop_agents", "staff", "members", "contacts", "invite_log")}
    streaming.run_outreach_decisions(spark, f"{folder}/inbox", used, f"{folder}/decisions", f"{folder}/outcomes", f"{folder}/checkpoint")
    assert spark.read.parquet(f"{folder}/outcomes").count() > 0


def test_once_per_day_over_two_files_of_one_day(spark, sf0001):
    from mallpulse.session import run_folder
    from mallpulse.sources.tables import Tables
    from mallpulse.streaming import orders as streaming

    tables = Tables(spark, sf0001)
    agents = tables.shop_agents.where("status = 1").select("sid").distinct()
    some = tables.shop_orders.where("gid IS NOT NULL").join(agents, "sid", "left_semi").select(*tables.shop_orders.columns).limit(20)
    # Made up for the test: all order in the morning, and again at noon in another file.
    morning = some.withColumn("send_status", F.lit(0)).withColumn("ctime", F.expr("TIMESTAMP_NTZ'2024-12-30 10:00:00'")).checkpoint()
    noon = morning.withColumn("ctime", F.expr("TIMESTAMP_NTZ'2024-12-30 13:00:00'"))
    folder = run_folder(spark, "stream-same-day")
    counts = []
    for arrived in (morning, noon):
        arrived.coalesce(1).write.mode("append").parquet(f"{folder}/inbox")
        streaming.run_once_per_day(spark, f"{folder}/inbox", tables.shop_agents, f"{folder}/sink", f"{folder}/checkpoint")
        counts.append(spark.read.parquet(f"{folder}/sink").select("aid", "gid", "day", "sid").count())
    assert counts[0] == counts[1] > 0
