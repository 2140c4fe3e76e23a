"""Explicit schemas of the warehouse tables and a reader that applies them.

Reading with a declared schema keeps types stable across files (money stays
``decimal(12,2)``, order numbers ``decimal(38,0)``) and lets Parquet prune
columns and push filters without schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
ORDER_NO = T.DecimalType(38, 0)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FEE = T.StructType(
    [
        T.StructField("fee_type", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("paid_acc", MONEY),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_no", ORDER_NO), ("mid", T.LongType()), ("sid", T.LongType()), ("gid", T.LongType()),
        ("trade_date", T.DateType()), ("order_hour", T.IntegerType()), ("status", T.IntegerType()),
        ("order_type", T.IntegerType()), ("biz_type", T.IntegerType()), ("origin_amount", MONEY),
        ("pay_amount", MONEY), ("allowance", MONEY), ("score_amount", MONEY), ("ecard_amount", MONEY),
        ("prm_category_1", T.LongType()), ("prm_category_2", T.LongType()), ("send_status", T.IntegerType()),
        ("ctime", T.TimestampNTZType()), ("mtime", T.TimestampNTZType()),
    ),
    "payments": _schema(
        ("pay_id", T.LongType()), ("mid", T.LongType()), ("order_no", ORDER_NO), ("pay_type", T.IntegerType()),
        ("kind", T.StringType()), ("sales_date", T.DateType()), ("status", T.IntegerType()),
        ("pay_amount", MONEY), ("ctime", T.TimestampNTZType()),
    ),
    "shops": _schema(
        ("sid", T.LongType()), ("mid", T.LongType()), ("sname", T.StringType()), ("ext_id", T.StringType()),
        ("is_online", T.BooleanType()), ("area", MONEY), ("prm_category_1", T.LongType()),
        ("prm_category_2", T.LongType()),
    ),
    "shop_contracts": _schema(
        ("contract_no", T.StringType()), ("ext_id", T.StringType()), ("contract_kind", T.IntegerType()),
        ("brand_name", T.StringType()), ("area", MONEY), ("beg_date", T.DateType()), ("end_date", T.DateType()),
        ("status", T.IntegerType()), ("fees", T.ArrayType(FEE)), ("bank_account", T.StringType()),
        ("company_name", T.StringType()),
    ),
    "shop_feedback": _schema(
        ("feedback_id", T.LongType()), ("mid", T.LongType()), ("sid", T.LongType()), ("contract_no", T.StringType()),
        ("kind", T.StringType()), ("comment_score", T.IntegerType()), ("content", T.StringType()),
        ("ctime", T.TimestampNTZType()),
    ),
    "members": _schema(
        ("member_id", T.LongType()), ("mid", T.LongType()), ("gid", T.LongType()), ("name", T.StringType()),
        ("grade_code", T.IntegerType()), ("point", T.LongType()), ("union_id", T.StringType()),
        ("worker", T.IntegerType()), ("plate_no", T.StringType()), ("id_card", T.StringType()),
        ("ctime", T.TimestampNTZType()),
    ),
    "departments": _schema(
        ("id", T.LongType()), ("name", T.StringType()), ("parentid", T.LongType()), ("mid", T.LongType()),
    ),
    "staff": _schema(
        ("userid", T.StringType()), ("mid", T.LongType()), ("name", T.StringType()), ("mobile", T.StringType()),
        ("position", T.StringType()), ("gender", T.ShortType()), ("email", T.StringType()),
        ("main_department", T.LongType()),
    ),
    "shop_agents": _schema(
        ("sid", T.LongType()), ("phone", T.StringType()), ("status", T.IntegerType()),
        ("mtime", T.TimestampNTZType()),
    ),
    "invite_log": _schema(
        ("log_id", T.LongType()), ("mid", T.LongType()), ("sid", T.LongType()), ("gid", T.LongType()),
        ("aid", T.StringType()), ("order_no", ORDER_NO), ("status", T.IntegerType()), ("err_msg", T.StringType()),
        ("nickname", T.StringType()), ("ctime", T.TimestampNTZType()),
    ),
    "contacts": _schema(
        ("link_id", T.LongType()), ("mid", T.LongType()), ("userid", T.StringType()), ("unionid", T.StringType()),
        ("name", T.StringType()), ("add_way", T.IntegerType()), ("chat_id", T.StringType()),
        ("chat_owner", T.StringType()), ("ctime", T.TimestampNTZType()),
    ),
    "listing_pages": _schema(
        ("page_id", T.LongType()), ("city", T.StringType()), ("page_kind", T.StringType()), ("url", T.StringType()),
        ("fetched_at", T.TimestampNTZType()), ("html", T.StringType()),
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one warehouse table from ``base_dir`` under its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, base_dir).shop_orders`` reads that table."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
