"""Identifier audit queries and the job that stores the occurrence tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.functions.text import WHITESPACE_CLASS
from mallpulse.operators import audit
from mallpulse.plans.storage import replace_slices
from mallpulse.session import run_folder
from mallpulse.sources.tables import Tables


def _collect(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return audit.collect_identifiers(audit.SPECS[kind], lambda name: getattr(t, name))


def all_occurrences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counted occurrences of all six types, each source table read once."""
    t = Tables(spark, base_dir)
    return audit.collect_all_identifiers(list(audit.SPECS.values()), lambda name: getattr(t, name))


def audit_person_names(spark, base_dir):
    return audit.with_run_time(_collect(spark, base_dir, "person_names"))


def audit_phones(spark, base_dir):
    return audit.with_run_time(_collect(spark, base_dir, "phones"))


def audit_plates(spark, base_dir):
    return audit.with_run_time(_collect(spark, base_dir, "plates"))


def audit_id_cards(spark, base_dir):
    return audit.with_run_time(_collect(spark, base_dir, "id_cards"))


def audit_bank_accounts(spark, base_dir):
    return audit.with_run_time(_collect(spark, base_dir, "bank_accounts"))


def audit_org_names(spark, base_dir):
    return audit.with_run_time(_collect(spark, base_dir, "org_names"))


def identifier_by_system(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.with_run_time(audit.identifier_by_system(all_occurrences(spark, base_dir)))


def identifier_across_systems(spark: SparkSession, base_dir: str) -> DataFrame:
    return across_systems(audit.identifier_by_system(all_occurrences(spark, base_dir)))


def across_systems(by_system: DataFrame) -> DataFrame:
    """The cross-system table from the per-system one, which may be a stored copy."""
    out = audit.identifier_across_systems(by_system.drop("ctime"))
    return audit.with_run_time(out).select("type", "field_value", "systems", "fields", "system_type",
                                           "field_name", "ctime")


def identifier_audit_job(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Store per-system and cross-system occurrence tables, each partitioned by ``type``.

    The per-system table is written first and the cross-system table is
    computed from it, so the source tables are scanned once. All tasks share in
    writing a large type. A rerun replaces
    the types it computes. Returns the stored cross-system table.
    """
    target = target or run_folder(spark, "identifier_audit")
    by_system = audit.with_run_time(audit.identifier_by_system(all_occurrences(spark, base_dir)))
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    replace_slices(spark, by_system, f"{target}/by_system", ["type"], spread=spread)
    stored = spark.read.schema(by_system.schema).parquet(f"{target}/by_system")
    across = audit.with_run_time(audit.identifier_across_systems(stored.drop("ctime")))
    replace_slices(spark, across, f"{target}/across_systems", ["type"], spread=spread)
    return spark.read.schema(across.schema).parquet(f"{target}/across_systems").select(
        "type", "field_value", "systems", "fields", "system_type", "field_name", "ctime")


def _strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"


def _occurrence_sql(spec: audit.AuditSpec, numeric: set[str]) -> str:
    counts: dict[str, int] = {}
    for system, _, _ in spec.sources:
        counts[system] = counts.get(system, 0) + 1
    parts = []
    for system, table, column in spec.sources:
        test = f"{column} > 0" if f"{table}.{column}" in numeric else f"{column} > '{spec.above}'"
        distinct = "DISTINCT " if counts[system] > 1 else ""
        raw = f"SELECT {distinct}{column}::VARCHAR AS raw FROM {table} WHERE {test}"
        value = "raw"
        if spec.prefix_plain_plates:
            value = f"CASE WHEN regexp_matches(raw, '^[A-Za-z0-9]') THEN '{audit.PROVINCE_PREFIX}' || raw ELSE raw END"
        parts.append(f"SELECT {spec.type} AS type, {_strip_sql(value)} AS field_value, '{system}' AS system_type, "
                     f"'{table}.{column}' AS field_name FROM ({raw})")
    size = "octet_length(encode(field_value))" if spec.length_in_bytes else "length(field_value)"
    return f"SELECT * FROM ({' UNION ALL '.join(parts)}) WHERE {size} > {spec.min_length}"


NUMERIC_COLUMNS = {"members.gid", "invite_log.gid", "shop_orders.gid"}
OCCURRENCES_SQL = {k: _occurrence_sql(s, NUMERIC_COLUMNS) for k, s in audit.SPECS.items()}
ALL_OCCURRENCES_SQL = " UNION ALL ".join(f"({q})" for q in OCCURRENCES_SQL.values())
IDENTIFIER_BY_SYSTEM_SQL = f"""
SELECT type, field_value, system_type, count(*) AS fields,
       array_to_string(list_sort(list(DISTINCT field_name)), ',') AS field_name
FROM ({ALL_OCCURRENCES_SQL}) GROUP BY ALL
"""
IDENTIFIER_ACROSS_SYSTEMS_SQL = f"""
SELECT type, field_value, count(DISTINCT system_type) AS systems, count(*) AS fields,
       array_to_string(list_sort(list(DISTINCT system_type)), '') AS system_type,
       array_to_string(list_sort(list(DISTINCT field_name)), ',') AS field_name
FROM ({ALL_OCCURRENCES_SQL}) GROUP BY ALL
"""
