"""Cross-system identifier audit.

Identifiers (person names, phones, plates, ID numbers, bank accounts and
organisation names) are collected from every system's columns into one long
table of occurrences ``(type, field_value, system_type, field_name)``, then
counted per system and across systems. One collector serves all six types;
each type is a list of sources plus its two filters.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mallpulse.functions.text import strip_text

PROVINCE_PREFIX = "沪"


@dataclasses.dataclass(frozen=True)
class AuditSpec:
    """One identifier type: its sources ``(system, table, column)`` and filters."""

    type: int
    sources: tuple[tuple[str, str, str], ...]
    above: str  # first test: raw value greater than this text (numbers: greater than 0)
    min_length: int  # second test: stripped value longer than this
    length_in_bytes: bool = False
    prefix_plain_plates: bool = False


SPECS = {
    "person_names": AuditSpec(1, (("A", "members", "name"), ("D", "staff", "name"),
                                  ("E", "invite_log", "nickname"), ("F", "contacts", "name")),
                              "Z", 3, length_in_bytes=True),
    "phones": AuditSpec(2, (("A", "members", "gid"), ("D", "staff", "mobile"), ("E", "invite_log", "aid"),
                            ("E", "invite_log", "gid"), ("G", "shop_agents", "phone"), ("H", "shop_orders", "gid")),
                        "", 7),
    "plates": AuditSpec(3, (("A", "members", "plate_no"),), "", 1, prefix_plain_plates=True),
    "id_cards": AuditSpec(4, (("A", "members", "id_card"),), "", 1),
    "bank_accounts": AuditSpec(5, (("C", "shop_contracts", "bank_account"),), "", 1),
    "org_names": AuditSpec(6, (("B", "shops", "sname"), ("C", "shop_contracts", "brand_name"),
                               ("C", "shop_contracts", "company_name")), "Z", 1),
}

OCCURRENCE_SCHEMA = "type int, field_value string, system_type string, field_name string"


def _first_test(df: DataFrame, column: str, above: str) -> Column:
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.StringType):
        return F.col(column) > F.lit(above)
    return F.col(column) > F.lit(0)


def _tagged_tables(specs, table: Callable[[str], DataFrame]) -> list[tuple[DataFrame, bool, bool]]:
    """Per source table, one scan tagged and exploded into raw candidate occurrences.

    Each row becomes one entry per audited column of that table that passes
    its first test: ``(type, raw, system_type, field_name, once)``, where
    ``once`` marks a column of a multi-column system (its values count once).
    Returns ``(entries, all_once, none_once)`` per table.
    """
    by_table: dict[str, list[tuple[AuditSpec, str, str, bool]]] = {}
    for spec in specs:
        columns_per_system: dict[str, int] = {}
        for system, _, _ in spec.sources:
            columns_per_system[system] = columns_per_system.get(system, 0) + 1
        for system, tname, column in spec.sources:
            by_table.setdefault(tname, []).append((spec, system, column, columns_per_system[system] > 1))
    out = []
    for tname, entries in by_table.items():
        src = table(tname)
        tags = [
            F.when(_first_test(src, column, spec.above), F.struct(
                F.lit(spec.type).alias("type"), F.col(column).cast("string").alias("raw"),
                F.lit(system).alias("system_type"), F.lit(f"{tname}.{column}").alias("field_name"),
                F.lit(once).alias("once"),
            ))
            for spec, system, column, once in entries
        ]
        tagged = src.select(F.explode(F.array(*tags)).alias("o")).where(F.col("o").isNotNull()).select("o.*")
        flags = [once for _, _, _, once in entries]
        out.append((tagged, all(flags), not any(flags)))
    return out


def _field_value(specs) -> tuple[Column, Column]:
    """The cleaned value (plates prefixed where needed) and the per-type length test."""
    value = F.col("raw")
    for spec in specs:
        if spec.prefix_plain_plates:
            is_type = F.col("type") == spec.type
            value = F.when(is_type & value.rlike("^[A-Za-z0-9]"), F.concat(F.lit(PROVINCE_PREFIX), value)).otherwise(
                value)
    stripped = strip_text(value)
    keep = None
    for spec in specs:
        size = F.octet_length(stripped) if spec.length_in_bytes else F.length(stripped)
        test = size > spec.min_length
        keep = F.when(F.col("type") == spec.type, test) if keep is None else keep.when(F.col("type") == spec.type, test)
    return stripped, keep.otherwise(F.lit(False))


def collect_identifiers(spec: AuditSpec, table: Callable[[str], DataFrame]) -> DataFrame:
    """Occurrences of one identifier type from all its sources, one row per occurrence.

    ``table(name)`` returns a source table, read once however many of its
    columns are audited. Systems with several columns count each (value,
    column) once; single-column systems keep every row.
    """
    parts = []
    for tagged, all_once, none_once in _tagged_tables([spec], table):
        if all_once:
            parts.append(tagged.distinct())
        elif none_once:
            parts.append(tagged)
        else:
            parts.append(tagged.where(F.col("once")).distinct().unionByName(tagged.where(~F.col("once"))))
    occ = parts[0]
    for p in parts[1:]:
        occ = occ.unionByName(p)
    value, keep = _field_value([spec])
    return occ.select("type", value.alias("field_value"), "system_type", "field_name").where(keep)


def collect_all_identifiers(specs, table: Callable[[str], DataFrame]) -> DataFrame:
    """Counted occurrences of every type, reading each source table once.

    Equal raw values of a column are counted in one aggregate (combined
    map-side, so a value repeated in a third of a table is summed before the
    shuffle); a column of a multi-column system counts each value once. The
    result has the occurrence columns plus ``occurrences``, the number of
    rows each stands for.
    """
    parts = [tagged for tagged, _, _ in _tagged_tables(specs, table)]
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    counted = tagged.groupBy("type", "raw", "system_type", "field_name", "once").agg(F.count(F.lit(1)).alias("n"))
    value, keep = _field_value(specs)
    return counted.select(
        "type", value.alias("field_value"), "system_type", "field_name",
        F.when(F.col("once"), F.lit(1).cast("bigint")).otherwise(F.col("n")).alias("occurrences"),
    ).where(keep)


def with_run_time(df: DataFrame) -> DataFrame:
    return df.withColumn("ctime", F.localtimestamp())


def identifier_by_system(occurrences: DataFrame) -> DataFrame:
    """Per type, value and system: occurrence count and the sorted distinct column labels.

    Takes one row per occurrence, or counted occurrences from
    ``collect_all_identifiers`` (an ``occurrences`` column).
    """
    n = F.sum("occurrences") if "occurrences" in occurrences.columns else F.count(F.lit(1))
    return occurrences.groupBy("type", "field_value", "system_type").agg(
        n.alias("fields"),
        F.array_join(F.array_sort(F.collect_set("field_name")), ",").alias("field_name"),
    )


def identifier_across_systems(by_system: DataFrame) -> DataFrame:
    """Per type and value: number and letters of the systems, total occurrences, all labels.

    Re-aggregates the per-system counts, so the raw occurrences are shuffled once.
    """
    return by_system.groupBy("type", "field_value").agg(
        F.count(F.lit(1)).alias("systems"),
        F.sum("fields").alias("fields"),
        F.array_join(F.array_sort(F.collect_list("system_type")), "").alias("system_type"),
        F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.split("field_name", ","))))), ",")
        .alias("field_name"),
    )
