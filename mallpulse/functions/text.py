"""Text cleaners as column expressions (JVM-side, no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, written as one regex class usable by Java regex and RE2:
# tab..carriage return, file/group/record/unit separators, space, NEL, no-break
# space, ogham space, en quad..hair space, line and paragraph separators,
# narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE_CLASS = (
    r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)


def strip_text(c: Column) -> Column:
    """Leading and trailing Unicode white space removed; NULL becomes ''."""
    pattern = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
    return F.regexp_replace(F.coalesce(c, F.lit("")), pattern, "")


def remove_space(c: Column) -> Column:
    """Every Unicode white-space character removed; NULL becomes ''."""
    return F.regexp_replace(F.coalesce(c, F.lit("")), f"{WHITESPACE_CLASS}+", "")


def collapse_space(c: Column) -> Column:
    """Stripped, with each inner run of white space replaced by one ASCII space."""
    return F.regexp_replace(strip_text(c), f"{WHITESPACE_CLASS}+", " ")


def unique_tokens(c: Column, sep: str = ",") -> Column:
    """Items of a ``sep`` list trimmed, de-duplicated, sorted by code point and re-joined."""
    items = F.transform(F.split(c, sep), strip_text)
    return F.array_join(F.array_sort(F.array_distinct(items)), sep)


def register_sql_functions(spark) -> list[str]:
    """Register the cleaners as SQL functions (``strip_text``, ``remove_space``, ``collapse_space``,
    ``unique_tokens``), defined by SQL expressions so they run in the JVM like built-ins."""
    ws = WHITESPACE_CLASS.replace("\\", "\\\\")
    strip = f"regexp_replace(coalesce(s, ''), '^{ws}+|{ws}+$', '')"
    bodies = {
        "strip_text": strip,
        "remove_space": f"regexp_replace(coalesce(s, ''), '{ws}+', '')",
        "collapse_space": f"regexp_replace({strip}, '{ws}+', ' ')",
        "unique_tokens": (f"array_join(array_sort(array_distinct(transform(split(s, ','), "
                          f"t -> regexp_replace(coalesce(t, ''), '^{ws}+|{ws}+$', '')))), ',')"),
    }
    for name, body in bodies.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING RETURN {body}")
    return list(bodies)
