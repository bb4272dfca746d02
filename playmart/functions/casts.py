"""Casts applied when text input is loaded into typed columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.functions.util import as_col


def user_id_int(c="userId") -> Column:
    """The app's text user id as an integer; ``""`` (logged out) and missing become null."""
    return F.nullif(as_col(c), F.lit("")).try_cast("int")


def cast_fields(types: dict[str, str]) -> list[Column]:
    """Lenient casts of text columns: ``""`` becomes null, unparsable text becomes null."""
    return [F.nullif(F.col(name), F.lit("")).try_cast(to).alias(name) for name, to in types.items()]


def to_whole_number(c) -> Column:
    """The whole-number part of a double, the fraction dropped (not rounded)."""
    return as_col(c).try_cast("long")


def truncate_to_width(c, width_bytes: int) -> Column:
    """Cut text to at most ``width_bytes`` bytes of UTF-8 without splitting a character.

    A UTF-8 character takes at most four bytes, so one of the prefixes of
    ``width_bytes`` down to ``width_bytes - 3`` bytes ends on a character
    boundary; the longest valid one is kept.
    """
    c = as_col(c)
    raw = F.encode(c, "UTF-8")
    cuts = [F.try_validate_utf8(F.substring(raw, 1, n).cast("string")) for n in range(width_bytes, width_bytes - 4, -1)]
    return F.when(F.octet_length(c) <= width_bytes, c).otherwise(F.coalesce(*cuts))
