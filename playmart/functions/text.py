"""Text parsing of free-form event fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.functions.util import as_col

# Client platforms recognised in a user-agent string, checked in this order.
PLATFORMS = ["iPhone", "Android", "Windows", "Macintosh", "Linux"]


def platform_of(user_agent="userAgent") -> Column:
    """The first known platform named in the user agent (case-sensitive), else 'other'."""
    ua = as_col(user_agent)
    expr = F.when(ua.isNull(), F.lit("unknown"))
    for name in PLATFORMS:
        expr = expr.when(ua.contains(name), F.lit(name))
    return expr.otherwise(F.lit("other"))


def strip_space(c) -> Column:
    """Text without leading and trailing white space (any Unicode white space)."""
    return F.regexp_replace(as_col(c), r"(?U)^\s+|\s+$", "")


def region_of(location="location") -> Column:
    """The text after the last comma of a 'City, RG' location, trimmed; the whole trimmed text without a comma."""
    return strip_space(F.substring_index(as_col(location), ",", -1))


# Letters whose simple case folding is another letter than their lower case, and what they fold to.
_FOLDED = "µſͅςϐϑϕϖϰϱϵᲀᲁᲂᲃᲄᲅᲆᲇᲈẛι"
_FOLDS_TO = "μsισβθφπκρεвдосттъѣꙋṡι"


def loose_key(c) -> Column:
    """Text compared loosely: white space trimmed and case folded."""
    return F.translate(F.lower(strip_space(c)), _FOLDED, _FOLDS_TO)
