"""Column expressions shared by the jobs; all JVM-side built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, as Python's str.strip() sees it (full-width space included).
_WS = r"[\s\u3000\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\x1c-\x1f\x85]"


def strip(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, rf"(?U)^{_WS}+|{_WS}+$", "")


def is_blank(col: Column) -> Column:
    return col.isNull() | (strip(col) == F.lit(""))


def round_half_up(col: Column, digits: int = 0) -> Column:
    """Round halves away from zero (Spark's ``round`` does this on decimals and doubles)."""
    return F.round(col, digits).cast("double")


def round_half_even(col: Column, digits: int = 0) -> Column:
    return F.bround(col, digits).cast("double")


def date_from_run_id(col: Column) -> Column:
    """The crawl date written as YYYYMMDD inside a run id such as ``sale-20240301-p00``."""
    return F.to_date(F.regexp_extract(col, r"(\d{8})", 1), "yyyyMMdd")


def starts_with(col: Column, prefix: Column) -> Column:
    return F.substring(col, 1, F.length(prefix)) == prefix


def whole_json(text: Column) -> Column:
    """A text as JSON value, NULL unless all of it is one.

    Spark's parser ignores what follows the first value. Text behind a value could pass
    inside brackets by closing them, and inside braces by closing those, but not in both.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    one = F.try_variant_get(listed, "$[1]", "variant").isNull() & named.isNotNull()
    return F.when(one, F.try_variant_get(listed, "$[0]", "variant"))
