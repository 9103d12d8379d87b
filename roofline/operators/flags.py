"""Bulk updates of single columns by key, kept as a log of changes.

A log row says that one column of one row took a value at a time. Logs of any origin can be
united; folding keeps the latest value per key and column, so the order of arrival and
repeated deliveries don't matter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def changes(rows: DataFrame, key: list[str], at: Column, **values: Column) -> DataFrame:
    """A log (key, flag, value, changed_at) with one row per key and named column; values are kept as text."""
    flags = F.explode(F.array(*[F.struct(F.lit(c).alias("flag"), v.cast("string").alias("value")) for c, v in values.items()]))
    return rows.select(*key, flags.alias("new"), at.cast("timestamp_ntz").alias("changed_at")).select(*key, "new.*", "changed_at")


def latest(log: DataFrame, key: list[str]) -> DataFrame:
    """The last value of each key and flag, NULL included; of changes at the same time the greatest value counts."""
    order = F.struct("changed_at", "value")
    return log.groupBy(*key, "flag").agg(F.max_by(F.struct("value"), order).alias("last")).select(*key, "flag", "last.value")


def patched(table: DataFrame, key: list[str], *logs: DataFrame) -> DataFrame:
    """``table`` with the latest value of every column that the logs change; unknown keys are ignored.

    A column that is not in the table is an error, not a lost change.
    """
    log = latest(reduce(DataFrame.unionByName, logs), key)
    flags = [r.flag for r in log.select("flag").distinct().collect()]  # column names, so few
    if unknown := set(flags) - set(table.columns):
        raise ValueError(f"no such columns: {sorted(unknown)}")
    wide = log.groupBy(*key).agg(*[F.max(F.when(F.col("flag") == c, F.struct("value"))).alias(f"new_{c}") for c in flags], F.count("*").alias("n"))
    rows = table.join(wide, key, "left")
    kinds = {f.name: f.dataType for f in table.schema}
    new = {c: F.when(F.col(f"new_{c}").isNotNull(), F.col(f"new_{c}.value").cast(kinds[c])).otherwise(F.col(c)) for c in flags}
    return rows.select(*[new.get(c, F.col(c)).alias(c) for c in table.columns])
