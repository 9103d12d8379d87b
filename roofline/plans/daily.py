"""The daily run: apply one crawl day to the stored tables, then report from the result.

Stored tables are Parquet folders under one parent. A day reads the previous parent and
writes a new one, with the table of changes last, so a failed day leaves the previous
tables as they were and a day is complete once its ``changes`` can be read.
"""

from __future__ import annotations

import os
import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roofline.operators import ingest as ing
from roofline.operators import merge as mg
from roofline.plans import reports
from roofline.plans.context import Housing
from roofline.session import checkpoint_dir

KINDS = (ing.SALE, ing.RENT)
SNAPSHOTS = {ing.SALE: ing.sale_snapshots, ing.RENT: ing.rent_snapshots}


class StoredHousing(Housing):
    """The shared tables as a daily run stored them."""

    def __init__(self, spark: SparkSession, base_dir: str, folder: str, as_of: Column):
        super().__init__(spark, base_dir)
        self._as_of = as_of
        for kind in KINDS:
            for table in ("listings", "history", "snapshots"):
                name = f"{kind.name}_{table}"
                setattr(self, name, spark.read.parquet(os.path.join(folder, name)))

    @property
    def sale_as_of(self) -> Column:
        return self._as_of


def _inputs(h: Housing, kind: ing.Kind) -> tuple[DataFrame, DataFrame]:
    """A kind's valid observations and its crawl outcomes."""
    return (h.sale_valid, h.sale_outcomes) if kind is ing.SALE else (h.rent_valid, h.rent_outcomes)


def _store(tables: dict[str, DataFrame], kind: ing.Kind, folder: str) -> None:
    for name, table in tables.items():
        table.write.parquet(os.path.join(folder, f"{kind.name}_{name}"))


def store_backfill(spark: SparkSession, base_dir: str, folder: str, before: Column) -> None:
    """Write the tables as all runs before a day leave them."""
    h = Housing(spark, base_dir)
    for kind in KINDS:
        valid, outcomes = _inputs(h, kind)
        valid = valid.where(F.col("record_date") < before)
        ok = ing.ok_run_dates(outcomes.where(F.col("run_date") < before))
        _store({
            "history": ing.history(ing.sightings(valid), ok, kind),
            "snapshots": SNAPSHOTS[kind](valid),
            "listings": ing.listings(valid, ok, kind),
        }, kind, folder)


def changes(before: DataFrame, after: DataFrame, kind: ing.Kind) -> DataFrame:
    """What a day changed, per region of the listing table after it."""
    old = before.select("house_id", F.col("status").alias("was"), F.col(kind.price).alias("old_price"))
    return after.join(old, "house_id", "left").groupBy(F.lit(kind.name).alias("kind"), "region").agg(
        F.count_if(F.col("was").isNull()).alias("new_listings"),
        F.count_if((F.col("was") == 0) & (F.col("status") == 1)).alias("relisted"),
        F.count_if((F.col("was") == 1) & (F.col(kind.price) != F.col("old_price"))).alias("price_changes"),
        F.count_if((F.col("was") == 1) & (F.col("status") == 0)).alias("delisted"),
        F.count_if(F.col("status") == 1).alias("active"),
    )


def apply_day(spark: SparkSession, base_dir: str, stored: str, out: str, as_of: Column) -> DataFrame:
    """Bring the tables in ``stored`` to the end of a day, in the new folder ``out``.

    Writes the day's history rows and snapshots, then the listings with their statuses
    settled, the daily reports under ``brief`` and last the ``changes``, which it returns.
    Applying a day again to its own result changes nothing.
    """
    h = Housing(spark, base_dir)
    changed = []
    for kind in KINDS:
        old = {t: spark.read.parquet(os.path.join(stored, f"{kind.name}_{t}")) for t in ("listings", "history", "snapshots")}
        valid, outcomes = _inputs(h, kind)
        run = valid.where(F.col("record_date") == as_of)
        marked = outcomes.where(F.col("run_date") == as_of).select("region", "ok")
        updated = mg.upsert_listings(old["listings"], run, as_of, kind)
        _store({
            "history": mg.upsert_history(old["history"], mg.capture_run_changes(old["listings"], run, kind)),
            "snapshots": mg.upsert_snapshots(old["snapshots"], SNAPSHOTS[kind](run)),
            "listings": mg.settle_lifecycle(updated, run.select("house_id"), marked),
        }, kind, out)
        after = spark.read.parquet(os.path.join(out, f"{kind.name}_listings"))
        changed.append(changes(old["listings"], after, kind))
    builders = reports.report_builders(StoredHousing(spark, base_dir, out, as_of))
    reports.run_report_set(spark, base_dir, reports.DAILY_SET, os.path.join(out, "brief"), builders)
    path = os.path.join(out, "changes")
    changed[0].unionByName(changed[1]).write.parquet(path)
    return spark.read.parquet(path)


def daily_update(spark: SparkSession, base_dir: str, as_of: date | None = None, stored: str | None = None,
                 out: str | None = None) -> DataFrame:
    """Apply the latest crawl day (or ``as_of``) and count what changed per kind and district.

    Without ``stored``, the tables before that day are first built from the earlier runs.
    Without ``out``, the new tables go to the session's checkpoint folder.
    """
    if as_of is None:
        h = Housing(spark, base_dir)
        days = h.sale_valid.select("record_date").unionByName(h.rent_valid.select("record_date"))
        as_of = days.agg(F.max("record_date")).first()[0]
    day = F.lit(as_of).cast("date")
    folder = os.path.join(checkpoint_dir(spark), "daily", uuid.uuid4().hex)
    if stored is None:
        stored = os.path.join(folder, "before")
        store_backfill(spark, base_dir, stored, day)
    return apply_day(spark, base_dir, stored, out or os.path.join(folder, "after"), day)
