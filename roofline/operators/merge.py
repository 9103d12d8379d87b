"""Keyed merges for applying one crawl run to stored tables: ``(old, changes) → new``.

Plain Parquet has no MERGE or UPDATE, so each merge reduces the changes to one row
per key, full-outer-joins them to the old table on the key, and picks each column
by policy. The result is written to a new folder; the old one is never
overwritten while a plan reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roofline.operators import ingest as ing


def upsert_listings(old: DataFrame | None, run_rows: DataFrame, run_date: Column, kind: ing.Kind) -> DataFrame:
    """Apply one run's valid rows to the listing table.

    New houses get first and last seen = the run date. Known houses have every
    attribute replaced by the run's last arrival, ``last_seen_date`` advanced and
    status set to 1; ``first_seen_date`` is kept. Status of unseen houses is left to
    :func:`settle_lifecycle`.
    """
    extra = ["update_time"] if "update_time" in run_rows.columns else []
    latest = run_rows.groupBy("house_id").agg(
        F.max_by(F.struct(*kind.attr_cols, *extra), "seq").alias("_a")
    ).select("house_id", "_a.*")
    if extra:
        latest = latest.withColumn("last_update_date", F.coalesce("update_time", run_date)).drop("update_time")
    new = latest.withColumns({
        "first_seen_date": run_date, "last_seen_date": run_date, "status": F.lit(1),
    })
    if kind is ing.RENT:
        new = new.withColumn("detail_scraped", F.lit(False))
    cols = [c for c in new.columns]
    if old is None:
        return new.select(cols)
    j = old.alias("o").join(new.alias("n"), "house_id", "full_outer")
    seen = F.col("n.status").isNotNull()
    out = []
    for c in cols:
        if c == "house_id":
            out.append(F.col("house_id"))
        elif c == "first_seen_date":
            out.append(F.coalesce(F.col("o.first_seen_date"), F.col("n.first_seen_date")).alias(c))
        elif c == "detail_scraped":
            out.append(F.coalesce(F.col("o.detail_scraped"), F.col("n.detail_scraped")).alias(c))
        else:
            out.append(F.when(seen, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c))
    return j.select(out)


def capture_run_changes(prior: DataFrame | None, run_rows: DataFrame, kind: ing.Kind) -> DataFrame:
    """History rows one run emits, against the baseline taken before the run is applied.

    ``prior`` is the listing table before the run (its statuses settled); a house
    emits when it has no active baseline (new or delisted, so relisted) or its price
    differs exactly from the baseline price.
    """
    last = run_rows.groupBy("house_id").agg(
        F.max_by(F.struct("record_date", *kind.history_cols), "seq").alias("_r")
    ).select("house_id", "_r.*")
    if prior is None:
        return last
    base = prior.where(F.col("status") == 1).select("house_id", F.col(kind.price).alias("_base"))
    return last.join(base, "house_id", "left").where(
        F.col("_base").isNull() | (F.col(kind.price) != F.col("_base"))
    ).drop("_base")


def upsert_history(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """One row per house and day; a later write replaces the values of that day."""
    if old is None:
        return new
    return old.join(new.select("house_id", "record_date"), ["house_id", "record_date"], "left_anti").unionByName(new)


def upsert_snapshots(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """A rerun replaces only the (record_date, region) rows it recomputed."""
    if old is None:
        return new
    return old.join(new.select("record_date", "region"), ["record_date", "region"], "left_anti").unionByName(new)


def settle_lifecycle(listings: DataFrame, seen: DataFrame, outcomes: DataFrame,
                     revive_on_failure: bool = False) -> DataFrame:
    """Settle statuses after a run in the regions it crawled.

    ``outcomes`` has one row per crawled region with ``ok``. Seen houses are active;
    unseen houses of a region whose crawl finished cleanly are delisted; unseen
    houses of a failed or unsignalled region keep their status (or, with
    ``revive_on_failure``, are all reactivated). Other regions are untouched.
    """
    o = outcomes.select(F.coalesce("region", F.lit("")).alias("region"), F.col("ok").alias("_ok"))
    s = seen.select("house_id", F.lit(True).alias("_seen")).distinct()
    j = listings.join(o, "region", "left").join(s, "house_id", "left")
    failed_value = F.lit(1) if revive_on_failure else F.col("status")
    status = (
        F.when(F.col("_seen"), F.lit(1))
        .when(F.col("_ok").isNull(), F.col("status"))
        .when(F.col("_ok"), F.lit(0))
        .otherwise(failed_value)
    )
    return j.select(*[status.alias("status") if c == "status" else F.col(c) for c in listings.columns])
