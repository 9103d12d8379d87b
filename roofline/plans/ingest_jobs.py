"""Ingest jobs: each takes (spark, data folder) and returns its result DataFrame.

``write_*`` functions run the same plans and store their tables under an output
folder, one sub-folder per table, overwriting only what they produce, so a rerun
on the same input leaves every table unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roofline.operators import ingest as ing
from roofline.plans.context import Housing
from roofline.schemas import RENT_OBSERVATIONS


def normalize_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid sale observations with defaults filled (dropped rows go to the quarantine)."""
    return Housing(spark, base_dir).sale_valid


def quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale observations rejected by validation, with the reason."""
    return Housing(spark, base_dir).sale_quarantine


def dedup_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last arrival of each house within each sale run."""
    return Housing(spark, base_dir).sale_sightings.select(
        "run_id", "seq", "record_date", "house_id", "title", "region", "community",
        "community_id", "area", "price", "unit_price",
    )


def sale_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current sale-listing table after replaying every daily run."""
    return Housing(spark, base_dir).sale_listings


def sale_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change-only sale price history."""
    return Housing(spark, base_dir).sale_history


def sale_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily per-district sale snapshot with exact medians."""
    return Housing(spark, base_dir).sale_snapshots


def rent_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rental table after replaying every daily rent run."""
    return Housing(spark, base_dir).rent_listings


def rent_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change-only rent history."""
    return Housing(spark, base_dir).rent_history


def rent_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily per-district rent snapshot over whole-flat lets."""
    return Housing(spark, base_dir).rent_snapshots


def capture_changes(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """History rows emitted by the run on the report date, with baseline price and reason."""
    h = Housing(spark, base_dir)
    as_of_col = F.lit(as_of).cast("date") if as_of is not None else h.sale_as_of
    # only the houses seen that day, up to that day
    seen = h.sale_valid.where(F.col("record_date") == as_of_col).select("house_id")
    valid = h.sale_valid.where(F.col("record_date") <= as_of_col).join(seen, "house_id", "left_semi")
    rows = ing.sightings_with_previous(ing.price_sightings(valid, ing.SALE), h.sale_ok_dates, ing.SALE)
    return rows.where((F.col("record_date") == as_of_col) & F.col("reason").isNotNull()).select(
        "house_id", "record_date", "price", "unit_price",
        F.when(F.col("reason") == "changed", F.col("prev_price")).alias("previous_price"),
        "reason",
    )


def latest_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Baseline price per active sale listing."""
    h = Housing(spark, base_dir)
    listings = ing.listings(h.sale_valid, h.sale_ok_dates, ing.SALE, ("region", "price"))
    history = ing.history(ing.price_sightings(h.sale_valid, ing.SALE), h.sale_ok_dates, ing.SALE)
    return ing.latest_prices(listings, history, ing.SALE)


def table_scan(
    spark: SparkSession, base_dir: str, region: str = "", status: int | None = None,
    house_id: str | None = None,
) -> DataFrame:
    """Read the sale-listing table with optional district, status and id filters.

    A house is looked up among the observations, before anything is grouped; district and
    status are known only for the finished row.
    """
    h = Housing(spark, base_dir)
    rows = h.sale_valid if house_id is None else h.sale_valid.where(F.col("house_id") == house_id)
    shown = ("title", "region", "biz_circle", "community", "layout", "area", "price", "unit_price")
    df = ing.listings(rows, h.sale_ok_dates, ing.SALE, shown)
    if region:
        df = df.where(F.col("region") == region)
    if status is not None:
        df = df.where(F.col("status") == status)
    return df.select("house_id", *shown, "first_seen_date", "last_seen_date", "status")


def approx_snapshot_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate daily median sale unit price per district (bounded memory per group)."""
    return ing.approx_snapshot_median(Housing(spark, base_dir).sale_valid)


def approx_active_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct houses seen per sale run and district."""
    return ing.approx_active_listings(Housing(spark, base_dir).sale_valid)


# The rental table's current columns; the last two came later, with these defaults.
RENTAL_TABLE = T.StructType([
    *[f for f in RENT_OBSERVATIONS.fields if f.name not in ("run_id", "seq", "observed_at", "record_date")],
    T.StructField("first_seen_date", T.DateType()),
    T.StructField("last_seen_date", T.DateType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("detail_scraped", T.BooleanType()),
    T.StructField("detail_scraped_at", T.TimestampNTZType()),
])
RENTAL_DEFAULTS = {"detail_scraped": False}


def read_versions(
    spark: SparkSession, folders: list[str], current: T.StructType = RENTAL_TABLE, defaults: dict[str, object] = RENTAL_DEFAULTS
) -> DataFrame:
    """A table whose folders were stored under different versions of its schema, as the current one.

    One scan reads all files by the current schema: a column that a file doesn't have is NULL
    there, and one that is no longer used isn't read. NULLs take the column's default.
    Filters still reach the files.
    """
    return spark.read.schema(current).parquet(*folders).fillna(defaults)


def _write(df: DataFrame, out_dir: str, name: str, partition_by: str | None = None) -> str:
    path = os.path.join(out_dir, name)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    return path


def write_sale_ingest(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Run the sale ingest and store its tables: history and snapshots, then listings.

    Listings carry the settled statuses, so they are written last: a failure before
    that point leaves the previous listing table in place.
    """
    h = Housing(spark, base_dir)
    return {
        "quarantine": _write(h.sale_quarantine, out_dir, "sale_quarantine"),
        "history": _write(h.sale_history, out_dir, "price_history"),
        "snapshots": _write(h.sale_snapshots, out_dir, "district_snapshots"),
        "listings": _write(h.sale_listings, out_dir, "property_details"),
    }


def write_rent_ingest(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Run the rent ingest and store its tables, listings last."""
    h = Housing(spark, base_dir)
    return {
        "history": _write(h.rent_history, out_dir, "rent_history"),
        "snapshots": _write(h.rent_snapshots, out_dir, "district_rent_snapshots"),
        "listings": _write(h.rent_listings, out_dir, "rental_details"),
    }
