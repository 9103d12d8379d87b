"""Market report jobs over a data folder, and the daily and weekly report sets."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from roofline.operators import ingest as ing
from roofline.operators import market as mk
from roofline.plans.context import Housing

# What a rent per square metre depends on.
LET = ("area", "rent_price", "rent_type")


def latest_sale_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return mk.latest_sale_snapshot(Housing(spark, base_dir).sale_snapshots)


def latest_rent_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return mk.latest_rent_snapshot(Housing(spark, base_dir).rent_snapshots)


def price_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return Housing(spark, base_dir).sale_changes


def adjustments_today(spark: SparkSession, base_dir: str) -> DataFrame:
    return mk.adjustments_today(Housing(spark, base_dir).sale_changes)


def adjustments_7day(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    h = Housing(spark, base_dir)
    return mk.adjustments_7day(h.sale_changes, h.sale_history, as_of)


def daily_pulse(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    h = Housing(spark, base_dir)
    return mk.daily_pulse(h.sale_changes, h.sale_history, as_of)


def district_wow(spark: SparkSession, base_dir: str) -> DataFrame:
    return mk.district_wow(Housing(spark, base_dir).sale_snapshots)


def rental_wow(spark: SparkSession, base_dir: str) -> DataFrame:
    return mk.rental_wow(Housing(spark, base_dir).rent_snapshots)


def supply_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    h = Housing(spark, base_dir)
    return mk.supply_demand(h.sale_snapshots, h.listed(ing.SALE, "region", reused=True))


def price_drops(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    h = Housing(spark, base_dir)
    return mk.price_drops(h.sale_history, h.sale_listings, mk.as_of_date(h.sale_valid, as_of))


def new_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return mk.new_listings(Housing(spark, base_dir).sale_listings)


def assign_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    return Housing(spark, base_dir).tiers


def tiered_index(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    h = Housing(spark, base_dir)
    return mk.tiered_index(h.tiers, h.sale_history, as_of)


def asof_price_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    return Housing(spark, base_dir).price_panel


def biz_resilience(spark: SparkSession, base_dir: str) -> DataFrame:
    h = Housing(spark, base_dir)
    return mk.biz_resilience(h.price_panel, h.listed(ing.RENT, "region", "biz_circle", *LET))


def yields(h: Housing, group: str) -> DataFrame:
    columns = dict.fromkeys(["region", group])
    return mk.rent_yield(h.listed(ing.SALE, *columns, "unit_price"), h.listed(ing.RENT, *columns, *LET), group)


def rent_yield(spark: SparkSession, base_dir: str, group: str = "region") -> DataFrame:
    h = Housing(spark, base_dir)
    return yields(h, group)


def community_yield(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-estate gross rental yield and price-to-rent ratio (estates with both sale and
    whole-flat rental listings), joining the two markets on the estate id."""
    h = Housing(spark, base_dir)
    return yields(h, "community_id")


def price_cut_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Houses whose asking price was cut at least twice in a row, with the total cut."""
    return mk.price_cut_streaks(Housing(spark, base_dir).sale_changes)


# The daily report set, in the order the brief presents it.
DAILY_SET: tuple[str, ...] = (
    "latest_sale_snapshot", "latest_rent_snapshot", "price_drops", "new_listings",
    "district_wow", "rental_wow", "adjustments_today",
)
# The weekly set adds five deeper reports to the daily ones.
WEEKLY_EXTRA: tuple[str, ...] = (
    "adjustments_7day", "rent_yield", "supply_demand", "tiered_index", "biz_resilience",
)


def report_builders(h: Housing) -> dict[str, Callable[[], DataFrame]]:
    return {
        "latest_sale_snapshot": lambda: mk.latest_sale_snapshot(h.sale_snapshots),
        "latest_rent_snapshot": lambda: mk.latest_rent_snapshot(h.rent_snapshots),
        "price_drops": lambda: mk.price_drops(h.sale_history, h.sale_listings, h.sale_as_of),
        "new_listings": lambda: mk.new_listings(h.sale_listings),
        "district_wow": lambda: mk.district_wow(h.sale_snapshots),
        "rental_wow": lambda: mk.rental_wow(h.rent_snapshots),
        "adjustments_today": lambda: mk.adjustments_today(h.sale_changes),
        "adjustments_7day": lambda: mk.adjustments_7day(h.sale_changes, h.sale_history),
        "rent_yield": lambda: mk.rent_yield(h.sale_listings, h.rent_listings),
        "supply_demand": lambda: mk.supply_demand(h.sale_snapshots, h.sale_listings),
        "tiered_index": lambda: mk.tiered_index(h.tiers, h.sale_history),
        "biz_resilience": lambda: mk.biz_resilience(h.price_panel, h.rent_listings),
    }


STATUS_SCHEMA = T.StructType(
    [
        T.StructField("query_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)


def run_report_set(
    spark: SparkSession, base_dir: str, names: tuple[str, ...], out_dir: str | None = None,
    builders: dict[str, Callable[[], DataFrame]] | None = None,
) -> DataFrame:
    """Run reports one by one, isolating failures, and return one status row per report.

    Each report builds the inputs it needs, so a missing table fails only the reports that read it.
    With ``out_dir``, each result is written as its own table and the status table
    beside them; the row count is read back from the written table.
    """
    h = Housing(spark, base_dir)
    builders = builders or report_builders(h)
    rows = []
    for name in names:
        try:
            df = builders[name]()
            if out_dir is not None:
                path = os.path.join(out_dir, name)
                df.write.mode("overwrite").parquet(path)
                n = spark.read.parquet(path).count()
            else:
                n = df.count()
            rows.append((name, "ok" if n > 0 else "empty", n, None))
        except Exception as exc:  # a failing report is recorded, the rest still run
            rows.append((name, "error", 0, f"{type(exc).__name__}: {exc}"))
    status = spark.createDataFrame(rows, STATUS_SCHEMA)
    if out_dir is not None:
        status.coalesce(1).write.mode("overwrite").parquet(os.path.join(out_dir, "_status"))
    return status


def market_daily_brief(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the daily report set and return its status table."""
    return run_report_set(spark, base_dir, DAILY_SET, out_dir)


def market_weekly_deep(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the weekly report set (the daily set plus five deeper reports)."""
    return run_report_set(spark, base_dir, DAILY_SET + WEEKLY_EXTRA, out_dir)


def is_weekly_day(day) -> bool:
    """The weekly set runs on Saturdays."""
    return day.weekday() == 5


def market_analysis(spark: SparkSession, base_dir: str, day, out_dir: str | None = None) -> DataFrame:
    """The day's report set: the weekly set on Saturdays, else the daily set."""
    names = DAILY_SET + WEEKLY_EXTRA if is_weekly_day(day) else DAILY_SET
    return run_report_set(spark, base_dir, names, out_dir)
