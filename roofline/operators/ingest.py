"""Daily crawl observations → current listings, change-only history and district snapshots.

Every function is a pure DataFrame transformation. Sale and rent ingest share the
same logic and differ only by the :class:`Kind` description of their columns.

Scale notes
-----------
* Per-house work (latest attributes, previous sighting) shuffles on ``house_id``;
  one house has at most one sighting per day, so no group can grow with the data.
* Per-run deduplication uses ``groupBy(...).agg(max_by)``, which combines map-side,
  so replayed copies collapse before the shuffle.
* Crawl outcomes reduce to one row per region holding its clean crawl days, built
  from the markers alone; Spark broadcasts it while it is small.
* Snapshot medians are exact without sorting a group: counts over value ranges show
  where the middle is, and only the values there are put in order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roofline.functions.columns import date_from_run_id


@dataclass(frozen=True)
class Kind:
    name: str  # marker kind: "sale" or "rent"
    price: str  # the asking-price column compared for change capture
    text_cols: tuple[str, ...]
    measure_cols: tuple[str, ...]
    attr_cols: tuple[str, ...]  # listing attributes, in table order
    history_cols: tuple[str, ...]  # values written to the history table


SALE = Kind(
    name="sale",
    price="price",
    text_cols=(
        "title", "region", "biz_circle", "community", "layout", "orientation",
        "decoration", "floor_info", "building_type", "address_raw",
    ),
    measure_cols=("area", "price", "unit_price"),
    attr_cols=(
        "title", "region", "biz_circle", "community", "community_id", "layout",
        "area", "price", "unit_price", "orientation", "decoration", "floor_info",
        "building_type", "build_year", "address_raw",
    ),
    history_cols=("price", "unit_price"),
)

RENT = Kind(
    name="rent",
    price="rent_price",
    text_cols=(
        "title", "region", "biz_circle", "community", "layout", "orientation",
        "decoration", "floor_info",
    ),
    measure_cols=("area", "rent_price"),
    attr_cols=(
        "community_id", "title", "region", "biz_circle", "community", "layout",
        "area", "rent_price", "rent_type", "orientation", "decoration", "floor_info",
    ),
    history_cols=("rent_price",),
)

WHOLE_FLAT = "整租"  # whole-flat let, the default rental type


def _checks(obs: DataFrame, kind: Kind) -> tuple[Column, dict[str, Column]]:
    """Why a raw observation is invalid (NULL if it isn't), and the valid ones' columns with defaults."""
    reason = (
        F.when(F.col("house_id").isNull() | (F.col("house_id") == ""), F.lit("missing_house_id"))
        .when(F.col("title").isNull(), F.lit("missing_title"))
    )
    fills: dict[str, Column] = {c: F.coalesce(F.col(c), F.lit("")) for c in kind.text_cols}
    fills.update({c: F.coalesce(F.col(c), F.lit(0.0)) for c in kind.measure_cols})
    if "rent_type" in obs.columns:
        fills["rent_type"] = F.coalesce(F.col("rent_type"), F.lit(WHOLE_FLAT))
    if "update_time" in obs.columns:
        fills["update_time"] = F.coalesce(F.col("update_time"), F.col("record_date"))
    return reason, fills


def normalize_observations(obs: DataFrame, kind: Kind) -> tuple[DataFrame, DataFrame]:
    """Split raw observations into valid rows with defaults and a quarantine.

    A row needs a house_id that is neither NULL nor '' and a non-NULL title. Valid
    rows keep their values verbatim; NULL text becomes '', NULL measures 0, a NULL
    rent type the whole-flat let and a NULL update date the crawl date.
    ``community_id`` and ``build_year`` stay NULL.
    """
    reason, fills = _checks(obs, kind)
    tagged = obs.withColumn("_reason", reason)
    valid = tagged.where(F.col("_reason").isNull()).drop("_reason").withColumns(fills)
    quarantine = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return valid.select(obs.columns), quarantine


def checked_observations(obs: DataFrame, kind: Kind) -> DataFrame:
    """Both parts of :func:`normalize_observations` in one pass, told apart by ``reason`` (NULL if valid)."""
    reason, fills = _checks(obs, kind)
    return obs.withColumns({"reason": reason, **{c: F.when(reason.isNull(), fill).otherwise(F.col(c)) for c, fill in fills.items()}})


def _latest(cols: list[str], order: list[str]) -> Column:
    return F.max_by(F.struct(*cols), F.struct(*order))


def sightings(valid: DataFrame) -> DataFrame:
    """One row per (run_id, house_id): the run's last arrival (highest seq).

    Rows sharing a seq are exact copies, so the pick is deterministic.
    """
    rest = [c for c in valid.columns if c not in ("run_id", "house_id")]
    return (
        valid.groupBy("run_id", "house_id")
        .agg(F.max_by(F.struct(*rest), F.col("seq")).alias("_s"))
        .select("run_id", "house_id", "_s.*")
    )


def price_sightings(valid: DataFrame, kind: Kind) -> DataFrame:
    """Sightings with only what the price history needs, so that little is shuffled."""
    return sightings(valid.select("run_id", "house_id", "seq", "record_date", "region", *kind.history_cols))


def run_outcomes(markers: DataFrame, kind: Kind) -> DataFrame:
    """Per (run, region): ``ok`` of the latest completion marker by ``emitted_at``."""
    return (
        markers.where(F.col("kind") == kind.name)
        .groupBy("run_id", "region")
        .agg(F.max_by("ok", "emitted_at").alias("ok"))
        .withColumn("run_date", date_from_run_id(F.col("run_id")))
    )


def ok_run_dates(outcomes: DataFrame) -> DataFrame:
    """(region, run_date) pairs whose crawl finished cleanly; one row per region and day."""
    return (
        outcomes.where(F.col("ok"))
        .select(F.coalesce("region", F.lit("")).alias("region"), "run_date")
        .distinct()
    )


def listings(valid: DataFrame, ok_dates: DataFrame, kind: Kind, attributes: tuple[str, ...] = ()) -> DataFrame:
    """Current listing table: one row per house, attributes from its latest valid row.

    ``attributes`` names those wanted, the region among them; by default all are given.

    ``status`` is 0 when a crawl of the listing's region finished cleanly on a day
    after the house was last seen, else 1. Only the latest such day per region
    matters, so that table has one row per district.
    """
    attributes = attributes or kind.attr_cols
    extra = ["update_time"] if "update_time" in valid.columns else []
    latest = (
        valid.groupBy("house_id")
        .agg(
            _latest(list(attributes) + extra, ["record_date", "seq"]).alias("_a"),
            F.min("record_date").alias("first_seen_date"),
            F.max("record_date").alias("last_seen_date"),
        )
        .select("house_id", "_a.*", "first_seen_date", "last_seen_date")
    )
    if extra:
        latest = latest.withColumn(
            "last_update_date", F.coalesce("update_time", "last_seen_date")
        ).drop("update_time")
    last_ok = ok_dates.groupBy("region").agg(F.max("run_date").alias("_last_ok"))
    out = latest.join(last_ok, "region", "left").withColumn(
        "status",
        F.when(F.col("_last_ok") > F.col("last_seen_date"), F.lit(0)).otherwise(F.lit(1)),
    )
    cols = ["house_id", *attributes, "first_seen_date", "last_seen_date"]
    if extra:
        cols.append("last_update_date")
    cols.append("status")
    if kind is RENT:
        out = out.withColumn("detail_scraped", F.lit(False))
        cols.append("detail_scraped")
    return out.select(cols)


def relisted(rows: DataFrame, ok_dates: DataFrame) -> DataFrame:
    """``rows`` with ``relisted``: whether a clean crawl of prev_region ran strictly between prev_date and record_date.

    The two lookups, a region's first clean day and for each day the next clean one, come
    from the markers alone and grow with the calendar, not with the observations.
    """
    span = ok_dates.groupBy("region").agg(F.min("run_date").alias("lo"), F.max("run_date").alias("hi"))
    calendar = span.select("region", F.explode(F.sequence("lo", "hi")).alias("day"))
    clean = ok_dates.select("region", F.col("run_date").alias("day"), F.lit(True).alias("_ok"))
    after = Window.partitionBy("region").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    following = calendar.join(clean, ["region", "day"], "left").select(
        F.col("region").alias("prev_region"),
        F.col("day").alias("prev_date"),
        F.min(F.when(F.col("_ok"), F.col("day"))).over(after).alias("_next"),
    )
    joined = rows.join(span.select(F.col("region").alias("prev_region"), "lo"), "prev_region", "left").join(
        following, ["prev_region", "prev_date"], "left"
    )
    first_clean = F.when(F.col("prev_date") < F.col("lo"), F.col("lo")).otherwise(F.col("_next"))
    return joined.withColumn("relisted", F.coalesce(first_clean < F.col("record_date"), F.lit(False))).drop("lo", "_next")


def sightings_with_previous(sights: DataFrame, ok_dates: DataFrame, kind: Kind) -> DataFrame:
    """Attach to each sighting its previous sighting and why it would be emitted.

    ``reason`` is ``new`` without an earlier sighting, ``relisted`` when a clean crawl
    of the previous sighting's region ran strictly between the two days, ``changed``
    when the price differs exactly, else NULL (nothing to emit).
    """
    w = Window.partitionBy("house_id").orderBy("record_date")
    prev = sights.select(
        "house_id", "record_date", "region", *kind.history_cols,
        F.lag("record_date").over(w).alias("prev_date"),
        F.lag("region").over(w).alias("prev_region"),
        F.lag(kind.price).over(w).alias("prev_price"),
    )
    reason = (
        F.when(F.col("prev_date").isNull(), F.lit("new"))
        .when(F.col("relisted"), F.lit("relisted"))
        .when(F.col(kind.price) != F.col("prev_price"), F.lit("changed"))
    )
    return relisted(prev, ok_dates).withColumn("reason", reason).drop("relisted")


def history(sights: DataFrame, ok_dates: DataFrame, kind: Kind) -> DataFrame:
    """Change-only price history: one row per house and day it was new, relisted or repriced."""
    return (
        sightings_with_previous(sights, ok_dates, kind)
        .where(F.col("reason").isNotNull())
        .select("house_id", "record_date", *kind.history_cols)
    )


def exact_median(rows: DataFrame, keys: list[str], value: str, out: str, *more: Column) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values when even).

    ``more`` are further aggregates over the group's distinct values; ``_c`` says how
    often each occurs.

    No task sorts a group. Its distinct values are counted, the counts are summed over
    narrow ranges (one percent of the value), and running sums over the ranges show which
    one or two hold the middle. Only the values in those are then put in order.
    """
    counts = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    counts = counts.withColumn("_range", F.floor(100 * F.signum(value) * F.log1p(F.abs(value))))
    walked = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    ranges = counts.groupBy(*keys, "_range").agg(F.sum("_c").alias("_in"))
    ranges = ranges.withColumns({"_upto": F.sum("_in").over(walked), "_n": F.sum("_in").over(Window.partitionBy(*keys))})
    low, high = F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1
    before = F.col("_upto") - F.col("_in")
    middle = ranges.where((before < high) & (F.col("_upto") >= low)).select(*keys, "_range", before.alias("_before"), "_n")
    near = same_keys(counts, middle, [*keys, "_range"])
    upto = F.col("_before") + F.sum("_c").over(Window.partitionBy(*keys, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    near = near.withColumn("_upto", upto)

    def at(place: Column) -> Column:
        return F.min(F.when(F.col("_upto") >= place, F.col(value)))

    found = near.groupBy(*keys).agg(((at(low) + at(high)) / 2).alias(out))
    return same_keys(counts.groupBy(*keys).agg(*more), found, keys) if more else found


def same_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys``, where NULL equals NULL as it does in a grouping."""
    named = right.select(*[F.col(k).alias(f"_{k}_") for k in keys], *[c for c in right.columns if c not in keys])
    equal = [F.col(k).eqNullSafe(F.col(f"_{k}_")) for k in keys]
    return left.join(named, equal).drop(*[f"_{k}_" for k in keys])


def sale_snapshots(valid: DataFrame, dedup: bool = False) -> DataFrame:
    """Per crawl day and region: count, mean and exact median unit price, Σprice/Σarea.

    By default rows are not deduplicated (copies and repeat sightings count again, as
    the stored snapshots always did); ``dedup=True`` counts each house once per run,
    at its last arrival. Only rows with price, unit price and area all non-zero
    qualify; a region with none gets zeros.
    """
    if dedup:
        valid = sightings(valid)
    keys = ["record_date", "region"]
    ok = (F.col("price") != 0) & (F.col("unit_price") != 0) & (F.col("area") != 0)
    # one pass over all rows gives every group, with conditional measures (NULL when none qualify)
    aggs = valid.groupBy(*keys).agg(
        F.count_if(ok).cast("int").alias("total_listings"),
        F.avg(F.when(ok, F.col("unit_price"))).alias("avg_unit_price"),
        F.try_divide(F.sum(F.when(ok, F.col("price"))), F.sum(F.when(ok, F.col("area")))).alias("weighted_avg_price"),
    )
    med = exact_median(valid.where(ok), keys, "unit_price", "median_unit_price")
    out = aggs.join(med, keys, "left")
    out = out.select(
        *keys,
        F.coalesce("total_listings", F.lit(0)).alias("total_listings"),
        F.coalesce("avg_unit_price", F.lit(0.0)).alias("avg_unit_price"),
        F.coalesce("median_unit_price", F.lit(0.0)).alias("median_unit_price"),
        F.coalesce("weighted_avg_price", F.lit(0.0)).alias("weighted_avg_price"),
    )
    return out.withColumn("weighted_avg_price_yuan", F.col("weighted_avg_price") * 10000)


def rent_snapshots(valid: DataFrame, dedup: bool = False) -> DataFrame:
    """Per crawl day and region over whole-flat lets with rent ≥ 100 and area > 0
    (``dedup=True``: each rental once per run, at its last arrival)."""
    if dedup:
        valid = sightings(valid)
    keys = ["record_date", "region"]
    ok = (
        (F.col("rent_type") == WHOLE_FLAT) & (F.col("rent_price") >= 100) & (F.col("area") > 0)
    )
    aggs = valid.groupBy(*keys).agg(
        F.count_if(ok).cast("int").alias("total_rentals"),
        F.avg(F.when(ok, F.col("rent_price"))).alias("avg_rent_price"),
        F.avg(F.when(ok, F.col("rent_price") / F.col("area"))).alias("avg_unit_rent"),
    )
    med = exact_median(valid.where(ok), keys, "rent_price", "median_rent_price")
    out = aggs.join(med, keys, "left")
    return out.select(
        *keys,
        F.coalesce("total_rentals", F.lit(0)).alias("total_rentals"),
        F.coalesce("avg_rent_price", F.lit(0.0)).alias("avg_rent_price"),
        F.coalesce("median_rent_price", F.lit(0.0)).alias("median_rent_price"),
        F.coalesce("avg_unit_rent", F.lit(0.0)).alias("avg_unit_rent"),
    )


def approx_snapshot_median(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median unit price per crawl day and region with a bounded sketch.

    ``percentile_approx`` keeps a fixed-size summary per group, so memory does not
    grow with the group; its rank error is at most n / accuracy.
    """
    keys = ["record_date", "region"]
    ok = (F.col("price") != 0) & (F.col("unit_price") != 0) & (F.col("area") != 0)
    aggs = valid.groupBy(*keys).agg(
        F.count_if(ok).cast("int").alias("total_listings"),
        F.percentile_approx(F.when(ok, F.col("unit_price")), 0.5, accuracy).alias("approx_median_unit_price"),
    )
    return aggs.select(
        *keys,
        F.coalesce("total_listings", F.lit(0)).alias("total_listings"),
        F.coalesce("approx_median_unit_price", F.lit(0.0)).alias("approx_median_unit_price"),
    )


def approx_active_listings(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct houses per crawl day and region (HyperLogLog++)."""
    return valid.groupBy("record_date", "region").agg(
        F.greatest(F.approx_count_distinct("house_id", rsd), F.lit(1)).alias("approx_houses")
    )


def latest_prices(listing: DataFrame, hist: DataFrame, kind: Kind) -> DataFrame:
    """Baseline price per active listing: latest history price, else its own price."""
    last = hist.groupBy("house_id").agg(F.max_by(kind.price, "record_date").alias("_h"))
    return (
        listing.where(F.col("status") == 1)
        .join(last, "house_id", "left")
        .select("house_id", F.coalesce("_h", kind.price).alias("last_price"))
    )
