"""Jobs over stored crawl pages: extraction, crawl health and ingest straight from pages."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roofline.functions.columns import date_from_run_id
from roofline.operators import extract as ex
from roofline.operators import ingest as ing
from roofline.schemas import RENT_OBSERVATIONS, SALE_OBSERVATIONS
from roofline.session import materialize, small_batches
from roofline.sources.tables import Tables


class Pages:
    """Parsed pages of one data folder; each page is parsed once and the parse is stored
    in the checkpoint folder, so every branch of a plan reads the same parse. Only list
    pages of the given kinds are parsed."""

    def __init__(self, spark: SparkSession, base_dir: str, kinds: tuple[str, ...] = ("sale", "rent", "community")):
        self.spark = spark
        self.kinds = kinds
        self.tables = Tables(spark, base_dir)

    @cached_property
    def pages(self) -> DataFrame:
        return self.tables.listing_pages

    @cached_property
    def parsed(self) -> DataFrame:
        with small_batches(self.spark):
            return materialize(ex.parsed_list_pages(self.pages, self.kinds), "parsed_list_pages")

    @cached_property
    def cards(self) -> DataFrame:
        return ex.listing_cards(self.parsed)

    @cached_property
    def attributes(self) -> DataFrame:
        return ex.listing_attributes(self.cards)

    @cached_property
    def sale_rows(self) -> DataFrame:
        return ex.sale_listings(self.attributes)

    @cached_property
    def rent_rows(self) -> DataFrame:
        return ex.rent_listings(self.attributes)

    @cached_property
    def outcomes(self) -> DataFrame:
        return ex.page_outcomes(self.parsed, self.sale_rows.unionByName(self.rent_rows, allowMissingColumns=True))

    @cached_property
    def completeness(self) -> DataFrame:
        return ex.crawl_completeness(self.outcomes)

    @cached_property
    def details(self) -> DataFrame:
        with small_batches(self.spark):
            return materialize(ex.parsed_detail_pages(self.pages), "parsed_detail_pages")

    @cached_property
    def photos(self) -> DataFrame:
        return ex.replace_photos(self.details)

    def observations(self, kind: ing.Kind) -> DataFrame:
        """Page rows as crawl observations: one run per crawl date, seq in page order."""
        rows = self.sale_rows if kind is ing.SALE else self.rent_rows
        schema = SALE_OBSERVATIONS if kind is ing.SALE else RENT_OBSERVATIONS
        # Rank the page runs of each date; the run table is tiny (one row per crawl shard).
        runs = rows.select("run_id").distinct().withColumn("_d", date_from_run_id(F.col("run_id")))
        runs = runs.withColumn("_r", F.dense_rank().over(Window.partitionBy("_d").orderBy("run_id")))
        meta = self.pages.select("page_id", "page_num", "observed_at")
        obs = (
            rows.join(runs, "run_id")
            .join(meta, "page_id")
            .withColumn(
                "seq",
                F.col("_r").cast("long") * 10**12
                + F.col("page_num").cast("long") * 10**6
                + F.col("card_idx").cast("long"),
            )
            .withColumn("run_id", F.concat(F.lit(kind.name + "-"), F.date_format("_d", "yyyyMMdd")))
        )
        return obs.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])

    def ok_dates(self, kind: ing.Kind) -> DataFrame:
        """(region, date) pairs where every page run of that date and region finished ok."""
        return (
            self.completeness.where(F.col("run_id").startswith(kind.name + "-"))
            .withColumn("run_date", date_from_run_id(F.col("run_id")))
            .groupBy(F.coalesce("region", F.lit("")).alias("region"), "run_date")
            .agg(F.bool_and("ok").alias("ok"))
            .where("ok")
            .select("region", "run_date")
        )


def listing_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    return Pages(spark, base_dir).cards.select(
        "page_id", "card_idx", "house_id", "title", "info_text", "circle_text", "position_text",
        "community", "community_href", "update_text", "year_text", "price_text", "unit_text",
        "jia_text",
    )


def listing_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    return Pages(spark, base_dir).attributes.select(*ex.ATTRIBUTE_COLUMNS)


def sale_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return Pages(spark, base_dir, ("sale",)).sale_rows


def rent_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return Pages(spark, base_dir, ("rent",)).rent_rows


def community_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    p = Pages(spark, base_dir, ("community",))
    return ex.community_listings(p.attributes, p.pages)


def page_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return Pages(spark, base_dir).outcomes


def crawl_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    return Pages(spark, base_dir).completeness


def detail_photos(spark: SparkSession, base_dir: str) -> DataFrame:
    return ex.detail_photos(Pages(spark, base_dir).details)


def detail_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    return ex.detail_facts(Pages(spark, base_dir).details)


def replace_photos(spark: SparkSession, base_dir: str) -> DataFrame:
    return Pages(spark, base_dir).photos


def photo_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Local file path of each stored photo and whether that file was downloaded."""
    p = Pages(spark, base_dir)
    return manifest(p.photos, p.tables.photo_files)


def manifest(photos: DataFrame, files: DataFrame) -> DataFrame:
    url = F.lower("photo_url")
    ext = (
        F.when(url.contains(".png"), F.lit(".png"))
        .when(url.contains(".webp"), F.lit(".webp"))
        .when(url.contains(".gif"), F.lit(".gif"))
        .otherwise(F.lit(".jpg"))
    )
    path = F.concat(F.lit("images/"), F.col("house_id"), F.lit("/"), F.format_string("%03d", F.col("photo_idx")), ext)
    have = files.select(F.col("path").alias("_p"), F.lit(True).alias("_have")).distinct()
    return (
        photos.withColumn("path", path)
        .join(have, F.col("path") == F.col("_p"), "left")
        .select(
            "house_id", "photo_idx", "photo_url", "room_type", "path",
            F.coalesce("_have", F.lit(False)).alias("downloaded"),
            F.when(F.col("_have"), F.col("path")).alias("local_path"),
        )
    )


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sale crawl run and region: page counts and times beside the snapshot metrics."""
    p = Pages(spark, base_dir, ("sale",))
    keys = ["run_id", "region"]
    sale_pages = p.pages.where(F.col("kind") == "sale").select("page_id", "elapsed_ms")
    per_pages = (
        p.outcomes.where(F.col("kind") == "sale")
        .join(sale_pages, "page_id")
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("pages"),
            F.sum("listings").cast("long").alias("listings"),
            F.avg("elapsed_ms").alias("avg_page_ms"),
        )
    )
    rows = p.sale_rows
    metrics = rows.groupBy(*keys).agg(
        F.avg("area").alias("avg_area"),
        F.sum("price").alias("total_price"),
        F.count(F.lit(1)).alias("total_listings"),
        F.avg("unit_price").alias("avg_unit_price"),
        F.try_divide(F.sum("price"), F.sum("area")).alias("weighted_avg_price"),
    )
    med = ing.exact_median(rows, keys, "unit_price", "median_unit_price")
    out = per_pages.join(metrics, keys, "left").join(med, keys, "left")
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0.0)).alias(c)

    return out.select(
        *keys, "pages", "listings", "avg_page_ms", z("avg_area"), z("total_price"),
        F.coalesce("total_listings", F.lit(0)).cast("long").alias("total_listings"),
        z("avg_unit_price"), z("median_unit_price"), z("weighted_avg_price"),
    )


def run_summary_rent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rent crawl run and region: page counts and times beside the rent snapshot metrics."""
    p = Pages(spark, base_dir, ("rent",))
    keys = ["run_id", "region"]
    rent_pages = p.pages.where(F.col("kind") == "rent").select("page_id", "elapsed_ms")
    per_pages = (
        p.outcomes.where(F.col("kind") == "rent")
        .join(rent_pages, "page_id")
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("pages"),
            F.sum("listings").cast("long").alias("listings"),
            F.avg("elapsed_ms").alias("avg_page_ms"),
        )
    )
    q = p.rent_rows.where(
        (F.col("rent_type") == ing.WHOLE_FLAT) & (F.col("rent_price") >= 100) & (F.col("area") > 0)
    )
    metrics = q.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_rentals"),
        F.avg("rent_price").alias("avg_rent_price"),
        F.avg(F.col("rent_price") / F.col("area")).alias("avg_unit_rent"),
    )
    med = ing.exact_median(q, keys, "rent_price", "median_rent_price")
    out = per_pages.join(metrics, keys, "left").join(med, keys, "left")
    return out.select(
        *keys, "pages", "listings", "avg_page_ms",
        F.coalesce("total_rentals", F.lit(0)).cast("long").alias("total_rentals"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("avg_rent_price", "median_rent_price", "avg_unit_rent")],
    )


def _page_ingest(p: Pages, kind: ing.Kind) -> dict[str, DataFrame]:
    valid, _ = ing.normalize_observations(p.observations(kind), kind)
    ok = p.ok_dates(kind)
    snaps = ing.sale_snapshots(valid) if kind is ing.SALE else ing.rent_snapshots(valid)
    return {
        "listings": ing.listings(valid, ok, kind),
        "history": ing.history(ing.sightings(valid), ok, kind),
        "snapshots": snaps,
    }


def sale_page_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale listing table built straight from stored sale list pages."""
    return _page_ingest(Pages(spark, base_dir, ("sale",)), ing.SALE)["listings"]


def rent_page_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rental table built straight from stored rent list pages."""
    return _page_ingest(Pages(spark, base_dir, ("rent",)), ing.RENT)["listings"]


def write_page_ingest(spark: SparkSession, base_dir: str, out_dir: str, kind: ing.Kind) -> dict[str, str]:
    """Run a page-based ingest and store page outcomes, completeness, history,
    snapshots and finally the listing table (pages yielding no card write no listing)."""
    p = Pages(spark, base_dir)
    tables = _page_ingest(p, kind)
    written = {}
    for name, df in (
        ("page_outcomes", p.outcomes.where(F.col("kind") == kind.name)),
        ("crawl_completeness", p.completeness.where(F.col("run_id").startswith(kind.name + "-"))),
        ("history", tables["history"]),
        ("snapshots", tables["snapshots"]),
        ("listings", tables["listings"]),
    ):
        path = os.path.join(out_dir, f"{kind.name}_{name}")
        df.write.mode("overwrite").parquet(path)
        written[name] = path
    return written
