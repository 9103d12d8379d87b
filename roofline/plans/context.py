"""Shared intermediate tables of one data folder.

A :class:`Housing` instance builds each derived DataFrame once (lazily) so jobs that
run together, such as the daily and weekly report sets, reuse one plan for their
common inputs. Listings and change-only history are written once to the shared
checkpoint folder when first used: reports read them in several branches (and in
"latest date" subqueries), and re-deriving them there would repeat their shuffles.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from roofline.operators import ingest as ing
from roofline.operators import market as mk
from roofline.session import materialize
from roofline.sources.tables import Tables

# What a market tier depends on.
TIER_COLUMNS = ("region", "biz_circle", "community", "layout", "price", "unit_price", "build_year")


class Housing:
    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self.tables = Tables(spark, base_dir)

    # ---- sales -------------------------------------------------------------
    @cached_property
    def _sale_norm(self) -> tuple[DataFrame, DataFrame]:
        return ing.normalize_observations(self.tables.sale_observations, ing.SALE)

    @property
    def sale_valid(self) -> DataFrame:
        return self._sale_norm[0]

    @property
    def sale_quarantine(self) -> DataFrame:
        return self._sale_norm[1]

    @cached_property
    def sale_sightings(self) -> DataFrame:
        return ing.sightings(self.sale_valid)

    @cached_property
    def sale_outcomes(self) -> DataFrame:
        return ing.run_outcomes(self.tables.crawl_markers, ing.SALE)

    @cached_property
    def sale_ok_dates(self) -> DataFrame:
        return ing.ok_run_dates(self.sale_outcomes)

    @cached_property
    def sale_listings(self) -> DataFrame:
        return materialize(ing.listings(self.sale_valid, self.sale_ok_dates, ing.SALE), "sale_listings")

    @cached_property
    def sale_history(self) -> DataFrame:
        return materialize(ing.history(ing.price_sightings(self.sale_valid, ing.SALE), self.sale_ok_dates, ing.SALE), "sale_history")

    @cached_property
    def sale_snapshots(self) -> DataFrame:
        return materialize(ing.sale_snapshots(self.sale_valid), "sale_snapshots")

    @cached_property
    def sale_changes(self) -> DataFrame:
        return mk.price_changes(self.sale_history, self.listed(ing.SALE, "region"))

    @property
    def sale_as_of(self) -> Column:
        """Default report date: the latest crawl date among valid sale rows."""
        return mk.latest(self.sale_valid)

    # ---- rentals -----------------------------------------------------------
    @cached_property
    def _rent_norm(self) -> tuple[DataFrame, DataFrame]:
        return ing.normalize_observations(self.tables.rent_observations, ing.RENT)

    @property
    def rent_valid(self) -> DataFrame:
        return self._rent_norm[0]

    @cached_property
    def rent_outcomes(self) -> DataFrame:
        return ing.run_outcomes(self.tables.crawl_markers, ing.RENT)

    @cached_property
    def rent_ok_dates(self) -> DataFrame:
        return ing.ok_run_dates(self.rent_outcomes)

    @cached_property
    def rent_listings(self) -> DataFrame:
        return materialize(ing.listings(self.rent_valid, self.rent_ok_dates, ing.RENT), "rent_listings")

    @cached_property
    def rent_history(self) -> DataFrame:
        return ing.history(ing.price_sightings(self.rent_valid, ing.RENT), self.rent_ok_dates, ing.RENT)

    @cached_property
    def rent_snapshots(self) -> DataFrame:
        return materialize(ing.rent_snapshots(self.rent_valid), "rent_snapshots")

    @property
    def rent_as_of(self) -> Column:
        """Default date for finder jobs: the latest crawl date among valid rent rows."""
        return mk.latest(self.rent_valid)

    def listed(self, kind: ing.Kind, *attributes: str, reused: bool = False) -> DataFrame:
        """The listing table with only some attributes, for a job that needs no more.

        Taken from the whole table where that is stored already. ``reused`` stores the
        narrow one, for a plan that reads it in several branches.
        """
        sale = kind is ing.SALE
        whole = self.__dict__.get(f"{kind.name}_listings")
        if whole is not None:
            return whole.select("house_id", *attributes, "first_seen_date", "last_seen_date", "status")
        valid, clean = (self.sale_valid, self.sale_ok_dates) if sale else (self.rent_valid, self.rent_ok_dates)
        found = ing.listings(valid, clean, kind, attributes)
        return materialize(found, f"{kind.name}_listed") if reused else found

    # ---- shared market inputs ----------------------------------------------
    @cached_property
    def tiers(self) -> DataFrame:
        return mk.assign_tiers(self.listed(ing.SALE, *TIER_COLUMNS))

    @cached_property
    def price_panel(self) -> DataFrame:
        return mk.asof_price_panel(self.sale_history, self.listed(ing.SALE, "region", "biz_circle"))
