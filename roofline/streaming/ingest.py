"""Crawl ingest as a stream on Spark's keyed state.

Two streaming queries follow the arriving observations:

* ``observations`` stores every row by crawl day, with the reason if it is invalid;
* ``houses`` keeps each house's last price, day and region in keyed state and stores only
  rows at which something may have happened, together with what was known before.

Whether a house was back on the market depends on completion markers, which may come late.
They never enter the state: a stored row knows the days between which a clean crawl must
have run, and is judged by all markers when it is read. So results don't depend on how the
input is cut into batches. Both tables are written by Spark's file sink, whose log and the
queries' checkpoints make a restart neither lose nor repeat rows.
"""

from __future__ import annotations

import datetime
import os
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState

from roofline.functions.shipping import ship_by_value
from roofline.operators import ingest as ing
from roofline.schemas import INPUTS
from roofline.session import checkpoint_dir

ship_by_value(__name__)

STATEFUL = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # observations are short, so that many fit into a batch for Python
    "spark.sql.execution.arrow.maxRecordsPerBatch": "20000",
}
BEFORE = "prev_date date, prev_region string, prev_price double, first_seen_date date, moved boolean, latest boolean"
# Houses share a state by groups, so that a task works on columns of many houses and not house by
# house. A checkpoint holds the groups: another number needs a new one.
GROUPS = 512
STATE = "house_id array<string>, seq array<long>, day array<int>, first_day array<int>, region array<string>"
FOUND = "prev_day int, prev_region string, prev_price double, first_day int, moved boolean, latest boolean"


def arriving(spark: SparkSession, folder: str, name: str, files_at_once: int | None = None) -> DataFrame:
    """An input table whose files arrive in ``folder`` over time, named after the table."""
    reader = spark.readStream.schema(INPUTS[name]).option("pathGlobFilter", "*.parquet")
    if files_at_once:
        reader = reader.option("maxFilesPerTrigger", files_at_once)
    return reader.parquet(os.path.join(folder, f"{name}*.parquet"))


def arrived(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The rows of an input table that have arrived so far."""
    return spark.read.schema(INPUTS[name]).parquet(os.path.join(folder, f"{name}*.parquet"))


def follow_sightings(values: tuple[str, ...]) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """The step that brings the state of one group of houses up to date with their new rows.

    The state holds, per house, the last row taken and the first day seen. Rows are taken in the
    order of seq; one that comes again is skipped, and one of an earlier day than the last
    changes nothing but the first day. ``values`` are the columns whose change is worth a row;
    the first is the price.
    """
    known = ["house_id", "seq", "day", "first_day", "region", *values]

    def step(key: tuple, tables: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        table = pd.concat(tables, ignore_index=True).assign(first_day=lambda t: t["day"])
        new = table[known].drop_duplicates(["house_id", "seq"]).sort_values("seq")
        seen = new
        if state.exists:
            old = pd.DataFrame(dict(zip(known, state.get, strict=True)))
            done = dict(zip(old["house_id"], old["seq"], strict=True))
            new = new[[house not in done or seq > done[house] for house, seq in zip(new["house_id"], new["seq"], strict=True)]]
            if new.empty:
                return
            old.index = range(-len(old), 0)  # rows of the table count from 0
            seen = pd.concat([old, new])
        houses = seen.groupby("house_id", sort=False)
        first = houses["first_day"].transform("min")

        taken = seen[seen["day"] == houses["day"].cummax()]
        before = taken.groupby("house_id", sort=False)[["day", "region", *values]].shift()
        moved = before["day"].isna() | (taken["day"] - before["day"] > 1) | (taken[list(values)] != before[list(values)]).any(axis=1)
        moved = moved.index[moved & (moved.index >= 0)]
        newest = new.sort_values("day", kind="stable").drop_duplicates("house_id", keep="last").index
        last = taken.assign(seq=houses["seq"].transform("max"), first_day=first).drop_duplicates("house_id", keep="last")
        state.update(tuple(last[c].tolist() for c in known))

        out = table.loc[moved.union(newest)]
        before = before.loc[moved].reindex(out.index)
        yield out.assign(
            first_day=first, prev_day=before["day"], prev_region=before["region"], prev_price=before[values[0]],
            moved=out.index.isin(moved), latest=out.index.isin(newest),
        )

    return step


class CrawlStream:
    """The tables that one kind of crawl (sale or rent) keeps under ``out``, from files arriving in ``source``.

    ``attributes`` are the columns that the houses' table keeps beside ids, days, regions and prices;
    every row takes them through the keyed state's step. By default all are kept. Whoever goes on
    with ``out`` must name the same ones.
    """

    def __init__(self, spark: SparkSession, kind: ing.Kind, source: str, out: str, attributes: tuple[str, ...] | None = None):
        self.spark, self.kind, self.source, self.out = spark, kind, source, out
        self.table = f"{kind.name}_observations"
        schema = INPUTS[self.table]
        needed = {"seq", "house_id", "record_date", "region", *kind.history_cols, *(schema.names if attributes is None else attributes)}
        self.stored = {
            "observations": T.StructType([*schema.fields, T.StructField("reason", T.StringType())]),
            "houses": T.StructType([*[f for f in schema.fields if f.name in needed], *T.StructType.fromDDL(BEFORE).fields]),
        }

    def path(self, name: str) -> str:
        return os.path.join(self.out, name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.stored[name]).parquet(self.path(name))

    def exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def follow(self, rows: DataFrame, name: str, *folders: str) -> None:
        """Append what has arrived since the last call to a table, with a folder for each value of ``folders``."""
        rows.writeStream.partitionBy(*folders).option("checkpointLocation", self.path(f"_progress/{name}")).trigger(
            availableNow=True
        ).start(self.path(name), format="parquet").awaitTermination()

    def store_observations(self, files_at_once: int | None = None) -> CrawlStream:
        """Store new observations, valid ones with their defaults and others with the reason."""
        rows = ing.checked_observations(arriving(self.spark, self.source, self.table, files_at_once), self.kind)
        self.follow(rows, "observations", "record_date")
        return self

    def follow_houses(self, files_at_once: int | None = None) -> CrawlStream:
        """Bring the houses' state up to date with new observations.

        Each task writes one file: a folder for each day would give as many small files as there
        are tasks times days.
        """
        valid, _ = ing.normalize_observations(arriving(self.spark, self.source, self.table, files_at_once), self.kind)
        stored, values = self.stored["houses"], self.kind.history_cols
        rows = valid.select(
            F.pmod(F.xxhash64("house_id"), F.lit(GROUPS)).alias("group"),
            F.unix_date("record_date").alias("day"),
            # pandas holds days as objects, which are slow: they pass as numbers
            *[F.unix_date(c).alias(c) if stored[c].dataType == T.DateType() else c for c in valid.columns if c in stored.names and c != "record_date"],
        )
        found = T.StructType([*rows.schema.fields, *T.StructType.fromDDL(FOUND).fields])
        state = ", ".join([STATE, *[f"{v} array<double>" for v in values]])
        days = {"record_date": "day", "prev_date": "prev_day", "first_seen_date": "first_day"}
        before = {key: self.spark.conf.get(key) for key in STATEFUL}
        try:
            for key, value in STATEFUL.items():
                self.spark.conf.set(key, value)
            changed = rows.groupBy("group").applyInPandasWithState(follow_sightings(values), found, state, "append", "NoTimeout")
            columns = [
                F.date_from_unix_date(days.get(f.name, f.name)).alias(f.name) if f.dataType == T.DateType() else F.col(f.name) for f in stored.fields
            ]
            self.follow(changed.select(columns), "houses")
        finally:
            for key, value in before.items():
                self.spark.conf.set(key, value)
        return self

    def clean_days(self) -> DataFrame:
        """Regions and days whose crawl finished cleanly, by the latest marker that has arrived."""
        return ing.ok_run_dates(ing.run_outcomes(arrived(self.spark, self.source, "crawl_markers"), self.kind))

    def moves(self) -> DataFrame:
        """Rows at which a house was new, back on the market or had another price, with old_price (NULL unless repriced)."""
        rows = ing.relisted(self.read("houses").where("moved"), self.clean_days())
        fresh = F.col("prev_date").isNull() | F.col("relisted")
        priced = rows.withColumn("old_price", F.when(~fresh, F.col("prev_price")))
        return priced.withColumn("emitted", fresh | (F.col(self.kind.price) != F.col("prev_price")))

    def changes(self) -> DataFrame:
        """Every price change, in the order of arrival: (seq, house_id, record_date, old_price, new_price)."""
        return self.moves().where("emitted").select("seq", "house_id", "record_date", "old_price", F.col(self.kind.price).alias("new_price"))

    def history(self) -> DataFrame:
        """Change-only history: one row per house and day with a change, holding the day's last values."""
        last = F.max_by(F.struct(*self.kind.history_cols), "seq").alias("last")
        days = self.moves().groupBy("house_id", "record_date").agg(last, F.bool_or("emitted").alias("emitted"))
        return days.where("emitted").select("house_id", "record_date", "last.*")

    def settle(self, final: bool = False) -> CrawlStream:
        """Write snapshots and statuses of the crawl runs that have ended.

        Rows arrive run by run, so a run has ended once a later one has begun; ``final`` says
        that nothing more will come. Only then do its markers delist houses, so no status
        is written before the run's observations are. Each day's snapshots replace its own
        folder: a repeated call changes nothing. The last settled day is done again, in case
        it was called final too early.
        """
        stored = self.read("observations").where("reason IS NULL")
        days = sorted(r[0] for r in stored.select("record_date").distinct().collect())  # bounded by the calendar
        ended = days if final else days[:-1]
        if not ended:
            return self
        done = [r[0] for r in self.snapshots().select("record_date").distinct().collect()] if self.exists("snapshots") else []
        new = [d for d in ended if not done or d >= max(done) or d not in done]
        rows = stored.where(F.col("record_date").isin(new)).drop("reason")
        snapshots = ing.sale_snapshots(rows) if self.kind is ing.SALE else ing.rent_snapshots(rows)
        snapshots.write.partitionBy("record_date").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(self.path("snapshots"))
        until = datetime.date.max if final else ended[-1]
        if self.exists("houses"):
            statuses = self.listings(until, ("region",)).select("house_id", "region", "status")
            statuses.write.mode("overwrite").parquet(self.path(f"statuses/settled={ended[-1]}"))
        return self

    def snapshots(self) -> DataFrame:
        found = self.spark.read.parquet(self.path("snapshots"))
        return found.select("record_date", *[c for c in found.columns if c != "record_date"])

    def listings(self, until: datetime.date = datetime.date.max, attributes: tuple[str, ...] = ()) -> DataFrame:
        """The current table of houses, delisted by clean crawls up to the day ``until``.

        ``attributes`` names those wanted, the region among them; by default all are given.
        """
        kind, attributes = self.kind, attributes or self.kind.attr_cols
        dated = [F.coalesce("update_time", "record_date").alias("last_update_date")] if "update_time" in self.stored["houses"].names else []
        newest = self.read("houses").where("latest").groupBy("house_id").agg(
            F.max_by(F.struct(*attributes, *dated), F.struct("record_date", "seq")).alias("last"),
            F.min("first_seen_date").alias("first_seen_date"),
            F.max("record_date").alias("last_seen_date"),
        )
        clean = self.clean_days().where(F.col("run_date") <= F.lit(until)).groupBy("region").agg(F.max("run_date").alias("clean"))
        out = newest.select("house_id", "last.*", "first_seen_date", "last_seen_date").join(clean, "region", "left")
        out = out.withColumn("status", F.when(F.col("clean") > F.col("last_seen_date"), 0).otherwise(1))
        names = ["house_id", *attributes, "first_seen_date", "last_seen_date", *["last_update_date" for _ in dated], "status"]
        if kind is ing.RENT:
            return out.select(*names, F.lit(False).alias("detail_scraped"))
        return out.select(names)


def new_stream(spark: SparkSession, kind: ing.Kind, folder: str, attributes: tuple[str, ...] | None = None) -> CrawlStream:
    """A stream over a data folder whose tables go to a new folder in the shared checkpoint folder."""
    return CrawlStream(spark, kind, folder, os.path.join(checkpoint_dir(spark), f"stream-{kind.name}-{uuid.uuid4().hex}"), attributes)
