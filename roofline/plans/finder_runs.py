"""Scoring jobs and the three finder runs (full scan, rescore, no-scrape).

The model is a callable; the registered jobs use :func:`replay_stored_reply`, which
answers each request with the house's latest stored model reply, so a run over
stored data is deterministic and repeatable.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roofline.functions.shipping import ship_by_value
from roofline.operators import estate_scan as es
from roofline.operators import finder as fd
from roofline.operators import flags as fl
from roofline.operators import scoring as sc
from roofline.operators.market import latest
from roofline.operators.merge import upsert_history
from roofline.plans.finder_jobs import Finder
from roofline.session import materialize

ship_by_value(__name__)

# Columns that bulk updates may change.
FLAGS = ("status", "last_seen_date", "detail_scraped", "detail_scraped_at", "downloaded", "local_path", "notified")


def replay_stored_reply(request: dict, images: list) -> str:
    """A model that returns the stored reply joined to the request (for replays and tests)."""
    reply = request.get("stored_reply")
    if reply is None:
        raise LookupError(f"no stored reply for house {request.get('house_id')}")
    return reply


def _payloads(f: Finder, houses: DataFrame) -> DataFrame:
    cands = fd.rescore_candidates(f.rentals, f.watchlist, f.manifest)[0].join(houses, "house_id", "left_semi")
    return sc.photo_payloads(cands, f.tables.photo_files)


def _requests(f: Finder, houses: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    comparison = f.comparison if houses is None else f.comparison.join(houses, "house_id", "left_semi")
    pool = houses if houses is not None else comparison.select("house_id")
    payloads = _payloads(f, pool)
    counts = payloads.groupBy("house_id").agg(F.count(F.lit(1)).alias("photo_count"))
    return sc.scoring_requests(f.rentals, comparison, counts), payloads


def scoring_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return _requests(Finder(spark, base_dir))[0]


def photo_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Finder(spark, base_dir)
    return sc.photo_payloads(fd.rescore_candidates(f.rentals, f.watchlist, f.manifest)[0], f.tables.photo_files)


def _with_stored_reply(f: Finder, requests: DataFrame) -> DataFrame:
    stored = f.scores.groupBy("house_id").agg(F.max_by("raw_output", "score_date").alias("stored_reply"))
    return requests.join(stored, "house_id", "left")


def _score(f: Finder, houses: DataFrame | None, model=replay_stored_reply) -> DataFrame:
    requests, payloads = _requests(f, houses)
    return sc.score_listings(_with_stored_reply(f, requests), payloads, model)


def score_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every scoring request (replaying stored replies as the model)."""
    return _score(Finder(spark, base_dir), None)


def _store_and_alert(f: Finder, scored: DataFrame, rescore: bool, out_dir: str | None) -> DataFrame:
    """The run's alerts. With ``out_dir``, the rentals, the alerts and the scores, with sent
    ones acknowledged, are stored there; a rerun on the same input leaves them unchanged."""
    # written once, so that the model is asked once and all branches see the same replies
    scored = materialize(scored, "new_scores")
    new = scored.where(F.col("error").isNull()).select(
        "house_id", f.as_of.alias("score_date"), "scores", "summary", "raw_output"
    )
    prior = f.scores
    if rescore:
        prior = prior.where(F.col("score_date") != f.as_of)
    table = fd.score_table(new, prior=prior)
    alerts = fd.pending_alerts(table.join(new.select("house_id"), "house_id", "left_semi"), f.rentals, f.as_of)
    if out_dir is not None:
        sent = fd.acknowledge(table, alerts.where("send").select("house_id"), f.as_of)
        for name, df in (("rental_details", f.rentals), ("alerts", alerts), ("rental_scores", sent)):
            df.write.mode("overwrite").parquet(os.path.join(out_dir, name))
    return alerts


def finder_rescore(spark: SparkSession, base_dir: str, model: sc.Model = replay_stored_reply,
                   out_dir: str | None = None) -> DataFrame:
    """Clear today's scores, rescore active watched rentals with downloaded photos, alert."""
    f = Finder(spark, base_dir)
    houses = fd.rescore_candidates(f.rentals, f.watchlist, f.manifest)[0].select("house_id")
    return _store_and_alert(f, _score(f, houses, model), rescore=True, out_dir=out_dir)


def finder_no_scrape(spark: SparkSession, base_dir: str, model: sc.Model = replay_stored_reply,
                     out_dir: str | None = None) -> DataFrame:
    """Score the watched rentals unscored today that pass their estate's criteria, alert."""
    f = Finder(spark, base_dir)
    houses = fd.unscored_watchlist(f.rentals, f.watchlist, f.scores, f.as_of).select("house_id")
    return _store_and_alert(f, _score(f, houses, model), rescore=False, out_dir=out_dir)


def _scan(f: Finder, as_of: Column) -> tuple[DataFrame, DataFrame]:
    """The rental table after the estates' scan, and the rent history rows that it adds."""
    found = materialize(es.found_rentals(f.scope, f.found), "found_rentals")
    missing = es.missing_rentals(f.rentals, f.found, f.watchlist, f.scores)
    return materialize(es.apply_scan(f.rentals, found, missing, as_of), "scanned_rentals"), es.scan_history(f.rentals, found, as_of)


def estate_scan_ingest(spark: SparkSession, base_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """The stored rental table brought up to date from the watched estates' own pages.

    With ``out_dir``, the table and the rent history with the scan's rows are stored there.
    """
    f = Finder(spark, base_dir)
    day = F.lit(as_of).cast("date") if as_of else latest(f.tables.rent_observations)
    rentals, added = _scan(f, day)
    if out_dir is not None:
        history = upsert_history(f.housing.rent_history, added.select(f.housing.rent_history.columns))
        history.write.mode("overwrite").parquet(os.path.join(out_dir, "rent_history"))
        rentals.write.mode("overwrite").parquet(os.path.join(out_dir, "rental_details"))
    return rentals.drop("detail_scraped")


def finder_full_scan(spark: SparkSession, base_dir: str, model: sc.Model = replay_stored_reply,
                     out_dir: str | None = None) -> DataFrame:
    """Scan watched estates, delist missing, upsert rentals, score what needs it, alert."""
    f = Finder(spark, base_dir)
    f.housing.__dict__["rent_listings"] = _scan(f, f.as_of)[0]
    houses = fd.needs_scoring(f.scope, f.scores).select("house_id")
    return _store_and_alert(f, _score(f, houses, model), rescore=False, out_dir=out_dir)


def flagged_tables(f: Finder) -> dict[str, tuple[list[str], DataFrame, list[DataFrame]]]:
    """For each table with flags its key, its rows, and the logs of flag changes.

    * Rentals seen on the latest crawl day are active and last seen then; those missing from
      their watched estate's pages are delisted; those with photo files have had their
      detail page read when the last file was written.
    * Photos with a file are downloaded, with its path.
    * Today's scores that are sent as alerts are notified.
    """
    house = ["house_id"]
    seen = f.housing.rent_valid.where(F.col("record_date") == f.as_of)
    scanned = f.pages.pages.where(F.col("kind") == "community").select("community_id").distinct()
    delisted = fd.delist_watched(f.rentals, f.watchlist, f.scope, f.scores, scanned)
    files = f.tables.photo_files.select("path", "modification_time").withColumn("house_id", F.split("path", "/")[1])
    read = files.groupBy("house_id").agg(F.max("modification_time").alias("at"))
    sent = fd.pending_alerts(f.scores, f.rentals, f.as_of).where("send").withColumn("score_date", f.as_of)
    end_of_day = F.date_add(f.as_of, 1)
    # photos as the detail pages list them, before anything is known about their files
    photos = f.manifest.withColumns({"local_path": F.lit(None).cast("string"), "downloaded": F.lit(False)})
    rentals = f.rentals.withColumn("detail_scraped_at", F.lit(None).cast("timestamp_ntz"))
    return {
        "rentals": (house, rentals, [
            fl.changes(seen, house, F.col("observed_at"), status=F.lit(1), last_seen_date=F.col("record_date")),
            fl.changes(delisted, house, end_of_day, status=F.lit(0)),
            fl.changes(read, house, F.col("at"), detail_scraped=F.lit(True), detail_scraped_at=F.col("at")),
        ]),
        "photos": (["path"], photos, [
            fl.changes(files, ["path"], F.col("modification_time"), downloaded=F.lit(True), local_path=F.col("path")),
        ]),
        "scores": (["house_id", "score_date"], f.scores, [
            fl.changes(sent, ["house_id", "score_date"], end_of_day, notified=F.lit(True)),
        ]),
    }


def patch_flags(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply all flag changes to rentals, photos and scores, and show the flags of each changed row.

    Returns (target, row_key, flags). With ``out_dir``, the three tables are stored there.
    """
    shown = []
    for name, (key, table, logs) in flagged_tables(Finder(spark, base_dir)).items():
        rows = materialize(fl.patched(table, key, *logs), name)
        if out_dir is not None:
            rows.write.mode("overwrite").parquet(os.path.join(out_dir, name))
        log = reduce(DataFrame.unionByName, logs)
        flags = [c for c in FLAGS if c in rows.columns]
        values = F.create_map(*[x for c in flags for x in (F.lit(c), F.col(c).cast("string"))])
        changed = rows.join(log.select(key).distinct(), key, "left_semi")
        shown.append(changed.select(F.lit(name).alias("target"), F.concat_ws(" ", *key).alias("row_key"), values.alias("flags")))
    return reduce(DataFrame.unionByName, shown)


def write_finder_tables(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Store the finder's tables: watchlist, commute cache, photo table and manifest,
    houses still needing a detail page, rentals with watched delistings applied, the
    day's alerts, and the score table with sent alerts acknowledged (today only).
    Every table is rebuilt from the inputs, so a rerun leaves them unchanged."""
    f = Finder(spark, base_dir)
    scanned_ids = f.pages.pages.where(F.col("kind") == "community").select("community_id").distinct()
    delist = fd.delist_watched(f.rentals, f.watchlist, f.scope, f.scores, scanned_ids)
    rentals = sc.patch(f.rentals, delist.select("house_id", F.col("new_status").alias("status")), ["house_id"], ["status"])
    alerts = fd.pending_alerts(f.scores, f.rentals, f.as_of)
    scores = fd.acknowledge(f.scores, alerts.where("send").select("house_id"), f.as_of)
    tables = {
        "watchlist_communities": f.watchlist,
        "community_commute": f.commute,
        "rental_photos": f.pages.photos,
        "photo_manifest": f.manifest,
        "detail_needed": fd.rescore_candidates(f.rentals, f.watchlist, f.manifest)[1],
        "rental_details": rentals,
        "alerts": alerts,
        "rental_scores": scores,
    }
    written = {}
    for name, df in tables.items():
        path = os.path.join(out_dir, name)
        df.write.mode("overwrite").parquet(path)
        written[name] = path
    return written
