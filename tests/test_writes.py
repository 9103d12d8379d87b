"""Table-writing jobs: each writes its tables, and a rerun on the same input changes nothing."""

import datetime as dt
import os

from pyspark.sql import functions as F
from roofline.operators import ingest as ing
from roofline.plans import finder_jobs, ingest_jobs, page_jobs, reports


def _snapshot(spark, paths):
    return {k: sorted(spark.read.parquet(p).collect()) for k, p in paths.items()}


def test_sale_ingest_rerun_is_idempotent(spark, sf0001, tmp_path):
    out = str(tmp_path / "sale")
    first = _snapshot(spark, ingest_jobs.write_sale_ingest(spark, sf0001, out))
    second = _snapshot(spark, ingest_jobs.write_sale_ingest(spark, sf0001, out))
    assert first == second
    assert set(first) == {"quarantine", "history", "snapshots", "listings"}
    reasons = {r.reason for r in first["quarantine"]}
    assert reasons <= {"missing_house_id", "missing_title"}


def test_rent_and_page_ingest_write_tables(spark, sf0001, tmp_path):
    rent = ingest_jobs.write_rent_ingest(spark, sf0001, str(tmp_path / "rent"))
    assert spark.read.parquet(rent["listings"]).count() == ingest_jobs.rent_ingest(spark, sf0001).count()
    pages = page_jobs.write_page_ingest(spark, sf0001, str(tmp_path / "pages"), ing.SALE)
    assert set(pages) == {"page_outcomes", "crawl_completeness", "history", "snapshots", "listings"}
    assert spark.read.parquet(pages["listings"]).count() == page_jobs.sale_page_ingest(spark, sf0001).count()


def test_report_set_writes_results_and_status(spark, sf0001, tmp_path):
    out = str(tmp_path / "reports")
    status = {r.query_name: r for r in reports.market_analysis(spark, sf0001, dt.date(2024, 5, 11), out).collect()}
    assert len(status) == 12
    for name, r in status.items():
        assert r.status in ("ok", "empty")
        assert spark.read.parquet(os.path.join(out, name)).count() == r.row_count
    assert spark.read.parquet(os.path.join(out, "_status")).count() == 12


def test_detail_needed_is_the_complement(spark, sf001):
    have = {r.house_id for r in finder_jobs.rescore_candidates(spark, sf001).collect()}
    need = {r.house_id for r in finder_jobs.detail_needed(spark, sf001).collect()}
    assert not (have & need)


def test_finder_tables_rerun_is_idempotent(spark, sf001, tmp_path):
    from roofline.plans import finder_runs

    out = str(tmp_path / "finder")
    first = _snapshot(spark, finder_runs.write_finder_tables(spark, sf001, out))
    second = _snapshot(spark, finder_runs.write_finder_tables(spark, sf001, out))
    assert first == second
    sent = {r.house_id for r in first["alerts"] if r.send}
    for r in first["rental_scores"]:
        if r.notified:
            assert r.house_id in sent


def test_ranking_csv_round_trip(spark, sf001, tmp_path):
    from roofline.operators.commute import EXPORT_COLUMNS

    path = str(tmp_path / "ranking")
    rows = finder_jobs.ranking_export(spark, sf001, path=path)
    back = spark.read.option("header", True).option("inferSchema", False).csv(path)
    assert back.columns == list(EXPORT_COLUMNS)
    typed = back.select(*[F.col(c).cast(t) for c, t in rows.dtypes])
    assert sorted(typed.collect()) == sorted(rows.collect())


def test_files_of_three_schema_versions_are_read_together(spark, tmp_path):
    # made-up rentals: the second and third version each added a column, and the first had one more
    first = spark.createDataFrame([("a", 1, "x")], "house_id string, status int, dropped string")
    second = spark.createDataFrame([("b", None, 0), ("c", True, 1)], "house_id string, detail_scraped boolean, status int")
    third = second.where("house_id = 'c'").selectExpr("'d' AS house_id", "detail_scraped", "TIMESTAMP_NTZ'2024-01-02' AS detail_scraped_at", "status")
    folders = [str(tmp_path / name) for name in "123"]
    for table, folder in zip((first, second, third), folders, strict=True):
        table.write.parquet(folder)
    found = ingest_jobs.read_versions(spark, folders)
    assert found.columns == ingest_jobs.RENTAL_TABLE.names
    rows = {r.house_id: (r.status, r.detail_scraped, str(r.detail_scraped_at)) for r in found.collect()}
    assert rows == {"a": (1, False, "None"), "b": (0, False, "None"), "c": (1, True, "None"), "d": (1, True, "2024-01-02 00:00:00")}
