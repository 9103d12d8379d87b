"""SQL over the registered views gives the same rows as the DataFrame jobs."""

from roofline.plans import ingest_jobs, reports
from roofline.plans.views import run_sql


def test_sql_over_views_matches_jobs(spark, sf001):
    by_sql = run_sql(
        spark, sf001,
        "SELECT region, count(*) AS n FROM property_details WHERE status = :s GROUP BY region",
        {"s": 1},
    )
    jobs = ingest_jobs.table_scan(spark, sf001, status=1).groupBy("region").count().withColumnRenamed("count", "n")
    assert sorted(by_sql.collect()) == sorted(jobs.collect())
    changes = run_sql(spark, sf001, "SELECT house_id, record_date, diff FROM v_house_price_changes WHERE diff < 0")
    assert changes.count() == reports.price_changes(spark, sf001).where("diff < 0").count()
