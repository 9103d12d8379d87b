"""Ingest jobs against independent reference SQL at sf0.01."""

import os

import pytest

from roofline.plans import ingest_jobs as ij
from roofline.plans import ingest_sql as sql
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = [
    ("sale_ingest", sql.SALE_INGEST),
    ("sale_history", sql.SALE_HISTORY),
    ("sale_snapshots", sql.SALE_SNAPSHOTS),
    ("capture_changes", sql.CAPTURE_CHANGES),
    ("latest_prices", sql.LATEST_PRICES),
    ("dedup_latest", sql.DEDUP_LATEST),
    ("normalize_observations", sql.NORMALIZE_OBSERVATIONS),
    ("rent_ingest", sql.RENT_INGEST),
    ("rent_history", sql.RENT_HISTORY),
    ("rent_snapshots", sql.RENT_SNAPSHOTS),
    ("table_scan", sql.TABLE_SCAN),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, con, name, query):
    assert_same(getattr(ij, name)(spark, folder), con, query)
