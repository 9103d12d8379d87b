"""Commute and comparables jobs against independent reference SQL."""

import os

import pytest

from roofline.plans import finder_jobs as fj
from roofline.plans import finder_sql as sql
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = [
    ("parse_routes", sql.PARSE_ROUTES),
    ("uncached_communities", sql.UNCACHED_COMMUNITIES),
    ("commute_enrich", sql.COMMUTE_ENRICH),
    ("commute_table", sql.COMMUTE_TABLE),
    ("commute_communities", sql.COMMUTE_COMMUNITIES),
    ("commute_scores", sql.COMMUTE_SCORES),
    ("commute_ranking", sql.COMMUTE_RANKING),
    ("best_per_community", sql.BEST_PER_COMMUNITY),
    ("candidate_distribution", sql.CANDIDATE_DISTRIBUTION),
    ("market_comparables", sql.MARKET_COMPARABLES),
    ("search_communities", sql.SEARCH_COMMUNITIES),
    ("merge_watchlist", sql.MERGE_WATCHLIST),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, con, name, query):
    assert_same(getattr(fj, name)(spark, folder), con, query)
