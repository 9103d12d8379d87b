"""Market reports against independent reference SQL at sf0.01."""

import os

import pytest

from roofline.plans import reports as rp
from tests.conftest import data_root
from tests.oracle import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


def test_weekly_set_isolates_failures(spark, sf001):
    def broken():
        raise ValueError("made-up failure for the test")

    status = rp.run_report_set(
        spark, sf001, ("new_listings", "broken"),
        builders={"new_listings": lambda: rp.new_listings(spark, sf001), "broken": broken},
    )
    rows = {r.query_name: r for r in status.collect()}
    assert rows["new_listings"].status == "ok"
    assert rows["broken"].status == "error" and rows["broken"].row_count == 0
