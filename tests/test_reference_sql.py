"""Every report with a reference statement returns the statement's rows, on regular and odd data."""

from __future__ import annotations

import pytest

from souk.plans.lake import Lake
from souk.plans.reference_sql import reference_names, reference_sql

from helpers import assert_same, duck, report_function

STREAMS = {"delivery_lateness_stream", "review_score_stream"}
NAMES = reference_names()


@pytest.fixture(scope="module")
def lakes(spark, data_dir):
    return {}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql(spark, data_dir, lakes, folder, name):
    base = f"{data_dir}/{folder}"
    fn = report_function(name)
    if name in STREAMS or name == "raw_preflight":
        result = fn(spark, base)
    else:
        lake = lakes.setdefault(folder, Lake(spark, base))
        result = fn(lake)
    con = duck(base)
    assert_same(result.toPandas(), con.execute(reference_sql(name)).df(), name)
