"""Product rankings against a brute-force ranking of the whole product report in pandas."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest

from souk.plans.business import biz_n_top_products, biz_o_high_freight
from souk.plans.lake import Lake
from souk.plans.views import vw_product_performance

from helpers import assert_same


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lake(request, spark, data_dir):
    return Lake(spark, f"{data_dir}/{request.param}")


def test_top_products_are_the_fifty_highest_item_values(lake):
    whole = vw_product_performance(lake).toPandas()
    ranked = whole.sort_values(["item_value", "product_id", "product_key"], ascending=[False, True, True]).head(50)
    got = biz_n_top_products(lake).toPandas()
    assert_same(got, ranked[list(got.columns)], "biz_n_top_products")


def test_high_freight_products_rank_by_freight_share_of_value(lake):
    whole = vw_product_performance(lake).toPandas()
    sold = whole[whole["item_value"] > 0].copy()
    cent = Decimal("0.01")
    sold["freight_to_item_value_pct"] = [
        (Decimal(f) * 100 / Decimal(v)).quantize(cent, rounding=ROUND_HALF_UP)
        for f, v in zip(sold["freight_value"], sold["item_value"])
    ]
    ranked = sold.sort_values(
        ["freight_to_item_value_pct", "product_id", "product_key"], ascending=[False, True, True]
    ).head(50)
    got = biz_o_high_freight(lake).toPandas()
    assert_same(got, ranked[list(got.columns)], "biz_o_high_freight")
