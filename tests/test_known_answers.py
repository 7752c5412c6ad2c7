"""Reports over a few hand-made rows whose answers are known."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from souk.functions.columns import COORD, mean, to_money
from souk.plans import conditions, eda, explore, perf, star, star_checks, validation
from souk.plans.lake import Lake
from souk.session import warehouse_root
from souk.sources.raw import RAW_SCHEMAS

DAY = datetime(2022, 5, 1, 10)
# made-up rows; columns that are left out are NULL
ROWS = {
    "shop_orders": [
        {"order_id": "o1", "customer_id": "c1", "order_status": "delivered", "order_purchase_timestamp": DAY},
        {"order_id": "o1", "customer_id": "c1", "order_status": "delivered", "order_purchase_timestamp": DAY},
        {"order_id": "o2", "customer_id": "c1", "order_status": "created", "order_purchase_timestamp": DAY},
        {"order_id": "o3", "customer_id": "gone", "order_status": "created"},
    ],
    "order_items": [
        {"order_id": "o1", "order_item_id": 1, "product_id": "p1", "seller_id": "s1", "price": 10.0, "freight_value": 1.5},
        {"order_id": "o1", "order_item_id": 2, "product_id": "p2", "seller_id": "s1", "price": -2.0, "freight_value": -1.0},
        {"order_id": "o9", "order_item_id": 1, "product_id": "px", "seller_id": "sx", "price": None, "freight_value": 2.0},
    ],
    "order_payments": [{"order_id": "o1", "payment_sequential": 1, "payment_value": 0.0}, {"order_id": "o9", "payment_sequential": 1, "payment_value": 5.0}],
    "order_reviews": [{"review_id": "r1", "order_id": "o1", "review_score": 6}, {"review_id": "r2", "order_id": "o9", "review_score": None}],
    "shoppers": [{"customer_id": "c1", "customer_unique_id": "u1", "customer_state": "SP"}],
    "products": [
        {"product_id": "p1", "product_category_name": "casa", "product_width_cm": -1.0},
        {"product_id": "p2", "product_category_name": None, "product_weight_g": -1.0, "product_length_cm": 3.0, "product_height_cm": -4.0},
        {"product_id": "p3 ", "product_category_name": "casa"}, {"product_id": "p3", "product_category_name": "arte"},
    ],
    "sellers": [{"seller_id": "s1", "seller_state": "SP"}, {"seller_id": "s2", "seller_state": "RJ"}],
    "geolocation": [],
    "category_translation": [{"column1": "casa", "column2": "home"}],
}


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("raw"))
    for name, schema in RAW_SCHEMAS.items():
        rows = [tuple(row.get(c) for c in schema.names) for row in ROWS[name]]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{base}/{name}.parquet")
    return Lake(spark, base)


def found(df) -> dict:
    return {r[0]: r[1] for r in df.collect()}


def test_orders_without_items_are_no_orders_of_a_top_customer(lake):
    rows = eda.eda_top_customers(lake).collect()
    assert [(r["customer_unique_id"], r["orders"], r["total_item_value"]) for r in rows] == [("u1", 1, Decimal("8.50"))]


def test_null_checks_cover_order_ids_and_keys(lake):
    assert found(validation.val_critical_nulls(lake)) == {
        "fact_order.order_id": 0, "fact_order.customer_key": 1, "fact_order.purchase_date_key": 1, "fact_order_item.order_id": 0,
        "fact_order_item.product_key": 1, "fact_order_item.seller_key": 1, "fact_payment.order_id": 0, "fact_review.order_id": 0,
    }


def test_domain_checks_count_each_planted_value(lake):
    assert found(validation.val_domain(lake)) == {
        "review_score outside 1-5": 1, "negative price": 1, "negative freight": 1, "non-positive payment value": 1, "negative product weight": 1,
        "negative product length": 0, "negative product height": 1, "negative product width": 1,
    }


def test_missing_dimensions_are_counted(lake):
    assert found(star_checks.star_fk_coverage(lake)) == {
        "orders_without_customer_dimension": 1, "orders_without_purchase_date": 1, "items_without_product_dimension": 1, "items_without_seller_dimension": 1,
    }


def test_condition_flags_hold_zero_or_one(lake, spark):
    checks = found(validation.val_flag_domain(lake))
    assert len(checks) == 5 and set(checks.values()) == {0}
    bad = Lake(spark, lake.base)
    bad.pin("cond_payment", conditions.cond_payment(lake).withColumn("is_high_installment", F.lit(2)))
    assert found(validation.val_flag_domain(bad))["cond_payment.is_high_installment"] == 2


def test_sales_per_category_and_seller(lake):
    categories = {r["category"]: r for r in explore.eda_category_sales(lake).collect()}
    home = categories["home"]
    assert (home["item_rows"], home["orders"], home["products"], home["merchandise_sales"], home["freight_value"], home["item_plus_freight"]) == (
        1, 1, 1, Decimal("10.00"), Decimal("1.50"), Decimal("11.50"))
    sellers = {r["seller_id"]: r for r in explore.eda_seller_sales(lake).collect()}
    assert (sellers["s1"]["item_rows"], sellers["s1"]["orders_served"], sellers["s1"]["merchandise_sales"]) == (2, 1, Decimal("8.00"))
    assert sellers["s2"]["item_rows"] == 0


def test_repeated_keys_are_listed_with_their_contradictions(lake):
    rows = {tuple(r) for r in validation.chk_unique(lake).collect()}
    assert rows == {("fact_order", "o1", None, 2, 1), ("dim_product", "p3", None, 2, 2)}


def test_missing_parents_are_listed(lake):
    rows = {tuple(r) for r in validation.chk_foreign_keys(lake).collect()}
    assert rows == {
        ("fact_order.customer_id -> dim_customer", "gone", 1), ("fact_order_item.order_id -> fact_order", "o9", 1),
        ("fact_order_item.product_id -> dim_product", "px", 1), ("fact_order_item.seller_id -> dim_seller", "sx", 1),
        ("fact_payment.order_id -> fact_order", "o9", 1), ("fact_review.order_id -> fact_order", "o9", 1),
    }


def test_means_are_rounded_once(spark):
    scores = spark.range(10201).select(F.when(F.col("id") < 51, 4).otherwise(3).cast("decimal(18,2)").alias("v"))
    assert scores.agg(mean("v")).first()[0] == Decimal("3.00")  # 3.0049995
    places = spark.sql("SELECT cast(v AS decimal(12,8)) AS v FROM VALUES (-31.49446150), (-31.49446151) AS t(v)")
    assert places.agg(mean("v", COORD)).first()[0] == Decimal("-31.49446151")  # half away from zero
    signs = spark.sql("SELECT cast(v AS decimal(18,2)) AS v, g FROM VALUES (-0.01, 1), (0.00, 1), (0.01, 2), (0.02, 2), (NULL, 3) AS t(v, g)")
    assert {r["g"]: r["m"] for r in signs.groupBy("g").agg(mean("v").alias("m")).collect()} == {1: Decimal("-0.01"), 2: Decimal("0.02"), 3: None}


def test_an_amount_out_of_range_is_null(spark):
    df = spark.createDataFrame([(1e17,), (1.005,)], "v double")
    assert [r[0] for r in df.select(to_money("v")).collect()][0] is None


def test_review_report_reads_no_comments(lake):
    plan = perf.perf_review_report(lake)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "review_comment" not in plan


def test_facts_read_their_rows_twice_at_most(lake):
    """Once to number them and once for the sizes of the buckets."""
    for fact, column in ((star.fact_order(lake), "order_estimated_delivery_date"), (star.fact_order_item(lake), "shipping_limit_date")):
        assert fact._jdf.queryExecution().optimizedPlan().toString().count("Relation") <= 8 and column in fact.columns


def test_warehouse_root_stays_the_same(spark):
    assert warehouse_root(spark, "/x") == warehouse_root(spark, "/x/")
