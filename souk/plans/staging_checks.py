"""Quality counts over the staged tables: NULL keys, out-of-range numbers, chronology, orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.operators.profile import labelled_counts, orphan_count, row_counts, union_all
from souk.operators.ranking import top_k
from souk.plans import staging
from souk.plans.lake import Lake, layer
from souk.plans.staging import (
    STAGED_FROM, stg_category_translation, stg_customers, stg_order_items, stg_order_payments, stg_order_reviews, stg_orders, stg_products, stg_sellers,
)


def _nulls(df: DataFrame, prefix: str, cols: list[str]) -> DataFrame:
    return labelled_counts(df, [(f"{prefix}.{c}", F.col(c).isNull()) for c in cols])


@layer
def stg_null_keys(lake: Lake) -> DataFrame:
    """NULL key values per staged key column (blank ids became NULL in staging)."""
    return union_all([
        _nulls(stg_customers(lake), "customers", ["customer_id", "customer_unique_id"]),
        _nulls(stg_orders(lake), "orders", ["order_id", "customer_id"]),
        _nulls(stg_order_items(lake), "order_items", ["order_id", "product_id", "seller_id"]),
        _nulls(stg_products(lake), "products", ["product_id"]),
        _nulls(stg_sellers(lake), "sellers", ["seller_id"]),
        _nulls(stg_order_payments(lake), "payments", ["order_id"]),
        _nulls(stg_order_reviews(lake), "reviews", ["order_id"]),
    ])


@layer
def stg_numeric_quality(lake: Lake) -> DataFrame:
    """Staged rows with negative money or measures, bad installments or invalid scores."""
    c = F.col
    return union_all([
        labelled_counts(stg_order_items(lake), [
            ("negative_price", c("price") < 0), ("negative_freight", c("freight_value") < 0),
        ]),
        labelled_counts(stg_order_payments(lake), [
            ("negative_payment", c("payment_value") < 0),
            ("non_positive_installments", c("payment_installments") <= 0),
        ]),
        labelled_counts(stg_order_reviews(lake), [("invalid_review_score", ~c("review_score").between(1, 5))]),
        labelled_counts(stg_products(lake), [
            ("negative_weight", c("product_weight_g") < 0), ("negative_length", c("product_length_cm") < 0),
            ("negative_height", c("product_height_cm") < 0), ("negative_width", c("product_width_cm") < 0),
        ]),
    ])


@layer
def stg_chronology(lake: Lake) -> DataFrame:
    """Staged orders whose lifecycle timestamps are in an impossible order."""
    c = F.col
    purchase = c("order_purchase_timestamp")
    return labelled_counts(stg_orders(lake), [
        ("approval_before_purchase", c("order_approved_at") < purchase),
        ("carrier_before_purchase", c("order_delivered_carrier_date") < purchase),
        ("delivery_before_purchase", c("order_delivered_customer_date") < purchase),
        ("delivery_before_carrier", c("order_delivered_customer_date") < c("order_delivered_carrier_date")),
    ])


@layer
def stg_orphans(lake: Lake) -> DataFrame:
    """Staged child rows whose reference finds no parent; NULL references are orphans."""
    orders, items = stg_orders(lake), stg_order_items(lake)
    return union_all([
        orphan_count("orders_without_customer", orders, stg_customers(lake), "customer_id", "customer_id"),
        orphan_count("items_without_order", items, orders, "order_id", "order_id"),
        orphan_count("items_without_product", items, stg_products(lake), "product_id", "product_id"),
        orphan_count("items_without_seller", items, stg_sellers(lake), "seller_id", "seller_id"),
        orphan_count("payments_without_order", stg_order_payments(lake), orders, "order_id", "order_id"),
        orphan_count("reviews_without_order", stg_order_reviews(lake), orders, "order_id", "order_id"),
    ])


@layer
def stg_row_counts(lake: Lake) -> DataFrame:
    """Rows of each staged table."""
    return row_counts([(name, getattr(staging, name)(lake)) for name in STAGED_FROM])


@layer
def stg_translation_top(lake: Lake) -> DataFrame:
    """The hundred most common (category, English name) pairs of staged products, untranslated included."""
    t = stg_category_translation(lake).select(
        F.col("product_category_name").alias("translated_name"), "product_category_name_english"
    )
    p = stg_products(lake).select("product_category_name")
    g = p.join(t, p["product_category_name"] == t["translated_name"], "left").groupBy(
        "product_category_name", "product_category_name_english"
    ).agg(F.count(F.lit(1)).alias("product_count"))
    return top_k(g, 100, [
        F.col("product_count").desc(), F.col("product_category_name").asc_nulls_first(),
        F.col("product_category_name_english").asc_nulls_first(),
    ])
