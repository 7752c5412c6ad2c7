"""Staging: each raw table cleaned into typed values, row for row.

Staging never drops, merges or adds rows: text is trimmed and blanks become
NULL, zip prefixes become integers, money becomes DECIMAL(18,2), coordinates
DECIMAL(12,8), review date texts are parsed. Every step is a projection, so it
fuses into the scan's code-generated stage and reads only needed columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.columns import (
    clean_text, digits_to_int, parse_stamp_text, to_coord, to_money, to_whole,
)
from souk.plans.lake import Lake, layer

# staged table name -> raw table it comes from
STAGED_FROM = {
    "stg_orders": "shop_orders",
    "stg_order_items": "order_items",
    "stg_order_payments": "order_payments",
    "stg_order_reviews": "order_reviews",
    "stg_customers": "shoppers",
    "stg_products": "products",
    "stg_sellers": "sellers",
    "stg_geolocation": "geolocation",
    "stg_category_translation": "category_translation",
}


def _keep(c: str):
    return F.col(c).alias(c)


def _text(c: str, name: str | None = None):
    return clean_text(c).alias(name or c)


def stage_orders(raw: DataFrame) -> DataFrame:
    return raw.select(
        _text("order_id"), _text("customer_id"), _text("order_status"),
        *[_keep(c) for c in (
            "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
            "order_delivered_customer_date", "order_estimated_delivery_date",
        )],
    )


def stage_order_items(raw: DataFrame) -> DataFrame:
    return raw.select(
        _text("order_id"), _keep("order_item_id"), _text("product_id"), _text("seller_id"),
        _keep("shipping_limit_date"), to_money("price").alias("price"),
        to_money("freight_value").alias("freight_value"),
    )


def stage_order_payments(raw: DataFrame) -> DataFrame:
    return raw.select(
        _text("order_id"), _keep("payment_sequential"), _text("payment_type"),
        _keep("payment_installments"), to_money("payment_value").alias("payment_value"),
    )


def stage_order_reviews(raw: DataFrame) -> DataFrame:
    return raw.select(
        _text("review_id"), _text("order_id"), _keep("review_score"),
        _text("review_comment_title"), _text("review_comment_message"),
        parse_stamp_text("review_creation_date").alias("review_creation_date"),
        parse_stamp_text("review_answer_timestamp").alias("review_answer_timestamp"),
    )


def stage_customers(raw: DataFrame) -> DataFrame:
    return raw.select(
        _text("customer_id"), _text("customer_unique_id"),
        digits_to_int("customer_zip_code_prefix").alias("customer_zip_code_prefix"),
        _text("customer_city"), _text("customer_state"),
    )


def stage_products(raw: DataFrame) -> DataFrame:
    return raw.select(
        _text("product_id"), _text("product_category_name"),
        *[to_whole(c).alias(c) for c in ("product_name_lenght", "product_description_lenght", "product_photos_qty")],
        *[to_money(c).alias(c) for c in ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")],
    )


def stage_sellers(raw: DataFrame) -> DataFrame:
    return raw.select(
        _text("seller_id"), digits_to_int("seller_zip_code_prefix").alias("seller_zip_code_prefix"),
        _text("seller_city"), _text("seller_state"),
    )


def stage_geolocation(raw: DataFrame) -> DataFrame:
    return raw.select(
        digits_to_int("geolocation_zip_code_prefix").alias("geolocation_zip_code_prefix"),
        to_coord("geolocation_lat").alias("geolocation_lat"),
        to_coord("geolocation_lng").alias("geolocation_lng"),
        _text("geolocation_city"), _text("geolocation_state"),
    )


def stage_category_translation(raw: DataFrame) -> DataFrame:
    return raw.select(_text("column1", "product_category_name"), _text("column2", "product_category_name_english"))


STAGERS = {
    "stg_orders": stage_orders,
    "stg_order_items": stage_order_items,
    "stg_order_payments": stage_order_payments,
    "stg_order_reviews": stage_order_reviews,
    "stg_customers": stage_customers,
    "stg_products": stage_products,
    "stg_sellers": stage_sellers,
    "stg_geolocation": stage_geolocation,
    "stg_category_translation": stage_category_translation,
}


@layer
def stg_orders(lake: Lake) -> DataFrame:
    """Raw orders with trimmed text; blank text NULL; timestamps unchanged."""
    return stage_orders(lake.raw("shop_orders"))


@layer
def stg_order_items(lake: Lake) -> DataFrame:
    """Raw items with trimmed ids and money as DECIMAL(18,2)."""
    return stage_order_items(lake.raw("order_items"))


@layer
def stg_order_payments(lake: Lake) -> DataFrame:
    """Raw payments with trimmed text and money as DECIMAL(18,2)."""
    return stage_order_payments(lake.raw("order_payments"))


@layer
def stg_order_reviews(lake: Lake) -> DataFrame:
    """Raw reviews with trimmed text, blank comments NULL and parsed date texts."""
    return stage_order_reviews(lake.raw("order_reviews"))


@layer
def stg_customers(lake: Lake) -> DataFrame:
    """Raw shoppers with trimmed text and the zip prefix as an integer."""
    return stage_customers(lake.raw("shoppers"))


@layer
def stg_products(lake: Lake) -> DataFrame:
    """Raw products: trimmed category, counts as integers, measures as DECIMAL(18,2)."""
    return stage_products(lake.raw("products"))


@layer
def stg_sellers(lake: Lake) -> DataFrame:
    """Raw sellers with trimmed text and the zip prefix as an integer."""
    return stage_sellers(lake.raw("sellers"))


@layer
def stg_geolocation(lake: Lake) -> DataFrame:
    """Raw geolocation: integer zip, DECIMAL(12,8) coordinates, trimmed text."""
    return stage_geolocation(lake.raw("geolocation"))


@layer
def stg_category_translation(lake: Lake) -> DataFrame:
    """The category translation with trimmed names and meaningful column names."""
    return stage_category_translation(lake.raw("category_translation"))
