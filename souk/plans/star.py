"""The star schema: six dimensions and four facts.

Two forms of each table exist. The *rows* form (``customer_rows``,
``order_rows``, ...) is the deduplicated, joined content keyed by business ids
only; reports that never print a surrogate key are planned on it, so they pay
no key assignment. The keyed form (``dim_customer``, ``fact_order``, ...) adds
dense surrogate keys (see :mod:`souk.operators.keys`) and resolves references
to dimension keys; references that find no parent keep a NULL key and the row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.columns import MONEY, COORD, mean
from souk.operators.keys import BUCKET, dealt_by_key, key_bucket, with_surrogate_key
from souk.plans.lake import Lake, layer
from souk.plans.staging import (
    stg_category_translation, stg_customers, stg_geolocation, stg_order_items,
    stg_order_payments, stg_order_reviews, stg_orders, stg_products, stg_sellers,
)

ORDER_STAMPS = (
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
)


def date_key(c) -> F.Column:
    d = F.to_date(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


# ---------------------------------------------------------------- dimensions


def _one_per_customer(records: DataFrame, *keys: str) -> DataFrame:
    return records.groupBy(*keys).agg(
        *[F.max(c).alias(c) for c in ("customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state")]
    )


@layer
def customer_rows(lake: Lake) -> DataFrame:
    """One row per non-null customer_id with the maximum non-null value of each attribute."""
    return _one_per_customer(stg_customers(lake).where(F.col("customer_id").isNotNull()), "customer_id")


@layer
def dim_customer(lake: Lake) -> DataFrame:
    """Customer dimension: one row per per-order customer id, with a surrogate key."""
    records = dealt_by_key(stg_customers(lake).where(F.col("customer_id").isNotNull()), ["customer_id"])
    return with_surrogate_key(_one_per_customer(records, BUCKET, "customer_id"), "customer_key", ["customer_id"]).select(
        "customer_key", "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"
    )


@layer
def seller_rows(lake: Lake) -> DataFrame:
    s = stg_sellers(lake)
    return s.where(F.col("seller_id").isNotNull()).groupBy("seller_id").agg(
        *[F.max(c).alias(c) for c in ("seller_zip_code_prefix", "seller_city", "seller_state")]
    )


@layer
def dim_seller(lake: Lake) -> DataFrame:
    """Seller dimension: one row per seller id, with a surrogate key."""
    return with_surrogate_key(seller_rows(lake), "seller_key", ["seller_id"]).select(
        "seller_key", "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"
    )


@layer
def category_rows(lake: Lake) -> DataFrame:
    """Translated categories, then product categories that have no translation."""
    translated = (
        stg_category_translation(lake)
        .where(F.col("product_category_name").isNotNull())
        .groupBy("product_category_name")
        .agg(F.max("product_category_name_english").alias("product_category_name_english"))
    )
    untranslated = (
        stg_products(lake).select("product_category_name").where(F.col("product_category_name").isNotNull()).distinct()
        .join(translated.select("product_category_name"), "product_category_name", "left_anti")
        .select("product_category_name", F.lit(None).cast("string").alias("product_category_name_english"))
    )
    return translated.withColumn("untranslated", F.lit(0)).unionByName(untranslated.withColumn("untranslated", F.lit(1)))


@layer
def dim_category(lake: Lake) -> DataFrame:
    """Category dimension; translated categories take keys 1..t, the rest t+1..n.

    A catalogue has few categories, however many products it lists. One window numbers them in the order of all surrogate keys, and the
    tables behind them are read once instead of a second time for the sizes of buckets.
    """
    name = "product_category_name"
    in_order = Window.orderBy("untranslated", key_bucket([name]), name)
    return category_rows(lake).select(
        F.row_number().over(in_order).cast("bigint").alias("category_key"), name, "product_category_name_english"
    )


PRODUCT_ATTRS = (
    "product_name_lenght", "product_description_lenght", "product_photos_qty",
    "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
)


@layer
def product_rows(lake: Lake) -> DataFrame:
    """Staged products with a non-null id, joined to their category key and English name."""
    p = stg_products(lake).where(F.col("product_id").isNotNull())
    return p.join(dim_category(lake), "product_category_name", "left").select(
        "product_id", "category_key", "product_category_name", "product_category_name_english", *PRODUCT_ATTRS
    )


@layer
def product_categories(lake: Lake) -> DataFrame:
    """Products with the name of their category. Names are unique, so reports group by them and look keys up for the few results."""
    return stg_products(lake).where(F.col("product_id").isNotNull()).select("product_id", "product_category_name")


@layer
def named_product_rows(lake: Lake) -> DataFrame:
    """Staged products with a non-null id and their English category name, without any surrogate key."""
    p = stg_products(lake).where(F.col("product_id").isNotNull())
    names = category_rows(lake).select("product_category_name", "product_category_name_english")
    return p.join(names, "product_category_name", "left")


@layer
def product_keys(lake: Lake) -> DataFrame:
    """Staged products with a non-null id and their surrogate key.

    The key depends on the product's own row only, so assigning it needs no
    category lookup; the category is joined afterwards.
    """
    p = stg_products(lake).where(F.col("product_id").isNotNull())
    return with_surrogate_key(p, "product_key", ["product_id"])


@layer
def dim_product(lake: Lake) -> DataFrame:
    """Product dimension with category key and English name, and a surrogate key."""
    return product_keys(lake).join(dim_category(lake), "product_category_name", "left").select(
        "product_key", "product_id", "category_key", "product_category_name", "product_category_name_english", *PRODUCT_ATTRS
    )


def key_lookup(dim: DataFrame, business: str, key: str) -> DataFrame:
    """One surrogate key per business id (the lowest), so a reference never matches two rows."""
    return dim.groupBy(business).agg(F.min(key).alias(key))


@layer
def geolocation_rows(lake: Lake) -> DataFrame:
    """One row per zip prefix: maximum city and state, average coordinates (DECIMAL(12,8))."""
    g = stg_geolocation(lake).where(F.col("geolocation_zip_code_prefix").isNotNull())
    return g.groupBy("geolocation_zip_code_prefix").agg(
        F.max("geolocation_city").alias("geolocation_city"),
        F.max("geolocation_state").alias("geolocation_state"),
        mean("geolocation_lat", COORD).alias("avg_latitude"),
        mean("geolocation_lng", COORD).alias("avg_longitude"),
    )


@layer
def dim_geolocation(lake: Lake) -> DataFrame:
    """Geolocation dimension: one row per zip prefix, with a surrogate key."""
    return with_surrogate_key(geolocation_rows(lake), "geolocation_key", ["geolocation_zip_code_prefix"]).select(
        "geolocation_key", "geolocation_zip_code_prefix", "geolocation_city", "geolocation_state", "avg_latitude", "avg_longitude"
    )


@layer
def dim_date(lake: Lake) -> DataFrame:
    """Every calendar day from the first to the last purchase date, with calendar attributes."""
    span = stg_orders(lake).agg(
        F.min(F.to_date("order_purchase_timestamp")).alias("lo"), F.max(F.to_date("order_purchase_timestamp")).alias("hi")
    ).where(F.col("lo").isNotNull())
    d = F.col("full_date")
    dow = (F.weekday(d) + 1).cast("int")
    return span.select(F.explode(F.sequence("lo", "hi")).alias("full_date")).select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).alias("calendar_year"),
        F.quarter(d).alias("calendar_quarter"),
        F.month(d).alias("calendar_month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofmonth(d).alias("day_of_month"),
        dow.alias("day_of_week_number"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.when(dow >= 6, F.lit(1)).otherwise(F.lit(0)).alias("is_weekend"),
    )


# ---------------------------------------------------------------- facts


def one_per_key(lake: Lake, rows: Callable[[Lake], DataFrame], staged: Callable[[Lake], DataFrame], keys: list[str]) -> DataFrame:
    """``rows`` for numbering: stored ones as they are, or else one staged row per business key, found where it will be numbered."""
    stored = lake.written(rows.__name__)
    if stored is not None:
        return stored
    complete = staged(lake).dropna(subset=keys)
    return dealt_by_key(complete, keys).dropDuplicates([BUCKET, *keys])


@layer
def order_rows(lake: Lake) -> DataFrame:
    """One row per staged order id (repeats are copies and collapse), with its purchase date key."""
    o = stg_orders(lake).where(F.col("order_id").isNotNull()).dropDuplicates(["order_id"])
    return o.select(
        "order_id", "customer_id", date_key("order_purchase_timestamp").alias("purchase_date_key"),
        "order_status", *ORDER_STAMPS,
    )


@layer
def orders_with_customer(lake: Lake) -> DataFrame:
    """Order rows with the attributes of their customer record; ``customer_known`` is 1
    when the customer id has a dimension row (the order's customer key is non-null).

    Written orders hold a customer's key only, so there the id of an unknown customer is NULL."""
    written = lake.written("fact_order")
    if written is not None:
        c = dim_customer(lake).withColumn("customer_known", F.lit(1))
        return written.join(c, "customer_key", "left").drop("order_key", "customer_key")
    c = customer_rows(lake).select(
        "customer_id", F.lit(1).alias("customer_known"), "customer_unique_id", "customer_state", "customer_city",
        "customer_zip_code_prefix",
    )
    return order_rows(lake).join(c, "customer_id", "left")


@layer
def fact_order(lake: Lake) -> DataFrame:
    """Order fact: one row per order with customer key, purchase date key and a surrogate key."""
    orders = one_per_key(lake, order_rows, stg_orders, ["order_id"])
    orders = orders.withColumn("purchase_date_key", date_key("order_purchase_timestamp"))
    keyed = with_surrogate_key(orders, "order_key", ["order_id"])
    return keyed.join(dim_customer(lake).select("customer_id", "customer_key"), "customer_id", "left").select(
        "order_key", "order_id", "customer_key", "purchase_date_key", "order_status", *ORDER_STAMPS
    )


@layer
def item_rows(lake: Lake) -> DataFrame:
    """Staged items with order id and line number, with gross value (NULLs as 0)."""
    i = stg_order_items(lake).where(F.col("order_id").isNotNull() & F.col("order_item_id").isNotNull())
    gross = (F.coalesce("price", F.lit(0).cast(MONEY)) + F.coalesce("freight_value", F.lit(0).cast(MONEY))).cast(MONEY)
    return i.withColumn("item_gross_value", gross)


@layer
def fact_order_item(lake: Lake) -> DataFrame:
    """Order item fact with product and seller keys (NULL when unknown) and a surrogate key."""
    i = with_surrogate_key(item_rows(lake), "order_item_key", ["order_id", "order_item_id"])
    return (
        i.join(key_lookup(product_keys(lake), "product_id", "product_key"), "product_id", "left")
        .join(dim_seller(lake).select("seller_id", "seller_key"), "seller_id", "left")
        .select("order_item_key", "order_id", "order_item_id", "product_key", "seller_key", "shipping_limit_date", "price",
                "freight_value", "item_gross_value")
    )


@layer
def payment_rows(lake: Lake) -> DataFrame:
    return stg_order_payments(lake).where(F.col("order_id").isNotNull())


@layer
def fact_payment(lake: Lake) -> DataFrame:
    """Payment fact: one row per staged payment with an order id, with a surrogate key."""
    return with_surrogate_key(payment_rows(lake), "payment_key", ["order_id", "payment_sequential"])


@layer
def review_rows(lake: Lake) -> DataFrame:
    """One row per (review_id, order_id) pair; repeats are copies and collapse, so reports read only the columns they use."""
    reviews = stg_order_reviews(lake).where(F.col("review_id").isNotNull() & F.col("order_id").isNotNull())
    return reviews.dropDuplicates(["review_id", "order_id"])


@layer
def fact_review(lake: Lake) -> DataFrame:
    """Review fact with a surrogate key."""
    return with_surrogate_key(one_per_key(lake, review_rows, stg_order_reviews, ["review_id", "order_id"]), "review_key", ["review_id", "order_id"])


# ---------------------------------------------------------------- tables without their keys

UNKEYED = {
    "dim_customer": customer_rows, "dim_category": category_rows, "dim_product": named_product_rows, "dim_seller": seller_rows,
    "dim_geolocation": geolocation_rows, "dim_date": dim_date, "fact_order": order_rows, "fact_order_item": item_rows,
    "fact_payment": payment_rows, "fact_review": review_rows,
}


# rows that a written table holds too, and the columns it has besides
SERVED = {
    "dim_customer": (customer_rows, ["customer_key"]),
    "dim_product": (product_keys, ["category_key", "product_category_name_english"]),
    "dim_seller": (seller_rows, ["seller_key"]),
    "dim_geolocation": (geolocation_rows, ["geolocation_key"]),
    "fact_payment": (payment_rows, ["payment_key"]),
    "fact_review": (review_rows, ["review_key"]),
}


def serve_written(lake: Lake, table: str, df: DataFrame) -> None:
    """Let everything planned from now on read ``table`` from its files, and the rows behind it too where the table holds them."""
    lake.pin(table, df)
    if table in SERVED:
        rows, besides = SERVED[table]
        lake.pin(rows.__name__, df.drop(*besides))


def star_content(lake: Lake, table: str) -> DataFrame:
    """A star table for reports that read no surrogate key: as written, or else its rows before they are numbered."""
    written = lake.written(table)
    return UNKEYED[table](lake) if written is None else written
