"""Profiling of the raw tables as delivered: nulls, keys, duplicates, ranges, orphans, totals.

Raw values are used as read: ids are not trimmed, money is rounded to cents
only where a report sums it. Reports that combine items, payments and reviews
aggregate each to the order first; where a report defines its average over
item-review pairs, the pairs are weighted from per-order aggregates instead of
being materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.columns import MONEY, RATIO, avg_6, count_if, mean, mean_of, money_sum, parse_stamp_text, to_money
from souk.operators.profile import (
    beside, column_inventory, duplicate_values, key_profile, labelled_counts, null_profile, orphan_count, row_counts, union_all,
)
from souk.operators.ranking import top_k
from souk.plans.lake import Lake, layer
from souk.sources.raw import RAW_TABLES


@layer
def eda_row_counts(lake: Lake) -> DataFrame:
    """Rows of each raw table, repeats included."""
    return row_counts([(n, lake.raw(n)) for n in RAW_TABLES])


@layer
def eda_column_inventory(lake: Lake) -> DataFrame:
    """Per raw column: table, position, name, type, nullability and non-NULL rows."""
    return union_all(column_inventory(lake.raw(n), n) for n in RAW_TABLES)


@layer
def eda_null_profile(lake: Lake) -> DataFrame:
    """Per raw column: rows, NULL rows and NULL percentage (blank text is not NULL)."""
    return union_all(null_profile(lake.raw(n), n) for n in RAW_TABLES)


@layer
def eda_key_uniqueness(lake: Lake) -> DataFrame:
    """Candidate keys of the raw tables: rows, distinct non-null key values, duplicate excess."""
    r = lake.raw
    return union_all([
        key_profile(r("shop_orders"), "orders.order_id", ["order_id"]),
        key_profile(r("order_items"), "order_items.order_id+order_item_id", ["order_id", "order_item_id"]),
        key_profile(r("order_payments"), "payments.order_id+payment_sequential", ["order_id", "payment_sequential"]),
        key_profile(r("order_reviews"), "reviews.review_id", ["review_id"]),
        key_profile(r("order_reviews"), "reviews.order_id+review_id", ["order_id", "review_id"]),
        key_profile(r("shoppers"), "customers.customer_id", ["customer_id"]),
        key_profile(r("shoppers"), "customers.customer_unique_id", ["customer_unique_id"]),
        key_profile(r("products"), "products.product_id", ["product_id"]),
        key_profile(r("sellers"), "sellers.seller_id", ["seller_id"]),
        key_profile(r("category_translation"), "translation.column1", ["column1"]),
    ])


@layer
def eda_duplicate_records(lake: Lake) -> DataFrame:
    """Raw key values that occur on more than one row, with their counts."""
    r = lake.raw
    return union_all([
        duplicate_values(r("shop_orders"), "orders.order_id", "order_id"),
        duplicate_values(r("shoppers"), "customers.customer_id", "customer_id"),
        duplicate_values(r("products"), "products.product_id", "product_id"),
        duplicate_values(r("sellers"), "sellers.seller_id", "seller_id"),
        duplicate_values(r("category_translation"), "translation.column1", "column1"),
    ])


@layer
def eda_invalid_values(lake: Lake) -> DataFrame:
    """Eight range and chronology checks on raw values; a NULL operand never counts."""
    r = lake.raw
    o = F.col
    purchase = o("order_purchase_timestamp")
    delivered = o("order_delivered_customer_date")
    return union_all([
        labelled_counts(r("order_items"), [
            ("invalid_price", o("price") <= 0), ("invalid_freight", o("freight_value") < 0),
        ]),
        labelled_counts(r("order_payments"), [
            ("invalid_payment", o("payment_value") < 0), ("invalid_installments", o("payment_installments") <= 0),
        ]),
        labelled_counts(r("order_reviews"), [("invalid_review_score", ~o("review_score").between(1, 5))]),
        labelled_counts(r("products"), [(
            "invalid_dimensions",
            (o("product_weight_g") < 0) | (o("product_length_cm") < 0) | (o("product_height_cm") < 0)
            | (o("product_width_cm") < 0),
        )]),
        labelled_counts(r("shop_orders"), [
            ("invalid_chronology",
             (o("order_approved_at") < purchase) | (o("order_delivered_carrier_date") < purchase)
             | (delivered < purchase) | (delivered < o("order_delivered_carrier_date"))),
            ("delivered_late", delivered > o("order_estimated_delivery_date")),
        ]),
    ])


@layer
def eda_orphans(lake: Lake) -> DataFrame:
    """Seven raw referential checks with exact, case- and space-sensitive matching."""
    r = lake.raw
    products = r("products")
    return union_all([
        orphan_count("orders_to_customers", r("shop_orders"), r("shoppers"), "customer_id", "customer_id"),
        orphan_count("items_to_orders", r("order_items"), r("shop_orders"), "order_id", "order_id"),
        orphan_count("items_to_products", r("order_items"), products, "product_id", "product_id"),
        orphan_count("items_to_sellers", r("order_items"), r("sellers"), "seller_id", "seller_id"),
        orphan_count("payments_to_orders", r("order_payments"), r("shop_orders"), "order_id", "order_id"),
        orphan_count("reviews_to_orders", r("order_reviews"), r("shop_orders"), "order_id", "order_id"),
        orphan_count(
            "products_to_translation", products.where(F.col("product_category_name").isNotNull()),
            r("category_translation"), "product_category_name", "column1",
        ),
    ])


@layer
def raw_item_totals(lake: Lake) -> DataFrame:
    """Per raw order id: item rows, merchandise and freight in cents (NULL as 0)."""
    return lake.raw("order_items").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_rows"),
        money_sum(to_money("price")).alias("merchandise"),
        money_sum(to_money("freight_value")).alias("freight"),
    )


@layer
def raw_payment_totals(lake: Lake) -> DataFrame:
    """Per raw order id: payment rows and payment total in cents."""
    return lake.raw("order_payments").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_rows"), money_sum(to_money("payment_value")).alias("payment_value")
    )


@layer
def order_reconciliation(lake: Lake) -> DataFrame:
    """Orders present in both items and payments with both totals and their difference."""
    items = raw_item_totals(lake).select(
        "order_id", (F.col("merchandise") + F.col("freight")).cast(MONEY).alias("item_plus_freight")
    )
    j = items.join(raw_payment_totals(lake).select("order_id", "payment_value"), "order_id", "inner")
    return j.withColumn("difference", (F.col("payment_value") - F.col("item_plus_freight")).cast(MONEY))


@layer
def eda_payment_reconciliation(lake: Lake) -> DataFrame:
    """Summary of per-order payment totals against item totals."""
    d = F.col("difference")
    return order_reconciliation(lake).agg(
        F.count(F.lit(1)).alias("comparable_orders"),
        mean(d).alias("avg_payment_minus_item_value"),
        count_if(F.abs(d) <= F.lit(0.01).cast(MONEY)).alias("approximately_equal_orders"),
        count_if(d > F.lit(0.01).cast(MONEY)).alias("payment_above_item_value"),
        count_if(d < F.lit(-0.01).cast(MONEY)).alias("payment_below_item_value"),
    )


@layer
def eda_reconciliation_top(lake: Lake) -> DataFrame:
    """The hundred orders whose payment total differs most from their item total."""
    r = order_reconciliation(lake)
    return top_k(r, 100, [F.abs("difference").desc(), F.col("order_id").asc()]).select(
        "order_id", "item_plus_freight", "payment_value", "difference"
    )


@layer
def eda_monthly_kpi(lake: Lake) -> DataFrame:
    """Per purchase month: orders, merchandise, freight, their sum and merchandise per order."""
    orders = lake.raw("shop_orders").where(F.col("order_id").isNotNull()).select(
        "order_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month_start")
    ).distinct()
    j = orders.join(raw_item_totals(lake), "order_id", "left")
    g = j.groupBy("month_start").agg(
        F.count_distinct("order_id").alias("orders"),
        money_sum("merchandise").alias("merchandise_sales"),
        money_sum("freight").alias("freight_value"),
    ).where(F.col("month_start").isNotNull())
    return g.select(
        "month_start", "orders", "merchandise_sales", "freight_value",
        (F.col("merchandise_sales") + F.col("freight_value")).cast(MONEY).alias("merchandise_plus_freight"),
        (F.col("merchandise_sales") / F.col("orders")).cast(MONEY).alias("merchandise_sales_per_order"),
    )


def _person_orders(lake: Lake) -> DataFrame:
    """Distinct (order_id, customer_unique_id, customer_state) from raw orders joined to raw shoppers."""
    orders = lake.raw("shop_orders").select("order_id", "customer_id").where(F.col("order_id").isNotNull()).distinct()
    people = lake.raw("shoppers").select("customer_id", "customer_unique_id", "customer_state")
    return orders.join(people, "customer_id", "inner").drop("customer_id")


@layer
def eda_customer_type(lake: Lake) -> DataFrame:
    """Persons who ordered once against persons who ordered more than once."""
    per_person = _person_orders(lake).groupBy("customer_unique_id").agg(F.count_distinct("order_id").alias("n"))
    return per_person.groupBy(
        F.when(F.col("n") == 1, F.lit("One-time")).otherwise(F.lit("Repeat")).alias("customer_type")
    ).agg(F.count(F.lit(1)).alias("customers"))


@layer
def eda_top_customers(lake: Lake) -> DataFrame:
    """The hundred (person, state) groups with the highest item plus freight value; orders without items don't count."""
    po = _person_orders(lake).select("order_id", "customer_unique_id", "customer_state").distinct()
    j = po.join(raw_item_totals(lake), "order_id")
    g = j.groupBy("customer_unique_id", "customer_state").agg(
        F.count_distinct("order_id").alias("orders"),
        money_sum("merchandise").alias("merchandise_sales"),
        money_sum("freight").alias("freight_value"),
    ).withColumn("total_item_value", (F.col("merchandise_sales") + F.col("freight_value")).cast(MONEY))
    return top_k(g, 100, [
        F.col("total_item_value").desc(), F.col("customer_unique_id").asc_nulls_first(),
        F.col("customer_state").asc_nulls_first(),
    ])


@layer
def eda_review_response_hours(lake: Lake) -> DataFrame:
    """Average hour boundaries crossed from review creation to answer."""
    r = lake.raw("order_reviews").select(
        parse_stamp_text("review_creation_date").alias("a"), parse_stamp_text("review_answer_timestamp").alias("b")
    ).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    hours = F.timestamp_diff("HOUR", F.date_trunc("HOUR", "a"), F.date_trunc("HOUR", "b"))
    return r.agg(avg_6(hours).alias("avg_response_hours"))


@layer
def eda_geolocation_profile(lake: Lake) -> DataFrame:
    """Rows, zip prefixes, exact repeats, rows with NULLs, coordinate range and states."""
    g = lake.raw("geolocation")
    any_null = None
    for c in g.columns:
        any_null = F.col(c).isNull() if any_null is None else (any_null | F.col(c).isNull())
    stats = g.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("geolocation_zip_code_prefix").alias("distinct_zip_prefixes"),
        count_if(any_null).alias("null_rows"),
        F.min("geolocation_lat").alias("min_lat"), F.max("geolocation_lat").alias("max_lat"),
        F.min("geolocation_lng").alias("min_lng"), F.max("geolocation_lng").alias("max_lng"),
        F.count_distinct("geolocation_state").alias("states"),
    )
    distinct_rows = g.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    return beside(stats, distinct_rows).select(
        "total_rows", "distinct_zip_prefixes",
        (F.col("total_rows") - F.col("distinct_rows")).alias("duplicate_excess_rows"),
        "null_rows", "min_lat", "max_lat", "min_lng", "max_lng", "states",
    )


def raw_category(lake: Lake) -> DataFrame:
    """Raw product id with its report category: English name, else raw name, else a marker."""
    t = lake.raw("category_translation").select(F.col("column1"), F.col("column2"))
    p = lake.raw("products").select("product_id", "product_category_name")
    return p.join(t, p["product_category_name"] == t["column1"], "left").select(
        "product_id", F.coalesce("column2", "product_category_name", F.lit("[NO CATEGORY]")).alias("category")
    )


@layer
def eda_q7_low_review_categories(lake: Lake) -> DataFrame:
    """Fifty categories with at least 100 orders and the lowest item-review-pair average score.

    Each item pairs with every raw row of its order and every review of it; the
    pairs are not built: per order, the copy count and the sum and count of
    review scores weight each item exactly as the pairs would.
    """
    r = lake.raw
    copies = r("shop_orders").groupBy("order_id").agg(F.count(F.lit(1)).alias("copies"))
    scores = r("order_reviews").groupBy("order_id").agg(
        F.sum("review_score").alias("score_sum"), F.count("review_score").alias("score_n")
    )
    items = r("order_items").select("order_id", "product_id").join(raw_category(lake), "product_id", "inner")
    j = items.join(copies, "order_id", "inner").join(scores, "order_id", "left")
    g = j.groupBy("category").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum(F.col("copies") * F.col("score_sum")).alias("num"),
        F.sum(F.col("copies") * F.col("score_n")).alias("den"),
    ).where(F.col("orders") >= 100)
    avg = mean_of(F.col("num"), F.col("den"), MONEY)
    return top_k(g.select("category", "orders", avg.alias("avg_review_score")), 50, [
        F.col("avg_review_score").asc_nulls_first(), F.col("category").asc(),
    ])


@layer
def eda_q7_low_review_categories_per_order(lake: Lake) -> DataFrame:
    """Fifty categories with at least 100 orders and the lowest average order score, each order counted once.

    The item-weighted average lets an order with many items or many raw copies
    weigh more; here each (category, order) pair carries the order's mean
    review score once.
    """
    r = lake.raw
    orders = r("shop_orders").select("order_id").distinct()
    scores = r("order_reviews").groupBy("order_id").agg(
        F.avg(F.col("review_score").cast(MONEY)).alias("order_score")
    )
    pairs = r("order_items").select("order_id", "product_id").join(raw_category(lake), "product_id", "inner").select(
        "category", "order_id"
    ).distinct().join(orders, "order_id", "inner")
    g = pairs.join(scores, "order_id", "left").groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("order_score").cast(RATIO).cast(MONEY).alias("avg_review_score"),
    ).where(F.col("orders") >= 100)
    return top_k(g, 50, [F.col("avg_review_score").asc_nulls_first(), F.col("category").asc()])


@layer
def eda_fanout_safe_orders(lake: Lake) -> DataFrame:
    """Per order: item, payment and review figures, each aggregated alone; top hundred by item sales."""
    r = lake.raw
    orders = r("shop_orders").select("order_id").where(F.col("order_id").isNotNull()).distinct()
    items = raw_item_totals(lake).select("order_id", F.col("merchandise").alias("item_sales"), F.col("freight"))
    pays = raw_payment_totals(lake).select("order_id", "payment_value")
    revs = r("order_reviews").groupBy("order_id").agg(
        F.avg(F.col("review_score").cast("decimal(10,2)")).cast(MONEY).alias("avg_review_score"),
        F.count(F.lit(1)).alias("review_count"),
    )
    j = orders.join(items, "order_id", "left").join(pays, "order_id", "left").join(revs, "order_id", "left")
    return top_k(j, 100, [F.col("item_sales").desc_nulls_last(), F.col("order_id").asc()]).select(
        "order_id", "item_sales", "freight", "payment_value", "avg_review_score", "review_count"
    )
