"""Exploration of the raw tables: distributions, date ranges, time patterns, sales and rankings.

Like the profiling in :mod:`souk.plans.eda`, these reports read the raw tables
as delivered. Money is rounded to cents before it is summed or averaged, so
totals are exact decimals whatever the order of addition. Raw orders may carry
exact copies of a row; a report that joins orders to another table first keeps
one row per order, so copies never multiply the other side. Every aggregate is
a grouped or global aggregation that Spark combines partially before the
shuffle; every ranking is a top-k with a unique tie-breaker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.functions.columns import MONEY, PCT, avg_6, count_if, day_diff, pct, to_money
from souk.operators.profile import beside, key_profile, union_all, with_total
from souk.operators.ranking import top_k
from souk.plans.eda import raw_category, raw_item_totals
from souk.plans.lake import Lake, layer

NO_CATEGORY = "[NO CATEGORY]"


def cents_sum(c: str | Column) -> Column:
    """Sum of amounts rounded to cents, DECIMAL(18,2); NULL when no amount is present."""
    return F.sum(to_money(F.col(c) if isinstance(c, str) else c)).cast(MONEY)


def share(df: DataFrame, value: str, out: str, scale: T.DecimalType = PCT) -> DataFrame:
    """Each row's percentage of the column total; for grouped rows of a column with few values."""
    return with_total(df, value, "__total").withColumn(out, pct(F.col(value), F.col("__total")).cast(scale)).drop(
        "__total"
    )


def _orders(lake: Lake, *cols: str) -> DataFrame:
    """One row per raw order (copies of a row collapse) with the named columns."""
    return lake.raw("shop_orders").where(F.col("order_id").isNotNull()).select("order_id", *cols).distinct()


def _delivery_status() -> Column:
    delivered = F.col("order_delivered_customer_date")
    return (
        F.when(delivered.isNull(), F.lit("Not delivered"))
        .when(delivered > F.col("order_estimated_delivery_date"), F.lit("Late"))
        .otherwise(F.lit("On time"))
    )


def _one_count(df: DataFrame, cond: Column, name: str) -> DataFrame:
    return df.agg(count_if(cond).alias(name))


# ---------------------------------------------------------------- distributions

@layer
def eda_order_status_dist(lake: Lake) -> DataFrame:
    """Raw order rows per status, as delivered (untrimmed statuses are their own group)."""
    return lake.raw("shop_orders").groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))


@layer
def eda_payment_type_dist(lake: Lake) -> DataFrame:
    """Payment rows and payment total per payment type."""
    return lake.raw("order_payments").groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payment_rows"), cents_sum("payment_value").alias("total_payment_value")
    )


@layer
def eda_review_score_dist(lake: Lake) -> DataFrame:
    """Review rows per raw score and their percentage of all review rows."""
    g = lake.raw("order_reviews").groupBy("review_score").agg(F.count(F.lit(1)).alias("review_count"))
    return share(g, "review_count", "pct_reviews", T.DecimalType(9, 2))


@layer
def eda_seller_state_dist(lake: Lake) -> DataFrame:
    """Seller rows per state."""
    return lake.raw("sellers").groupBy("seller_state").agg(F.count(F.lit(1)).alias("sellers"))


@layer
def eda_customer_state_dist(lake: Lake) -> DataFrame:
    """Shopper records per state."""
    return lake.raw("shoppers").groupBy("customer_state").agg(F.count(F.lit(1)).alias("customers"))


@layer
def eda_product_category_dist(lake: Lake) -> DataFrame:
    """Products per raw category name; products without a category form the NULL group."""
    return lake.raw("products").groupBy("product_category_name").agg(F.count(F.lit(1)).alias("products"))


# ---------------------------------------------------------------- dates and time patterns

@layer
def eda_purchase_date_range(lake: Lake) -> DataFrame:
    """First and last purchase time and the calendar days between them."""
    o = lake.raw("shop_orders").agg(
        F.min("order_purchase_timestamp").alias("first_purchase"), F.max("order_purchase_timestamp").alias("last_purchase")
    )
    return o.withColumn("days_covered", day_diff("first_purchase", "last_purchase"))


@layer
def eda_approval_date_range(lake: Lake) -> DataFrame:
    """First and last approval time."""
    return lake.raw("shop_orders").agg(
        F.min("order_approved_at").alias("first_approval"), F.max("order_approved_at").alias("last_approval")
    )


@layer
def eda_delivery_date_range(lake: Lake) -> DataFrame:
    """First and last delivery to the customer."""
    d = "order_delivered_customer_date"
    return lake.raw("shop_orders").agg(F.min(d).alias("first_customer_delivery"), F.max(d).alias("last_customer_delivery"))


@layer
def eda_orders_by_month(lake: Lake) -> DataFrame:
    """Raw order rows per purchase year and month."""
    ts = F.col("order_purchase_timestamp")
    return lake.raw("shop_orders").groupBy(
        F.year(ts).alias("purchase_year"), F.month(ts).alias("purchase_month")
    ).agg(F.count(F.lit(1)).alias("orders"))


@layer
def eda_orders_by_weekday(lake: Lake) -> DataFrame:
    """Raw order rows per purchase weekday; weekday_number counts from Sunday = 1."""
    ts = F.col("order_purchase_timestamp")
    return lake.raw("shop_orders").groupBy(
        F.date_format(ts, "EEEE").alias("weekday_name"), F.dayofweek(ts).alias("weekday_number")
    ).agg(F.count(F.lit(1)).alias("orders"))


@layer
def eda_orders_by_hour(lake: Lake) -> DataFrame:
    """Raw order rows per purchase hour."""
    return lake.raw("shop_orders").groupBy(F.hour("order_purchase_timestamp").alias("purchase_hour")).agg(
        F.count(F.lit(1)).alias("orders")
    )


# ---------------------------------------------------------------- single range checks

@layer
def eda_invalid_price(lake: Lake) -> DataFrame:
    """Item rows whose price is zero or negative."""
    return _one_count(lake.raw("order_items"), F.col("price") <= 0, "invalid_price_rows")


@layer
def eda_invalid_freight(lake: Lake) -> DataFrame:
    """Item rows with negative freight."""
    return _one_count(lake.raw("order_items"), F.col("freight_value") < 0, "invalid_freight_rows")


@layer
def eda_invalid_payment(lake: Lake) -> DataFrame:
    """Payment rows with a negative value."""
    return _one_count(lake.raw("order_payments"), F.col("payment_value") < 0, "invalid_payment_rows")


@layer
def eda_invalid_installments(lake: Lake) -> DataFrame:
    """Payment rows with zero or negative installments."""
    return _one_count(lake.raw("order_payments"), F.col("payment_installments") <= 0, "invalid_installment_rows")


@layer
def eda_invalid_review_score(lake: Lake) -> DataFrame:
    """Review rows whose score lies outside 1..5 (a NULL score is not counted)."""
    return _one_count(lake.raw("order_reviews"), ~F.col("review_score").between(1, 5), "invalid_review_score_rows")


@layer
def eda_invalid_dimensions(lake: Lake) -> DataFrame:
    """Products with any negative weight or measure."""
    c = F.col
    bad = (c("product_weight_g") < 0) | (c("product_length_cm") < 0) | (c("product_height_cm") < 0) | (
        c("product_width_cm") < 0
    )
    return _one_count(lake.raw("products"), bad, "invalid_product_dimension_rows")


def out_of_order() -> Column:
    """Whether an order's lifecycle times are in an impossible order; a NULL time never counts."""
    c = F.col
    purchase, delivered = c("order_purchase_timestamp"), c("order_delivered_customer_date")
    return (c("order_approved_at") < purchase) | (c("order_delivered_carrier_date") < purchase) | (
        delivered < purchase
    ) | (delivered < c("order_delivered_carrier_date"))


@layer
def eda_invalid_chronology(lake: Lake) -> DataFrame:
    """Order rows whose lifecycle times are in an impossible order."""
    return _one_count(lake.raw("shop_orders"), out_of_order(), "invalid_order_sequence_rows")


@layer
def eda_delivered_late(lake: Lake) -> DataFrame:
    """Order rows delivered after the estimated date."""
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    return _one_count(lake.raw("shop_orders"), late, "delivered_late_rows")


# ---------------------------------------------------------------- translation coverage

def _products_with_translation(lake: Lake) -> DataFrame:
    t = lake.raw("category_translation").select("column1", "column2")
    p = lake.raw("products").select("product_id", "product_category_name")
    return p.join(t, p["product_category_name"] == t["column1"], "left")


@layer
def eda_category_translation(lake: Lake) -> DataFrame:
    """Products per raw category and its English name (NULL when untranslated)."""
    return _products_with_translation(lake).groupBy("product_category_name", "column2").agg(
        F.count(F.lit(1)).alias("product_count")
    )


@layer
def eda_products_with_translation(lake: Lake) -> DataFrame:
    """Products whose category has a translation row."""
    return _products_with_translation(lake).agg(count_if(F.col("column1").isNotNull()).alias("products_with_translation"))


@layer
def eda_products_without_translation(lake: Lake) -> DataFrame:
    """Products with a category that has no translation row."""
    j = _products_with_translation(lake)
    return j.agg(
        count_if(F.col("product_category_name").isNotNull() & F.col("column1").isNull()).alias(
            "products_without_translation"
        )
    )


@layer
def eda_category_product_count(lake: Lake) -> DataFrame:
    """Products per report category: English name, else raw name, else the no-category marker."""
    return raw_category(lake).groupBy("category").agg(F.count(F.lit(1)).alias("product_count"))


@layer
def eda_translation_duplicates(lake: Lake) -> DataFrame:
    """Source names and English names that occur on more than one translation row (the excess rows)."""
    t = lake.raw("category_translation")
    src = key_profile(t, "source", ["column1"]).select(F.col("duplicate_excess_rows").alias("duplicate_source_names"))
    eng = key_profile(t, "english", ["column2"]).select(F.col("duplicate_excess_rows").alias("duplicate_english_names"))
    return beside(src, eng)


# ---------------------------------------------------------------- orders, payments, customers

@layer
def eda_order_value(lake: Lake) -> DataFrame:
    """Per raw order id in the items: item rows, merchandise, freight and their sum."""
    return raw_item_totals(lake).select(
        "order_id", "item_rows", F.col("merchandise").alias("merchandise_value"), F.col("freight").alias("freight_value"),
        (F.col("merchandise") + F.col("freight")).cast(MONEY).alias("item_plus_freight_value"),
    )


@layer
def eda_overall_revenue(lake: Lake) -> DataFrame:
    """Merchandise, freight and their sum over all raw item rows."""
    i = lake.raw("order_items")
    g = i.agg(cents_sum("price").alias("merchandise_revenue"), cents_sum("freight_value").alias("freight_revenue"))
    both = F.coalesce("merchandise_revenue", F.lit(0)) + F.coalesce("freight_revenue", F.lit(0))
    return g.withColumn("merchandise_plus_freight", both.cast(MONEY))


@layer
def eda_payment_totals(lake: Lake) -> DataFrame:
    """Total, average, smallest and largest payment row value."""
    v = to_money("payment_value")
    return lake.raw("order_payments").agg(
        cents_sum("payment_value").alias("total_payment_value"), avg_6(v).alias("avg_payment_row_value"),
        F.min(v).alias("min_payment_row_value"), F.max(v).alias("max_payment_row_value"),
    )


@layer
def eda_multi_payment_orders(lake: Lake) -> DataFrame:
    """Orders paid in more than one payment row, with the count and total."""
    return lake.raw("order_payments").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_count"), cents_sum("payment_value").alias("total_payment")
    ).where(F.col("payment_count") > 1)


@layer
def eda_repeat_unique_ids(lake: Lake) -> DataFrame:
    """Persons that own more than one per-order shopper record."""
    return lake.raw("shoppers").groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("customer_id_count")
    ).where(F.col("customer_id_count") > 1)


@layer
def eda_customer_order_frequency(lake: Lake) -> DataFrame:
    """Orders per person, over orders whose shopper record exists."""
    people = lake.raw("shoppers").select("customer_id", "customer_unique_id")
    return _orders(lake, "customer_id").join(people, "customer_id", "inner").groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("order_count")
    )


@layer
def eda_multi_review_orders(lake: Lake) -> DataFrame:
    """Orders that received more than one distinct review."""
    r = lake.raw("order_reviews").where(F.col("order_id").isNotNull()).select("order_id", "review_id").distinct()
    per_order = r.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    return per_order.agg(count_if(F.col("n") > 1).alias("orders_with_multiple_reviews"))


@layer
def eda_cardinalities(lake: Lake) -> DataFrame:
    """Distinct values of the main categorical and id columns, one row per metric."""
    r = lake.raw

    def distinct(name: str, df: DataFrame, c: str) -> DataFrame:
        return df.agg(F.count_distinct(c).alias("distinct_values")).select(F.lit(name).alias("metric_name"), "distinct_values")

    items = r("order_items")
    return union_all([
        distinct("order_statuses", r("shop_orders"), "order_status"),
        distinct("orders_in_items", items, "order_id"),
        distinct("products_in_items", items, "product_id"),
        distinct("sellers_in_items", items, "seller_id"),
        distinct("product_categories", r("products"), "product_category_name"),
        distinct("seller_states", r("sellers"), "seller_state"),
        distinct("payment_types", r("order_payments"), "payment_type"),
        distinct("customer_states", r("shoppers"), "customer_state"),
    ])


# ---------------------------------------------------------------- delivery

def _delivered(lake: Lake) -> DataFrame:
    return lake.raw("shop_orders").where(F.col("order_delivered_customer_date").isNotNull())


@layer
def eda_purchase_to_delivery(lake: Lake) -> DataFrame:
    """Average, shortest and longest calendar days from purchase to delivery."""
    d = day_diff("order_purchase_timestamp", "order_delivered_customer_date")
    return _delivered(lake).agg(
        avg_6(d).alias("avg_purchase_to_delivery_days"), F.min(d).alias("min_purchase_to_delivery_days"),
        F.max(d).alias("max_purchase_to_delivery_days"),
    )


@layer
def eda_stage_durations(lake: Lake) -> DataFrame:
    """Average days from approval to carrier and from carrier to customer, over orders with all three times."""
    c = F.col
    o = lake.raw("shop_orders").where(
        c("order_approved_at").isNotNull() & c("order_delivered_carrier_date").isNotNull()
        & c("order_delivered_customer_date").isNotNull()
    )
    return o.agg(
        avg_6(day_diff("order_approved_at", "order_delivered_carrier_date")).alias("avg_approval_to_carrier_days"),
        avg_6(day_diff("order_delivered_carrier_date", "order_delivered_customer_date")).alias(
            "avg_carrier_to_customer_days"
        ),
    )


@layer
def eda_delivery_status(lake: Lake) -> DataFrame:
    """Raw order rows per delivery outcome: Not delivered, Late or On time."""
    return lake.raw("shop_orders").groupBy(_delivery_status().alias("delivery_status")).agg(
        F.count(F.lit(1)).alias("orders")
    )


@layer
def eda_delivery_delay(lake: Lake) -> DataFrame:
    """Average and largest calendar days between estimated and actual delivery."""
    d = day_diff("order_estimated_delivery_date", "order_delivered_customer_date")
    return _delivered(lake).agg(avg_6(d).alias("avg_delivery_delay_days"), F.max(d).alias("max_delivery_delay_days"))


# ---------------------------------------------------------------- reviews

@layer
def eda_review_score_stats(lake: Lake) -> DataFrame:
    """Review rows and average score per raw score."""
    return lake.raw("order_reviews").groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"), avg_6("review_score").alias("score")
    )


def _reviews_by_delivery(lake: Lake) -> DataFrame:
    """Raw review rows of existing orders with the order's delivery outcome (one row per order and outcome)."""
    status = lake.raw("shop_orders").where(F.col("order_id").isNotNull()).select(
        "order_id", _delivery_status().alias("delivery_status")
    ).distinct()
    return lake.raw("order_reviews").select("order_id", "review_id", "review_score").join(status, "order_id", "inner")


@layer
def eda_review_by_delivery(lake: Lake) -> DataFrame:
    """Reviews (non-null ids) and average score per delivery outcome of the reviewed order."""
    return _reviews_by_delivery(lake).groupBy("delivery_status").agg(
        F.count("review_id").alias("review_count"), avg_6("review_score").alias("avg_review_score")
    )


@layer
def eda_q4_late_vs_reviews(lake: Lake) -> DataFrame:
    """Review rows and average score per delivery outcome: does lateness lower scores?"""
    return _reviews_by_delivery(lake).groupBy("delivery_status").agg(
        F.count(F.lit(1)).alias("reviews"), avg_6("review_score").alias("avg_review_score")
    )


@layer
def eda_review_comments(lake: Lake) -> DataFrame:
    """Review rows, and those with a non-blank message and with a non-blank title."""
    def present(c: str) -> Column:
        return F.col(c).isNotNull() & (F.trim(F.col(c)) != F.lit(""))

    return lake.raw("order_reviews").agg(
        F.count(F.lit(1)).alias("total_reviews"),
        count_if(present("review_comment_message")).alias("reviews_with_message"),
        count_if(present("review_comment_title")).alias("reviews_with_title"),
    )


# ---------------------------------------------------------------- products

MEASURES = ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")


@layer
def eda_product_averages(lake: Lake) -> DataFrame:
    """Products and the average of each descriptive count and measure."""
    names = (
        ("product_name_lenght", "avg_name_length"), ("product_description_lenght", "avg_description_length"),
        ("product_photos_qty", "avg_photo_count"), ("product_weight_g", "avg_weight_g"),
        ("product_length_cm", "avg_length_cm"), ("product_height_cm", "avg_height_cm"),
        ("product_width_cm", "avg_width_cm"),
    )
    return lake.raw("products").agg(
        F.count(F.lit(1)).alias("products"), *[avg_6(c).alias(out) for c, out in names]
    )


@layer
def eda_product_descriptives(lake: Lake) -> DataFrame:
    """Smallest, average and largest weight and measures."""
    aggs = []
    for c in MEASURES:
        short = c.removeprefix("product_")
        aggs += [F.min(c).alias(f"min_{short}"), avg_6(c).alias(f"avg_{short}"), F.max(c).alias(f"max_{short}")]
    return lake.raw("products").agg(*aggs)


# ---------------------------------------------------------------- sellers, categories, products, states

def _seller_totals(lake: Lake) -> DataFrame:
    """Per seller id in the items: item rows, orders served, merchandise and freight.

    Items are aggregated before they meet the seller table, so a seller that
    holds a large share of all items costs one partial aggregate per task, and
    the count of distinct orders is shuffled on (seller, order), not on the
    seller alone.
    """
    return lake.raw("order_items").groupBy("seller_id").agg(
        F.count("order_id").alias("item_rows"), F.count_distinct("order_id").alias("orders_served"),
        cents_sum("price").alias("merchandise_sales"), cents_sum("freight_value").alias("freight_sales"),
    )


def _per_seller_row(j: DataFrame) -> DataFrame:
    """Fold seller rows joined to their totals back to one row per (seller, state).

    Several seller rows with one id each meet the same totals, exactly as a
    row-level join of sellers and items would count them.
    """
    return j.groupBy("seller_id", "seller_state").agg(
        F.coalesce(F.sum("item_rows"), F.lit(0)).cast("bigint").alias("item_rows"),
        F.coalesce(F.max("orders_served"), F.lit(0)).cast("bigint").alias("orders_served"),
        F.sum("merchandise_sales").cast(MONEY).alias("merchandise_sales"),
        F.sum("freight_sales").cast(MONEY).alias("freight_sales"),
    )


@layer
def eda_seller_sales(lake: Lake) -> DataFrame:
    """Per seller: item rows, orders served, merchandise and freight; sellers without items keep zero rows."""
    sellers = lake.raw("sellers").select("seller_id", "seller_state")
    return _per_seller_row(sellers.join(_seller_totals(lake), "seller_id", "left"))


@layer
def eda_seller_state_sales(lake: Lake) -> DataFrame:
    """Per seller state: sellers, item rows, orders served and merchandise.

    Sellers per state and item totals per state are two aggregates joined on the
    state; the item side joins sellers as an inner join, which adaptive execution
    may split when one seller holds a large share of the items.
    """
    sellers = lake.raw("sellers").select("seller_id", "seller_state")
    per_state = sellers.groupBy("seller_state").agg(F.count_distinct("seller_id").alias("sellers"))
    items = lake.raw("order_items").select("seller_id", "order_id", "price").join(sellers, "seller_id", "inner")
    sold = items.groupBy(F.col("seller_state").alias("sold_state")).agg(
        F.count("order_id").alias("item_rows"), F.count_distinct("order_id").alias("orders_served"),
        cents_sum("price").alias("merchandise_sales"),
    )
    j = per_state.join(sold, per_state["seller_state"].eqNullSafe(sold["sold_state"]), "left")
    return j.select(
        "seller_state", "sellers", F.coalesce("item_rows", F.lit(0)).alias("item_rows"),
        F.coalesce("orders_served", F.lit(0)).alias("orders_served"), "merchandise_sales",
    )


def _items_with_category(lake: Lake) -> DataFrame:
    """Raw item rows whose product exists, with the report category of the product."""
    return lake.raw("order_items").join(raw_category(lake), "product_id", "inner")


@layer
def eda_category_sales(lake: Lake) -> DataFrame:
    """Per report category: item rows, orders, products, merchandise, freight and their sum."""
    return _items_with_category(lake).groupBy("category").agg(
        F.count(F.lit(1)).alias("item_rows"), F.count_distinct("order_id").alias("orders"),
        F.count_distinct("product_id").alias("products"), cents_sum("price").alias("merchandise_sales"),
        cents_sum("freight_value").alias("freight_value"),
        F.sum(to_money("price") + to_money("freight_value")).cast(MONEY).alias("item_plus_freight"),
    )


@layer
def eda_top_products(lake: Lake) -> DataFrame:
    """The hundred products with the highest merchandise sales."""
    g = _items_with_category(lake).groupBy("product_id", "category").agg(
        F.count(F.lit(1)).alias("item_rows"), F.count_distinct("order_id").alias("orders"),
        cents_sum("price").alias("merchandise_sales"), cents_sum("freight_value").alias("freight_value"),
    )
    return top_k(g, 100, [F.col("merchandise_sales").desc_nulls_last(), F.col("product_id").asc(), F.col("category").asc()])


def _state_items(lake: Lake) -> DataFrame:
    """Raw item rows of orders whose shopper record exists, with the shopper's state."""
    people = lake.raw("shoppers").select("customer_id", "customer_state")
    orders = _orders(lake, "customer_id").join(people, "customer_id", "inner").select("order_id", "customer_state")
    return orders.join(lake.raw("order_items").select("order_id", "price"), "order_id", "inner")


@layer
def eda_q1_state_sales(lake: Lake) -> DataFrame:
    """Per shopper state: orders with items, merchandise sales and average item price."""
    return _state_items(lake).groupBy("customer_state").agg(
        F.count_distinct("order_id").alias("orders"), cents_sum("price").alias("merchandise_sales"),
        avg_6(to_money("price")).alias("avg_item_price"),
    )


@layer
def eda_q2_category_avg_price(lake: Lake) -> DataFrame:
    """The fifty categories with at least twenty item rows and the highest average item price."""
    g = _items_with_category(lake).groupBy("category").agg(
        F.count(F.lit(1)).alias("item_rows"), avg_6(to_money("price")).alias("avg_item_price"),
        cents_sum("price").alias("merchandise_sales"),
    ).where(F.col("item_rows") >= 20)
    return top_k(g, 50, [F.col("avg_item_price").desc_nulls_last(), F.col("category").asc()])


@layer
def eda_q3_top_sellers(lake: Lake) -> DataFrame:
    """The fifty sellers with the highest merchandise sales."""
    sellers = lake.raw("sellers").select("seller_id", "seller_state")
    g = _per_seller_row(sellers.join(_seller_totals(lake), "seller_id", "inner")).select(
        "seller_id", "seller_state", F.col("orders_served").alias("orders"), "merchandise_sales",
        F.col("freight_sales").alias("freight_value"),
    )
    return top_k(g, 50, [
        F.col("merchandise_sales").desc_nulls_last(), F.col("seller_id").asc(), F.col("seller_state").asc_nulls_first(),
    ])


@layer
def eda_q5_payment_methods(lake: Lake) -> DataFrame:
    """Per payment type: transactions, orders, value and average payment."""
    return lake.raw("order_payments").groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payment_transactions"), F.count_distinct("order_id").alias("orders"),
        cents_sum("payment_value").alias("payment_value"), avg_6(to_money("payment_value")).alias("avg_payment"),
    )


@layer
def eda_q6_freight_burden(lake: Lake) -> DataFrame:
    """The fifty categories whose freight is the largest percentage of their merchandise sales."""
    g = _items_with_category(lake).groupBy("category").agg(
        cents_sum("price").alias("merchandise_sales"), cents_sum("freight_value").alias("freight_value"),
    ).where(F.col("merchandise_sales") > 0)
    g = g.withColumn("freight_pct_of_merchandise", pct("freight_value", "merchandise_sales"))
    return top_k(g, 50, [F.col("freight_pct_of_merchandise").desc_nulls_last(), F.col("category").asc()])
