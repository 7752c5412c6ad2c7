"""Reporting views over the star and condition layers.

Grain rule: item, payment and review facts have different grains, so each is
aggregated to the report's grain before any join. Views that print no
surrogate key are planned on the business-key forms of the star, which avoids
key assignment entirely; the rest join the keyed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.columns import MONEY, avg_2, avg_6, count_if, money_sum
from souk.operators.profile import beside
from souk.operators.ranking import top_k
from souk.plans.conditions import (
    customer_report, item_condition_columns,
    order_condition_columns, payment_condition_columns,
    payment_condition_rows, product_condition_columns, review_condition_columns, review_condition_rows, seller_report,
)
from souk.plans.lake import Lake, layer
from souk.plans.star import (
    dim_category, dim_customer, dim_date, dim_product, dim_seller, fact_order,
    fact_order_item, fact_payment, fact_review, item_rows, orders_with_customer, payment_rows,
    product_categories, review_rows, star_content,
)

VIEW_NAMES = (
    "vw_order_report", "vw_order_item_report", "vw_payment_report", "vw_review_report",
    "vw_customer_performance", "vw_seller_performance", "vw_product_performance",
    "vw_category_performance", "vw_monthly_sales", "vw_state_performance",
    "vw_review_performance", "vw_payment_performance", "vw_delivery_performance",
    "vw_executive_kpis",
)


@layer
def items_per_order(lake: Lake) -> DataFrame:
    """Item rows, item value and freight per order id (the order grain of the item fact)."""
    return item_rows(lake).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        money_sum("price").alias("item_value"),
        money_sum("freight_value").alias("freight_value"),
    )


@layer
def vw_monthly_sales(lake: Lake) -> DataFrame:
    """Per purchase month of orders with items: items, orders, customers, value, freight, value per order."""
    orders = orders_with_customer(lake).where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", "order_purchase_timestamp", F.when(F.col("customer_known") == 1, F.col("customer_id")).alias("cust")
    )
    j = orders.join(items_per_order(lake), "order_id", "inner")
    ts = F.col("order_purchase_timestamp")
    g = j.groupBy(F.year(ts).alias("calendar_year"), F.month(ts).alias("calendar_month")).agg(
        F.sum("item_count").alias("item_count"),
        F.count(F.lit(1)).alias("order_count"),
        F.count_distinct("cust").alias("customer_count"),
        money_sum("item_value").alias("item_value"),
        money_sum("freight_value").alias("freight_value"),
    )
    return g.select(
        "calendar_year", "calendar_month",
        F.make_date("calendar_year", "calendar_month", F.lit(1)).alias("month_start"),
        "item_count", "order_count", "customer_count", "item_value", "freight_value",
        (F.col("item_value") / F.col("order_count")).cast(MONEY).alias("item_value_per_order"),
    )


@layer
def vw_state_performance(lake: Lake) -> DataFrame:
    """Per customer state: orders by outcome, items, value, freight, average delivery and delay days."""
    orders = orders_with_customer(lake).where(
        (F.col("customer_known") == 1) & F.col("customer_state").isNotNull()
    ).select("order_id", "customer_state", *order_condition_columns())
    j = orders.join(items_per_order(lake), "order_id", "left")
    return j.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("order_count"),
        count_if(F.col("is_delivered") == 1).alias("delivered_order_count"),
        count_if(F.col("is_cancelled") == 1).alias("cancelled_order_count"),
        F.sum("item_count").alias("item_count"),
        money_sum("item_value").alias("item_value"),
        money_sum("freight_value").alias("freight_value"),
        avg_2("delivery_days").alias("average_delivery_days"),
        avg_2("delivery_delay_days").alias("average_delivery_delay_days"),
    )


@layer
def category_sales(lake: Lake) -> DataFrame:
    """Per category name: item rows, distinct orders and products, value, freight, average price."""
    items = item_rows(lake).join(product_categories(lake).where(F.col("product_category_name").isNotNull()), "product_id")
    return items.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("product_id").alias("product_count"),
        money_sum("price").alias("item_value"),
        money_sum("freight_value").alias("freight_value"),
        avg_2("price").alias("average_item_price"),
    )


@layer
def vw_category_performance(lake: Lake) -> DataFrame:
    """Per category: items, orders, products sold, value, freight and average price."""
    zero = F.lit(0).cast("bigint")
    zm = F.lit(0).cast(MONEY)
    return dim_category(lake).join(category_sales(lake), "product_category_name", "left").select(
        "category_key", "product_category_name", "product_category_name_english",
        F.coalesce("item_count", zero).alias("item_count"),
        F.coalesce("order_count", zero).alias("order_count"),
        F.coalesce("product_count", zero).alias("product_count"),
        F.coalesce("item_value", zm).alias("item_value"),
        F.coalesce("freight_value", zm).alias("freight_value"),
        "average_item_price",
    )


@layer
def vw_executive_kpis(lake: Lake) -> DataFrame:
    """One row of KPIs, each fact aggregated on its own and the one-row results cross-joined."""
    orders = orders_with_customer(lake).select("customer_id", "customer_known", *order_condition_columns()).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct(F.when(F.col("customer_known") == 1, F.col("customer_id"))).alias("unique_customers"),
        count_if(F.col("is_delivered") == 1).alias("delivered_orders"),
        count_if(F.col("is_cancelled") == 1).alias("cancelled_orders"),
        count_if(F.col("is_delivery_late") == 1).alias("late_deliveries"),
    )
    items = item_rows(lake).agg(
        F.count(F.lit(1)).alias("total_order_items"),
        money_sum("price").alias("total_item_value"),
        money_sum("freight_value").alias("total_freight_value"),
    )
    pays = payment_rows(lake).agg(money_sum("payment_value").alias("total_payment_value"))
    reviews = review_rows(lake).agg(
        F.count(F.lit(1)).alias("total_reviews"), avg_6("review_score").alias("average_review_score")
    )
    return beside(orders, items, pays, reviews).select(
        "total_orders", "unique_customers", "delivered_orders", "cancelled_orders", "late_deliveries",
        "total_order_items", "total_item_value", "total_freight_value", "total_payment_value",
        "total_reviews", "average_review_score",
    )


@layer
def vw_delivery_performance(lake: Lake) -> DataFrame:
    """Per purchase month of delivered orders: late and on-time counts, average days."""
    orders = star_content(lake, "fact_order").select("*", *order_condition_columns())
    c = orders.where((F.col("is_delivered") == 1) & F.col("order_purchase_timestamp").isNotNull())
    ts = F.col("order_purchase_timestamp")
    return c.groupBy(F.year(ts).alias("calendar_year"), F.month(ts).alias("calendar_month")).agg(
        F.count(F.lit(1)).alias("delivered_order_count"),
        count_if(F.col("is_delivery_late") == 1).alias("late_delivery_count"),
        count_if(F.col("is_delivery_on_time") == 1).alias("on_time_delivery_count"),
        avg_2("delivery_days").alias("average_delivery_days"),
        avg_2("delivery_delay_days").alias("average_delivery_delay_days"),
    )


@layer
def vw_payment_performance(lake: Lake) -> DataFrame:
    """Per payment type: payments, orders, value, average value and installments, high-installment count."""
    return payment_condition_rows(lake).groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.count_distinct("order_id").alias("order_count"),
        money_sum("payment_value").alias("payment_value"),
        avg_2("payment_value").alias("average_payment_value"),
        avg_2("payment_installments").alias("average_installments"),
        count_if(F.col("is_high_installment") == 1).alias("high_installment_payment_count"),
    )


@layer
def vw_review_performance(lake: Lake) -> DataFrame:
    """Per review score and band: reviews, reviews with a message, average answer delay."""
    return review_condition_rows(lake).groupBy("review_score", "review_band").agg(
        F.count(F.lit(1)).alias("review_count"),
        count_if(F.col("has_comment_message") == 1).alias("reviews_with_message"),
        avg_2("answer_delay_days").alias("average_answer_delay_days"),
    )


@layer
def vw_seller_performance(lake: Lake) -> DataFrame:
    """Per seller: location, volume, value, average price and activity band."""
    return seller_report(lake).select(
        "seller_key", "seller_id", "seller_city", "seller_state", "seller_zip_code_prefix", "item_count",
        "order_count", "total_item_value", "total_freight_value", "average_item_price", "seller_activity_band",
    )


@layer
def vw_customer_performance(lake: Lake) -> DataFrame:
    """Per customer record: identity, location, order counts, values and activity band."""
    return customer_report(lake).select(
        "customer_key", "customer_id", "customer_unique_id", "customer_city", "customer_state",
        "customer_zip_code_prefix", "order_count", "delivered_order_count", "cancelled_order_count",
        "total_item_value", "total_freight_value", "customer_activity_band",
    )


@layer
def vw_order_report(lake: Lake) -> DataFrame:
    """Order grain: each order with date attributes, conditions and customer attributes."""
    fo = fact_order(lake)
    d = dim_date(lake).select(
        F.col("date_key").alias("purchase_date_key"), F.col("full_date").alias("purchase_date"), "calendar_year",
        "calendar_quarter", "calendar_month", "month_name", "is_weekend",
    )
    cust = dim_customer(lake).select(
        "customer_key", "customer_id", "customer_unique_id", "customer_city", "customer_state", "customer_zip_code_prefix"
    )
    conds = [c for c in order_condition_columns()][:11]
    return fo.join(d, "purchase_date_key", "left").join(cust, "customer_key", "left").select(
        "order_key", "order_id", "customer_key", "purchase_date_key", "purchase_date", "calendar_year",
        "calendar_quarter", "calendar_month", "month_name", "is_weekend", "order_status",
        "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date", *conds,
        "customer_id", "customer_unique_id", "customer_city", "customer_state", "customer_zip_code_prefix",
    )


@layer
def vw_order_item_report(lake: Lake) -> DataFrame:
    """Item grain: each item with product, category, seller, item conditions and product bands."""
    foi = fact_order_item(lake)
    p = dim_product(lake).select(
        "product_key", "product_id", "product_category_name", "product_category_name_english", "category_key",
        *product_condition_columns(),
    )
    s = dim_seller(lake).select("seller_key", "seller_id", "seller_city", "seller_state")
    return foi.join(p, "product_key", "left").join(s, "seller_key", "left").select(
        "order_item_key", "order_id", "order_item_id", "product_key", "product_id", "product_category_name",
        "product_category_name_english", "category_key", "seller_key", "seller_id", "seller_city", "seller_state",
        "shipping_limit_date", "price", "freight_value", "item_gross_value", *item_condition_columns()[:3],
        "product_size_band", "product_weight_band", "photo_band", "description_length_band",
    )


@layer
def vw_payment_report(lake: Lake) -> DataFrame:
    """Payment grain with value band, installment band and high-installment flag."""
    return fact_payment(lake).select(
        "payment_key", "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value",
        *payment_condition_columns(),
    )


@layer
def vw_review_report(lake: Lake) -> DataFrame:
    """Review grain with band, sentiment flags, comment presence and answer delay."""
    return fact_review(lake).select(
        "review_key", "review_id", "order_id", "review_score", *review_condition_columns(),
        "review_creation_date", "review_answer_timestamp",
    )


@layer
def product_sales(lake: Lake) -> DataFrame:
    """Per product id: item rows, distinct orders, value, freight and average price."""
    return item_rows(lake).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.count_distinct("order_id").alias("order_count"),
        money_sum("price").alias("item_value"),
        money_sum("freight_value").alias("freight_value"),
        avg_2("price").alias("average_item_price"),
    )


@layer
def vw_product_performance(lake: Lake) -> DataFrame:
    """Per product: attributes, bands and pre-aggregated sales."""
    dp = dim_product(lake)
    zero = F.lit(0).cast("bigint")
    zm = F.lit(0).cast(MONEY)
    return dp.select("*", *product_condition_columns()).join(product_sales(lake), "product_id", "left").select(
        *dp.columns, "product_size_band", "product_weight_band", "photo_band", "description_length_band",
        F.coalesce("item_count", zero).alias("item_count"),
        F.coalesce("order_count", zero).alias("order_count"),
        F.coalesce("item_value", zm).alias("item_value"),
        F.coalesce("freight_value", zm).alias("freight_value"),
        "average_item_price",
    )


@layer
def vw_sample_monthly_sales(lake: Lake) -> DataFrame:
    """The first twenty months of the monthly sales view."""
    return top_k(vw_monthly_sales(lake), 20, [F.col("month_start").asc()])


@layer
def vw_sample_category_performance(lake: Lake) -> DataFrame:
    """The twenty categories of the category view with the highest item value."""
    return top_k(vw_category_performance(lake), 20, [F.col("item_value").desc(), F.col("category_key").asc()])


@layer
def vw_sample_state_performance(lake: Lake) -> DataFrame:
    """The twenty states of the state view with the highest item value."""
    return top_k(vw_state_performance(lake), 20, [
        F.col("item_value").desc_nulls_last(), F.col("customer_state").asc_nulls_first(),
    ])
