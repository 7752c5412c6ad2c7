"""Benchmark reports over the item, payment and review facts.

These are the reports whose speed the warehouse is tuned for: each is one
aggregation over a fact, with at most a dimension lookup that the optimizer
may broadcast after measuring it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.columns import avg_2, count_if, money_sum
from souk.plans.conditions import payment_condition_rows, review_condition_rows
from souk.plans.lake import Lake, layer
from souk.plans.star import dim_category, item_rows, key_lookup, product_categories, product_keys
from souk.plans.views import vw_category_performance


@layer
def perf_item_by_product(lake: Lake) -> DataFrame:
    """Per product key: item count, price, freight and gross totals and average price.

    Items are aggregated by their product id first (partial aggregation before
    the shuffle), and only the per-product result is joined to the product
    dimension for its key; unknown products form the NULL-key group.
    """
    per_id = item_rows(lake).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        money_sum("price").alias("total_price"),
        money_sum("freight_value").alias("total_freight"),
        money_sum("item_gross_value").alias("total_item_gross_value"),
        F.sum(F.col("price")).alias("__price_sum"),
        F.count("price").alias("__price_n"),
    )
    keyed = per_id.join(key_lookup(product_keys(lake), "product_id", "product_key"), "product_id", "left")
    known_id = F.when(F.col("product_key").isNotNull(), F.col("product_id"))
    both = keyed.groupBy("product_key", known_id.alias("product_id")).agg(
        F.sum("item_count").alias("item_count"),
        money_sum("total_price").alias("total_price"),
        money_sum("total_freight").alias("total_freight"),
        money_sum("total_item_gross_value").alias("total_item_gross_value"),
        F.sum("__price_sum").alias("__price_sum"),
        F.sum("__price_n").alias("__price_n"),
    )
    average = F.when(F.col("__price_n") > 0, F.col("__price_sum") / F.col("__price_n")).cast("decimal(18,6)").cast("decimal(18,2)")
    return both.select(
        "product_key", "product_id", "item_count", "total_price", "total_freight", "total_item_gross_value",
        average.alias("average_price"),
    )


@layer
def perf_category_view(lake: Lake) -> DataFrame:
    """The whole category performance view."""
    return vw_category_performance(lake)


@layer
def perf_item_report_by_category(lake: Lake) -> DataFrame:
    """Per category of the item's product: rows, gross value, freight and average price."""
    j = item_rows(lake).join(product_categories(lake), "product_id", "left")
    sales = j.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        money_sum("item_gross_value").alias("item_gross_value"),
        money_sum("freight_value").alias("freight_value"),
        avg_2("price").alias("average_price"),
    )
    return sales.join(dim_category(lake), "product_category_name", "left").select(
        "category_key", "product_category_name", "product_category_name_english", "row_count", "item_gross_value", "freight_value", "average_price"
    )


@layer
def perf_payment_by_type(lake: Lake) -> DataFrame:
    """Per payment type: payments, orders, value and average value."""
    return payment_condition_rows(lake).groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.count_distinct("order_id").alias("order_count"),
        money_sum("payment_value").alias("total_payment_value"),
        avg_2("payment_value").alias("average_payment_value"),
    )


@layer
def perf_payment_report(lake: Lake) -> DataFrame:
    """Per payment type over the payment report: payments, orders and value."""
    return payment_condition_rows(lake).groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.count_distinct("order_id").alias("order_count"),
        money_sum("payment_value").alias("total_payment_value"),
    )


@layer
def perf_review_report(lake: Lake) -> DataFrame:
    """Per review score: reviews and positive, neutral and negative counts."""
    return review_condition_rows(lake).groupBy("review_score").agg(
        F.count(F.lit(1)).alias("review_count"),
        count_if(F.col("is_positive_review") == 1).alias("positive_count"),
        count_if(F.col("is_neutral_review") == 1).alias("neutral_count"),
        count_if(F.col("is_negative_review") == 1).alias("negative_count"),
    )
