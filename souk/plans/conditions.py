"""Condition tables: flags, durations and bands for each star table.

Order, item, product, payment and review conditions are projections of their
base table. Customer and seller conditions aggregate the facts to the target
grain first (items per order, orders per customer), then join once, so items
are never multiplied by orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions import bands
from souk.functions.columns import (
    MONEY, RATIO, avg_2, count_if, day_diff, flag, has, money_sum, tri_flag,
)
from souk.operators.profile import key_profile, row_counts, union_all
from souk.plans.lake import Lake, layer
from souk.plans.star import (
    customer_rows, dim_customer, dim_product, dim_seller, fact_order, fact_order_item, fact_payment, fact_review, item_rows,
    named_product_rows, order_rows, payment_rows, review_rows, seller_rows,
)


def order_condition_columns() -> list[Column]:
    status = F.col("order_status")
    purchase, approved = F.col("order_purchase_timestamp"), F.col("order_approved_at")
    carrier, delivered = F.col("order_delivered_carrier_date"), F.col("order_delivered_customer_date")
    estimate = F.col("order_estimated_delivery_date")
    both = delivered.isNotNull() & estimate.isNotNull()
    return [
        flag(status == "delivered").alias("is_delivered"),
        flag(status == "canceled").alias("is_cancelled"),
        flag(status == "unavailable").alias("is_unavailable"),
        flag(status == "delivered").alias("is_completed"),
        day_diff(purchase, delivered).alias("delivery_days"),
        day_diff(purchase, approved).alias("approval_days"),
        day_diff(carrier, delivered).alias("carrier_days"),
        day_diff(purchase, estimate).alias("estimated_delivery_days"),
        day_diff(estimate, delivered).alias("delivery_delay_days"),
        tri_flag(delivered > estimate, both).alias("is_delivery_late"),
        tri_flag(delivered <= estimate, both).alias("is_delivery_on_time"),
        has(purchase).alias("has_purchase_timestamp"),
        has(approved).alias("has_approval_timestamp"),
        has(carrier).alias("has_carrier_timestamp"),
        has(delivered).alias("has_customer_delivery_timestamp"),
        has(estimate).alias("has_estimated_delivery_timestamp"),
    ]


@layer
def order_condition_rows(lake: Lake) -> DataFrame:
    """Order rows (business ids only) with every order condition column."""
    return order_rows(lake).select("*", *order_condition_columns())


@layer
def cond_order(lake: Lake) -> DataFrame:
    """Per order: status flags, day counts, tri-state lateness and timestamp presence flags."""
    return fact_order(lake).select("order_key", "order_id", "order_status", *order_condition_columns())


def item_condition_columns() -> list[Column]:
    price, freight = F.col("price"), F.col("freight_value")
    return [
        bands.value_band(price).alias("item_value_band"),
        bands.freight_band(freight).alias("freight_band"),
        F.when((price > 0) & freight.isNotNull(), freight / price).cast(RATIO).alias("freight_ratio"),
        has(price).alias("has_price"),
        has(freight).alias("has_freight"),
    ]


@layer
def item_condition_rows(lake: Lake) -> DataFrame:
    return item_rows(lake).select("*", *item_condition_columns())


@layer
def cond_order_item(lake: Lake) -> DataFrame:
    """Per item: price band, freight band, freight-to-price ratio and presence flags."""
    return fact_order_item(lake).select("order_item_key", "order_id", "order_item_id", *item_condition_columns())


def _items_per_order(lake: Lake) -> DataFrame:
    return item_rows(lake).groupBy("order_id").agg(
        money_sum("price").alias("item_value"), money_sum("freight_value").alias("freight_value")
    )


@layer
def customer_activity(lake: Lake) -> DataFrame:
    """Per customer with orders: order counts by outcome and item and freight value.

    Customers go by their key where the order fact has been written, and by their id otherwise.
    """
    written = lake.written("fact_order")
    source, customer = (order_rows(lake), "customer_id") if written is None else (written, "customer_key")
    orders = source.select(
        "order_id", customer,
        flag(F.col("order_status") == "delivered").alias("d"), flag(F.col("order_status") == "canceled").alias("c"),
    ).where(F.col(customer).isNotNull())
    per_order = orders.join(_items_per_order(lake), "order_id", "left")
    return per_order.groupBy(customer).agg(
        F.count(F.lit(1)).cast("int").alias("order_count"),
        F.sum("d").cast("int").alias("delivered_order_count"),
        F.sum("c").cast("int").alias("cancelled_order_count"),
        money_sum("item_value").alias("total_item_value"),
        money_sum("freight_value").alias("total_freight_value"),
    )


def _customer_conditions(dim: DataFrame, activity: DataFrame) -> DataFrame:
    zero_money = F.lit(0).cast(MONEY)
    j = dim.join(activity, activity.columns[0], "left")
    n = F.coalesce("order_count", F.lit(0))
    return j.select(
        *dim.columns,
        n.alias("order_count"),
        F.coalesce("delivered_order_count", F.lit(0)).alias("delivered_order_count"),
        F.coalesce("cancelled_order_count", F.lit(0)).alias("cancelled_order_count"),
        F.coalesce("total_item_value", zero_money).alias("total_item_value"),
        F.coalesce("total_freight_value", zero_money).alias("total_freight_value"),
        bands.customer_activity_band(n).alias("customer_activity_band"),
    )


@layer
def cond_customer(lake: Lake) -> DataFrame:
    """Per customer record: order counts, item and freight value and activity band."""
    dim = dim_customer(lake).select("customer_key", "customer_id")
    return _customer_conditions(dim, customer_activity(lake))


def customer_report(lake: Lake) -> DataFrame:
    """Customer dimension rows with their conditions, which are read where they have been written."""
    written = lake.written("cond_customer")
    if written is None:
        return _customer_conditions(dim_customer(lake), customer_activity(lake))
    return dim_customer(lake).join(written.drop("customer_id"), "customer_key")


@layer
def seller_activity(lake: Lake) -> DataFrame:
    """Per seller with items: item and order counts, value, freight and average price.

    Sellers go by their key where the item fact has been written, and by their id otherwise.
    """
    written = lake.written("fact_order_item")
    items, seller = (item_rows(lake), "seller_id") if written is None else (written, "seller_key")
    return items.where(F.col(seller).isNotNull()).groupBy(seller).agg(
        F.count(F.lit(1)).cast("int").alias("item_count"),
        F.count_distinct("order_id").cast("int").alias("order_count"),
        money_sum("price").alias("total_item_value"),
        money_sum("freight_value").alias("total_freight_value"),
        avg_2("price").alias("average_item_price"),
    )


def _seller_conditions(dim: DataFrame, activity: DataFrame) -> DataFrame:
    zero_money = F.lit(0).cast(MONEY)
    j = dim.join(activity, activity.columns[0], "left")
    n = F.coalesce("item_count", F.lit(0))
    return j.select(
        *dim.columns,
        n.alias("item_count"),
        F.coalesce("order_count", F.lit(0)).alias("order_count"),
        F.coalesce("total_item_value", zero_money).alias("total_item_value"),
        F.coalesce("total_freight_value", zero_money).alias("total_freight_value"),
        "average_item_price",
        bands.seller_activity_band(n).alias("seller_activity_band"),
    )


@layer
def cond_seller(lake: Lake) -> DataFrame:
    """Per seller: item and order counts, value, freight, average price and volume band."""
    return _seller_conditions(dim_seller(lake).select("seller_key", "seller_id"), seller_activity(lake))


def seller_report(lake: Lake) -> DataFrame:
    """Seller dimension rows with their conditions, which are read where they have been written."""
    written = lake.written("cond_seller")
    if written is None:
        return _seller_conditions(dim_seller(lake), seller_activity(lake))
    return dim_seller(lake).join(written.drop("seller_id"), "seller_key")


def product_condition_columns() -> list[Column]:
    return [
        bands.size_band("product_length_cm", "product_height_cm", "product_width_cm").alias("product_size_band"),
        bands.weight_band("product_weight_g").alias("product_weight_band"),
        bands.photo_band("product_photos_qty").alias("photo_band"),
        bands.description_band("product_description_lenght").alias("description_length_band"),
    ]


@layer
def cond_product(lake: Lake) -> DataFrame:
    """Per product: size, weight, photo and description-length bands."""
    return dim_product(lake).select("product_key", "product_id", *product_condition_columns())


def payment_condition_columns() -> list[Column]:
    return [
        bands.value_band("payment_value").alias("payment_value_band"),
        bands.installment_band("payment_installments").alias("installment_band"),
        flag(F.col("payment_installments") > 6).alias("is_high_installment"),
    ]


@layer
def cond_payment(lake: Lake) -> DataFrame:
    """Per payment: value band, installment band and high-installment flag."""
    return fact_payment(lake).select(
        "payment_key", "order_id", "payment_type", "payment_installments", "payment_value", *payment_condition_columns()
    )


def review_condition_columns() -> list[Column]:
    score = F.col("review_score")
    known = score.isNotNull()
    return [
        bands.review_band(score).alias("review_band"),
        tri_flag(score.isin(4, 5), known).alias("is_positive_review"),
        tri_flag(score == 3, known).alias("is_neutral_review"),
        tri_flag(score.isin(1, 2), known).alias("is_negative_review"),
        has("review_comment_title").alias("has_comment_title"),
        has("review_comment_message").alias("has_comment_message"),
        has("review_answer_timestamp").alias("has_answer_timestamp"),
        day_diff("review_creation_date", "review_answer_timestamp").alias("answer_delay_days"),
    ]


@layer
def cond_review(lake: Lake) -> DataFrame:
    """Per review: sentiment band and flags, comment presence and answer delay in days."""
    return fact_review(lake).select("review_key", "review_id", "order_id", "review_score", *review_condition_columns())


@layer
def cond_summary(lake: Lake) -> DataFrame:
    """One row: orders by outcome, late deliveries and average delivery and delay days."""
    c = order_condition_rows(lake)
    return c.agg(
        F.count(F.lit(1)).alias("total_orders"),
        count_if(F.col("is_delivered") == 1).alias("delivered_orders"),
        count_if(F.col("is_cancelled") == 1).alias("cancelled_orders"),
        count_if(F.col("is_unavailable") == 1).alias("unavailable_orders"),
        count_if(F.col("is_delivery_late") == 1).alias("late_deliveries"),
        avg_2("delivery_days").alias("avg_delivery_days"),
        avg_2("delivery_delay_days").alias("avg_delivery_delay_days"),
    )


@layer
def payment_condition_rows(lake: Lake) -> DataFrame:
    return payment_rows(lake).select("*", *payment_condition_columns())


@layer
def cond_payment_band_dist(lake: Lake) -> DataFrame:
    """Payment counts and value per payment type and value band."""
    return payment_condition_rows(lake).groupBy("payment_type", "payment_value_band").agg(
        F.count(F.lit(1)).alias("payment_count"), money_sum("payment_value").alias("payment_value")
    )


@layer
def review_condition_rows(lake: Lake) -> DataFrame:
    return review_rows(lake).select("*", *review_condition_columns())


@layer
def customer_condition_rows(lake: Lake) -> DataFrame:
    if lake.written("fact_order") is not None:
        return cond_customer(lake).drop("customer_key")
    return _customer_conditions(customer_rows(lake).select("customer_id"), customer_activity(lake))


@layer
def seller_condition_rows(lake: Lake) -> DataFrame:
    if lake.written("fact_order_item") is not None:
        return cond_seller(lake).drop("seller_key")
    return _seller_conditions(seller_rows(lake).select("seller_id"), seller_activity(lake))


@layer
def product_condition_rows(lake: Lake) -> DataFrame:
    return named_product_rows(lake).select("*", *product_condition_columns())


UNKEYED = {
    "cond_order": order_condition_rows, "cond_order_item": item_condition_rows, "cond_customer": customer_condition_rows,
    "cond_seller": seller_condition_rows, "cond_product": product_condition_rows, "cond_payment": payment_condition_rows,
    "cond_review": review_condition_rows,
}


def condition_content(lake: Lake, table: str) -> DataFrame:
    """A condition table for reports that read no surrogate key: as written, or else planned on rows without keys."""
    written = lake.written(table)
    return UNKEYED[table](lake) if written is None else written


@layer
def cond_row_counts(lake: Lake) -> DataFrame:
    """Rows of each of the seven condition tables."""
    return row_counts([(table, condition_content(lake, table)) for table in UNKEYED])


@layer
def cond_order_dist(lake: Lake) -> DataFrame:
    """Orders per status and delivered, cancelled and late flags."""
    return order_condition_rows(lake).groupBy("order_status", "is_delivered", "is_cancelled", "is_delivery_late").agg(
        F.count(F.lit(1)).alias("order_count")
    )


@layer
def cond_item_band_dist(lake: Lake) -> DataFrame:
    """Items and item value per price band.

    The item conditions are a projection of the item rows, so the band is
    computed on the rows themselves instead of joining conditions back to the
    fact on its key.
    """
    return item_condition_rows(lake).groupBy("item_value_band").agg(
        F.count(F.lit(1)).alias("item_count"), money_sum("price").alias("item_value")
    )


@layer
def cond_review_band_dist(lake: Lake) -> DataFrame:
    """Reviews per sentiment band."""
    return condition_content(lake, "cond_review").groupBy("review_band").agg(F.count(F.lit(1)).alias("review_count"))


@layer
def cond_grain_checks(lake: Lake) -> DataFrame:
    """Duplicate excess of each condition table over its grain; every value should be 0."""
    def grain(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
        return key_profile(df, name, keys).select(
            F.col("key_name").alias("check_name"), F.col("duplicate_excess_rows").alias("duplicate_excess")
        )

    return union_all([
        grain("cond_order grain", condition_content(lake, "cond_order"), ["order_id"]),
        grain("cond_order_item grain", condition_content(lake, "cond_order_item"), ["order_id", "order_item_id"]),
        grain("cond_customer grain", condition_content(lake, "cond_customer"), ["customer_id"]),
        grain("cond_seller grain", condition_content(lake, "cond_seller"), ["seller_id"]),
        grain("cond_product grain", condition_content(lake, "cond_product"), ["product_id"]),
        grain("cond_payment grain", cond_payment(lake), ["order_id", "payment_key"]),
        grain("cond_review grain", condition_content(lake, "cond_review"), ["review_id", "order_id"]),
    ])
