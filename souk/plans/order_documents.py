"""Orders as complete documents, for search, customer service and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators.storage import write_table
from souk.plans.lake import Lake, layer
from souk.plans.star import item_rows, orders_with_customer, payment_rows, review_rows
from souk.session import warehouse_root


def _listed(rows: DataFrame, name: str, fields: tuple[str, ...]) -> DataFrame:
    """One row per order with all its `rows` as a list of structs, sorted by their first field."""
    return rows.groupBy("order_id").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))


@layer
def nested_orders(lake: Lake) -> DataFrame:
    """One row per order with its shopper and the lists of its items, payments and reviews.

    Each list is gathered on its own before the join, so the lists never multiply each other. A list without rows is empty.
    """
    lists = {
        "items": _listed(item_rows(lake), "items", ("order_item_id", "product_id", "seller_id", "price", "freight_value")),
        "payments": _listed(payment_rows(lake), "payments", ("payment_sequential", "payment_type", "payment_installments", "payment_value")),
        "reviews": _listed(review_rows(lake), "reviews", ("review_id", "review_score", "review_comment_title", "review_comment_message", "review_creation_date")),
    }
    orders = orders_with_customer(lake).select(
        "order_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date",
        "customer_unique_id", "customer_city", "customer_state",
    )
    for name, rows in lists.items():
        empty = F.array().cast(rows.schema[name].dataType)
        orders = orders.join(rows, "order_id", "left").withColumn(name, F.coalesce(name, empty))
    return orders


def order_documents(spark: SparkSession | Lake, base: str | None = None) -> DataFrame:
    """Write one document per order, replacing those of an earlier run, and return them as written."""
    lake = spark if isinstance(spark, Lake) else Lake(spark, base)
    return write_table(nested_orders(lake), f"{warehouse_root(lake.spark, lake.base)}/documents/orders")
