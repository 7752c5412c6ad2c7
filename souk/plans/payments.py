"""Payments at item grain."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.functions.columns import MONEY, mean_of, money_sum
from souk.plans.lake import Lake, layer
from souk.plans.star import item_rows, payment_rows

ITEM_COLUMNS = ("order_item_id", "product_id", "seller_id")


@layer
def payment_allocation(lake: Lake) -> DataFrame:
    """Each order's payments spread over its items by gross value, so that paid money adds up by seller or product.

    Shares are rounded along the items of an order, each taking what the running total grew by: together they make up the payments
    exactly. Items without value share alike if no item of the order has any. An order that was paid but has no items keeps one row.
    """
    items = item_rows(lake).select("order_id", *ITEM_COLUMNS, "item_gross_value", F.lit(None).cast(MONEY).alias("paid"))
    nothing = [F.lit(None).cast(items.schema[c].dataType).alias(c) for c in ITEM_COLUMNS]
    payments = payment_rows(lake).groupBy("order_id").agg(money_sum("payment_value").alias("paid"))
    # an order's payment is one more row of it, ahead of its items: both tables are brought together by one shuffle, without a join
    rows = items.unionByName(payments.select("order_id", *nothing, F.lit(0).cast(MONEY).alias("item_gross_value"), "paid"))

    order = Window.partitionBy("order_id")
    in_order = order.orderBy(F.col("order_item_id").asc_nulls_first(), "product_id", "seller_id", "item_gross_value")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_item = F.col("order_item_id").isNotNull()
    cents = (F.greatest("item_gross_value", F.lit(0).cast(MONEY)) * 100).cast(T.DecimalType(18, 0))
    weighed = rows.select(
        "*", cents.alias("cents"), F.sum(cents).over(order).alias("all_cents"), F.count("order_item_id").over(order).alias("items"),
        F.coalesce(F.sum("paid").over(order), F.lit(0)).cast(MONEY).alias("order_paid"),
    )
    alike = is_item.cast("int").cast(T.DecimalType(18, 0))
    weighed = weighed.withColumn("weight", F.when(F.col("all_cents") > 0, F.col("cents")).otherwise(alike))
    due = mean_of(F.col("order_paid") * F.sum("weight").over(so_far).cast(T.DecimalType(18, 0)), F.sum("weight").over(order), MONEY)
    shared = weighed.withColumn("due", F.coalesce(due, F.lit(0).cast(MONEY)))
    shared = shared.withColumn("share", F.col("due") - F.coalesce(F.lag("due").over(in_order), F.lit(0).cast(MONEY)))
    return shared.where(is_item | (F.col("items") == 0)).select(
        "order_id", *ITEM_COLUMNS, "item_gross_value", F.when(is_item, F.col("share")).otherwise(F.col("order_paid")).cast(MONEY).alias("paid_value"),
    )
