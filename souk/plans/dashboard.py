"""The stored sales dataset behind dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.columns import money_sum
from souk.operators.storage import write_table
from souk.plans.lake import Lake, layer
from souk.plans.star import item_rows, named_product_rows, orders_with_customer
from souk.session import warehouse_root

KEPT = ("month_start", "customer_state", "category")


@layer
def sales_cube(lake: Lake) -> DataFrame:
    """Item sales by month, customer state and category, with all subtotals; a flag tells a subtotal from an unknown value.

    An order counts once in each row it belongs to, though it can hold several categories. It has one month and one state, so it is enough to
    count it once per category, and once in all for the rows that total over categories: no distinct count runs over the subtotals.
    """
    names = named_product_rows(lake).groupBy("product_id").agg(F.max(F.coalesce("product_category_name_english", "product_category_name")).alias("category"))
    orders = orders_with_customer(lake).select("order_id", F.trunc("order_purchase_timestamp", "month").alias("month_start"), "customer_state")
    items = item_rows(lake).select("order_id", "product_id", "price", "freight_value").join(names, "product_id", "left")
    per_order = items.groupBy("order_id", "category").agg(F.count("*").alias("items"), money_sum("price").alias("price"), money_sum("freight_value").alias("freight"))
    # one category of each order stands for the order
    firsts = per_order.groupBy("order_id").agg(F.collect_list(F.struct("category", "items", "price", "freight")).alias("parts"))
    parts = firsts.join(orders, "order_id", "left").select("month_start", "customer_state", F.posexplode("parts").alias("place", "part"))
    cells = parts.groupBy("month_start", "customer_state", F.col("part.category").alias("category")).agg(
        F.sum("part.items").alias("items"), F.sum("part.price").alias("price"), F.sum("part.freight").alias("freight"),
        F.count("*").alias("orders"), F.count(F.when(F.col("place") == 0, 1)).alias("firsts"),
    )
    orders_in = F.when(F.grouping("category") == 1, F.sum("firsts")).otherwise(F.sum("orders"))
    flags = [F.grouping(c).cast("int").alias(name) for c, name in zip(KEPT, ("all_months", "all_states", "all_categories"), strict=True)]
    return cells.cube(*KEPT).agg(
        *flags, F.sum("items").alias("item_count"), orders_in.alias("order_count"), money_sum("price").alias("item_value"), money_sum("freight").alias("freight_value"),
    )


def dashboard_sales_cube(spark: SparkSession | Lake, base: str | None = None) -> DataFrame:
    """Write the sales cube as a stored table, replacing an earlier one, and return the table."""
    lake = spark if isinstance(spark, Lake) else Lake(spark, base)
    return write_table(sales_cube(lake), f"{warehouse_root(lake.spark, lake.base)}/dashboard/sales_cube")
