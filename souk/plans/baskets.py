"""Products that are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.plans.lake import Lake, layer
from souk.plans.staging import stg_order_items

# products of an order that one task pairs with the rest of it
PRODUCTS_PER_PART = 500


def pairs_in_groups(members: DataFrame, group: str, member: str, part_size: int = PRODUCTS_PER_PART) -> DataFrame:
    """(first, second, together): how many groups hold both of two members, for distinct (group, member) rows; `first` sorts before `second`.

    A group of k members has k * k / 2 pairs. A large group is divided into parts of about `part_size` members, and each part
    is paired with the whole group in a task of its own.
    """
    sizes = members.withColumn("parts", F.ceil(F.count("*").over(Window.partitionBy(group)) / part_size).cast("int"))
    shared = sizes.withColumn("part", F.pmod(F.xxhash64(member), F.col("parts")).cast("int"))
    left = shared.select(F.col(group).alias("group"), "part", F.col(member).alias("first"))
    right = sizes.select(F.col(group).alias("group"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col(member).alias("second"))
    return left.join(right, ["group", "part"]).where("first < second").groupBy("first", "second").agg(F.count("*").alias("together"))


@layer
def products_bought_together(lake: Lake) -> DataFrame:
    """Pairs of products in one order: how many orders hold both, and how much more often than chance (lift)."""
    bought = stg_order_items(lake).where("order_id IS NOT NULL AND product_id IS NOT NULL").select("order_id", "product_id").distinct()
    sold = bought.groupBy("product_id").agg(F.count("*").alias("orders"))
    total = bought.agg(F.count_distinct("order_id").alias("n"))
    pairs = pairs_in_groups(bought, "order_id", "product_id")
    a, b = (sold.select(F.col("product_id").alias(f"product_{x}"), F.col("orders").alias(f"orders_{x}")) for x in "ab")
    counted = pairs.withColumnsRenamed({"first": "product_a", "second": "product_b", "together": "orders_together"}).join(a, "product_a").join(b, "product_b")
    # the total is one row
    lift = F.col("orders_together").cast("double") * F.col("n") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.crossJoin(F.broadcast(total)).select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
