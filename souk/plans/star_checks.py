"""Checks and a sample over the built star schema: row counts, grains, key coverage, totals.

Each check is a global or grouped aggregate over one table, so it costs one
scan of that table; the sample ranks orders before it joins them to anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.columns import money_sum
from souk.operators.keys import key_bucket
from souk.operators.profile import beside, labelled_counts, row_counts, union_all
from souk.operators.ranking import top_k
from souk.plans.lake import Lake, layer
from souk.plans.staging import stg_products
from souk.plans.star import UNKEYED, customer_rows, fact_order, fact_order_item, item_rows, order_rows, seller_rows, star_content

SAMPLE_ROWS = 20


@layer
def star_row_counts(lake: Lake) -> DataFrame:
    """Rows of each dimension and fact table."""
    return row_counts([(table, star_content(lake, table)) for table in UNKEYED])


def _duplicate_groups(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """Key groups (NULL is a group) that hold more than one row of ``df``."""
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return groups.agg(F.count(F.lit(1)).alias("duplicate_groups")).select(F.lit(name).alias("check_name"),
                                                                          "duplicate_groups")


@layer
def star_duplicate_grain(lake: Lake) -> DataFrame:
    """Key groups holding more than one row, per declared fact grain; every value should be 0."""
    return union_all([
        _duplicate_groups("fact_order_duplicate_order_id", star_content(lake, "fact_order"), ["order_id"]),
        _duplicate_groups("fact_order_item_duplicate_grain", star_content(lake, "fact_order_item"), ["order_id", "order_item_id"]),
        _duplicate_groups("fact_payment_duplicate_grain", star_content(lake, "fact_payment"), ["order_id", "payment_sequential"]),
        _duplicate_groups("fact_review_duplicate_grain", star_content(lake, "fact_review"), ["review_id", "order_id"]),
    ])


@layer
def star_fk_coverage(lake: Lake) -> DataFrame:
    """Fact rows whose dimension key is NULL: orders without customer or date, items without product or seller."""
    orders = labelled_counts(fact_order(lake), [
        ("orders_without_customer_dimension", F.col("customer_key").isNull()),
        ("orders_without_purchase_date", F.col("purchase_date_key").isNull()),
    ])
    items = labelled_counts(fact_order_item(lake), [
        ("items_without_product_dimension", F.col("product_key").isNull()),
        ("items_without_seller_dimension", F.col("seller_key").isNull()),
    ])
    return union_all([orders, items])


@layer
def star_safe_revenue(lake: Lake) -> DataFrame:
    """Item price, freight and gross totals and the payment total, each summed on its own fact.

    Items and payments are aggregated separately and only the two one-row
    totals are combined, so neither fact is multiplied by the other.
    """
    items = star_content(lake, "fact_order_item").agg(
        money_sum("price").alias("item_price_total"), money_sum("freight_value").alias("freight_total"),
        money_sum("item_gross_value").alias("item_gross_total"),
    )
    pays = star_content(lake, "fact_payment").agg(money_sum("payment_value").alias("payment_total"))
    return beside(items, pays)


# Declared column limits of the star tables: maximum text length in characters
# (None for a non-text column) and whether the column is declared NOT NULL.
DECLARED_COLUMNS = {
    "dim_customer": [("customer_id", 100, True), ("customer_unique_id", 100, False), ("customer_city", 150, False),
                     ("customer_state", 10, False)],
    "dim_category": [("product_category_name", 150, True), ("product_category_name_english", 150, False)],
    "dim_product": [("product_id", 100, True), ("product_category_name", 150, False),
                    ("product_category_name_english", 150, False)],
    "dim_seller": [("seller_id", 100, True), ("seller_city", 150, False), ("seller_state", 10, False)],
    "dim_geolocation": [("geolocation_zip_code_prefix", None, True), ("geolocation_city", 150, False),
                        ("geolocation_state", 10, False)],
    "dim_date": [("date_key", None, True), ("full_date", None, True), ("calendar_year", None, True),
                 ("calendar_quarter", None, True), ("calendar_month", None, True), ("month_name", 20, True),
                 ("week_of_year", None, True), ("day_of_month", None, True), ("day_of_week_number", None, True),
                 ("day_name", 20, True), ("is_weekend", None, True)],
    "fact_order": [("order_id", 100, True), ("order_status", 50, False)],
    "fact_order_item": [("order_id", 100, True), ("order_item_id", None, True)],
    "fact_payment": [("order_id", 100, True), ("payment_sequential", None, True), ("payment_type", 50, False)],
    "fact_review": [("review_id", 100, True), ("order_id", 100, True), ("review_comment_title", 1000, False),
                    ("review_comment_message", 4000, False)],
}


@layer
def chk_varchar_limits(lake: Lake) -> DataFrame:
    """Rows that break a declared column limit: text longer than its maximum, or NULL in a NOT NULL column.

    One aggregate per table counts every limit of that table in a single scan.
    """
    parts = []
    for table, columns in DECLARED_COLUMNS.items():
        checks = []
        for column, max_length, not_null in columns:
            if max_length is not None:
                checks.append((f"{table}.{column} longer than {max_length}", F.char_length(column) > max_length))
            if not_null:
                checks.append((f"{table}.{column} NULL", F.col(column).isNull()))
        parts.append(labelled_counts(star_content(lake, table), checks))
    return union_all(parts)


def _matching(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` occurs in ``keys``: a semi-join against a broadcast of at most twenty keys."""
    wanted = keys.select(key).where(F.col(key).isNotNull()).distinct()
    return df.join(F.broadcast(wanted), key, "left_semi")


@layer
def star_sample(lake: Lake) -> DataFrame:
    """The twenty most recent order lines across the star: date, customer, category, seller and item values.

    Every order contributes at least one line, so the twenty most recent lines
    belong to the twenty most recent orders. Those are ranked first, the items
    are cut to theirs and ranked again, and only the twenty lines are given
    attributes, looked up by business id. Ties go by the order of the surrogate
    keys, which follows from the ids alone, so no table has to be numbered.
    """
    latest = [F.col("order_purchase_timestamp").desc_nulls_last(), key_bucket(["order_id"]), F.col("order_id")]
    recent = top_k(order_rows(lake), SAMPLE_ROWS, latest).select("order_id", "customer_id", "order_purchase_timestamp")
    items = _matching(item_rows(lake), "order_id", recent).withColumn("item_bucket", key_bucket(["order_id", "order_item_id"]))
    rest = [c for c in item_rows(lake).columns if c not in ("order_id", "order_item_id")]
    lines = top_k(recent.join(items, "order_id", "left"), SAMPLE_ROWS,
                  [*latest, *[F.col(c).asc_nulls_first() for c in ("item_bucket", "order_item_id", *rest)]])
    customers = customer_rows(lake).select("customer_id", "customer_city", "customer_state")
    sellers = seller_rows(lake).select("seller_id", "seller_city", "seller_state")
    products = _matching(stg_products(lake), "product_id", lines)
    # of repeated products the one with the lowest key
    products = products.groupBy("product_id").agg(F.min(F.struct(*[c for c in products.columns if c != "product_id"])).alias("first"))
    products = products.select("product_id", "first.product_category_name")
    names = star_content(lake, "dim_category").select("product_category_name", "product_category_name_english")
    day = F.to_date("order_purchase_timestamp")
    full = (
        lines.join(_matching(customers, "customer_id", lines), "customer_id", "left")
        .join(products, "product_id", "left")
        .join(names, "product_category_name", "left")
        .join(_matching(sellers, "seller_id", lines), "seller_id", "left")
    )
    return full.select(
        "order_id", day.alias("full_date"), F.year(day).alias("calendar_year"), F.month(day).alias("calendar_month"),
        "customer_city", "customer_state", "product_category_name_english", "seller_city", "seller_state", "price",
        "freight_value", "item_gross_value",
    )
