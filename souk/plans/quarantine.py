"""Good raw rows apart from those that need repair.

Each raw table is written as two: its good rows, unchanged, and its quarantined rows with the rules they break. Every raw row is in exactly
one of them, repeats included. NULL breaks no rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.columns import clean_text, digits_to_int, parse_stamp_text
from souk.operators.profile import union_all
from souk.operators.storage import write_table
from souk.plans.explore import out_of_order
from souk.plans.lake import Lake
from souk.session import warehouse_root


def _unreadable(column: str, parse) -> Column:
    return clean_text(column).isNotNull() & parse(column).isNull()


def _rules() -> dict[str, tuple[tuple[str, ...], dict[str, Column]]]:
    """For each raw table its key columns and its rules by name; a rule holds for rows that break it."""
    c = F.col
    sizes = [c(f"product_{x}") < 0 for x in ("weight_g", "length_cm", "height_cm", "width_cm")]
    return {
        "shop_orders": (("order_id",), {"invalid_chronology": out_of_order()}),
        "order_items": (("order_id", "order_item_id"), {"invalid_price": c("price") <= 0, "invalid_freight": c("freight_value") < 0}),
        "order_payments": (("order_id", "payment_sequential"), {
            "invalid_payment": c("payment_value") < 0, "invalid_installments": c("payment_installments") <= 0}),
        "order_reviews": (("review_id", "order_id"), {
            "invalid_review_score": ~c("review_score").between(1, 5),
            "unreadable_date": _unreadable("review_creation_date", parse_stamp_text) | _unreadable("review_answer_timestamp", parse_stamp_text)}),
        "shoppers": (("customer_id",), {"unreadable_zip": _unreadable("customer_zip_code_prefix", digits_to_int)}),
        "products": (("product_id",), {"invalid_dimensions": F.coalesce(*(F.when(s, True) for s in sizes))}),
        "sellers": (("seller_id",), {"unreadable_zip": _unreadable("seller_zip_code_prefix", digits_to_int)}),
    }


def split_table(raw: DataFrame, rules: dict[str, Column], good_path: str, bad_path: str) -> tuple[DataFrame, DataFrame]:
    """Write the rows that break no rule to `good_path` and the others, with an array `reasons`, to `bad_path`; returns both tables as written."""
    reasons = F.array_compact(F.array(*(F.when(broken, F.lit(name)) for name, broken in rules.items())))
    judged = raw.withColumn("reasons", reasons)
    good = write_table(judged.where(F.size("reasons") == 0).drop("reasons"), good_path)
    return good, write_table(judged.where(F.size("reasons") > 0), bad_path)


def raw_quarantine(spark: SparkSession | Lake, base: str | None = None) -> DataFrame:
    """Split seven raw tables into good and quarantined rows; one row per quarantined key and rule it breaks."""
    lake = spark if isinstance(spark, Lake) else Lake(spark, base)
    root, listed = f"{warehouse_root(lake.spark, lake.base)}/quarantine", []
    for name, (keys, rules) in _rules().items():
        _, bad = split_table(lake.raw(name), rules, f"{root}/good/{name}", f"{root}/bad/{name}")
        first, second = F.col(keys[0]).cast("string"), (F.col(keys[1]) if len(keys) > 1 else F.lit(None)).cast("string")
        listed.append(bad.select(F.lit(name).alias("table_name"), first.alias("first_key"), second.alias("second_key"), F.explode("reasons").alias("reason")))
    return union_all(listed).distinct()
