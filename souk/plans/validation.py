"""Warehouse validation: grain, references, coverage, domains, totals and one verdict.

Checks on facts whose result does not depend on surrogate keys are planned on
the business-key forms, so they run without key assignment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions.columns import MONEY, count_if, money_sum
from souk.operators.profile import beside, key_profile, labelled_counts, orphan_count, row_counts, union_all, unpivot_row
from souk.operators.ranking import top_k
from souk.plans.lake import Lake, layer
from souk.plans.star import (
    customer_rows, dim_category, dim_customer, dim_date, dim_product, dim_seller, fact_order, fact_order_item, item_rows, order_rows,
    orders_with_customer, payment_rows, product_rows, review_rows, seller_rows, star_content,
)
from souk.plans import conditions as cond
from souk.plans import staging, star


@layer
def val_delivery_logic(lake: Lake) -> DataFrame:
    """Four consistency checks between order status and delivery dates."""
    o = order_rows(lake)
    status, delivered = F.col("order_status"), F.col("order_delivered_customer_date")
    purchase, estimate = F.col("order_purchase_timestamp"), F.col("order_estimated_delivery_date")
    return labelled_counts(o, [
        ("Delivered order missing delivery date", (status == "delivered") & delivered.isNull()),
        ("Non-delivered order has delivered date", (status != "delivered") & delivered.isNotNull()),
        ("Delivery date before purchase date", delivered < purchase),
        ("Estimated date before purchase date", estimate < purchase),
    ], value="issue_count")


@layer
def val_referential(lake: Lake) -> DataFrame:
    """Fact rows whose non-null reference matches no parent row."""
    fo, foi = fact_order(lake), fact_order_item(lake)
    fp, fr = payment_rows(lake), review_rows(lake)
    kw = dict(label="relationship_name", value="orphan_rows", null_is_orphan=False)
    return union_all([
        orphan_count("fact_order.customer_key -> dim_customer", fo, dim_customer(lake), "customer_key", "customer_key", **kw),
        orphan_count("fact_order.purchase_date_key -> dim_date", fo, dim_date(lake), "purchase_date_key", "date_key", **kw),
        orphan_count("fact_order_item.order_id -> fact_order", foi, fo, "order_id", "order_id", **kw),
        orphan_count("fact_order_item.product_key -> dim_product", foi, dim_product(lake), "product_key", "product_key", **kw),
        orphan_count("fact_order_item.seller_key -> dim_seller", foi, dim_seller(lake), "seller_key", "seller_key", **kw),
        orphan_count("fact_payment.order_id -> fact_order", fp, fo, "order_id", "order_id", **kw),
        orphan_count("fact_review.order_id -> fact_order", fr, fo, "order_id", "order_id", **kw),
    ])


@layer
def val_grain(lake: Lake) -> DataFrame:
    """Duplicate excess of each fact over its declared grain."""
    def grain(name, df, keys):
        return key_profile(df, name, keys).select(
            F.col("key_name").alias("grain_name"), "duplicate_excess_rows"
        )

    return union_all([
        grain("fact_order.order_id", order_rows(lake), ["order_id"]),
        grain("fact_order_item.order_id+order_item_id", item_rows(lake), ["order_id", "order_item_id"]),
        grain("fact_payment.order_id+payment_sequential", payment_rows(lake), ["order_id", "payment_sequential"]),
        grain("fact_review.review_id", review_rows(lake), ["review_id"]),
    ])


@layer
def val_condition_coverage(lake: Lake) -> DataFrame:
    """Base rows against condition rows for each condition table."""
    pairs = [(base, base.replace("fact_", "cond_").replace("dim_", "cond_")) for base in (
        "fact_order", "fact_order_item", "dim_customer", "dim_seller", "dim_product", "fact_payment", "fact_review",
    )]
    return union_all(
        beside(
            star_content(lake, base).agg(F.count(F.lit(1)).alias("base_rows")),
            cond.condition_content(lake, condition).agg(F.count(F.lit(1)).alias("condition_rows")),
        ).select(
            F.lit(f"{base} -> {condition}").alias("relationship_name"), "base_rows", "condition_rows",
            (F.col("base_rows") - F.col("condition_rows")).alias("row_difference"),
        )
        for base, condition in pairs
    )


@layer
def val_totals(lake: Lake) -> DataFrame:
    """Control totals of item gross value, freight and payments."""
    items = item_rows(lake).agg(
        money_sum("item_gross_value").alias("g"), money_sum("freight_value").alias("f")
    )
    pays = payment_rows(lake).agg(money_sum("payment_value").alias("p"))
    return unpivot_row(
        beside(items, pays), [("item_gross_value", "g"), ("freight_value", "f"), ("payment_value", "p")],
        "check_name", "total_value", "DECIMAL(18,2)",
    )


@layer
def val_summary(lake: Lake) -> DataFrame:
    """One verdict row: orphans, duplicate order ids, domain issues, critical nulls, PASS or REVIEW_REQUIRED.

    Written facts are read as they are; their orders already say whether the customer is known.
    """
    orders, items = star_content(lake, "fact_order"), star_content(lake, "fact_order_item")
    payments, reviews = star_content(lake, "fact_payment"), star_content(lake, "fact_review")
    # orders and the rows that name them meet once per order id
    named = union_all(df.select("order_id", F.lit(n).alias("is_order")) for df, n in ((orders, 1), (items, 0), (payments, 0), (reviews, 0)))
    references = named.groupBy("order_id").agg(F.sum("is_order").alias("orders"), F.count(F.lit(1)).alias("rows")).agg(
        F.coalesce(F.sum(F.when(F.col("orders") == 0, F.col("rows"))), F.lit(0)).alias("orphan_rows"),
        count_if(F.col("orders") > 1).alias("duplicate_order_ids"),
    )
    domain = (
        reviews.agg(F.count(F.when(~F.col("review_score").between(1, 5), 1)).alias("n"))
        .unionByName(items.agg(F.count(F.when((F.col("price") < 0) | (F.col("freight_value") < 0), 1)).alias("n")))
        .unionByName(payments.agg(F.count(F.when(F.col("payment_value") <= 0, 1)).alias("n")))
        .agg(F.sum("n").alias("domain_issues"))
    )
    with_customer, known = (orders, "customer_key") if "customer_key" in orders.columns else (orders_with_customer(lake), "customer_known")
    nulls = with_customer.agg(F.count(F.when(F.col("order_id").isNull() | F.col(known).isNull(), 1)).alias("critical_nulls"))
    one = beside(references, domain, nulls)
    ok = (
        (F.col("orphan_rows") == 0) & (F.col("duplicate_order_ids") == 0)
        & (F.col("domain_issues") == 0) & (F.col("critical_nulls") == 0)
    )
    return one.select(
        F.col("orphan_rows").cast("bigint").alias("orphan_rows"),
        F.col("duplicate_order_ids").cast("bigint").alias("duplicate_order_ids"),
        F.col("domain_issues").cast("bigint").alias("domain_issues"),
        F.col("critical_nulls").cast("bigint").alias("critical_nulls"),
        F.when(ok, F.lit("PASS")).otherwise(F.lit("REVIEW_REQUIRED")).alias("validation_status"),
    )


@layer
def val_critical_nulls(lake: Lake) -> DataFrame:
    """NULL counts of the order ids and dimension keys of the facts."""
    def nulls(table: str, df: DataFrame, columns: list[str]) -> DataFrame:
        return labelled_counts(df, [(f"{table}.{c}", F.col(c).isNull()) for c in columns], label="column_name", value="null_count")

    return union_all([
        nulls("fact_order", fact_order(lake), ["order_id", "customer_key", "purchase_date_key"]),
        nulls("fact_order_item", fact_order_item(lake), ["order_id", "product_key", "seller_key"]),
        nulls("fact_payment", payment_rows(lake), ["order_id"]),
        nulls("fact_review", review_rows(lake), ["order_id"]),
    ])


@layer
def val_domain(lake: Lake) -> DataFrame:
    """Out-of-domain values in the facts and the product dimension."""
    return union_all([
        labelled_counts(review_rows(lake), [("review_score outside 1-5", ~F.col("review_score").between(1, 5))], value="issue_count"),
        labelled_counts(item_rows(lake), [
            ("negative price", F.col("price") < 0), ("negative freight", F.col("freight_value") < 0),
        ], value="issue_count"),
        labelled_counts(payment_rows(lake), [
            ("non-positive payment value", F.col("payment_value") <= 0),
        ], value="issue_count"),
        labelled_counts(product_rows(lake), [
            ("negative product weight", F.col("product_weight_g") < 0),
            ("negative product length", F.col("product_length_cm") < 0),
            ("negative product height", F.col("product_height_cm") < 0),
            ("negative product width", F.col("product_width_cm") < 0),
        ], value="issue_count"),
    ])


def _reconcile(fact: DataFrame, view: DataFrame, checks: list[tuple[str, str]]) -> DataFrame:
    """Row count and column totals of a fact against a report built from it, one row per check.

    Each side is one global aggregate (partial per task, one merge), so the
    check costs a scan of each side and never a join of their rows.
    """
    def totals(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast(MONEY).alias("rows"), *[money_sum(c).alias(c) for _, c in checks])

    names = [("row_count", "rows"), *checks]
    fl = unpivot_row(totals(fact), names, "check_name", "fact_value", "DECIMAL(18,2)")
    vl = unpivot_row(totals(view), names, "check_name", "view_value", "DECIMAL(18,2)")
    return fl.join(vl, "check_name").select(
        "check_name", "fact_value", "view_value", (F.col("fact_value") - F.col("view_value")).cast(MONEY).alias("difference")
    )


@layer
def val_view_recon_items(lake: Lake) -> DataFrame:
    """Item fact against the item report: row counts and value totals must agree."""
    from souk.plans.views import vw_order_item_report

    checks = [("price_total", "price"), ("freight_total", "freight_value"), ("gross_total", "item_gross_value")]
    return _reconcile(star_content(lake, "fact_order_item"), vw_order_item_report(lake), checks)


@layer
def val_view_recon_payments(lake: Lake) -> DataFrame:
    """Payment fact against the payment report: row counts, value and installment totals must agree."""
    from souk.plans.views import vw_payment_report

    checks = [("payment_value_total", "payment_value"), ("installments_total", "payment_installments")]
    return _reconcile(star_content(lake, "fact_payment"), vw_payment_report(lake), checks)


@layer
def val_view_recon_reviews(lake: Lake) -> DataFrame:
    """Review fact against the review report: row counts must agree."""
    from souk.plans.views import vw_review_report

    return _reconcile(star_content(lake, "fact_review"), vw_review_report(lake), [])


@layer
def val_row_counts(lake: Lake) -> DataFrame:
    """Rows of the ten star tables and seven condition tables."""
    return row_counts([
        *[(table, star_content(lake, table)) for table in star.UNKEYED],
        *[(table, cond.condition_content(lake, table)) for table in cond.UNKEYED],
    ], label="object_name")


@layer
def val_flag_domain(lake: Lake) -> DataFrame:
    """Condition flags holding a value other than 0 or 1 (NULL is not counted); every value should be 0."""
    def bad(c: str) -> Column:
        return ~F.col(c).isin(0, 1)

    orders = labelled_counts(cond.condition_content(lake, "cond_order"), [
        ("cond_order.is_delivered", bad("is_delivered")), ("cond_order.is_cancelled", bad("is_cancelled")),
        ("cond_order.is_delivery_late", bad("is_delivery_late")),
    ], label="column_name", value="invalid_rows")
    pays = labelled_counts(cond.condition_content(lake, "cond_payment"), [
        ("cond_payment.is_high_installment", bad("is_high_installment")),
    ], label="column_name", value="invalid_rows")
    revs = labelled_counts(cond.condition_content(lake, "cond_review"), [
        ("cond_review.has_comment_message", bad("has_comment_message")),
    ], label="column_name", value="invalid_rows")
    return union_all([orders, pays, revs])


@layer
def val_category_dim(lake: Lake) -> DataFrame:
    """Category dimension rows and distinct source and English names."""
    return dim_category(lake).agg(
        F.count(F.lit(1)).alias("category_rows"),
        F.count_distinct("product_category_name").alias("distinct_portuguese_names"),
        F.count_distinct("product_category_name_english").alias("distinct_english_names"),
    )


@layer
def val_category_sample(lake: Lake) -> DataFrame:
    """The first twenty categories by key."""
    return top_k(dim_category(lake), 20, [F.col("category_key").asc()]).select(
        "category_key", "product_category_name", "product_category_name_english"
    )


@layer
def chk_unique(lake: Lake) -> DataFrame:
    """Key values on more than one staged row, per declared unique key, to repair at the source.

    ``distinct_rows`` is 1 for mere copies and more for rows that contradict each
    other. Repeated keys are found first, so only their rows are compared whole.
    """
    def repeated(table: str, df: DataFrame, keys: list[str]) -> DataFrame:
        whole = df.dropna(subset=keys)
        again = whole.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select(*keys)
        rows = whole.join(again, keys, "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        parts = [F.col(k).cast("string") for k in keys] + [F.lit(None).cast("string")]
        return rows.groupBy(*keys).agg(F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")).select(
            F.lit(table).alias("table_name"), parts[0].alias("first_key"), parts[1].alias("second_key"), "row_count", "distinct_rows"
        )

    return union_all([
        repeated("dim_customer", staging.stg_customers(lake), ["customer_id"]),
        repeated("dim_category", staging.stg_category_translation(lake), ["product_category_name"]),
        repeated("dim_product", staging.stg_products(lake), ["product_id"]),
        repeated("dim_seller", staging.stg_sellers(lake), ["seller_id"]),
        repeated("fact_order", staging.stg_orders(lake), ["order_id"]),
        repeated("fact_order_item", staging.stg_order_items(lake), ["order_id", "order_item_id"]),
        repeated("fact_payment", staging.stg_order_payments(lake), ["order_id", "payment_sequential"]),
        repeated("fact_review", staging.stg_order_reviews(lake), ["review_id", "order_id"]),
    ])


@layer
def chk_foreign_keys(lake: Lake) -> DataFrame:
    """References of the star schema that no parent row has, with the number of rows that carry them.

    Condition tables take their keys from their base rows in the same plan, so
    they have no references to miss.
    """
    def missing(child: str, rows: DataFrame, column: str, parent: str, parents: DataFrame, parent_column: str) -> DataFrame:
        counts = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("child_rows"))
        return counts.join(parents.select(F.col(parent_column).alias("value")), "value", "left_anti").select(
            F.lit(f"{child}.{column} -> {parent}").alias("relationship_name"), F.col("value").cast("string").alias("missing_value"), "child_rows"
        )

    orders, items, products = order_rows(lake), item_rows(lake), product_rows(lake)
    return union_all([
        missing("fact_order", orders, "customer_id", "dim_customer", customer_rows(lake), "customer_id"),
        missing("fact_order", orders, "purchase_date_key", "dim_date", dim_date(lake), "date_key"),
        missing("fact_order_item", items, "order_id", "fact_order", orders, "order_id"),
        missing("fact_order_item", items, "product_id", "dim_product", products, "product_id"),
        missing("fact_order_item", items, "seller_id", "dim_seller", seller_rows(lake), "seller_id"),
        missing("fact_payment", payment_rows(lake), "order_id", "fact_order", orders, "order_id"),
        missing("fact_review", review_rows(lake), "order_id", "fact_order", orders, "order_id"),
        missing("dim_product", products, "category_key", "dim_category", dim_category(lake), "category_key"),
    ])
