"""Business analysis over the reporting views: shares, trends, rankings and quality counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.functions import bands
from souk.functions.columns import MONEY, PCT, RATIO, avg_2, count_if, money_sum, pct
from souk.operators.profile import labelled_counts, union_all, unpivot_row, with_total
from souk.operators.ranking import top_k
from souk.plans.conditions import customer_condition_rows, order_condition_rows
from souk.plans.lake import Lake, layer
from souk.plans.star import (
    customer_rows, dim_category, item_rows, order_rows, payment_rows, product_categories, review_rows, seller_rows,
)
from souk.plans.views import (
    vw_category_performance, vw_customer_performance, vw_delivery_performance,
    vw_executive_kpis, vw_monthly_sales, vw_payment_performance, vw_product_performance, vw_review_performance,
    vw_seller_performance, vw_state_performance,
)


def _share_of_total(df: DataFrame, value: str, out: str) -> DataFrame:
    """Each row's share of the column total, as a percentage, for grouped rows of a column with few values."""
    return with_total(df, value, "__total").withColumn(out, pct(F.col(value), F.col("__total"))).drop("__total")


@layer
def biz_b_status_share(lake: Lake) -> DataFrame:
    """Orders per status with their percentage of all orders."""
    g = order_rows(lake).groupBy("order_status").agg(F.count(F.lit(1)).alias("order_count"))
    return _share_of_total(g, "order_count", "order_percentage")


@layer
def biz_d_yoy(lake: Lake) -> DataFrame:
    """Monthly item value against the month twelve rows earlier, with growth percentage.

    The comparison is by row offset over the months present, so a missing month
    shifts it. The window runs over the monthly rows only (a few per year).
    """
    m = vw_monthly_sales(lake).select("calendar_year", "calendar_month", "item_value", "order_count")
    prev = F.lag("item_value", 12).over(Window.orderBy("calendar_year", "calendar_month"))
    out = m.withColumn("previous_year_item_value", prev)
    growth = F.when(
        F.col("previous_year_item_value") != 0,
        (F.col("item_value") - F.col("previous_year_item_value")) * 100 / F.col("previous_year_item_value"),
    ).cast(PCT)
    return out.withColumn("yoy_item_value_growth_pct", growth)


@layer
def biz_d_yoy_calendar(lake: Lake) -> DataFrame:
    """Monthly item value against the same calendar month one year earlier, with growth percentage.

    Unlike the row-offset comparison, a missing month leaves only its own
    comparison empty. The monthly rows are joined to themselves on (year - 1,
    month); both sides hold one row per month.
    """
    m = vw_monthly_sales(lake).select("calendar_year", "calendar_month", "item_value", "order_count")
    prev = m.select(
        (F.col("calendar_year") + 1).alias("calendar_year"), "calendar_month",
        F.col("item_value").alias("previous_year_item_value"),
    )
    out = m.join(prev, ["calendar_year", "calendar_month"], "left")
    growth = F.when(
        F.col("previous_year_item_value") != 0,
        (F.col("item_value") - F.col("previous_year_item_value")) * 100 / F.col("previous_year_item_value"),
    ).cast(PCT)
    return out.select(
        "calendar_year", "calendar_month", "item_value", "order_count", "previous_year_item_value",
        growth.alias("yoy_item_value_growth_pct"),
    )


@layer
def biz_g_state(lake: Lake) -> DataFrame:
    """State performance with delivery and cancellation rates."""
    s = vw_state_performance(lake)
    return s.select(
        "*",
        pct(F.col("delivered_order_count"), F.col("order_count")).alias("delivery_rate_pct"),
        pct(F.col("cancelled_order_count"), F.col("order_count")).alias("cancellation_rate_pct"),
    )


def _repeat_segments(lake: Lake, no_orders_apart: bool) -> DataFrame:
    c = customer_condition_rows(lake)
    return c.groupBy(bands.repeat_segment("order_count", no_orders_apart).alias("customer_segment")).agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("order_count").cast("bigint").alias("total_orders"),
        money_sum("total_item_value").alias("total_item_value"),
        avg_2("total_item_value").alias("average_customer_item_value"),
    )


@layer
def biz_k_repeat_segments(lake: Lake) -> DataFrame:
    """Customer records grouped by repeat-purchase segment (records without orders join the last segment)."""
    return _repeat_segments(lake, no_orders_apart=False)


@layer
def biz_k_repeat_segments_with_no_orders(lake: Lake) -> DataFrame:
    """Customer records grouped by repeat-purchase segment, with records without orders in a segment of their own."""
    return _repeat_segments(lake, no_orders_apart=True)


@layer
def biz_l_payment_share(lake: Lake) -> DataFrame:
    """Payment type performance with each type's share of all payment value."""
    return _share_of_total(vw_payment_performance(lake), "payment_value", "payment_value_share_pct")


@layer
def biz_p_delay_orders(lake: Lake) -> DataFrame:
    """The fifty orders with the largest delivery delay in days."""
    c = order_condition_rows(lake).join(
        customer_rows(lake).select("customer_id", "customer_state"), "customer_id", "left"
    )
    ranked = top_k(c, 50, [F.col("delivery_delay_days").desc_nulls_last(), F.col("order_id").asc()])
    return ranked.select(
        "order_id", "customer_id", "customer_state", "order_status", "delivery_days", "estimated_delivery_days",
        "delivery_delay_days", "is_delivery_late",
    )


def _category_reviews(lake: Lake, value: str) -> DataFrame:
    order_score = (
        review_rows(lake).where(F.col("review_score").isNotNull()).groupBy("order_id")
        .agg(F.avg(F.col("review_score").cast("decimal(10,2)")).alias("order_score"))
    )
    items = item_rows(lake).join(
        product_categories(lake).where(F.col("product_category_name").isNotNull()), "product_id"
    ).join(order_score, "order_id", "left")
    scores = items.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("item_count"),
        money_sum(value).alias("item_value"),
        F.count("order_score").alias("reviewed_item_count"),
        F.avg("order_score").cast(RATIO).cast(MONEY).alias("average_review_score"),
    )
    return scores.join(dim_category(lake), "product_category_name").select(
        "category_key", "product_category_name", "product_category_name_english", "item_count", "item_value", "reviewed_item_count",
        "average_review_score",
    )


@layer
def biz_r_category_reviews(lake: Lake) -> DataFrame:
    """Per category: items, gross value, reviewed items and item-weighted average order score.

    Reviews are first averaged per order, so an order with two reviews does not
    count its items twice. The item value here is gross (price plus freight).
    """
    return _category_reviews(lake, "item_gross_value")


@layer
def biz_r_category_reviews_merchandise(lake: Lake) -> DataFrame:
    """Per category: items, merchandise value (price only), reviewed items and item-weighted average order score."""
    return _category_reviews(lake, "price")


def _seller_exposure(lake: Lake, per_order: bool) -> DataFrame:
    """Top fifty sellers by late-delivery rate; delivered and late counts per item row, or per order."""
    items = item_rows(lake).select("order_id", "seller_id")
    if per_order:
        items = items.distinct()
    items = items.join(seller_rows(lake).select("seller_id", "seller_city", "seller_state"), "seller_id", "inner")
    orders = order_condition_rows(lake).select("order_id", "is_delivered", "is_delivery_late", "delivery_days")
    j = items.join(orders, "order_id", "inner")
    delivered = F.col("is_delivered") == 1
    agg = j.groupBy("seller_id", "seller_city", "seller_state").agg(
        F.count_distinct("order_id").alias("order_count"),
        count_if(delivered).alias("delivered_order_count"),
        count_if(F.col("is_delivery_late") == 1).alias("late_order_count"),
        avg_2(F.when(delivered, F.col("delivery_days"))).alias("average_delivery_days"),
    ).withColumn("late_delivery_rate_pct", pct(F.col("late_order_count"), F.col("delivered_order_count")))
    ranked = top_k(agg, 50, [
        F.col("late_delivery_rate_pct").desc_nulls_last(), F.col("seller_id").asc(),
        F.col("seller_city").asc_nulls_first(), F.col("seller_state").asc_nulls_first(),
    ])
    return ranked.select(
        "seller_id", "seller_city", "seller_state", "order_count", "delivered_order_count", "late_order_count",
        "late_delivery_rate_pct", "average_delivery_days",
    )


@layer
def biz_s_seller_exposure(lake: Lake) -> DataFrame:
    """The fifty sellers with the highest late-delivery rate over the orders they served.

    Delivered and late counts are per item row of a delivered order, as the
    report defines them. Orders are reduced to three condition columns before
    the join, and items to their seller id, so the join moves little data.
    """
    return _seller_exposure(lake, per_order=False)


@layer
def biz_s_seller_exposure_per_order(lake: Lake) -> DataFrame:
    """The fifty sellers with the highest late-delivery rate, each order counted once per seller.

    The item-row counts of the standard report weigh an order by its number of
    lines from that seller; here (seller, order) pairs are made distinct before
    the join, so rates and average days are per order.
    """
    return _seller_exposure(lake, per_order=True)


@layer
def biz_t_quality(lake: Lake) -> DataFrame:
    """Six data-quality counts over the reporting data."""
    orders = labelled_counts(order_condition_rows(lake), [
        ("Orders with negative delivery days", F.col("delivery_days") < 0),
        ("Orders with negative delivery delay", F.col("delivery_delay_days") < 0),
    ], value="issue_count")
    items = labelled_counts(item_rows(lake), [
        ("Order items with negative price", F.col("price") < 0),
        ("Order items with negative freight", F.col("freight_value") < 0),
    ], value="issue_count")
    pays = labelled_counts(payment_rows(lake), [
        ("Payments with non-positive value", F.col("payment_value") <= 0),
    ], value="issue_count")
    revs = labelled_counts(review_rows(lake), [
        ("Reviews outside 1-5 score range", ~F.col("review_score").between(1, 5)),
    ], value="issue_count")
    return union_all([orders, items, pays, revs])


@layer
def biz_u_summary(lake: Lake) -> DataFrame:
    """The executive KPIs as ten named metric rows, from one evaluation of the KPI row."""
    items = [
        ("Orders", "total_orders"), ("Unique Customers", "unique_customers"),
        ("Delivered Orders", "delivered_orders"), ("Cancelled Orders", "cancelled_orders"),
        ("Order Items", "total_order_items"), ("Item Value", "total_item_value"),
        ("Freight Value", "total_freight_value"), ("Payment Value", "total_payment_value"),
        ("Reviews", "total_reviews"), ("Average Review Score", "average_review_score"),
    ]
    return unpivot_row(vw_executive_kpis(lake), items, "metric_name", "metric_value", "DECIMAL(18,2)")


def _freight_pct() -> Column:
    """Freight as a percentage of item value; NULL when the item value is 0."""
    return pct(F.col("freight_value"), F.col("item_value"))


@layer
def biz_a_kpis(lake: Lake) -> DataFrame:
    """The executive KPI snapshot: one row of order, item, payment and review totals."""
    return vw_executive_kpis(lake)


@layer
def biz_c_monthly_trend(lake: Lake) -> DataFrame:
    """Monthly sales trend: orders, customers, items, value, freight and value per order per month."""
    return vw_monthly_sales(lake).select(
        "month_start", "calendar_year", "calendar_month", "order_count", "customer_count", "item_count",
        "item_value", "freight_value", "item_value_per_order",
    )


@layer
def biz_e_top_categories(lake: Lake) -> DataFrame:
    """The twenty categories with the highest item value."""
    ranked = top_k(vw_category_performance(lake), 20, [F.col("item_value").desc(), F.col("category_key").asc()])
    return ranked.select(
        "category_key", "product_category_name", "product_category_name_english", "item_count", "order_count",
        "product_count", "item_value", "freight_value", "average_item_price",
    )


@layer
def biz_f_category_freight(lake: Lake) -> DataFrame:
    """The twenty categories whose freight is the largest percentage of their item value."""
    c = vw_category_performance(lake).where(F.col("item_value") > 0).withColumn("freight_to_item_value_pct", _freight_pct())
    ranked = top_k(c, 20, [F.col("freight_to_item_value_pct").desc(), F.col("category_key").asc()])
    return ranked.select(
        "product_category_name", "product_category_name_english", "item_value", "freight_value",
        "freight_to_item_value_pct",
    )


@layer
def biz_h_delivery(lake: Lake) -> DataFrame:
    """Delivery performance per purchase month with the late-delivery rate."""
    return vw_delivery_performance(lake).select(
        "calendar_year", "calendar_month", "delivered_order_count", "late_delivery_count", "on_time_delivery_count",
        "average_delivery_days", "average_delivery_delay_days",
        pct(F.col("late_delivery_count"), F.col("delivered_order_count")).alias("late_delivery_rate_pct"),
    )


@layer
def biz_i_sellers(lake: Lake) -> DataFrame:
    """The twenty-five sellers with the highest item value."""
    ranked = top_k(vw_seller_performance(lake), 25, [F.col("total_item_value").desc(), F.col("seller_key").asc()])
    return ranked.select(
        "seller_id", "seller_city", "seller_state", "item_count", "order_count", "total_item_value",
        "total_freight_value", "average_item_price", "seller_activity_band",
    )


@layer
def biz_j_customer_bands(lake: Lake) -> DataFrame:
    """Customer records per activity band with their order counts and values."""
    return vw_customer_performance(lake).groupBy("customer_activity_band").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("order_count").cast("bigint").alias("total_orders"),
        F.sum("delivered_order_count").cast("bigint").alias("delivered_orders"),
        F.sum("cancelled_order_count").cast("bigint").alias("cancelled_orders"),
        F.sum("total_item_value").cast(MONEY).alias("total_item_value"),
        F.sum("total_freight_value").cast(MONEY).alias("total_freight_value"),
    )


@layer
def biz_m_review_share(lake: Lake) -> DataFrame:
    """Review performance per score and band with each group's share of all reviews."""
    r = vw_review_performance(lake).select(
        "review_score", "review_band", "review_count", "reviews_with_message", "average_answer_delay_days"
    )
    return _share_of_total(r, "review_count", "review_share_pct")


@layer
def biz_n_top_products(lake: Lake) -> DataFrame:
    """The fifty products with the highest item value, with their bands."""
    ranked = top_k(vw_product_performance(lake), 50, [
        F.col("item_value").desc(), F.col("product_id").asc(), F.col("product_key").asc(),
    ])
    return ranked.select(
        "product_id", "product_category_name", "product_category_name_english", "item_count", "order_count",
        "item_value", "freight_value", "average_item_price", "product_size_band", "product_weight_band",
        "photo_band", "description_length_band",
    )


@layer
def biz_o_high_freight(lake: Lake) -> DataFrame:
    """The fifty products whose freight is the largest percentage of their item value."""
    p = vw_product_performance(lake).where(F.col("item_value") > 0).withColumn("freight_to_item_value_pct", _freight_pct())
    ranked = top_k(p, 50, [
        F.col("freight_to_item_value_pct").desc(), F.col("product_id").asc(), F.col("product_key").asc(),
    ])
    return ranked.select(
        "product_id", "product_category_name", "product_category_name_english", "item_value", "freight_value",
        "freight_to_item_value_pct", "average_item_price",
    )


@layer
def biz_q_late_by_state(lake: Lake) -> DataFrame:
    """Delivered orders, late orders and late rate per customer state."""
    orders = order_condition_rows(lake).where(F.col("is_delivered") == 1).select("customer_id", "is_delivery_late")
    states = customer_rows(lake).where(F.col("customer_state").isNotNull()).select("customer_id", "customer_state")
    g = orders.join(states, "customer_id", "inner").groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"), count_if(F.col("is_delivery_late") == 1).alias("late_orders"),
    )
    return g.withColumn("late_delivery_rate_pct", pct(F.col("late_orders"), F.col("delivered_orders")))
