"""Open orders day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.plans.conditions import order_condition_rows
from souk.plans.lake import Lake, layer
from souk.plans.star import dim_date

COUNTS = ("awaiting_approval", "awaiting_carrier", "in_transit", "overdue_orders")


@layer
def order_backlog_daily(lake: Lake) -> DataFrame:
    """For every day the orders open at its end, by where they were waiting, and how many of them were overdue.

    An order adds one to a count on the day it starts to wait there and takes it back on the day it moves on. These changes are summed
    by day and then along the calendar, so an order costs the same however long it stays open.
    """
    known = "is_cancelled = 0 AND is_unavailable = 0 AND NOT (is_delivered = 1 AND order_delivered_customer_date IS NULL)"
    never = F.lit("9999-12-31").cast("date")
    bought, approved, carried, delivered, promised = (
        F.coalesce(F.to_date(c), never)
        for c in ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date")
    )
    # from the first day on, until the day before the second one
    waits = (
        (bought, F.least(approved, carried, delivered)),
        (F.greatest(bought, approved), F.least(carried, delivered)),
        (F.greatest(bought, carried), delivered),
        (F.greatest(bought, F.when(promised < never, F.date_add(promised, 1)).otherwise(never)), delivered),
    )
    changes = [
        F.when(start < end, F.struct(day.alias("full_date"), F.lit(name).alias("count_name"), F.lit(change).alias("change")))
        for name, (start, end) in zip(COUNTS, waits, strict=True) for day, change in ((start, 1), (end, -1))
    ]
    moved = order_condition_rows(lake).where(known).select(F.inline(F.array_compact(F.array(*changes))))
    by_day = moved.groupBy("full_date").agg(*(F.sum(F.when(F.col("count_name") == c, F.col("change"))).alias(c) for c in COUNTS))
    # one row per day of the calendar, whatever the number of orders
    until = Window.orderBy("full_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = dim_date(lake).select("full_date").join(by_day, "full_date", "left")
    counts = days.select("full_date", *(F.coalesce(F.sum(c).over(until), F.lit(0)).alias(c) for c in COUNTS))
    return counts.select("full_date", F.expr("awaiting_approval + awaiting_carrier + in_transit").alias("open_orders"), *COUNTS)
