"""Band rules that classify orders, items, products, payments, reviews and activity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from souk.functions.columns import col


def _ladder(value: Column, steps: list[tuple[Column, str]], last: str, unknown: str | None = "Unknown") -> Column:
    out = F.when(value.isNull(), F.lit(unknown)) if unknown is not None else None
    for cond, label in steps:
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(last))


def value_band(c) -> Column:
    """Money band of an item price or a payment value."""
    v = col(c)
    return _ladder(v, [(v < 50, "Under 50"), (v < 100, "50-99"), (v < 250, "100-249"), (v < 500, "250-499")], "500+")


def freight_band(c) -> Column:
    v = col(c)
    return _ladder(v, [(v < 10, "Under 10"), (v < 25, "10-24"), (v < 50, "25-49")], "50+")


def installment_band(c) -> Column:
    v = col(c)
    return _ladder(v, [(v == 1, "1"), (v <= 3, "2-3"), (v <= 6, "4-6"), (v <= 12, "7-12")], "13+")


def size_band(length, height, width) -> Column:
    l, h, w = col(length), col(height), col(width)
    vol = l * h * w
    return (
        F.when(l.isNull() | h.isNull() | w.isNull(), F.lit("Unknown"))
        .when(vol < 1000, F.lit("Small"))
        .when(vol < 10000, F.lit("Medium"))
        .otherwise(F.lit("Large"))
    )


def weight_band(c) -> Column:
    v = col(c)
    return _ladder(v, [(v < 1000, "Under 1kg"), (v < 5000, "1-5kg"), (v < 10000, "5-10kg")], "10kg+")


def photo_band(c) -> Column:
    v = col(c)
    return _ladder(v, [(v == 0, "No Photos"), (v <= 3, "1-3 Photos"), (v <= 6, "4-6 Photos")], "7+ Photos")


def description_band(c) -> Column:
    v = col(c)
    return _ladder(v, [(v < 100, "Short"), (v < 500, "Medium")], "Long")


def review_band(c) -> Column:
    v = col(c)
    return _ladder(
        v, [(v.isin(1, 2), "Negative"), (v == 3, "Neutral"), (v.isin(4, 5), "Positive")], "Invalid"
    )


def customer_activity_band(c) -> Column:
    v = col(c)
    return _ladder(v, [(v == 0, "No Orders"), (v == 1, "One Order"), (v <= 3, "2-3 Orders")], "4+ Orders", None)


def seller_activity_band(c) -> Column:
    v = col(c)
    return _ladder(v, [(v == 0, "No Items"), (v <= 10, "Low Volume"), (v <= 100, "Medium Volume")], "High Volume", None)


def repeat_segment(c, no_orders_apart: bool = False) -> Column:
    """Repeat-purchase segment of a customer record.

    0 orders fall in the last segment, unless ``no_orders_apart`` gives them a
    "No orders" segment of their own.
    """
    v = col(c)
    segment = F.when(v == 1, F.lit("One-time customer"))
    if no_orders_apart:
        segment = F.when(v == 0, F.lit("No orders")).when(v == 1, F.lit("One-time customer"))
    return (
        segment
        .when(v.between(2, 3), F.lit("Repeat customer"))
        .when(v.between(4, 5), F.lit("High-repeat customer"))
        .otherwise(F.lit("Very-high-repeat customer"))
    )
