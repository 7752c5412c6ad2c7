"""Edge cases of the column rules: cleaning, parsing, bands, percentages."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from souk.functions import bands
from souk.functions.columns import avg_2, clean_text, digits_to_int, parse_stamp_text, pct, to_money


def _col(spark, values, kind, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_text_trims_spaces_only(spark):
    got = _col(spark, [" delivered ", "", "   ", None, "a\r\nb", "\tx "], "string", clean_text)
    assert got == ["delivered", None, None, None, "a\r\nb", "\tx"]


def test_digits_to_int(spark):
    got = _col(spark, ["01310", " 42 ", "n/a", "0000-", "1234O", "", None, "99999999999"], "string", digits_to_int)
    assert got == [1310, 42, None, None, None, None, None, None]


def test_parse_stamp_text(spark):
    got = _col(
        spark,
        ["2022-01-05 10:11:12", "2022-03-04", "31/02/2022 10:00", "2022-13-05 00:00:00", "2022-02-31 00:00:00",
         "ontem", "", None, "2022-01-05 24:00:00", "2022-01-05 10:11:60"],
        "string", parse_stamp_text,
    )
    assert got == [
        datetime.datetime(2022, 1, 5, 10, 11, 12), datetime.datetime(2022, 3, 4), None, None, None, None, None,
        None, None, None,
    ]


def test_money_rounds_half_up(spark):
    got = _col(spark, [0.125, 2.675, -0.125, 10.0, None], "double", to_money)
    assert got == [Decimal("0.13"), Decimal("2.68"), Decimal("-0.13"), Decimal("10.00"), None]


def test_value_band_edges(spark):
    got = _col(spark, [None, -1.0, 0.0, 49.99, 50.0, 99.99, 100.0, 249.99, 250.0, 499.99, 500.0], "double", bands.value_band)
    assert got == ["Unknown", "Under 50", "Under 50", "Under 50", "50-99", "50-99", "100-249", "100-249", "250-499",
                   "250-499", "500+"]


def test_installment_band_zero_is_two_to_three(spark):
    got = _col(spark, [None, 0, 1, 2, 3, 4, 6, 7, 12, 13, -1], "int", bands.installment_band)
    assert got == ["Unknown", "2-3", "1", "2-3", "2-3", "4-6", "4-6", "7-12", "7-12", "13+", "2-3"]


def test_review_band(spark):
    got = _col(spark, [None, 0, 1, 2, 3, 4, 5, 6], "int", bands.review_band)
    assert got == ["Unknown", "Invalid", "Negative", "Negative", "Neutral", "Positive", "Positive", "Invalid"]


def test_size_band_needs_all_measures(spark):
    df = spark.createDataFrame([(10.0, 10.0, 9.99), (10.0, 10.0, 10.0), (None, 1.0, 1.0), (100.0, 10.0, 10.0)],
                               "l double, h double, w double")
    got = [r[0] for r in df.select(bands.size_band("l", "h", "w")).collect()]
    assert got == ["Small", "Medium", "Unknown", "Large"]


def test_repeat_segment_zero_orders_is_last_segment(spark):
    got = _col(spark, [0, 1, 2, 3, 4, 5, 6], "int", bands.repeat_segment)
    assert got == ["Very-high-repeat customer", "One-time customer", "Repeat customer", "Repeat customer",
                   "High-repeat customer", "High-repeat customer", "Very-high-repeat customer"]


def test_repeat_segment_can_keep_zero_orders_apart(spark):
    got = _col(spark, [0, 1, 6, None], "int", lambda c: bands.repeat_segment(c, no_orders_apart=True))
    assert got == ["No orders", "One-time customer", "Very-high-repeat customer", "Very-high-repeat customer"]


def test_average_rounds_through_six_places(spark):
    # mean 81.615 exactly: six places keep the tie, so two places round it up
    df = spark.createDataFrame([(81.61,), (81.62,)], "v double")
    assert df.agg(avg_2(to_money("v"))).first()[0] == Decimal("81.62")


def test_pct_null_on_zero_whole(spark):
    df = spark.createDataFrame([(1, 3), (0, 0), (2, 2)], "a long, b long")
    got = [r[0] for r in df.select(pct(F.col("a"), F.col("b"))).collect()]
    assert got == [Decimal("33.33"), None, Decimal("100.00")]
