"""Every column of the order, item, payment, review and product reports, on one made-up row of each table."""

from __future__ import annotations

from datetime import datetime

import pytest

from souk.plans import validation, views
from souk.plans.lake import Lake
from souk.sources.raw import RAW_SCHEMAS


def day(number: int) -> datetime:
    return datetime(2022, 5, number, 10)


# made up for the test
ROWS = {
    "shop_orders": {
        "order_id": "o1", "customer_id": "c1", "order_status": "delivered", "order_purchase_timestamp": day(1), "order_approved_at": day(2),
        "order_delivered_carrier_date": day(4), "order_delivered_customer_date": day(12), "order_estimated_delivery_date": day(9),
    },
    "order_items": {
        "order_id": "o1", "order_item_id": 1, "product_id": "p1", "seller_id": "s1", "shipping_limit_date": day(5), "price": 80.0, "freight_value": 12.0,
    },
    "order_payments": {"order_id": "o1", "payment_sequential": 1, "payment_type": "credit_card", "payment_installments": 8, "payment_value": 260.0},
    "order_reviews": {
        "review_id": "r1", "order_id": "o1", "review_score": 4, "review_comment_title": "fine", "review_creation_date": "2022-05-13 00:00:00",
        "review_answer_timestamp": "2022-05-15 00:00:00",
    },
    "shoppers": {"customer_id": "c1", "customer_unique_id": "u1", "customer_zip_code_prefix": 1001, "customer_city": "campinas", "customer_state": "SP"},
    "products": {
        "product_id": "p1", "product_category_name": "casa", "product_name_lenght": 40, "product_description_lenght": 120, "product_photos_qty": 2,
        "product_weight_g": 1500, "product_length_cm": 10, "product_height_cm": 20, "product_width_cm": 30,
    },
    "sellers": {"seller_id": "s1", "seller_zip_code_prefix": 2002, "seller_city": "niteroi", "seller_state": "RJ"},
    "geolocation": {},
    "category_translation": {"column1": "casa", "column2": "home"},
}
BANDS = {"product_size_band": "Medium", "product_weight_band": "1-5kg", "photo_band": "1-3 Photos", "description_length_band": "Medium"}
CATEGORY = {"category_key": "1", "product_category_name": "casa", "product_category_name_english": "home"}

EXPECTED = {
    "vw_order_report": {
        "order_key": "1", "order_id": "o1", "customer_key": "1", "purchase_date_key": "20220501", "purchase_date": "2022-05-01", "calendar_year": "2022",
        "calendar_quarter": "2", "calendar_month": "5", "month_name": "May", "is_weekend": "1", "order_status": "delivered",
        "order_purchase_timestamp": str(day(1)), "order_approved_at": str(day(2)), "order_delivered_carrier_date": str(day(4)),
        "order_delivered_customer_date": str(day(12)), "order_estimated_delivery_date": str(day(9)),
        "is_delivered": "1", "is_cancelled": "0", "is_unavailable": "0", "is_completed": "1", "delivery_days": "11", "approval_days": "1",
        "carrier_days": "8", "estimated_delivery_days": "8", "delivery_delay_days": "3", "is_delivery_late": "1", "is_delivery_on_time": "0",
        "customer_id": "c1", "customer_unique_id": "u1", "customer_city": "campinas", "customer_state": "SP", "customer_zip_code_prefix": "1001",
    },
    "vw_order_item_report": {
        "order_item_key": "1", "order_id": "o1", "order_item_id": "1", "product_key": "1", "product_id": "p1", **CATEGORY, "seller_key": "1",
        "seller_id": "s1", "seller_city": "niteroi", "seller_state": "RJ", "shipping_limit_date": str(day(5)), "price": "80.00", "freight_value": "12.00",
        "item_gross_value": "92.00", "item_value_band": "50-99", "freight_band": "10-24", "freight_ratio": "0.150000", **BANDS,
    },
    "vw_payment_report": {
        "payment_key": "1", "order_id": "o1", "payment_sequential": "1", "payment_type": "credit_card", "payment_installments": "8",
        "payment_value": "260.00", "payment_value_band": "250-499", "installment_band": "7-12", "is_high_installment": "1",
    },
    "vw_review_report": {
        "review_key": "1", "review_id": "r1", "order_id": "o1", "review_score": "4", "review_band": "Positive", "is_positive_review": "1",
        "is_neutral_review": "0", "is_negative_review": "0", "has_comment_title": "1", "has_comment_message": "0", "has_answer_timestamp": "1",
        "answer_delay_days": "2", "review_creation_date": "2022-05-13 00:00:00", "review_answer_timestamp": "2022-05-15 00:00:00",
    },
    "vw_product_performance": {
        "product_key": "1", "product_id": "p1", **CATEGORY, "product_name_lenght": "40", "product_description_lenght": "120", "product_photos_qty": "2",
        "product_weight_g": "1500.00", "product_length_cm": "10.00", "product_height_cm": "20.00", "product_width_cm": "30.00", **BANDS,
        "item_count": "1", "order_count": "1", "item_value": "80.00", "freight_value": "12.00", "average_item_price": "80.00",
    },
}


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("raw"))
    for name, schema in RAW_SCHEMAS.items():
        kinds = {f.name: float if f.dataType.typeName() == "double" else lambda x: x for f in schema.fields}
        row = tuple(None if ROWS[name].get(c) is None else kinds[c](ROWS[name][c]) for c in schema.names)
        spark.createDataFrame([row] if ROWS[name] else [], schema).coalesce(1).write.parquet(f"{base}/{name}.parquet")
    return Lake(spark, base)


@pytest.mark.parametrize("report", EXPECTED)
def test_every_column_of_a_report(lake, report):
    rows = getattr(views, report)(lake).collect()
    assert [{c: str(v) for c, v in row.asDict().items()} for row in rows] == [EXPECTED[report]]


def test_item_totals_of_fact_and_report(lake):
    rows = validation.val_view_recon_items(lake).collect()
    assert sorted(tuple(map(str, row)) for row in rows) == [
        ("freight_total", "12.00", "12.00", "0.00"), ("gross_total", "92.00", "92.00", "0.00"),
        ("price_total", "80.00", "80.00", "0.00"), ("row_count", "1.00", "1.00", "0.00"),
    ]
