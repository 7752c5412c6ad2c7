"""Reports on persons, places, baskets and bad rows over a few rows that are made up for the test."""

from __future__ import annotations

import math
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from souk.plans import baskets, dashboard, explore, persons, places, quarantine
from souk.plans.lake import Lake

ORDERS = (
    "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
    "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz"
)
CUSTOMERS = "customer_id string, customer_unique_id string, customer_zip_code_prefix int, customer_city string, customer_state string"
SELLERS = "seller_id string, seller_zip_code_prefix int, seller_city string, seller_state string"
ITEMS = "order_id string, order_item_id int, product_id string, seller_id string, shipping_limit_date timestamp_ntz, price decimal(18,2), freight_value decimal(18,2)"
GEOLOCATION = "geolocation_zip_code_prefix int, geolocation_lat decimal(12,8), geolocation_lng decimal(12,8), geolocation_city string, geolocation_state string"


def lake_of(spark, **tables) -> Lake:
    lake = Lake(spark, "unused")
    for name, (schema, rows) in tables.items():
        lake.pin(name, spark.createDataFrame(rows, schema))
    return lake


def order(number, customer, day, status="delivered", delivered=None):
    return (number, customer, status, day, None, None, delivered, None)


def item(number, line, product, seller="s1", price="1.00", freight="1.00"):
    return (number, line, product, seller, None, price and Decimal(price), freight and Decimal(freight))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_address_periods_and_retention(spark):
    jan, feb, mar = datetime(2021, 1, 31, 23), datetime(2021, 2, 1), datetime(2021, 3, 1)
    places_of = {"a1": 10, "a2": 20, "a3": 10, "a4": None, "a5": None, "b1": 5}
    lake = lake_of(
        spark,
        stg_orders=(ORDERS, [order("o1", "a1", jan), order("o1", "a1", jan), order("o2", "a2", feb), order("o3", "a3", feb), order("o4", "a4", mar), order("o5", "a5", mar), order("o6", "b1", jan), order("o7", "gone", jan)]),
        stg_customers=(CUSTOMERS, [(c, c[0], zip_code, f"city {c}", "SP") for c, zip_code in places_of.items()] + [("n", None, 1, "x", "SP")]),
    )
    assert rows(persons.dim_person_history(lake)) == [
        ("a", 1, 10, "city a1", "SP", jan, feb, 0, 1), ("a", 2, 20, "city a2", "SP", feb, feb, 0, 1), ("a", 3, 10, "city a3", "SP", feb, mar, 0, 1),
        ("a", 4, None, "city a5", "SP", mar, None, 1, 2), ("b", 1, 5, "city b1", "SP", jan, None, 1, 1),
    ]
    first = jan.date().replace(day=1)
    assert rows(persons.cohort_retention(lake)) == [
        (first, 0, 2, 2, Decimal("100.00")), (first, 1, 2, 1, Decimal("50.00")), (first, 2, 2, 1, Decimal("50.00")),
    ]


@pytest.mark.parametrize("part_size", [7, 500])
def test_pairs_of_a_very_large_order_and_of_repeated_items(spark, part_size):
    items = [item("big", i, f"p{i:03d}") for i in range(300)] + [item("big", 300, "p000"), item("small", 1, "p001"), item("small", 2, "p000"), item("small", 3, "p001"), item("one", 1, "p001"), item(None, 1, "p002")]
    lake = lake_of(spark, stg_order_items=(ITEMS, items))
    found = {(r[0], r[1]): tuple(r)[2:] for r in baskets.products_bought_together(lake).collect()}
    assert len(found) == 300 * 299 // 2 and all(a < b for a, b in found)
    assert found["p000", "p001"] == (2, 2, 3, 2 * 3 / (2 * 3)) and found["p001", "p002"] == (1, 3, 1, 1.0)
    members = lake.written("stg_order_items").where("order_id IS NOT NULL").select("order_id", "product_id").distinct()
    counts = baskets.pairs_in_groups(members, "order_id", "product_id", part_size)
    assert counts.count() == len(found) and counts.where("together = 2").count() == 1


def test_cube_tells_unknown_values_from_subtotals(spark):
    january = datetime(2021, 1, 5)
    lake = lake_of(
        spark,
        stg_orders=(ORDERS, [order("o1", "a", january), order("o2", "b", january)]), stg_customers=(CUSTOMERS, [("a", "a", 1, "x", "SP"), ("b", "b", 1, "x", None)]),
        stg_order_items=(ITEMS, [item("o1", 1, "p1", price="2.50"), item("o1", 2, "p2"), item("o1", 3, "p2", price=None), item("o2", 1, "p9"), item("lost", 1, "p1")]),
        stg_products=("product_id string, product_category_name string", [("p1", "a"), ("p2", "b"), ("p3", None)]),
        stg_category_translation=("product_category_name string, product_category_name_english string", [("a", "A")]),
    )
    found = {tuple(r)[:6]: tuple(r)[6:] for r in dashboard.sales_cube(lake).collect()}
    first = january.date().replace(day=1)
    assert found[None, None, None, 1, 1, 1] == (5, 3, Decimal("5.50"), Decimal("5.00"))
    assert found[None, None, None, 0, 1, 1][:2] == (1, 1)  # the order that nobody knows
    assert found[first, None, None, 0, 0, 0][:2] == (1, 1)  # an unknown state and an unknown category
    assert found[first, None, None, 0, 1, 1][:2] == (4, 2) and found[first, "SP", "b", 0, 0, 0][:2] == (2, 1)
    assert found[None, None, "A", 1, 1, 0][:2] == (2, 2)


def test_lanes_count_orders_once_and_skip_missing_coordinates(spark):
    start = datetime(2021, 1, 1)
    lake = lake_of(
        spark,
        stg_orders=(ORDERS, [order("o1", "a", start, delivered=datetime(2021, 1, 11)), order("o2", "b", start, delivered=datetime(2021, 1, 6)), order("o3", "a", start, "shipped", datetime(2021, 2, 1))]),
        stg_customers=(CUSTOMERS, [("a", "a", 1, "x", "SP"), ("b", "b", 9, "x", "SP")]), stg_sellers=(SELLERS, [("s1", 2, "y", "RJ"), ("s2", 2, "y", None)]),
        stg_geolocation=(GEOLOCATION, [(1, Decimal(0), Decimal(0), "x", "SP"), (2, Decimal(0), Decimal(90), "y", "RJ"), (9, None, None, "x", "SP")]),
        stg_order_items=(ITEMS, [item("o1", 1, "p", freight="1.00"), item("o1", 2, "p", freight="1.01"), item("o2", 1, "p", freight="1.01"), item("o3", 1, "p", freight="1.00"), item("o1", 3, "p", "s2"), item("no", 1, "p")]),
    )
    (seller, customer, items, orders, freight, km, days), = rows(places.shipping_lanes(lake))
    assert (seller, customer, items, orders, freight, days) == ("RJ", "SP", 4, 3, Decimal("1.01"), Decimal("7.50"))
    assert km == pytest.approx(6371 * math.pi / 2)


def test_spellings_of_a_city(spark):
    spellings = ["São Bento"] * 2 + ["SAO  BENTO", "sao bento", "sao bento", "Sao-Bento", None]
    lake = lake_of(
        spark, stg_customers=(CUSTOMERS, [(str(i), "p", 1, c, "SP") for i, c in enumerate(spellings)]), stg_sellers=(SELLERS, [("s", 1, "são bento", "RJ"), ("t", 1, "São Bento", None)]),
        stg_geolocation=(GEOLOCATION, []),
    )
    names = {(r["state"], r["city_spelling"]): r["city_name"] for r in places.city_name_unify(lake).collect()}
    tied = min("São Bento", "sao bento", key=str.encode)
    assert names == {
        ("SP", "São Bento"): tied, ("SP", "sao bento"): tied, ("SP", "SAO  BENTO"): tied, ("SP", "Sao-Bento"): "Sao-Bento", ("RJ", "são bento"): "são bento",
        (None, "São Bento"): "São Bento",
    }


def test_every_raw_row_is_good_or_quarantined(spark, scratch):
    # made-up prices and freights; the first row breaks two rules, and both kinds of rows are repeated
    raw = spark.createDataFrame([("o1", -1.0, -2.0), ("o1", -1.0, -2.0), ("o2", 1.0, 0.0), ("o2", 1.0, 0.0), ("o3", None, None)], "order_id string, price double, freight double")
    good, bad = quarantine.split_table(raw, {"low": F.col("price") <= 0, "negative": F.col("freight") < 0}, f"{scratch}/good", f"{scratch}/bad")
    assert rows(good) == rows(raw.where("order_id <> 'o1'")) and good.schema == raw.schema
    assert rows(bad) == [("o1", -1.0, -2.0, ["low", "negative"])] * 2


def test_sales_of_sellers_and_their_states(spark):
    lake = lake_of(
        spark, **{
            "raw:sellers": ("seller_id string, seller_state string", [("a", "SP"), ("b", "SP"), ("c", "RJ"), ("d", None)]),
            "raw:order_items": ("order_id string, seller_id string, price double, freight_value double", [
                ("o1", "a", 10.0, 1.0), ("o1", "a", 5.5, 1.0), ("o1", "b", 1.0, 0.5), ("o2", "b", 2.0, 0.5), ("o3", "d", 15.5, 0.0), ("o4", "unknown", 99.0, 9.0)]),
        })
    assert [tuple(r) for r in explore.eda_q3_top_sellers(lake).collect()] == [
        ("a", "SP", 1, Decimal("15.50"), Decimal("2.00")), ("d", None, 1, Decimal("15.50"), Decimal("0.00")), ("b", "SP", 2, Decimal("3.00"), Decimal("1.00")),
    ]
    assert {tuple(r) for r in explore.eda_seller_state_sales(lake).collect()} == {
        ("SP", 2, 4, 2, Decimal("18.50")), ("RJ", 1, 0, 0, None), (None, 1, 1, 1, Decimal("15.50"))}
