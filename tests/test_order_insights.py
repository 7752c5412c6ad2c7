"""Payments by item, order documents, backlog, lateness, person scores and complaint words over a few rows that are made up for the test."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from souk.plans import backlog, complaints, lateness, order_documents, payments, persons

from test_known_cases import CUSTOMERS, ITEMS, ORDERS, SELLERS, item, lake_of, order, rows

PAYMENTS = "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value decimal(18,2)"
REVIEWS = (
    "review_id string, order_id string, review_score int, review_comment_title string, review_comment_message string, review_creation_date timestamp_ntz, "
    "review_answer_timestamp timestamp_ntz"
)


def test_payments_are_shared_to_the_cent(spark):
    items = [item("even", i, "p", price="1.00", freight="0.00") for i in (1, 2, 3)] + [item("free", i, "p", price="0.00", freight=None) for i in (1, 2)]
    items += [item("refund", 1, "p", price="-5.00"), item("refund", 2, "p", price="2.00", freight="1.00"), item("unpaid", 1, "p")]
    paid = [("even", 1, "card", 1, "0.50"), ("even", 2, "card", 1, "0.50"), ("free", 1, "card", 1, "-0.01"), ("refund", 1, "card", 1, "7.00"), ("empty", 1, "card", 1, "9.00"), ("empty", 2, "card", 1, None)]
    lake = lake_of(spark, stg_order_items=(ITEMS, items), stg_order_payments=(PAYMENTS, [(*p[:4], p[4] and Decimal(p[4])) for p in paid]))
    found = {(r["order_id"], r["order_item_id"]): str(r["paid_value"]) for r in payments.payment_allocation(lake).collect()}
    assert found == {
        ("even", 1): "0.33", ("even", 2): "0.34", ("even", 3): "0.33", ("free", 1): "-0.01", ("free", 2): "0.00", ("refund", 1): "0.00", ("refund", 2): "7.00",
        ("unpaid", 1): "0.00", ("empty", None): "9.00",
    }


def test_lists_of_a_document_never_multiply(spark):
    day = datetime(2021, 1, 1)
    lake = lake_of(
        spark, stg_orders=(ORDERS, [order("o1", "a", day), order("o1", "a", day), order("o2", "gone", day)]), stg_customers=(CUSTOMERS, [("a", "A", 1, "x", "SP")]),
        stg_order_items=(ITEMS, [item("o1", 2, "p"), item("o1", 1, None), item("lost", 1, "p")]),
        stg_order_payments=(PAYMENTS, [("o1", i, "card", 1, None) for i in (3, 1, 2)]), stg_order_reviews=(REVIEWS, [("r", "o1", 5, None, "good", day, None)] * 2),
    )
    first, second = sorted(order_documents.nested_orders(lake).collect())
    assert [i["order_item_id"] for i in first["items"]] == [1, 2] and [p["payment_sequential"] for p in first["payments"]] == [1, 2, 3] and len(first["reviews"]) == 1
    assert first["customer_unique_id"] == "A" and (second["customer_unique_id"], second["items"], second["payments"], second["reviews"]) == (None, [], [], [])
    assert order_documents.order_documents(lake).count() == order_documents.order_documents(lake).count() == 2


def test_backlog_follows_each_order(spark):
    def at(day, hour=12):
        return datetime(2021, 1, day, hour)

    stages = [
        ("o1", "a", "delivered", at(1), at(2), at(3), at(5), at(3)), ("o2", "a", "shipped", at(1), None, at(2), None, at(1)), ("o3", "a", "canceled", at(1), None, None, None, at(2)),
        ("o4", "a", "delivered", at(2), at(2), at(2), at(2, 20), at(9)), ("o5", "a", "delivered", at(1), at(1), None, None, at(2)), ("o6", "a", "created", at(6), None, None, None, at(9)),
    ]
    found = rows(backlog.order_backlog_daily(lake_of(spark, stg_orders=(ORDERS, stages + stages[:1]))))
    assert found == [
        (date(2021, 1, 1), 2, 2, 0, 0, 0), (date(2021, 1, 2), 2, 0, 1, 1, 1), (date(2021, 1, 3), 2, 0, 0, 2, 1), (date(2021, 1, 4), 2, 0, 0, 2, 2),
        (date(2021, 1, 5), 1, 0, 0, 1, 1), (date(2021, 1, 6), 2, 1, 0, 1, 1),
    ]


def test_scores_equal_a_count_of_those_who_do_worse(spark):
    random.seed(3)
    values = [random.choice([0, 1, 99, 100, 101, 5000, 12345]) + random.randint(0, 1) * random.randint(0, 300) for _ in range(203)]
    df = spark.createDataFrame([(v, -v) for v in values], "up long, down long")
    limits = persons.score_limits(df, {"a": "up", "b": "down"}).first()
    for name, sign in (("a", 1), ("b", -1)):
        for v in values:
            worse = sum(sign * x < sign * v for x in values)
            assert max(score for low, score in limits[name] if low <= sign * v) == 1 + 5 * worse // len(values)


def test_words_keep_accents_and_ignore_case_and_composition(spark):
    reviews = [
        ("r1", 1, "Não", "não NÃO chegou2dias"), ("r1", 1, "Não", "não NÃO chegou2dias"), ("r2", 5, None, "nao d'água"), ("r3", 2, "chegou", None), ("r4", 9, "não", None),
        ("r5", None, "não", None), ("r6", 3, None, None), ("r7", 4, None, "123 !"),
    ]
    lake = lake_of(spark, stg_order_reviews=(REVIEWS, [(r, "o", s, t, m, None, None) for r, s, t, m in reviews]))
    assert rows(complaints.review_complaint_words(lake)) == [
        ("chegou", 2, 2, Decimal("1.50"), 2.0), ("d", 1, 0, Decimal("5.00"), 0.0), ("dias", 1, 1, Decimal("1.00"), 2.0), ("nao", 1, 0, Decimal("5.00"), 0.0),
        ("não", 1, 1, Decimal("1.00"), 2.0), ("água", 1, 0, Decimal("5.00"), 0.0),
    ]


def lateness_lake(spark, orders):
    return lake_of(spark, stg_orders=(ORDERS, orders), stg_customers=(CUSTOMERS, [("a", "A", 1, "x", "SP")]), stg_sellers=(SELLERS, [("s1", 1, "y", "RJ")]),
                   stg_order_items=(ITEMS, [item("n1", 1, "p")]))


def test_chances_depend_on_the_past_only(spark):
    random.seed(5)
    past = []
    for i in range(400):
        bought, promised = datetime(2021, 1, 1) + timedelta(days=i % 80), random.choice([5, 30])
        past.append((f"o{i}", "a", "delivered", bought, None, None, bought + timedelta(days=random.randint(2, 12)), bought + timedelta(days=promised)))
    bought = datetime(2021, 7, 1)
    new = [("n1", "a", "created", bought, None, None, None, bought + timedelta(days=5)), ("n2", "a", "created", bought, None, None, None, bought + timedelta(days=30))]
    arrived = [(*o[:2], "delivered", *o[3:6], bought + timedelta(days=20), o[7]) for o in new]
    before, after = ({r["order_id"]: r for r in lateness.late_delivery_risk(lateness_lake(spark, past + n)).collect()} for n in (new, arrived))
    assert before["n1"]["late_probability"] > 0.4 > 0.1 > before["n2"]["late_probability"]
    assert {k: r["late_probability"] for k, r in before.items()} == pytest.approx({k: r["late_probability"] for k, r in after.items()})
    assert before["n1"]["is_delivery_late"] is None and after["n1"]["is_delivery_late"] == 1 and after["n2"]["is_delivery_late"] == 0


def test_chances_without_a_past(spark):
    bought = datetime(2021, 7, 1)
    alone = [("n1", "a", "created", bought, None, None, None, bought)]
    assert rows(lateness.late_delivery_risk(lateness_lake(spark, alone))) == [("n1", 0.5, None)]
    assert rows(lateness.late_delivery_risk(lateness_lake(spark, []))) == []
    early = [("o1", "a", "delivered", datetime(2021, 1, 1), None, None, datetime(2021, 1, 2), datetime(2021, 1, 3))]
    assert rows(lateness.late_delivery_risk(lateness_lake(spark, alone + early))) == [("n1", 0.0, None)]
