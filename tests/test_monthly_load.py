"""Loading facts month by month: the same facts as a full build, whatever happens in between."""

from __future__ import annotations

from collections import Counter
from threading import Barrier

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from souk.plans import monthly_load, star
from souk.plans.lake import Lake

from conftest import RAW_NAMES


@pytest.fixture()
def source(spark, data_dir, scratch):
    """Five orders of two months with their items, payments and reviews; the other raw tables are whole."""
    base, folder = f"{data_dir}/sf0.001", f"{scratch}/in"
    orders = spark.read.parquet(f"{base}/shop_orders.parquet").dropDuplicates(["order_id"]).orderBy("order_id")
    january = orders.limit(3).withColumn("order_purchase_timestamp", F.expr("timestamp_ntz'2021-01-31 23:59:00'"))
    march = orders.offset(3).limit(2).withColumn("order_purchase_timestamp", F.expr("timestamp_ntz'2021-03-01 00:00:00'"))
    # a repeated row, and one order that also stands in a later month
    late = january.limit(1).withColumn("order_purchase_timestamp", F.expr("timestamp_ntz'2021-03-05 10:00:00'"))
    chosen = january.union(march).union(march.limit(1)).union(late)
    for name in RAW_NAMES:
        df = spark.read.parquet(f"{base}/{name}.parquet")
        if name == "shop_orders":
            df = chosen
        elif name in ("order_items", "order_payments", "order_reviews"):
            own = df.join(chosen.select("order_id").distinct(), "order_id", "left_semi").select(df.columns)
            orphans = df.limit(1).withColumn("order_id", F.lit("an order that nobody knows"))
            df = own.union(orphans.select(df.columns))
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def facts(lake):
    return {name: Counter(map(tuple, getattr(star, name)(lake).collect())) for name in ("fact_order", "fact_order_item", "fact_payment", "fact_review")}


def report(spark, root):
    return {(r["calendar_year"], r["calendar_month"]): tuple(r)[2:] for r in monthly_load.loaded_rows(spark, root).collect()}


def test_months_add_up_to_a_full_build(spark, source, scratch):
    lake, root = Lake(spark, source), f"{scratch}/monthly"
    assert monthly_load.load_changed_months(lake, root) == [202101, 202103, monthly_load.NO_MONTH]
    full, first = facts(Lake(spark, source)), report(spark, root)
    assert facts(monthly_load.loaded_lake(lake, root)) == full
    assert first[2021, 1][0] == 3 and first[2021, 3][0] == 2 and first[None, None] == (0, 1, 1, 1)

    # nothing changed: nothing is loaded; a month loaded again replaces itself and leaves the files of others alone
    others = set(spark.read.parquet(f"{root}/fact_order/load_month=202103").inputFiles())
    assert monthly_load.load_changed_months(lake, root) == []
    assert monthly_load.load_changed_months(lake, root, again=[202101]) == [202101]
    assert report(spark, root) == first and set(spark.read.parquet(f"{root}/fact_order/load_month=202103").inputFiles()) == others


def test_a_stopped_load_goes_on_and_new_rows_reach_their_month_only(spark, source, scratch, monkeypatch):
    lake, root = Lake(spark, source), f"{scratch}/monthly"

    def stop(own):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(monthly_load, "FACTS", (*monthly_load.FACTS[:2], (*monthly_load.FACTS[2][:2], stop, monthly_load.FACTS[2][3]), monthly_load.FACTS[3]))
        with pytest.raises((KeyboardInterrupt, AttributeError)):
            monthly_load.load_changed_months(lake, root)
    assert monthly_load.load_changed_months(lake, root) == [202101, 202103, monthly_load.NO_MONTH]
    assert facts(monthly_load.loaded_lake(lake, root)) == facts(Lake(spark, source))

    payment = spark.read.parquet(f"{source}/order_payments.parquet").join(spark.read.parquet(f"{root}/fact_order/load_month=202103").select("order_id"), "order_id").limit(1)
    payment.withColumn("payment_sequential", F.lit(99)).write.mode("append").parquet(f"{source}/order_payments.parquet")
    lake = Lake(spark, source)
    assert monthly_load.load_changed_months(lake, root) == [202103]
    assert facts(monthly_load.loaded_lake(lake, root)) == facts(Lake(spark, source))


def test_the_facts_of_a_month_are_written_at_the_same_time(spark, source, scratch, monkeypatch):
    lake, root = Lake(spark, source), f"{scratch}/monthly"
    digests, together, write = monthly_load.split_by_month(lake, root), Barrier(len(monthly_load.FACTS), timeout=60), DataFrameWriter.parquet

    def wait_for_the_others(writer, path, *args, **kwargs):
        if "/fact_" in path:
            together.wait()
        write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", wait_for_the_others)
    monthly_load.load_month(lake, root, 202101, digests[202101])
    assert spark.read.parquet(f"{root}/fact_order/load_month=202101").count() == 3
