"""Streaming counts equal the batch computation, with late and repeated rows and restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from souk.streaming.jobs import delivery_lateness_stream, lateness_counts, review_day_counts, review_score_stream


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_lateness_stream_over_arriving_files(spark, data_dir, scratch):
    orders = spark.read.parquet(f"{data_dir}/odd/shop_orders.parquet")
    base = f"{scratch}/feed"
    target = f"{base}/shop_orders.parquet"
    early = orders.where(F.col("order_purchase_timestamp") >= F.lit("2022-06-01").cast("timestamp_ntz"))
    late = orders.where(F.col("order_purchase_timestamp") < F.lit("2022-06-01").cast("timestamp_ntz"))
    early.write.parquet(target)
    first = _rows(delivery_lateness_stream(spark, base))
    assert first == _rows(lateness_counts(early))

    # older months arrive afterwards, together with repeats of rows already counted
    late.unionByName(early.limit(200)).write.mode("append").parquet(target)
    second = _rows(delivery_lateness_stream(spark, base))
    assert second == _rows(lateness_counts(orders))

    # restarting with nothing new changes nothing
    assert _rows(delivery_lateness_stream(spark, base)) == second


def test_review_stream_equals_batch(spark, data_dir):
    base = f"{data_dir}/odd"
    reviews = spark.read.parquet(f"{base}/order_reviews.parquet")
    assert _rows(review_score_stream(spark, base)) == _rows(review_day_counts(reviews))
