"""Streaming jobs that keep running counts current while raw rows arrive.

Both jobs read a raw table as a file stream, clean it as staging does, drop
repeated rows with streaming deduplication and keep a grouped aggregate in
Spark's state store. There is deliberately no watermark: a row that arrives
however late must still count in its own month or day, so deduplication state
is kept for every key (use the RocksDB state store for large key counts).

The checkpoint folder holds source offsets and state, so a stopped job resumes
where it left off without counting anything twice. Each micro-batch of the
complete aggregate replaces the result table, which is what readers query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.columns import MONEY, clean_text, mean, parse_stamp_text
from souk.operators.storage import input_fingerprint
from souk.session import warehouse_root
from souk.sources.raw import RAW_SCHEMAS, is_directory, raw_path


def _run_to_table(agg: DataFrame, result_path: str, checkpoint: str) -> DataFrame:
    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    query = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return agg.sparkSession.read.parquet(result_path)


def _stream(spark: SparkSession, base: str, table: str, max_files: int | None = None) -> DataFrame:
    """A file stream of one raw table.

    ``<base>/<table>.parquet`` may be a folder that new Parquet files arrive in,
    or a single file; for a single file the source watches ``base`` and keeps
    only that file name.
    """
    path = raw_path(base, table)
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(base.rstrip("/"))


def _stream_root(spark: SparkSession, base: str, table: str, name: str) -> str:
    """The folder of a job's checkpoint and result.

    A folder of files keeps one. A single file that is replaced is a new source, so
    its size and modification time are part of the folder's name.
    """
    path, root = raw_path(base, table), f"{warehouse_root(spark, base)}/streams/{name}"
    return root if is_directory(spark, path) else f"{root}-{input_fingerprint(spark, path)[:16]}"


def lateness_counts(orders: DataFrame) -> DataFrame:
    """Monthly order, delivered and late counts over a (streaming or batch) frame of raw orders."""
    o = orders.select(
        clean_text("order_id").alias("order_id"), clean_text("order_status").alias("status"),
        "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date",
    ).where(F.col("order_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
    once = o.dropDuplicates(["order_id"])
    delivered = F.col("status") == "delivered"
    late = delivered & (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))
    ts = F.col("order_purchase_timestamp")
    return once.groupBy(F.year(ts).alias("calendar_year"), F.month(ts).alias("calendar_month")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count(F.when(delivered, 1)).alias("delivered_order_count"),
        F.count(F.when(late, 1)).alias("late_delivery_count"),
    )


def review_day_counts(reviews: DataFrame) -> DataFrame:
    """Daily review counts and average valid score over a (streaming or batch) frame of raw reviews."""
    r = reviews.select(
        clean_text("review_id").alias("review_id"), clean_text("order_id").alias("order_id"), "review_score",
        F.to_date(parse_stamp_text("review_creation_date")).alias("review_date"),
    ).where(F.col("review_date").isNotNull())
    once = r.dropDuplicates(["review_id", "order_id"])
    valid = F.col("review_score").between(1, 5)
    return once.groupBy("review_date").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count(F.when(valid, 1)).alias("scored_count"),
        mean(F.when(valid, F.col("review_score").cast(MONEY))).alias("average_score"),
    )


def delivery_lateness_stream(spark: SparkSession, base: str) -> DataFrame:
    """Monthly delivery lateness kept current from the order stream; the current result table."""
    root = _stream_root(spark, base, "shop_orders", "delivery_lateness")
    agg = lateness_counts(_stream(spark, base, "shop_orders"))
    return _run_to_table(agg, f"{root}/result", f"{root}/checkpoint")


def review_score_stream(spark: SparkSession, base: str) -> DataFrame:
    """Daily review counts and scores kept current from the review stream; the current result table."""
    root = _stream_root(spark, base, "order_reviews", "review_scores")
    agg = review_day_counts(_stream(spark, base, "order_reviews"))
    return _run_to_table(agg, f"{root}/result", f"{root}/checkpoint")
