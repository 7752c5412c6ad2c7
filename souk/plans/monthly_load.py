"""Loading the four facts month by month instead of rebuilding them.

The staged orders, items, payments and reviews are split by purchase month once. Each month is then loaded on its own: its folder in every
fact table is replaced whole, and the folders of other months aren't touched. A month that finished leaves a mark with a digest of its
input, so a run that was stopped goes on where it stopped, and a later run loads only months whose rows have changed.

Stored facts hold business ids. Surrogate keys depend on all rows of a table, so they are assigned when facts are read: :func:`loaded_lake`
serves the stored months to every report and gives the same keys as a full build.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators.profile import union_all
from souk.operators.storage import write_marker
from souk.plans import star
from souk.plans.lake import Lake
from souk.plans.staging import stg_order_items, stg_order_payments, stg_order_reviews, stg_orders
from souk.session import warehouse_root

# stored fact, the staged table it comes from, what derives its rows, and its count in the report
FACTS = (
    ("fact_order", stg_orders, star.order_rows, "orders_loaded"),
    ("fact_order_item", stg_order_items, star.item_rows, "items_loaded"),
    ("fact_payment", stg_order_payments, star.payment_rows, "payments_loaded"),
    ("fact_review", stg_order_reviews, star.review_rows, "reviews_loaded"),
)
# the month of rows whose order is missing or has no purchase time
NO_MONTH = 0
# a month is loaded by about as many tasks as its rows fill such groups
ROW_GROUP_BYTES = 4 << 20


def _month(stamp: str) -> Column:
    return F.coalesce(F.year(stamp) * 100 + F.month(stamp), F.lit(NO_MONTH))


def split_by_month(lake: Lake, root: str) -> dict[int, str]:
    """Write the staged rows of each month apart; returns each month with a digest of its rows.

    An order that stands in several months belongs to the earliest one, and its items, payments and reviews go with it.
    """
    stamp = "order_purchase_timestamp"
    dated = stg_orders(lake).where("order_id IS NOT NULL").withColumn("load_month", _month(stamp))
    months = dated.groupBy("order_id").agg(F.coalesce(F.min(F.nullif("load_month", F.lit(NO_MONTH))), F.lit(NO_MONTH)).alias("load_month"))
    digests = []
    for _, staged, _, _ in FACTS:
        if staged is stg_orders:
            rows = dated.join(months, ["order_id", "load_month"])
        else:
            rows = staged(lake).where("order_id IS NOT NULL").join(months, "order_id", "left").fillna(NO_MONTH, ["load_month"])
        path = f"{root}/incoming/{staged.__name__}"
        # a month fills a few files of equal size, and a large one more of them; small row groups let many tasks read a file
        evenly = rows.hint("rebalance", F.col("load_month")).write.mode("overwrite").option("parquet.block.size", ROW_GROUP_BYTES)
        evenly.partitionBy("load_month").parquet(path)
        written = lake.spark.read.schema(rows.schema).parquet(path)
        row_hash = F.xxhash64(F.lit(staged.__name__), *sorted(rows.columns)).cast("decimal(38,0)")
        digests.append(written.groupBy("load_month").agg(F.sum(row_hash).alias("hashes"), F.count("*").alias("rows")))
    found = union_all(digests).groupBy("load_month").agg(F.sum("hashes").alias("hashes"), F.sum("rows").alias("rows"))
    return {r["load_month"]: f"{r['hashes']}-{r['rows']}" for r in found.collect()}  # one row per calendar month


def finished_months(spark: SparkSession, root: str) -> dict[int, str]:
    """The months that were loaded completely, with the digest of what was loaded."""
    try:
        return {r["load_month"]: r["fingerprint"] for r in spark.read.parquet(f"{root}/finished").collect()}
    except AnalysisException:
        return {}


def load_month(lake: Lake, root: str, month: int, digest: str) -> None:
    """Replace one month (year * 100 + month, or NO_MONTH) in each of the four facts with its rows in the split input.

    The facts don't need each other, so all four are written at the same time.
    """
    mark = f"{root}/finished/load_month={month}"
    write_marker(lake.spark, mark, "")
    own = Lake(lake.spark, lake.base)
    for _, staged, _, _ in FACTS:
        incoming = lake.spark.read.schema(staged(lake).withColumn("load_month", F.lit(0)).schema).parquet(f"{root}/incoming/{staged.__name__}")
        own.pin(staged.__name__, incoming.where(F.col("load_month") == month).drop("load_month"))
    loads = [(rows(own), f"{root}/{fact}/load_month={month}") for fact, _, rows, _ in FACTS]
    with ThreadPoolExecutor(len(loads)) as pool:
        for done in [pool.submit(df.write.mode("overwrite").parquet, path) for df, path in loads]:
            done.result()
    write_marker(lake.spark, mark, digest)


def load_changed_months(lake: Lake, root: str, again: Iterable[int] = ()) -> list[int]:
    """Load, from first to last, the months whose rows changed since they were loaded, and those in `again`; returns them.

    Rows without a month come last. A month that has no rows any more is emptied.
    """
    digests, finished = split_by_month(lake, root), finished_months(lake.spark, root)
    stale = {m for m in {*digests, *finished} if finished.get(m) != digests.get(m, "empty")} | set(again)
    ordered = sorted(stale, key=lambda m: (m == NO_MONTH, m))
    for month in ordered:
        load_month(lake, root, month, digests.get(month, "empty"))
    return ordered


def stored_fact(spark: SparkSession, root: str, fact: str) -> DataFrame:
    """All months of a stored fact, with their `load_month`."""
    return spark.read.parquet(f"{root}/{fact}")


def loaded_lake(lake: Lake, root: str) -> Lake:
    """A Lake whose facts come from the stored months, so reports don't read the raw orders, items, payments and reviews."""
    served = Lake(lake.spark, lake.base)
    for fact, _, rows, _ in FACTS:
        served.pin(rows.__name__, stored_fact(lake.spark, root, fact).drop("load_month"))
    return served


def loaded_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows of each fact per month; the row without a month counts rows whose order is missing."""
    counts = [
        stored_fact(spark, root, fact).groupBy("load_month").agg(F.count("*").alias("n")).select("load_month", F.lit(name).alias("name"), "n")
        for fact, _, _, name in FACTS
    ]
    month = F.nullif("load_month", F.lit(NO_MONTH))
    totals = [F.coalesce(F.sum(F.when(F.col("name") == name, F.col("n"))), F.lit(0)).alias(name) for *_, name in FACTS]
    return union_all(counts).groupBy("load_month").agg(*totals).select(
        F.floor(month / 100).cast("int").alias("calendar_year"), (month % 100).cast("int").alias("calendar_month"), *(name for *_, name in FACTS)
    )


def incremental_fact_load(spark: SparkSession | Lake, base: str | None = None) -> DataFrame:
    """Bring the stored facts up to date month by month and report the rows that each month holds."""
    lake = spark if isinstance(spark, Lake) else Lake(spark, base)
    root = f"{warehouse_root(lake.spark, lake.base)}/monthly"
    load_changed_months(lake, root)
    return loaded_rows(lake.spark, root)
