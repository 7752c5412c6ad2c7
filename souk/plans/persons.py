"""Persons, put together from the shopper records that exist per order: where they lived, whether they come back, and what they are worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.functions.columns import MONEY, mean_of, money_sum
from souk.plans.lake import Lake, layer
from souk.plans.star import item_rows, order_rows, orders_with_customer


def _purchases(lake: Lake) -> DataFrame:
    """Orders of known persons."""
    return orders_with_customer(lake).where("customer_unique_id IS NOT NULL")


@layer
def dim_person_history(lake: Lake) -> DataFrame:
    """Person dimension with address history: one row per period in which a person's orders went to one zip prefix.

    A return to an earlier prefix opens a new period; a missing prefix counts as a prefix of its own.
    """
    in_time = Window.partitionBy("customer_unique_id").orderBy("order_purchase_timestamp", "order_id")
    zip_code = F.col("customer_zip_code_prefix")
    opens = (F.row_number().over(in_time) == 1) | ~zip_code.eqNullSafe(F.lag(zip_code).over(in_time))
    orders = _purchases(lake).withColumn("opens", opens.cast("int")).withColumn("period_number", F.sum("opens").over(in_time).cast("int"))
    last = F.max_by(F.struct("customer_city", "customer_state"), F.struct("order_purchase_timestamp", "order_id"))
    periods = orders.groupBy("customer_unique_id", "period_number").agg(
        F.first(zip_code).alias("customer_zip_code_prefix"), last.alias("place"), F.min("order_purchase_timestamp").alias("valid_from"),
        F.count("*").alias("order_count"),
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy("customer_unique_id").orderBy("period_number"))
    following = F.lead("period_number").over(Window.partitionBy("customer_unique_id").orderBy("period_number"))
    return periods.select(
        "customer_unique_id", "period_number", "customer_zip_code_prefix", "place.customer_city", "place.customer_state", "valid_from",
        valid_to.alias("valid_to"), following.isNull().cast("int").alias("is_current"), "order_count",
    )


@layer
def cohort_retention(lake: Lake) -> DataFrame:
    """Persons who buy in the months after their first purchase, by month of that purchase.

    A person is gathered once with the months of all purchases, of which there are at most as many as the calendar has.
    """
    bought = _purchases(lake).select("customer_unique_id", F.trunc("order_purchase_timestamp", "month").alias("month"))
    persons = bought.where("month IS NOT NULL").groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"), F.collect_set("month").alias("months"))
    active = persons.select("cohort_month", F.explode("months").alias("month")).groupBy("cohort_month", "month").agg(F.count("*").alias("active_persons"))
    months = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    # everybody in a cohort buys in its first month
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_persons"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", months.cast("int").alias("months_since_first"), "cohort_size", "active_persons",
        mean_of((F.col("active_persons") * 100).cast(T.DecimalType(38, 0)), F.col("cohort_size"), T.DecimalType(9, 2)).alias("retention_pct"),
    )


# values that are ranked together; money and days have few different values in such a range, however many persons there are
_RANGE = 100


def score_limits(rows: DataFrame, columns: dict[str, str], groups: int = 5) -> DataFrame:
    """One row with, for each named column, the lowest value of each score: an array of (low, score).

    A value scores 1 plus the whole number of `groups` parts of all rows that lie strictly below it, so equal values always score alike.
    Rows are counted by value first; the counts are then added up within ranges of values and over the ranges.
    """
    measures = F.array(*(F.struct(F.lit(name).alias("name"), F.col(c).cast(T.DecimalType(20, 2)).alias("value")) for name, c in columns.items()))
    counts = rows.select(F.inline(measures)).groupBy("name", "value").agg(F.count("*").alias("n")).withColumn("range", F.floor(F.col("value") / _RANGE))
    measure, before = Window.partitionBy("name"), (Window.unboundedPreceding, -1)
    ranges = counts.groupBy("name", "range").agg(F.sum("n").alias("range_n"))
    ranges = ranges.select("name", "range", F.sum("range_n").over(measure).alias("total"), F.coalesce(F.sum("range_n").over(measure.orderBy("range").rowsBetween(*before)), F.lit(0)).alias("lower"))
    inside = F.coalesce(F.sum("n").over(Window.partitionBy("name", "range").orderBy("value").rowsBetween(*before)), F.lit(0))
    scored = counts.withColumn("inside", inside).join(ranges, ["name", "range"]).selectExpr("name", "value", f"cast(1 + {groups} * (lower + inside) div total AS int) AS score")
    limits = scored.groupBy("name", "score").agg(F.min("value").alias("low"))
    return limits.agg(*(F.collect_list(F.when(F.col("name") == n, F.struct("low", "score"))).alias(n) for n in columns))


@layer
def person_value_scores(lake: Lake) -> DataFrame:
    """Persons scored from 1 to 5 by how recently, how often and for how much they bought."""
    values = item_rows(lake).groupBy("order_id").agg(F.sum("item_gross_value").alias("value"))
    persons = _purchases(lake).join(values, "order_id", "left").groupBy("customer_unique_id").agg(
        F.max(F.to_date("order_purchase_timestamp")).alias("last_day"), F.count("*").alias("order_count"), money_sum("value").alias("total_value"))
    latest = order_rows(lake).agg(F.max(F.to_date("order_purchase_timestamp")).alias("latest"))
    persons = persons.withColumn("last_date", F.unix_date("last_day"))
    columns = {"recency_score": "last_date", "frequency_score": "order_count", "value_score": "total_value"}
    scores = [F.expr(f"array_max(transform(filter({name}, x -> x.low <= {c}), x -> x.score))").alias(name) for name, c in columns.items()]
    # both have one row
    return persons.crossJoin(F.broadcast(latest)).crossJoin(F.broadcast(score_limits(persons, columns))).select(
        "customer_unique_id", F.datediff("latest", "last_day").alias("days_since_last"), "order_count", "total_value", *scores)
