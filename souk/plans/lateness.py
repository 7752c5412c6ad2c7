"""How likely an order is to arrive late, as known when it is bought."""

from __future__ import annotations

import datetime

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.columns import flag
from souk.plans.conditions import order_condition_rows
from souk.plans.lake import Lake, layer
from souk.plans.star import customer_rows, item_rows, seller_rows
from souk.session import warehouse_root

SCORED_MONTHS = 3
FEATURES = ("promised_days", "log_promised_days", "log_items", "other_state")


@layer
def purchase_features(lake: Lake) -> DataFrame:
    """Per order what its purchase tells: the days until the promised date, its items, and whether a seller is in another state.

    Nothing that happens later is used, the order's status included. `is_delivery_late` is the outcome, NULL while unknown.
    """
    sellers = seller_rows(lake).select("seller_id", "seller_state")
    baskets = item_rows(lake).join(sellers, "seller_id", "left").groupBy("order_id").agg(
        F.count("*").alias("items"), F.min("seller_state").alias("first_state"), F.max("seller_state").alias("last_state"))
    orders = order_condition_rows(lake).join(customer_rows(lake).select("customer_id", "customer_state"), "customer_id", "left").join(baskets, "order_id", "left")
    promised = F.greatest(F.coalesce("estimated_delivery_days", F.lit(0)), F.lit(0)).cast("double")
    state = F.col("customer_state")
    return orders.select(
        "order_id", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date", "is_delivery_late",
        promised.alias("promised_days"), F.log1p(promised).alias("log_promised_days"), F.log1p(F.coalesce("items", F.lit(0))).alias("log_items"),
        flag((F.col("first_state") != state) | (F.col("last_state") != state)).cast("double").alias("other_state"),
    )


def learn_lateness(orders: DataFrame, cutoff: datetime.date) -> PipelineModel | None:
    """A model of lateness from the orders whose promised date and delivery both lie before `cutoff`; None if there are none.

    Orders still promised for later are left out even if they have arrived: of those, only the punctual ones are known.
    """
    before = F.lit(cutoff).cast("timestamp_ntz")
    known = orders.where((F.col("order_purchase_timestamp") < before) & (F.col("order_estimated_delivery_date") < before) & (F.col("order_delivered_customer_date") < before))
    known = known.select(F.col("is_delivery_late").cast("double").alias("label"), *FEATURES)
    if known.isEmpty():
        return None
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(regParam=0.001, maxIter=50, probabilityCol="chances"),
    ]).fit(known)


def score_lateness(orders: DataFrame, model: PipelineModel | None) -> DataFrame:
    """`orders` with `late_probability`; without a model each chance is even."""
    if model is None:
        return orders.withColumn("late_probability", F.lit(0.5))
    # a model that has seen one outcome only knows one class
    chance = F.coalesce(F.try_element_at(vector_to_array("chances"), F.lit(2)), F.lit(0.0))
    return model.transform(orders).withColumn("late_probability", chance)


def late_delivery_risk(spark: SparkSession | Lake, base: str | None = None) -> DataFrame:
    """The chance of a late delivery for each order of the last three calendar months, learned from the orders before.

    The model is kept beside the written tables, replacing an earlier one; `PipelineModel.load` and `score_lateness` apply it to later orders.
    """
    lake = spark if isinstance(spark, Lake) else Lake(spark, base)
    orders = purchase_features(lake)
    first_month = F.add_months(F.trunc(F.max("order_purchase_timestamp"), "month"), 1 - SCORED_MONTHS)
    cutoff = order_condition_rows(lake).agg(first_month).first()[0]
    model = learn_lateness(orders, cutoff) if cutoff else None
    if model:
        model.write().overwrite().save(f"{warehouse_root(lake.spark, lake.base)}/models/late_delivery")
    recent = orders.where(F.col("order_purchase_timestamp") >= F.lit(cutoff).cast("timestamp_ntz"))
    return score_lateness(recent, model).select("order_id", "late_probability", "is_delivery_late")
