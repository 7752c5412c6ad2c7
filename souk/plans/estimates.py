"""Fast estimates over the staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.plans.lake import Lake, layer
from souk.plans.staging import stg_customers

# a sketch keeps up to 2^14 hashes: exact up to that many persons, within about 2% above
SKETCH_LOG_SIZE = 14


@layer
def unique_person_estimate(lake: Lake) -> DataFrame:
    """Estimated distinct persons per customer state, exact for small states.

    Each state gets a Theta sketch of bounded size, merged map-side, so no
    list of persons is ever shuffled or gathered.
    """
    people = stg_customers(lake).where(F.col("customer_state").isNotNull())
    sketches = people.groupBy("customer_state").agg(F.theta_sketch_agg("customer_unique_id", SKETCH_LOG_SIZE).alias("sketch"))
    return sketches.select("customer_state", F.theta_sketch_estimate("sketch").cast("bigint").alias("estimated_persons"))
