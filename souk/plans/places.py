"""Places: how far goods travel between states, and which spellings mean the same city."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.functions.columns import MONEY, mean_of
from souk.operators.profile import union_all
from souk.plans.conditions import order_condition_columns
from souk.plans.lake import Lake, layer
from souk.plans.staging import stg_customers, stg_geolocation, stg_sellers
from souk.plans.star import geolocation_rows, item_rows, orders_with_customer, seller_rows

EARTH_RADIUS_KM = 6371


def distance_km(a: str, b: str) -> Column:
    """Great-circle distance between the points (`<a>_lat`, `<a>_lng`) and (`<b>_lat`, `<b>_lng`), in degrees; NULL if a coordinate is."""
    lat_a, lng_a, lat_b, lng_b = (F.radians(F.col(f"{p}_{x}").cast("double")) for p in (a, b) for x in ("lat", "lng"))
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lng_b - lng_a) / 2), 2)
    # rounding can lift the half chord of opposite points above 1, and least() would skip a NULL
    return F.when(half.isNotNull(), 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0)))))


@layer
def shipping_lanes(lake: Lake) -> DataFrame:
    """For each seller state and customer state: items, orders, mean freight, mean distance and mean delivery time.

    Freight and distance are means over items, the delivery time one over delivered orders, each counted once per lane.
    """
    def places(name: str) -> DataFrame:
        return geolocation_rows(lake).select(
            F.col("geolocation_zip_code_prefix").alias(f"{name}_zip_code_prefix"), F.col("avg_latitude").alias(f"{name}_lat"), F.col("avg_longitude").alias(f"{name}_lng"))

    orders = orders_with_customer(lake).where("customer_state IS NOT NULL").select("*", *order_condition_columns())
    orders = orders.join(places("customer"), "customer_zip_code_prefix", "left").select("order_id", "customer_state", "customer_lat", "customer_lng", "is_delivered", "delivery_days")
    sellers = seller_rows(lake).where("seller_state IS NOT NULL").join(places("seller"), "seller_zip_code_prefix", "left").select("seller_id", "seller_state", "seller_lat", "seller_lng")
    items = item_rows(lake).select("order_id", "seller_id", "freight_value").join(sellers, "seller_id").join(orders, "order_id")
    per_order = items.withColumn("km", distance_km("seller", "customer")).groupBy("seller_state", "customer_state", "order_id").agg(
        F.count("*").alias("items"), F.sum("freight_value").alias("freight"), F.count("freight_value").alias("freights"), F.sum("km").alias("km"), F.count("km").alias("distances"),
        F.max(F.when(F.col("is_delivered") == 1, F.col("delivery_days"))).alias("days"),
    )
    return per_order.groupBy("seller_state", "customer_state").agg(
        F.sum("items").alias("item_count"), F.count("*").alias("order_count"), mean_of(F.sum("freight"), F.sum("freights"), MONEY).alias("average_freight"),
        F.try_divide(F.sum("km"), F.sum("distances")).alias("average_distance_km"),
        mean_of(F.sum("days").cast(T.DecimalType(38, 0)), F.count("days"), MONEY).alias("average_delivery_days"),
    )


def plain_name(name: Column) -> Column:
    """A name without accents, in lower case and with single blanks, to compare it; Spark has no canonical decomposition."""

    def plain(names: pd.Series) -> pd.Series:
        letters = names.str.normalize("NFD").map(lambda x: "".join(c for c in x if not unicodedata.category(c).startswith("M")))
        return letters.str.lower().str.replace(r"\s+", " ", regex=True)

    return F.pandas_udf(plain, T.StringType())(name)


@layer
def city_name_unify(lake: Lake) -> DataFrame:
    """Each spelling of a city with the most common spelling of that city in its state.

    Spellings are the same city if only accents, case or white space differ. They are counted first, so names are compared once per spelling.
    """
    sources = ((stg_customers, "customer"), (stg_sellers, "seller"), (stg_geolocation, "geolocation"))
    cities = union_all(table(lake).select(F.col(f"{name}_state").alias("state"), F.col(f"{name}_city").alias("city_spelling")) for table, name in sources)
    spellings = cities.where("city_spelling IS NOT NULL").groupBy("state", "city_spelling").agg(F.count("*").alias("row_count"))
    named = spellings.withColumn("plain", plain_name("city_spelling"))
    preferred = named.groupBy("state", "plain").agg(F.min(F.struct(-F.col("row_count"), F.col("city_spelling").alias("name"))).alias("best"))
    same = preferred.select(F.col("state").alias("other_state"), F.col("plain").alias("other_plain"), F.col("best.name").alias("city_name"))
    joined = named.join(same, F.col("state").eqNullSafe(F.col("other_state")) & (F.col("plain") == F.col("other_plain")))
    return joined.select("state", "city_spelling", "city_name", "row_count")
