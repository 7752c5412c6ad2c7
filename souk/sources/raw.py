"""Declared schemas of the nine raw marketplace tables and their readers.

Each raw table is one Parquet file ``<base>/<name>.parquet``. Reading checks the
file's own schema against the declared one, so a renamed or retyped column stops
the job instead of silently turning into NULLs.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, I, D, TS = T.StringType(), T.IntegerType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw tables in landing order with their declared columns (source spelling "lenght" kept).
RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", TS), ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", TS), ("price", D), ("freight_value", D),
    ),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", D),
    ),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", S), ("review_answer_timestamp", S),
    ),
    "shoppers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S),
    ),
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", D),
        ("product_description_lenght", D), ("product_photos_qty", D), ("product_weight_g", D),
        ("product_length_cm", D), ("product_height_cm", D), ("product_width_cm", D),
    ),
    "sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S),
    ),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", S), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S),
    ),
    "category_translation": _schema(("column1", S), ("column2", S)),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)


class RawTableMissing(RuntimeError):
    """A raw table the pipeline needs cannot be read."""


class RawSchemaMismatch(RuntimeError):
    """A raw table's column names or types differ from the declared schema."""


def raw_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the file system Spark uses for it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def probe_raw(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    """The table read with its file schema, or None when it cannot be found."""
    try:
        return spark.read.parquet(raw_path(base, name))
    except AnalysisException:
        return None


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema after checking the file's schema."""
    found = probe_raw(spark, base, name)
    if found is None:
        raise RawTableMissing(f"raw table {name} not found under {base}")
    declared = RAW_SCHEMAS[name]
    if _shape(found.schema) != _shape(declared):
        raise RawSchemaMismatch(
            f"raw table {name}: expected {_shape(declared)}, found {_shape(found.schema)}"
        )
    return spark.read.schema(declared).parquet(raw_path(base, name))


def raw_preflight(spark: SparkSession, base: str) -> DataFrame:
    """One row per expected raw table: OK with its row count, or MISSING with NULL.

    Counting reads no columns, so Spark answers from Parquet footers and row
    groups; the nine counts run as one job.
    """
    parts = []
    for name in RAW_TABLES:
        found = probe_raw(spark, base, name)
        if found is None:
            parts.append(
                spark.range(1).select(
                    F.lit(name).alias("table_name"), F.lit("MISSING").alias("table_status"),
                    F.lit(None).cast("bigint").alias("row_count"),
                )
            )
        else:
            parts.append(
                found.agg(F.count(F.lit(1)).alias("row_count")).select(
                    F.lit(name).alias("table_name"), F.lit("OK").alias("table_status"), "row_count"
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
