"""Dense surrogate keys assigned in parallel, with no single task seeing all rows.

A surrogate key numbers rows 1..n. Rows are first spread over a fixed number
of buckets by a hash of their business key (the first 32 bits of its MD5, so
the assignment can be reproduced anywhere), then numbered within each bucket in
business-key order (ties broken by every other column). Each bucket's starting
offset is the running total of the bucket sizes before it; that table has one
row per bucket, a size fixed in advance, so it is broadcast. The key of a row
is its bucket's offset plus its position in the bucket.

The result depends only on the rows, never on how they are partitioned or on
sampling, so a rerun on the same input gives every row the same key, and the
plan stays lazy: Catalyst removes it when no one reads the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# number of hash buckets at any size of the input: another count would number
# the rows differently
KEY_BUCKETS = 65536

BUCKET = "__sk_bucket"
_RN, _N, _BASE = "__sk_rn", "__sk_n", "__sk_base"


def key_bucket(columns: Sequence[str]) -> Column:
    """Bucket of a business key: first 8 hex digits of MD5 over the key text, modulo :data:`KEY_BUCKETS`."""
    text = F.concat_ws("\u0001", *[F.col(f"`{c}`").cast("string") for c in columns])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % F.lit(KEY_BUCKETS)


def dealt_by_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with the bucket of each row's business key in :data:`BUCKET`, the rows of a bucket side by side.

    Rows that are then grouped by :data:`BUCKET` and the business key can be numbered where they are, without moving a second time.
    """
    return df.withColumn(BUCKET, key_bucket(columns)).repartition(BUCKET)


def with_surrogate_key(df: DataFrame, key: str, order_by: Sequence[str], group_first: Sequence[str] = ()) -> DataFrame:
    """``df`` with a leading BIGINT column ``key`` numbering its rows 1..n.

    ``group_first`` columns split the numbering into consecutive ranges (all
    rows of the first value get the lowest keys); inside a group, rows are
    ordered by bucket of ``order_by`` and then by ``order_by`` itself. Rows that
    come from :func:`dealt_by_key` keep their place; their bucket is left out of the result.
    """
    columns = [c for c in df.columns if c != BUCKET]
    rest = [c for c in columns if c not in order_by and c not in group_first]
    order = [F.col(f"`{c}`").asc_nulls_first() for c in list(order_by) + rest]
    part = list(group_first) + [BUCKET]
    placed = df if BUCKET in df.columns else df.withColumn(BUCKET, key_bucket(order_by))
    numbered = placed.withColumn(_RN, F.row_number().over(Window.partitionBy(*part).orderBy(*order)))
    sizes = placed.groupBy(*part).agg(F.count(F.lit(1)).alias(_N))
    before = Window.orderBy(*part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*part, F.coalesce(F.sum(_N).over(before), F.lit(0)).alias(_BASE))
    return numbered.join(F.broadcast(offsets), part).select(
        (F.col(_BASE) + F.col(_RN)).cast("bigint").alias(key), *[F.col(f"`{c}`") for c in columns]
    )
