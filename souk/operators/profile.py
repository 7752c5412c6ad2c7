"""Profiling and checking operators over whole tables.

Each operator scans its input once: several counts over one table are one
aggregation whose result is unpivoted with ``stack``, instead of one scan per
count joined back together.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def beside(*one_row: DataFrame) -> DataFrame:
    """Global aggregates placed side by side as one row.

    Every input must be a global aggregate (``df.agg(...)`` without grouping),
    which always yields exactly one row, so the product of the inputs is one
    row too; each is broadcast, a single row per task.
    """
    out = one_row[0]
    for f in one_row[1:]:
        out = out.crossJoin(F.broadcast(f))
    return out


def with_total(df: DataFrame, value: str, total: str) -> DataFrame:
    """``df`` with the sum of ``value`` over all its rows attached to every row as ``total``.

    ``df`` must be grouped by a column with few values, such as a status or a
    state: a window over those rows costs less than planning their input again.
    """
    return df.withColumn(total, F.sum(value).over(Window.partitionBy(F.lit(0))))


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def labelled_counts(df: DataFrame, checks: Sequence[tuple[str, Column]], label: str = "check_name", value: str = "bad_rows") -> DataFrame:
    """One row per (name, predicate): rows of ``df`` where the predicate holds.

    All predicates are counted in a single aggregation (partial counts on the
    map side, one tiny final merge), then unpivoted.
    """
    aggs = [F.count(F.when(cond, F.lit(1))).alias(f"c{i}") for i, (_, cond) in enumerate(checks)]
    one = df.agg(*aggs)
    pairs = ", ".join(f"{_sql_str(name)}, c{i}" for i, (name, _) in enumerate(checks))
    return one.selectExpr(f"stack({len(checks)}, {pairs}) as ({label}, {value})").select(
        label, F.col(value).cast("bigint").alias(value)
    )


def unpivot_row(one_row: DataFrame, items: Sequence[tuple[str, str]], label: str, value: str, value_type: str) -> DataFrame:
    """Turn named columns of a one-row frame into (label, value) rows."""
    pairs = ", ".join(f"{_sql_str(name)}, CAST(`{c}` AS {value_type})" for name, c in items)
    return one_row.selectExpr(f"stack({len(items)}, {pairs}) as ({label}, {value})")


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column of ``df``: total rows, NULL rows and NULL percentage (DECIMAL(9,2))."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_total")] + [
        F.count(F.when(F.col(f"`{c}`").isNull(), F.lit(1))).alias(f"n{i}") for i, c in enumerate(cols)
    ]
    one = df.agg(*aggs)
    pairs = ", ".join(f"{_sql_str(c)}, n{i}" for i, c in enumerate(cols))
    long = one.selectExpr("_total", f"stack({len(cols)}, {pairs}) as (column_name, null_rows)")
    return long.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("_total").alias("total_rows"),
        F.col("null_rows").cast("bigint").alias("null_rows"),
        F.when(F.col("_total") > 0, F.col("null_rows").cast("decimal(20,0)") * 100 / F.col("_total"))
        .cast(T.DecimalType(9, 2))
        .alias("null_pct"),
    )


def column_inventory(df: DataFrame, table_name: str) -> DataFrame:
    """Per column of ``df``: position, name, Spark type, declared nullability and non-NULL rows.

    The schema comes from the table's metadata and the counts from one
    aggregate over the table, unpivoted with ``stack``; no join is needed.
    """
    fields = df.schema.fields
    one = df.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"n{i}") for i, f in enumerate(fields)])
    rows = ", ".join(
        f"{i + 1}, {_sql_str(f.name)}, {_sql_str(f.dataType.simpleString())}, {str(f.nullable).lower()}, n{i}"
        for i, f in enumerate(fields)
    )
    return one.selectExpr(
        f"stack({len(fields)}, {rows}) as (column_id, column_name, data_type, is_nullable, non_null_rows)"
    ).select(F.lit(table_name).alias("table_name"), "*")


def key_profile(df: DataFrame, key_name: str, keys: Sequence[str]) -> DataFrame:
    """Rows, distinct fully non-null key values and their difference for one candidate key.

    Distinct counting of a tuple uses Spark's distinct aggregation (a partial
    distinct on the map side, then a shuffle on the key), so duplicates of a hot
    key are collapsed before the shuffle.
    """
    keyed = F.struct(*[F.col(k) for k in keys]) if len(keys) > 1 else F.col(keys[0])
    non_null = None
    for k in keys:
        c = F.col(k).isNotNull()
        non_null = c if non_null is None else (non_null & c)
    one = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(F.when(non_null, keyed)).alias("distinct_keys"),
    )
    return one.select(
        F.lit(key_name).alias("key_name"),
        "total_rows",
        "distinct_keys",
        (F.col("total_rows") - F.col("distinct_keys")).alias("duplicate_excess_rows"),
    )


def duplicate_values(df: DataFrame, key_name: str, key: str) -> DataFrame:
    """Non-null key values that occur on more than one row, with their row counts."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(F.lit(key_name).alias("key_name"), F.col(key).cast("string").alias("key_value"), "row_count")
    )


def orphan_rows(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str, null_is_orphan: bool = True) -> DataFrame:
    """Child rows whose key matches no parent key (an anti-join).

    Parents are reduced to their distinct keys first so repeated parents never
    multiply; a NULL child key matches nothing and so stays an orphan unless
    ``null_is_orphan`` is false.
    """
    c = child.select(F.col(child_key).alias("_k"))
    if not null_is_orphan:
        c = c.where(F.col("_k").isNotNull())
    p = parent.select(F.col(parent_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return c.join(p, on="_k", how="left_anti")


def orphan_count(name: str, child: DataFrame, parent: DataFrame, child_key: str, parent_key: str,
                 label: str = "check_name", value: str = "orphan_rows", null_is_orphan: bool = True) -> DataFrame:
    return orphan_rows(child, parent, child_key, parent_key, null_is_orphan).agg(
        F.count(F.lit(1)).alias(value)
    ).select(F.lit(name).alias(label), value)


def row_counts(tables: Sequence[tuple[str, DataFrame]], label: str = "table_name", value: str = "row_count") -> DataFrame:
    """One row per named table with its row count, all counted in one job."""
    return union_all(
        df.agg(F.count(F.lit(1)).alias(value)).select(F.lit(name).alias(label), value) for name, df in tables
    )
