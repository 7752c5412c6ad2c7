"""Writing tables, checking their files, and marking finished work for restarts.

Tables are written with ``overwrite``, so rewriting a table replaces it whole
and a job that is stopped and started again never appends to an earlier run.
File facts (sizes, counts) come from Spark's own file listing, so they work on
any file system Spark reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.operators.profile import beside


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the table read back.

    Most columns hold ids of random hex digits, which zstd stores in about half the space that Spark's default codec takes.
    """
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_clustered(df: DataFrame, path: str, keys: Sequence[str], max_records_per_file: int = 5_000_000) -> DataFrame:
    """Write ``df`` range-partitioned and sorted on ``keys``, then read it back.

    Each output file covers a narrow, mostly disjoint range of the keys, and
    Parquet row-group statistics let readers skip files and row groups whose
    range misses a filter. NULL keys sort first and are kept. Name a second key
    that varies within the first, so that rows of one hot key spread over files.
    The number of ranges is the session's ``spark.sql.shuffle.partitions``;
    stated here, it keeps Spark from merging ranges.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(k).asc_nulls_first() for k in keys]
    (
        df.repartitionByRange(ranges, *order)
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", max_records_per_file)
        .parquet(path)
    )
    return df.sparkSession.read.parquet(path)


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per Parquet file at ``path`` with its name, length and modification time; no contents are read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    return files.load(path).select("path", "length", "modificationTime")


def file_profile(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Rows, data files and their total size in megabytes for the Parquet table at ``path``."""
    sizes = data_files(spark, path).agg(F.count(F.lit(1)).alias("file_count"), F.sum("length").alias("bytes"))
    rows = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
    return beside(rows, sizes).select(
        F.lit(table_name).alias("table_name"), "row_count", "file_count",
        (F.coalesce(F.col("bytes"), F.lit(0)) / F.lit(1024 * 1024)).cast(T.DecimalType(18, 2)).alias("total_size_mb"),
    )


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """A short text that changes when a file at ``path`` is added, removed or replaced.

    Names, sizes and modification times are hashed file by file and combined
    where they are, so no list of files is gathered.
    """
    files = data_files(spark, path).agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("hash"), F.count(F.lit(1)).alias("files"),
        F.sum("length").alias("bytes"),
    ).first()
    return f"{files['hash'] % 2**64:016x}-{files['files']}-{files['bytes']}" if files["files"] else ""


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The fingerprint stored by :func:`write_marker`, or None when there is none."""
    try:
        row = spark.read.parquet(path).first()
    except Exception:
        return None
    return row["fingerprint"] if row else None


def write_marker(spark: SparkSession, path: str, fingerprint: str) -> None:
    spark.createDataFrame([(fingerprint,)], "fingerprint string").coalesce(1).write.mode("overwrite").parquet(path)
