"""Tables that an operation writes between its steps, in the folder the cluster shares."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from souk.session import ensure_checkpoint_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within this context Spark removes the shuffle files of each job as soon as the job ends."""
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


class Scratch:
    """A folder of its own for one run of one operation.

    Writing a step cuts its lineage: when an executor is lost, later steps read the written files again instead of
    computing everything anew. Tables that a returned DataFrame still reads stay; `drop` removes the others.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"

    def write(self, df: DataFrame, name: str, rows_per_group: int | None = None) -> DataFrame:
        """Write `df` and return a DataFrame over the files. `rows_per_group` keeps large rows from being read together."""
        writer = df.write.option("compression", "zstd")
        if rows_per_group:
            writer = writer.option("parquet.block.row.count.limit", rows_per_group)
        with shuffles_removed(self.spark):
            writer.parquet(f"{self.root}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def drop(self, name: str) -> None:
        """Remove a table that this object wrote."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
