"""Top-k with a total order, so ties never make the answer depend on partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``; the order must end in a unique key.

    Spark plans ``orderBy(...).limit(k)`` as TakeOrderedAndProject: every
    partition keeps its own best ``k`` rows and only those reach the final merge.
    """
    return df.orderBy(*order).limit(k)
