"""The Lake: lazy, memoised access to one folder of raw tables and everything derived from it.

Every plan function in ``souk.plans`` takes a Lake and returns a DataFrame.
Decorated with :func:`layer`, it can also be called as ``fn(spark, folder)``,
which is how jobs and reports are launched. Within one Lake each derived frame
is built once, so a report that needs the order fact in three places plans it
once (and Spark reuses the shared exchanges).
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from souk.sources.raw import read_raw


class Lake:
    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self._memo: dict[str, DataFrame] = {}
        self._written: set[str] = set()

    def raw(self, name: str) -> DataFrame:
        key = f"raw:{name}"
        if key not in self._memo:
            self._memo[key] = read_raw(self.spark, self.base, name)
        return self._memo[key]

    def pin(self, name: str, df: DataFrame) -> None:
        """Serve ``name`` from ``df`` from now on (used after a layer is written)."""
        self._memo[name] = df
        self._written.add(name)

    def written(self, name: str) -> DataFrame | None:
        """The table ``name`` if it has been written and pinned."""
        return self._memo[name] if name in self._written else None

    def derive(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]


def layer(fn: Callable[[Lake], DataFrame]) -> Callable[..., DataFrame]:
    """Let ``fn(lake)`` also be called as ``fn(spark, folder)``; memoise it per Lake."""

    @functools.wraps(fn)
    def run(first, base: str | None = None) -> DataFrame:
        if isinstance(first, Lake):
            lake = first
        else:
            if base is None:
                raise TypeError(f"{fn.__name__} needs (spark, folder) or a Lake")
            lake = Lake(first, base)
        return lake.derive(fn.__name__, lambda: fn(lake))

    return run
