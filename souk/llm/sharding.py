"""A reproducible global shuffle into shards, by a permutation that can be computed for each row alone.

Rows are numbered 0 to n - 1 in the order of their key. A Feistel network permutes the numbers: they are written as two digits, and in
turn each digit is shifted by a hash of the other, which can be undone whatever the hash is. The digits' range is slightly larger than n;
a number that leaves 0 to n - 1 is permuted again until it is back (cycle walking). The result's remainder by the number of shards is
the shard and its quotient the slot, so a row's place follows from its number, the seed and n.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.scratch import Scratch

ROUNDS = 6
# Fewer than sqrt(n) numbers lie outside 0 to n - 1. Below n = 256 so many steps always suffice; above, the chance that any row needs more is under 10^-16.
WALKS = 17


def permuted(number: str, rows: int, seed: int) -> Column:
    """The place of each row number under the permutation of 0 to `rows` - 1 that belongs to `seed`."""
    high = max(1, math.isqrt(max(rows - 1, 0)) + 1)
    low = max(1, -(-rows // high))
    shift = "pmod(x.{a} + pmod(xxhash64(x.{b}, i, {seed}L), {n}L), {n}L)"
    left, right = shift.format(a="h", b="l", n=high, seed=seed), shift.format(a="l", b="h", n=low, seed=seed)
    once = (
        f"aggregate(sequence(1, {ROUNDS}), struct(cast(NUMBER div {low} AS bigint) AS h, cast(NUMBER % {low} AS bigint) AS l), "
        f"(x, i) -> CASE WHEN i % 2 = 1 THEN struct({left} AS h, x.l AS l) ELSE struct(x.h AS h, {right} AS l) END, x -> x.h * {low}L + x.l)"
    )
    first = once.replace("NUMBER", number)
    again = f"aggregate(sequence(1, {WALKS}), {first}, (at, step) -> CASE WHEN at < {rows}L THEN at ELSE {once.replace('NUMBER', 'at')} END)"
    return F.expr(again)


def numbered(docs: DataFrame, order: list[str], scratch: Scratch) -> DataFrame:
    """`docs` with a `row_number` from 0 in the order of the columns `order`, without a task that sees all rows.

    The input's own row ids come last in the order, so many rows that are equal in `order` still spread over tasks.
    """
    ordered = docs.withColumn("row_number", F.monotonically_increasing_id()).orderBy(*order, "row_number")
    rows = scratch.write(ordered.withColumn("row_number", F.monotonically_increasing_id()), "ordered")
    part, place = F.expr("shiftright(row_number, 33)"), F.expr("row_number & 8589934591")
    sizes = rows.groupBy(part.alias("part")).agg(F.count("*").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base"))
    # one row for each task that wrote rows, so small at any size
    return rows.withColumn("part", part).join(F.broadcast(bases), "part").withColumn("row_number", F.col("base") + place).drop("part", "base")


def shuffle_into_shards(docs: DataFrame, shards: int, order: list[str], seed: int = 1) -> DataFrame:
    """`docs` with row_number, shard (0 to `shards` - 1) and slot (from 0 in each shard, without gaps); shard sizes differ by one at most.

    `order` names the columns that fix the row numbers; rows equal in all of them may swap places, so name enough columns. NULLs come first.
    Input columns called row_number, shard, slot, part or base are dropped. An empty table gives an empty result.
    """
    docs = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("row_number", "shard", "slot", "part", "base")))
    rows = numbered(docs, order, Scratch(docs.sparkSession))
    placed = rows.withColumn("place", permuted("row_number", rows.count(), seed))
    return placed.withColumn("shard", F.expr(f"cast(place % {shards} AS int)")).withColumn("slot", F.expr(f"place div {shards}")).drop("place")
