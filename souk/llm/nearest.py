"""Exact search for the vectors with the largest inner products, with bounds from segment statistics.

Cut into segments, two vectors have an inner product of at most the sum over segments of n * (mean * mean + deviation * deviation), by the
inequality of Cauchy and Schwarz. That is the same as a lower bound on their distance, and it costs two numbers a segment. Few long
segments are tried first, then many short ones for what is left; only candidates whose bound still reaches the k-th best score are
computed exactly.

The stated queries meet all rows in cells. A cell holds a few blocks of candidates and a few of queries, whatever the tables' size;
the number of cells grows instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.scratch import Scratch

QUERY_ROWS, CANDIDATE_ROWS = 512, 8192
# blocks of each kind in a cell
CELL_QUERIES, CELL_CANDIDATES = 16, 2
# segments per vector, coarse to fine
COARSE, FINE = 4, 16

_BLOCK = "number bigint, dims int, ids binary, vectors binary"


def _pack(vectors: DataFrame, rows: int) -> DataFrame:
    """Vectors (id, vector) in blocks of one dimension and at most `rows` rows."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[int, list[int]]]] = {}
        numbers = count(TaskContext.get().partitionId() << 32)

        def block(dims: int, part: list[tuple[int, list[int]]]) -> pa.RecordBatch:
            ids, values = (np.array(x, np.int64).tobytes() for x in zip(*part, strict=True))
            return pa.RecordBatch.from_arrays(
                [pa.array([next(numbers)]), pa.array([dims], pa.int32()), pa.array([ids]), pa.array([values])], names=["number", "dims", "ids", "vectors"])

        for batch in batches:
            for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                part = waiting.setdefault(len(row[1]), [])
                part.append(row)
                if len(part) == rows:
                    yield block(len(row[1]), waiting.pop(len(row[1])))
        for dims, part in waiting.items():
            yield block(dims, part)

    return vectors.mapInArrow(pack, _BLOCK)


def _statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Per vector the mean and deviation of each segment, weighted so that their inner product is the bound."""
    parts = np.array_split(vectors.astype(np.float64), min(segments, vectors.shape[1]), axis=1)
    return np.concatenate([np.stack([p.mean(axis=1), p.std(axis=1)], axis=1) * np.sqrt(p.shape[1]) for p in parts], axis=1)


def _reaches(bounds: np.ndarray, least: int) -> np.ndarray:
    """Whether each bound is at least `least`, with room for rounding."""
    return bounds + np.abs(bounds) * 1e-9 + 1 >= least


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple[int, int, int, int, bool]]:
    """(place of the query, its id, id, score, own) of each query's `k` best vectors in the block, ties to smaller ids; `own` marks rows equal to the query."""
    bounds = _statistics(queries, COARSE) @ _statistics(vectors, COARSE).T
    fine_queries, fine = _statistics(queries, FINE), _statistics(vectors, FINE)
    out = []
    for i, (query_id, query) in enumerate(zip(query_ids.tolist(), queries, strict=True)):
        left = np.arange(len(ids))
        if len(left) > k:
            tried = np.argpartition(-bounds[i], k - 1)[:k]
            least = (vectors[tried] @ query).min()
            left = left[_reaches(bounds[i], least)]
            left = left[_reaches(fine[left] @ fine_queries[i], least)]
        scores, same = vectors[left] @ query, ids[left] == query_id
        same[same] = (vectors[left[same]] == query).all(axis=1)
        order = np.lexsort((~same, ids[left], -scores))[:k]
        out += [(i, query_id, int(ids[left[j]]), int(scores[j]), bool(same[j])) for j in order]
    return out


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "id", vector_column: str = "vector") -> DataFrame:
    """(query_id, rank, id, score): for each row of `queries` the `k` rows of `vectors` with the highest inner products.

    Both tables hold a whole-number id and an array of whole numbers. Ties go to the smaller id, and a query with fewer than `k` candidates gets all of them.
    The query's own row is no candidate: one row with its id and vector is left out. Repeated ids are other rows; each row of `queries` gets its own ranks. Rows with a NULL id, vector or component and empty vectors take no part; vectors of different
    dimensions aren't compared. Other columns are ignored.
    """
    scratch = Scratch(vectors.sparkSession)

    def clean(df: DataFrame) -> DataFrame:
        named = df.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<bigint>").alias("vector"))
        return named.where("id IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)")

    asked = scratch.write(_pack(clean(queries), QUERY_ROWS), "queries", rows_per_group=4)
    held = scratch.write(_pack(clean(vectors), CANDIDATE_ROWS), "vectors", rows_per_group=4)
    # each candidate meets each query in just one cell
    rows, columns = (-(-blocks.count() // size) or 1 for blocks, size in ((held, CELL_CANDIDATES), (asked, CELL_QUERIES)))
    held = held.withColumns({"row": F.expr(f"pmod(xxhash64(number), {rows})"), "column": F.explode(F.sequence(F.lit(0), F.lit(columns - 1)))})
    asked = asked.withColumns({"column": F.expr(f"cast(pmod(xxhash64(number), {columns}) AS int)"), "row": F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(rows - 1).cast("bigint")))})

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        for block in candidates.select(["dims", "ids", "vectors"]).to_pylist() if len(queries) else ():
            ids, vectors = (np.frombuffer(block[c], np.int64) for c in ("ids", "vectors"))
            for asking in queries.select(["number", "ids", "vectors"]).to_pylist():
                query_ids, wanted = (np.frombuffer(asking[c], np.int64) for c in ("ids", "vectors"))
                # one more than asked for, since the query itself can be among them
                best = best_in_block(query_ids, wanted.reshape(len(query_ids), -1), ids, vectors.reshape(len(ids), -1), k + 1)
                found += [(asking["number"], *row) for row in best]
        columns = list(zip(*found, strict=True)) or [()] * 6
        kinds = [pa.int64()] * 5 + [pa.bool_()]
        return pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names=["number", "place", "query_id", "id", "score", "own"])

    cell = ["dims", "row", "column"]
    best = asked.groupBy(*cell).cogroup(held.groupBy(*cell)).applyInArrow(search, "number bigint, place bigint, query_id bigint, id bigint, score bigint, own boolean")
    order = Window.partitionBy("number", "place").orderBy(F.desc("score"), "id", F.desc("own"))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k + 1)
    seen = ranked.withColumn("seen", F.sum(F.col("own").cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    others = seen.where("NOT (own AND seen = 1)").withColumn("rank", F.expr("cast(rank - least(seen, 1) AS int)"))
    return others.where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
