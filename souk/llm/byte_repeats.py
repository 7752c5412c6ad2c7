"""Removal of byte strings that occur more than once in a corpus.

A suffix array would order all suffixes of the corpus and show each long repeat as a long common prefix of neighbours.
Its blockwise construction never holds all suffixes at once: a difference cover picks a sparse sample of positions,
the sample is ranked first, and suffixes are then sorted one bucket at a time, the sample's ranks deciding long ties.
The same steps run here as Spark jobs, with two changes that equality allows where an order isn't needed:

1. Positions whose offset modulo v lies in the difference cover form the sample. For any two equal strings of `length`
   bytes some sample position stands at the same place, within the first v bytes, of both. Equal samples of
   `length - v + 1` bytes share a rank; a rank that only one position has rules out all ties there.
2. Only suffixes that start at most v - 1 bytes before a sample of shared rank can tie for `length` bytes. Those alone
   are sorted, a range of buckets at a time, by a 96-bit name of their first `length` bytes, and equal neighbours are repeats.

Names stand for strings. Among n sorted suffixes a wrong match is expected n^2 / 2^97 times: far below one up to 10^14
of them. The memory of a task is bounded by the size of a block or a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.blocks import (
    bucket_count, bucket_runs, byte_names, from_planes, mix, pack_blocks, pack_names, pack_positions, to_planes, unpack_names, unpack_positions,
)
from souk.llm.scratch import Scratch

# perfect difference sets by modulus: each difference modulo the key is a difference of two members
COVERS = {
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    31: (0, 1, 3, 8, 12, 18),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
    133: (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109),
}
# ranges of buckets that are sorted one after the other; bounds the disk a shuffle takes
BUCKET_RANGES = 3

_SLICES = "bucket bigint, block bigint, names binary, checks binary, positions binary"
_HITS = "block bigint, positions binary"
_REGIONS = "block bigint, n_bytes bigint, starts binary, counts binary, text binary"
_RESULT = "id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint"


def _cover(length: int) -> tuple[int, tuple[int, ...]]:
    if length < 16:
        raise ValueError("length must be at least 16 bytes")
    modulus = max(v for v in COVERS if v <= length * 2 / 3)
    return modulus, COVERS[modulus]


def _ends(sizes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """End of the document that holds each position."""
    ends = np.cumsum(sizes)
    return ends[np.searchsorted(ends, at, side="right")]


def _order(names: np.ndarray, checks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A sorting order, and whether each element in it equals the one before."""
    order = np.argsort(names, kind="stable")
    same = names[order][1:] == names[order][:-1]
    if len(checks) and (same & (checks[order][1:] != checks[order][:-1])).any():
        order = np.lexsort((checks, names))
        same = names[order][1:] == names[order][:-1]
    if len(checks):
        same &= checks[order][1:] == checks[order][:-1]
    return order, np.concatenate([np.zeros(min(1, len(names)), bool), same])


def _slices(block: int, names: np.ndarray, checks: np.ndarray, positions: np.ndarray, buckets: int) -> pa.RecordBatch:
    """What a block sends: each name once, by bucket; positions repeated inside the block are known hits, sent apart."""
    order, same = _order(names, checks)
    names, checks, positions = names[order], checks[order] if len(checks) else checks, positions[order].astype(np.uint32)
    repeated = same | np.append(same[1:], False)[: len(same)]
    rows = [(-1 - block, block, None, None, pack_positions(positions[repeated]))] if repeated.any() else []
    names, checks, positions = names[~same], checks[~same] if len(checks) else checks, positions[~same]
    rows += [
        (b, block, pack_names(names[i:j]), to_planes(checks[i:j]), to_planes(positions[i:j]))
        for b, i, j in bucket_runs(names, buckets)
    ]
    columns = list(zip(*rows, strict=True)) or [()] * 5
    kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["bucket", "block", "names", "checks", "positions"])


def _repeated(key: tuple, rows: pa.Table) -> pa.Table:
    """Sort one bucket; a position whose name another block sent too is a hit."""
    if key[0].as_py() < 0:
        return rows.select(["block", "positions"])
    names = [unpack_names(x) for x in rows["names"].to_pylist()]
    checks = [from_planes(x, np.uint32) for x in rows["checks"].to_pylist()]
    ends = np.cumsum([len(x) for x in names])
    order, same = _order(np.concatenate(names), np.concatenate(checks))
    hit = np.zeros(len(order), bool)
    hit[order] = same | np.append(same[1:], False)
    found = [
        (block, pack_positions(from_planes(positions, np.uint32)[own]))
        for block, positions, own in zip(rows["block"].to_pylist(), rows["positions"].to_pylist(), np.split(hit, ends[:-1]), strict=True)
        if own.any()
    ]
    return pa.table([pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.binary())], names=["block", "positions"])


def _by_block(hits: DataFrame) -> DataFrame:
    return hits.groupBy("block").agg(F.collect_list("positions").alias("positions"))


def remove_repeated_bytes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 200) -> DataFrame:
    """Every document without the bytes that lie in a string of `length` bytes which also starts anywhere else.

    Texts are taken as UTF-8; matches never cross documents, may overlap and may lie in one document. Repeats are
    judged on the input, so all copies go, the first included. Returns one row per input row: id, kept (the remaining
    bytes joined, which may cut a character), n_bytes, n_removed, n_spans (maximal runs removed).

    NULL and empty texts give zeros and an empty `kept`; NULL and repeated ids are kept as they are; an empty table gives
    an empty result. Other columns are ignored.
    """
    modulus, cover = _cover(length)
    sample = length - modulus + 1
    scratch = Scratch(docs.sparkSession)
    blocks = scratch.write(pack_blocks(docs, id_column, text_column), "blocks", rows_per_group=4)

    def name_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                names = byte_names(np.frombuffer(row["text"], np.uint8), sample)
                at = (np.arange(0, len(names), modulus)[:, None] + np.array(cover)).ravel()
                at = at[at < len(names)]
                at = at[at + sample <= _ends(row["sizes"], at)]
                yield _slices(row["block"], names[at], np.empty(0, np.uint32), at, sample_buckets)

    sample_buckets = bucket_count(blocks, len(cover) / modulus)
    ranked = blocks.select("block", "sizes", "text").mapInArrow(name_samples, _SLICES)
    shared = scratch.write(ranked.groupBy("bucket").applyInArrow(_repeated, _HITS), "samples")

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text, at = np.frombuffer(row["text"], np.uint8), np.concatenate([unpack_positions(x) for x in row["positions"]])
                edge = np.zeros(len(text) + 1, np.int32)
                np.add.at(edge, np.maximum(at - modulus + 1, 0), 1)
                np.add.at(edge, at + 1, -1)
                possible = np.cumsum(edge[:-1]) > 0
                for end, size in zip(np.cumsum(row["sizes"]), row["sizes"], strict=True):
                    possible[max(end - length + 1, end - size) : end] = False
                flips = np.flatnonzero(np.diff(np.concatenate([[False], possible, [False]]).astype(np.int8)))
                starts, counts = flips[::2], flips[1::2] - flips[::2]
                if len(starts):
                    parts = b"".join(row["text"][a : a + n + length - 1] for a, n in zip(starts, counts, strict=True))
                    yield pa.RecordBatch.from_arrays([
                        pa.array([row["block"]]), pa.array([int(counts.sum())]), pa.array([to_planes(starts.astype(np.uint32))]),
                        pa.array([to_planes(counts.astype(np.uint32))]), pa.array([parts]),
                    ], names=["block", "n_bytes", "starts", "counts", "text"])

    near = blocks.select("block", "sizes", "text").join(_by_block(shared), "block").mapInArrow(candidates, _REGIONS)
    regions = scratch.write(near, "regions", rows_per_group=4)
    scratch.drop("samples")
    buckets = BUCKET_RANGES * bucket_count(regions, 1 / BUCKET_RANGES)

    def name_suffixes(part: int):
        low, high = (np.uint64((part + k) * (1 << 64) // BUCKET_RANGES - k) for k in (0, 1))

        def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    starts, counts = (from_planes(row[k], np.uint32).astype(np.int64) for k in ("starts", "counts"))
                    sizes = counts + length - 1
                    half = byte_names(np.frombuffer(row["text"], np.uint8), (length + 1) // 2)
                    first, middle, last = (half[i : len(half) - length // 2 + i] for i in (0, length // 4, length // 2))
                    names = mix(first, last)
                    own = (names >= low) & (names <= high)
                    for end in np.cumsum(sizes):
                        own[end - length + 1 : end] = False
                    at = np.flatnonzero(own)
                    checks = (mix(mix(last[at], middle[at]), first[at]) >> np.uint64(32)).astype(np.uint32)
                    yield _slices(row["block"], names[at], checks, at + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)[at], buckets)

        return named

    for part in range(BUCKET_RANGES):
        suffixes = regions.select("block", "starts", "counts", "text").mapInArrow(name_suffixes(part), _SLICES)
        scratch.write(suffixes.groupBy("bucket").applyInArrow(_repeated, _HITS), f"repeats/part={part}")
    repeats = docs.sparkSession.read.schema(_HITS).parquet(*(f"{scratch.root}/repeats/part={p}" for p in range(BUCKET_RANGES)))
    scratch.drop("regions")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text, starts = np.frombuffer(row["text"], np.uint8), np.zeros(len(row["text"]) + length, bool)
                for part in row["positions"] or ():
                    starts[length + unpack_positions(part)] = True
                # a byte goes if one of the strings that would cover it starts at most length - 1 bytes earlier
                seen = np.cumsum(starts, dtype=np.int32)
                gone = seen[length:] > seen[:-length]
                ends = np.cumsum(row["sizes"])
                out = []
                for doc, end, size in zip(row["ids"], ends, row["sizes"], strict=True):
                    own = gone[end - size : end]
                    removed = int(own.sum())
                    kept = text[end - size : end][~own].tobytes() if removed else row["text"][end - size : end]
                    out.append((doc, kept, size, removed, int(own[:1].sum() + (own[1:] & ~own[:-1]).sum()) if removed else 0))
                kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names=["id", "kept", "n_bytes", "n_removed", "n_spans"])

    return blocks.join(_by_block(repeats), "block", "left").select("ids", "sizes", "text", "positions").mapInArrow(remove, _RESULT)
