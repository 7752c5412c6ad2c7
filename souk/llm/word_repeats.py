"""Removal of word sequences that an earlier document already holds.

Every window of `window` consecutive words is an edge of a de Bruijn graph: it leads from its first `window - 1` words
to its last ones. The job finds the edges that occur again, compacts them and checks them against the text:

1. Edges. Each block of documents sends the names of its distinct edges with their first coordinate. A bucket answers
   every later block with the coordinate of the first block's edge, its source.
2. Paths. Along a repeated passage the edges follow each other without a branch, and so do their sources. Such a run is
   compacted into one path: where it starts, how many edges it has, and where its source starts.
3. Verification. The distinct source ranges are joined with the blocks that hold them and the words there are digested.
   Joined back, a path counts only if its own words have the same 128-bit digest and its source's document id is smaller.

Documents are packed into blocks by ascending id, so the first block with an edge has the smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.blocks import bucket_count, bucket_runs, combine, from_planes, pack_blocks, pack_names, to_planes, unpack_names
from souk.llm.scratch import Scratch

# names of edges per byte of text, about one word in six bytes
_EDGES_PER_BYTE = 1 / 6

_EDGES = "bucket bigint, block bigint, names binary, positions binary, firsts binary"
_SOURCES = "block bigint, positions binary, source_blocks binary, source_positions binary, firsts binary"
_PATHS = "block bigint, start int, edges int, source_block bigint, source_start int"
_RANGES = "source_block bigint, source_start int, edges int, source_id bigint, digest binary"
_RESULT = "id bigint, kept binary, n_words bigint, n_removed bigint"


def _words(row: dict) -> tuple[list[bytes], np.ndarray]:
    """All words of a block, and where each document's words end among them."""
    words: list[bytes] = []
    ends, at = [], 0
    for size in row["sizes"]:
        words += row["text"][at : at + size].split()
        at += size
        ends.append(len(words))
    return words, np.array(ends, np.int64)


def _record(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


_EDGES_ARROW = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("names", pa.binary()), ("positions", pa.binary()), ("firsts", pa.binary())])
_SOURCES_ARROW = pa.schema([("block", pa.int64()), ("positions", pa.binary()), ("source_blocks", pa.binary()), ("source_positions", pa.binary()), ("firsts", pa.binary())])
_PATHS_ARROW = pa.schema([("block", pa.int64()), ("start", pa.int32()), ("edges", pa.int32()), ("source_block", pa.int64()), ("source_start", pa.int32())])
_RANGES_ARROW = pa.schema([("source_block", pa.int64()), ("source_start", pa.int32()), ("edges", pa.int32()), ("source_id", pa.int64()), ("digest", pa.binary())])
_RESULT_ARROW = pa.schema([("id", pa.int64()), ("kept", pa.binary()), ("n_words", pa.int64()), ("n_removed", pa.int64())])


def _sources(key: tuple, rows: pa.Table) -> pa.Table:
    """Answer one bucket: each edge that an earlier block sent too gets that block's coordinate."""
    if key[0].as_py() < 0:
        empty = pa.array([b""] * len(rows), pa.binary())
        return pa.table([rows["block"], rows["positions"], empty, empty, rows["firsts"]], schema=_SOURCES_ARROW)
    rows = rows.sort_by("block")
    parts = [(unpack_names(n), from_planes(p, np.uint32)) for n, p in zip(rows["names"].to_pylist(), rows["positions"].to_pylist(), strict=True)]
    sizes = [len(n) for n, _ in parts]
    names, positions = np.concatenate([n for n, _ in parts]), np.concatenate([p for _, p in parts])
    blocks = np.repeat(np.array(rows["block"].to_pylist(), np.int64), sizes)
    order = np.argsort(names, kind="stable")
    again = np.concatenate([[False], names[order][1:] == names[order][:-1]])
    first = np.maximum.accumulate(np.where(again, 0, np.arange(len(order))))
    source = np.empty(len(order), np.int64)
    source[order] = order[first]
    found = []
    for at in np.split(np.arange(len(order)), np.cumsum(sizes)[:-1]):
        own = at[source[at] != at]
        if len(own):
            found.append((int(blocks[own[0]]), to_planes(positions[own]), to_planes(blocks[source[own]]), to_planes(positions[source[own]]), b""))
    return pa.Table.from_batches([_record(found, _SOURCES_ARROW)])


def _paths(key: tuple, rows: pa.Table) -> pa.Table:
    """Compact one block's repeated edges into paths along which the source advances in step."""
    block = key[0].as_py()
    at, source_block, source_at, again, first = [], [], [], [], []
    for row in rows.to_pylist():
        if row["firsts"]:
            again.append(from_planes(row["positions"], np.uint32).astype(np.int64))
            first.append(from_planes(row["firsts"], np.uint32).astype(np.int64))
        else:
            at.append(from_planes(row["positions"], np.uint32).astype(np.int64))
            source_block.append(from_planes(row["source_blocks"], np.int64))
            source_at.append(from_planes(row["source_positions"], np.uint32).astype(np.int64))
    none = [np.empty(0, np.int64)]
    at, source_block, source_at, again, first = (np.concatenate(none + x) for x in (at, source_block, source_at, again, first))
    order = np.argsort(at)
    at, source_block, source_at = at[order], source_block[order], source_at[order]
    # an edge that repeats inside the block takes the source of its first occurrence, or else that occurrence
    found = np.minimum(np.searchsorted(at, first), max(len(at) - 1, 0))
    known = at[found] == first if len(at) else np.zeros(len(first), bool)
    more_block, more_at = np.full(len(first), block), first.copy()
    if len(at):
        more_block[known], more_at[known] = source_block[found][known], source_at[found][known]
    at, source_block, source_at = (np.concatenate(x) for x in ((at, again), (source_block, more_block), (source_at, more_at)))
    order = np.argsort(at)
    at, source_block, source_at = at[order], source_block[order], source_at[order]
    cut = np.concatenate([[True], (np.diff(at) != 1) | (np.diff(source_block) != 0) | (np.diff(source_at) != 1)])[: len(at)]
    starts = np.flatnonzero(cut)
    return pa.table([
        pa.array(np.full(len(starts), block)), pa.array(at[starts].astype(np.int32)),
        pa.array(np.diff(np.append(starts, len(at))).astype(np.int32)), pa.array(source_block[starts]), pa.array(source_at[starts].astype(np.int32)),
    ], schema=_PATHS_ARROW)


def remove_repeated_words(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 13) -> DataFrame:
    """Every document without the words covered by a window of `window` words that also starts in a document of smaller id.

    Words are runs of anything but ASCII white space, compared as they are. Repeats are judged on the input. Returns
    one row per input row: id, kept (the remaining words joined by one blank, UTF-8), n_words, n_removed.

    NULL, empty and blank texts have no words. Rows that share an id don't remove each other's words. A NULL id is
    neither smaller nor larger than another: such rows lose nothing and remove nothing. Other columns are ignored.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession)
    docs = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    ordered = docs.repartitionByRange("id").sortWithinPartitions("id")
    blocks = scratch.write(pack_blocks(ordered, "id", "text"), "blocks", rows_per_group=4)
    buckets = bucket_count(blocks, _EDGES_PER_BYTE)

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, ends = _words(row)
                if len(words) < window:
                    continue
                names = combine(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), window)
                doc = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
                at = np.flatnonzero(doc[: len(names)] == doc[window - 1 :])
                at = at[np.array([i is not None for i in row["ids"]])[doc[at]]]
                order = np.argsort(names[at], kind="stable")
                at = at[order]
                name = names[at]
                again = np.concatenate([[False], name[1:] == name[:-1]])[: len(at)]
                first = at[np.maximum.accumulate(np.where(again, 0, np.arange(len(at))))]
                out = [(-1 - row["block"], row["block"], None, to_planes(at[again].astype(np.uint32)), to_planes(first[again].astype(np.uint32)))] if again.any() else []
                name, at = name[~again], at[~again].astype(np.uint32)
                out += [(b, row["block"], pack_names(name[i:j]), to_planes(at[i:j]), None) for b, i, j in bucket_runs(name, buckets)]
                yield _record(out, _EDGES_ARROW)

    named = blocks.select("block", "ids", "sizes", "text").mapInArrow(edges, _EDGES)
    sources = scratch.write(named.groupBy("bucket").applyInArrow(_sources, _SOURCES), "sources")
    paths = scratch.write(sources.groupBy("block").applyInArrow(_paths, _PATHS), "paths")
    scratch.drop("sources")

    def digest(words: list[bytes], start: int, edges: int) -> bytes:
        return xxhash.xxh3_128_digest(b" ".join(words[start : start + edges + window - 1]))

    def ranges(key: tuple, asked: pa.Table, held: pa.Table) -> pa.Table:
        out = []
        if len(asked):
            for row in held.to_pylist():
                words, ends = _words(row)
                owners = np.searchsorted(ends, asked["source_start"].to_numpy(), side="right")
                for start, edges, owner in zip(asked["source_start"].to_pylist(), asked["edges"].to_pylist(), owners, strict=True):
                    out.append((row["block"], start, edges, row["ids"][owner], digest(words, start, edges)))
        return pa.Table.from_batches([_record(out, _RANGES_ARROW)])

    keys = ["source_block", "source_start", "edges"]
    held = blocks.select("block", "ids", "sizes", "text")
    verified = paths.select(*keys).distinct().groupBy("source_block").cogroup(held.groupBy("block")).applyInArrow(ranges, _RANGES)
    verified = scratch.write(verified, "ranges")
    checks = paths.join(verified, keys).groupBy("block").agg(F.collect_list(F.struct("start", "edges", "source_id", "digest")).alias("paths"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, ends = _words(row)
                gone = np.zeros(len(words), bool)
                for path in row["paths"] or ():
                    start, n = path["start"], path["edges"]
                    owner = row["ids"][int(np.searchsorted(ends, start, side="right"))]
                    if path["source_id"] < owner and path["digest"] == digest(words, start, n):
                        gone[start : start + n + window - 1] = True
                out = []
                for doc, a, b in zip(row["ids"], [0, *ends[:-1].tolist()], ends.tolist(), strict=True):
                    own = gone[a:b]
                    kept = [w for w, g in zip(words[a:b], own.tolist(), strict=True) if not g] if own.any() else words[a:b]
                    out.append((doc, b" ".join(kept), b - a, int(own.sum())))
                yield _record(out, _RESULT_ARROW)

    return held.join(checks, "block", "left").select("ids", "sizes", "text", "paths").mapInArrow(remove, _RESULT)
