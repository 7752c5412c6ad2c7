"""Texts packed into blocks, and the exchange of names between blocks.

Finding repeats means comparing every position of a corpus with every other. One row per position would make the
shuffle many times the size of the text. Here some megabytes of text form one row, a block; a task names all its
positions with numpy, drops those that repeat inside the block, and sends the sorted rest as a few long binary values.
A name thus reaches its bucket at most once per block, however often its text occurs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20
BLOCK_SCHEMA = "block bigint, ids array<bigint>, sizes array<int>, n_bytes bigint, text binary"
# names per bucket: what one task sorts at a time
BUCKET_NAMES = 1 << 20

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_S29, _S32 = np.uint64(29), np.uint64(32)


def pack_blocks(
    docs: DataFrame, id_column: str, text_column: str, block_bytes: int = BLOCK_BYTES,
    then: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] | None = None, schema: str = BLOCK_SCHEMA,
) -> DataFrame:
    """Rows of `BLOCK_SCHEMA` from documents, in the order of each partition's rows; NULL texts count as empty.

    Block numbers depend on how Spark cuts the input, so write the result before using it twice. `then` turns the blocks into rows of
    `schema` in the same Python process; a `mapInArrow` of its own would need a second process for each task.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            start, size = 0, 0
            for i, text in enumerate(texts):
                size += len(text)
                if size >= block_bytes or i == len(texts) - 1:
                    part = texts[start : i + 1]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([number]), pa.array([ids[start : i + 1]], pa.list_(pa.int64())),
                        pa.array([[len(t) for t in part]], pa.list_(pa.int32())), pa.array([size]), pa.array([b"".join(part)]),
                    ], names=["block", "ids", "sizes", "n_bytes", "text"])
                    number, start, size = number + 1, i + 1, 0

    text = F.coalesce(F.col(text_column).cast("binary"), F.lit("").cast("binary"))
    return docs.select(F.col(id_column).cast("bigint"), text).mapInArrow(pack if then is None else lambda batches: then(pack(batches)), schema)


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One 64-bit name for each pair of names; order counts."""
    out = a * _B
    out += b
    out ^= out >> _S32
    out *= _A
    out ^= out >> _S29
    return out


def combine(single: np.ndarray, length: int) -> np.ndarray:
    """Names of all runs of `length` elements from the names of the elements."""
    names, have = single, 1
    while have * 2 <= length:
        names, have = mix(names[:-have] if have else names, names[have:]), have * 2
    return names if have == length else mix(names[: len(single) - length + 1], names[length - have :])


def scatter(values: np.ndarray) -> None:
    """Replace each value by another one, distinct for distinct values, in which every bit depends on all bits."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)


def byte_names(text: np.ndarray, length: int) -> np.ndarray:
    """Names of all strings of `length` bytes (8 or more) in `text`.

    Similar bytes must not meet in `mix` as they are: differences of one part would make up for those of the other.
    """
    if len(text) < length:
        return np.empty(0, np.uint64)
    names, have = np.ndarray((len(text) - 7,), "<u8", text.tobytes(), strides=(1,)).copy(), 8
    scatter(names)
    while have * 2 <= length:
        names, have = mix(names[:-have], names[have:]), have * 2
    return mix(names[: len(text) - length + 1], names[length - have :])


def to_planes(values: np.ndarray) -> bytes:
    """The values' bytes, all first bytes before all second ones: the zeros of small numbers lie together and compress."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes() if len(values) else b""


def from_planes(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def pack_names(names: np.ndarray) -> bytes:
    """Sorted names as differences, which need fewer bytes."""
    return to_planes(np.diff(names, prepend=np.uint64(0)))


def unpack_names(data: bytes) -> np.ndarray:
    return np.cumsum(from_planes(data, np.uint64), dtype=np.uint64)


def pack_positions(positions: np.ndarray) -> bytes:
    """Positions (unsigned, 32-bit) in ascending order as differences."""
    return to_planes(np.diff(np.sort(positions), prepend=np.uint32(0)))


def unpack_positions(data: bytes) -> np.ndarray:
    return np.cumsum(from_planes(data, np.uint32), dtype=np.int64)


def bucket_runs(names: np.ndarray, buckets: int) -> Iterator[tuple[int, int, int]]:
    """(bucket, start, end) for each of `buckets` equal ranges of names that the sorted `names` touch.

    The work depends on the number of names alone: both blocks and buckets grow with the corpus.
    """
    own = names >> _S32
    own *= np.uint64(buckets)
    own >>= _S32
    starts = np.flatnonzero(np.concatenate([np.ones(min(1, len(own)), bool), own[1:] != own[:-1]]))
    return zip(own[starts].tolist(), starts.tolist(), np.append(starts, len(own))[1:].tolist(), strict=True)


def bucket_count(blocks: DataFrame, names_per_byte: float) -> int:
    """Buckets so that each holds about `BUCKET_NAMES` names, at any size of the corpus."""
    total = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    return max(1, int(total * names_per_byte / BUCKET_NAMES))
