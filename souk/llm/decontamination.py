"""Passages of evaluation items found in training documents, by winnowing.

Of every `window - GRAM + 1` consecutive hashes of `GRAM` words the smallest is a fingerprint. Two texts that share `window` words share
these hashes too and pick the same one, so no shared window is missed, though only two hashes in seven are kept. Documents and items
are joined on fingerprints. Each hit is extended: all windows around it are compared, by 128-bit digests of their words, with the
windows of the items. Items with fewer words than a window count as one window of their own length; for those lengths every hash is a fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.llm.blocks import combine, pack_blocks
from souk.llm.scratch import Scratch

GRAM = 5
# letters A-Z to lower case; every other ASCII character but digits and letters separates words
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))

_MARKED = "block bigint, ids array<bigint>, sizes array<int>, ends array<int>, names array<bigint>, places array<int>, text binary"
_WINDOWS = "block bigint, start int, words int, digest binary"
_RESULT = "id bigint, n_words bigint, n_hit bigint, items array<string>"


def split_words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


def has_words(text_column: str, least: int) -> Column:
    """Whether a text has at least `least` of the words that passages are compared by."""
    words = F.split(F.col(text_column), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    return F.size(F.filter(words, lambda w: w != "")) >= least


def _digest(words: list[bytes]) -> bytes:
    return xxhash.xxh3_128_digest(b" ".join(words))


def select_fingerprints(words: list[bytes], ends: np.ndarray, window: int, short: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Names and first words of the chosen word sequences in texts that end at `ends` among `words`."""
    single = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    gram, names, places = min(GRAM, window), [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    if len(words) >= window:
        grams = combine(single, gram)
        starts = np.flatnonzero(text[: len(words) - window + 1] == text[window - 1 :])
        smallest = sliding_window_view(grams, window - gram + 1).argmin(axis=1)
        picked = np.zeros(len(grams), bool)
        picked[starts + smallest[starts]] = True
        chosen = np.flatnonzero(picked)
        names.append(grams[chosen])
        places.append(chosen)
    for length in short:
        if len(words) >= length:
            starts = np.flatnonzero(text[: len(words) - length + 1] == text[length - 1 :])
            names.append(combine(single, length)[starts])
            places.append(starts)
    return np.concatenate(names), np.concatenate(places)


def _item_tables(items: DataFrame, id_column: str, text_column: str, window: int) -> tuple[DataFrame, list[int]]:
    """(name, digest, item) rows for the items' fingerprints and windows, and the lengths of items shorter than a window."""

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = {len(split_words(x)) for x in batch.column(0).to_pylist()}
            yield pa.RecordBatch.from_arrays([pa.array(sorted(n for n in sizes if 0 < n < window), pa.int32())], names=["words"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = split_words(text)
                if words:
                    length = min(window, len(words))
                    names, _ = select_fingerprints(words, np.array([len(words)]), window, [length] if length < window else [])
                    rows += [(int(n), None, None) for n in np.unique(names).astype(np.int64)]
                    rows += [(None, d, item) for d in {_digest(words[i : i + length]) for i in range(len(words) - length + 1)}]
            columns = list(zip(*rows, strict=True)) or [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.binary(), pa.string()), strict=True)], names=["name", "digest", "item"])

    known = items.where(F.col(text_column).isNotNull()).select(F.col(id_column).cast("string").alias("item"), F.col(text_column).cast("binary").alias("text"))
    short = [r[0] for r in known.select("text").mapInArrow(lengths, "words int").distinct().orderBy("words").collect()]
    return known.mapInArrow(index, "name bigint, digest binary, item string"), short


def find_contamination(
    docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    item_id_column: str = "item_id", item_text_column: str = "text", window: int = 10,
) -> DataFrame:
    """(id, n_words, n_hit, items) of every document: its words, those inside any window of an item, and the items found.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. `items` are ids as text in binary order.
    NULL texts have no words, NULL item ids match but aren't listed, repeated items and documents each count. Without items nothing is hit.
    """
    scratch = Scratch(docs.sparkSession)
    known, short = _item_tables(items, item_id_column, item_text_column, window)
    known = scratch.write(known, "items")

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words: list[bytes] = []
                ends, at = [], 0
                for size in row["sizes"]:
                    words += split_words(row["text"][at : at + size])
                    at += size
                    ends.append(len(words))
                names, places = select_fingerprints(words, np.array(ends), window, short)
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["block"]]), pa.array([row["ids"]], pa.list_(pa.int64())), pa.array([row["sizes"]], pa.list_(pa.int32())),
                    pa.array([ends], pa.list_(pa.int32())), pa.ListArray.from_arrays([0, len(names)], pa.array(names.astype(np.int64))),
                    pa.ListArray.from_arrays([0, len(places)], pa.array(places.astype(np.int32))), pa.array([row["text"]]),
                ], names=["block", "ids", "sizes", "ends", "names", "places", "text"])

    blocks = scratch.write(pack_blocks(docs, id_column, text_column, then=mark, schema=_MARKED), "blocks", rows_per_group=4)
    fingerprints = blocks.select("block", F.explode(F.arrays_zip("names", "places")).alias("f")).select("block", "f.names", "f.places")
    wanted = known.where("name IS NOT NULL").select(F.col("name").alias("names")).distinct()
    hits = fingerprints.join(wanted, "names").groupBy("block").agg(F.collect_list("places").alias("hits"))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                hit, ends, sizes, out = np.unique(row["hits"]), np.array(row["ends"]), np.cumsum(row["sizes"]), []
                owners = np.searchsorted(ends, hit, side="right")
                for owner in np.unique(owners).tolist():
                    words = split_words(row["text"][sizes[owner] - row["sizes"][owner] : sizes[owner]])
                    first = int(ends[owner]) - len(words)
                    places = hit[owners == owner] - first
                    around = np.unique(places[:, None] - np.arange(window - min(GRAM, window) + 1))
                    spans = [(i, window) for i in around.tolist() if 0 <= i <= len(words) - window]
                    spans += [(i, n) for n in short for i in places.tolist() if i <= len(words) - n]
                    out += [(row["block"], first + i, n, _digest(words[i : i + n])) for i, n in spans]
                columns = list(zip(*out, strict=True)) or [()] * 4
                kinds = (pa.int64(), pa.int32(), pa.int32(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["block", "start", "words", "digest"])

    windows = blocks.select("block", "sizes", "ends", "text").join(hits, "block").mapInArrow(extend, _WINDOWS)
    owners = known.where("digest IS NOT NULL").groupBy("digest").agg(F.collect_set("item").alias("items"))
    found = windows.join(owners, "digest").groupBy("block").agg(F.collect_list(F.struct("start", "words", "items")).alias("found"))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.array(row["ends"])
                hit, items_of = np.zeros(int(ends[-1]), bool), [set() for _ in ends]
                for x in row["found"] or ():
                    hit[x["start"] : x["start"] + x["words"]] = True
                    items_of[int(np.searchsorted(ends, x["start"], side="right"))].update(x["items"])
                total = np.concatenate([[0], np.cumsum(hit)])
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["ids"], pa.int64()), pa.array(ends - starts, pa.int64()), pa.array(total[ends] - total[starts], pa.int64()),
                    pa.array([sorted(x, key=str.encode) for x in items_of], pa.list_(pa.string())),
                ], names=["id", "n_words", "n_hit", "items"])

    return blocks.select("block", "ids", "ends").join(found, "block", "left").select("ids", "ends", "found").mapInArrow(report, _RESULT)
