"""Fingerprints of whole documents that stay close when a text is edited, and the search for close ones.

A SimHash fingerprint has 256 bits. The terms of a text, its words and pairs of neighbouring words, vote on each: a term's hash says for
every bit whether it votes for or against, and frequent terms have more weight, though less than in proportion. Texts with many terms in
common agree in many bits; unrelated ones agree in about half.

To find all fingerprints within a radius of r bits, each is cut into r + 1 blocks. At most r blocks can differ, so one is equal. There is
one table per block, which has that block in front; fingerprints that meet in a table are compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.scratch import Scratch

BITS = 256
WORDS = [f"bits_{i}" for i in range(BITS // 64)]
# terms whose votes are held at a time
TERMS_AT_ONCE = 1 << 14

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_STEPS = np.arange(1, len(WORDS) + 1, dtype=np.uint64) * _A

_EDITED = "edited_sha256 string, edited array<bigint>, near_edited double, near_next double"
_NEIGHBOURS = f"part int, edge string, id bigint, n_chars bigint, fingerprint array<bigint>, {_EDITED}, text string"


def _scrambled(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(30)) * _B
    return values ^ values >> np.uint64(31)


def fingerprint(text: str) -> np.ndarray:
    """The fingerprint as four 64-bit numbers; zero for a text without words. A-Z are lower-cased, ASCII white space separates words."""
    words = text.encode().lower().split()
    if not words:
        return np.zeros(len(WORDS), np.int64)
    single = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    terms, counts = np.unique(np.concatenate([single, _scrambled(single[:-1] * _A + single[1:])]), return_counts=True)
    weights = 1 + np.log(counts.astype(np.float32))
    votes = np.zeros(BITS)
    for start in range(0, len(terms), TERMS_AT_ONCE):
        part = _scrambled(terms[start : start + TERMS_AT_ONCE, None] + _STEPS)
        # in one thread; a matrix product would start one per core in every task
        votes += np.einsum("i,ij->j", weights[start : start + TERMS_AT_ONCE], np.unpackbits(part.view(np.uint8), axis=1))
    return np.packbits(votes * 2 > weights.sum(dtype=np.float64)).view(np.int64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of equal bits."""
    return 1 - int(np.bitwise_count((a ^ b).view(np.uint64)).sum()) / BITS


def _edited(text: str, own: np.ndarray, other: str, next_one: np.ndarray) -> tuple[str, list[int], float, float]:
    """The text whose second half gave way to the start of `other`: its digest and fingerprint, and how near the text is to it and to `other`."""
    changed = text[: len(text) - len(text) // 2] + other[: len(text) // 2]
    found = own if changed == text else fingerprint(changed)
    return hashlib.sha256(changed.encode()).hexdigest(), found.tolist(), likeness(own, found), likeness(own, next_one)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def compare_with_edits(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How well fingerprints tell a half-edited text from another one, for every document.

    The edit puts the start of the next document, by descending id, in place of a text's last floor(n / 2) characters; the last document is
    followed by the first. Columns: id, n_chars, fingerprint, edited_sha256, edited (its fingerprint), near_edited and near_next (the share
    of bits that the edited text's and the next document's fingerprints have in common with the document's own).

    Fingerprints are arrays of four whole numbers. NULL texts are empty, with fingerprint zero. NULL ids come last, and rows with one id
    are ordered by a hash of their texts. A single document follows itself. Other columns are ignored; an empty table gives an empty result.
    """
    columns = [("part", pa.int32()), ("edge", pa.string()), ("id", pa.int64()), ("n_chars", pa.int64()), ("fingerprint", pa.list_(pa.int64()))]
    edited = [("edited_sha256", pa.string()), ("edited", pa.list_(pa.int64())), ("near_edited", pa.float64()), ("near_next", pa.float64())]
    neighbours, results = pa.schema([*columns, *edited, ("text", pa.string())]), pa.schema([*columns[2:], *edited])

    def pair_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each row with the one after it. A task's first and last row also meet rows of other tasks, so they are passed on with their texts."""
        part, last = TaskContext.get().partitionId(), None
        for batch in batches:
            out = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py()
                row = (doc, text, fingerprint(text))
                if last is None:
                    out.append((part, "first", doc, len(text), row[2].tolist(), None, None, None, None, text))
                else:
                    out.append((part, None, last[0], len(last[1]), last[2].tolist(), *_edited(*last[1:], *row[1:]), None))
                last = row
                if len(out) == 1000:
                    yield _batch(out, neighbours)
                    out = []
            if out:
                yield _batch(out, neighbours)
        if last:
            yield _batch([(part, "last", last[0], len(last[1]), last[2].tolist(), None, None, None, None, last[1])], neighbours)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                found = _edited(r["text"], np.array(r["fingerprint"]), r["next_text"], np.array(r["next_fingerprint"]))
                yield _batch([(r["id"], r["n_chars"], r["fingerprint"], *found)], results)

    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    order = [F.col("id").desc_nulls_last(), F.xxhash64("text")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    paired = Scratch(docs.sparkSession).write(ordered.mapInArrow(pair_up, _NEIGHBOURS), "neighbours")
    # one row for each task that saw documents
    firsts = paired.where("edge = 'first'").select("part", F.col("text").alias("next_text"), F.col("fingerprint").alias("next_fingerprint"))
    ring = paired.where("edge = 'first'").select("part").withColumns({
        "following": F.lead("part").over(Window.orderBy("part")), "start": F.min("part").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)),
    }).select("part", F.coalesce("following", "start").alias("following"))
    lasts = paired.where("edge = 'last'").join(ring, "part").select("id", "n_chars", "fingerprint", "text", F.col("following").alias("part"))
    edges = lasts.join(firsts, "part").drop("part").mapInArrow(meet, f"id bigint, n_chars bigint, fingerprint array<bigint>, {_EDITED}")
    return paired.where("edge IS NULL").select(edges.columns).union(edges)


def within_radius(fingerprints: DataFrame, queries: DataFrame, radius: int = 7) -> DataFrame:
    """(query, fingerprint, distance): for each distinct fingerprint of `queries` all distinct ones of `fingerprints` that differ in at most `radius` bits.

    Both tables have a column `fingerprint`. The query itself is found too if it is in the table. `radius` + 1 must divide 256, into blocks of 64 bits at most.
    """
    width = BITS // (radius + 1)
    if width * (radius + 1) != BITS or width > 64:
        raise ValueError("radius must be 3, 7, 15, 31 or so on")
    mask = (1 << width) - 1 if width < 64 else -1

    def tables(df: DataFrame, name: str) -> DataFrame:
        blocks = f"transform(sequence(0, {radius}), i -> shiftright(fingerprint[cast(i * {width} div 64 AS int)], cast(i * {width} % 64 AS int)) & {mask}L)"
        distinct = df.select("fingerprint").where("fingerprint IS NOT NULL").distinct()
        return distinct.select(F.col("fingerprint").alias(name), F.posexplode(F.expr(blocks)).alias("number", "block"))

    distance = " + ".join(f"bit_count(query[{i}] ^ fingerprint[{i}])" for i in range(len(WORDS)))
    met = tables(queries, "query").join(tables(fingerprints, "fingerprint"), ["number", "block"])
    return met.select("query", "fingerprint", F.expr(distance).alias("distance")).where(F.col("distance") <= radius).distinct()


def near_counts(documents: DataFrame, queries: DataFrame, radius: int = 7) -> DataFrame:
    """(fingerprint, n_near): for each distinct fingerprint of `queries` how many rows of `documents` lie within `radius` bits of it."""
    sizes = documents.groupBy("fingerprint").agg(F.count("*").alias("size"))
    found = within_radius(sizes, queries, radius).join(sizes, "fingerprint")
    return found.groupBy(F.col("query").alias("fingerprint")).agg(F.sum("size").alias("n_near"))


def as_text(column: str) -> Column:
    """A fingerprint as 64 hexadecimal digits."""
    return F.lower(F.array_join(F.transform(column, lambda x: F.lpad(F.hex(x), 16, "0")), ""))
