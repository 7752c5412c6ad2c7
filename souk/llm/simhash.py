"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has 64 bits, each the majority of that bit over the hashes of a document's word shingles. Comparing all
pairs is out of the question, and cutting fingerprints into a few blocks gives buckets that grow too fast. Covering masks
are structured so that no pair is missed: each bit position gets a vector of radius + 1 bits other than zero, and there is one mask
for each such vector v, keeping the positions whose vector has an odd number of bits in common with v. Up to `radius`
differing positions are that many linear equations in radius + 1 unknowns, so some v leaves them all out, and in that
mask's table the two fingerprints collide.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.components import connected_components
from souk.llm.scratch import Scratch

HASH_SEED = 42
# buckets with more fingerprints are divided by a second family of masks before anything is compared
BUCKET_FINGERPRINTS = 4096
# seeds of the two families; any two masks, one of each, together keep at least 46 of 64 bits
FAMILY_SEEDS = (1, 15)


def covering_masks(radius: int, seed: int, bits: int = 64) -> list[int]:
    """2^(radius + 1) - 1 masks; any `radius` bit positions are all outside of at least one of them."""
    vectors = [1 + i % (2 ** (radius + 1) - 1) for i in range(bits)]
    random.Random(seed).shuffle(vectors)
    return [sum(1 << i for i, own in enumerate(vectors) if (own & v).bit_count() % 2) for v in range(1, 2 ** (radius + 1))]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of one text, as a signed 64-bit number."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8", n)
    counts = np.zeros(64, np.int64)
    for part in np.array_split(hashes, n // 65536 + 1):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """(id, fingerprint) of every row; NULL and blank texts have fingerprint zero."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(x or b"", shingle_words) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], names=["id", "fingerprint"])

    return docs.select(F.col(id_column).cast("bigint"), F.col(text_column).cast("binary")).mapInArrow(compute, "id bigint, fingerprint bigint")


def _near(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join exactly those values which steps of at most `radius` bits connect: one less than values in a group."""
    left, links = np.array(sorted(values), np.int64), []
    while len(left) > 1:
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            near = np.bitwise_count((left ^ reached.pop()).view(np.uint64)) <= radius
            if near.any():
                found, left = left[near], left[~near]
                reached += found.tolist()
                links += [(int(root), int(x)) for x in found]
    return links


def fingerprint_links(distinct: DataFrame, radius: int, scratch: Scratch) -> DataFrame:
    """(a, b) links that connect all of the distinct fingerprints within `radius` bits of each other, directly or in steps.

    A bucket is compared by one task. Its size is bounded: where more than `BUCKET_FINGERPRINTS` collide, the same bucket is
    hashed again with a second family of masks. The guarantee holds for the second family too, and two masks
    together fix at least 46 bits, so at most 2^18 different fingerprints can agree in them.
    """

    def tables(value: str, masks: list[int], seen: str = "0L") -> str:
        cells = ", ".join(f"struct({i} AS number, {value} & ({seen} | {_signed(m)}L) AS bits)" for i, m in enumerate(masks))
        return f"inline(array({cells}))".replace("-9223372036854775808L", "(-9223372036854775807L - 1L)")

    first, second = (covering_masks(radius, seed) for seed in FAMILY_SEEDS)
    hashed = distinct.selectExpr("fingerprint", tables("fingerprint", first))
    sizes = hashed.groupBy("number", "bits").agg(F.count("*").alias("size")).where("size > 1")
    shared = scratch.write(hashed.join(sizes, ["number", "bits"]), "buckets")
    chosen = "element_at(array(" + ", ".join(f"{_signed(m)}L" for m in first) + "), number + 1)"
    large = shared.where(F.col("size") > BUCKET_FINGERPRINTS).selectExpr("number AS outer_number", "fingerprint", tables("fingerprint", second, chosen))
    buckets = shared.where(F.col("size") <= BUCKET_FINGERPRINTS).selectExpr("-1 AS outer_number", "number", "bits", "fingerprint")
    buckets = buckets.union(large.select("outer_number", "number", "bits", "fingerprint"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = list({link for values in batch.column(0).to_pylist() for link in _near(values, radius)})
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

    lists = buckets.groupBy("outer_number", "number", "bits").agg(F.collect_list("fingerprint").alias("values")).where("size(values) > 1")
    return lists.select("values").mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """(id, fingerprint, component_id) of every document: documents whose fingerprints differ in at most `radius` bits are
    linked, and component_id is the smallest id that links reach.

    Letters A-Z are lower-cased, words are runs of anything but ASCII white space, and repeated shingles count each time. A text of
    fewer words is one shingle. NULL, empty and blank texts have fingerprint zero and are linked like others. A NULL id
    keeps its row and never names a component unless it has no other member. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession)
    marked = scratch.write(fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    first = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    roots = connected_components(fingerprint_links(first.select("fingerprint"), radius, scratch), scratch)
    scratch.drop("buckets")
    rooted = first.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    rooted = scratch.write(rooted, "rooted")
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select("id", "fingerprint", "component_id")
