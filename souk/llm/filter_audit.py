"""How filters of a corpus interact: what each removes in every order, and what it removes in vain.

Applying five filters in all 120 orders would mean hundreds of passes. A document needs one number instead: the truth table of which of
the 32 subsets of filters it survives, one bit each. Counting each bit over all documents gives the survivors of every subset, and
every figure of every order is a difference of such counts. The bits of many words are counted together: carry-save adders turn three
words into one of sums and one of carries, so a few words are left to be taken apart.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.llm.scratch import Scratch

SUBSETS = 32

BLANKS = r"[\x20\x09-\x0D]+"


def survival_words(filters: int) -> np.ndarray:
    """For each set of failed filters, as bits, the word whose bit s is 1 if no filter of subset s is among them."""
    subsets = np.arange(1 << filters, dtype=np.uint32)
    return ((subsets[:, None] & subsets == 0) << subsets).sum(axis=1, dtype=np.uint32)


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set, from bit 0."""
    counts, weight = np.zeros(SUBSETS, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            n = len(words) // 3
            a, b, c = words[:n], words[n : 2 * n], words[2 * n : 3 * n]
            half = a ^ b
            carries.append(a & b | half & c)
            words = np.concatenate([half ^ c, words[3 * n :]])
        counts += weight * (words[:, None] >> np.arange(SUBSETS, dtype=np.uint32) & 1).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def subset_survivors(failures: DataFrame, filters: Sequence[str], part_column: str, label_columns: Sequence[str]) -> DataFrame:
    """(part, subset, n, and a count for each label): the documents of a part that pass all filters of a subset, one bit per filter.

    `failures` has a boolean for each filter and label; NULL counts as false. A NULL part is an empty string.
    """
    names, table = ["n", *label_columns], survival_words(len(filters))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = pc.dictionary_encode(batch.column(0))
            own, words = parts.indices.to_numpy(), table[batch.column(1).to_numpy()]
            chosen = [np.ones(len(words), bool), *(batch.column(i).to_numpy(zero_copy_only=False) for i in range(2, batch.num_columns))]
            for code, part in enumerate(parts.dictionary.to_pylist()):
                counts = [pa.array(positional_counts(words[(own == code) & label])[: len(table)]) for label in chosen]
                yield pa.RecordBatch.from_arrays([pa.array([part] * len(table)), pa.array(range(len(table)), pa.int32()), *counts], names=["part", "subset", *names])

    bits = " + ".join(f"int(coalesce(`{name}`, false)) * {1 << i}" for i, name in enumerate(filters))
    labels = [F.coalesce(F.col(f"`{c}`"), F.lit(False)) for c in label_columns]
    rows = failures.select(F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"), F.expr(bits).alias("failed"), *labels)
    schema = "part string, subset int, " + ", ".join(f"`{c}` bigint" for c in names)
    return rows.mapInArrow(count, schema).groupBy("part", "subset").agg(*(F.sum(f"`{c}`").alias(c) for c in names))


def filter_interactions(failures: DataFrame, filters: Sequence[str], part_column: str, label_columns: Sequence[str] = ()) -> DataFrame:
    """One row per part, order of the filters (their names joined) and step (from 1), about the filter that this step applies.

    kept: documents left after the step; removed: those that it removes; redundant: those that it would remove but an earlier step did;
    unique_fails: those that fail this filter alone; `<label>_lost`: removed documents with that label; shapley: what the filter removes
    summed over all orders. Up to five filters. An empty table gives an empty result; repeated rows count each time.
    """
    if not 0 < len(filters) <= 5:
        raise ValueError("one to five filters")
    orders, every = list(permutations(range(len(filters)))), (1 << len(filters)) - 1
    steps = np.array([(f, sum(1 << x for x in order[:i])) for order in orders for i, f in enumerate(order)])
    applied, before = steps.T
    after = before | 1 << applied
    names = ["".join(filters[f] for f in order) for order in orders for _ in order]
    lost = [f"{c}_lost" for c in label_columns]
    columns = ["kept", "removed", "redundant", "unique_fails", *lost, "shapley"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                survivors = np.array([list(s.values()) for s in sorted(row["survivors"], key=lambda s: s["subset"])], np.int64)[:, 1:]
                gone = survivors[before] - survivors[after]
                removed, n = gone[:, 0], survivors[:, 0]
                alone = n[every ^ 1 << applied] - n[every]
                shapley = np.bincount(applied, removed).astype(np.int64)[applied]
                values = [n[after], removed, n[0] - n[1 << applied] - removed, alone, *gone[:, 1:].T, shapley]
                place = pa.array(np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(orders)))
                yield pa.RecordBatch.from_arrays([pa.array([row["part"]] * len(names)), pa.array(names), place, *map(pa.array, values)], names=["part", "filter_order", "step", *columns])

    counted = subset_survivors(failures, filters, part_column, label_columns)
    whole = counted.groupBy("part").agg(F.collect_list(F.struct("subset", "n", *(f"`{c}`" for c in label_columns))).alias("survivors"))
    return whole.mapInArrow(report, "part string, filter_order string, step int, " + ", ".join(f"`{c}` bigint" for c in columns))


def text_failures(text: Column, least_words: int = 50, distinct_percent: int = 65, capital_percent: int = 5, marks: str = "#$%&*|") -> dict[str, Column]:
    """Whether a text fails each of four filters: A too few words, B too few distinct words, C too many capitals A-Z, D a mark of junk.

    Words are runs of anything but ASCII white space. An empty text fails A only.
    """
    words = F.array_remove(F.split(text, BLANKS), "")
    return {
        "A": F.size(words) < least_words,
        "B": 100 * F.size(F.array_distinct(words)) < distinct_percent * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > capital_percent * F.length(text),
        "D": F.length(F.translate(text, marks, "")) < F.length(text),
    }


def audit_filters(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", part_column: str = "source") -> DataFrame:
    """`filter_interactions` of the filters A to D of `text_failures` and E: a document with a smaller id has the same text.

    `labels` (doc_id, quality, toxic) covers some documents; the result counts lost documents of good quality and toxic ones. NULL texts are
    empty. A NULL id is never a copy and has no label; of rows with one id and one text none is a copy of the other. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(part_column).cast("string").alias("part"), text.alias("text"))
    failures = rows.select("id", "part", F.sha2("text", 256).alias("digest"), *(failed.alias(name) for name, failed in text_failures(F.col("text")).items()))
    failures = Scratch(docs.sparkSession).write(failures, "failures")
    # joined on digest and id, so the rows of a text with very many copies spread over tasks
    first = failures.where("id IS NOT NULL").groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    known = labels.groupBy(F.col("doc_id").cast("bigint").alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = failures.join(first, ["digest", "id"], "left").join(known, "id", "left").withColumn("E", F.expr("id IS NOT NULL AND first IS NULL"))
    return filter_interactions(marked, "ABCDE", "part", ["good", "toxic"])
