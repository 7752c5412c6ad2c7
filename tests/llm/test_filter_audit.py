"""Interactions of filters, against a version that applies them one after the other."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np

from souk.llm.filter_audit import audit_filters, filter_interactions, positional_counts


def fails(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text), "D": any(c in "#$%&*|" for c in text),
    }


def expected(docs, labels):
    rows = []
    for doc, text, part in docs:
        copy = doc is not None and any(i is not None and i < doc and (t or "") == (text or "") for i, t, _ in docs)
        mine = [x for x in labels if x[0] == doc and doc is not None]
        rows.append((part or "", fails(text or "") | {"E": copy}, any(x[1] == 1 for x in mine), any(x[2] == 1 for x in mine)))
    out, totals = [], Counter()
    for part in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone, left = [r for r in left if r[1][name]], [r for r in left if not r[1][name]]
                failing = [r for r in own if r[1][name]]
                totals[part, name] += len(gone)
                out.append([part, "".join(order), step, len(left), len(gone), len(failing) - len(gone), sum(sum(r[1].values()) == 1 for r in failing), sum(r[2] for r in gone), sum(r[3] for r in gone)])
    return sorted((*row, totals[row[0], row[1][row[2] - 1]]) for row in out)


def test_figures_of_all_orders_match_filters_applied_in_turn(spark):
    random.seed(4)
    docs = [(None, "x", None), (None, "x", "a"), (1, None, "a"), (2, "", ""), (3, "  \t", None), (5, "same", "b"), (5, "same", "b"), (6, "same", "a")]
    for i in range(10, 250):
        kinds = random.choice([["w%d" % n for n in range(400)], ["a", "b", "é c d"], ["Big", "Words", *map(str, range(90))]])
        docs.append((i, " ".join(random.choices(kinds, k=random.choice([5, 49, 50, 51, 120]))) + random.choice(["", "", "#", "\n|"]), random.choice("ab")))
    docs += [(i + 500, docs[i][1], random.choice("ab")) for i in range(8, 60)] + [(900, "long " * 200_000, "a")]
    labels = [(i, random.choice([0, 1, None]), random.choice([0, 1])) for i in range(0, 700, 2)] + [(10, 1, 1), (None, 1, 1)]
    df = spark.createDataFrame([(*d, True) for d in docs], "doc_id long, text string, source string, good boolean").repartition(5)
    found = audit_filters(df, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert sorted(map(tuple, found.collect())) == expected(docs, labels)
    assert audit_filters(df.limit(0), spark.createDataFrame(labels[:1], "doc_id long, quality int, toxic int")).count() == 0


def test_two_filters_and_no_labels(spark):
    df = spark.createDataFrame([(True, True, 1), (True, None, 1), (False, False, 1)], "x boolean, y boolean, source int")
    found = {tuple(r) for r in filter_interactions(df, ["x", "y"], "source").collect()}
    assert found == {("1", "xy", 1, 1, 2, 0, 1, 3), ("1", "xy", 2, 1, 0, 1, 0, 1), ("1", "yx", 1, 2, 1, 0, 0, 1), ("1", "yx", 2, 1, 1, 1, 1, 3)}


def test_bits_are_counted_at_every_length():
    for n in (0, 1, 2, 3, 4, 26, 1000):
        words = np.random.default_rng(n).integers(0, 2**32, n, np.uint32)
        assert positional_counts(words).tolist() == [int((words >> i & 1).sum()) for i in range(32)]
