"""Fingerprints of documents, against versions without blocks and tables."""

import hashlib
import random

import numpy as np
import pytest

from souk.llm.fingerprints import compare_with_edits, fingerprint, likeness, near_counts, within_radius


def test_edits_take_the_next_document_whatever_the_partitions(spark):
    random.seed(3)
    docs = [(i, " ".join(random.choices("one two three four fivé six 7".split(), k=random.randint(0, 60)))) for i in range(120)] + [(200, None), (201, "a"), (202, "ß" * 5000)]
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, edited string").repartition(7)
    found = {r["id"]: r for r in compare_with_edits(df).collect()}
    ordered = sorted(((d, t or "") for d, t in docs), reverse=True)
    assert len(found) == len(docs)
    for (doc, text), (_, other) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        changed, r = text[: len(text) - len(text) // 2] + other[: len(text) // 2], found[doc]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
        assert r["fingerprint"] == fingerprint(text).tolist() and r["edited"] == fingerprint(changed).tolist()
        assert (r["near_edited"], r["near_next"]) == (likeness(fingerprint(text), fingerprint(changed)), likeness(fingerprint(text), fingerprint(other)))


def test_odd_rows(spark):
    df = spark.createDataFrame([(None, "a b"), (None, None), (1, "x y"), (1, "x y"), (1, "")], "doc_id long, text string")
    found = compare_with_edits(df).collect()
    assert sorted((r["id"] or 0, r["n_chars"]) for r in found) == [(0, 0), (0, 3), (1, 0), (1, 3), (1, 3)]
    assert compare_with_edits(df.limit(0)).count() == 0
    single = compare_with_edits(df.where("text = 'a b'")).first()
    assert single["edited_sha256"] == hashlib.sha256(b"a a").hexdigest() and single["near_next"] == 1


def test_edited_texts_are_nearer_than_other_documents(spark, data_dir):
    found = compare_with_edits(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("n_chars > 200"))
    assert found.where("near_edited > near_next").count() > 0.98 * found.count()


@pytest.mark.parametrize("radius", [3, 7])
def test_tables_find_all_fingerprints_within_the_radius(spark, radius):
    rng = np.random.default_rng(radius)
    rows = [rng.integers(-(2**63), 2**63, 4) for _ in range(40)]
    for row in list(rows):
        for flips in (0, 1, radius, radius + 1, 12):
            bits = np.unpackbits(row.view(np.uint8))
            bits[rng.choice(256, flips, replace=False)] ^= 1
            rows.append(np.packbits(bits).view(np.int64))
    df = spark.createDataFrame([(r.tolist(),) for r in rows] + [(None,)], "fingerprint array<long>")
    asked = df.limit(60)
    expected = {(tuple(a), tuple(b), d) for a in map(np.ndarray.tolist, rows[:60]) for b in map(np.ndarray.tolist, rows) if (d := round(256 * (1 - likeness(np.array(a), np.array(b))))) <= radius}
    assert {(tuple(r[0]), tuple(r[1]), r[2]) for r in within_radius(df, asked, radius).collect()} == expected
    counts = {tuple(r[0]): r[1] for r in near_counts(df, asked, radius).collect()}
    assert counts == {a: sum(256 * (1 - likeness(np.array(a), b)) <= radius for b in rows) for a in {x[0] for x in expected}}
