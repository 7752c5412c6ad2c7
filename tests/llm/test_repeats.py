"""Repeated bytes and words, against plain Python versions that look at every position."""

import random
from collections import Counter

import numpy as np
import pytest

from souk.llm.blocks import bucket_runs, from_planes, pack_names, to_planes, unpack_names
from souk.llm.byte_repeats import COVERS, remove_repeated_bytes
from souk.llm.word_repeats import remove_repeated_words

SCHEMA = "doc_id long, text string, n_bytes string, block int"


def plain(rows):
    return sorted((tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in rows), key=repr)


def expected_bytes(docs, length):
    texts = [(text or "").encode() for _, text in docs]
    starts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for (doc, _), text in zip(docs, texts, strict=True):
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if starts[text[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc, bytes(b for b, g in zip(text, gone, strict=True) if not g), len(text), sum(gone), spans))
    return plain(out)


def expected_words(docs, window):
    texts, first = [(doc, (text or "").encode().split()) for doc, text in docs], {}
    for doc, words in texts:
        for i in range(len(words) - window + 1 if doc is not None else 0):
            key = tuple(words[i : i + window])
            first[key] = min(first.get(key, doc), doc)
    out = []
    for doc, words in texts:
        gone = [False] * len(words)
        for i in range(len(words) - window + 1 if doc is not None else 0):
            if first[tuple(words[i : i + window])] < doc:
                gone[i : i + window] = [True] * window
        out.append((doc, b" ".join(w for w, g in zip(words, gone, strict=True) if not g), len(words), sum(gone)))
    return plain(out)


def frame(spark, docs, parts=6):
    return spark.createDataFrame([(d, t, "x", 1) for d, t in docs], SCHEMA).repartition(parts)


@pytest.mark.parametrize("length", [16, 23, 41])
def test_repeated_bytes_match_a_scan_of_all_positions(spark, length):
    random.seed(length)
    passages = ["".join(random.choices("abcdé", k=60)) for _ in range(6)]
    docs = [(None, passages[0] * 2), (3, None), (4, ""), (5, "a" * 90), (5, passages[1]), (5, passages[1])]
    for i in range(10, 160):
        parts = (random.choice(passages)[random.randint(0, 30) : random.randint(30, 60)] for _ in range(random.randint(0, 5)))
        docs.append((i, "".join(p + "".join(random.choices("xyz ñ", k=random.randint(0, 9))) for p in parts)))
    found = remove_repeated_bytes(frame(spark, docs), length=length).collect()
    assert plain(found) == expected_bytes(docs, length)


@pytest.mark.parametrize("window", [2, 5, 13])
def test_repeated_words_match_a_scan_of_all_windows(spark, window):
    random.seed(window)
    docs = [(None, "a b c " * 9), (3, None), (4, " \t\n"), (5, "a b " * 20), (5, "c a " * 20), (5, "c a " * 20)]
    docs += [(i, random.choice([" ", "\n\t ", "  "]).join(random.choices(["a", "b", "ç\u00a0d"], k=random.randint(0, 40)))) for i in range(10, 120)]
    docs += [(200 + i, docs[10 + i][1]) for i in range(20)]
    found = remove_repeated_words(frame(spark, docs), window=window).collect()
    assert plain(found) == expected_words(docs, window)


def test_one_very_long_text_and_many_copies(spark):
    long = " ".join(str(i * i) for i in range(40_000))
    docs = [(0, long), (1, "no copy of anything else here"), *((i, long[:900]) for i in range(2, 60))]
    whole = {r["id"]: r for r in remove_repeated_bytes(frame(spark, docs), length=200).collect()}
    assert whole[0]["n_removed"] == 900 and whole[1]["n_removed"] == 0 and whole[59]["kept"] == b""
    words = {r["id"]: r["n_removed"] for r in remove_repeated_words(frame(spark, docs), window=13).collect()}
    assert words[0] == words[1] == 0 and all(words[i] > 100 for i in range(2, 60))


def test_similar_strings_are_told_apart(spark):
    # different starts whose bytes, multiplied and added up unscattered, come to the same number
    rest = "".join(chr(97 + i * i % 26) for i in range(184))
    docs = [(1, "%Yv1S{Z$f$O{k7k9" + rest), (2, "dC,AJ+G%9_r#+11n" + rest)]
    assert [r["n_removed"] for r in remove_repeated_bytes(frame(spark, docs), length=200).collect()] == [0, 0]


def test_empty_tables(spark):
    assert remove_repeated_bytes(frame(spark, [], 1)).count() == 0
    assert remove_repeated_words(frame(spark, [], 1)).count() == 0


def test_covers_hold_every_difference():
    for modulus, cover in COVERS.items():
        assert {(a - b) % modulus for a in cover for b in cover} == set(range(modulus))


def test_packed_names_come_back():
    import numpy as np

    names = np.sort(np.random.default_rng(1).integers(0, 2**64, 1000, np.uint64))
    assert (unpack_names(pack_names(names)) == names).all()
    assert (from_planes(to_planes(names.astype(np.uint32)), np.uint32) == names.astype(np.uint32)).all()
    assert len(unpack_names(pack_names(names[:0]))) == 0


@pytest.mark.parametrize("buckets", [1, 3, 1000, 900_000])
def test_each_name_lies_in_the_range_of_its_bucket(buckets):
    names = np.sort(np.concatenate([np.random.default_rng(7).integers(0, 2**64, 5000, np.uint64), np.array([0, 2**64 - 1], np.uint64)]))
    found = [(b, int(name)) for b, i, j in bucket_runs(names, buckets) for name in names[i:j]]
    assert found == [((int(name) >> 32) * buckets >> 32, int(name)) for name in names] and found[-1][0] == buckets - 1
    assert list(bucket_runs(names[:0], buckets)) == []
