"""SimHash groups, against all pairs."""

import random
from itertools import combinations

import xxhash

from souk.llm import simhash
from souk.llm.components import connected_components
from souk.llm.scratch import Scratch


def groups(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def expected_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_masks_leave_out_any_three_positions():
    for seed in simhash.FAMILY_SEEDS:
        masks = simhash.covering_masks(3, seed)
        assert all(any(not m & (1 << a | 1 << b | 1 << c) for m in masks) for a, b, c in combinations(range(64), 3))
    first, second = (simhash.covering_masks(3, seed) for seed in simhash.FAMILY_SEEDS)
    assert min((a | b).bit_count() for a in first for b in second) >= 46


def test_groups_match_all_pairs(spark):
    random.seed(4)
    words = ["Alpha", "beta", "gamma", "delta", "é", "zeta", "eta"]
    docs = [(900, None), (901, ""), (902, " \n"), (903, "One"), (904, "one  WORD"), (None, "alpha beta gamma delta")]
    for i in range(60):
        text = random.choices(words, k=random.randint(1, 200))
        docs.append((i, " ".join(text)))
        for copy in range(random.randint(0, 3)):
            text = list(text)
            text[random.randrange(len(text))] = "edited"
            docs.append((1000 + 10 * i + copy, "\n".join(text)))
    prints = {t: expected_fingerprint(t) for _, t in docs}
    distinct = sorted(set(prints.values()))
    root = groups(distinct, ((a, b) for a, b in combinations(distinct, 2) if (a ^ b).bit_count() <= 3))
    smallest = {}
    for doc, text in docs:
        if doc is not None:
            smallest[root[prints[text]]] = min(doc, smallest.get(root[prints[text]], doc))
    expected = {(doc, prints[text], smallest.get(root[prints[text]])) for doc, text in docs}
    df = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, fingerprint int").repartition(5)
    found = {(r["id"], r["fingerprint"] % 2**64, r["component_id"]) for r in simhash.near_duplicates(df).collect()}
    assert found == expected and len(set(smallest.values())) < len(docs)
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def test_a_crowded_bucket_is_divided_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_FINGERPRINTS", 8)
    random.seed(9)
    values = {0}
    while len(values) < 400:
        values.add(random.choice(list(values)) ^ (1 << random.randrange(64)) ^ (1 << random.randrange(64)))
    values |= {random.getrandbits(64) for _ in range(200)}
    signed = spark.createDataFrame([(v - (v >> 63 << 64),) for v in values], "fingerprint long")
    links = [(a % 2**64, b % 2**64) for a, b in simhash.fingerprint_links(signed, 3, Scratch(spark)).collect()]
    assert all(a in values and b in values for a, b in links)
    assert groups(values, links) == groups(values, ((a, b) for a, b in combinations(sorted(values), 2) if (a ^ b).bit_count() <= 3))


def test_all_64_bits_count_as_distance():
    for n, places in ((2, range(64)), (3, range(64)), (4, range(40, 64))):
        for bits in combinations(places, n):
            value = sum(1 << b for b in bits)
            assert len(simhash._near([0, value - (value >> 63 << 64)], 3)) == (n <= 3), bits


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(50)] + [(7, 7), (205, 203), (203, 204), (205, 204)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long"), Scratch(spark)).collect()}
    nodes = {n for link in links for n in link}
    assert {n: found.get(n, n) for n in nodes} == groups(nodes, links)
