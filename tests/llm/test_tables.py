"""URL verdicts, shards and nearest vectors, against plain Python versions."""

import random

from souk.llm.nearest import nearest
from souk.llm.queries import URL_RULES
from souk.llm.sharding import shuffle_into_shards
from souk.llm.url_filter import judge_urls


def expected_verdict(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
    fitting = [(len(h + p), h + p, v) for h, p, v in URL_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fitting, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_verdicts_match_a_check_of_every_rule(spark):
    hosts = ["example.net", "A.Example.NET", "net", "xnet", "example.com", "b.example.com", "anexample.com", "x.org", "org.", "", "u:p@h.net:80", "net.example"]
    urls = [f"{s}://{h}{p}" for s in ("http", "x\ny") for h in hosts for p in ("", "/", "/en/", "/en", "/de/1?q=/fr/", "/fr/x#y", "?a=/en/", "#/", "//en/", "/EN/")]
    urls += [None, "", "no scheme", "://", "a://b://example.net/en/", "http://example.net/" + "a/" * 5000]
    rows = [(i % 50 or None, u, "old") for i, u in enumerate(urls + urls[:20])]
    rules = spark.createDataFrame([*URL_RULES, URL_RULES[0], (None, "/", "block")], "host string, path string, verdict string")
    pages = spark.createDataFrame(rows, "page_id long, url string, Verdict string").repartition(3)
    found = judge_urls(pages, rules).collect()
    assert len(found) == len(rows)
    assert all((r["host"], r["path"], r["rule"], r["verdict"]) == expected_verdict(r["url"]) for r in found)
    assert {r["verdict"] for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_many_rules_with_false_positives_of_the_filter(spark):
    rules = spark.range(20_000).selectExpr("concat('h', id * 2, '.example') AS host", "'/' AS path", "'block' AS verdict")
    pages = spark.range(20_000).selectExpr("id", "concat('http://a.h', id, '.example/x') AS url")
    for broadcast_bytes in (1 << 26, 0):
        found = judge_urls(pages, rules, broadcast_bytes=broadcast_bytes)
        assert found.count() == 20_000
        assert found.where("(verdict = 'block') <> (id % 2 = 0)").count() == 0


def test_shards_are_even_gapless_and_reproducible(spark):
    for n in (0, 1, 2, 3, 7, 41, 255, 1000):
        rows = [(None if i % 10 == 0 else i // 2, i, "x") for i in range(n)]
        df = spark.createDataFrame(rows, "doc_id long, size int, slot string").repartition(5)
        found = shuffle_into_shards(df, 4, ["doc_id", "size"], seed=7).collect()
        assert sorted(r["row_number"] for r in found) == list(range(n))
        slots = [sorted(r["slot"] for r in found if r["shard"] == s) for s in range(4)]
        assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1 and sum(map(len, slots)) == n
        again = shuffle_into_shards(df.repartition(2), 4, ["doc_id", "size"], seed=7).collect()
        assert sorted(found, key=repr) == sorted(again, key=repr)
    in_order = [r["slot"] * 4 + r["shard"] for r in sorted(found, key=lambda r: r["row_number"])]
    assert sum(a < b for a, b in zip(in_order, in_order[1:], strict=False)) in range(440, 560)


def test_nearest_match_all_scores(spark):
    random.seed(2)
    rows = [(i, [random.randint(-900, 900) >> random.choice([0, 0, 6]) for _ in range(20)], "x") for i in range(700)]
    rows += [(1000 + i, rows[i][1], "x") for i in range(40)] + [(2000, None, "x"), (2001, [1, None], "x"), (None, rows[0][1], "x"), (2002, [], "x"), (2100, [1, 2], "x"), (2101, [3, 4], "x")]
    # a queried id on three rows, two of them equal, and a repeated neighbour
    rows += [(300, rows[300][1], "x"), (300, rows[7][1], "x"), (8, rows[8][1], "x")]
    df = spark.createDataFrame(rows, "id long, vector array<long>, score string").repartition(4)
    found = nearest(df, df.where("id % 100 = 0"), k=10).collect()
    expected = []
    usable = [(i, v) for i, v, _ in rows if i is not None and v and None not in v]
    for place, (q, wanted) in enumerate(usable):
        if q % 100 == 0:
            others = usable[:place] + usable[place + 1 :]
            scores = sorted((-sum(a * b for a, b in zip(wanted, v, strict=True)), i) for i, v in others if len(v) == len(wanted))
            expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:10], 1)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert nearest(df.limit(0), df, k=3).count() == 0
