"""Verdicts on URLs by a list of hosts and paths, with a blocked Bloom filter before an exact join.

Listed entries are canonical URLs such as "example.com/ads/": a host and the start of a path. A URL can match many entries, one for
each parent domain and path start, but nearly all URLs match none. The Bloom filter drops those lookups on the spot. Its bits
lie in 64-bit blocks and each entry sets four bits of one block, so a test is one lookup. What passes is joined with the list
itself, which removes false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# a broadcast filter never has more blocks: 16 MB. A longer list makes it pass more, which the exact join removes.
MAX_BLOCKS = 1 << 20
ENTRIES_PER_BLOCK = 4
# lists up to this size go to every task whole; a longer one is shuffled, with each entry in SPREAD places so that one which many URLs match is shared
BROADCAST_BYTES = 64 << 20
SPREAD = 16

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z lower-cased; empty if there is no ://."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ? or #."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(entry: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(entry), F.lit(blocks)).alias("block")


def _bits(entry: str) -> Column:
    return F.expr(" | ".join(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64({entry}, 'bits'), {6 * i}) & 63 AS int))" for i in range(4))).alias("bits")


def judge_urls(pages: DataFrame, listed: DataFrame, url_column: str = "url", default: str = "allow", broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """`pages` with host, path, rule and verdict.

    `listed` has host, path and verdict. An entry fits its host and all subdomains if the URL's path starts with the entry's; the
    longest fitting entry decides, at equal length the one with the longer host. URLs that no entry fits get `default` and a NULL rule, as do
    NULL and malformed URLs. Columns of `pages` that have one of the four new names are replaced; repeated entries and rows do no harm.
    """
    entries = listed.where("host IS NOT NULL AND path IS NOT NULL").select(
        F.concat("host", "path").alias("entry"), F.length("host").alias("host_length"), F.length("path").alias("path_length"), F.col("verdict").alias("entry_verdict"),
        F.size(F.split("host", r"\.")).alias("labels"),
    ).dropDuplicates(["entry"])
    # numbers that tell which parts of a URL to look up: no more path lengths than the longest listed path has characters
    shape = entries.agg(
        F.count("*").alias("entries"), F.max("labels").alias("labels"), F.sort_array(F.collect_set("path_length")).alias("lengths"),
        F.sum(F.octet_length("entry") + 64).alias("bytes"),
    ).first()
    blocks = min(MAX_BLOCKS, max(1, shape["entries"] // ENTRIES_PER_BLOCK))
    bloom = entries.select(_block("entry", blocks), _bits("entry")).groupBy("block").agg(F.bit_or("bits").alias("word"))

    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    parsed = pages.select(*(F.col(f"`{c}`") for c in kept), url_host(F.col(url_column)).alias("host"), url_path(F.col(url_column)).alias("path"))
    labels, lengths = shape["labels"] or 0, ", ".join(map(str, shape["lengths"])) or "0"
    lookups = parsed.select("host", "path").distinct().withColumn("parts", F.split("host", r"\.")).selectExpr(
        "host", "path",
        f"explode(transform(sequence(1, least(size(parts), {max(labels, 1)})), n -> array_join(slice(parts, -n, n), '.'))) AS domain",
    ).selectExpr("host", "path", f"explode(transform(filter(array({lengths}), n -> n <= length(path)), n -> concat(domain, left(path, n)))) AS entry")
    possible = lookups.select("host", "path", "entry", _block("entry", blocks), _bits("entry")).join(F.broadcast(bloom), "block").where("word & bits = bits")
    if (shape["bytes"] or 0) <= broadcast_bytes:
        fitting = possible.join(F.broadcast(entries), "entry")
    else:
        spread = entries.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
        place = F.pmod(F.xxhash64("host", "path"), F.lit(SPREAD)).cast("int")
        fitting = possible.withColumn("place", place).join(spread.hint("shuffle_hash"), ["entry", "place"])
    rules = fitting.groupBy("host", "path").agg(F.max(F.struct(F.length("entry"), "host_length", F.col("entry").alias("rule"), F.col("entry_verdict").alias("verdict"))).alias("best"))
    judged = parsed.join(rules, ["host", "path"], "left")
    return judged.select(*(F.col(f"`{c}`") for c in kept), "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
