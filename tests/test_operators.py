"""Generic operators: surrogate keys, profiles, orphans, top-k, clustered layout, file profile."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from souk.operators.keys import key_bucket, with_surrogate_key
from souk.operators.profile import beside, column_inventory, duplicate_values, with_total, key_profile, labelled_counts, null_profile, orphan_count
from souk.operators.ranking import top_k
from souk.operators.storage import file_profile, input_fingerprint, write_clustered


def test_surrogate_key_is_dense_and_follows_bucket_then_key(spark):
    rows = [(f"k{i:05d}", i % 7) for i in range(3000)] + [(None, 1)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(13)
    keyed = with_surrogate_key(df, "sk", ["k"]).withColumn("b", key_bucket(["k"])).orderBy("sk").collect()
    assert [r["sk"] for r in keyed] == list(range(1, 3002))
    order = [(r["b"], "" if r["k"] is None else r["k"]) for r in keyed]
    assert order == sorted(order)


def test_surrogate_key_groups_take_consecutive_ranges(spark):
    rows = [(f"t{i}", 0) for i in range(50)] + [(f"u{i}", 1) for i in range(20)]
    df = spark.createDataFrame(rows, "k string, g int")
    keyed = with_surrogate_key(df, "sk", ["k"], group_first=["g"]).collect()
    assert sorted(r["sk"] for r in keyed if r["g"] == 0) == list(range(1, 51))
    assert sorted(r["sk"] for r in keyed if r["g"] == 1) == list(range(51, 71))


def test_surrogate_key_is_stable_across_runs_and_partitionings(spark):
    rows = [(f"{i * 7919 % 5003:05d}", "x" if i % 2 else "y") for i in range(2000)]
    a = with_surrogate_key(spark.createDataFrame(rows, "k string, v string").repartition(3), "sk", ["k"])
    b = with_surrogate_key(spark.createDataFrame(list(reversed(rows)), "k string, v string").repartition(11), "sk", ["k"])
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_surrogate_key_repeated_business_keys_get_distinct_keys(spark):
    df = spark.createDataFrame([("a", 2), ("a", 1), ("b", 1), ("a", 1)], "k string, v int")
    got = sorted((r["sk"], r["k"], r["v"]) for r in with_surrogate_key(df, "sk", ["k"]).collect())
    assert [g[0] for g in got] == [1, 2, 3, 4]
    a_rows = [g for g in got if g[1] == "a"]
    assert [g[2] for g in a_rows] == [1, 1, 2]  # within one business key, ties follow the other columns


def test_labelled_counts_and_null_profile(spark):
    df = spark.createDataFrame([(1, None), (None, "x"), (-1, "y")], "a int, b string")
    got = {r[0]: r[1] for r in labelled_counts(df, [("neg", F.col("a") < 0), ("null_a", F.col("a").isNull())]).collect()}
    assert got == {"neg": 1, "null_a": 1}
    prof = {r["column_name"]: (r["total_rows"], r["null_rows"], str(r["null_pct"])) for r in null_profile(df, "t").collect()}
    assert prof == {"a": (3, 1, "33.33"), "b": (3, 1, "33.33")}


def test_key_profile_ignores_rows_with_null_key_parts(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", None), ("b", 2)], "x string, y int")
    r = key_profile(df, "k", ["x", "y"]).first()
    assert (r["total_rows"], r["distinct_keys"], r["duplicate_excess_rows"]) == (4, 2, 2)


def test_duplicate_values_lists_repeated_keys(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "k string")
    assert [(r["key_value"], r["row_count"]) for r in duplicate_values(df, "t.k", "k").collect()] == [("a", 2)]


def test_orphans_count_null_and_repeated_children(spark):
    child = spark.createDataFrame([("a",), ("z",), ("z",), (None,)], "k string")
    parent = spark.createDataFrame([("a",), ("a",)], "k string")
    assert orphan_count("c", child, parent, "k", "k").first()["orphan_rows"] == 3
    assert orphan_count("c", child, parent, "k", "k", null_is_orphan=False).first()["orphan_rows"] == 2


def test_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", None), ("d", 1)], "k string, v int")
    got = [r["k"] for r in top_k(df, 3, [F.col("v").desc_nulls_last(), F.col("k")]).collect()]
    assert got == ["a", "b", "d"]


def test_clustered_write_round_trips_and_narrows_files(spark, scratch):
    rows = [(i, (i * 37) % 500 if i % 50 else None) for i in range(5000)]
    df = spark.createDataFrame(rows, "id long, key long").repartition(7)
    back = write_clustered(df, f"{scratch}/clustered", ["key"], max_records_per_file=1000)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    ranges = back.groupBy(F.col("_metadata.file_path")).agg(F.min("key").alias("lo"), F.max("key").alias("hi")).collect()
    assert len(ranges) >= 2
    spans = [(r["hi"] - r["lo"]) for r in ranges if r["lo"] is not None]
    assert max(spans) < 500  # no file spans the whole key range


def test_file_profile(spark, scratch):
    spark.range(100).write.parquet(f"{scratch}/t")
    r = file_profile(spark, f"{scratch}/t", "t").first()
    assert r["row_count"] == 100 and r["file_count"] == len(glob.glob(f"{scratch}/t/*.parquet"))


def test_fingerprint_changes_with_the_files(spark, scratch):
    spark.range(100).write.parquet(f"{scratch}/t")
    before = input_fingerprint(spark, f"{scratch}/t")
    assert before and before == input_fingerprint(spark, f"{scratch}/t")
    spark.range(1).write.mode("append").parquet(f"{scratch}/t")
    assert input_fingerprint(spark, f"{scratch}/t") != before


def test_column_inventory_lists_schema_and_non_null_rows(spark):
    df = spark.createDataFrame([(1, "a", None), (None, "b", 2.5), (3, None, None)], "k int, s string, x double")
    got = sorted(tuple(r) for r in column_inventory(df, "t").collect())
    assert got == [
        ("t", 1, "k", "int", True, 2), ("t", 2, "s", "string", True, 2), ("t", 3, "x", "double", True, 1),
    ]


def test_column_inventory_handles_awkward_column_names(spark):
    df = spark.createDataFrame([(1, 2)], "`it's` int, `a b` int")
    got = sorted((r["column_name"], r["non_null_rows"]) for r in column_inventory(df, "odd").collect())
    assert got == [("a b", 1), ("it's", 1)]


def test_beside_places_global_aggregates_in_one_row(spark):
    a = spark.createDataFrame([(1,), (2,), (None,)], "v int").agg(F.sum("v").alias("s"), F.count(F.lit(1)).alias("n"))
    b = spark.createDataFrame([], "w int").agg(F.count(F.lit(1)).alias("empty_rows"))
    c = spark.createDataFrame([("x",)], "t string").agg(F.max("t").alias("m"))
    assert [tuple(r) for r in beside(a, b, c).collect()] == [(3, 3, 0, "x")]


def test_with_total_attaches_the_column_sum_to_every_row(spark):
    df = spark.createDataFrame([("a", 2), ("b", 3), ("c", None)], "k string, v int").repartition(3)
    got = sorted(tuple(r) for r in with_total(df, "v", "t").collect())
    assert got == [("a", 2, 5), ("b", 3, 5), ("c", None, 5)]
    assert with_total(df.where("v > 100"), "v", "t").count() == 0

