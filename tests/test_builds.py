"""The writing jobs: landing, staging, star, rebuild with restarts, and their failure modes."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from souk.plans import builds, star, views
from souk.plans.lake import Lake
from souk.sources.raw import RawSchemaMismatch, RawTableMissing, raw_preflight, read_raw

from conftest import RAW_NAMES


def _copy_raw(spark, src: str, dst: str, skip: tuple[str, ...] = (), change=None) -> None:
    for name in RAW_NAMES:
        if name in skip:
            continue
        df = spark.read.parquet(f"{src}/{name}.parquet")
        if change and name in change:
            df = change[name](df)
        df.write.mode("overwrite").parquet(f"{dst}/{name}.parquet")


def _report(df, key):
    return {r[key]: tuple(r)[1:] for r in df.collect()}


def test_rebuild_is_restartable_and_idempotent(spark, data_dir, scratch):
    src = f"{scratch}/in"
    _copy_raw(spark, f"{data_dir}/odd", src)
    root = f"{scratch}/wh"
    before = builds.required_objects(spark, root).where("object_type = 'table'").collect()
    assert len(before) == 17 and {r["validation_status"] for r in before} == {"MISSING"}
    first = _report(builds.rebuild(Lake(spark, src), root), "layer_name")
    after = builds.required_objects(spark, root).collect()
    assert len(after) == 31 and {r["validation_status"] for r in after} == {"PRESENT"}
    tables = sum(r["row_count"] for r in after if r["object_type"] == "table")
    assert tables == first["star"][1] + first["conditions"][1]
    assert {k: v[0] for k, v in first.items()} == {"raw": 9, "staging": 9, "star": 10, "conditions": 7, "views": 14}
    assert first["raw"][1] == first["staging"][1]  # staging keeps every raw row
    assert first["star"][1] < first["raw"][1]  # repeats collapse in the facts

    # reports over the warehouse Lake read the written star and agree with reports planned from raw
    served = builds.warehouse_lake(spark, src, root)
    files = [f.removeprefix("file:").lstrip("/") for f in star.fact_order(served).inputFiles()]
    assert files and all(f.startswith(f"{root.lstrip('/')}/star/fact_order") for f in files), files[:3]
    assert views.vw_executive_kpis(served).collect() == views.vw_executive_kpis(Lake(spark, src)).collect()

    # a second run reuses the finished layers and reports the same
    assert _report(builds.rebuild(Lake(spark, src), root), "layer_name") == first

    # a run stopped after staging: later layers are missing; a restart completes them the same way
    shutil.rmtree(f"{root}/_done/star")
    shutil.rmtree(f"{root}/_done/conditions")
    shutil.rmtree(f"{root}/conditions")
    assert _report(builds.rebuild(Lake(spark, src), root), "layer_name") == first
    verdict = spark.read.parquet(f"{root}/validation/val_summary").first()
    assert verdict["validation_status"] in ("PASS", "REVIEW_REQUIRED")


def test_missing_table_stops_before_writing(spark, data_dir, scratch):
    src = f"{scratch}/in"
    _copy_raw(spark, f"{data_dir}/odd", src, skip=("sellers",))
    pre = _report(raw_preflight(spark, src), "table_name")
    assert pre["sellers"] == ("MISSING", None)
    assert pre["shop_orders"][0] == "OK"
    with pytest.raises(RawTableMissing):
        builds.rebuild(Lake(spark, src), f"{scratch}/wh")
    with pytest.raises(RawTableMissing):
        builds.land_raw(Lake(spark, src), f"{scratch}/wh2")
    assert not os.path.exists(f"{scratch}/wh2")


def test_schema_mismatch_is_refused(spark, data_dir, scratch):
    src = f"{scratch}/in"
    _copy_raw(spark, f"{data_dir}/odd", src, change={"shoppers": lambda df: df.withColumn(
        "customer_zip_code_prefix", F.col("customer_zip_code_prefix").try_cast("int"))})
    with pytest.raises(RawSchemaMismatch):
        read_raw(spark, src, "shoppers")


def test_star_stops_on_duplicate_business_key(spark, data_dir, scratch):
    src = f"{scratch}/in"

    def padded_copy(df):
        # made up for the test: a product id repeated with trailing blanks and another category
        one = df.limit(1).withColumn("product_id", F.concat("product_id", F.lit("  "))).withColumn(
            "product_category_name", F.lit("other"))
        return df.unionByName(one)

    _copy_raw(spark, f"{data_dir}/odd", src, change={"products": padded_copy})
    lake = Lake(spark, src)
    with pytest.raises(builds.DuplicateBusinessKey):
        builds.build_star(lake, f"{scratch}/wh")
    assert not os.path.exists(f"{scratch}/wh/star")


def test_staging_report_counts_nulled_cells(spark, data_dir, scratch):
    base = f"{data_dir}/odd"
    report = _report(builds.build_staging(Lake(spark, base), f"{scratch}/wh"), "table_name")
    assert all(v[0] == v[1] for v in report.values())
    raw = spark.read.parquet(f"{base}/shoppers.parquet")
    t = F.trim("customer_zip_code_prefix")
    expected_zip = raw.where(F.col("customer_zip_code_prefix").isNotNull() & ~t.rlike("^[0-9]+$")).count()
    blanks = sum(
        raw.where(F.col(c).isNotNull() & (F.trim(c) == "")).count()
        for c in ("customer_id", "customer_unique_id", "customer_city", "customer_state")
    )
    assert report["stg_customers"][2] == expected_zip + blanks


def test_landing_keeps_rows_and_types(spark, data_dir, scratch):
    base = f"{data_dir}/odd"
    counts = _report(builds.land_raw(Lake(spark, base), f"{scratch}/wh"), "table_name")
    for name in RAW_NAMES:
        landed = spark.read.parquet(f"{scratch}/wh/raw/{name}.parquet")
        original = spark.read.parquet(f"{base}/{name}.parquet")
        assert landed.schema.simpleString() == original.schema.simpleString()
        assert counts[name][0] == original.count()
        assert landed.exceptAll(original).count() == 0 and original.exceptAll(landed).count() == 0
