"""Jobs that write the warehouse layers: land, stage, star, conditions, views, rebuild.

Every job takes a Lake (the raw folder) and a warehouse root folder. Each layer
is written with ``overwrite`` and then read back, and later layers are planned
on the written tables, which cuts the lineage at each layer: a lost executor
recomputes from the last written layer, not from the raw files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.operators.profile import beside, row_counts, union_all
from souk.operators.storage import (
    file_profile, input_fingerprint, read_marker, write_clustered, write_marker, write_table,
)
from souk.plans import conditions, star, views
from souk.plans.lake import Lake
from souk.plans.staging import STAGED_FROM, STAGERS
from souk.plans.validation import val_summary
from souk.session import warehouse_root
from souk.sources.raw import RAW_TABLES, RawTableMissing, raw_path, raw_preflight

STAR_TABLES = (
    "dim_customer", "dim_category", "dim_product", "dim_seller", "dim_geolocation", "dim_date",
    "fact_order", "fact_order_item", "fact_payment", "fact_review",
)
CONDITION_TABLES = (
    "cond_order", "cond_order_item", "cond_customer", "cond_seller", "cond_product", "cond_payment", "cond_review",
)

# declared unique business keys of the star tables, checked before anything is published
STAR_KEYS = {
    "dim_customer": ["customer_id"], "dim_category": ["product_category_name"], "dim_product": ["product_id"],
    "dim_seller": ["seller_id"], "dim_geolocation": ["geolocation_zip_code_prefix"], "dim_date": ["date_key"],
    "fact_order": ["order_id"], "fact_order_item": ["order_id", "order_item_id"],
    "fact_payment": ["order_id", "payment_sequential"], "fact_review": ["review_id", "order_id"],
}

# tables whose rows come from grouping by just that key, so it can't repeat
GROUPED_BY_KEY = {"dim_customer", "dim_seller", "dim_geolocation", "fact_order", "fact_review"}


class DuplicateBusinessKey(RuntimeError):
    """A declared unique business key occurs more than once; nothing was published."""


def _path(root: str, layer: str, table: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{table}"


LAYERS = ("raw", "staging", "star", "conditions")


def _reopen(lake: Lake, root: str, layer: str) -> None:
    """Mark a layer and those after it as unfinished, before any of its tables is replaced."""
    for name in LAYERS[LAYERS.index(layer) :]:
        write_marker(lake.spark, _path(root, "_done", name), "")


def land_raw(lake: Lake, root: str) -> DataFrame:
    """Land the nine raw tables unchanged; stop before writing if any is missing or mistyped."""
    frames = {name: lake.raw(name) for name in RAW_TABLES}  # raises on a missing table or schema drift
    _reopen(lake, root, "raw")
    landed = []
    for name, df in frames.items():
        out = write_table(df, _path(root, "raw", f"{name}.parquet"))
        landed.append((name, out))
    return row_counts(landed)


def build_staging(lake: Lake, root: str) -> DataFrame:
    """Write the nine staged tables and report raw rows, staged rows and values nulled by cleaning.

    Cleaning maps each row to one row and never turns NULL into a value, so the
    cells it nulls are the drop in non-null cells from raw to staged, counted
    per column in one aggregation on each side.
    """
    _reopen(lake, root, "staging")
    reports = []
    for stg_name, raw_name in STAGED_FROM.items():
        raw = lake.raw(raw_name)
        staged = write_table(STAGERS[stg_name](raw), _path(root, "staging", stg_name))
        lake.pin(stg_name, staged)
        before = raw.agg(F.count(F.lit(1)).alias("raw_rows"),
                         *[F.count(F.col(f"`{c}`")).alias(f"r{i}") for i, c in enumerate(raw.columns)])
        after = staged.agg(F.count(F.lit(1)).alias("staged_rows"),
                           *[F.count(F.col(f"`{c}`")).alias(f"s{i}") for i, c in enumerate(staged.columns)])
        nulled = sum((F.col(f"r{i}") for i in range(len(raw.columns))), F.lit(0)) - sum(
            (F.col(f"s{i}") for i in range(len(staged.columns))), F.lit(0)
        )
        reports.append(beside(before, after).select(
            F.lit(stg_name).alias("table_name"), "raw_rows", "staged_rows", nulled.cast("bigint").alias("nulled_values")
        ))
    return union_all(reports)


def _check_unique(frames: dict[str, DataFrame]) -> None:
    """Raise when a declared unique key has a duplicate.

    Equal keys have equal hashes, which are much shorter, so keys themselves are only compared in tables where a hash repeats.
    """
    def repeated(name: str, *by) -> DataFrame:
        dupes = frames[name].groupBy(*by).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        return dupes.agg(F.count(F.lit(1)).alias("dupes")).select(F.lit(name).alias("t"), "dupes")

    def found(checks: list[DataFrame]) -> list:
        return union_all(checks).where(F.col("dupes") > 0).collect() if checks else []  # at most one row per table

    suspects = found([repeated(name, F.xxhash64(*STAR_KEYS[name])) for name in frames])
    bad = found([repeated(r["t"], *STAR_KEYS[r["t"]]) for r in suspects])
    if bad:
        raise DuplicateBusinessKey(", ".join(f"{r['t']}: {r['dupes']} duplicated keys" for r in bad))


def build_star(lake: Lake, root: str) -> DataFrame:
    """Check and write the six dimensions and four facts; report each table's rows.

    Numbering changes no business key, so keys are checked on the rows before it. Each table is planned when those before it are
    written, so facts look their keys up in the written dimensions.
    """
    _check_unique({name: star.UNKEYED[name](lake) for name in STAR_TABLES if name not in GROUPED_BY_KEY})
    _reopen(lake, root, "star")
    written = []
    for name in STAR_TABLES:
        out = write_table(getattr(star, name)(lake), _path(root, "star", name))
        star.serve_written(lake, name, out)
        written.append((name, out))
    return row_counts(written)


def build_conditions(lake: Lake, root: str) -> DataFrame:
    """Write the seven condition tables over the (written) star; report each table's rows."""
    _reopen(lake, root, "conditions")
    written = []
    for name in CONDITION_TABLES:
        out = write_table(getattr(conditions, name)(lake), _path(root, "conditions", name))
        lake.pin(name, out)
        written.append((name, out))
    return row_counts(written)


def publish_views(lake: Lake) -> DataFrame:
    """Register the fourteen reporting views in the session and list them with row counts."""
    published = []
    for name in views.VIEW_NAMES:
        df = getattr(views, name)(lake)
        df.createOrReplaceTempView(name)
        published.append((name, df))
    return row_counts(published, label="view_name")


def _layer_total(report: DataFrame, layer: str, objects: int, value: str = "row_count") -> DataFrame:
    return report.agg(F.sum(value).cast("bigint").alias("row_total")).select(
        F.lit(layer).alias("layer_name"), F.lit(objects).cast("int").alias("object_count"), "row_total"
    )


def rebuild(lake: Lake, root: str) -> DataFrame:
    """Run every layer in order; a layer whose inputs are unchanged since it last finished is reused.

    Preflight comes first: a missing raw table fails the job before anything
    beyond the raw check runs. Each finished layer leaves a marker holding the
    fingerprint of the raw files; a restarted run reuses marked layers and
    rebuilds the rest wholesale, so a stop at any point ends, after a restart,
    in the same tables and the same report.
    """
    spark = lake.spark
    pre = raw_preflight(spark, lake.base)
    missing = pre.where(F.col("table_status") != "OK").select("table_name").collect()  # at most nine rows
    if missing:
        raise RawTableMissing("missing raw tables: " + ", ".join(r["table_name"] for r in missing))
    fingerprint = "|".join(input_fingerprint(spark, raw_path(lake.base, n)) for n in RAW_TABLES)
    reports = []

    def run(layer: str, objects: int, build, tables: list[tuple[str, str]], value: str = "row_count"):
        marker = _path(root, "_done", layer)
        if read_marker(spark, marker) == fingerprint:
            frames = []
            for name, sub in tables:
                df = spark.read.parquet(_path(root, sub, name))
                if sub != "raw":
                    star.serve_written(lake, name, df)
                frames.append((name, df))
            report = row_counts(frames)
            value = "row_count"
        else:
            report = build()
            write_marker(spark, marker, fingerprint)
        reports.append(_layer_total(report, layer, objects, value))

    run("raw", len(RAW_TABLES), lambda: land_raw(lake, root), [(f"{n}.parquet", "raw") for n in RAW_TABLES])
    lake = Lake(spark, _path(root, "raw", ""))  # later layers read the landed copies
    run("staging", len(STAGED_FROM), lambda: build_staging(lake, root), [(n, "staging") for n in STAGED_FROM],
        value="staged_rows")
    run("star", len(STAR_TABLES), lambda: build_star(lake, root), [(n, "star") for n in STAR_TABLES])
    run("conditions", len(CONDITION_TABLES), lambda: build_conditions(lake, root),
        [(n, "conditions") for n in CONDITION_TABLES])
    view_report = publish_views(lake)
    reports.append(_layer_total(view_report, "views", len(views.VIEW_NAMES)))
    write_table(val_summary(lake), _path(root, "validation", "val_summary"))
    return union_all(reports)


def warehouse_lake(spark, base: str, root: str | None = None) -> Lake:
    """A Lake over ``base`` that serves the layers a rebuild already wrote from their files.

    A layer is used only when its completion marker carries the fingerprint of
    the current raw files, so changed inputs never meet stale tables; from the
    first layer without a valid marker on, everything is planned from the
    tables below it as usual. Reports over this Lake read the written staging,
    star and condition tables, surrogate keys included, instead of deriving
    them again, and their lineage starts at those files.
    """
    source = Lake(spark, base)
    root = root or warehouse_root(spark, base)
    fingerprint = "|".join(input_fingerprint(spark, raw_path(source.base, n)) for n in RAW_TABLES)
    if read_marker(spark, _path(root, "_done", "raw")) != fingerprint:
        return source
    lake = Lake(spark, _path(root, "raw", ""))
    for layer_name, names in (("staging", list(STAGED_FROM)), ("star", STAR_TABLES), ("conditions", CONDITION_TABLES)):
        if read_marker(spark, _path(root, "_done", layer_name)) != fingerprint:
            break
        for name in names:
            star.serve_written(lake, name, spark.read.parquet(_path(root, layer_name, name)))
    return lake


# ------------------------------------------------------------ entry points (spark, folder)


def required_objects(spark, root: str) -> DataFrame:
    """Each star and condition table written under ``root`` and each reporting view published in the session:
    PRESENT with its row count, or MISSING with a NULL count."""
    parts = []

    def missing(name: str, kind: str) -> DataFrame:
        return spark.range(1).select(
            F.lit(name).alias("object_name"), F.lit(kind).alias("object_type"),
            F.lit("MISSING").alias("validation_status"), F.lit(None).cast("bigint").alias("row_count"),
        )

    def present(name: str, kind: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("object_name"), F.lit(kind).alias("object_type"),
            F.lit("PRESENT").alias("validation_status"), "row_count",
        )

    for layer_name, names in (("star", STAR_TABLES), ("conditions", CONDITION_TABLES)):
        for name in names:
            try:
                df = spark.read.parquet(_path(root, layer_name, name))
            except AnalysisException:
                parts.append(missing(name, "table"))
            else:
                parts.append(present(name, "table", df))
    for name in views.VIEW_NAMES:
        if spark.catalog.tableExists(name):
            parts.append(present(name, "view", spark.table(name)))
        else:
            parts.append(missing(name, "view"))
    return union_all(parts)


def raw_landing(spark, base: str) -> DataFrame:
    """Land the nine raw tables unchanged under the warehouse root and count their rows."""
    return land_raw(Lake(spark, base), warehouse_root(spark, base))


def staging_build(spark, base: str) -> DataFrame:
    """Write the nine staged tables and report rows and nulled values."""
    return build_staging(Lake(spark, base), warehouse_root(spark, base))


def star_schema_build(spark, base: str) -> DataFrame:
    """Write the star schema (six dimensions, four facts) and report row counts."""
    lake = Lake(spark, base)
    root = warehouse_root(spark, base)
    build_staging(lake, root)
    return build_star(lake, root)


def condition_build(spark, base: str) -> DataFrame:
    """Write the seven condition tables over a freshly written star and report row counts."""
    lake = Lake(spark, base)
    root = warehouse_root(spark, base)
    build_staging(lake, root)
    build_star(lake, root)
    return build_conditions(lake, root)


def vw_inventory(spark, base: str) -> DataFrame:
    """Publish the fourteen reporting views and list them with their row counts."""
    return publish_views(Lake(spark, base))


def warehouse_rebuild(spark, base: str) -> DataFrame:
    """Rebuild every layer in order, restartably, and report objects and rows per layer."""
    return rebuild(Lake(spark, base), warehouse_root(spark, base))


def table_size_profile(spark, base: str) -> DataFrame:
    """Rows, data files and size on disk of each raw table."""
    return union_all(file_profile(spark, raw_path(base, n), n) for n in RAW_TABLES)


def write_layout(spark, base: str) -> DataFrame:
    """The order item fact written clustered on product and item key, read back from its files."""
    lake = Lake(spark, base)
    return write_clustered(star.fact_order_item(lake), _path(warehouse_root(spark, base), "layout", "fact_order_item"),
                           ["product_key", "order_item_key"])
