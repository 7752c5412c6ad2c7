"""From raw documents to training sequences in five stages.

Each stage reads what the one before kept. All but the last return the columns of `documents`, so stages can be left out or run alone.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.decontamination import find_contamination, has_words
from souk.llm.language import keep_identified, learn_prototypes
from souk.llm.packing import pack
from souk.llm.queries import tokenizer_file
from souk.llm.scratch import Scratch
from souk.llm.secret_scan import redact
from souk.llm.simhash import near_duplicates
from souk.session import bound_arrow_batches

# words that a document must share with a benchmark item in one run to be dropped
PASSAGE_WORDS = 10

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """The stage with few whole texts in memory at a time, also when its result is computed later."""

    @wraps(stage)
    def bounded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        bound_arrow_batches(spark)
        return stage(spark, docs, folder)

    return bounded


def keyed(docs: DataFrame) -> DataFrame:
    """Each document whole in `doc`, with a `key` from its id and text, since ids alone can be NULL or repeated."""
    return docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct("*").alias("doc"))


@in_small_batches
def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tell the language of documents that come without one; drop those in which none can be told: NULL texts and texts without a letter.

    Where no document has a language, nothing can be learned and `lang` stays as it is. Repeated rows stay; an empty table stays empty.
    """
    return keep_identified(docs, learn_prototypes(docs), language_column="lang")


@in_small_batches
def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates keep one document, the one with the smallest key. Of repeated rows one stays. An empty table stays empty."""
    rows = keyed(docs)
    groups = near_duplicates(rows.select("key", "doc.text"), id_column="key", shingle_words=3, radius=3)
    counts = groups.groupBy(F.col("id").alias("key"), "component_id").agg(F.count("*").alias("copies"))
    single = rows.join(counts.where("key <> component_id OR copies > 1"), "key", "left_anti")
    repeated = rows.join(counts.where("key = component_id AND copies > 1"), "key", "left_semi").dropDuplicates(["key"])
    return single.union(repeated).select("doc.*")


@in_small_batches
def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that share a passage of 10 words with a benchmark item. Shorter items drop nothing: "yes" stands in many clean texts.

    All copies of a repeated row are judged alike; an empty table stays empty.
    """
    rows, items = keyed(docs), spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet").where(has_words("text", PASSAGE_WORDS))
    found = find_contamination(rows.select("key", "doc.text"), items, id_column="key", window=PASSAGE_WORDS)
    return rows.join(found.where("n_hit > 0").select(F.col("id").alias("key")), "key", "left_anti").select("doc.*")


@in_small_batches
def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets by a mark; every document stays, repeated rows and NULL texts too."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents' tokens into sequences of 2048, one row per piece with its token ids. An empty table gives no sequence."""
    return pack(docs, tokenizer_file(), end_token=1, length=2048).withColumnRenamed("id", "doc_id")


STAGES: list[tuple[str, Stage]] = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over the folder's documents, each written and read again before the next."""
    scratch = Scratch(spark)
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.write(stage(spark, docs, folder), name)
    return docs
