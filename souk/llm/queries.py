"""Reports of what each corpus operation does to the tables of a folder, with the settings used in production.

Every function takes a session and a folder with documents.parquet, labels.parquet, benchmark.parquet, embeddings.parquet and pages.parquet, applies one
operation to its whole table and returns one row per document, piece, query or page. Texts are returned as digests, so results stay small.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.byte_repeats import remove_repeated_bytes
from souk.llm.decontamination import find_contamination
from souk.llm.filter_audit import audit_filters
from souk.llm.fingerprints import as_text, compare_with_edits, near_counts
from souk.llm.language import identify, learn_prototypes
from souk.llm.nearest import nearest
from souk.llm.packing import pack
from souk.llm.secret_scan import scan
from souk.llm.sharding import shuffle_into_shards
from souk.llm.simhash import near_duplicates
from souk.llm.token_alignment import align_corpus
from souk.llm.url_filter import judge_urls
from souk.llm.word_repeats import remove_repeated_words

# host, path, verdict of the listed URLs
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
SHARDS = 40
QUERY_STEP = 100


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """The tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document is left out when languages are learned, so that predictions can be measured on it."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without byte strings of 200 bytes and more that occur anywhere else."""
    found = remove_repeated_bytes(_table(spark, folder, "documents"), length=200)
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the documents that aren't held out."""
    docs = _table(spark, folder, "documents")
    found = identify(docs, learn_prototypes(docs.where(~held_out())))
    return found.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), F.col("language").alias("lang_pred"), "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints over 3-word shingles differ in at most 3 bits."""
    found = near_duplicates(_table(spark, folder, "documents"), shingle_words=3, radius=3)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in a passage of 10 words shared with a benchmark item."""
    found = find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=10)
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in each document."""
    found = scan(_table(spark, folder, "documents"))
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    count = "cast(size(filter(spans, s -> s.kind = '{0}')) AS bigint) AS n_{0}"
    return found.selectExpr(
        "id AS doc_id", *(count.format(k) for k in ("assign", "access", "hex")),
        f"sha2(cast({joined.format("filter(spans, s -> s.kind <> 'literal')")} AS binary), 256) AS base_sha256", f"{joined.format('spans')} AS spans",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of documents in training sequences of 2048 tokens."""
    found = pack(_table(spark, folder, "documents"), tokenizer_file(), end_token=1, length=2048)
    return found.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 embeddings with the highest inner products for every hundredth one, over components in steps of 1/1024."""
    rows = _table(spark, folder, "embeddings").where("NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))")
    rows = rows.selectExpr("vec_id AS id", "transform(embedding, x -> floor(1024 * double(x))) AS vector")
    found = nearest(rows, rows.where(F.col("id") % QUERY_STEP == 0), k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked by the listed hosts and paths."""
    rules = spark.sql("SELECT * FROM VALUES " + ", ".join(map(str, URL_RULES)) + " AS rules(host, path, verdict)")
    return judge_urls(_table(spark, folder, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of 13 words and more that an earlier document holds."""
    found = remove_repeated_words(_table(spark, folder, "documents"), window=13)
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document after a reproducible global shuffle into 40 shards of equal row counts."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit("").cast("binary"))
    docs = _table(spark, folder, "documents").select("doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = shuffle_into_shards(docs, SHARDS, order=["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How near each document's fingerprint is to that of its half-edited text and to the next document's.

    For every hundredth document `n_near` counts the documents whose fingerprints lie within 7 of 256 bits, itself included.
    """
    found = compare_with_edits(_table(spark, folder, "documents"))
    asked = F.coalesce(F.col("id") % QUERY_STEP == 0, F.lit(False))
    near = found.where(asked).join(near_counts(found, found.where(asked), radius=7), "fingerprint")
    columns = [
        F.col("id").alias("doc_id"), "n_chars", "edited_sha256", as_text("fingerprint").alias("fingerprint"), as_text("edited").alias("edited_fingerprint"),
        "near_edited", "near_next",
    ]
    return near.select(*columns, "n_near").union(found.where(~asked).select(*columns, F.lit(None).cast("bigint")))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer correspond in each document."""
    found = align_corpus(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    return found.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def interacting_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five quality filters removes from each source in every order of the filters."""
    found = audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return found.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
