"""The corpus pipeline: stages keep clean documents and their columns."""

from collections import Counter

import numpy as np
import pyarrow as pa

import corpus_pipeline as pipeline
from souk.llm.scratch import Scratch
from souk.session import ARROW_BATCH


def test_each_stage_drops_only_what_it_should(spark, data_dir):
    benchmark = spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet").where("length(text) > 200").first()["text"]
    clean = {i: " ".join(f"{w}{chr(97 + i)}" for w in "some plain words that nobody else has written in this order before".split()) for i in range(5)}
    # an invented credential
    rows = [(i, t, "en", "s", len(t)) for i, t in clean.items()] + [
        (10, None, "en", "s", 0), (11, "123 !", None, "s", 5), (12, clean[0], "en", "s", 1), (13, f"before {benchmark} after", "en", "s", 1),
        (14, "the api_key = Zx81kQ0vLm37 is written here", "en", "s", 1),
    ]
    # repeated rows and ids, and a missing id
    rows += [rows[1], (2, "another text under an id that is in use", None, None, None), (None, "a text without any id", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = {}
    for name, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, f"{data_dir}/sf0.001")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = Counter((r["doc_id"], r["text"]) for r in docs.collect())
    extra = [2, None]
    assert Counter(d for d, _ in kept["language"].elements()) == Counter([0, 1, 1, 2, 3, 4, 12, 13, 14, *extra])
    one = next(d for d, _ in kept["near_duplicates"] if d in (0, 12))  # two documents with one text
    assert Counter(d for d, _ in kept["near_duplicates"].elements()) == Counter([one, 1, 2, 3, 4, 13, 14, *extra])
    assert Counter(d for d, _ in kept["decontamination"].elements()) == Counter([one, 1, 2, 3, 4, 14, *extra])
    assert kept["secrets"] == Counter([(one, clean[0]), *list(clean.items())[1:], (14, "the [secret] is written here"), *((d, t) for d, t, *_ in rows[-2:])])


def test_documents_without_any_known_language_stay(spark):
    rows = [(1, "some words", None), (2, None, None), (3, "123 !", None), (4, "", None), (None, "漢字", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {tuple(r) for r in pipeline.keep_known_languages(spark, docs, "").collect()} == {rows[0], rows[4]}


def test_benchmark_items_shorter_than_a_passage_drop_nothing(spark, scratch):
    items = [(1, "yes"), (2, "one two three, four five six seven eight nine"), (3, "one two three, four five six seven eight nine ten"), (4, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, "Yes, that is so"), (2, "one two three four five six seven eight nine"), (3, "so one two three four five six seven eight nine TEN")]
    kept = pipeline.drop_contaminated(spark, spark.createDataFrame(rows, "doc_id long, text string"), scratch)
    assert sorted(map(tuple, kept.collect())) == rows[:2]


def test_stages_of_an_empty_table_give_empty_tables(spark, data_dir):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, f"{data_dir}/sf0.001").count() == 0


def test_whole_run_returns_full_sequences(spark, data_dir):
    rows = pipeline.run(spark, f"{data_dir}/sf0.001").select("sequence_id", "length").toPandas().groupby("sequence_id")["length"].sum()
    assert (np.array(rows.sort_index())[:-1] == 2048).all()


def test_stages_hand_few_megabytes_to_python_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    docs = spark.range(0, 8000, 1, 1).selectExpr("id AS doc_id", "repeat('some text ', 200) AS text", "0L AS n_chars")
    spark.conf.unset(ARROW_BATCH)
    pipeline.redact_secrets(spark, docs, "")
    found = [r["size"] for r in docs.mapInArrow(sizes, "size long").collect()]
    assert max(found) < 5 << 20 and sum(found) > 8000 * 2000
    spark.conf.set(ARROW_BATCH, "1m")
    pipeline.redact_secrets(spark, docs, "")
    assert max(r["size"] for r in docs.mapInArrow(sizes, "size long").collect()) < 2 << 20
    spark.conf.unset(ARROW_BATCH)


def test_each_table_of_the_passage_search_takes_one_python_process_a_task(spark, data_dir, monkeypatch):
    plans, write = {}, Scratch.write

    def noted(self, df, name, *args, **kwargs):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return write(self, df, name, *args, **kwargs)

    monkeypatch.setattr(Scratch, "write", noted)
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert pipeline.drop_contaminated(spark, docs, f"{data_dir}/sf0.001").count() == 1
    assert {name: plan.count("MapInArrow") for name, plan in plans.items()} == {"items": 1, "blocks": 1}
