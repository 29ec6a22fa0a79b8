"""Every stage of the corpus pipeline on small made-up documents, one planted case for each reason to drop one."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from issue_mart.llm import packing
from issue_mart.llm.storage import BATCH_ROWS

#: The last columns bear names that the stages might use themselves.
SCHEMA = "text string, doc_id long, source string, kept boolean, gone_id long, leaked_id long, score string"
STAGES = dict(corpus_pipeline.STAGES)


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """The folder of the tables and the planted ids by stage."""
    rng, folder = random.Random(5), str(tmp_path_factory.mktemp("corpus"))
    texts = {k: sentence(rng, 60) for k in range(400)}
    toxic = set(range(0, 400, 4))
    for k in toxic:  # made-up insults
        texts[k] = " ".join(w if n % 20 else "zzfool" for n, w in enumerate(texts[k].split()))
    item = sentence(rng, 40)
    texts |= {500: texts[1], 501: texts[1].replace(" ", "\n\n"), 502: texts[2] + " again", 503: f"{sentence(rng, 30)} {item} {sentence(rng, 5)}"}
    texts |= {600: "", 601: None, 602: "word " * 30_000}
    rows = [(t, k, "web", False, k, k, "s") for k, t in texts.items()] + [("a text whose id is not known", None, None, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k in toxic)) for k in range(400)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", item), ("q2", None), ("q3", "")], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, {"toxicity": toxic, "exact_dedup": {500, 501, 601}, "near_dedup": {500, 501, 502, 601}, "decontamination": {503}}


@pytest.mark.parametrize("name", ["toxicity", "exact_dedup", "near_dedup", "decontamination"])
def test_stage_drops_the_planted_documents_only(spark, corpus, name):
    folder, planted = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = STAGES[name](spark, docs, folder)
    assert kept.schema == docs.schema
    gone = {r.doc_id for r in docs.select("doc_id").collect()} - {r.doc_id for r in kept.select("doc_id").collect()}
    if name == "toxicity":  # a model errs now and then
        assert planted[name] <= gone and len(gone - planted[name]) <= 0.02 * kept.count()
    elif name == "near_dedup":  # texts without words are linked with nothing
        assert gone == planted[name] - {601}
    else:
        assert gone == planted[name]


@pytest.mark.parametrize("name", list(STAGES))
def test_stage_keeps_an_empty_table_empty(spark, corpus, name):
    folder, _ = corpus
    assert STAGES[name](spark, spark.createDataFrame([], SCHEMA), folder).count() == 0


@pytest.mark.parametrize("name", ["toxicity", "near_dedup", "decontamination", "packing"])
def test_stage_hands_texts_to_python_in_small_batches(spark, corpus, name):
    folder, _ = corpus
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"

    def sizes(batches):
        for rows in batches:
            yield pa.RecordBatch.from_pydict({"n": pa.array([rows.num_rows], pa.int64())})

    spark.conf.set(setting, "10000")
    try:
        STAGES[name](spark, spark.createDataFrame([], SCHEMA), folder)
        found = [r.n for r in spark.range(0, 2500, 1, 1).mapInArrow(sizes, "n long").collect()]
    finally:
        spark.conf.unset(setting)
    assert sum(found) == 2500 and max(found) <= BATCH_ROWS


def test_leaking_documents_are_left_out_without_a_shuffle_of_the_texts(spark, corpus):
    folder, _ = corpus
    kept = STAGES["decontamination"](spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()


def test_whole_run_packs_what_no_stage_drops(spark, corpus):
    folder, planted = corpus
    packed = corpus_pipeline.run(spark, folder).select("doc_id", "length", "token_ids").collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    clean = {r.doc_id for r in STAGES["toxicity"](spark, spark.read.parquet(f"{folder}/documents.parquet"), folder).collect()}
    left = clean - set().union(*planted.values())
    assert {r.doc_id for r in packed} == left
    words = packing.word_ids(packing.tokenizer_path())
    assert sum(r.length for r in packed) == sum(len(words.encode(texts[k] or "")) // 4 + 1 for k in left)
    assert all(len(r.token_ids) == 4 * r.length for r in packed)
