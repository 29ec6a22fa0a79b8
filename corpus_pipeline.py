"""A raw text corpus turned into packed training sequences, stage by stage.

Every stage takes the documents that its predecessor kept and returns those
that it keeps, with the same columns; the last one returns token sequences.
Documents with a null id, or a null or empty text, pass every filter but the
one that drops copies, where null and empty texts are copies of each other. An
empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issue_mart.llm import decontamination, exact_dedup, jobs, near_dedup, packing, toxicity
from issue_mart.llm.storage import bound_batches, fresh_folder, stored


def _without(docs: DataFrame, ids: DataFrame, purpose: str) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``ids``, whatever the names of their other columns.

    The ids that go are written first, so that Spark knows how many they are:
    while they are few, the texts are filtered where they lie.
    """
    return docs.join(stored(ids, purpose), "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def _kept(docs: DataFrame, verdicts: DataFrame, purpose: str) -> DataFrame:
    """``docs`` without the ids of which no row is ``kept``; rows with a null id stay."""
    gone = verdicts.groupBy("doc_id").agg(F.bool_or("kept").alias("kept")).where("not kept").select("doc_id")
    return _without(docs, gone, purpose)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    bound_batches(spark)
    return toxicity.keep_clean(docs, jobs.toxicity_model(spark, folder), jobs.TOXIC_SCORE)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _kept(docs, exact_dedup.exact_duplicates(docs), "copies")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    bound_batches(spark)
    return _kept(docs, near_dedup.near_duplicates(docs), "near-copies")


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold neither half of a benchmark item nor a long passage of one."""
    bound_batches(spark)
    leaks = decontamination.find_leaks(docs, jobs.table(spark, folder, "benchmark"))
    return _without(docs, leaks.select("doc_id").distinct(), "leaking")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of the documents that are left."""
    bound_batches(spark)
    return packing.pack_documents(docs, packing.tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table; each stage's result is written before the next one reads it."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_folder(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
