"""Corpus jobs: each takes a session and the folder of the tables, and reads the whole table.

``documents`` has ``doc_id`` and ``text``, ``pages`` has ``page_id`` and
``html``, ``labels`` has ``doc_id`` and ``toxic``, ``benchmark`` has
``item_id`` and ``text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issue_mart.llm import (
    decontamination,
    exact_dedup,
    filter_audit,
    licenses,
    near_dedup,
    packing,
    quality_rules,
    ranked_search,
    repeats,
    secret_scan,
    sharding,
    toxicity,
    web_archive,
)
from issue_mart.llm.storage import fresh_folder


#: From this score on, a document counts as toxic.
TOXIC_SCORE = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(id_column: str = "doc_id"):
    """A document's fold, 0 to 2, from a checksum of its id; fold 1 is held out of training."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 3


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """A model of the labelled documents outside the held-out fold."""
    labels = table(spark, folder, "labels").select("doc_id", "toxic").where(fold() != 1)
    return toxicity.fit(toxicity.training_sample(table(spark, folder, "documents").select("doc_id", "text"), labels))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity and offending spans."""
    scores = toxicity.score_documents(table(spark, folder, "documents"), toxicity_model(spark, folder))
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int")
    return scores.select("doc_id", (fold() == 1).alias("held_out"), "score", predicted.alias("predicted"), "toxic_spans")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component of near duplicates."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences, with a checksum of its ids."""
    packed = packing.pack_documents(table(spark, folder, "documents"), packing.tokenizer_path())
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and its place there; shards have nearly equal bytes."""
    rows = sharding.assign_shards(table(spark, folder, "documents"), shards=24)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names, exactly or with small edits."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: how many of each base kind, and where all of them stand."""
    found = secret_scan.find_secrets(table(spark, folder, "documents"))
    base = [r.kind for r in secret_scan.RULES if r.base]
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size("found") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in base]
    base_spans = secret_scan.spans_text(F.filter("found", lambda s: s["kind"].isin(base)))
    return found.select("doc_id", *counts, F.sha2(base_spans, 256).alias("base_sha256"), secret_scan.spans_text(F.col("found")).alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item and the place."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back: how each one is stored."""
    archives = fresh_folder(spark, "archives")
    pages = table(spark, folder, "pages")
    web_archive.write_archives(pages, archives)
    kind = pages.schema["page_id"].dataType
    records = web_archive.read_archives(spark, archives, with_payload=False).where("fault is null")
    return records.select(F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document an earlier one already has, with a checksum of what is left."""
    cut = repeats.remove_repeats(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures and whether the quality rules keep it."""
    return quality_rules.measure_quality(table(spark, folder, "documents"))


def filter_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes per source, in every order in which they can run."""
    return filter_audit.audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.search_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
