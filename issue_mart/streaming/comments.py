"""Streaming jobs over arriving comment rows.

All jobs checkpoint their progress and state under ``checkpoint``: a stopped
query restarts where it left off, and every micro-batch is written exactly
once (file sinks commit through the checkpoint; ``foreachBatch`` writes are
keyed by batch id and replace themselves on replay).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from issue_mart.operators.relational import resolve_user
from issue_mart.plans.documents import COMMENT_FIELDS
from issue_mart.streaming.upsert_log import UpsertLog


def _start(writer, trigger: dict | None) -> StreamingQuery:
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def dedup_comments(actions: DataFrame) -> DataFrame:
    """Each comment id once, however late it or its copies arrive.

    Comment times are not reliable enough to expire anything by: a table may
    deliver its newest comments first, and one comment dated far ahead would
    make all others late. The state therefore keeps every id seen, one number
    for each comment; the RocksDB state store holds it on disk.
    """
    return actions.dropDuplicates(["id"])


def stream_comment_dedup(actions: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each distinct comment row once to Parquet files under ``output``."""
    deduped = dedup_comments(actions).select("id", "issueid", "author", "actiontype", "created", "updated", "actionbody")
    writer = deduped.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint).outputMode("append")
    return _start(writer, trigger)


def stream_comment_documents(
    actions: DataFrame, users: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep each issue's sorted comment array current as comment rows arrive.

    A streaming aggregation keeps each issue's elements in the state store and
    emits only the issues a micro-batch touched; those replace their previous
    version in the keyed output table.
    """
    elements = resolve_user(actions, users, "author", "auteur").select(
        F.col("issueid").alias("id"),
        F.col("created").alias("create_date"),
        F.col("updated").alias("update_date"),
        "auteur",
        F.col("actionbody").alias("description"),
    )
    arrays = elements.groupBy("id").agg(F.sort_array(F.collect_list(F.struct(*COMMENT_FIELDS))).alias("commentaires"))
    log = UpsertLog(actions.sparkSession, output, ["id"])
    writer = arrays.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(log.write_batch)
    return _start(writer, trigger)


def stream_daily_activity(
    actions: DataFrame, issues: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running count of distinct comments per project and calendar day, late rows included."""
    deduped = dedup_comments(actions)
    lookup = issues.select(F.col("id").alias("__issue"), "project")
    counted = (
        deduped.join(lookup, F.col("issueid") == F.col("__issue"), "inner")
        .groupBy("project", F.to_date("created").alias("day"))
        .agg(F.count(F.lit(1)).alias("comments"))
    )
    log = UpsertLog(actions.sparkSession, output, ["project", "day"])
    writer = counted.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(log.write_batch)
    return _start(writer, trigger)


def current(spark, output: str, key: list[str]) -> DataFrame | None:
    """The latest version of every key written by an upserting stream."""
    return UpsertLog(spark, output, key).current()
