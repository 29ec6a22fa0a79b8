"""Pairing change items with their headers while both arrive as streams, in either order.

A stream-stream join on the group id keeps both sides in its state, so each
item meets its header whichever comes first. Change items carry no time of
their own, so nothing expires; the state lies in RocksDB, on the executors'
disks and in the checkpoint, not in their memory. Pairs that came out once are
remembered by their ids: a re-delivered row on either side adds none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from issue_mart.plans.documents import change_events
from issue_mart.streaming.upsert_log import UpsertLog

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",  # one store for each partition of a join, not four
}
#: Each partition of the state commits files of its own in every micro-batch, however few rows came.
STATE_PARTITIONS_PER_CORE = 2


def paired_changes(groups: DataFrame, items: DataFrame) -> DataFrame:
    """A stream of change events: each item with its header's issue, date and author, emitted once.

    Items without an id are told apart by their content.
    """
    events = change_events(groups, items)
    content = F.when(F.col("item_id").isNull(), F.xxhash64(*events.columns))
    return events.withColumn("__content", content).dropDuplicates(["group_id", "item_id", "__content"]).drop("__content")


def _start(spark: SparkSession, writer, trigger: dict | None) -> StreamingQuery:
    """Start the query with its state in RocksDB, in a few partitions for each core.

    A query keeps the settings that it was started with, and its checkpoint the number of partitions.
    """
    if trigger:
        writer = writer.trigger(**trigger)
    most = STATE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    settings = STATE_STORE | {"spark.sql.shuffle.partitions": str(min(int(spark.conf.get("spark.sql.shuffle.partitions")), most))}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def stream_change_events(groups: DataFrame, items: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every paired change event once to Parquet files under ``output``."""
    events = paired_changes(groups, items)
    writer = events.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint).outputMode("append")
    return _start(groups.sparkSession, writer, trigger)


def stream_status_transition_counts(
    groups: DataFrame, items: DataFrame, issues: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running counts of status transitions per project as change records arrive.

    Each micro-batch's new status events are counted per (project, from, to)
    and added to the counts current before that batch; the sums of the keys
    the batch touched become their new versions. A replayed batch recomputes
    the same sums from the same earlier versions.
    """
    # Other items need not wait for their headers.
    events = paired_changes(groups, items.where(F.col("field") == F.lit("status")))
    spark = groups.sparkSession
    log = UpsertLog(spark, output, ["project", "from_status", "to_status"])
    lookup = issues.select(F.col("id").alias("__issue"), "project")

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        counts = (
            batch.join(lookup, F.col("issue") == F.col("__issue"), "inner")
            .groupBy("project", F.col("oldvalue").alias("from_status"), F.col("newvalue").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions"))
        )
        before = log.current(before_batch=batch_id)
        if before is not None:
            keys = ["project", "from_status", "to_status"]
            prior = before.select(*[F.col(k).alias(f"__{k}") for k in keys], F.col("transitions").alias("__prior"))
            cond = [counts[k].eqNullSafe(prior[f"__{k}"]) for k in keys]
            counts = counts.join(prior, cond, "left").select(
                *keys, (F.col("transitions") + F.coalesce(F.col("__prior"), F.lit(0))).alias("transitions")
            )
        log.write_batch(counts, batch_id)

    writer = events.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(add_batch)
    return _start(spark, writer, trigger)
