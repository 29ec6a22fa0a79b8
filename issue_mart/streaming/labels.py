"""A streaming job over arriving label rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from issue_mart.streaming.upsert_log import UpsertLog


def stream_label_usage(labels: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running count of the rows of each label, compared exactly.

    Label rows have no key, so an equal row is one more use. Rows without a
    label are left out. The counts live in the checkpointed state; each
    micro-batch writes new versions of the labels that it touched.
    """
    counted = labels.where(F.col("label").isNotNull()).groupBy("label").agg(F.count(F.lit(1)).alias("label_rows"))
    log = UpsertLog(labels.sparkSession, output, ["label"])
    writer = counted.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(log.write_batch)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
