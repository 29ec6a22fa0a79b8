"""Rows by which two versions of a table differ, and versions of keyed rows over time."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issue_mart.functions.values import to_json_text


def row_changes(before: DataFrame, after: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """The rows to remove from ``before`` and to add to it to get ``after``, with ``change``: ``removed`` or ``added``.

    Rows are equal if all ``columns`` are, NULL equal to NULL, and repeated rows
    count. Only hashes of the rows are compared; the rows themselves are read
    for the differences alone.
    """
    digest = F.unhex(F.sha2(to_json_text(F.struct(*[F.col(c) for c in columns])), 256)).alias("__digest")
    sides = {"removed": (before.select(*columns, digest), -1), "added": (after.select(*columns, digest), 1)}
    signed = [rows.select(key, "__digest", F.lit(sign).alias("n")) for rows, sign in sides.values()]
    net = signed[0].unionByName(signed[1]).groupBy(F.col(key).alias("__key"), "__digest").agg(F.sum("n").alias("n")).where("n <> 0")
    out = []
    for change, (rows, sign) in sides.items():
        wanted = net.where(F.col("n") * sign > 0).select("__key", F.col("__digest").alias("__wanted"), F.abs("n").cast("int").alias("__n"))
        found = rows.join(wanted, (F.col("__digest") == F.col("__wanted")) & F.col(key).eqNullSafe(F.col("__key")))
        # Equal rows are alike, so one of them stands for as many as differ.
        one = found.dropDuplicates([key, "__digest"])
        out.append(one.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__n")))).select(*columns, F.lit(change).alias("change")))
    return out[0].unionByName(out[1])


def merge_versions(history: DataFrame, load: DataFrame, key: str, columns: Sequence[str], moment: dt.datetime) -> DataFrame:
    """``history`` (``key``, ``columns``, ``valid_from``, ``valid_to``) after a load that holds all current rows.

    A row that is new or has changed begins a version at ``moment``; the open
    version of one that has changed or is gone ends there. NULL equals NULL.
    Merging the same load again changes nothing, nor does one that is older
    than a change already merged.
    """
    at = F.lit(moment).cast("timestamp_ntz")
    latest = history.agg(F.max(F.greatest("valid_from", F.coalesce("valid_to", "valid_from")))).first()[0]
    if latest is not None and latest > moment:
        return history
    ended, current = history.where("valid_to IS NOT NULL"), history.where("valid_to IS NULL")
    value = F.struct(*[F.col(c) for c in columns])
    old = current.select(key, value.alias("old"), "valid_from")
    new = load.select(key, value.alias("new"))
    both = old.join(new, key, "full")
    same = F.col("old").isNotNull() & F.col("new").isNotNull() & F.col("old").eqNullSafe(F.col("new"))

    def versions(rows: DataFrame, source: str, start, end) -> DataFrame:
        return rows.select(key, *[F.col(source)[c].alias(c) for c in columns], start.alias("valid_from"), end.cast("timestamp_ntz").alias("valid_to"))

    kept = versions(both.where("old IS NOT NULL"), "old", F.col("valid_from"), F.when(~same, at))
    begun = versions(both.where(F.col("new").isNotNull() & ~same), "new", at, F.lit(None))
    return ended.select(*kept.columns).unionByName(kept).unionByName(begun)
