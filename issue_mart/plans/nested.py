"""Nested change records and their normalisation into linked tables.

``change_records`` gives one nested record per change group (one edit of an
issue): its author as a struct, the issue with its project and the project
lead nested three levels deep, and the list of changed fields, each with its
before and after values as structs. ``normalize_change_records`` splits them
with the generic normaliser: structs become ``a__b`` columns, the list of
changed fields becomes a child table, and what lies deeper than the nesting
limit (the project lead) stays as JSON text.

A record's list holds the fields of one edit, so no record grows with an
issue's history, however long-running the issue.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issue_mart.functions.values import to_json_text
from issue_mart.operators.normalize import LIST_IDX, PARENT_ID, ROW_ID, normalize
from issue_mart.operators.relational import resolve_user

Tables = Mapping[str, DataFrame]

RECORD_TABLE = "change_records"


def change_records(tables: Tables) -> DataFrame:
    """One nested record per change group of an existing issue (times user-key matches)."""
    users = tables["app_user"]
    items = tables["changeitem"].groupBy(F.col("groupid").alias("__group")).agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("id").alias("item_id"),
                    "field",
                    F.struct(F.col("oldvalue").alias("value"), F.col("oldstring").alias("text")).alias("before"),
                    F.struct(F.col("newvalue").alias("value"), F.col("newstring").alias("text")).alias("after"),
                )
            )
        ).alias("items")
    )
    projects = resolve_user(tables["project"], users, "lead", "__lead_name").select(
        F.col("id").alias("__pid"),
        F.struct(
            F.col("id").alias("id"),
            F.col("pkey").alias("key"),
            F.struct(F.col("lead").alias("key"), F.col("__lead_name").alias("name")).alias("lead"),
        ).alias("__project"),
    )
    issues = (
        tables["issue"]
        .join(projects, F.col("project") == F.col("__pid"), "left")
        .select(
            F.col("id").alias("__issue"),
            F.struct(F.col("id").alias("id"), F.col("issuenum").alias("number"), F.col("__project").alias("project")).alias("issue"),
        )
    )
    groups = resolve_user(tables["changegroup"], users, "author", "__author_name")
    records = (
        groups.join(issues, F.col("issueid") == F.col("__issue"), "inner")
        .join(items, F.col("id") == F.col("__group"), "left")
        .select(
            F.col("id").alias("group_id"),
            "created",
            F.struct(F.col("author").alias("key"), F.col("__author_name").alias("name")).alias("author"),
            "issue",
            "items",
        )
    )
    return records


def normalize_change_records(tables: Tables, max_nesting: int = 2, load_id: str | None = None) -> dict[str, DataFrame]:
    return normalize(change_records(tables), RECORD_TABLE, max_nesting=max_nesting, root_key=("group_id",), load_id=load_id)


def linked_rows(parts: Mapping[str, DataFrame]) -> DataFrame:
    """All rows of the normalised tables: table name, lineage, and the row's own columns as JSON text.

    ``_parent_id`` and ``_list_idx`` are null for rows of the root table.
    """
    rows = []
    for name, df in parts.items():
        place = [F.col(c) if c in df.columns else F.lit(None).cast(kind).alias(c) for c, kind in ((PARENT_ID, "string"), (LIST_IDX, "bigint"))]
        own = [c for c in df.columns if c not in (ROW_ID, PARENT_ID, LIST_IDX)]
        rows.append(df.select(F.lit(name).alias("table_name"), ROW_ID, *place, to_json_text(F.struct(*own)).alias("row")))
    return reduce(DataFrame.unionByName, rows)
