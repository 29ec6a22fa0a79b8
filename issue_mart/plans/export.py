"""Full-refresh export: issue documents split into five linked tables and published as one load.

The export never builds an issue's whole document in one row. The root table
is the documents' 22 scalar columns; each child table is built straight from
the child rows (labels, comments, custom values, change items), numbered in
the documents' sort order by a skew-safe ranking that splits a hot issue over
many tasks, and joined to its root rows for the parent ids. That gives the
same five tables as splitting the documents, without one array per issue.

The root is staged once under the load's folder and read back, so its plan
(scans, lookups, row ids) runs once, and all five tables are published
together through the warehouse ledger.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from issue_mart.operators.normalize import LIST_IDX, LOAD_ID, PARENT_ID, ROW_ID, content_row_ids, normalize, renest
from issue_mart.operators.ranking import positions
from issue_mart.plans.documents import COLLECTIONS, DOCUMENT_COLUMNS, child_elements, issue_scalars, project_filter, require_key
from issue_mart.sinks.warehouse import COMPRESSION, DATASET_COLUMN, Warehouse
from issue_mart.sources.query import read_query

Tables = Mapping[str, DataFrame]

# Datasets default to this prefix followed by the lower-cased project key.
DATASET_PREFIX = "tracker_"
ROOT_TABLE = "issues"
#: Up to so many issue ids of a project go to every task, so that the child rows of other projects are never shuffled.
HELD_IDS = 4_000_000


def dataset_name(project_key: str, dataset: str | None = None) -> str:
    """The given dataset name lower-cased, else the prefix plus the lower-cased key."""
    return (dataset if dataset else DATASET_PREFIX + project_key).lower()


def dataset_of(project_code: Column) -> Column:
    return F.lower(F.concat(F.lit(DATASET_PREFIX), project_code))


def new_load_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def child_table(root_table: str, column: str) -> str:
    return f"{root_table}__{column}"


def table_names(root_table: str = ROOT_TABLE) -> list[str]:
    return [root_table] + [child_table(root_table, c) for c in COLLECTIONS]


def export_root(tables: Tables, project_key: str | None, load_id: str, root_table: str = ROOT_TABLE, with_dataset: bool = False) -> DataFrame:
    """The root table: the documents' scalar columns with ``_row_id`` and ``_load_id``.

    Row ids hash the row's content; rows that repeat an issue id (a user key
    held by several users) differ in content, and exact copies are told apart
    by their rank among themselves.
    """
    scalars = issue_scalars(tables, project_key)
    if with_dataset:
        scalars = scalars.withColumn(DATASET_COLUMN, dataset_of(F.col("project_code")))
    root = content_row_ids(scalars, root_table, partition_by=("id",))
    return root.withColumn(LOAD_ID, F.lit(load_id))


def project_children(tables: Tables, root: DataFrame) -> dict[str, DataFrame]:
    """Element rows of the root rows' issues; a project's ids go to the child rows, unless there are very many."""
    ids = root.select("id")
    return child_elements(tables, F.broadcast(ids) if root.count() <= HELD_IDS else ids)


def export_children(tables: Tables, root: DataFrame, project_key: str | None, root_table: str = ROOT_TABLE) -> dict[str, DataFrame]:
    """The four child tables: ``id, _list_idx``, the element fields, ``_parent_id`` and ``_row_id``.

    Each root row gets its own copy of its issue's elements, as splitting one
    document row per root row would give.
    """
    elements = child_elements(tables) if project_key is None else project_children(tables, root)
    carry = [DATASET_COLUMN] if DATASET_COLUMN in root.columns else []
    parents = root.select("id", F.col(ROW_ID).alias(PARENT_ID), *carry)
    # All four collections are numbered in one ranking: each row carries its
    # collection's tag and its element as a struct (NULL for the other
    # collections), and positions are counted within (tag, issue) in element
    # order. One range shuffle and one checkpoint serve all four tables.
    payload_types = {c: T.StructType([elements[c].schema[f] for f in COLLECTIONS[c]]) for c in COLLECTIONS}
    tagged = None
    for column, fields in COLLECTIONS.items():
        part = elements[column].select(
            F.lit(column).alias("__table"),
            "id",
            *[
                (F.struct(*[F.col(f) for f in fields]) if c == column else F.lit(None).cast(payload_types[c])).alias(f"__p_{c}")
                for c in COLLECTIONS
            ],
        )
        tagged = part if tagged is None else tagged.unionByName(part)
    ranked = positions(tagged, ["__table", "id"], [f"__p_{c}" for c in COLLECTIONS], LIST_IDX, parents=parents)
    out = {}
    for column, fields in COLLECTIONS.items():
        name = child_table(root_table, column)
        numbered = ranked.where(F.col("__table") == F.lit(column)).select(
            "id", LIST_IDX, *[F.col(f"__p_{column}")[f].alias(f) for f in fields], PARENT_ID, *carry
        )
        row_id = F.sha2(F.concat_ws("/", F.col(PARENT_ID), F.lit(name), F.col(LIST_IDX).cast("string")), 256)
        out[name] = numbered.select("id", LIST_IDX, *fields, PARENT_ID, row_id.alias(ROW_ID), *carry)
    return out


def stage(warehouse: Warehouse, df: DataFrame, load_id: str, name: str) -> DataFrame:
    """Write ``df`` once under a fresh staging folder of the load and read it back, cutting its lineage."""
    path = f"{warehouse.root}/_staging/{load_id}/a{uuid.uuid4().hex}/{name}"
    df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
    return warehouse.spark.read.parquet(path)


def export_project(
    tables: Tables,
    warehouse: Warehouse,
    project_key: str | None,
    dataset: str | None = None,
    root_table: str = ROOT_TABLE,
    load_id: str | None = None,
) -> DataFrame:
    """Replace one dataset's five tables with one project's documents.

    Returns the ledger rows of the load (``load_id, table_name, row_count``
    and more), counted while the tables were written.
    """
    key = require_key(project_key)
    load_id = load_id or new_load_id()
    ds = dataset_name(key, dataset)
    if warehouse.recorded(load_id, [ds]):
        return warehouse.write_load({}, load_id, {ds: key})
    root = stage(warehouse, export_root(tables, key, load_id, root_table), load_id, root_table)
    parts = {root_table: root, **export_children(tables, root, key, root_table)}
    return warehouse.write_load(parts, load_id, {ds: key})


def rows_per_project(warehouse: Warehouse, load_id: str, datasets: Sequence[str], root_table: str = ROOT_TABLE) -> DataFrame:
    """``project_code, table_name, row_count`` of a written load, read back from its files.

    Child rows are counted per parent first (one column read, combined
    map-side), then attributed to their root row's project.
    """
    attempts = [r["attempt"] for r in warehouse.ledger_rows(load_id, datasets).select("attempt").distinct().collect()]

    def written(table: str, *columns: str) -> DataFrame:
        # Datasets that were added to a load later lie in an attempt of their own.
        paths = [p for a in attempts if warehouse.exists(p := warehouse.load_path(load_id, a, table))]
        schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
        parts = [warehouse.spark.read.schema(schema).parquet(p).select(*columns) for p in paths]
        return reduce(DataFrame.unionByName, parts) if parts else warehouse.spark.createDataFrame([], schema)

    root = written(root_table, ROW_ID, "project_code")
    owners = root.withColumnRenamed(ROW_ID, PARENT_ID)
    parts = [root.groupBy("project_code").agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(root_table))]
    for name in table_names(root_table)[1:]:
        per_parent = written(name, PARENT_ID).groupBy(PARENT_ID).agg(F.count(F.lit(1)).alias("n"))
        per_project = per_parent.join(owners, PARENT_ID).groupBy("project_code").agg(F.sum("n").alias("row_count"))
        parts.append(per_project.withColumn("table_name", F.lit(name)))
    return reduce(DataFrame.unionByName, parts)


def export_query(
    warehouse: Warehouse,
    sql: str,
    params: Mapping[str, Any] | None,
    tables: Tables,
    dataset: str,
    root_table: str = ROOT_TABLE,
    load_id: str | None = None,
    max_nesting: int = 2,
) -> DataFrame:
    """Load whatever a statement over the source tables selects, in place of the dataset's earlier load.

    Plain columns go to the root table, records become columns ``a__b``, and
    each list a child table ``parent__column`` linked to its parent row; lists
    deeper than ``max_nesting`` stay JSON text. Values are bound by name.
    Returns the ledger rows of the load.
    """
    load_id, ds = load_id or new_load_id(), dataset.lower()
    if warehouse.recorded(load_id, [ds]):
        return warehouse.write_load({}, load_id, {ds: ""})
    rows = content_row_ids(read_query(warehouse.spark, sql, params, tables), root_table).withColumn(LOAD_ID, F.lit(load_id))
    # Written once: every table of the load comes from the same rows, also if the statement is not repeatable.
    rows = stage(warehouse, rows, load_id, root_table)
    return warehouse.write_load(normalize(rows, root_table, max_nesting), load_id, {ds: ""})


def export_every_project(
    tables: Tables,
    warehouse: Warehouse,
    root_table: str = ROOT_TABLE,
    load_id: str | None = None,
) -> DataFrame:
    """Export every project into its own dataset in one pass over shared scans.

    Each of the five tables is written once, partitioned by dataset, for all
    projects together. Keys that lower-case alike name one dataset: the first
    of them by code point fills it, the rows of the others are written beside
    it and stay unpublished. Datasets that already have this load are left as
    they are. Returns ``pkey, table_name, row_count`` per project and table,
    zero for tables a project leaves empty.
    """
    load_id = load_id or new_load_id()
    # The project lookup is a fixed-size table: its keys name the datasets.
    keys = sorted(r["pkey"] for r in tables["project"].select("pkey").distinct().collect())
    codes: dict[str, str] = {}
    for key in keys:
        codes.setdefault(dataset_name(key), key)
    done = warehouse.recorded(load_id, list(codes))
    open_keys = [key for key in keys if dataset_name(key) not in done]
    if open_keys:
        scoped = {**tables, "project": tables["project"].where(F.col("pkey").isin(open_keys))}
        beside = F.col("project_code").isin([key for key in keys if codes[dataset_name(key)] != key])
        named = F.when(beside, F.concat_ws("~", DATASET_COLUMN, "project_code")).otherwise(F.col(DATASET_COLUMN))
        root = export_root(scoped, None, load_id, root_table, with_dataset=True).withColumn(DATASET_COLUMN, named)
        root = stage(warehouse, root, load_id, root_table)
        parts = {root_table: root, **export_children(scoped, root, None, root_table)}
        warehouse.write_load(parts, load_id, {d: key for d, key in codes.items() if d not in done}, dataset_column=DATASET_COLUMN)
    written = rows_per_project(warehouse, load_id, list(codes), root_table)
    grid = tables["project"].select("pkey", F.explode(F.array(*[F.lit(n) for n in table_names(root_table)])).alias("table_name"))
    return grid.join(written.withColumnRenamed("project_code", "pkey"), ["pkey", "table_name"], "left").select(
        "pkey", "table_name", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count")
    )


def datasets_readback(tables: Tables, warehouse: Warehouse, root_table: str = ROOT_TABLE, load_id: str | None = None) -> DataFrame:
    """What each dataset's tables hold after all projects were exported.

    ``foreign_rows`` counts rows of issues that are not of the dataset's
    project. The published files of all datasets are read together, table by
    table; their folders name the datasets.
    """
    export_every_project(tables, warehouse, root_table, load_id)
    entries = warehouse.published_entries()
    owners = {d: e["project_code"] for (d, _), e in entries.items()}
    spark = warehouse.spark
    own = issue_scalars(tables).select(F.col("id").alias("__id"), "project_code").distinct()
    parts = []
    for table in table_names(root_table):
        loads = {(e["load_id"], e["attempt"]) for (_, t), e in entries.items() if t == table and e["row_count"]}
        schema = T.StructType([T.StructField("id", T.LongType()), T.StructField(DATASET_COLUMN, T.StringType())])
        rows = [spark.read.schema(schema).parquet(warehouse.load_path(load, attempt, table)).where(
            F.col(DATASET_COLUMN).isin([d for (d, t), e in entries.items() if t == table and (e["load_id"], e["attempt"]) == (load, attempt)])
        ) for load, attempt in sorted(loads)]
        per_issue = reduce(DataFrame.unionByName, rows, spark.createDataFrame([], schema)).groupBy(DATASET_COLUMN, "id").agg(F.count(F.lit(1)).alias("n"))
        parts.append(per_issue.withColumn("table_name", F.lit(table)))
    projects = spark.createDataFrame(list(owners.items()), "owned string, owner string")
    issues = reduce(DataFrame.unionByName, parts).join(projects, F.col(DATASET_COLUMN) == F.col("owned")).join(own, F.col("id") == F.col("__id"), "left")
    foreign = F.when(F.col("project_code").eqNullSafe(F.col("owner")), 0).otherwise(F.col("n"))
    found = issues.groupBy(DATASET_COLUMN, "table_name").agg(
        F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("issues"), F.min("id").alias("first_issue"), F.max("id").alias("last_issue"), F.sum(foreign).alias("foreign_rows")
    )
    grid = spark.createDataFrame([(d, t) for d in owners for t in table_names(root_table)], "dataset string, table_name string")
    counted = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "issues")]
    name = F.substring(DATASET_COLUMN, len(DATASET_PREFIX) + 1, 1_000_000).alias(DATASET_COLUMN)
    return grid.join(found, [DATASET_COLUMN, "table_name"], "left").select(name, "table_name", *counted, "first_issue", "last_issue", F.coalesce("foreign_rows", F.lit(0)).cast("bigint").alias("foreign_rows"))


def renest_documents(warehouse: Warehouse, dataset: str, root_table: str = ROOT_TABLE) -> DataFrame:
    """Rebuild issue documents from a dataset's five published tables."""
    root = warehouse.read_table(dataset, root_table)
    children = {c: warehouse.read_table(dataset, child_table(root_table, c)) for c in COLLECTIONS}
    rebuilt = renest(root, children, COLLECTIONS, scalar=("etiquettes",))
    return rebuilt.select(*DOCUMENT_COLUMNS)


def unnest(tables: Tables, project_key: str | None, column: str) -> DataFrame:
    """One collection of a project's documents as a child table: ``id``, ``_list_idx`` and the element fields.

    One row per element of each issue's array, numbered in the array's sort
    order, built from the child rows without assembling any array.
    """
    key = require_key(project_key)
    elements = child_elements(tables, project_filter(tables, key))[column]
    fields = COLLECTIONS[column]
    return positions(elements, "id", fields, LIST_IDX).select("id", LIST_IDX, *fields)
