"""Normalising nested rows into linked parent and child tables.

``normalize`` walks a DataFrame's schema once on the driver and emits plain
projections: structs become ``a__b`` columns, arrays become child tables
``<parent>__<column>`` through ``posexplode`` (so NULL and empty arrays give no
child rows, while NULL elements keep theirs), and anything nested deeper than
``max_nesting`` stays as JSON text. Each struct or array adds one level; the
fields of an array's element struct sit on the array's level.

Lineage: every root row gets a content-derived ``_row_id`` and the ``_load_id``;
every child row gets ``_parent_id`` (its parent's ``_row_id``), ``_list_idx``
(its 0-based position) and its own ``_row_id``. Ids depend only on content and
position, never on partitioning, so task retries and reruns reproduce them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from issue_mart.functions.values import to_json_text

ROW_ID = "_row_id"
PARENT_ID = "_parent_id"
LIST_IDX = "_list_idx"
LOAD_ID = "_load_id"
SEPARATOR = "__"


class NameCollisionError(ValueError):
    """Two fields normalise to the same column name."""


def snake_case(name: str) -> str:
    """``dueDate`` -> ``due_date``; other characters outside ``[a-z0-9_]`` become ``_``."""
    s = re.sub(r"(?<=[a-z0-9])([A-Z])", r"_\1", name)
    s = re.sub(r"(?<=[A-Z])([A-Z][a-z])", r"_\1", s)
    s = re.sub(r"[^a-z0-9_]", "_", s.lower())
    return s


@dataclass
class _Frame:
    """Columns of one output table under construction."""

    columns: list[Column] = field(default_factory=list)
    names: list[str] = field(default_factory=list)

    def add(self, name: str, col: Column, origin: str) -> None:
        if name in self.names:
            raise NameCollisionError(f"{origin!r} normalises to {name!r}, which another field already uses")
        self.names.append(name)
        self.columns.append(col.alias(name))


def _flatten(
    frame: _Frame,
    col: Column,
    dtype: T.DataType,
    name: str,
    level: int,
    max_nesting: int,
    arrays: list[tuple[str, Column, T.ArrayType, int]],
) -> None:
    if isinstance(dtype, T.StructType):
        if level + 1 > max_nesting:
            frame.add(name, to_json_text(col), name)
            return
        for f in dtype.fields:
            child = f"{name}{SEPARATOR}{snake_case(f.name)}" if name else snake_case(f.name)
            _flatten(frame, col[f.name], f.dataType, child, level + 1, max_nesting, arrays)
    elif isinstance(dtype, (T.ArrayType, T.MapType)):
        if isinstance(dtype, T.MapType) or level + 1 > max_nesting:
            frame.add(name, to_json_text(col), name)
            return
        arrays.append((name, col, dtype, level + 1))
    else:
        frame.add(name, col, name)


def content_row_ids(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Add ``_row_id``: a hash of the table name and the row's content.

    Identical rows are told apart by their rank among themselves, which is
    all a rerun needs to reproduce the same set of ids. ``partition_by``
    (for example the natural key) narrows that ranking to small groups.
    """
    content = F.sha2(F.concat(F.lit(table + "\u0000"), F.to_json(F.struct(*[F.col(c) for c in df.columns]))), 256)
    w = Window.partitionBy(*partition_by, "__content").orderBy("__content")
    return (
        df.withColumn("__content", content)
        .withColumn("__copy", F.row_number().over(w))
        .withColumn(ROW_ID, F.sha2(F.concat_ws("/", F.col("__content"), F.col("__copy").cast("string")), 256))
        .drop("__content", "__copy")
    )


def normalize(
    df: DataFrame,
    table: str,
    max_nesting: int = 2,
    root_key: Sequence[str] = (),
    load_id: str | None = None,
    with_lineage: bool = True,
) -> dict[str, DataFrame]:
    """Split ``df`` into ``{table: root, table__col: child, ...}``.

    ``root_key`` columns are copied into every child table so a child row can
    be joined to its root without walking the parent chain. Rows that already
    have a ``_row_id`` keep it.
    """
    if with_lineage:
        df = df if ROW_ID in df.columns else content_row_ids(df, table, partition_by=root_key)
        if load_id is not None:
            df = df.withColumn(LOAD_ID, F.lit(load_id))
    lineage = [c for c in (ROW_ID, LOAD_ID) if c in df.columns]
    key_cols = list(root_key)
    out: dict[str, DataFrame] = {}
    _emit(out, df, table, level=0, max_nesting=max_nesting, carry=key_cols, lineage=lineage, with_lineage=with_lineage)
    return out


def _emit(
    out: dict[str, DataFrame],
    df: DataFrame,
    table: str,
    level: int,
    max_nesting: int,
    carry: list[str],
    lineage: list[str],
    with_lineage: bool,
) -> None:
    frame = _Frame()
    arrays: list[tuple[str, Column, T.ArrayType, int]] = []
    reserved = set(carry) | set(lineage) | {PARENT_ID, LIST_IDX}
    for c in carry + [x for x in (PARENT_ID, LIST_IDX) if x in df.columns]:
        frame.add(c, F.col(c), c)
    for f in df.schema.fields:
        if f.name in reserved:
            continue
        _flatten(frame, F.col(f"`{f.name}`"), f.dataType, snake_case(f.name), level, max_nesting, arrays)
    for c in lineage:
        frame.add(c, F.col(c), c)
    if table in out:
        raise NameCollisionError(f"two lists normalise to the table name {table!r}")
    out[table] = df.select(*frame.columns)
    for name, col, dtype, child_level in arrays:
        child_table = f"{table}{SEPARATOR}{name}"
        parent_cols = [F.col(c) for c in carry]
        if with_lineage:
            parent_cols.append(F.col(ROW_ID).alias(PARENT_ID))
        exploded = df.select(*parent_cols, F.posexplode(col).alias("__pos", "__element"))
        element = dtype.elementType
        if isinstance(element, T.StructType):
            fields = [F.col("__element")[f.name].alias(f.name) for f in element.fields]
        else:
            fields = [F.col("__element").alias("value")]
        child = exploded.select(*[F.col(c) for c in carry], *([F.col(PARENT_ID)] if with_lineage else []), F.col("__pos").cast("bigint").alias(LIST_IDX), *fields)
        child_lineage: list[str] = []
        if with_lineage:
            child = child.withColumn(
                ROW_ID, F.sha2(F.concat_ws("/", F.col(PARENT_ID), F.lit(child_table), F.col(LIST_IDX).cast("string")), 256)
            )
            child_lineage = [ROW_ID]
        _emit(out, child, child_table, child_level, max_nesting, carry, child_lineage, with_lineage)


def renest(
    root: DataFrame,
    children: dict[str, DataFrame],
    fields: dict[str, Sequence[str]],
    scalar: Sequence[str] = (),
) -> DataFrame:
    """Rebuild array columns from child tables written by ``normalize``.

    ``children`` maps an array column to its child table; ``fields`` lists the
    element fields to gather. Elements are ordered by ``_list_idx``; a parent
    without child rows gets NULL, not an empty array. Children are grouped by
    their parent's ``_row_id``, then joined back to the root.
    """
    out = root
    for column, child in children.items():
        names = list(fields[column])
        element = F.struct(F.col(LIST_IDX), *[F.col(n) for n in names])
        gathered = F.transform(F.array_sort(F.collect_list(element)), lambda e: e[names[0]] if column in scalar else F.struct(*[e[n].alias(n) for n in names]))
        per_parent = child.groupBy(F.col(PARENT_ID).alias(ROW_ID)).agg(gathered.alias(column))
        out = out.join(per_parent, ROW_ID, "left")
    return out
