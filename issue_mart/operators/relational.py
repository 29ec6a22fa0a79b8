"""Generic relational building blocks: lookups, role resolution, child collections.

These know nothing about issue trackers. They are plain DataFrame
transformations, so Catalyst prunes columns, pushes filters into scans and picks
the join strategy. Lookups carry no broadcast hint: Spark broadcasts a side only
when its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (and
AQE re-checks the real size at run time), otherwise it falls back to a shuffled
join, so nothing that grows with the data is broadcast unchecked.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_tags = itertools.count()


def lookup(
    df: DataFrame,
    dim: DataFrame,
    left_key: str | Column,
    right_key: str,
    columns: Mapping[str, str],
    how: str = "left",
) -> DataFrame:
    """Add ``columns`` (output name -> dimension column) from ``dim`` by key equality.

    Plain ``==``: a NULL key matches nothing. The dimension is not
    de-duplicated, so a repeated key multiplies rows, as a SQL join does.
    """
    tag = f"__lookup_key_{next(_tags)}"
    side = dim.select(F.col(right_key).alias(tag), *[F.col(src).alias(dst) for dst, src in columns.items()])
    left = F.col(left_key) if isinstance(left_key, str) else left_key
    return df.join(side, left == side[tag], how).drop(tag)


def resolve_user(
    df: DataFrame,
    users: DataFrame,
    key_column: str,
    output: str,
    user_key: str = "user_key",
    user_name: str = "lower_user_name",
) -> DataFrame:
    """Left-join a user key column to the user's name.

    An unknown or NULL key gives NULL (no fallback to the key); a key held by k
    user rows gives k rows.
    """
    return lookup(df, users, key_column, user_key, {output: user_name}, "left")


def resolve_roles(df: DataFrame, users: DataFrame, roles: Mapping[str, str]) -> DataFrame:
    """Resolve several user-key columns (role column -> output name) against one table."""
    for key_column, output in roles.items():
        df = resolve_user(df, users, key_column, output)
    return df


def collect_sorted(
    child: DataFrame,
    key: str,
    fields: Sequence[str],
    output: str,
    scalar: bool = False,
    key_alias: str | None = None,
) -> DataFrame:
    """One row per ``key`` holding all its child rows as a sorted array.

    Elements keep repeats and NULLs: each is collected inside a struct, since a
    bare NULL would be dropped by ``collect_list``. Arrays sort ascending by
    their fields in order, NULLs first, strings by code point. With ``scalar``
    the single field is unwrapped into an array of plain values.

    The aggregate is partial on the map side (``collect_list`` merges partial
    buffers), so a hot key ships one partial array per map task, not its rows.
    """
    element = F.struct(*[F.col(f) for f in fields])
    collected = F.sort_array(F.collect_list(element))
    if scalar:
        (only,) = fields
        collected = F.transform(collected, lambda e: e[only])
    return child.groupBy(F.col(key).alias(key_alias or key)).agg(collected.alias(output))


def attach(parent: DataFrame, key: str, collections: Sequence[DataFrame]) -> DataFrame:
    """Left-join per-key aggregates to ``parent``; a key with no children gets NULL.

    Each collection must already be one row per key, so no join multiplies or
    loses parent rows. All joins share the key, so the parent is shuffled once
    and each aggregate arrives already partitioned by it.
    """
    for coll in collections:
        parent = parent.join(coll, on=key, how="left")
    return parent


def scope(child: DataFrame, child_key: str, parents: DataFrame, parent_key: str) -> DataFrame:
    """Keep the child rows whose key is among ``parents``' keys (a semi-join)."""
    ids = parents.select(F.col(parent_key).alias("__scope_key"))
    return child.join(ids, F.col(child_key) == F.col("__scope_key"), "left_semi")
