"""Positions within groups, computed without sending a whole group to one task.

``positions`` numbers each row within its key by a sort order, as
``row_number() - 1`` over a window partitioned by the key would, but a window
puts every row of a key in one task, and one hot key (a long-running issue
holding a tenth of all comments) would then be one huge task. Instead:

1. range-partition on (key, order columns) and sort within partitions, so a
   hot key is split across consecutive partitions in sorted order;
2. number rows inside each partition with ``monotonically_increasing_id``
   (consecutive within a partition);
3. count each key's rows per partition — a small table, at most one row per
   key and partition — and turn the counts into per-partition offsets with a
   running sum over the key's few partitions;
4. add the offset back to every row.

The range bounds come from a random sample, so the numbered rows are
checkpointed to the shared checkpoint folder and read from there by both
steps that use them; a lost executor cannot renumber them.

Rows that tie on every order column are interchangeable, so the result does
not depend on how ties are broken.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from issue_mart.session import require_checkpoint_dir


def positions(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str],
    output: str = "_list_idx",
    partitions: int | None = None,
    parents: DataFrame | None = None,
) -> DataFrame:
    """``df`` with ``output``: the 0-based position of each row within its ``key`` by ``order`` (NULLs first).

    With ``parents``, each row comes once for every parent with the same value
    in the key columns that both have, along with the parent's other columns;
    rows without a parent are left out. The parents are joined to the small
    table of offsets, so the rows themselves are not shuffled once more.
    """
    keys = [key] if isinstance(key, str) else list(key)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [*[F.col(k).asc_nulls_first() for k in keys], *[F.col(c).asc_nulls_first() for c in order]]
    ranged = df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
    numbered = ranged.withColumn("__part", F.spark_partition_id()).withColumn("__seq", F.monotonically_increasing_id())
    # Range bounds come from a sample that differs between evaluations, so the
    # numbered rows are checkpointed once and both uses below read that copy.
    require_checkpoint_dir(df.sparkSession)
    numbered = numbered.checkpoint(eager=True)
    runs = numbered.groupBy("__part", *keys).agg(F.min("__seq").alias("__first"), F.count(F.lit(1)).alias("__rows"))
    before = Window.partitionBy(*keys).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.withColumn("__offset", F.coalesce(F.sum("__rows").over(before), F.lit(0)))
    added = []
    if parents is not None:
        offsets = offsets.join(parents, [k for k in keys if k in parents.columns])
        added = [c for c in parents.columns if c not in keys]
    offsets = offsets.select(
        F.col("__part").alias("__o_part"), *[F.col(k).alias(f"__o_{i}") for i, k in enumerate(keys)], "__first", "__offset", *added
    )
    cond = [F.col("__part") == F.col("__o_part")] + [F.col(k).eqNullSafe(F.col(f"__o_{i}")) for i, k in enumerate(keys)]
    joined = numbered.join(offsets, on=cond)
    return joined.select(*df.columns, *added, (F.col("__seq") - F.col("__first") + F.col("__offset")).cast("bigint").alias(output))


def with_next(df: DataFrame, key: str | Sequence[str], order: Sequence[str], columns: Sequence[str], prefix: str = "next_") -> DataFrame:
    """``df`` with ``<prefix><column>`` taken from the next row of the same key by ``order``.

    Like ``lead`` over a window partitioned by the key, but built from
    ``positions`` and an equi-join on (key, position + 1), so no key is ever
    processed whole in one task. The last row of a key gets NULLs, and so
    does ``<prefix>exists``'s absence: ``<prefix>exists`` is false there.
    """
    keys = [key] if isinstance(key, str) else list(key)
    ranked = positions(df, keys, order, "__pos")
    following = ranked.select(
        *[F.col(k).alias(f"__n_{i}") for i, k in enumerate(keys)],
        (F.col("__pos") - 1).alias("__n_pos"),
        *[F.col(c).alias(f"{prefix}{c}") for c in columns],
        F.lit(True).alias(f"{prefix}exists"),
    )
    cond = [F.col(k).eqNullSafe(F.col(f"__n_{i}")) for i, k in enumerate(keys)] + [F.col("__pos") == F.col("__n_pos")]
    joined = ranked.join(following, on=cond, how="left")
    return joined.select(
        *df.columns,
        "__pos",
        *[F.col(f"{prefix}{c}") for c in columns],
        F.coalesce(F.col(f"{prefix}exists"), F.lit(False)).alias(f"{prefix}exists"),
    )
