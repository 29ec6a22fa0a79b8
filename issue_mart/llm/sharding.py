"""Contiguous shards with the smallest possible largest shard.

Rows with equal texts form a group that is never split. Groups stand in the
order of a 64-bit hash of their text, and a shard is a range of that order.
A binary search finds the smallest capacity with which a greedy pass needs no
more than the wanted number of shards.

The driver never sees the groups. It holds the byte sums of a few thousand key
ranges; where a cut falls inside a range, only that range is summed again in
finer steps. This repeats until every cut falls between two groups, so the
result is that of a search over all group sizes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issue_mart.llm.storage import stored
from issue_mart.operators.ranking import positions

ROW_OVERHEAD = 8
FIRST_BITS, MORE_BITS = 12, 8


class SizeProfile:
    """Byte sums of consecutive key ranges; ``whole`` marks ranges that hold a single group."""

    def __init__(self, low, high, size):
        order = np.argsort(np.asarray(low, dtype=np.int64), kind="stable")
        self.low, self.high = np.asarray(low, dtype=np.int64)[order], np.asarray(high, dtype=np.int64)[order]
        self.size = np.asarray(size, dtype=np.int64)[order]
        self.whole = self.low == self.high
        self.end = np.cumsum(self.size)

    def cut(self, start: int, room: int) -> tuple[int, int | None]:
        """Where a shard that begins at byte ``start`` and holds at most ``room`` bytes ends, and the range it would split."""
        limit = start + room
        k = int(np.searchsorted(self.end, limit, side="right"))
        if k == len(self.end):
            return int(self.end[-1]), None
        before = int(self.end[k] - self.size[k])
        if self.whole[k] or limit == before:
            return max(before, start), None
        return limit, k

    def fits(self, capacity: int, shards: int, start: int = 0) -> bool:
        for _ in range(shards):
            start, _split = self.cut(start, capacity)
            if start == self.end[-1]:
                return True
        return False

    def smallest_capacity(self, shards: int) -> int:
        total = int(self.end[-1])
        low, high = -(-total // shards), total
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.fits(middle, shards) else (middle + 1, high)
        return low

    def plan(self, shards: int) -> tuple[list[int], set[int]]:
        """End of each shard in bytes, and the ranges that a cut would split.

        Within the smallest capacity, each shard takes its even share of what
        is left, so one huge group does not leave the last shards empty.
        """
        capacity, total, start, ends, split = self.smallest_capacity(shards), int(self.end[-1]), 0, [], set()
        for left in range(shards, 0, -1):
            share = min(capacity, -(-(total - start) // left))
            end, inside = self.cut(start, share)
            k = int(np.searchsorted(self.end, end, side="right"))
            if inside is None and k < len(self.end) and self.whole[k]:
                more = int(self.end[k])  # the next group may bring the shard nearer to its share
                if more - start <= capacity and more - start - share < share - (end - start):
                    end = more
            if not self.fits(capacity, left - 1, end) and end < total:
                end, inside = self.cut(start, capacity)
            if inside is not None:
                split.add(inside)
            ends.append(end)
            start = end
        return ends, split


def shard_bounds(groups: DataFrame, shards: int) -> list[int]:
    """Largest key of every shard but the last; ``groups`` has ``key`` and ``size`` columns.

    An empty table gives no bounds, so everything would go to shard 0.
    """

    def summed(rows: DataFrame, bits: int):
        got = rows.groupBy(F.shiftright("key", 64 - bits).alias("range")).agg(F.min("key").alias("low"), F.max("key").alias("high"), F.sum("size").alias("size"))
        return [(r["low"], r["high"], r["size"]) for r in got.collect()]  # at most 2^bits rows, or those of the ranges asked for

    depth: dict[int, int] = {}
    ranges = summed(groups, FIRST_BITS)
    if not ranges:
        return []
    while True:
        profile = SizeProfile(*zip(*ranges, strict=True))
        ends, split = profile.plan(shards)
        if not split:
            at = np.searchsorted(profile.end, ends[:-1], side="right")
            return [int(profile.high[k - 1]) if k else int(profile.low[0]) - 1 for k in at]
        near = {k + d for k in split for d in (-1, 0, 1)}
        chosen = [k for k in near if 0 <= k < len(profile.low) and not profile.whole[k]]
        wanted = F.lit(False)
        for k in chosen:
            wanted = wanted | F.col("key").between(int(profile.low[k]), int(profile.high[k]))
        bits = min(64, max(depth.get(int(profile.low[k]), FIRST_BITS) for k in chosen) + MORE_BITS)
        finer = summed(groups.where(wanted), bits)
        depth |= {low: bits for low, _, _ in finer}
        kept = set(range(len(profile.low))) - set(chosen)
        ranges = [(int(profile.low[k]), int(profile.high[k]), int(profile.size[k])) for k in kept] + finer


def assign_shards(docs: DataFrame, shards: int = 24, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` dealt into ``shards`` shards of nearly equal bytes, equal texts together.

    A row counts the UTF-8 bytes of its text plus 8; a null text counts as
    empty. Columns: the id, ``size``, ``text_crc32``, ``shard`` and ``slot``,
    the row's position within its shard by id, without gaps. Rows that repeat
    an id get slots of their own. With fewer groups than shards, some shards
    stay empty.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(
        F.col(id_column).alias("id"),
        (F.octet_length(text) + ROW_OVERHEAD).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
    )
    rows = stored(rows, "shard-rows")
    shard = F.lit(0)
    for bound in shard_bounds(rows, shards):
        shard = shard + (F.col("key") > bound).cast("int")
    numbered = positions(rows.select("id", "size", "text_crc32", shard.alias("shard")), "shard", ["id", "text_crc32"], "slot")
    return numbered.withColumnRenamed("id", id_column)
