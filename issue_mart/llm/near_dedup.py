"""Near-duplicate documents through an inverted join of MinHash signatures.

1. Every document's set of five-word shingles gives a signature of 64 minimum
   hashes. Documents with equal sets are one class, represented by its
   smallest id, so copies cost nothing from here on.
2. Each class is posted under its 64 (coordinate, value) pairs. Two classes at
   the wanted similarity collide in at least ``least_matches`` of them (the
   chance to fall short is below one in ten million). Values that nobody
   shares are skipped, and so are classes with fewer shared values than that.
   For the rest a prefix is enough: partners must meet in one of a class's
   rarest ``shared - least_matches + 1`` lists.
3. Classes that meet in a list belong to one family. A family is found by
   linking each member of a list to the list's first, never pair by pair.
4. Within a family, the collisions of all signatures are counted, and pairs
   with fewer than ``least_matches`` are dropped. What the others connect is
   compared by the full shingle sets, and only as many links are returned as
   are needed to connect what is linked. Large families are compared block by
   block, so a task's memory is bounded.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issue_mart.llm.shingles import mixed, shingle_sets
from issue_mart.llm.storage import stored
from issue_mart.operators.graph import connected_components

COORDINATES = 64
SIMILARITY_PERCENT = 75
MISS_CHANCE = 1e-7
#: Classes of one family that are held in memory together are at most twice this many.
FAMILY_BLOCK = 2048
COLUMN_BLOCK = 2048

_multipliers = mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def least_matches(percent: int = SIMILARITY_PERCENT, coordinates: int = COORDINATES, miss: float = MISS_CHANCE) -> int:
    """The most collisions that two sets of this similarity reach but for a chance of ``miss``."""
    p, below = percent / 100, 0.0
    for t in range(coordinates):
        below += comb(coordinates, t) * p**t * (1 - p) ** (coordinates - t)
        if below > miss:
            return max(1, t)
    return coordinates


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest of each coordinate's hashes for every set; zeros for an empty one.

    All 64 bits are kept: the minima of large sets crowd near zero, and
    shorter ones would soon be shared by unrelated documents.
    """
    n = np.array([len(s) for s in sets], dtype=np.int64)
    out, some = np.zeros((len(sets), COORDINATES), dtype=np.uint64), np.flatnonzero(n)
    if len(some):
        joined, starts = np.concatenate(sets), (np.cumsum(n) - n)[some]
        for k, m in enumerate(_multipliers):
            out[some, k] = np.minimum.reduceat(joined * m, starts)
    return out


def _sketch(batches):
    """Per document: size and 128-bit fingerprint of its shingle set, and its signature."""
    for rows in batches:
        sizes, first, second, found = [], [], [], []
        for _, sets in shingle_sets(rows.column(1).to_pylist()):
            n = np.array([len(s) for s in sets])
            some = np.flatnonzero(n)
            sums = np.zeros((2, len(sets)), dtype=np.uint64)
            if len(some):
                joined = np.concatenate(sets)
                starts = (np.cumsum(n) - n)[some]
                sums[0, some] = np.add.reduceat(joined, starts)
                sums[1, some] = np.add.reduceat(mixed(joined), starts)
            sizes.append(n), first.append(sums[0]), second.append(sums[1]), found.append(signatures(sets))
        if sizes:
            flat = np.concatenate(found).view(np.int64).ravel()
            offsets = np.arange(0, len(flat) + 1, COORDINATES, dtype=np.int32)
            columns = [rows.column(0), pa.array(np.concatenate(sizes), pa.int64()), *(pa.array(np.concatenate(x).view(np.int64)) for x in (first, second))]
            yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(offsets, flat)], names=["id", "n_shingles", "f1", "f2", "signature"])


def matched_groups(sets: list[np.ndarray], least: int) -> list[np.ndarray]:
    """The sets that are connected by pairs whose signatures collide in ``least`` coordinates or more."""
    found = signatures(sets)
    matches = np.zeros((len(sets), len(sets)), dtype=np.uint8)
    for values in found.T:
        matches += values[:, None] == values[None, :]
    return [np.array(g) for g in _connected(matches >= least) if len(g) > 1]


def _connected(near: np.ndarray) -> list[list[int]]:
    """Groups of a symmetric relation; each member but the first follows one that it is related to."""
    groups, waiting = [], np.ones(len(near), dtype=bool)
    for root in range(len(near)):
        if not waiting[root]:
            continue
        waiting[root], group, at = False, [root], 0
        while at < len(group):
            found = np.flatnonzero(near[group[at]] & waiting)
            waiting[found] = False
            group += found.tolist()
            at += 1
        groups.append(group)
    return groups


def linked_pairs(sets: list[np.ndarray], percent: int = SIMILARITY_PERCENT) -> list[tuple[int, int]]:
    """Links that connect what is connected by pairs of ``percent`` similarity or more, from exact set sizes."""
    m, sizes = len(sets), np.array([len(s) for s in sets], dtype=np.int64)
    shingles, row = np.concatenate(sets), np.repeat(np.arange(m), sizes)
    _, column, count = np.unique(shingles, return_inverse=True, return_counts=True)
    shared = count[column] > 1
    rank = np.cumsum(count > 1) - 1
    row, column = row[shared], rank[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((m, m), dtype=np.float32)  # exact: counts stay far below 2^24
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMN_BLOCK):
        a, b = np.searchsorted(column, [first, first + COLUMN_BLOCK])
        has = np.zeros((m, COLUMN_BLOCK), dtype=np.float32)
        has[row[a:b], column[a:b] - first] = 1
        common += has @ has.T
    common = common.astype(np.int64)
    near = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    return [(group[0], other) for group in _connected(near) for other in group[1:]]


def _family_links(percent: int):
    def links(members: pd.DataFrame) -> pd.DataFrame:
        sets = [s for _, chunk in shingle_sets(members["text"].tolist()) for s in chunk]
        ids = members["id"].to_numpy()
        found = [(g[a], g[b]) for g in matched_groups(sets, least_matches(percent)) for a, b in linked_pairs([sets[k] for k in g], percent)]
        return pd.DataFrame({"src": [ids[a] for a, _ in found], "dst": [ids[b] for _, b in found]}, dtype=members["id"].dtype)

    return links


def _families(classes: DataFrame, percent: int) -> DataFrame:
    """``(id, family)`` of every class that may have a partner."""
    least = least_matches(percent)
    # Each coordinate has hashes of its own, so a value names its coordinate as well.
    posts = classes.select("id", F.explode("signature").alias("key"))
    shared = posts.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    lists = posts.join(shared, "key").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("n", "key"))).alias("lists"))
    prefix = F.slice("lists", 1, F.size("lists") - (least - 1))
    met = stored(lists.where(F.size("lists") >= least).select("id", F.explode(prefix).alias("list")).select("id", "list.key"), "signature-lists")
    first = met.groupBy("key").agg(F.min("id").alias("first"))
    # A class meets the first ones of all its lists. Linking these and the class to the smallest of them connects the
    # same classes with about one edge for each, since the members of a group meet the same first ones.
    firsts = met.join(first, "key").groupBy("id").agg(F.collect_set("first").alias("firsts"))
    linked = firsts.select(F.explode(F.array_append("firsts", F.col("id"))).alias("id"), F.array_min("firsts").alias("first"))
    edges = linked.where("id != first").distinct()
    return connected_components(edges, "id", "first").select(F.col("vertex").alias("id"), F.col("component").alias("family"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row per row of ``docs`` with the component of near duplicates that it belongs to.

    Two documents are linked when the shingles they share make up at least
    ``percent`` of all shingles that either has. Columns: the id, ``n_shingles``,
    ``component_id`` (smallest id reachable over links) and ``kept`` (whether
    that is the row's own id). A text that is null or has no words is linked
    with nothing. A row with a null id is kept, with a null component; rows
    that repeat an id count as one document with all their links.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    rows = stored(texts.mapInArrow(_sketch, f"id {kind}, n_shingles long, f1 long, f2 long, signature array<long>"), "signatures")
    same_set = ["n_shingles", "f1", "f2"]
    usable = rows.where("n_shingles > 0 and id is not null")
    members = stored(usable.groupBy(*same_set).agg(F.min("id").alias("class_id")), "classes")
    first = members.select(*same_set, F.col("class_id").alias("id"))
    classes = usable.join(first, [*same_set, "id"]).select("id", "signature")
    families = stored(_families(classes, percent), "families")
    blocks = families.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / FAMILY_BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own")))
    placed = families.join(blocks, "family").withColumn("own", own).withColumn("other", F.explode(others))
    placed = placed.select("id", "family", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    # Written first, so that Spark knows its size: few families leave the other texts where they are.
    placed = stored(placed, "family-blocks")
    links = texts.join(placed, "id").groupBy("family", "a", "b").applyInPandas(_family_links(percent), f"src {kind}, dst {kind}")
    components = connected_components(stored(links, "links")).select(F.col("vertex").alias("class_id"), "component")
    of_class = members.join(components, "class_id", "left").select(*same_set, F.coalesce("component", "class_id").alias("found"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("found", "id"))
    out = rows.drop("signature").join(of_class, same_set, "left").withColumn("component_id", component)
    return out.select(F.col("id").alias(id_column), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
