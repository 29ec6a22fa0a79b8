"""Exact set-similarity self-join by Jaccard threshold, with prefix filtering.

Each set's tokens are ordered by global frequency, rarest first. Two sets with
Jaccard similarity >= t share at least ``ceil(t * n)`` tokens, n being the size
of either, so the first k of the shared ones lie among the first
``n - ceil(t * n) + k`` tokens of each (their prefixes). Only pairs that share
k prefix tokens are ever compared, and sizes outside ``[t * n, n / t]`` are
skipped. With one token, the groups to compare would grow with the number of
sets, as a vocabulary hardly grows; few sets share several. Candidates are
verified with the exact Jaccard over the full sets, so the result is exact: no
pair is missed and none is reported below the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Prefix tokens that two sets must share to be compared, if sets of the least size must share so many.
SHARED_TOKENS = 3


def word_set(text_col: str):
    """Distinct lower-cased words split on runs of white space, empty pieces dropped."""
    words = F.split(F.lower(F.col(text_col)), r"\s+")
    return F.array_distinct(F.filter(words, lambda w: F.length(w) > 0))


def candidate_pairs(base: DataFrame, threshold: float, block: Sequence[str] = (), min_size: int = 1) -> DataFrame:
    """Pairs ``(a, b)`` of the sets ``id, tokens`` that may reach the threshold: all that do, and few others."""
    exploded = base.select(*block, "id", F.explode("tokens").alias("token"))
    frequency = exploded.groupBy("token").agg(F.count(F.lit(1)).alias("freq"))
    ranked = (
        exploded.join(frequency, "token")
        .groupBy(*block, "id")
        .agg(F.sort_array(F.collect_list(F.struct("freq", "token"))).alias("ordered"))
    )
    # A hair below the threshold, so that float rounding can only lengthen
    # prefixes and widen the size window, never drop a true pair.
    loose = threshold - 1e-9
    together = max(1, min(SHARED_TOKENS, math.ceil(loose * min_size)))
    n = F.size("ordered")
    prefix_len = n - F.ceil(F.lit(loose) * n).cast("int") + together
    keys = ranked.select(
        *block, "id", n.alias("n"), F.slice("ordered.token", 1, prefix_len).alias("rest"), F.lit(0).cast("bigint").alias("token")
    )
    # One row for every choice of so many prefix tokens, in their order; equal hashes of other choices are sorted out below.
    for _ in range(together):
        chosen = keys.select(*block, "id", "n", "rest", F.col("token").alias("before"), F.posexplode("rest").alias("at", "next"))
        keys = chosen.select(
            *block, "id", "n", F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"), F.xxhash64("before", "next").alias("token")
        )
    a = keys.select(*[F.col(c).alias(f"a_{c}") for c in block], F.col("id").alias("a"), F.col("n").alias("na"), F.col("token").alias("a_token"))
    b = keys.select(*[F.col(c).alias(f"b_{c}") for c in block], F.col("id").alias("b"), F.col("n").alias("nb"), F.col("token").alias("b_token"))
    cond = [a["a_token"] == b["b_token"], a["a"] < b["b"]]
    cond += [a[f"a_{c}"] == b[f"b_{c}"] for c in block]
    cond += [b["nb"] >= F.lit(loose) * a["na"], a["na"] >= F.lit(loose) * b["nb"]]
    return a.join(b, cond).select("a", "b").distinct()


def jaccard_pairs(
    sets: DataFrame,
    id_col: str,
    set_col: str,
    threshold: float,
    block: Sequence[str] = (),
    min_size: int = 1,
) -> DataFrame:
    """Pairs ``(a, b, jaccard)`` with ``a < b``, same ``block`` values and Jaccard >= ``threshold``."""
    base = sets.select(*block, F.col(id_col).alias("id"), F.col(set_col).alias("tokens")).where(F.size("tokens") >= min_size)
    candidates = candidate_pairs(base, threshold, block, min_size)
    full = base.select(F.col("id").alias("__id"), "tokens")
    with_a = candidates.join(full.select(F.col("__id").alias("a"), F.col("tokens").alias("ta")), "a")
    with_b = with_a.join(full.select(F.col("__id").alias("b"), F.col("tokens").alias("tb")), "b")
    shared = F.size(F.array_intersect("ta", "tb"))
    union = F.size("ta") + F.size("tb") - shared
    scored = with_b.select("a", "b", (shared.cast("double") / union.cast("double")).alias("jaccard"))
    return scored.where(F.col("jaccard") >= F.lit(threshold) - F.lit(1e-12))
