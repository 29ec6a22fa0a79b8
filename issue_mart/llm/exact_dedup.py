"""Exact duplicates by deterministic block naming.

Every text is cut into blocks of a fixed number of characters. The distinct
blocks are sorted and numbered, so each block has an integer name and equal
blocks have equal names. Adjacent names of a document are then paired, the
distinct pairs are sorted and numbered in turn, and so on until each document
has one name. Two documents of the same level share a name exactly when their
texts are equal: a name stands for a text, not for a hash of it.

A 128-bit hash only routes a block to its name without sending the text
through a second shuffle. The names table proves that no two blocks share a
hash; if they ever did, the naming starts again with another salt.

Copies are merged before they leave a task, and the joins carry numbers only,
so a text that makes up a third of the corpus is no hot spot.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issue_mart.llm.storage import stored

#: Runs of ASCII white space other than a single space, which would only be replaced by itself.
WHITE_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
BLOCK_CHARS = 4096


def _numbered(distinct: DataFrame, order: list[str]) -> DataFrame:
    """Each distinct row with an integer name that follows the sort order within its partition."""
    return distinct.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def _named_blocks(texts: DataFrame, block_chars: int) -> DataFrame:
    """One row per block: id, digest, position ``i``, block count ``n``, ``name``."""
    cut = F.regexp_extract_all("norm", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    blocks = F.when(F.length("norm") <= block_chars, F.array("norm")).otherwise(cut)
    rows = texts.withColumn("blocks", blocks).select("id", "digest", F.size("blocks").alias("n"), F.posexplode("blocks").alias("i", "block"))
    for salt in itertools.count():
        routed = rows.withColumns({"h1": F.xxhash64("block", F.lit(salt)), "h2": F.xxhash64(F.lit(salt), "block")})
        names = stored(_numbered(routed.select("h1", "h2", "block").distinct(), ["block"]).select("h1", "h2", "name"), "block-names")
        if names.groupBy("h1", "h2").count().where("count > 1").isEmpty():
            return stored(routed.drop("block").join(names, ["h1", "h2"]).select("id", "digest", "i", "n", "name"), "blocks")


def text_identities(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``(id, digest, level, name)`` for every row of ``docs``; equal texts, and only they, agree in (level, name).

    Texts count as equal when they are identical after each run of ASCII white
    space is replaced by one space; a null text counts as empty. ``digest`` is
    the SHA-256 of that normalised text. Other columns are ignored. Rows that
    repeat both id and text each get their own row; an empty table gives an
    empty result.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.regexp_replace(F.coalesce(F.col(text_column), F.lit("")), WHITE_SPACE, " ").alias("norm"))
    texts = texts.withColumn("digest", F.unhex(F.sha2("norm", 256)))
    blocks = _named_blocks(texts, block_chars)
    rows = blocks.where("i = 0").select("id", "digest", "n", "name")
    found = rows.where("n = 1").select("id", "digest", F.lit(0).alias("level"), "name")
    longest = blocks.agg(F.max("n")).first()[0] or 1
    # Rows that repeat an id and a text have the same blocks, so one of them is enough here.
    open_rows = blocks.where("n > 1").select("id", "digest", "i", "n", "name")
    level, long_texts = 0, []
    while longest > 1:
        level, longest = level + 1, (longest + 1) // 2
        even = F.col("i") % 2 == 0
        pairs = open_rows.groupBy("id", "digest", "n", F.expr("i div 2").alias("i")).agg(
            F.max(F.when(even, F.col("name"))).alias("left"), F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("right")
        )
        pairs = stored(pairs, "name-pairs")
        names = stored(_numbered(pairs.select("left", "right").distinct(), ["left", "right"]), "pair-names")
        named = stored(pairs.join(names, ["left", "right"]).select("id", "digest", "i", F.expr("cast((n + 1) div 2 as int)").alias("n"), "name"), "named-pairs")
        long_texts.append(named.where("n = 1").select("id", "digest", F.lit(level).alias("level"), "name"))
        open_rows = named.where("n > 1")
    for done in long_texts:
        same_row = rows["id"].eqNullSafe(done["id"]) & (rows["digest"] == done["digest"])
        found = found.unionByName(rows.where("n > 1").join(done, same_row).select(rows["id"], rows["digest"], done["level"], done["name"]))
    return found


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: which row of its group of equal texts stays.

    Columns: the id, ``keep_id`` (smallest id of the group, nulls last),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text. Rows
    that repeat the kept row's id are all marked as kept.
    """
    members = stored(text_identities(docs, id_column, text_column), "identities")
    groups = members.groupBy("level", "name").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return members.join(groups, ["level", "name"]).select(
        F.col("id").alias(id_column), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )
