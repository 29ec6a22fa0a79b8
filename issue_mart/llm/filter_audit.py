"""How filters overlap: what each one removes in every order in which they can run.

One pass over the bytes of a text finds all that the filters ask for. A table
gives each byte's class; the class before it is the state, and the step from
one to the other begins or ends a word. Capitals, symbols and code points are
counted on the way, and the word's bytes go into a hash table whose matches are
verified, so its size is the number of different words.

Each document is reduced to the set of filters that it fails. These sets are
counted, and since there are few of them, the counts answer every question
about every order without another look at the documents.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from issue_mart.llm.shingles import mixed, word_hashes
from issue_mart.llm.storage import portions, stored

#: A: few words, B: few different words, C: many capitals, D: a symbol, E: a copy of an earlier document.
FILTERS = "ABCDE"

SPACE, CAPITAL, SYMBOL, INNER = 1, 2, 4, 8
_classes = np.zeros(256, dtype=np.uint8)
_classes[[0x20, *range(0x09, 0x0E)]] |= SPACE
_classes[range(ord("A"), ord("Z") + 1)] |= CAPITAL
_classes[[ord(c) for c in "#$%&*|"]] |= SYMBOL
_classes[0x80:0xC0] |= INNER  # the bytes of a code point behind its first
_bytes = mixed(np.arange(1, 257, dtype=np.uint64))


def count_distinct(buffer: np.ndarray, doc: np.ndarray, names: np.ndarray, start: np.ndarray, end: np.ndarray, docs: int) -> np.ndarray:
    """Different words of each document; ``names`` are hashes, and words that share one are compared byte by byte."""
    keys = mixed(names ^ mixed(doc.astype(np.uint64) + np.uint64(1)))
    _, first, entry = np.unique(keys, return_index=True, return_inverse=True)
    found = np.bincount(doc[first], minlength=docs)
    again = np.flatnonzero(first[entry] != np.arange(len(entry)))
    held, length = first[entry[again]], end[again] - start[again]
    wrong = (doc[held] != doc[again]) | (end[held] - start[held] != length)
    place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    place = np.minimum(place, np.repeat(end[held] - start[held], length) - 1)
    differs = buffer[np.repeat(start[again], length) + place] != buffer[np.repeat(start[held], length) + place]
    wrong |= np.bincount(np.repeat(np.arange(len(again)), length), differs, len(again)) > 0
    for d in {*doc[again[wrong]].tolist(), *doc[held[wrong]].tolist()}:
        found[d] = len({buffer[a:b].tobytes() for a, b in zip(start[doc == d], end[doc == d], strict=True)})
    return found


def count_texts(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Words, different words, capitals, symbols and code points of every text."""
    buffer = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    classes = _classes[buffer]
    begin = np.cumsum([0, *(len(t) + 1 for t in texts)])
    names, start, end = word_hashes(buffer, _bytes)
    doc = np.searchsorted(begin, start, side="right") - 1
    sums = lambda flags: np.add.reduceat(flags, begin[:-1], dtype=np.int64)
    return {
        "words": np.bincount(doc, minlength=len(texts)),
        "distinct": count_distinct(buffer, doc, names, start, end, len(texts)),
        "capitals": sums(classes & CAPITAL > 0),
        "symbols": sums(classes & SYMBOL > 0),
        "code_points": sums(classes & INNER == 0) - 1,  # without the space behind each text
    }


def failed_filters(texts: list[bytes]) -> np.ndarray:
    """For each text, the filters A to D that it fails, as the bits of a number."""
    n = count_texts(texts)
    few, alike = n["words"] < 200, 100 * n["distinct"] < 50 * n["words"]
    loud, marked = 100 * n["capitals"] > 2 * n["code_points"], n["symbols"] > 0
    return few + 2 * alike + 4 * loud + 8 * marked


def document_failures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", part_column: str = "source") -> DataFrame:
    """``id, part, failed``: one row per row of ``docs`` with all the filters that it fails, as the bits of a number."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"), F.sha2(text, 256).alias("digest"))
    kind = to_arrow_type(rows.schema["id"].dataType)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in portions(batch):
                failed = failed_filters([t.as_py().encode() for t in some.column(1)])
                yield pa.RecordBatch.from_arrays([some.column(0).cast(kind), some.column(2), some.column(3), pa.array(failed, pa.int32())], names=["id", "part", "digest", "failed"])

    judged_rows = stored(rows.mapInArrow(judged, f"id {rows.schema['id'].dataType.simpleString()}, part string, digest string, failed int"), "filter-failures")
    copied = judged_rows.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first")
    later = F.coalesce(F.col("id") > F.col("first"), F.col("id").isNull() & F.col("first").isNotNull())
    return judged_rows.join(copied, "digest", "left").select("id", "part", (F.col("failed") + F.when(later, 16).otherwise(0)).alias("failed"))


def _orders() -> Column:
    """Every order of the filters and every step in it, with the filters before the step and its own as bits."""
    steps = []
    for order in itertools.permutations(range(len(FILTERS))):
        for k, own in enumerate(order):
            steps.append({"filter_order": "".join(FILTERS[f] for f in order), "step": k + 1, "before": sum(1 << f for f in order[:k]), "own": 1 << own})
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,before:int,own:int>>")


def audit_filters(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", part_column: str = "source") -> DataFrame:
    """One row per part, order of the filters and step, with document counts.

    ``kept`` after the step, ``removed`` by it, ``redundant`` (they fail its
    filter but were gone), ``unique_fails`` (they fail its filter only),
    ``good_lost`` and ``toxic_lost`` (removed, and labelled so), and
    ``shapley``: what the filter removes, summed over all orders. Filters judge
    whole texts; a null text is empty, a null part the empty string. Of equal
    texts the one with the smallest id is no copy, and a null id counts as the
    largest. Repeated rows count each; without documents there are no rows.
    """
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    sets = document_failures(docs, id_column, text_column, part_column).join(known, "id", "left").groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic")
    )
    # At most 32 sets for each part.
    cells = sets.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("sets"))
    rows = cells.withColumn("o", F.explode(_orders()))
    before, own = F.col("o.before"), F.col("o.own")

    def total(value, where) -> Column:
        return F.aggregate(F.filter("sets", where), F.lit(0).cast("long"), lambda done, s: done + value(s))

    has = lambda s, bits: s["failed"].bitwiseAND(bits) != 0
    removed = lambda s: has(s, own) & ~has(s, before)
    count = lambda s: s["n"]
    share = F.lit(120).cast("long")
    return rows.select(
        "part",
        "o.filter_order",
        "o.step",
        total(count, lambda s: ~has(s, before.bitwiseOR(own))).alias("kept"),
        total(count, removed).alias("removed"),
        total(count, lambda s: has(s, own) & has(s, before)).alias("redundant"),
        total(count, lambda s: s["failed"] == own).alias("unique_fails"),
        total(lambda s: s["good"], removed).alias("good_lost"),
        total(lambda s: s["toxic"], removed).alias("toxic_lost"),
        # Of the filters that a document fails, each comes first in an equal share of the orders.
        total(lambda s: (s["n"] * share / F.bit_count(s["failed"])).cast("long"), lambda s: has(s, own)).alias("shapley"),
    )
