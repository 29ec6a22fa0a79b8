"""The documents that match a query best, from lists sorted by impact.

A first pass keeps, for every document, how often it has each term that any
query asks for; the term statistics of the whole table come from it. Then every
task builds, for a block of documents, one list per term, sorted by how much the
term adds to a document's score. A query reads its lists from the top, all to
the same depth, and never looks a document up:

* what was read of a document is the lower end of its score;
* the last impacts of the lists in which it has not turned up yet, added to
  that, are the upper end.

Reading goes on until no document outside can reach the best ones, ties
included, and the scores of the best are known exactly. A task carries the best
ones from block to block, so later blocks stop earlier; the best of all tasks
are merged at the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from issue_mart.llm.licenses import WORD_BYTES
from issue_mart.llm.storage import stored

#: Queries whose terms are held in memory at once.
BLOCK_QUERIES = 20_000
#: Documents whose lists a task holds at once.
BLOCK_DOCUMENTS = 30_000
FIRST_DEPTH = 256
NO_ID = np.iinfo(np.int64).max


def terms_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode().translate(WORD_BYTES).split()


def term_weight(documents: int, holders: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


def impacts(tf: np.ndarray, weight: np.ndarray, length: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """What a term adds to the score of a document with ``length`` terms, in whole numbers."""
    m = 50 + 50 * length * documents // max(terms, 1)
    return weight * (1_000_000_000 * tf // (1000 * tf + 20 * m))


class ImpactLists:
    """For each term, the documents of a block and their impacts, largest first."""

    def __init__(self, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, terms: int):
        order = np.lexsort((-impact, term))
        self.ids, self.doc, self.impact = ids, doc[order], impact[order]
        self.cuts = np.searchsorted(term[order], np.arange(terms + 1))

    def best(self, query: np.ndarray, k: int, known: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents of this block and those ``known`` from earlier ones."""
        lists = [(a, b) for a, b in zip(self.cuts[query], self.cuts[query + 1], strict=True) if b > a]
        longest, depth, read = max((b - a for a, b in lists), default=0), FIRST_DEPTH, 0
        lower = np.zeros(len(self.ids), dtype=np.int64)
        while read < longest:
            for a, b in lists:
                lower[self.doc[a + read : min(b, a + depth)]] += self.impact[a + read : min(b, a + depth)]
            read, depth = depth, depth * 4
            # Nothing is left of a list that was read to its end.
            last = [int(self.impact[a + read - 1]) if a + read < b else 0 for a, b in lists]
            unread = sum(last)
            if not unread:
                break
            least = self._kth(np.concatenate([lower, known[1]]), k)
            if unread >= least:
                continue
            missing = np.full(len(lower), unread)
            for (a, b), impact in zip(lists, last, strict=True):
                if impact:
                    missing[self.doc[a : a + read]] -= impact
            # Every document that can still be among the best must have its final score.
            if not missing[(lower + missing >= least) & (lower > 0)].any():
                break
        found = np.flatnonzero(lower)
        ids, scores = np.concatenate([known[0], self.ids[found]]), np.concatenate([known[1], lower[found]])
        order = np.lexsort((ids, -scores))[:k]
        return ids[order], scores[order]

    @staticmethod
    def _kth(scores: np.ndarray, k: int) -> int:
        return int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0


def _counted(vocabulary: dict[bytes, int]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            lengths, terms, counts = [], [], []
            for text in rows.column(1):
                words = terms_of(text.as_py())
                held = Counter(words)
                asked = [(vocabulary[w], n) for w, n in held.items() if w in vocabulary]
                lengths.append(len(words)), terms.append([t for t, _ in asked]), counts.append([n for _, n in asked])
            columns = [rows.column(0), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "length", "terms", "counts"])

    return count


def _searched(queries: list[np.ndarray], weights: np.ndarray, documents: int, total: int, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, dtype=np.int64)
        best = [(none, none)] * len(queries)
        waiting, size = [], 0

        def read_block() -> None:
            table = pa.Table.from_batches(waiting)
            flat = lambda name: table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            ids, length = (table.column(c).fill_null(NO_ID).to_numpy() for c in ("id", "length"))
            doc = np.repeat(np.arange(len(ids)), table.column("terms").combine_chunks().value_lengths().to_numpy())
            term = flat("terms")
            lists = ImpactLists(ids, doc, term, impacts(flat("counts"), weights[term], length[doc], documents, total), len(weights))
            for q, query in enumerate(queries):
                best[q] = lists.best(query, k, best[q])

        for rows in batches:
            waiting.append(rows)
            size += rows.num_rows
            if size >= BLOCK_DOCUMENTS:
                read_block()
                waiting, size = [], 0
        if size:
            read_block()
        found = [np.concatenate(x) for x in ([np.full(len(i), q) for q, (i, _) in enumerate(best)], [i for i, _ in best], [s for _, s in best])] if queries else [none] * 3
        ids = pa.array(found[1], pa.int64(), mask=found[1] == NO_ID)
        yield pa.RecordBatch.from_arrays([pa.array(found[0], pa.int64()), ids, pa.array(found[2], pa.int64())], names=["query", "id", "score"])

    return search


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``item_id, rank``, the id and ``score`` of the ``k`` best documents for each query with any match.

    ``queries`` has ``item_id`` and ``text``; rows that repeat an id are one query
    with the terms of all. Documents with equal scores are ranked by their id,
    a null id last; ids are integers. Null texts have no terms. Rows that
    repeat a document's id are ranked each. Without documents or queries there
    are no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    asked = queries.where("text is not null").groupBy("item_id").agg(F.concat_ws(" ", F.collect_list("text")).alias("text"))
    blocks, parts = -(-asked.count() // BLOCK_QUERIES), []
    for b in range(blocks):
        items = [(r["item_id"], set(terms_of(r["text"]))) for r in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b).collect()]
        vocabulary = {t: n for n, t in enumerate(sorted(set().union(*(t for _, t in items))))}
        counted = stored(rows.mapInArrow(_counted(vocabulary), "id long, length long, terms array<int>, counts array<int>"), "term-counts")
        documents, total = counted.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
        holders = dict(counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect())  # as many rows as the queries have terms
        weights = np.array([term_weight(documents, holders.get(t, 0)) for t in range(len(vocabulary))], dtype=np.int64)
        wanted = [np.array(sorted(vocabulary[t] for t in terms), dtype=np.int64) for _, terms in items]
        found = counted.mapInArrow(_searched(wanted, weights, documents, total, k), "query long, id long, score long")
        # Every task hands on its k best for each query.
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id")))
        names = spark.createDataFrame([(q, i) for q, (i, _) in enumerate(items)], f"query long, item_id {queries.schema['item_id'].dataType.simpleString()}")
        best = found.where("score > 0").withColumn("rank", rank).where(F.col("rank") <= k).join(F.broadcast(names), "query")
        best = best.select("item_id", "rank", F.col("id").alias(id_column), "score")
        parts.append(best if blocks == 1 else stored(best, "best-documents"))
    empty = spark.createDataFrame([], f"item_id {queries.schema['item_id'].dataType.simpleString()}, rank int, {id_column} long, score long")
    return reduce(DataFrame.unionByName, parts) if parts else empty
