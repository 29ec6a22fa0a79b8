"""Benchmark passages in training documents, also when some words were changed.

A Smith-Waterman alignment of words measures how much of a test item a
document holds: +1 for an equal word, -1 for a changed, added or missing one.
Each edit ends at most one run of equal words, so an alignment of score s holds
at least s - 1 of the item's pairs of neighbouring words. An item's seeds are
therefore its rarest pairs, just so many that fewer than s - 1 are left out: any
passage above the limit contains a seed. One automaton finds the seeds of all
items in a document in a single pass, and the document is aligned around them.

Two exact shortcuts keep common seeds cheap: an item is aligned only if the
document has enough of its word pairs for the least score, and items that
differ only in words that the document lacks are aligned once for all of them.

The test items are read in blocks of bounded size, each of which is compared
with all documents before the next one is read, so the benchmark may be of any
size.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from issue_mart.llm.storage import stored

#: Share of an item's words that the alignment must score.
LEAST_SCORE = 0.5
#: A passage that scores so many words is a leak whatever share of its item it makes up.
LONG_PASSAGE = 30
#: Test items that are held in memory at once.
BLOCK_ITEMS = 20_000

_TABLE = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: str | None) -> list[str]:
    """Runs of letters and digits in lower case."""
    return (text or "").lower().encode().translate(_TABLE).decode().split()


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Best local alignment of two word sequences: its score and the first and last passage word it covers."""
    n = len(passage)
    score, start, best = np.zeros(n + 1, dtype=np.int64), np.arange(n + 1), (0, 0, 0)
    places = np.arange(n + 1)
    for word in item:
        diagonal = score[:-1] + np.where(passage == word, 1, -1)
        up = score[1:] - 1
        row, origin = np.zeros(n + 1, dtype=np.int64), places.copy()
        row[1:] = np.maximum(np.maximum(diagonal, up), 0)
        origin[1:] = np.where(row[1:] == 0, places[1:], np.where(diagonal >= up, start[:-1], start[1:]))
        # A gap in the passage costs one for each word, so the best cell to the left is a running maximum.
        lifted = row + places
        reached = np.maximum.accumulate(lifted)
        source = np.maximum.accumulate(np.where(lifted == reached, places, 0))
        score, start = reached - places, origin[source]
        k = int(score.argmax())
        if score[k] > best[0]:
            best = (int(score[k]), int(start[k]), k - 1)
    return best


def least_score(size: int, share: float, long: int) -> int:
    """The score that an item of ``size`` words needs: the given share of its words, or ``long`` words."""
    return max(1, ceil(min(share * size, long) - 1e-9))


class BenchmarkIndex:
    """Seeds of a block of test items, given as ``(id, text, copies)``; the automaton is built in each task."""

    def __init__(self, items: list[tuple], share: float = LEAST_SCORE, long: int = LONG_PASSAGE):
        self.items = [(i, n, w) for i, n, w in ((i, n, words_of(t)) for i, t, n in items) if w]
        self.needed = [least_score(len(w), share, long) for *_, w in self.items]

    def build(self):
        import ahocorasick

        pairs = Counter(p for *_, words in self.items for p in set(zip(words[:-1], words[1:], strict=True)))
        holders: dict[str, dict[int, None]] = {}
        for k, (*_, words) in enumerate(self.items):
            if self.needed[k] < 2:  # a single equal word is enough
                seeds = words
            else:
                # Pairs that several items have come last, and so do short words, which are common.
                ranked = sorted(zip(words[:-1], words[1:], strict=True), key=lambda p: (pairs[p], -len(p[0]) - len(p[1])))
                seeds = map(" ".join, ranked[: len(words) - self.needed[k] + 1])
            for seed in seeds:
                holders.setdefault(seed, {})[k] = None
        found = ahocorasick.Automaton()
        for seed, items in holders.items():
            found.add_word(f" {seed} ", tuple(items))
        if len(found):
            found.make_automaton()
        # Code 0 is left for words that no item has, the last one for the end of an item.
        self.codes = {w: c for c, w in enumerate(dict.fromkeys(w for *_, words in self.items for w in words), 1)}
        self.coded = [np.array([self.codes[w] for w in words]) for *_, words in self.items]
        self.pairs = [self._pairs(c) for c in self.coded]
        return found

    def _pairs(self, codes: np.ndarray) -> np.ndarray:
        """Each word with its follower, as one number."""
        end = len(self.codes) + 1
        return codes * (end + 1) + np.append(codes[1:], end)

    def _most(self, hits: list[int], passage: np.ndarray) -> np.ndarray:
        """For each item, a score that no alignment with the passage exceeds: one more than the pairs that both have."""
        pairs = [self.pairs[k] for k in hits]
        starts = np.cumsum([0, *map(len, pairs[:-1])])
        return np.add.reduceat(np.isin(np.concatenate(pairs), self._pairs(passage)[:-1]).astype(np.int64), starts) + 1

    def matches(self, text: str | None, seeds):
        """``(item id, share, first word, last word)`` of the best place of each item that the text holds."""
        words = words_of(text)
        joined = f" {' '.join(words)} "
        hits: dict[int, list[int]] = {}
        for end, found in seeds.iter(joined):
            for k in found:
                hits.setdefault(k, []).append(end)
        if not hits:
            return
        passage = np.array([self.codes.get(w, 0) for w in words])
        most = self._most(list(hits), passage).tolist()
        hits = {k: ends for (k, ends), m in zip(hits.items(), most, strict=True) if m >= self.needed[k]}
        if not hits:
            return
        present = np.zeros(len(self.codes) + 1, dtype=bool)
        present[passage] = True
        borders = np.flatnonzero(np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32) == 32)
        aligned: dict[tuple, tuple] = {}
        for k, ends in hits.items():
            code = np.where(present[self.coded[k]], self.coded[k], -1)
            group = code.tobytes(), tuple(ends)
            if group not in aligned:
                aligned[group] = self._best(code, passage, np.searchsorted(borders, ends).tolist(), self.needed[k])
            score, first, last = aligned[group]
            if score >= self.needed[k]:
                item, copies, _ = self.items[k]
                yield from [(item, score / len(code), first, last)] * copies

    @staticmethod
    def _best(code: np.ndarray, passage: np.ndarray, places: list[int], needed: int) -> tuple[int, int, int]:
        """Score, first and last word of the best alignment around the places of an item's seeds."""
        # Words that only the passage has cost one each, so an alignment that is good enough covers no more than this.
        reach, best, low = 2 * len(code) - needed + 1, (0, 0, 0), None
        for n, at in enumerate(places):
            low = max(0, at - reach) if low is None else low
            if n + 1 < len(places) and places[n + 1] - at <= reach:
                continue  # the next seed belongs to the same passage
            score, first, last = align(code, passage[low : at + reach])
            best, low = max(best, (score, low + first, low + last)), None
        return best


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: float = LEAST_SCORE, long: int = LONG_PASSAGE) -> DataFrame:
    """``(id, item_id, score, first_word, last_word)`` for every document and test item whose passage it holds.

    A passage counts if its alignment scores the share ``least`` of the item's
    words, or ``long`` words. ``score`` is the share.
    ``benchmark`` has ``item_id`` and ``text``. Documents without a leak have
    no row; texts that are null or have no words match nothing. Rows that
    repeat an id or an item each give their own rows. Without documents or
    without test items there are no rows.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    items = benchmark.where("text is not null").groupBy("item_id", "text").agg(F.count(F.lit(1)).alias("copies"))
    kinds = rows.schema["id"].dataType, items.schema["item_id"].dataType
    schema = "id {}, item_id {}, score double, first_word long, last_word long".format(*(k.simpleString() for k in kinds))
    columns = {"id": to_arrow_type(kinds[0]), "item_id": to_arrow_type(kinds[1]), "score": pa.float64(), "first_word": pa.int64(), "last_word": pa.int64()}
    blocks = -(-items.count() // BLOCK_ITEMS)

    def searched(index: BenchmarkIndex):
        def search(batches):
            seeds = index.build()
            for batch in batches:
                found = [(i.as_py(), *m) for i, t in zip(batch.column(0), batch.column(1), strict=True) if len(seeds) for m in index.matches(t.as_py(), seeds)]
                values = list(zip(*found, strict=True)) or [()] * len(columns)
                yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, columns.values(), strict=True)], names=list(columns))

        return rows.mapInArrow(search, schema)

    in_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, blocks)))
    parts = []
    for b in range(blocks):
        part = searched(BenchmarkIndex([tuple(r) for r in items.where(in_block == b).collect()], least, long))
        # With several blocks, each one's result is written, so that its items need not be kept.
        parts.append(part if blocks == 1 else stored(part, "leaks"))
    found = reduce(DataFrame.unionByName, parts) if parts else rows.sparkSession.createDataFrame([], schema)
    return found.withColumnRenamed("id", id_column)
