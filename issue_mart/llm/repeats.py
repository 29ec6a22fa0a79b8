"""Passages of 50 bytes or more that stood in an earlier document, removed from whole texts.

A Burrows-Wheeler transform over many texts puts equal passages next to each
other. It is built column-wise: every round puts one more symbol before each
string, from its end to its start. The symbols in the order of the suffixes so
far are the transform, and sorting them gives the next order; the length of
the prefix that neighbours have in common is carried along. As many rounds are
needed as the longest string has symbols, so documents are first cut into short
overlapping pieces that can be compared apart from each other:

* Each 50-byte window is filed under the smallest hash of its 16-byte runs.
  Equal windows have the same smallest hash wherever they stand. Consecutive
  windows that share this run form a piece of at most 84 bytes. Pieces are
  aligned by it, so equal windows are always completed in the same round, and
  a round need only keep the suffixes of its own column.
* Documents are dealt into shelves of a few megabytes. Each shelf asks which of
  its hashes occur in other shelves too; only pieces that may repeat travel on,
  once per shelf however often they occur there.
* A run that very many different pieces share, such as the end of a common
  header, would fill one task. Its pieces are split into their windows, which
  are filed under their own hashes and so spread over all tasks.
* For every group of hashes one task builds the transform of its pieces and
  returns the smallest document id of each window.

Tasks exchange packed arrays, so no row, key or passage grows with the number
of documents that share it.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issue_mart.llm.shingles import mixed

WINDOW = 50
RUN = 16
#: Windows in a piece; no more than this many share one 16-byte run at one place.
PIECE_WINDOWS = WINDOW - RUN + 1
COLUMNS = PIECE_WINDOWS + WINDOW - 1
SHELF_BYTES = 8_000_000
#: Pieces filed under one run, in all shelves together, from which on they are split into windows.
RUN_PIECES = 20_000

_letter = mixed(np.arange(1, 257, dtype=np.uint64))
_factor = {n: np.uint64(pow(0xC2B2AE3D27D4EB4F, n, 1 << 64)) for n in (1, 2, 4, 8, 16, 32)}


def _run_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` bytes, a power of two."""
    h, n = _letter[data], 1
    while n < size:
        h, n = h[:-n] * _factor[n] + h[n:], 2 * n
    h *= np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(32))


def pieces_of(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows, filing hash and identity of each piece of ``text``."""
    if len(text) < WINDOW:
        return (np.zeros(0, dtype=np.int64),) * 2 + (np.zeros(0, dtype=np.uint64),) * 2
    data = np.frombuffer(text, dtype=np.uint8)
    runs = _run_hashes(data, RUN)
    least, n = runs, 1
    while 2 * n <= PIECE_WINDOWS:
        least, n = np.minimum(least[:-n], least[n:]), 2 * n
    least = np.minimum(least[: len(least) - (PIECE_WINDOWS - n)], least[PIECE_WINDOWS - n :])
    # The leftmost run with the smallest hash counts; a window that begins with it is the last to have it.
    change = np.flatnonzero((least[1:] != least[:-1]) | (runs[: len(least) - 1] == least[:-1])) + 1
    first = np.concatenate([[0], change])
    count = np.diff(np.append(first, len(least)))
    return first, count, least[first], _names(runs, first, count)


def _names(runs: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Identity of each piece: runs of 16 bytes at steps of 16 and at the end cover it, so their hashes identify it."""
    end = first + count + WINDOW - 1 - RUN
    name = count.astype(np.uint64)
    for step in range(0, PIECE_WINDOWS + WINDOW, RUN):
        name = mixed(name * _factor[1] + runs[np.minimum(first + step, end)])
    return name


def aligned(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """``pieces`` as columns of symbols, 0 where a piece has no byte, and the column in which each begins.

    The run under which a piece is filed starts in column ``PIECE_WINDOWS - 1``
    of every piece, so equal windows start in the same column.
    """
    data = np.frombuffer(b"".join(p.ljust(COLUMNS, b"\xff") for p in pieces), dtype=np.uint8).reshape(-1, COLUMNS)
    runs = np.empty((len(pieces), PIECE_WINDOWS), dtype=np.uint64)
    for a in range(0, len(pieces), 4096):
        flat = data[a : a + 4096, :WINDOW].ravel()
        runs[a : a + 4096] = np.append(_run_hashes(flat, RUN), np.zeros(RUN - 1, np.uint64)).reshape(-1, WINDOW)[:, :PIECE_WINDOWS]
    begin = PIECE_WINDOWS - 1 - runs.argmin(axis=1)
    symbols = np.zeros((COLUMNS, len(pieces)), dtype=np.uint8)
    for shift in np.unique(begin):
        some = np.flatnonzero(begin == shift)
        symbols[shift:, some] = data[some, : COLUMNS - shift].T + np.uint8(1)  # 255, behind the end, becomes 0
    return symbols, begin


class LeastBetween:
    """Smallest values of ranges, from the smallest values of all ranges whose length is a power of two."""

    def __init__(self, size: int):
        self.levels = np.frexp(np.arange(size + 1))[1].astype(np.int32) - 1
        self.table = np.zeros((int(self.levels[-1]) + 1, size), dtype=np.uint8)

    def __call__(self, values: np.ndarray, after: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """Smallest of ``values[after + 1 : upto + 1]`` for each pair of places."""
        self.table[0], span = values, 1
        for low, high in zip(self.table[:-1], self.table[1:], strict=True):
            np.minimum(low[:-span], low[span:], out=high[:-span])
            span *= 2
        level = self.levels[upto - after]
        row = level * len(values)
        flat = self.table.ravel()
        return np.minimum(flat[row + after + 1], flat[row + upto + 1 - (1 << level)])


def first_holders(pieces: list[bytes], holder: np.ndarray) -> list[np.ndarray]:
    """For each window of each piece, the smallest ``holder`` of any piece that has the same window."""
    symbols, begin = aligned(pieces)
    windows = np.array([len(p) - WINDOW + 1 for p in pieces])
    least = np.empty((len(pieces), PIECE_WINDOWS), dtype=np.int64)
    order, common = np.arange(len(pieces), dtype=np.int32), np.full(len(pieces), COLUMNS, dtype=np.uint8)
    common[0] = 0
    least_between = LeastBetween(len(pieces))
    for column in range(COLUMNS - 1, -1, -1):
        # Symbols before the suffixes in their order; sorting them, ties as they are, orders the longer suffixes.
        transform = symbols[column][order]
        moved = np.argsort(transform, kind="stable").astype(np.int32)
        order, leading = order[moved], transform[moved]
        grown = least_between(common, np.minimum(moved[:-1], moved[1:] - 1), moved[1:]) + np.uint8(1)
        common = np.append(np.uint8(0), np.where(leading[1:] == leading[:-1], grown, 0).astype(np.uint8))
        if column < PIECE_WINDOWS:
            group = np.flatnonzero(common < WINDOW)
            smallest = np.repeat(np.minimum.reduceat(holder[order], group), np.diff(np.append(group, len(order))))
            window = column - begin[order]
            real = (window >= 0) & (window < windows[order])
            least[order[real], window[real]] = smallest[real]
    flat = least[np.arange(PIECE_WINDOWS) < windows[:, None]]
    return np.split(flat, np.cumsum(windows)[:-1])


class Shelf:
    """The documents of one shelf in id order, with their pieces in one run of arrays."""

    def __init__(self, table: pa.Table):
        rows = sorted(zip(table.column("id").to_pylist(), table.column("text").to_pylist(), strict=True), key=lambda r: (r[0] is None, r[0] or 0))
        self.ids, self.texts = [i for i, _ in rows], [(t or "").encode() for _, t in rows]
        found = [pieces_of(t) for t in self.texts]
        self.doc = np.repeat(np.arange(len(rows)), [len(f[0]) for f in found])
        self.first, self.count, self.key, self.name = (np.concatenate([f[k] for f in found]) for k in range(4))
        # A null id is no earlier document for any other.
        self.id = np.array([np.iinfo(np.int64).max if i is None else i for i in self.ids], dtype=np.int64)

    def asked(self, parts: int) -> list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Per part: its distinct hashes in order, whether several documents of this shelf have them, and their pieces.

        The number of different pieces is given as the next power of two, by its exponent.
        """
        keys, at, inverse = np.unique(self.key, return_index=True, return_inverse=True)
        last = np.zeros(len(keys), dtype=np.int64)
        np.maximum.at(last, inverse, self.doc)
        several = last != self.doc[at]
        pieces = np.bincount(inverse[np.unique(self.name, return_index=True)[1]], minlength=len(keys))
        pieces = np.ceil(np.log2(np.maximum(pieces, 1))).astype(np.uint8)
        part = (keys % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(parts + 1))
        return [(p, keys[order[a:b]], several[order[a:b]], pieces[order[a:b]]) for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]

    def split(self, runs: np.ndarray) -> np.ndarray:
        """Put single windows in place of the pieces filed under ``runs``; returns the hashes they are filed under."""
        hot = np.isin(self.key, runs)
        count = self.count[hot]
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        doc, first = np.repeat(self.doc[hot], count), np.repeat(self.first[hot], count) + step
        ones, name = np.ones(len(doc), dtype=self.count.dtype), np.zeros(len(doc), dtype=np.uint64)
        changed = np.flatnonzero(np.diff(doc, prepend=-1))
        for a, b in zip(changed, [*changed[1:], len(doc)], strict=True):
            name[a:b] = _names(_run_hashes(np.frombuffer(self.texts[doc[a]], dtype=np.uint8), RUN), first[a:b], ones[a:b])
        added = {"doc": doc, "first": first, "count": ones, "key": name, "name": name}
        order = np.argsort(np.concatenate([self.doc[~hot], doc]), kind="stable")
        for field, values in added.items():
            setattr(self, field, np.concatenate([getattr(self, field)[~hot], values])[order])
        return name


def _table(schema: dict[str, pa.DataType], rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return pa.table({name: pa.array(list(c), kind) for (name, kind), c in zip(schema.items(), columns, strict=True)})


def _short(keys: np.ndarray, parts: int) -> np.ndarray:
    return (keys // np.uint64(parts)).astype(np.uint32)


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shelf_bytes: int = SHELF_BYTES, run_pieces: int = RUN_PIECES) -> DataFrame:
    """One row per row of ``docs``, without the bytes that an earlier document already has.

    A byte goes when a 50-byte string that covers it also starts in a document
    with a smaller id. Texts are judged as they came in. Columns: the id,
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the
    bytes that are left. Ids are integers; a row with a null id is compared
    with all others and is earlier than none. Rows that repeat an id do not
    shorten each other. A null text counts as empty.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, -(-size // shelf_bytes))
    shelves = rows.withColumn("shelf", F.pmod(F.xxhash64("id", F.substring("text", 1, 64)), F.lit(n)).cast("int")).repartition(n, "shelf")
    shelf_number = lambda table: table.column("shelf")[0].as_py()

    def ask(table: pa.Table) -> pa.Table:
        shelf = shelf_number(table)
        return _table({"part": pa.int32(), "shelf": pa.int32(), "keys": pa.binary(), "pieces": pa.binary()}, [(p, shelf, _short(k, n).tobytes(), c.tobytes()) for p, k, _, c in Shelf(table).asked(n)])

    def answer(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, dtype=np.uint32) for k in table.column("keys").to_pylist()]
        _, inverse, count = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
        pieces = np.frombuffer(b"".join(table.column("pieces").to_pylist()), dtype=np.uint8)
        many = np.bincount(inverse, np.exp2(pieces.astype(np.float64))) >= run_pieces
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        shared, hot = np.split(count[inverse] > 1, cuts), np.split(many[inverse], cuts)
        part = table.column("part")[0].as_py()
        return _table({"shelf": pa.int32(), "part": pa.int32(), "shared": pa.binary(), "hot": pa.binary()}, [(s, part, np.packbits(m).tobytes(), np.flatnonzero(h).astype(np.uint32).tobytes()) for s, m, h in zip(table.column("shelf").to_pylist(), shared, hot, strict=True)])

    def send(table: pa.Table, answers: pa.Table) -> pa.Table:
        shelf, number, out = Shelf(table), shelf_number(table), []
        shared = dict(zip(answers.column("part").to_pylist(), answers.column("shared").to_pylist(), strict=True))
        hot = dict(zip(answers.column("part").to_pylist(), answers.column("hot").to_pylist(), strict=True))
        asked = shelf.asked(n)
        wanted = [k[s | np.unpackbits(np.frombuffer(shared[p], dtype=np.uint8), count=len(k)).astype(bool)] for p, k, s, _ in asked]
        split = np.concatenate([shelf.key[:0], *(k[np.frombuffer(hot[p], dtype=np.uint32)] for p, k, _, _ in asked)])
        split = split[np.isin(split, np.concatenate(wanted or [split]))]
        if len(split):
            wanted.append(shelf.split(split))
        chosen = np.flatnonzero(np.isin(shelf.key, np.concatenate(wanted or [shelf.key[:0]])))
        names, at = np.unique(shelf.name[chosen], return_index=True)  # documents are in id order, so the first place has the smallest id
        at = chosen[at]
        part = (shelf.key[at] % np.uint64(n)).astype(np.int64)
        for p in np.unique(part):
            some = part == p
            places = at[some]
            text = [shelf.texts[shelf.doc[k]][shelf.first[k] : shelf.first[k] + shelf.count[k] + WINDOW - 1] for k in places]
            out.append((int(p), number, names[some].tobytes(), shelf.id[shelf.doc[places]].tobytes(), shelf.count[places].astype(np.uint8).tobytes(), b"".join(text), b"" if out else split.tobytes()))
        return _table({"part": pa.int32(), "shelf": pa.int32(), "names": pa.binary(), "ids": pa.binary(), "counts": pa.binary(), "bytes": pa.binary(), "split": pa.binary()}, out)

    def judge(table: pa.Table) -> pa.Table:
        known: dict[bytes, int] = {}
        numbers, holders = [], []
        for ids, counts, data in zip(*(table.column(c).to_pylist() for c in ("ids", "counts", "bytes")), strict=True):
            ends = np.cumsum(np.frombuffer(counts, dtype=np.uint8).astype(np.int64) + WINDOW - 1).tolist()
            numbers.append([known.setdefault(data[a:b], len(known)) for a, b in zip([0, *ends[:-1]], ends, strict=True)])
            holders.append(np.frombuffer(ids, dtype=np.int64))
        holder = np.full(len(known), np.iinfo(np.int64).max)
        for which, ids in zip(numbers, holders, strict=True):
            np.minimum.at(holder, which, ids)
        least = first_holders(list(known), holder)
        out = [(s, names, zlib.compress(np.concatenate([least[k] for k in which]).tobytes(), 1)) for s, names, which in zip(table.column("shelf").to_pylist(), table.column("names").to_pylist(), numbers, strict=True)]
        counts, split = table.column("counts").to_pylist(), table.column("split").to_pylist()
        return _table({"shelf": pa.int32(), "names": pa.binary(), "counts": pa.binary(), "least": pa.binary(), "split": pa.binary()}, [(s, m, c, x, h) for (s, m, x), c, h in zip(out, counts, split, strict=True)])

    def cut(table: pa.Table, judged: pa.Table) -> pa.Table:
        shelf = Shelf(table)
        join = lambda c, kind, load=bytes: np.concatenate([np.zeros(0, dtype=kind), *(np.frombuffer(load(x), dtype=kind) for x in judged.column(c).to_pylist())])
        names, counts, least = join("names", np.uint64), join("counts", np.uint8).astype(np.int64), join("least", np.int64, zlib.decompress)
        if len(split := join("split", np.uint64)):
            shelf.split(split)
        order, begin = np.argsort(names, kind="stable"), np.cumsum(counts) - counts
        at = np.searchsorted(names[order], shelf.name)
        hit = np.flatnonzero(at < len(names))
        hit = hit[names[order[at[hit]]] == shelf.name[hit]]
        source, length = begin[order[at[hit]]], shelf.count[hit]
        step = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        doc = np.repeat(shelf.doc[hit], length)
        window = np.repeat(shelf.first[hit], length) + step
        earlier = least[np.repeat(source, length) + step] < shelf.id[doc]
        doc, window = doc[earlier], window[earlier]
        cuts, out = np.searchsorted(doc, np.arange(len(shelf.ids) + 1)), []
        for k, text in enumerate(shelf.texts):
            begins = window[cuts[k] : cuts[k + 1]]
            change = np.zeros(len(text) + 1, dtype=np.int64)
            np.add.at(change, begins, 1)
            np.add.at(change, begins + WINDOW, -1)
            gone = np.cumsum(change)[:-1] > 0
            kept = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes() if len(begins) else text
            out.append((shelf.ids[k], len(text), int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)), kept))
        return _table({"id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()}, out)

    by_shelf = shelves.groupBy("shelf")
    asked = by_shelf.applyInArrow(ask, "part int, shelf int, keys binary, pieces binary")
    answers = asked.groupBy("part").applyInArrow(answer, "shelf int, part int, shared binary, hot binary")
    sent = by_shelf.cogroup(answers.groupBy("shelf")).applyInArrow(send, "part int, shelf int, names binary, ids binary, counts binary, bytes binary, split binary")
    judged = sent.groupBy("part").applyInArrow(judge, "shelf int, names binary, counts binary, least binary, split binary")
    out = by_shelf.cogroup(judged.groupBy("shelf")).applyInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.withColumnRenamed("id", id_column)

