"""Tokenised documents packed into fixed-length training sequences.

Bounded-space online packing: every partition keeps a fixed number of open
windows. A document's full windows leave at once; its tail goes into the open
window that it fills best. When it fits nowhere, the fullest window is
completed with the head of the tail and leaves, so no space is lost. What is
still open at the end of a partition is small; these leftovers of several
partitions are merged into full sequences in a second, equally bounded step.
"""

from __future__ import annotations

import os
import re
import struct

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issue_mart.llm.storage import stored

DOCUMENT_END = 1
CACHE_WORDS = 100_000
LETTERS = "a-zªµºß-öø-ÿ"
#: The parts of a lower-cased text of Latin-1 characters, as the tokenizer cuts them.
PARTS = re.compile(rf"[{LETTERS}]+|'(?:s|t|re|ve|m|ll|d)|[0-9²³¹¼½¾]|[^{LETTERS}0-9²³¹¼½¾\t-\r \x85\xa0]+")
PIECES = "doc_id {id_type}, start long, length long, token_ids binary, doc_tokens long, part long, window long, offset long, open boolean"
#: Partitions whose leftovers are merged in one task.
MERGED_PARTITIONS = 8


class WordIds(dict):
    """Token ids of the parts of texts as little-endian 32-bit integers, computed once per part.

    The tokenizer lower-cases a text, cuts it into runs of letters, single
    digits, runs of other characters and English endings such as 's, drops
    white space, and gives each part ids of its own. In texts of Latin-1
    characters these parts are found here and go straight to its merge model.
    In other texts this holds for the words of such characters; every other
    word takes the whole tokenizer.

    When the table is full, it becomes the older half: parts that come again
    move on from there, so common ones are never computed anew.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.older: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # Byte-level models write each byte as one printable character.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        self.letters = "".join(chr(b if b in visible else 256 + hidden.index(b)) for b in range(256))

    def parts(self, text: str) -> list[str] | None:
        """The parts of a text of Latin-1 characters without added tokens; None for other texts."""
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return None
        return None if any(token in text for token in self.added) else PARTS.findall(text.lower())

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            parts = [word] if word.isalpha() and word.isascii() and word.islower() else self.parts(word)
            if parts is None:
                ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            elif parts == [word]:
                ids = [t.id for t in self.model.tokenize(word if word.isalpha() and word.isascii() else word.encode().decode("latin-1").translate(self.letters))]
            else:
                return b"".join(map(self.__getitem__, parts))  # not kept, to save memory
            found = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= CACHE_WORDS // 2:
            self.older = dict(self)
            self.clear()
        self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        parts = self.parts(text)
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ") if parts is None else parts))


_words: dict[str, WordIds] = {}


def word_ids(tokenizer_file: str) -> WordIds:
    """One cache per Python worker, kept from task to task."""
    if tokenizer_file not in _words:
        _words[tokenizer_file] = WordIds(tokenizer_file)
    return _words[tokenizer_file]


class Packer:
    """Open windows of one partition; ``closed`` collects the pieces of windows that left."""

    def __init__(self, capacity: int, open_windows: int):
        self.capacity, self.limit = capacity, open_windows
        self.windows: dict[int, list] = {}
        self.free: dict[int, int] = {}
        self.next, self.closed = 0, []

    def add(self, doc, ids: bytes) -> None:
        """Place a whole document; ``ids`` holds four bytes for each token."""
        total, start = len(ids) // 4, 0
        while total - start >= self.capacity:
            self._open()
            self._put(self.next - 1, doc, ids, start, self.capacity, total)
            start += self.capacity
        while start < total:
            need = total - start
            fitting = [(free, w) for w, free in self.free.items() if free >= need]
            if fitting:
                self._put(min(fitting)[1], doc, ids, start, need, total)
                return
            if len(self.free) < self.limit:
                self._open()
                continue
            free, fullest = min((free, w) for w, free in self.free.items())
            self._put(fullest, doc, ids, start, free, total)
            start += free

    def _open(self) -> None:
        self.windows[self.next], self.free[self.next] = [], self.capacity
        self.next += 1

    def _put(self, window: int, doc, ids: bytes, start: int, length: int, total: int) -> None:
        offset = self.capacity - self.free[window]
        self.windows[window].append((doc, start, length, ids[4 * start : 4 * (start + length)], total, window, offset))
        self.free[window] -= length
        if not self.free[window]:
            self.closed += self.windows.pop(window)
            del self.free[window]


def _pack_partition(tokenizer_file: str, capacity: int, open_windows: int, id_type: pa.DataType):
    def batch(rows: list, still_open: bool) -> pa.RecordBatch:
        doc, start, length, ids, total, window, offset = map(list, zip(*rows, strict=True))
        part, n = TaskContext.get().partitionId(), len(rows)
        kinds = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
        names = ["doc_id", "start", "length", "token_ids", "doc_tokens", "part", "window", "offset", "open"]
        columns = [doc, start, length, ids, total, [part] * n, window, offset, [still_open] * n]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    def pack(batches):
        words, packer, end = word_ids(tokenizer_file), Packer(capacity, open_windows), np.array([DOCUMENT_END], dtype="<u4").tobytes()
        for rows in batches:
            for doc, text in zip(rows.column(0).to_pylist(), rows.column(1), strict=True):
                packer.add(doc, words.encode(text.as_py() or "") + end)
                if len(packer.closed) >= 4096:
                    yield batch(packer.closed, False)
                    packer.closed = []
        if packer.closed:
            yield batch(packer.closed, False)
        if left := [piece for window in packer.windows.values() for piece in window]:
            yield batch(left, True)

    return pack


def _merge_leftovers(capacity: int):
    def merge(pieces: pd.DataFrame) -> pd.DataFrame:
        """Longest piece first, each into the window that it fills best; pieces stay whole."""
        pieces = pieces.sort_values(["length", "part", "window", "offset"], ascending=[False, True, True, True], ignore_index=True)
        free, windows, offsets = [], [], []
        for length in pieces["length"]:
            fitting = [(f, w) for w, f in enumerate(free) if f >= length]
            w = min(fitting)[1] if fitting else len(free)
            if not fitting:
                free.append(capacity)
            windows.append(w)
            offsets.append(capacity - free[w])
            free[w] -= length
        return pieces.assign(window=windows, offset=offsets, part=pieces["part"] // MERGED_PARTITIONS)

    return merge


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, open_windows: int = 64, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every document's tokens, each in exactly one piece of one sequence of at most ``capacity`` tokens.

    A document is its text's token ids and one end-of-document id; a null text
    counts as empty and still has that id. Columns: the id, ``start`` (tokens
    of the document before this piece), ``length``, ``token_ids`` (little-endian
    unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` within the
    sequence, without gaps. Rows that repeat an id are packed as documents of
    their own. An empty table gives no pieces.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = rows.schema["doc_id"].dataType
    schema = PIECES.format(id_type=id_type.simpleString())
    from pyspark.sql.pandas.types import to_arrow_type

    pack = _pack_partition(tokenizer_file, capacity, open_windows, to_arrow_type(id_type))
    pieces = stored(rows.mapInArrow(pack, schema), "packed-pieces")
    left = pieces.where("open").groupBy((F.col("part") / MERGED_PARTITIONS).cast("long")).applyInPandas(_merge_leftovers(capacity), schema)
    # Sequence ids: windows that left their partition are even, merged ones odd.
    number = F.shiftleft("part", 31) + F.col("window")
    placed = pieces.where("not open").withColumn("sequence_id", number * 2).unionByName(left.withColumn("sequence_id", number * 2 + 1))
    return placed.select(F.col("doc_id").alias(id_column), "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset")


def tokenizer_path(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
