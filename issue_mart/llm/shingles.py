"""Word shingles of whole texts as 64-bit hashes, many texts at a time.

Words are runs of non-space characters after A-Z is lower-cased. A text's
shingles are its runs of five words; a shorter text has one shingle, all of
its words. The hashes depend on the text alone, so every task on every
machine computes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5
#: Texts are hashed together until they make up this many bytes, which bounds the arrays.
CHUNK_BYTES = 1 << 20

_space = np.zeros(256, dtype=bool)
_space[[0x20, *range(0x09, 0x0E)]] = True
_lower = np.arange(256, dtype=np.uint64)
_lower[65:91] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_letter = mixed(_lower + np.uint64(1))
_base = 0x9E3779B97F4A7C15
_step = np.array([pow(0xC2B2AE3D27D4EB4F, k, 1 << 64) for k in range(SHINGLE_WORDS)], dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(buffer: np.ndarray, letters: np.ndarray = _letter) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of each word; the buffer ends in white space. ``letters`` gives each byte's number."""
    space = _space[buffer]
    edge = np.flatnonzero(np.diff(space, prepend=True))
    start, end = edge[::2], edge[1::2]
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(letters[buffer] * _powers(_base, len(buffer)), dtype=np.uint64)])
    back = _powers(pow(_base, -1, 1 << 64), len(buffer))
    return mixed((sums[end] - sums[start]) * back[start]), start, end


def _shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    buffer = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    words, at, _ = word_hashes(buffer)
    bounds = np.searchsorted(at, np.cumsum([0, *(len(t) + 1 for t in texts)]))
    sums = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), dtype=np.uint64)
    for k, step in enumerate(_step):
        sums += words[k : k + len(sums)] * step
    sums = mixed(sums)
    sets = []
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        n = last - first
        if n >= SHINGLE_WORDS:
            sets.append(np.unique(sums[first : last - SHINGLE_WORDS + 1]))
        else:
            whole = (words[first:last] * _step[:n]).sum(dtype=np.uint64) + np.uint64(n)
            sets.append(mixed(np.array([whole] if n else [], dtype=np.uint64)))
    return sets


def shingle_sets(texts: list[str | None]) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Sorted distinct shingles of consecutive texts, with the position of the first; a text without words has none."""
    first, size, chunk = 0, 0, []
    for k, text in enumerate(texts):
        chunk.append((text or "").encode())
        size += len(chunk[-1])
        if size >= CHUNK_BYTES or k == len(texts) - 1:
            yield first, _shingle_sets(chunk)
            first, size, chunk = k + 1, 0, []
