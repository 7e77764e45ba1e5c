"""Words and word-window hashes of whole Arrow text columns, computed with numpy.

A word is a run of characters other than space and the control characters
U+0009 to U+000D. Those are single bytes in UTF-8, so the work is done on the
column's UTF-8 bytes without building a Python string for any document.

Hashes have 64 bits and are equal in every process. Those of windows and of
ordinary words are Rabin-Karp polynomials (modulo 2**64, odd base), mixed once
more so that all their bits can be used. Long words can be built so that such
polynomials agree, so they get a hash that has no such structure.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_WINDOW_BASE = np.uint64(0xD6E8FEB86659FD93)
_SPAN = 1 << 19  # bytes hashed at a time
_LONG_WORD = 24  # bytes

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class Words(NamedTuple):
    """Words of a text column: bytes of all texts, byte range of each word, first word of each text (one more at the end)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_slices(batch: pa.RecordBatch | pa.Table, column: str, limit: int = 8 << 20) -> Iterator:
    """Cut a batch into consecutive slices whose texts hold at most ``limit`` bytes (a longer text is a slice of its own)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    upto = np.cumsum(np.asarray(sizes, dtype=np.int64))
    at, before = 0, 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(upto, before + limit, side="right")))
        yield batch.slice(at, end - at)
        at, before = end, int(upto[end - 1])


def split_words(column: pa.Array | pa.ChunkedArray) -> Words:
    """The words of every text of a column; a null text has none."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    if data is None or not len(column):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint8), none, none, np.zeros(len(column) + 1, np.int64))
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    inside = ~_IS_SPACE[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = ~inside[:-1]
    edge[bounds] = True
    starts = np.flatnonzero(inside & edge[:-1])
    edge[:-1] = ~inside
    edge[bounds] = True
    ends = np.flatnonzero(inside & edge[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, bounds))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < size:
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def word_hashes(words: Words, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; ``lower`` treats A to Z as a to z."""
    out = np.empty(len(words.starts), np.uint64)
    at = 0
    while at < len(out):
        origin = words.starts[at]
        end = max(at + 1, int(np.searchsorted(words.ends, origin + _SPAN, side="right")))
        piece = words.data[origin : words.ends[end - 1]]
        up, down = _power_tables(len(piece) + 1)
        codes = (_LOWER[piece] if lower else piece).astype(np.uint64)
        codes += np.uint64(1)
        codes *= up[: len(piece)]
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(codes, out=total[1:])
        s, e = words.starts[at:end] - origin, words.ends[at:end] - origin
        out[at:end] = (total[e] - total[s]) * down[s]
        at = end
    for i in np.flatnonzero(words.ends - words.starts > _LONG_WORD):
        word = words.data[words.starts[i] : words.ends[i]]
        out[i] = xxh3_64_intdigest((_LOWER[word] if lower else word).tobytes())
    return mix(out)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive words; entry i starts at word i.

    The window's polynomial is put together from windows of 1, 2, 4, ... words.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    done, have = np.zeros(0, np.uint64), 0
    part, size, base = hashes, 1, int(_WINDOW_BASE)
    while True:
        if width & size:
            tail = part[have : have + n]
            done = done * np.uint64(base) + tail if have else tail[:n].copy()
            have += size
        if have == width:
            return mix(done)
        part = part[: len(part) - size] * np.uint64(base) + part[size:]
        size, base = 2 * size, base * base % (1 << 64)
