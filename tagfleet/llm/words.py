"""Word hashing over Arrow text columns with numpy, without a Python loop over words.

A text column arrives as one buffer of UTF-8 bytes plus offsets. Word borders are found
by comparing neighbouring bytes, and each word gets the 64-bit polynomial hash of its
bytes from one running sum over the buffer. Texts are worked on in blocks of about a
megabyte cut between words, so memory stays bounded however long a single text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

# Byte classes. White space is space and the bytes 9 to 13; every other byte belongs to a word.
SPACE_OR_WORD = np.ones(256, np.uint8)
SPACE_OR_WORD[[32, 9, 10, 11, 12, 13]] = 0

# Letters, digits and all bytes of non-ASCII characters are class 1, ASCII symbols class 2.
LETTERS_OR_SYMBOLS = np.full(256, 2, np.uint8)
LETTERS_OR_SYMBOLS[[32, 9, 10, 11, 12, 13]] = 0
for _a, _b in ((48, 58), (65, 91), (97, 123), (128, 256)):
    LETTERS_OR_SYMBOLS[_a:_b] = 1

# Only letters, digits and non-ASCII characters form words; symbols part them.
LETTERS_ONLY = np.where(LETTERS_OR_SYMBOLS == 1, 1, 0).astype(np.uint8)

_KEEP_CASE = np.arange(256, dtype=np.uint8)
_LOWER_CASE = _KEEP_CASE.copy()
_LOWER_CASE[65:91] += 32


@dataclass
class Words:
    """Words of a batch of texts in reading order.

    ``first[i]`` to ``first[i + 1]`` are the words of text ``i``; ``start`` and ``end``
    are byte positions in the batch's buffer ``data``.
    """

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its texts; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


_POWER_TABLES = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """Powers 0 to n - 1 at least of the hash base and of its inverse, kept between calls."""
    if len(_POWER_TABLES[0]) < n:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _POWER_TABLES[i] = np.multiply.accumulate(table)
    return _POWER_TABLES


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def hash_words(column: pa.Array, classes: np.ndarray = SPACE_OR_WORD, lower: bool = True) -> Words:
    """Words of every text: longest runs of one byte class other than 0.

    ``lower`` folds A-Z before hashing. Equal words get equal hashes in every batch.
    """
    data, offsets = text_bytes(column)
    edges = offsets[1:-1]
    starts, ends, hashes = [], [], []
    fold = _LOWER_CASE if lower else _KEEP_CASE
    lo = 0
    while lo < len(data):
        hi = min(lo + BLOCK_BYTES, len(data))
        while hi < len(data):  # move the cut to the next white space or text border
            gap = np.flatnonzero(SPACE_OR_WORD[data[hi : hi + 4096]] == 0)
            border = edges[np.searchsorted(edges, hi) :][:1]
            step = min(int(gap[0]) if len(gap) else 4096, int(border[0]) - hi if len(border) else 4096)
            hi = min(hi + step, len(data))
            if step < 4096:
                break
        block = data[lo:hi]
        kind = classes[block]
        fresh = np.ones(len(block) + 1, bool)
        fresh[1:-1] = kind[1:] != kind[:-1]
        cuts = edges[np.searchsorted(edges, lo) : np.searchsorted(edges, hi)] - lo
        fresh[cuts] = True
        border = np.flatnonzero(fresh)
        s, e = border[:-1], border[1:]
        keep = kind[s] > 0
        s, e = s[keep], e[keep]
        up, down = _powers(len(block) + 1)
        total = np.zeros(len(block) + 1, np.uint64)
        np.cumsum((fold[block].astype(np.uint64) + np.uint64(1)) * up[: len(block)], out=total[1:])
        hashes.append(mix((total[e] - total[s]) * down[s]))
        starts.append(s + lo)
        ends.append(e + lo)
        lo = hi
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    start = join(starts, np.int64)
    return Words(
        join(hashes, np.uint64), start, join(ends, np.int64),
        np.searchsorted(start, offsets, "left"), data, offsets,
    )


def small_batches(batches: Iterator[pa.RecordBatch], text_col: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``max_bytes`` of text; a longer text comes alone."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(text_col))), 0)
        upto = np.cumsum(size.to_numpy(zero_copy_only=False).astype(np.int64))
        lo = 0
        while lo < len(upto):
            used = upto[lo - 1] if lo else 0
            hi = max(lo + 1, int(np.searchsorted(upto, used + max_bytes, "right")))
            yield batch.slice(lo, hi - lo)
            lo = hi
    pa.default_memory_pool().release_unused()  # Python workers live on after their task


def sum_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over the words of each text; texts without words get 0."""
    out = np.zeros((len(first) - 1, *values.shape[1:]), values.dtype)
    full = np.flatnonzero(np.diff(first) > 0)
    if len(full):
        out[full] = np.add.reduceat(values, first[full], axis=0)
    return out


def put_column(batch: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """The batch with ``columns`` added; a column of the same name is replaced, at the end."""
    names = [n for n in batch.schema.names if n not in columns]
    return pa.RecordBatch.from_arrays(
        [batch.column(batch.schema.get_field_index(n)) for n in names] + list(columns.values()),
        names=names + list(columns),
    )
