"""Words and n-grams of Arrow text columns as NumPy arrays.

The Arrow-based operators of this package all cut and hash words the same way:
on the bytes of a whole batch at once, without a Python object per word. A word
is a maximal run of bytes other than space and the controls 0x09-0x0D; bytes of
non-ASCII characters are ordinary word bytes. A null text has no words.

Hashes are 64-bit polynomial sums, so the hash of any run of words follows from
two prefix sums. They are equal in every process and on every machine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACES = (0x20, *range(0x09, 0x0E))
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)
CHUNK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one mapping)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=4)
def _byte_values(lower: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[65:91] += np.uint64(32)
    return mix(codes + np.uint64(0x51ED270B))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return powers(_BASE), powers(_INVERSE)


_kept_tables = lru_cache(maxsize=1)(_power_tables)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers; only a table for usual batches is kept, not one for a huge text."""
    usual = CHUNK_BYTES + 2
    return _kept_tables(usual) if n <= usual else _power_tables(n)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after the other, and where each begins
    (with one more entry for the end). Null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    kind = np.dtype(np.int64 if wide else np.int32)
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, kind, len(texts) + 1, texts.offset * kind.itemsize).astype(np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


class Words:
    """The words of a batch of texts.

    ``first[d]:first[d + 1]`` are the words of text ``d``; ``starts`` and
    ``ends`` are their places in ``data``; ``hashes`` their 64-bit hashes. With ``kinds``,
    which numbers the bytes of ``data``, words are also cut between bytes of different non-zero kinds.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, kinds: Callable[[np.ndarray], np.ndarray] | None = None):
        self.data, offsets = text_bytes(texts)
        n = len(self.data)
        inside = np.ones(256, bool)
        inside[list(SPACES)] = False
        is_word = inside[self.data]
        begins, ends = is_word.copy(), is_word.copy()
        begins[1:] &= ~is_word[:-1]
        ends[:-1] &= ~is_word[1:]
        if kinds is not None:
            kind = kinds(self.data)
            cut = np.flatnonzero((kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0))
            begins[cut + 1] = ends[cut] = True
        # Neighbouring texts touch in the buffer: a text's edge also ends a word.
        edges = offsets[(offsets > 0) & (offsets < n)]
        begins[edges] = is_word[edges]
        ends[edges - 1] = is_word[edges - 1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, offsets)
        power, inverse = _powers(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_byte_values(lower)[self.data] * power[:n], out=sums[1:])
        self.hashes = mix((sums[self.ends] - sums[self.starts]) * inverse[self.starts])

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """Words per text."""
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """For every word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each run of ``size`` words within one text begins, and its hash."""
        n = len(self)
        if n < size:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        last = np.repeat(self.first[1:], self.counts)
        at = np.flatnonzero(np.arange(n) + size <= last)
        power, inverse = _powers(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.hashes * power[:n], out=sums[1:])
        return at, mix((sums[at + size] - sums[at]) * inverse[at] + np.uint64(size))

    def strings(self, which: np.ndarray) -> list[str]:
        """The words with these numbers, as text."""
        raw = self.data.tobytes()
        return [raw[a:b].decode("utf-8", "replace")
                for a, b in zip(self.starts[which].tolist(), self.ends[which].tolist())]


def per_text_sum(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each text's slice ``first[d]:first[d + 1]``."""
    sums = np.zeros(len(values) + 1, np.float64)
    np.cumsum(values, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]


def small_batches(batches, column: str = "text",
                  max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``max_bytes`` of text.

    Bounds a task's memory by the longest single text, however many rows Spark
    hands over at once. Every row is passed on.
    """
    for batch in batches:
        _, at = text_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(at, at[row] + max_bytes, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end
    pa.default_memory_pool().release_unused()  # worker processes outlive their tasks


def row_batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """A record batch of ``schema`` from one array per column."""
    return pa.RecordBatch.from_arrays(
        [v if isinstance(v, pa.Array) else pa.array(v, schema.field(k).type)
         for k, v in ((f.name, columns[f.name]) for f in schema)], schema=schema)
