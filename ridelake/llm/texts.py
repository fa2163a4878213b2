"""Whole texts as flat byte arrays, so that tasks count and hash words with numpy.

A word is a run of bytes outside space, tab, line feed, vertical tab, form feed
and carriage return. In UTF-8 those six bytes never occur inside another
character, so words, lines and code points can be read from the bytes directly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Texts are worked on in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 19

SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
CONTINUATION = (np.arange(256) & 0xC0) == 0x80

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.RandomState(20240601).randint(1, 1 << 63, 256, dtype=np.int64).astype(np.uint64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(size, base, dtype=np.uint64)
        table[:1] = 1
        np.cumprod(table, out=table)
        if size <= 2 * SLICE_BYTES:
            _powers[base] = table
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits; different values stay different."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class Texts:
    """Some texts laid end to end: ``data`` holds their bytes, text i is ``data[ends[i]:ends[i+1]]``."""

    def __init__(self, data: np.ndarray, ends: np.ndarray):
        self.data, self.ends = data, ends
        self.count = len(ends) - 1

    @cached_property
    def lower(self) -> np.ndarray:
        """The bytes with A-Z in lower case."""
        return _LOWER[self.data]

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every word."""
        gap = SEPARATOR[self.data]
        n = len(gap)
        first = np.ones(n, dtype=bool)
        last = np.ones(n, dtype=bool)
        first[1:] = gap[:-1]
        last[:-1] = gap[1:]
        first[self.ends[self.ends < n]] = True
        inner = self.ends[self.ends > 0]
        last[inner - 1] = True
        return np.flatnonzero(first & ~gap), np.flatnonzero(last & ~gap) + 1

    @cached_property
    def word_ends(self) -> np.ndarray:
        """Text i holds the words from ``word_ends[i]`` up to ``word_ends[i+1]``."""
        return np.searchsorted(self.words[0], self.ends)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self.word_ends)

    @cached_property
    def word_text(self) -> np.ndarray:
        """For every word, the number of its text."""
        return np.repeat(np.arange(self.count), self.n_words)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of every given stretch of bytes."""
        return mix(self._prefix_difference(starts, ends, lower))

    def _prefix_difference(self, starts, ends, lower):
        sums = self._lower_sums if lower else self._sums
        return (sums[ends] - sums[starts]) * _power_table(_INVERSE, len(self.data) + 1)[starts]

    def _prefix_sums(self, data: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data) + 1)[:len(data)], out=sums[1:])
        return sums

    @cached_property
    def _sums(self):
        return self._prefix_sums(self.data)

    @cached_property
    def _lower_sums(self):
        return self._prefix_sums(self.lower)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Per text, the number (or sum) of byte-wise ``flags``."""
        return sums_between(flags, self.ends)

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of every run of ``size`` words that lies within one text."""
        if len(hashes) < size:
            return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        first = np.flatnonzero(self.word_text[:len(hashes) - size + 1] == self.word_text[size - 1:])
        joined = np.zeros(len(first), dtype=np.uint64)
        for k in range(size):
            joined = mix(joined * np.uint64(_BASE) + hashes[first + k])
        return joined, first


def sums_between(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of values[ends[i]:ends[i+1]], zero for an empty stretch."""
    total = np.zeros(len(values) + 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[ends[1:]] - total[ends[:-1]]


def distinct_per_owner(hashes: np.ndarray, owner: np.ndarray, owners: int) -> np.ndarray:
    """How many different hashes each of ``owners`` owners has; as many hash bits count as fit beside the owner."""
    bits = np.uint64(max(1, int(owners).bit_length()))
    keys = np.sort((owner.astype(np.uint64) << (np.uint64(64) - bits)) | (hashes >> bits))
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    return np.bincount((keys[new] >> (np.uint64(64) - bits)).astype(np.int64), minlength=owners)


def slices(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, Texts]]:
    """Cut a string column into ranges of rows with their texts; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + SLICE_BYTES, "right")) - 1)
        last = min(last, len(column))
        yield first, last, Texts(whole[ends[first]:ends[last]], ends[first:last + 1] - ends[first])
        first = last
    # Workers live on between tasks: give back what this column's copies took.
    pa.default_memory_pool().release_unused()


def with_text_columns(df: DataFrame, measure: Callable[[Texts], dict[str, np.ndarray]], fields: StructType,
                      text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the columns that ``measure`` works out for every text.

    ``keep`` names the input columns to return (all by default). An input
    column with the name of a new one is replaced. Rows are neither moved nor
    joined, so repeated rows and null keys simply stay.
    """
    new = [f.name for f in fields]
    kept = [c for c in (df.columns if keep is None else keep) if c not in new]
    source = df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").cast("string").alias("__text"))
    schema = StructType([source.schema[c] for c in kept] + list(fields))

    def run(batches):
        for batch in batches:
            column = batch.column(batch.schema.get_field_index("__text"))
            for first, last, texts in slices(column):
                found = measure(texts)
                rows = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(i) for i in range(len(kept))] + [
                        found[n] if isinstance(found[n], pa.Array) else pa.array(found[n]) for n in new], kept + new)

    return source.mapInArrow(run, schema)
