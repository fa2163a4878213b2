"""Packing: cut token streams into sequences of a fixed capacity with next to no padding.

Each task tokenizes its documents, emits whole windows at once and pools the
remainders. Minimum bin slack then fills one window after another: starting
from the longest remainder, a bitset of reachable sums finds the multiset of
remaining lengths that comes closest to the capacity. Where no multiset fits
exactly, one more remainder is cut. Tasks never exchange rows, so nothing is
shuffled and memory is bounded by the pool.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.tables import read_corpus

TOKENIZER_FILE = "byte_bpe_50k.json"
# Every document's ids end with this one.
END_ID = 0
# Remainders pooled before windows are filled from them.
POOL = 4096

# How byte-level BPE splits a text before merging: contractions, words, numbers, symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_encodings: dict[str, tiktoken.Encoding] = {}


def encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizers`` JSON file, in a library that encodes it several times faster.

    A special token's string in a text gives that token's id.
    """
    if path not in _encodings:
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        before = parts["pre_tokenizer"]
        if parts["normalizer"] or before["type"] != "ByteLevel" or before["add_prefix_space"]:
            raise ValueError(f"{path} is not a plain byte-level BPE")
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        # The file writes bytes that cannot be printed as characters from 256 on.
        byte_of = {chr(b): b for b in plain}
        byte_of |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in parts["model"]["vocab"].items()
                 if token not in special}
        _encodings[path] = tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                            special_tokens=special)
    return _encodings[path]


def fullest_subset(counts: dict[int, int], capacity: int) -> list[int]:
    """Lengths, each at most as often as ``counts`` has it, whose sum comes closest to ``capacity`` from below."""
    within = (1 << (capacity + 1)) - 1
    reached, steps = 1, []
    for length in sorted(counts, reverse=True):
        for _ in range(min(counts[length], capacity // length)):
            grown = (reached | reached << length) & within
            if grown == reached:
                break
            steps.append((length, reached))
            reached = grown
        if reached >> capacity & 1:
            break
    total = reached.bit_length() - 1
    chosen = []
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


class Packer:
    """Turns documents' ids into rows (doc, start, ids, doc_tokens, sequence, offset)."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.pool: dict[int, list[tuple]] = {}
        self.pooled = 0
        self.sequence = 0
        self.rows: list[tuple] = []

    def _place(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.rows.append((doc, start, ids, total, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def _put(self, piece: tuple) -> None:
        self.pool.setdefault(len(piece[2]), []).append(piece)
        self.pooled += 1

    def _take(self, length: int) -> tuple:
        pieces = self.pool[length]
        piece = pieces.pop()
        if not pieces:
            del self.pool[length]
        self.pooled -= 1
        return piece

    def add(self, doc, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.capacity
        for start in range(0, whole, self.capacity):
            self._place([(doc, start, ids[start:start + self.capacity], len(ids))])
        if whole < len(ids):
            self._put((doc, whole, ids[whole:], len(ids)))
        while self.pooled > POOL:
            self._fill()

    def _fill(self) -> bool:
        """Fill one window from the pool; false if the whole pool is less than a window."""
        longest = max(self.pool)
        chosen = [self._take(longest)]
        counts = {length: len(pieces) for length, pieces in self.pool.items()}
        chosen += [self._take(length) for length in fullest_subset(counts, self.capacity - longest)]
        gap = self.capacity - sum(len(p[2]) for p in chosen)
        if gap and self.pool:
            doc, start, ids, total = self._take(max(self.pool))
            chosen.append((doc, start, ids[:gap], total))
            self._put((doc, start + gap, ids[gap:], total))
            gap = 0
        if gap:
            self._finish(chosen)
            return False
        self._place(chosen)
        return True

    def _finish(self, pieces: list[tuple]) -> None:
        """The last, partly filled window becomes sequences whose lengths are powers of two: these need no padding."""
        left = sum(len(p[2]) for p in pieces)
        pieces = pieces[::-1]
        while left:
            size = 1 << (left.bit_length() - 1)
            left -= size
            window = []
            while size:
                doc, start, ids, total = pieces.pop()
                window.append((doc, start, ids[:size], total))
                if len(ids) > size:
                    pieces.append((doc, start + size, ids[size:], total))
                size -= len(window[-1][2])
            self._place(window)

    def finish(self) -> None:
        while self.pool and self._fill():
            pass


def pack(documents: DataFrame, tokenizer: str, capacity: int = 1024, key: str = "doc_id") -> DataFrame:
    """Pack every document's ids into sequences of at most ``capacity`` ids.

    Returns one row per piece: the key, ``start`` (ids of its document before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` within the sequence. Each document ends with
    ``END_ID``; a null text counts as empty and gives that id alone. Repeated
    rows and null keys are packed like any other; further columns are dropped.
    Sequence ids are unique, not consecutive.
    """
    kind = documents.schema[key].dataType.simpleString()
    source = documents.select(F.col(f"`{key}`"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def rows_to_batch(rows: list[tuple], base: int, key_type: pa.DataType) -> pa.RecordBatch:
        docs, starts, ids, totals, sequences, offsets = zip(*rows)
        return pa.RecordBatch.from_arrays([
            pa.array(docs, key_type), pa.array(starts, pa.int64()), pa.array([len(i) for i in ids], pa.int64()),
            pa.array([i.tobytes() for i in ids], pa.binary()), pa.array(totals, pa.int64()),
            pa.array([base + s for s in sequences], pa.int64()), pa.array(offsets, pa.int64())],
            [key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = partial(encoding(tokenizer).encode, allowed_special="all")
        packer, base, key_type = Packer(capacity), TaskContext.get().partitionId() << 40, None
        for batch in batches:
            key_type = batch.schema.field(0).type
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc, np.array(encode(text.as_py()) + [END_ID], dtype="<u4"))
                if len(packer.rows) >= 2000:
                    yield rows_to_batch(packer.rows, base, key_type)
                    packer.rows = []
        packer.finish()
        if packer.rows:
            yield rows_to_batch(packer.rows, base, key_type)

    return source.mapInArrow(run, f"`{key}` {kind}, start long, length long, ids binary, doc_tokens long, "
                                  "sequence_id long, offset long")


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = pack(read_corpus(spark, data_dir, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
