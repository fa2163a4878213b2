"""Language-model scoring: context predictors of spelling and word order, with learned mixing weights.

A text is the sequence of its lower-cased words, spelled byte by byte, and an
end. Within a word every bit is predicted from its last bytes, with counts in
hashed tables. A gate picks the weights of their logistic mix, and a refinement
map corrects it. Each distinct word is learned from once, with its number.

Three more predictors know the whole word so far: alone, after the previous
word, and after the previous two. Weighted by how well each did on the word so
far, their bit predictions multiply to a weighted sum of word frequencies. So
exact counts of words, pairs and triples are enough, and every learned word
counts. These counts are dealt over tasks by hash and grow with the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.tables import read_corpus, remainder, stored
from ridelake.llm.texts import Texts, mix, slices, sums_between

# Symbols after a word and in place of a word at the end of a text; words hold neither.
AFTER, END = 0x20, 0xFF
# Bytes of context within the word and the bits that number the slots of each table.
CONTEXTS = ((0, 12), (1, 16), (2, 18), (3, 20), (4, 20), (6, 22))
SIZES = [1 << bits for _, bits in CONTEXTS]
BASES = np.concatenate([[0], np.cumsum(SIZES)])
CHUNK = 1 << 16
PRIOR = 0.3
# Distinct words that one task counts and learns from.
WORDS_PER_TASK = 400_000
# Words are taken together up to about this many bytes, as the more they are, the more spelling they share.
SPELLED_BYTES = 1 << 20
# Spelling events whose predictions are worked out at once.
EVENTS = 1 << 13
GATES, STEPS = 24, 33
# Commonest words, whose spelling scores every task gets; bundles are sent those of their other words.
COMMON_TOKENS = 1 << 18
# Texts are bundled up to about this many bytes; a bundle asks for the count of each of its keys once.
BUNDLE_BYTES = 1 << 22
# Bits of the keys of words, pairs and triples.
KEY_BITS = 56
# Hashes that stand for the start and the end of a text.
START_HASH, END_HASH = np.uint64(0x5DEECE66D1234567), np.uint64(0x2545F4914F6CDD1D)
# The word predictors have 3 x LEVELS weights.
LEVELS = 40


def gather(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of ``data`` laid end to end, and where each begins."""
    cuts = np.concatenate([[0], np.cumsum(ends - starts)])
    return data[np.arange(cuts[-1]) + np.repeat(starts - cuts[:-1], ends - starts)], cuts


def spell(texts: Texts, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of the chosen words, and where each word begins."""
    starts, ends = texts.words
    symbols, cuts = gather(np.append(texts.lower, np.uint8(AFTER)), starts[chosen], ends[chosen] + 1)
    symbols[cuts[1:] - 1] = AFTER
    return symbols, cuts


def distinct_sorted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ones of some sorted values, and where each begins."""
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, dtype=np.int64)
    return values[first], first


def grouped(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct values in order, where one of each stands, and for every value which of the distinct ones it is."""
    order = np.argsort(values)
    distinct, first = distinct_sorted(values[order])
    which = np.empty(len(values), dtype=np.int64)
    which[order] = np.repeat(np.arange(len(distinct)), np.diff(first, append=len(values)))
    return distinct, order[first], which


def events_of(symbols: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Every symbol (last 8 bits) after its history, the last six bytes within its word.

    All predictions of a symbol follow from its event, so equal events are worked out once.
    """
    at = np.arange(len(symbols)) - np.repeat(cuts[:-1], np.diff(cuts))
    marked = symbols.astype(np.uint64) + np.uint64(1)
    events = symbols.astype(np.uint64)
    for order in range(1, 7):
        events[order:] |= np.where(at[order:] >= order, marked[:-order], np.uint64(0)) << np.uint64(9 * order - 1)
    return events


def slots(events: np.ndarray) -> np.ndarray:
    """Slot of every (context, event and bit) in the one array that holds all tables."""
    marked = (events & np.uint64(255)).astype(np.uint32) | np.uint32(256)
    nodes = np.stack([marked >> np.uint32(8 - bit) for bit in range(8)], axis=1) * np.uint32(0x9E3779B1)
    history = events >> np.uint64(8)
    found = np.empty((len(CONTEXTS), len(events) * 8), dtype=np.int32)
    for k, (order, bits) in enumerate(CONTEXTS):
        context = mix(history & np.uint64((1 << 9 * order) - 1))
        mixed = (context.astype(np.uint32)[:, None] + nodes) * np.uint32(0x85EBCA6B)
        found[k] = ((mixed >> np.uint32(32 - bits)).astype(np.int32) + np.int32(BASES[k])).ravel()
    return found


def bits_of(events: np.ndarray) -> np.ndarray:
    return ((events.astype(np.uint8)[:, None] >> np.arange(7, -1, -1, dtype=np.uint8)) & 1).ravel()


def look_up(counts: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each slot's bit was 0 and 1. A pair of counts is fetched as one 8-byte value."""
    pairs = counts.view(np.uint64)[:, 0].take(found).view(np.float32)
    return pairs[:, ::2], pairs[:, 1::2]


def mix_inputs(inputs: np.ndarray, weights: np.ndarray, gate: np.ndarray) -> np.ndarray:
    mixed = np.zeros(len(gate), dtype=np.float32)
    for values, column in zip(inputs, weights.T.astype(np.float32)):
        mixed += values * column[gate]
    return np.clip(mixed, -15.9, 15.9)


def _gate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Which weights to use: by how often the last six and the last three bytes were seen."""
    six, three = (np.log2(zeros[k] + ones[k] + np.float32(1)) for k in (5, 3))
    return (np.minimum(six, 11) / 2).astype(np.int64) * 4 + np.minimum(three / 4, 3).astype(np.int64)


def _stretch(zeros, ones):
    return np.log((ones + np.float32(PRIOR)) / (zeros + np.float32(PRIOR)))


@dataclass
class ContextModel:
    """Bit counts of all contexts (slots x 2), mixing weights by gate, and the refinement map."""

    counts: np.ndarray
    weights: np.ndarray
    refined: np.ndarray

    def word_scores(self, symbols: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """log10 probability of every spelled word."""
        events, _, which = grouped(events_of(symbols, cuts))
        found = np.empty(len(events))
        for first in range(0, len(events), EVENTS):
            part = events[first:first + EVENTS]
            zeros, ones = look_up(self.counts, slots(part))
            gate = _gate(zeros, ones)
            chance = self._refine(mix_inputs(_stretch(zeros, ones), self.weights, gate), gate)
            found[first:first + EVENTS] = np.log10(np.where(bits_of(part) == 1, chance, 1 - chance).reshape(-1, 8).prod(axis=1))
        return sums_between(found[which], cuts)

    def _refine(self, mixed, gate):
        """Half the mixed probability, half what the refinement map has seen there."""
        at = (mixed + 16) * (STEPS - 1) / 32
        low = at.astype(np.int64)
        share = at - low
        mapped = self.refined[gate, low] * (1 - share) + self.refined[gate, low + 1] * share
        return np.clip((1 / (1 + np.exp(-mixed)) + mapped) / 2, 1e-6, 1 - 1e-6)


def count_contexts(table: np.ndarray, symbols: np.ndarray, cuts: np.ndarray, times: np.ndarray) -> None:
    """Add the words to the table."""
    events, _, which = grouped(events_of(symbols, cuts))
    weigh = np.bincount(which, np.repeat(times, np.diff(cuts)), len(events)).astype(np.float32)
    flat = table.reshape(-1)
    for first in range(0, len(events), EVENTS):
        part = events[first:first + EVENTS]
        actual, times_of = bits_of(part), np.repeat(weigh[first:first + EVENTS], 8)
        for slot in slots(part):
            np.add.at(flat, slot.astype(np.int64) * 2 + actual, times_of)


def learning_inputs(counts: np.ndarray, events: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs, gate and actual value of the eight bits of every event, predicted from the counts without itself."""
    inputs = np.empty((len(CONTEXTS), len(events), 8), dtype=np.float32)
    gates, bits = np.empty((len(events), 8), dtype=np.uint8), bits_of(events).reshape(-1, 8)
    for first in range(0, len(events), EVENTS):
        part = slice(first, first + EVENTS)
        zeros, ones = look_up(counts, slots(events[part]))
        actual = bits[part].ravel()
        zeros = np.maximum(zeros - (actual == 0), 0)
        ones = np.maximum(ones - (actual == 1), 0)
        inputs[:, part] = _stretch(zeros, ones).reshape(len(CONTEXTS), -1, 8)
        gates[part] = _gate(zeros, ones).reshape(-1, 8)
    return inputs, gates, bits


def learn_mix(inputs, gates, bits, which, times, weights, sums, rate):
    """One online pass over some symbols: ``which`` event each is, and its number."""
    for at in range(0, len(which), 1024):
        own = which[at:at + 1024]
        x = inputs.take(own, axis=1).reshape(len(CONTEXTS), -1)
        g, actual = gates.take(own, axis=0).ravel().astype(np.int64), bits.take(own, axis=0).ravel()
        w = np.repeat(times[at:at + 1024], 8).astype(np.float32)
        mixed = mix_inputs(x, weights, g)
        error = (actual - 1 / (1 + np.exp(-mixed))) * w
        size = np.bincount(g, w, GATES) + w.mean() * 100
        for k in range(len(CONTEXTS)):
            weights[:, k] += rate * np.bincount(g, error * x[k], GATES) / size
        step = np.rint((mixed + 16) * (STEPS - 1) / 32).astype(np.int64)
        sums += np.bincount((g * STEPS + step) * 2 + actual, w, sums.size).reshape(sums.shape)


def word_counts(documents: DataFrame, learn: str) -> DataFrame:
    """(word, n): every spelled word, and the end, with its number in the texts whose ``learn`` is true."""
    def merge(parts):
        keys, counts = (np.concatenate([p[i] for p in parts]) for i in range(2))
        symbols = np.concatenate([p[2] for p in parts])
        sizes = np.concatenate([np.diff(p[3]) for p in parts])
        starts = np.cumsum(sizes) - sizes
        _, first, inverse = grouped(keys)
        return (keys[first], np.bincount(inverse, counts).astype(np.int64),
                *gather(symbols, starts[first], starts[first] + sizes[first]))

    def emit(parts):
        _, counts, symbols, cuts = merge(parts)
        for a in range(0, len(counts), 200_000):
            own = cuts[a:a + 200_001]
            words = pa.Array.from_buffers(pa.binary(), len(own) - 1, [
                None, pa.py_buffer((own - own[0]).astype(np.int32)), pa.py_buffer(symbols[own[0]:own[-1]].tobytes())])
            yield pa.RecordBatch.from_arrays([words, pa.array(counts[a:a + 200_000])], ["word", "n"])

    def run(batches):
        parts, texts_read, texts_seen = [], 0, 0
        for batch in batches:
            learns = batch.column(1).to_numpy(zero_copy_only=False).astype(float)
            for start, end, texts in slices(batch.column(0)):
                keys, first, inverse = grouped(texts.hashes(*texts.words, lower=True))
                learned = learns[start:end]
                parts.append((keys, np.bincount(inverse, learned[texts.word_text], len(keys)), *spell(texts, first)))
                texts_read += int(learned.sum())
                texts_seen += texts.count
                if sum(len(p[0]) for p in parts) > 1_500_000:
                    parts = [merge(parts)]
                    if len(parts[0][0]) > 1_000_000:
                        yield from emit(parts)
                        parts = []
        if parts:
            yield from emit(parts)
        if texts_seen:
            yield pa.RecordBatch.from_arrays([pa.array([bytes([END])], pa.binary()), pa.array([texts_read])], ["word", "n"])

    flagged = documents.select(F.col("text").cast("string"), F.coalesce(learn, F.lit(False)).alias("learn"))
    rows = flagged.mapInArrow(run, "word binary, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n"))


def _spelled(batches):
    """Symbols, cuts and numbers of stored words, many batches at a time, and where each batch begins."""
    def opened():
        column, times = pa.concat_batches(held).columns
        cuts = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset:column.offset + len(column) + 1]
        symbols = np.frombuffer(column.buffers()[2], dtype=np.uint8)[cuts[0]:cuts[-1]]
        return symbols, cuts.astype(np.int64) - cuts[0], times.to_numpy(), np.cumsum([0] + [len(batch) for batch in held])

    held = []
    for batch in filter(len, batches):
        held.append(batch)
        if sum(x.nbytes for x in held) >= SPELLED_BYTES:
            yield opened()
            held = []
    if held:
        yield opened()


def score_words(words: DataFrame, model: ContextModel) -> DataFrame:
    """(token, n, score): every word and the end by key, with its number and the log10 probability of its spelling."""
    shared = words.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for symbols, cuts, times, _ in _spelled(batches):
            tokens = Texts(symbols, cuts).hashes(cuts[:-1], cuts[1:] - 1, lower=True)
            tokens[np.diff(cuts) == 1] = END_HASH
            scores = shared.value.word_scores(symbols, cuts).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys_of(tokens, np.zeros(1, dtype=np.int64), 0).view(np.int64)), pa.array(times), pa.array(scores)],
                ["token", "n", "score"])
    return words.mapInArrow(run, "token long, n long, score float")


def fit(words: DataFrame) -> ContextModel:
    """Count all contexts of all words, then learn how to mix them; both run where the words are.

    What reaches the driver has the fixed size of the tables.
    """
    def count(batches):
        table = np.zeros((BASES[-1], 2), dtype=np.float32)
        for symbols, cuts, times, _ in _spelled(batches):
            count_contexts(table, symbols, cuts, times)
        for at in range(0, len(table), CHUNK):
            if table[at:at + CHUNK].any():
                yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([table[at:at + CHUNK].tobytes()], pa.binary())],
                                                 ["at", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), dtype=np.float32).astype(float) for x in table.column("counts"))
        return pa.table({"at": pa.array([table.column("at")[0].as_py()]),
                         "counts": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    counts = np.zeros((BASES[-1], 2), dtype=np.float32)
    parts = words.mapInArrow(count, "at long, counts binary").groupBy("at").applyInArrow(add, "at long, counts binary")
    for row in stored(parts, "context_mixing").collect():
        part = np.frombuffer(row.counts, dtype=np.float32).reshape(-1, 2)
        counts[row.at:row.at + len(part)] = part

    shared = words.sparkSession.sparkContext.broadcast(counts)

    def learn(batches):
        weights = np.full((GATES, len(CONTEXTS)), 0.3)
        sums, total, seen = np.zeros((GATES, STEPS, 2)), 0, 0
        for symbols, cuts, times, begins in _spelled(batches):
            events, _, which = grouped(events_of(symbols, cuts))
            predicted = learning_inputs(shared.value, events)
            for first, last in zip(begins[:-1], begins[1:]):
                order = first + np.random.RandomState(5).permutation(last - first)
                for a in range(0, len(order), 10_000):
                    chosen = order[a:a + 10_000]
                    part, own = gather(which, cuts[chosen], cuts[chosen + 1])
                    learn_mix(*predicted, part, np.repeat(times[chosen], np.diff(own)), weights, sums,
                              0.02 + 0.3 / (1 + seen / 50_000))
                    seen += len(chosen)
            total += int(times.sum())
        yield pa.RecordBatch.from_arrays([pa.array([float(total)]), pa.array([weights.tobytes()], pa.binary()),
                                          pa.array([sums.tobytes()], pa.binary())], ["n", "weights", "sums"])

    learned = words.mapInArrow(learn, "n double, weights binary, sums binary").filter("n > 0").collect()
    shared.destroy()
    total, weights, sums = 0.0, np.zeros((GATES, len(CONTEXTS))), np.zeros((GATES, STEPS, 2))
    for row in learned:
        total += row.n
        weights += row.n * np.frombuffer(row.weights).reshape(weights.shape)
        sums += np.frombuffer(row.sums).reshape(sums.shape)
    weights = weights / total if total else weights
    middle = 1 / (1 + np.exp(-(np.arange(STEPS) * 32 / (STEPS - 1) - 16)))
    refined = (sums[..., 1] + 20 * middle) / (sums.sum(axis=-1) + 20)
    return ContextModel(counts, weights, refined)


def pack(values: np.ndarray) -> bytes:
    """Whole numbers byte plane by byte plane, compressed, after how many planes the largest one needs."""
    rows = values.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)
    planes = np.empty((max(1, (int(values.max(initial=0)).bit_length() + 7) // 8), len(values)), dtype=np.uint8)
    for k, plane in enumerate(planes):
        plane[:] = rows[:, k]
    return bytes([len(planes)]) + pa.compress(planes, codec="zstd", asbytes=True)


def unpack(packed: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(memoryview(packed)[1:], packed[0] * size, codec="zstd"), dtype=np.uint8)
    rows = np.zeros((size, 8), dtype=np.uint8)
    for k, plane in enumerate(planes.reshape(packed[0], size)):
        rows[:, k] = plane
    return rows.view("<u8").ravel()


def unpack_scores(packed: bytes, size: int) -> np.ndarray:
    return unpack(packed, size).astype(np.uint32).view(np.float32)


def bundled(documents: DataFrame) -> DataFrame:
    """(bundle, rows): the rows of some texts as one value, which stays whole from step to step."""
    at = documents.columns.index("__text")

    def run(batches):
        number, held, size = TaskContext.get().partitionId() << 32, [], 0

        def bundle():
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                for rows in held:
                    out.write_batch(rows)
            return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                                              ["bundle", "rows"])
        for batch in batches:
            for first, last, texts in slices(batch.column(at)):
                held.append(batch.slice(first, last - first))
                size += len(texts.data)
                if size >= BUNDLE_BYTES:
                    yield bundle()
                    number, held, size = number + 1, [], 0
        if held:
            yield bundle()
    return documents.mapInArrow(run, "bundle long, rows binary")


def tokens_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word and end in their order, and where texts begin."""
    begins = texts.word_ends + np.arange(texts.count + 1)
    tokens = np.full(begins[-1], END_HASH)
    tokens[np.arange(len(texts.words[0])) + texts.word_text] = texts.hashes(*texts.words, lower=True)
    return tokens, begins


def keys_of(tokens: np.ndarray, begins: np.ndarray, order: int) -> np.ndarray:
    """Key of every token together with the ``order`` tokens before it; texts begin at ``begins``, which may end with their end."""
    keys = tokens if order else mix(tokens)
    for _ in range(order):
        earlier = np.empty_like(tokens)
        earlier[1:] = keys[:-1]
        earlier[begins[begins < len(tokens)]] = START_HASH
        keys = mix(mix(earlier) + tokens)
    return keys >> np.uint64(64 - KEY_BITS)


def places_in(distinct: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each key stands in the sorted distinct keys. Keys are spread evenly, so it is near where its first bits begin."""
    bits = len(distinct).bit_length()
    shift = np.uint64(KEY_BITS - bits)
    begins = np.zeros((1 << bits) + 1, dtype=np.int64)
    np.cumsum(np.bincount((distinct >> shift).view(np.int64), minlength=1 << bits), out=begins[1:])
    places = begins[(keys >> shift).view(np.int64)]
    behind = np.flatnonzero(distinct[places] < keys)
    while len(behind):
        places[behind] += 1
        behind = behind[distinct[places[behind]] < keys[behind]]
    return places


def _opened(rows: bytes):
    """The rows of a bundle, and of its slices of texts the sizes, the tokens and where texts begin."""
    table = pa.ipc.open_stream(rows).read_all().combine_chunks()
    # The texts themselves are let go: what they keep for hashing takes many times their size.
    return table, [(first, last, np.diff(texts.ends), *tokens_of(texts)) for first, last, texts in slices(table.column("__text"))]


ASKED = "bundle long, bucket long, size long, keys binary, times binary, scores binary"


def packed_buckets(bundle: int | None, order: int, buckets_log2: int, keys: np.ndarray, times: np.ndarray,
                   scores: np.ndarray | None = None) -> pa.RecordBatch:
    """Sorted keys with their numbers (and scores), one row for each bucket of keys."""
    limits = np.arange((1 << buckets_log2) + 1, dtype=np.uint64) << np.uint64(KEY_BITS - buckets_log2)
    cuts = np.searchsorted(keys, limits)
    own = [(k, a, b) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
    return pa.RecordBatch.from_arrays([
        pa.array([bundle] * len(own), pa.int64()), pa.array([(order << buckets_log2) + k for k, _, _ in own], pa.int64()),
        pa.array([b - a for _, a, b in own], pa.int64()),
        pa.array([pack(np.diff(keys[a:b], prepend=np.uint64(0))) for _, a, b in own], pa.binary()),
        pa.array([pack(times[a:b]) for _, a, b in own], pa.binary()),
        pa.array([None if scores is None else pack(scores[a:b].view(np.uint32)) for _, a, b in own], pa.binary())],
        ["bundle", "bucket", "size", "keys", "times", "scores"])


def packed_scores(scored: DataFrame, common: np.ndarray, buckets_log2: int) -> DataFrame:
    """Scores of all words but the ``common`` ones, packed like what bundles ask for in ``key_counts``."""
    shared = scored.sparkSession.sparkContext.broadcast(common)

    def run(batches):
        held = []

        def packed():
            keys, scores = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(keys)
            order = order[~np.isin(keys[order], shared.value)]
            return packed_buckets(None, 0, buckets_log2, keys[order], np.zeros(len(keys), dtype=np.uint64), scores[order])
        for batch in batches:
            held.append((batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()))
            if sum(len(keys) for keys, _ in held) > WORDS_PER_TASK:
                yield packed()
                held = []
        if held:
            yield packed()
    return scored.select("token", "score").mapInArrow(run, ASKED)


def key_counts(bundles: DataFrame, orders: tuple[int, ...], buckets_log2: int, scored: DataFrame | None = None) -> DataFrame:
    """(bundle, bucket, size, times, scores): how often each distinct key of a bundle occurs in all texts learned from.

    Keys are those of words (order 0), pairs (1) and triples (2). Bundles also
    get the ``scored`` scores of their words, and 0 for other words.
    """
    def ask(batches):
        for batch in batches:
            for number, rows in zip(batch.column(0).to_pylist(), batch.column(1)):
                table, parts = _opened(rows.as_py())
                learns = table.column("__learn").to_numpy().astype(np.uint64)
                weigh = np.concatenate([np.repeat(learns[first:last], np.diff(begins)) for first, last, _, _, begins in parts])
                for order in orders:
                    keys = np.concatenate([keys_of(tokens, begins, order) for _, _, _, tokens, begins in parts])
                    # The last bit tells whether the key is learned from here.
                    keys = np.sort(keys << np.uint64(1) | weigh)
                    distinct, first = distinct_sorted(keys >> np.uint64(1))
                    yield packed_buckets(number, order, buckets_log2, distinct, np.add.reduceat(keys & np.uint64(1), first))

    def reply(asked: pa.Table) -> pa.Table:
        sizes = asked.column("size").to_pylist()
        keys = np.concatenate([np.cumsum(unpack(k.as_py(), n)) for k, n in zip(asked.column("keys"), sizes)])
        times = np.concatenate([unpack(t.as_py(), n) for t, n in zip(asked.column("times"), sizes)])
        distinct, _, place = grouped(keys)
        cuts = np.cumsum(sizes)[:-1]
        totals = np.split(np.bincount(place, times).astype(np.uint64)[place], cuts)
        scores, places = np.zeros(len(distinct), dtype=np.float32), np.split(place, cuts)
        given = [s.as_py() for s in asked.column("scores")]
        for own, found, size in zip(places, given, sizes):
            if found is not None:
                scores[own] = unpack_scores(found, size)
        chosen = [i for i, bundle in enumerate(asked.column("bundle").to_pylist()) if bundle is not None]
        return pa.table([asked.column(name).take(chosen) for name in ("bundle", "bucket", "size")] + [
            pa.array([pack(totals[i]) for i in chosen], pa.binary()),
            pa.array([pack(scores[places[i]].view(np.uint32)) for i in chosen], pa.binary())],
            ["bundle", "bucket", "size", "times", "scores"])

    asked = bundles.mapInArrow(ask, ASKED)
    if scored is not None:
        asked = asked.unionByName(scored)
    return asked.groupBy("bucket").applyInArrow(reply, "bundle long, bucket long, size long, times binary, scores binary")


def _level(times: np.ndarray) -> np.ndarray:
    """Which weight to use after a context seen so many times; 0 if never."""
    return np.minimum(np.frexp(times)[1], LEVELS - 1).astype(np.int64)


def mix_words(shares: np.ndarray, left: list[np.ndarray], spelled: np.ndarray) -> list[np.ndarray]:
    """Probabilities by spelling alone, then with words, pairs and triples.

    ``left[k]`` is the weight that predictor k leaves to those before it.
    """
    found = [spelled]
    for k in range(3):
        found.append((1 - left[k]) * shares[k] + left[k] * found[-1])
    return found


def learn_levels(times: np.ndarray, contexts: np.ndarray, spelled: np.ndarray, lower: np.ndarray | None = None) -> np.ndarray:
    """How much weight each level left to the simpler predictors, and of how much (2 x 3 x LEVELS).

    Every token is predicted from the counts without itself. Weights that
    earlier texts gave (``lower``) need only a few more steps.
    """
    shares, levels = (times - 1) / np.maximum(contexts - 1, 1), _level(contexts - 1)
    steps = 20 if lower is None else 3
    if lower is None:
        lower = np.full((3, LEVELS), 0.5)
        lower[:, 0] = 1
    for _ in range(steps):
        left = [lower[k].take(levels[k]) for k in range(3)]
        found, reached, sums = mix_words(shares, left, spelled), np.ones(len(spelled)), np.zeros((2, 3, LEVELS))
        for k in (2, 1, 0):
            sums[1, k] = np.bincount(levels[k], reached, LEVELS)
            reached = reached * left[k] * found[k] / found[k + 1]
            sums[0, k] = np.bincount(levels[k], reached, LEVELS)
        lower = _lower(sums)
    return sums


def _lower(sums: np.ndarray) -> np.ndarray:
    lower = (sums[0] + 1) / (sums[1] + 1.01)
    lower[:, 0] = 1
    return np.minimum(lower, 1)


def score_texts(documents: DataFrame, learn: str, keep: list[str]) -> DataFrame:
    """Score all ``documents`` with a model of those whose column ``learn`` is true.

    Adds ``n_tokens`` (words and one end), ``n_known`` (those the learning texts
    hold), ``train_tokens``, ``base_score`` (log10 probability under add-one word
    counts), ``score`` (log10 probability of the same words and end, in their
    order, under the context model) and ``bits_per_byte`` (the same in bits, for
    each byte of the text; null for an empty text). A null text counts as empty.
    Repeated rows are scored one by one; without texts to learn from, every
    prediction is even.
    """
    words = stored(word_counts(documents, learn), "context_mixing")
    words = stored(words.repartition(1 + words.count() // WORDS_PER_TASK), "context_mixing")
    known = words.filter("n > 0")
    all_tokens, vocabulary, texts_learned = known.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)),
        F.coalesce(F.sum(F.when(F.length("word") == 1, F.col("n"))), F.lit(0))).first()
    scored = stored(score_words(words, fit(known)), "context_mixing")
    often = scored.orderBy(F.desc("n"), "token").limit(COMMON_TOKENS).toPandas()
    # Keys in order, and scores; at most COMMON_TOKENS of them.
    tokens = often["token"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(tokens)
    tokens, scores = tokens[order], often["score"].to_numpy(dtype=np.float32)[order]
    common = documents.sparkSession.sparkContext.broadcast((tokens, scores))

    bundles = stored(bundled(documents.select(*keep, F.col("text").cast("string").alias("__text"),
                                              F.coalesce(learn, F.lit(False)).alias("__learn"))), "context_mixing")
    buckets_log2 = max(4, (bundles.count() // 4).bit_length())
    # One after the other, so that the keys of triples are not on disk together with the others.
    replies = stored(key_counts(bundles, (0, 1), buckets_log2, packed_scores(scored, tokens, buckets_log2)), "context_mixing")
    replies = replies.unionByName(stored(key_counts(bundles, (2,), buckets_log2), "context_mixing"))
    replies = replies.withColumn("order", F.shiftright("bucket", buckets_log2)).groupBy("bundle").agg(
        F.sort_array(F.collect_list(F.struct("bucket", "order", "size", "times", "scores"))).alias("replies"))

    def contexts_of(own, begins):
        """How often what comes before each token occurs in the texts learned from, for each predictor."""
        contexts = np.full(own.shape, float(all_tokens))
        contexts[1:, 1:] = own[:2, :-1]
        contexts[1:, begins[:-1]] = texts_learned
        return contexts

    def count(batches):
        """Each bundle's rows with all sums but the score, its tokens' counts and spelling, and what its weights learn."""
        total = np.zeros((2, 3, LEVELS))
        for batch in batches:
            for rows, replies in zip(batch.column(0), batch.column(1)):
                table, parts = _opened(rows.as_py())
                replies = replies.as_py()
                own = np.empty((3, sum(len(tokens) for _, _, _, tokens, _ in parts)))
                for order in range(3):
                    keys = np.concatenate([keys_of(tokens, begins, order) for _, _, _, tokens, begins in parts])
                    distinct, _ = distinct_sorted(np.sort(keys))
                    place = places_in(distinct, keys)
                    times = np.concatenate([unpack(r["times"], r["size"]) for r in replies if r["order"] == order])
                    own[order] = times[place]
                    if order == 0:
                        words_of, word_times = place, times
                        scores = np.concatenate([unpack_scores(r["scores"], r["size"]) for r in replies if r["order"] == 0])
                        often = np.flatnonzero(scores == 0)
                        scores[often] = common.value[1][np.searchsorted(common.value[0], distinct[often])]
                # Worked out for each distinct word, not for each token.
                spelled = 10 ** np.maximum(scores.astype(float), -280)
                base = np.log10((word_times + 1) / (all_tokens + vocabulary + 1))
                sums, done, measured = np.zeros_like(total), 0, []
                for first, last, size, _, begins in parts:
                    part = slice(done, done + begins[-1])
                    done += begins[-1]
                    chosen = np.repeat(table.column("__learn").to_numpy()[first:last], np.diff(begins))
                    if chosen.any():
                        contexts = contexts_of(own[:, part], begins)
                        found = learn_levels(own[:, part][:, chosen], contexts[:, chosen],
                                             spelled[words_of[part][chosen]], _lower(total) if total.any() else None)
                        total += found
                        sums += found
                    measured.append((np.diff(begins), sums_between(own[0, part] > 0, begins),
                                     sums_between(base[words_of[part]], begins), size))
                kept = pa.table([table.column(i) for i in range(len(keep))] + [np.concatenate(x) for x in zip(*measured)],
                                [*keep, "n_tokens", "n_known", "base_score", "size"])
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, kept.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_table(kept)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x]) for x in (sums.tobytes(), sink.getvalue().to_pybytes(), len(word_times), pack(words_of),
                                             pack(word_times), pack(scores.view(np.uint32)), pack(own[1]), pack(own[2]))],
                    ["sums", "rows", "n_words", "words", "word_times", "scores", "pairs", "triples"])

    counted = stored(bundles.join(replies, "bundle").select("rows", "replies").mapInArrow(
        count, "sums binary, rows binary, n_words long, words binary, word_times binary, scores binary, pairs binary, triples binary"),
        "context_mixing")
    lower = _lower(sum((np.frombuffer(row.sums).reshape(2, 3, LEVELS) for row in counted.select("sums").collect()),
                       np.zeros((2, 3, LEVELS))))

    def run(batches):
        for batch in batches:
            for row in range(len(batch)):
                rows, n_words, words_of, word_times, scores, pairs, triples = (batch.column(i)[row].as_py() for i in range(1, 8))
                table = pa.ipc.open_stream(rows).read_all().combine_chunks()
                n_tokens, n_known, base, size = (table.column(len(keep) + i).to_numpy() for i in range(4))
                begins = np.concatenate([[0], np.cumsum(n_tokens)])
                place = unpack(words_of, begins[-1]).astype(np.int64)
                own = np.stack([unpack(word_times, n_words)[place], unpack(pairs, begins[-1]), unpack(triples, begins[-1])]).astype(float)
                spelled = unpack_scores(scores, n_words).astype(float)[place]
                contexts = contexts_of(own, begins)
                left = [lower[k].take(levels) for k, levels in enumerate(_level(contexts))]
                counted_share = mix_words(own / np.maximum(contexts, 1), left, np.zeros(len(spelled)))[-1]
                # In logarithms, as the spelling of a very long word is less likely than the smallest number.
                with np.errstate(divide="ignore"):
                    chance = np.logaddexp(np.log(counted_share), np.log(left[0] * left[1] * left[2]) + spelled * np.log(10))
                score = sums_between(chance / np.log(10), begins)
                bits = pa.array(-score * np.log2(10) / np.maximum(size, 1), mask=size == 0)
                yield pa.RecordBatch.from_arrays(
                    [table.column(i).combine_chunks() for i in range(len(keep))] + [
                        pa.array(n_tokens), pa.array(n_known), pa.array(np.full(len(size), all_tokens)), pa.array(base),
                        pa.array(score), bits],
                    keep + ["n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"])

    fields = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in keep)
    return counted.mapInArrow(
        run, f"{fields}, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double")


def context_mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a seventh of the documents is held out from learning."""
    held_out = remainder("doc_id", 7) == 2
    documents = read_corpus(spark, data_dir, "documents").select("doc_id", "text", held_out.alias("held_out"),
                                                                 (~held_out).alias("learn"))
    return score_texts(documents, "learn", ["doc_id", "held_out"])
