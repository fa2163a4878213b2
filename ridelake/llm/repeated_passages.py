"""Substring dedup: remove every passage of 20 words that occurred earlier in the corpus.

Consecutive windows of 20 words that share a minimiser (the least hash among
the five-word runs inside them) form one piece. A piece travels as one packed
string to the bucket of its minimiser. Equal windows have equal minimisers, so
they meet there, and sorting a bucket's windows shows which ones came earlier.
Most minimisers occur once in the whole corpus; their pieces stay at home.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ridelake.llm.tables import read_corpus, stored
from ridelake.llm.texts import SEPARATOR, Texts, mix, slices

WINDOW_WORDS = 20
MINIMISER_WORDS = 5
PLACE_BITS = np.uint64((1 << 24) - 1)
# Buckets are sorted in chunks of about this many bytes. The windows of a larger bucket are counted by Spark instead.
CHUNK_BYTES = 8 << 20
# Pieces that a task remembers, so that it sends most copies of a piece only once.
REMEMBERED = 50_000

PIECES = "bucket long, id long, mark long, first long, windows long, piece binary"
FOUND = "id long, mark long, first long, windows long, window binary"
RANGE = "array<struct<first: long, windows: long>>"


def single_spaced(texts: Texts) -> Texts:
    """The same words with one space after each run of separators cut to one byte."""
    gap = SEPARATOR[texts.data]
    keep = ~gap
    keep[1:] |= ~gap[:-1]
    kept = np.zeros(len(keep) + 1, dtype=np.int64)
    np.cumsum(keep, out=kept[1:])
    return Texts(np.where(gap, np.uint8(0x20), texts.data)[keep], kept[texts.ends])


def least_in_runs(values: np.ndarray, size: int) -> np.ndarray:
    """Least of values[i:i+size] for every i where the run fits."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def pieces(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of windows and minimiser of every run of windows that share one.

    Runs of words with equal hashes at two places are two minimisers, so text
    that repeats itself gives several pieces too.
    """
    none = np.zeros(0, dtype=np.int64)
    if len(texts.words[0]) < WINDOW_WORDS:
        return none, none, none
    runs, first = texts.windows(texts.hashes(*texts.words), MINIMISER_WORDS)
    hashes = np.zeros(len(texts.words[0]), dtype=np.uint64)
    hashes[first] = runs
    # The low bits hold the place: they break ties and tell which run of words was the least.
    ranks = np.full(len(hashes) - MINIMISER_WORDS + 1, np.iinfo(np.uint64).max)
    ranks[first] = (runs & ~PLACE_BITS) | (first.astype(np.uint64) & PLACE_BITS)
    least = least_in_runs(ranks, WINDOW_WORDS - MINIMISER_WORDS + 1)
    windows = np.flatnonzero(texts.word_text[:len(least)] == texts.word_text[WINDOW_WORDS - 1:])
    if not len(windows):
        return none, none, none
    place = windows + ((least[windows] - windows.astype(np.uint64)) & PLACE_BITS).astype(np.int64)
    begins = np.flatnonzero(np.insert(np.diff(place) > 0, 0, True))
    return windows[begins], np.diff(np.append(begins, len(windows))), hashes[place[begins]].view(np.int64)


def repeated_minimisers(documents: DataFrame) -> DataFrame:
    """(id, minimisers): for each document those of its minimisers that head more than one piece of the corpus.

    Two pieces of a slice of texts are enough to tell that a minimiser is
    repeated. Further ones are known without asking, and are spread over all tasks.
    """
    def run(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for begin, _, texts in slices(batch.column(1)):
                first, _, least = pieces(single_spaced(texts))
                mine = ids[begin + texts.word_text[first]]
                order = np.argsort(least, kind="stable")
                known = np.zeros(len(least), dtype=bool)
                known[order[2:]] = least[order[2:]] == least[order[:-2]]
                spread = mix(mine.view(np.uint64) ^ least.view(np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.where(known, spread, least)), pa.array(mine),
                                                  pa.array(least, mask=~known)], ["bucket", "id", "known"])

    asked = documents.select("id", "text").mapInArrow(run, "bucket long, id long, known long")
    neighbours = Window.partitionBy("bucket").orderBy("known").rowsBetween(-1, 1)
    judged = asked.withColumn("n", F.count(F.lit(1)).over(neighbours)).filter("n > 1 OR known IS NOT NULL")
    return judged.groupBy("id").agg(F.collect_set(F.coalesce("known", "bucket")).alias("minimisers"))


def cut(documents: DataFrame) -> DataFrame:
    """Pieces with one of the given ``minimisers``.

    One that equals an earlier piece seen by the same task is sent without its string.
    """
    def run(batches):
        seen: dict[bytes, tuple] = {}
        repeated: set[bytes] = set()
        for batch in batches:
            ids, marks = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            repeats = np.unique(batch.column(3).flatten().to_numpy())
            for begin, _, texts in slices(batch.column(2)):
                texts = single_spaced(texts)
                found = pieces(texts)
                first, count, least = (f[np.isin(found[2], repeats)] for f in found)
                if not len(first):
                    continue
                starts, ends = texts.words
                owner = texts.word_text[first]
                place = first - texts.word_ends[owner]
                mine, mark = ids[begin + owner], marks[begin + owner]
                data, strings = texts.data.tobytes(), []
                for a, b, *where in zip(starts[first].tolist(), ends[first + count + WINDOW_WORDS - 2].tolist(),
                                        mine.tolist(), mark.tolist(), place.tolist()):
                    piece, where = data[a:b], tuple(where)
                    earlier = seen.get(piece)
                    if earlier is None or where <= earlier:
                        seen[piece] = where
                    if earlier is not None:
                        repeated.add(piece)
                    strings.append(None if earlier is not None and where > earlier else piece)
                if len(seen) > REMEMBERED:
                    if len(repeated) > REMEMBERED // 2:
                        repeated.clear()
                    seen = {p: seen[p] for p in repeated}
                known = np.array([s is None for s in strings])
                bucket = np.where(known, mix(mine.view(np.uint64) + place.astype(np.uint64)).view(np.int64), least)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket), pa.array(mine), pa.array(mark), pa.array(place), pa.array(count),
                     pa.array(strings, pa.binary())], ["bucket", "id", "mark", "first", "windows", "piece"])

    return documents.select("id", "mark", "text", "minimisers").mapInArrow(run, PIECES)


def _places(rows: pa.Table, texts: Texts) -> tuple[np.ndarray, ...]:
    """First word of every window of the packed strings, with its document and place there."""
    counts = rows["windows"].to_numpy()
    row = np.repeat(np.arange(len(counts)), counts)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    return (texts.word_ends[row] + inside, rows["id"].to_numpy()[row], rows["mark"].to_numpy()[row],
            rows["first"].to_numpy()[row] + inside)


def _packed(rows: pa.Table) -> Texts:
    column = rows["piece"].combine_chunks().cast(pa.large_binary())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    return Texts(np.frombuffer(data, dtype=np.uint8)[ends[0]:ends[-1]], ends - ends[0])


def later_windows(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, mark and place of every window that an earlier one of these packed strings holds too.

    A 64-bit hash finds the windows that may be equal; a second one, made word by word, tells them apart.
    """
    texts = _packed(rows)
    word, ids, marks, place = _places(rows, texts)
    starts, ends = texts.words
    hashes = texts.hashes(starts[word], ends[word + WINDOW_WORDS - 1])
    order = np.argsort(hashes)
    twin = hashes[order[1:]] == hashes[order[:-1]]
    again = order[np.append(twin, False) | np.insert(twin, 0, False)] if len(order) else order
    words, second = texts.hashes(starts, ends), np.zeros(len(again), dtype=np.uint64)
    for k in range(WINDOW_WORDS):
        second = mix(second * np.uint64(3) + words[word[again] + k])
    keys = hashes[again], second, ids[again], marks[again], place[again]
    ranked = np.lexsort(keys[::-1])
    one, two, ids, marks, place = (k[ranked] for k in keys)
    if not len(one):
        return ids, marks, place
    new = np.ones(len(one), dtype=bool)
    new[1:] = (one[1:] != one[:-1]) | (two[1:] != two[:-1])
    earliest = np.flatnonzero(new)[np.cumsum(new) - 1]
    later = (ids != ids[earliest]) | (marks != marks[earliest]) | (place != place[earliest])
    return ids[later], marks[later], place[later]


def _found(ids, marks, first, windows, strings=None) -> pa.RecordBatch:
    strings = pa.nulls(len(ids), pa.binary()) if strings is None else pa.array(strings, pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(marks), pa.array(first), pa.array(windows), strings],
                                      ["id", "mark", "first", "windows", "window"])


def _runs(ids, marks, place) -> pa.RecordBatch:
    """Neighbouring windows of a document as one row."""
    order = np.lexsort((place, marks, ids))
    ids, marks, place = ids[order], marks[order], place[order]
    new = np.ones(len(ids), dtype=bool)
    new[1:] = (ids[1:] != ids[:-1]) | (marks[1:] != marks[:-1]) | (place[1:] > place[:-1] + 1)
    begins = np.flatnonzero(new)
    last = np.append(begins[1:], len(ids)) - 1
    return _found(ids[begins], marks[begins], place[begins], place[last] - place[begins] + 1)


def _single_windows(rows: pa.Table):
    """Every window of the packed strings as a string of its own."""
    for at in range(0, len(rows), 2000):
        part = rows.slice(at, 2000)
        texts = _packed(part)
        word, ids, marks, place = _places(part, texts)
        data, (starts, ends) = texts.data.tobytes(), texts.words
        spans = zip(starts[word].tolist(), ends[word + WINDOW_WORDS - 1].tolist())
        yield _found(ids, marks, place, np.ones_like(place), [data[a:b] for a, b in spans])


def sort_buckets(cut_pieces: DataFrame) -> DataFrame:
    """Windows that came earlier, as runs; windows of buckets beyond ``CHUNK_BYTES`` come back one by one, not judged."""
    chunk = CHUNK_BYTES

    def run(batches):
        held, size, too_large = [], 0, None

        def judged(rows):
            if len(rows):
                found = later_windows(rows)
                if len(found[0]):
                    yield _runs(*found)

        for batch in batches:
            known = batch.column(5).is_null()
            settled = batch.filter(known)
            if len(settled):
                yield _found(*(settled.column(i).to_numpy() for i in (1, 2, 3, 4)))
            rows = pa.Table.from_batches([batch.filter(pc.invert(known))])
            if too_large is not None:
                same = pc.equal(rows["bucket"], too_large)
                yield from _single_windows(rows.filter(same))
                if len(rows) and rows["bucket"][-1].as_py() != too_large:
                    too_large = None
                rows = rows.filter(pc.invert(same))
            held.append(rows)
            size += rows.nbytes
            if size < chunk:
                continue
            whole = pa.concat_tables(held)
            last = whole["bucket"][-1].as_py()
            ended = pc.not_equal(whole["bucket"], last)
            yield from judged(whole.filter(ended))
            rest = whole.filter(pc.invert(ended))
            if rest.nbytes >= chunk:
                too_large = last
                yield from _single_windows(rest)
                rest = rest.slice(0, 0)
            held, size = [rest], rest.nbytes
        if held:
            yield from judged(pa.concat_tables(held))

    return cut_pieces.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, FOUND)


def earlier_elsewhere(documents: DataFrame) -> DataFrame:
    """(id, mark, first, windows): runs of windows whose words also start earlier."""
    asked = stored(repeated_minimisers(documents), "passages")
    found = stored(sort_buckets(cut(documents.join(asked, "id"))), "passages")
    single = found.filter("window IS NOT NULL")
    runs = found.filter("window IS NULL").drop("window")
    if single.isEmpty():
        return runs
    earliest = single.groupBy("window").agg(F.min(F.struct("id", "mark", "first")).alias("e")).select("e.*")
    return runs.unionByName(single.drop("window").join(earliest, ["id", "mark", "first"], "left_anti"))


def _kept_words(texts: Texts, runs: pa.Array) -> dict:
    """Words outside the given runs of windows, joined by one space."""
    texts = single_spaced(texts)
    starts, ends = texts.words
    depth = np.zeros(len(starts) + 1, dtype=np.int64)
    owner = np.repeat(np.arange(len(runs)), np.diff(runs.offsets.to_numpy()))
    spans = runs.flatten()
    first = texts.word_ends[owner] + spans.field(0).to_numpy()
    np.add.at(depth, first, 1)
    np.add.at(depth, first + spans.field(1).to_numpy() + WINDOW_WORDS - 1, -1)
    removed = np.cumsum(depth[:-1]) > 0
    edge = np.zeros(len(texts.data) + 1, dtype=np.int64)
    gone = np.flatnonzero(removed)
    edge[starts[gone]] += 1
    follower = np.append(starts, len(texts.data))[gone + 1]
    edge[follower] -= 1
    keep = np.cumsum(edge[:-1]) == 0
    kept = np.zeros(len(keep) + 1, dtype=np.int64)
    np.cumsum(keep, out=kept[1:])
    data, cuts = texts.data[keep].tobytes(), kept[texts.ends].tolist()
    counts = np.diff(np.append(0, np.cumsum(removed))[texts.word_ends])
    return {"n_words": texts.n_words, "n_removed": counts,
            "text": pa.array([data[a:b].strip(b" ").decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])])}


def without_repeats(documents: DataFrame) -> DataFrame:
    """Replace each text by its words outside repeated passages, and add ``n_words`` and ``n_removed``.

    A window of 20 words is repeated if the same words also start in a document
    with a smaller ``doc_id``, or earlier in the same text. All windows are
    judged on the texts as given. Kept words are joined by one space. A null text
    counts as empty. A row without ``doc_id`` comes before all others. Different
    texts under one ``doc_id`` are told apart by a hash; rows that repeat id and
    text count as one document, so none of them loses words to the other.
    Further columns stay, ones named like a new column are replaced.
    """
    others = [c for c in documents.columns if c not in ("n_words", "n_removed", "text")]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), text.alias("text"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)).cast("long")).alias("id"), F.xxhash64(text).alias("mark"))
    found = earlier_elsewhere(keyed).groupBy("id", "mark").agg(F.collect_list(F.struct("first", "windows")).alias("runs"))
    runs = F.coalesce("runs", F.array().cast(RANGE)).alias("runs")
    return _remove(keyed.join(found, ["id", "mark"], "left").select("row", "text", runs)).select(
        *[F.col(f"row.`{c}`") for c in others], "text", "n_words", "n_removed")


def _remove(rows: DataFrame) -> DataFrame:
    new = [StructField("text", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())]

    def run(batches):
        for batch in batches:
            for first, last, texts in slices(batch.column(1)):
                part = batch.slice(first, last - first)
                found = _kept_words(texts, part.column(2))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), found["text"], pa.array(found["n_words"]), pa.array(found["n_removed"])],
                    ["row", "text", "n_words", "n_removed"])

    return rows.mapInArrow(run, StructType([rows.schema["row"], *new]))


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words in passages that occurred earlier, and a digest of what is left."""
    kept = without_repeats(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
