"""Near-duplicate documents: SuperMinHash signatures, banding, exact confirmation, union-find.

A document is its set of word shingles. Equal sets are folded into one first,
so copies cost nothing further. Signatures pick the sets that may be similar;
every link is then confirmed on the full sets, and linked sets form components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from ridelake.llm.components import components
from ridelake.llm.tables import read_corpus, stored
from ridelake.llm.texts import Texts, mix, slices, with_text_columns

# Signature slots (a prime, so that every step size visits all of them) and how they form bands.
# Sets with similarity 0.85 share one of the 25 bands of 5 slots but for one pair in two million.
SLOTS = 127
BANDS, BAND_SLOTS = 25, 5
# Shingles (plus a fixed cost per set) compared in one task; larger groups are cut into blocks.
BLOCK_WEIGHT, SET_WEIGHT = 4_000_000, 200
# About so many sets of a large group are in each of its blocks.
EVERYWHERE = 32
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(texts: Texts, size: int) -> list[np.ndarray]:
    """Sorted hashes of every text's distinct shingles; a text with fewer words is one shingle."""
    words = texts.hashes(*texts.words, lower=True)
    hashes, first = texts.windows(words, size)
    cuts = np.searchsorted(first, texts.word_ends)
    sets = [np.unique(hashes[a:b]) for a, b in zip(cuts, cuts[1:])]
    for i in np.flatnonzero((texts.n_words > 0) & (texts.n_words < size)):
        whole = np.zeros(1, dtype=np.uint64)
        for word in words[texts.word_ends[i]:texts.word_ends[i + 1]]:
            whole = mix(whole * np.uint64(0x9E3779B97F4A7C15) + word)
        sets[i] = whole
    return sets


def superminhash(sets: list[np.ndarray]) -> np.ndarray:
    """Signatures of SLOTS slots, one row per set.

    Every element ranks the slots in a permutation of its own, and a slot keeps
    the element that ranks it first (ties go to the lesser hash). The ranks are
    laid down step by step; a set is done once all of its slots are taken,
    as later ranks cannot beat earlier ones.
    """
    signature = np.full(len(sets) * SLOTS, _EMPTY)
    if not len(sets):
        return signature.reshape(0, SLOTS)
    element = mix(np.concatenate(sets))
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    slot = (element % np.uint64(SLOTS)).astype(np.int64)
    stride = 1 + ((element >> np.uint64(20)) % np.uint64(SLOTS - 1)).astype(np.int64)
    for rank in range(SLOTS):
        np.minimum.at(signature, owner * SLOTS + slot,
                      (element >> np.uint64(8)) | (np.uint64(rank) << np.uint64(56)))
        open_sets = (signature.reshape(-1, SLOTS) == _EMPTY).any(axis=1)
        going = open_sets[owner]
        if not going.any():
            break
        element, owner, slot, stride = element[going], owner[going], slot[going], stride[going]
        slot = (slot + stride) % SLOTS
    return signature.reshape(-1, SLOTS)


def band_hashes(signature: np.ndarray) -> np.ndarray:
    joined = np.zeros((len(signature), BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_SLOTS):
        joined = mix(joined * np.uint64(0x9E3779B97F4A7C15) + signature[:, k:BANDS * BAND_SLOTS:BAND_SLOTS])
    return joined


def _set_keys(sets: list[np.ndarray]) -> list[bytes | None]:
    """A 128-bit key of every set, null for an empty one."""
    return [np.array([mix(s).sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(s + np.uint64(1)))]).tobytes()
            if len(s) else None for s in sets]


def least_linkable(percent: int) -> int:
    """The smallest set that can be ``percent`` similar to a different set."""
    return -(-percent // (100 - percent))


def describe(documents: DataFrame, shingle_words: int, keep: list[str]) -> DataFrame:
    """Per document: the size of its shingle set, the set's key and its band hashes."""
    fields = StructType([StructField("n_shingles", LongType()), StructField("set_key", BinaryType()),
                         StructField("bands", ArrayType(LongType()))])

    def measure(texts):
        sets = shingle_sets(texts, shingle_words)
        bands = band_hashes(superminhash(sets)).view(np.int64).ravel()
        offsets = np.arange(0, len(bands) + 1, BANDS, dtype=np.int32)
        return {"n_shingles": np.array([len(s) for s in sets], dtype=np.int64),
                "set_key": pa.array(_set_keys(sets), pa.binary()),
                "bands": pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands))}

    return with_text_columns(documents, measure, fields, keep=keep)


def linked(sets: list[np.ndarray], bands: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join every component of the sets which share a band and are ``percent`` similar.

    A search spreads from set to set and only ever looks at sets not reached
    yet, so a group of mutual near copies costs one comparison each.
    """
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    present = np.zeros(codes.max() + 1, dtype=bool)
    waiting = np.arange(len(sets))
    links = []
    while len(waiting):
        queue, waiting = [waiting[0]], waiting[1:]
        while queue and len(waiting):
            here = queue.pop()
            near = waiting[(bands[waiting] == bands[here]).any(axis=1)]
            fits = np.minimum(sizes[near], sizes[here]) * 100 >= np.maximum(sizes[near], sizes[here]) * percent
            near = near[fits]
            if not len(near):
                continue
            own = codes[ends[here]:ends[here + 1]]
            present[own] = True
            cuts = np.concatenate([[0], np.cumsum(sizes[near])])
            rows = np.arange(cuts[-1]) + np.repeat(ends[near] - cuts[:-1], sizes[near])
            shared = np.add.reduceat(present[codes[rows]].astype(np.int64), cuts[:-1])
            present[own] = False
            found = near[100 * shared >= percent * (sizes[near] + sizes[here] - shared)]
            links += [(here, other) for other in found]
            queue += list(found)
            waiting = np.setdiff1d(waiting, found, assume_unique=True)
    return links


def _first_tasks(groups: DataFrame, large: DataFrame) -> DataFrame:
    """Each set with the tasks that compare it: one block of its group.

    Some sets of a ``large`` group are in all of its blocks. Near copies of
    those in different blocks are linked through them.
    """
    blocks, block = F.coalesce("blocks", F.lit(1)), F.pmod(F.xxhash64("set_key"), F.coalesce("blocks", F.lit(1)))
    everywhere = F.pmod(F.xxhash64("set_key", F.lit(1)), F.coalesce("sets", F.lit(1))) < EVERYWHERE
    return groups.join(large, "root", "left").withColumn(
        "tasks", F.when(everywhere, F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(F.array(block))).drop("blocks", "sets")


def _second_tasks(groups: DataFrame, large: DataFrame, joined: DataFrame) -> DataFrame:
    """The sets of ``large`` groups with the tasks still needed once sets are ``joined`` (node, root) in components.

    Sets outside the largest component of their group meet every set of the group.
    """
    named = groups.join(large, "root").join(joined.select(F.col("node").alias("set_key"), F.col("root").alias("part")),
                                            "set_key", "left").withColumn("part", F.coalesce("part", "set_key"))
    parts = named.groupBy("root", "part").agg(F.count(F.lit(1)).alias("n"), F.sum(_weight()).alias("weight"))
    rest = parts.groupBy("root").agg(F.max(F.struct("n", "part", "weight")).alias("main"), F.sum("weight").alias("weight")).select(
        "root", F.col("main.part").alias("main"),
        F.ceil((F.col("weight") - F.col("main.weight")) / BLOCK_WEIGHT).alias("rests")).filter("rests > 0")
    block, own = F.pmod(F.xxhash64("set_key"), F.col("blocks")), F.pmod(F.xxhash64("set_key", F.lit(2)), F.col("rests"))
    meets_rest = F.transform(F.sequence(F.lit(0).cast("long"), F.col("rests") - 1), lambda r: r * F.col("blocks") + block)
    meets_all = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: own * F.col("blocks") + b)
    return named.join(rest, "root").withColumn("tasks", F.when(F.col("part") == F.col("main"), meets_rest).otherwise(
        F.array_union(meets_rest, meets_all))).select(*groups.columns, "tasks")


def _weight():
    return F.col("n_shingles") + SET_WEIGHT


def confirmed(documents: DataFrame, groups: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """(node, root) of the components of linked sets. ``groups`` names a document for every set that may have a link."""
    large = stored(groups.groupBy("root").agg(F.ceil(F.sum(_weight()) / BLOCK_WEIGHT).alias("blocks"),
                                              F.count(F.lit(1)).alias("sets")).filter("blocks > 1"), "near_duplicates")
    links = _compare(documents, _first_tasks(groups, large), shingle_words, percent)
    joined = components(links, "near_duplicates")
    if large.isEmpty():
        return joined
    more = _compare(documents, _second_tasks(groups, large, joined), shingle_words, percent)
    return components(more.unionByName(joined.toDF("a", "b")), "near_duplicates")


def _compare(documents: DataFrame, placed: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) that join all similar sets within each task of ``placed``."""
    chosen = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(
        placed.select("doc_id", "set_key", "root", "bands", "tasks"), "doc_id")

    def expand(batches):
        for batch in batches:
            for first, last, texts in slices(batch.column(batch.schema.get_field_index("text"))):
                sets = shingle_sets(texts, shingle_words)
                rows = batch.slice(first, last - first)
                # A repeated doc_id may belong to another text; its set has another key.
                right = pa.array([k == w for k, w in zip(_set_keys(sets), rows.column("set_key").to_pylist())])
                shingles = pa.array([s.tobytes() for s in sets], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [rows.column(n) for n in ("set_key", "root", "bands", "tasks")] + [shingles],
                    ["set_key", "root", "bands", "tasks", "shingles"]).filter(right)

    sets = chosen.select("text", "set_key", "root", "bands", "tasks").mapInArrow(
        expand, "set_key binary, root binary, bands array<long>, tasks array<long>, shingles binary")
    tasks = sets.select("root", F.explode("tasks").alias("task"), "set_key", "bands", "shingles")

    def compare(table: pa.Table) -> pa.Table:
        keys = table.column("set_key").to_pylist()
        once = sorted({k: i for i, k in enumerate(keys)}.values())
        shingles = table.column("shingles").to_pylist()
        bands = np.array(table.column("bands").combine_chunks().flatten()).reshape(-1, BANDS)[once]
        links = linked([np.frombuffer(shingles[i], dtype=np.uint64) for i in once], bands, percent)
        return pa.table({"a": pa.array([keys[once[i]] for i, _ in links], pa.binary()),
                         "b": pa.array([keys[once[j]] for _, j in links], pa.binary())})

    return tasks.groupBy("root", "task").applyInArrow(compare, "a binary, b binary")


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document; the last is the least linked doc_id.

    Documents are linked when their shingle sets are at least ``percent``
    similar (shared / all shingles). A null or empty text has no shingles, is
    linked with nothing and is its own component. Repeated rows stay. A null
    doc_id never names a component; a component without any id has a null one.
    """
    described = stored(describe(documents, shingle_words, ["doc_id"]), "near_duplicates")
    sets = stored(described.filter("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("bands").alias("bands")), "near_duplicates")

    able = sets.filter(F.col("doc_id").isNotNull() & (F.col("n_shingles") >= least_linkable(percent)))
    banded = able.select("set_key", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("set_key").alias("b"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    maybe = banded.join(buckets, "band").filter("set_key <> b").select(F.col("set_key").alias("a"), "b").distinct()
    groups = components(maybe, "near_duplicates")
    groups = groups.unionByName(groups.select(F.col("root").alias("node"), "root").distinct())
    groups = able.join(groups.withColumnRenamed("node", "set_key"), "set_key")

    links = confirmed(documents, groups, shingle_words, percent)
    rooted = sets.select("set_key", "doc_id").join(links.withColumnRenamed("node", "set_key"), "set_key", "left")
    rooted = rooted.select("set_key", "doc_id", F.coalesce("root", "set_key").alias("root"))
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = rooted.join(least, "root").select("set_key", "component_id")
    return described.drop("bands").join(named, "set_key", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each component, the one with the least doc_id, with all of its columns.

    Of repeated rows one stays. Documents without a doc_id cannot be told apart and all stay.
    """
    found = near_duplicates(documents, shingle_words, percent)
    first = stored(found.filter("doc_id = component_id").select("doc_id").distinct(), "near_duplicates")
    text = F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))
    kept = documents.withColumn("_text", text).join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "_text"])
    return kept.select(*[f"`{c}`" for c in documents.columns]).unionByName(documents.filter("doc_id IS NULL"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its component at three-word shingles and 85 percent, and whether it stays."""
    found = near_duplicates(read_corpus(spark, data_dir, "documents"), 3, 85)
    return found.select("doc_id", "n_shingles", "component_id",
                        (F.col("doc_id") == F.col("component_id")).alias("kept"))
