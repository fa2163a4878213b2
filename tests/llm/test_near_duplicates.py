import random
import re

import numpy as np
from pyspark.sql import functions as F

from ridelake.llm import near_duplicates
from ridelake.llm.components import components


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def expected(rows, size, percent):
    """Components by comparing every pair."""
    sets = [shingles(text, size) for _, text in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= percent * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for g, (doc, _) in zip(group, rows):
        least[g] = min(least.get(g, doc), doc)
    return sorted((doc, len(s), least[g]) for (doc, _), s, g in zip(rows, sets, group))


def made_up(count, edits, seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for base in range(count):
        words = rng.choices(vocabulary, k=rng.choice([1, 2, 5, 8, 30, 60, 200]))
        for _ in range(rng.choice([1, 1, 2, 12])):
            copy = list(words)
            for _ in range(rng.randint(0, edits)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(copy)))
    return rows


def test_components_match_all_pairs(spark):
    rows = made_up(60, 6, 1) + [(1000, None), (1001, ""), (1002, " \n"), (1003, "One Two"), (1004, "one two"), (3, "x y z")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("bands", F.lit("clash"))
    for size, percent in ((3, 85), (5, 80)):
        found = near_duplicates.near_duplicates(documents, size, percent).collect()
        assert sorted(map(tuple, found)) == expected(rows, size, percent)


def test_groups_compared_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_WEIGHT", 2_000)
    rows = made_up(12, 6, 5)
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicates(documents, 3, 85).collect()
    assert sorted(map(tuple, found)) == expected(rows, 3, 85)


def test_second_comparison_finds_links_across_blocks(spark, monkeypatch):
    # Texts that drift away from the first one: each is like its neighbours only, and blocks cut most links.
    monkeypatch.setattr(near_duplicates, "BLOCK_WEIGHT", 3_000)
    monkeypatch.setattr(near_duplicates, "EVERYWHERE", 0)
    rng = random.Random(8)
    words, rows = [f"w{i}" for i in range(100)], []
    for doc in range(60):
        words[(doc * 37) % 100] = f"x{rng.random()}"
        rows.append((doc, " ".join(words)))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicates(documents, 3, 85).collect()
    assert sorted(map(tuple, found)) == expected(rows, 3, 85)


def test_work_grows_in_proportion_to_a_group_of_near_copies(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_WEIGHT", 10_000)
    monkeypatch.setattr(near_duplicates, "EVERYWHERE", 4)
    compared = []
    compare = near_duplicates._compare

    def counted(documents, placed, *how):
        compared.append(placed.agg(F.sum(F.size("tasks"))).first()[0] or 0)
        return compare(documents, placed, *how)
    monkeypatch.setattr(near_duplicates, "_compare", counted)
    text = " ".join(f"w{i}" for i in range(100))
    for copies in (300, 1200):
        documents = spark.range(copies).selectExpr("id AS doc_id", f"concat('{text} ', id) AS text")
        compared.clear()
        found = near_duplicates.near_duplicates(documents, 3, 85)
        assert found.filter("component_id <> 0").isEmpty()
        assert sum(compared) < 3 * copies


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(5, text), (3, text), (3, text), (9, text + " more"), (1, "other words here"), (None, text), (None, "z"), (7, None)]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id for r in kept), key=str) == [1, 3, 7, None, None]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.drop_near_duplicates(empty).count() == 0


def test_signatures_estimate_similarity():
    rng = np.random.RandomState(3)
    for shared in (50, 200, 400):
        values = rng.randint(0, 2**62, 1000 - shared).astype(np.uint64)
        errors = []
        for k in range(40):
            part = values + np.uint64(k)
            a, b = part[:500], part[500 - shared:]
            signature = near_duplicates.superminhash([a, b])
            errors.append((signature[0] == signature[1]).mean() - shared / (1000 - shared))
        assert abs(np.mean(errors)) < 0.03


def test_components_of_chains_and_stars(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(0, 300) if i % 50 != 49] + [(1000, 1000 + i) for i in range(1, 80)]
    edges = [(a, b) if rng.random() < 0.5 else (b, a) for a, b in edges]
    frame = spark.createDataFrame(edges, "a long, b long").repartition(12)
    roots = {n: n // 50 * 50 if n < 1000 else 1000 for edge in edges for n in edge}
    found = components(frame, "components").collect()
    assert {r.node: r.root for r in found} == {n: root for n, root in roots.items() if n != root}
    assert len(found) == len({r.node for r in found})
