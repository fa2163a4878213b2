import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ridelake.llm import decontamination

rng = random.Random(8)
VOCABULARY = [f"word{i}" for i in range(3000)]


def passage(n):
    return rng.choices(VOCABULARY, k=n)


ITEMS = [passage(n) for n in (15, 20, 40, 12, 5)]


def tables(spark):
    """Made-up texts around whole, edited and cut passages; (doc_id, item) pairs that must be found."""
    rows, leaks = [], set()
    for i in range(30):
        words, before, after = ITEMS[i % 3], passage(rng.randint(0, 60)), passage(rng.randint(0, 60))
        if i >= 10:
            # One word in ten replaced, with at least ten words in between.
            words = [passage(1)[0] if k % 11 == 5 else w for k, w in enumerate(words)]
        text = " ".join(before + words + after)
        rows.append((i, text.upper() if i % 2 else text.replace(" ", ", ")))
        leaks.add((i, i % 3))
    rows.append((40, " ".join(passage(10) + ITEMS[2][12:32] + passage(10))))
    rows.append((41, " ".join(ITEMS[0] + ITEMS[1])))
    rows.append((42, " ".join(ITEMS[3])))
    leaks |= {(40, 2), (41, 0), (41, 1), (42, 3)}
    rows += [(50 + i, " ".join(passage(100) + ITEMS[i % 3][3:9])) for i in range(20)]
    rows += [(80, None), (81, ""), (82, "one"), (83, " ".join(ITEMS[4]))]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("words", F.lit(1)).withColumn(
        "item_id", F.lit("x"))
    items = [(i, " ".join(w)) for i, w in enumerate(ITEMS)] + [(7, None), (8, "")]
    return documents, spark.createDataFrame(items, "item_id long, text string"), leaks


def test_finds_edited_passages_and_nothing_else(spark):
    documents, benchmark, leaks = tables(spark)
    found = decontamination.find_leaks(documents, benchmark, [F.col("doc_id")]).collect()
    assert {(r.doc_id, r.item_id) for r in found} == leaks
    assert len(found) == len(leaks)
    whole = [r for r in found if r.doc_id < 10]
    assert all(r.equal_words == r.item_words for r in whole)


@pytest.mark.parametrize("broadcast", [0, decontamination.BROADCAST_SEEDS])
def test_many_hits_in_a_long_text_fit_in_memory(spark, monkeypatch, broadcast):
    # Made-up text: if every hit held all of its words, the hits would take some 10 GB.
    monkeypatch.setattr(decontamination, "BROADCAST_SEEDS", broadcast)
    text = " ".join(word for _ in range(800) for word in ITEMS[0] + passage(60))
    documents = spark.createDataFrame([(1, text)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, " ".join(ITEMS[0]))], "item_id long, text string")
    found = decontamination.find_leaks(documents, benchmark, [F.col("doc_id")]).collect()
    assert [tuple(r) for r in found] == [(1, 0, 0, 15, 15)]


def test_both_join_plans_find_the_same(spark, monkeypatch):
    documents, benchmark, leaks = tables(spark)
    monkeypatch.setattr(decontamination, "BROADCAST_SEEDS", 0)
    found = decontamination.find_leaks(documents, benchmark, [F.col("doc_id")]).collect()
    assert {(r.doc_id, r.item_id) for r in found} == leaks


def test_removes_leaked_documents_only(spark):
    documents, benchmark, leaks = tables(spark)
    repeated = documents.unionByName(documents.filter("doc_id IN (0, 50)"))
    kept = decontamination.remove_leaked(repeated, benchmark)
    assert kept.columns == documents.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(ids) == sorted([i for i in [*range(50, 70), 80, 81, 82, 83, 50]])
    assert decontamination.remove_leaked(documents, benchmark.limit(0)).count() == documents.count()
    assert decontamination.remove_leaked(documents.limit(0), benchmark).count() == 0


@pytest.mark.parametrize("seeds", [0, 2_000_000])
def test_two_replaced_words_anywhere_hide_no_passage(spark, monkeypatch, seeds):
    monkeypatch.setattr(decontamination, "BROADCAST_SEEDS", seeds)
    item, rows, leaked = passage(40), [], []
    for begin in (0, 12, 27):
        for pair in combinations(range(13), 2):
            words = ["replaced" if k in pair else w for k, w in enumerate(item[begin:begin + 13])]
            rows.append((len(rows), " ".join(passage(20) + words + passage(20))))
            leaked.append(True)
    for _ in range(60):
        # Three words of each 13 replaced: by the rule that is no passage.
        words = ["replaced" if k % 13 in (3, 7, 11) else w for k, w in enumerate(item)]
        rows.append((len(rows), " ".join(passage(20) + words)))
        leaked.append(False)
    found = {r.doc_id for r in decontamination.find_leaks(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"), [F.col("doc_id")]).collect()}
    assert not any(i in found for i, leak in enumerate(leaked) if not leak)
    assert len(found) >= 0.9 * sum(leaked)
