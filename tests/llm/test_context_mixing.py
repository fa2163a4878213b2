import math
import random
import re
from collections import Counter

import numpy as np

from ridelake.llm import context_mixing


def corpus():
    """Made-up texts of words built from few syllables; a third of them is not learned from."""
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices(["ka", "to", "mi", "re", "sun"], k=rng.randint(1, 4))) for _ in range(300)]
    rows = [(i, " ".join(rng.choices(vocabulary, weights=range(300, 0, -1), k=rng.randint(1, 200))), i % 3 != 0)
            for i in range(150)]
    return rows + [(900, None, True), (901, "", False), (902, "New \t words\nÉÄ 🙂", False), (1, "ka TO", None), (1, "ka TO", None)]


def test_scores_match_plain_python(spark, monkeypatch):
    # Few common tokens, so that most counts come from the join.
    monkeypatch.setattr(context_mixing, "COMMON_TOKENS", 20)
    rows = corpus()

    def tokens(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x20\x09-\x0D]+", lower) + [None]

    counts = Counter(t for _, text, learn in rows if learn for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    expected = sorted((i, len(tokens(text)), sum(counts[t] > 0 for t in tokens(text)),
                       sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens(text)))
                      for i, text, _ in rows)
    frame = spark.createDataFrame(rows, "doc_id long, text string, learn boolean").repartition(3)
    found = context_mixing.score_texts(frame, "learn", ["doc_id", "learn"]).collect()
    assert {r.train_tokens for r in found} == {total}
    got = sorted((r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in found)
    assert [g[:3] for g in got] == [e[:3] for e in expected]
    assert np.allclose([g[3] for g in got], [e[3] for e in expected])
    held_out = [r for r in found if not r.learn and r.doc_id < 150 and r.n_tokens > 50]
    # The model learned the words: it needs well under the bits of evenly likely letters.
    letters = sum(r.n_tokens * 7 * math.log10(10) for r in held_out)
    assert -sum(r.score for r in held_out) < 0.5 * letters
    assert all(r.score < 0 for r in found)


def test_probabilities_of_all_symbols_add_up_to_one():
    rng = np.random.RandomState(1)
    model = context_mixing.ContextModel(rng.randint(0, 9, (context_mixing.BASES[-1], 2)).astype(np.float32),
                                        rng.rand(context_mixing.GATES, len(context_mixing.CONTEXTS)),
                                        rng.rand(context_mixing.GATES, context_mixing.STEPS))
    for prefix in (b"", b"ab", b"abcdef"):
        words = [prefix + bytes([b]) for b in range(256)]
        if prefix:
            words.append(prefix)
        cuts = np.concatenate([[0], np.cumsum([len(w) for w in words])])
        scores = model.word_scores(np.frombuffer(b"".join(words), dtype=np.uint8), cuts)
        before = scores[256] if prefix else 0.0
        assert abs((10 ** (scores[:256] - before)).sum() - 1) < 1e-3


def test_shared_spelling_is_worked_out_once(monkeypatch):
    # Made-up words: a few beginnings, each with many endings; every bit has a count of its own.
    words = [f"{start}{end:03d} ".encode() for start in ("bridge", "harbour", "station") for end in range(1000)]
    cuts = np.concatenate([[0], np.cumsum([len(w) for w in words])])
    symbols = np.frombuffer(b"".join(words), dtype=np.uint8)
    rng = np.random.RandomState(2)
    model = context_mixing.ContextModel(rng.randint(0, 9, (context_mixing.BASES[-1], 2)).astype(np.float32),
                                        rng.rand(context_mixing.GATES, len(context_mixing.CONTEXTS)),
                                        rng.rand(context_mixing.GATES, context_mixing.STEPS))
    alone = [model.word_scores(np.frombuffer(w, dtype=np.uint8), np.array([0, len(w)]))[0] for w in words[::500]]
    bits, look_up = [], context_mixing.look_up
    monkeypatch.setattr(context_mixing, "look_up", lambda counts, found: bits.append(found.shape[1]) or look_up(counts, found))
    assert np.allclose(model.word_scores(symbols, cuts)[::500], alone)
    assert sum(bits) < 0.3 * 8 * len(symbols)


def test_large_counts_keep_small_additions():
    # From 2**24 on, a 32-bit float no longer grows by ones that are added one after the other.
    symbols, cuts = np.frombuffer(b"a " * 9, dtype=np.uint8), np.arange(0, 20, 2)
    table = np.zeros((context_mixing.BASES[-1], 2), dtype=np.float32)
    context_mixing.count_contexts(table, symbols, cuts, np.array([1 << 24] + [1] * 8))
    # Both symbols begin with a 0.
    assert table.max() == 2 * ((1 << 24) + 8)


def test_nothing_to_learn_from(spark):
    frame = spark.createDataFrame([(1, "a b", False)], "doc_id long, text string, learn boolean")
    row = context_mixing.score_texts(frame, "learn", ["doc_id"]).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)
    assert context_mixing.score_texts(frame.limit(0), "learn", ["doc_id"]).count() == 0


def test_word_order_counts(spark):
    # Made-up texts that repeat one passage; the held-out ones hold it in order and shuffled.
    passage = "the cab went over the long bridge to the old harbour and back again".split()
    shuffled = random.Random(3).sample(passage, len(passage))
    rows = [(i, " ".join(passage), True) for i in range(40)]
    rows += [(100, " ".join(passage), False), (101, " ".join(shuffled), False), (102, "", False),
             (103, "x9" * 3000, False), (104, "x9" * 3000, True)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, learn boolean").repartition(3)
    found = {r.doc_id: r for r in context_mixing.score_texts(frame, "learn", ["doc_id"]).collect()}
    assert math.isclose(found[100].base_score, found[101].base_score)
    assert found[100].score > found[101].score + 5
    assert math.isclose(found[100].bits_per_byte, -found[100].score * math.log2(10) / len(" ".join(passage)))
    assert found[102].bits_per_byte is None
    assert all(math.isfinite(r.score) for r in found.values())


def test_rare_words_count_among_many(spark):
    # Made-up words: 130,000 learned twice, 20,000 only once.
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(150_000)]
    learned = words[:130_000] * 2 + words[130_000:]
    rng.shuffle(learned)
    rows = [(i, " ".join(learned[i::100]), True) for i in range(100)]
    rows += [(200, " ".join(words[:200]), False), (201, " ".join(words[-200:]), False)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    found = {r.doc_id: r.score for r in context_mixing.score_texts(frame, "learn", ["doc_id"]).collect()}
    # Half as frequent: 0.3 less for each word.
    assert found[201] - found[200] > -0.5 * 200


def test_weights_are_learned_from_every_text(spark, monkeypatch):
    # Made-up texts in so many partitions that each has a bundle of its own.
    rows = [(i, " ".join(f"w{i * k % 37}" for k in range(1 + i % 9)), i % 5 != 0) for i in range(200)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, learn boolean").repartition(40)
    seen, lower = [], context_mixing._lower
    monkeypatch.setattr(context_mixing, "_lower", lambda sums: seen.append(sums) or lower(sums))
    context_mixing.score_texts(documents, "learn", ["doc_id"])
    # Every learned word and end weighs one at the last predictor.
    assert round(seen[-1][1, 2].sum()) == sum(len(text.split()) + 1 for _, text, learn in rows if learn)


def test_partitions_are_not_run_one_by_one(spark):
    # Made-up texts; more partitions must mean wider jobs, not more of them.
    documents = spark.createDataFrame([(i, f"w{i % 7} w{i % 5} end", True) for i in range(60)], "doc_id long, text string, learn boolean")
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "3"}
    before = {key: spark.conf.get(key) for key in settings}
    jobs = []
    try:
        for partitions in ("3", "24"):
            for key, value in (settings | {"spark.sql.shuffle.partitions": partitions}).items():
                spark.conf.set(key, value)
            spark.sparkContext.setJobGroup(f"scoring-{partitions}", "scoring")
            context_mixing.score_texts(documents.repartition(12), "learn", ["doc_id"])
            jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"scoring-{partitions}")))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[1] <= jobs[0] + 2
