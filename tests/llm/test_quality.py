import re
from collections import Counter

import numpy as np

from ridelake.llm import quality_attention, quality_rules

GOOD = "a calm river runs along the old stone road and the people walk there every evening "
BAD = "buy*** now### cheap$$$ deal%%% click&&& here*** win### cash$$$ "
SCHEMA = "doc_id long, text string, score string, n_words string"


def corpus(spark):
    """Made-up good and bad texts, with labels for most of them; two columns clash with results."""
    rng = np.random.RandomState(0)
    rows, labels = [], []
    for i in range(240):
        base = (BAD if i % 3 == 0 else GOOD).split()
        text = " ".join(rng.choice(base, rng.randint(20, 300)))
        rows.append((i, text, "x", "y"))
        labels.append((i, int(i % 3 != 0)))
    labels += [(5, None), (None, 1), (5, 1)]
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int")


def odd_rows(spark):
    return spark.createDataFrame([(900, None, None, None), (901, "", None, None), (902, " \n\t ", None, None),
                                  (None, "word", None, None), (903, GOOD * 3000, None, None), (5, GOOD, "x", "y"),
                                  (5, GOOD, "x", "y")], SCHEMA)


def expected_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    found = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_counts_match_plain_python(spark, odd):
    texts = [None, "", " ", "a", "a b c a b c", "é ü\nx\n\nx\n x\n", "x\n" * 5, "##|<> a\r\nb", "\n\na b c a b c\na b"]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(100 + r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").limit(300).collect()]
    counted = quality_rules.count_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(counted) == len(rows)
    for r in counted:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected_counts(r.text)


def test_rules_reject_the_bad_texts(spark):
    documents, labels = corpus(spark)
    judged = quality_rules.apply_rules(documents.unionByName(odd_rows(spark)), labels).collect()
    assert len(judged) == 247
    for r in judged:
        if r.doc_id is not None and r.doc_id < 240 and r.score == "x" and len(r.text) > 100:
            assert r.kept == (r.doc_id % 3 != 0)
    assert all(isinstance(r.n_words, int) for r in judged)


def test_rules_without_labels_keep_everything(spark):
    documents, labels = corpus(spark)
    assert quality_rules.apply_rules(documents, labels.limit(0)).filter("kept").count() == 240
    assert quality_rules.apply_rules(documents.limit(0), labels).count() == 0


def test_attention_scores_held_out_texts(spark):
    documents, labels = corpus(spark)
    model = quality_attention.train(documents, labels.filter("doc_id < 160"))
    scored = quality_attention.score_quality(documents.unionByName(odd_rows(spark)), model).collect()
    assert len(scored) == 247 and all(0 <= r.score <= 1 for r in scored)
    late = [r for r in scored if r.doc_id is not None and 160 <= r.doc_id < 240]
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 != 0) for r in late]) > 0.95
    assert len({r.score for r in scored if r.doc_id == 5 and r.text == GOOD}) == 1


def test_attention_finds_junk_inside_a_long_text(spark):
    documents, labels = corpus(spark)
    model = quality_attention.train(documents, labels)
    mixed = spark.createDataFrame([(1, GOOD * 20), (2, GOOD * 8 + BAD * 12)], "doc_id long, text string")
    clean, junk = [r.score for r in quality_attention.score_quality(mixed, model).orderBy("doc_id").collect()]
    assert clean > 0.8 > junk + 0.2


def test_attention_gradient_matches_differences():
    rng = np.random.RandomState(2)
    model = quality_attention.AttentionModel(hidden=5, attention=3)
    x, bag, label = rng.rand(7, quality_attention.N_FEATURES), np.array([0, 3, 4, 7]), np.array([1.0, 0, 1])
    weight = np.ones(3)

    def loss():
        p = model.score(x, bag)
        return -np.mean(label * np.log(p) + (1 - label) * np.log(1 - p))

    gradients = model._gradients(x, bag, label, weight)
    for name, values in model.weights.items():
        at = tuple(rng.randint(n) for n in values.shape)
        values[at] += 1e-5
        up = loss()
        values[at] -= 2e-5
        down = loss()
        values[at] += 1e-5
        assert abs((up - down) / 2e-5 - gradients[name][at]) < 1e-6


def test_training_with_one_label_or_none(spark):
    documents, labels = corpus(spark)
    for known, low, high in ((labels.filter("quality = 1"), 0.9, 1), (labels.limit(0), 0.5, 0.5)):
        model = quality_attention.train(documents, known)
        scores = [r.score for r in quality_attention.score_quality(documents.limit(5), model).collect()]
        assert all(low <= s <= high for s in scores)
