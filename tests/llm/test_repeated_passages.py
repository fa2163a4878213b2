import hashlib
import random
import re

import pytest

from ridelake.llm import repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows):
    """The same result from one table of all windows: (doc_id, words, removed, kept words)."""
    earliest = {}
    docs = [(i, WORD.findall(t or "")) for i, t in rows]
    for i, words in docs:
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            earliest[window] = min(earliest.get(window, (i, k)), (i, k))
    result = []
    for i, words in docs:
        gone = set()
        for k in range(len(words) - 19):
            if earliest[tuple(words[k:k + 20])] < (i, k):
                gone.update(range(k, k + 20))
        result.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(result)


def made_up():
    """Made-up texts: shared passages, copies, repetition within a text, odd white space, short and empty texts."""
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(200)] + ["é", "\u00a0x", "\u4e2d"]
    passages = [[rng.choice(vocabulary) for _ in range(n)] for n in (19, 20, 21, 35, 60)]
    rows = []
    for i in range(150):
        words = []
        for _ in range(rng.randint(0, 6)):
            words += rng.choice(passages) if rng.random() < 0.5 else [rng.choice(vocabulary) for _ in range(rng.randint(1, 30))]
        rows.append((i * 3 - 50, "".join(w + rng.choice([" ", "\n", " \t "]) for w in words)))
    rows += [(1000 + i, rows[i][1]) for i in range(40)]
    rows += [(2000, None), (2001, ""), (2002, " \n"), (2003, "a " * 500), (2004, "a b " * 300), (2005, " ".join(vocabulary * 90))]
    rng.shuffle(rows)
    return rows


def check(spark, rows):
    frame = spark.createDataFrame([(i, t, "en", 5) for i, t in rows], "doc_id long, text string, lang string, n_words int")
    found = repeated_passages.without_repeats(frame.repartition(5))
    assert found.columns == ["doc_id", "lang", "text", "n_words", "n_removed"]
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.text) for r in found.collect()) == expected(rows)


def test_removes_later_windows_only(spark):
    check(spark, made_up())


@pytest.mark.parametrize("chunk", [1, 3000])
def test_buckets_beyond_the_chunk(spark, monkeypatch, chunk):
    monkeypatch.setattr(repeated_passages, "CHUNK_BYTES", chunk)
    monkeypatch.setattr(repeated_passages, "REMEMBERED", 10)
    check(spark, made_up())


def test_repeated_rows_and_missing_ids(spark):
    text, other = " ".join(map(str, range(30))), " ".join(map(str, range(5, 40)))
    rows = [(1, text), (1, text), (1, other), (None, text), (2, text)]
    found = repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    removed = sorted((r.doc_id or 0, r.n_removed) for r in found)
    assert removed == [(0, 0), (1, 25), (1, 30), (1, 30), (2, 30)]


def test_empty_table(spark):
    assert repeated_passages.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_job_on_given_documents(spark, odd):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    found = repeated_passages.repeated_passages_job(spark, odd).collect()
    want = [(i, n, gone, hashlib.sha256(t.encode()).hexdigest()) for i, n, gone, t in expected(rows)]
    assert sorted(tuple(r) for r in found) == want
