import os
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from ridelake.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def check_packed(rows, texts, tokenizer, capacity):
    """Every id lies in one piece, sequences have no gaps, and only powers of two are short."""
    encode = Tokenizer.from_file(tokenizer)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert set(pieces) == set(texts)
    for doc, text in texts.items():
        ids = encode.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        found = np.concatenate([np.frombuffer(r.ids, "<u4") for r in sorted(pieces[doc], key=lambda r: r.start)])
        assert found.tolist() == ids
        assert {r.doc_tokens for r in pieces[doc]} == {len(ids)}
    for own in sequences.values():
        end = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == end and r.length == len(r.ids) // 4 > 0
            end += r.length
        assert end == capacity or end & (end - 1) == 0 and end < capacity


def test_every_id_is_packed_once(spark, odd, tokenizer):
    documents = spark.read.parquet(f"{odd}/documents.parquet").limit(300)
    texts = {r.doc_id: r.text for r in documents.collect()}
    check_packed(packing.pack(documents, tokenizer).collect(), texts, tokenizer, 1024)


def test_odd_texts_and_equal_lengths(spark, tokenizer):
    # Made-up texts.
    texts = {i: t for i, t in enumerate([None, "", " ", "\n\n  \n", "don't stop", "1234567 x  y\tz", "<|endoftext|>", "one <|endoftext|>two",
                                         "x" * 30_000, " " * 5_000, "été 漢字 🙂 " * 500, "a b c d e f g " * 40])}
    texts |= {100 + i: "the same words again and again " * 13 for i in range(60)}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(2)
    for capacity in (64, 1024):
        check_packed(packing.pack(documents, tokenizer, capacity).collect(), texts, tokenizer, capacity)


def test_empty_table_null_and_repeated_keys(spark, tokenizer):
    documents = spark.createDataFrame([(None, "a"), (1, "b"), (1, "b")], "doc_id long, text string")
    assert packing.pack(documents.limit(0), tokenizer).count() == 0
    assert sorted(str(r.doc_id) for r in packing.pack(documents.coalesce(1), tokenizer).collect()) == ["1", "1", "None"]


def test_subset_is_the_fullest():
    rng = np.random.RandomState(4)
    for _ in range(200):
        lengths = rng.randint(1, 40, rng.randint(1, 9)).tolist()
        capacity = int(rng.randint(1, 90))
        counts = {n: lengths.count(n) for n in lengths}
        chosen = packing.fullest_subset(counts, capacity)
        best = max(s for k in range(len(lengths) + 1) for c in combinations(lengths, k) if (s := sum(c)) <= capacity)
        assert sum(chosen) == best
        assert all(chosen.count(n) <= counts[n] for n in chosen)
