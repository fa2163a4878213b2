"""Quality classifier: attention over passages, trained on document labels only.

A text is a bag of passages. Every passage is encoded, gated attention decides
how much it weighs, and the weighted mean of the encodings gives the score. So
a stretch of junk in a long text can decide, though only whole texts are labelled.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ridelake.llm.tables import labelled_sample, read_corpus, remainder
from ridelake.llm.texts import SEPARATOR, Texts, distinct_per_owner, slices, sums_between, with_text_columns

# Words in a passage; a text of more than PASSAGES passages of this length has longer passages instead.
PASSAGE_WORDS = 48
PASSAGES = 256


def _byte_classes() -> np.ndarray:
    """Every byte's class: lower case, upper case, digit, other characters, white space, or one symbol each."""
    classes = np.full(256, 3)
    classes[97:123] = 0
    classes[65:91] = 1
    classes[48:58] = 2
    classes[SEPARATOR] = 4
    classes[0x0A] = 5
    for k, symbol in enumerate(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"):
        classes[symbol] = 6 + k
    return classes


BYTE_CLASS = _byte_classes()
N_CLASSES = int(BYTE_CLASS.max()) + 1
N_FEATURES = N_CLASSES + 5


def passages(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and where each text's passages begin. An empty text has one passage."""
    length = np.maximum(PASSAGE_WORDS, -(-texts.n_words // PASSAGES))
    pieces = np.maximum(1, -(-texts.n_words // length))
    bag = np.concatenate([[0], np.cumsum(pieces)])
    within = np.arange(bag[-1]) - np.repeat(bag[:-1], pieces)
    first_word = np.repeat(texts.word_ends[:-1], pieces) + within * np.repeat(length, pieces)
    starts, ends = texts.words
    first_byte = np.where(within == 0, np.repeat(texts.ends[:-1], pieces),
                          np.append(starts, len(texts.data))[first_word])
    cuts = np.append(first_byte, len(texts.data))
    size = np.diff(cuts)
    owner = np.repeat(np.arange(bag[-1]), size)
    classes = np.bincount(owner * N_CLASSES + BYTE_CLASS[texts.data], minlength=bag[-1] * N_CLASSES)
    shares = classes.reshape(-1, N_CLASSES) / np.maximum(size, 1)[:, None]

    word_cuts = np.append(first_word, len(starts))
    words = np.maximum(np.diff(word_cuts), 1)
    word_owner = np.repeat(np.arange(bag[-1]), np.diff(word_cuts))
    hashes = texts.hashes(starts, ends, lower=True)
    echo = np.zeros(len(hashes))
    echo[1:] = (hashes[1:] == hashes[:-1]) & (word_owner[1:] == word_owner[:-1])
    distinct = distinct_per_owner(hashes, word_owner, bag[-1])
    capital = (BYTE_CLASS[texts.data[starts]] == 1).astype(float)
    more = np.stack([sums_between(echo, word_cuts) / words, distinct / words,
                     sums_between((ends - starts).astype(float), word_cuts) / words / 8,
                     sums_between(capital, word_cuts) / words, np.log1p(np.diff(word_cuts)) / 4], axis=1)
    return np.concatenate([np.sqrt(shares), more], axis=1), bag


class AttentionModel:
    """tanh encoder, gated attention over a bag's passages, logistic output; trained with Adam."""

    def __init__(self, hidden: int = 24, attention: int = 12, seed: int = 11):
        rng = np.random.RandomState(seed)
        shapes = {"encode": (N_FEATURES + 1, hidden), "look": (hidden, attention), "gate": (hidden, attention),
                  "weigh": (attention, 1), "out": (hidden + 1, 1)}
        self.weights = {k: rng.normal(0, 1 / np.sqrt(s[0]), s) for k, s in shapes.items()}
        self.mean, self.scale = np.zeros(N_FEATURES), np.ones(N_FEATURES)

    def _forward(self, x, bag):
        w = self.weights
        x = np.concatenate([np.clip((x - self.mean) / self.scale, -6, 6), np.ones((len(x), 1))], axis=1)
        code = np.tanh(x @ w["encode"])
        look, gate = np.tanh(code @ w["look"]), 1 / (1 + np.exp(-(code @ w["gate"])))
        strength = ((look * gate) @ w["weigh"])[:, 0]
        owner = np.repeat(np.arange(len(bag) - 1), np.diff(bag))
        share = np.exp(strength - np.maximum.reduceat(strength, bag[:-1])[owner])
        share /= np.add.reduceat(share, bag[:-1])[owner]
        whole = np.add.reduceat(code * share[:, None], bag[:-1], axis=0)
        logit = (np.concatenate([whole, np.ones((len(whole), 1))], axis=1) @ w["out"])[:, 0]
        return x, code, look, gate, share, owner, whole, 1 / (1 + np.exp(-np.clip(logit, -30, 30)))

    def score(self, x: np.ndarray, bag: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every bag."""
        return self._forward(x, bag)[-1]

    def _gradients(self, x, bag, label, weight):
        w = self.weights
        x, code, look, gate, share, owner, whole, p = self._forward(x, bag)
        error = ((p - label) * weight / weight.sum())[:, None]
        grads = {"out": np.concatenate([whole, np.ones((len(whole), 1))], axis=1).T @ error}
        d_whole = (error @ w["out"][:-1].T)[owner]
        d_share = (d_whole * code).sum(axis=1)
        d_strength = share * (d_share - np.add.reduceat(share * d_share, bag[:-1])[owner])
        grads["weigh"] = (look * gate).T @ d_strength[:, None]
        d_both = d_strength[:, None] * w["weigh"][:, 0]
        d_look, d_gate = d_both * gate * (1 - look ** 2), d_both * look * gate * (1 - gate)
        grads["look"], grads["gate"] = code.T @ d_look, code.T @ d_gate
        d_code = d_whole * share[:, None] + d_look @ w["look"].T + d_gate @ w["gate"].T
        grads["encode"] = x.T @ (d_code * (1 - code ** 2))
        return grads

    def fit(self, x: np.ndarray, bag: np.ndarray, label: np.ndarray, epochs: int = 40, batch: int = 64,
            rate: float = 0.01, decay: float = 1e-4, seed: int = 3) -> AttentionModel:
        """Learn from bags of passages; both labels weigh the same in total up to a factor of three."""
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        rng = np.random.RandomState(seed)
        share = np.clip(label.mean(), 0.25, 0.75)
        weight = np.where(label == 1, 0.5 / share, 0.5 / (1 - share))
        slow = {k: np.zeros_like(v) for k, v in self.weights.items()}
        size = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step, steps = 0, epochs * -(-len(label) // batch)
        for _ in range(epochs):
            order = rng.permutation(len(label))
            for at in range(0, len(order), batch):
                chosen = order[at:at + batch]
                counts = bag[chosen + 1] - bag[chosen]
                small = np.concatenate([[0], np.cumsum(counts)])
                rows = np.arange(small[-1]) + np.repeat(bag[chosen] - small[:-1], counts)
                step += 1
                for k, g in self._gradients(x[rows], small, label[chosen], weight[chosen]).items():
                    g = g + decay * self.weights[k]
                    slow[k] = 0.9 * slow[k] + 0.1 * g
                    size[k] = 0.99 * size[k] + 0.01 * g ** 2
                    self.weights[k] -= rate * (1 - step / (steps + 1)) * (slow[k] / (1 - 0.9 ** step)) / (
                        np.sqrt(size[k] / (1 - 0.99 ** step)) + 1e-8)
        return self


def train(documents: DataFrame, labels: DataFrame, max_labelled: int = 6_000) -> AttentionModel:
    """Fit the model on at most ``max_labelled`` documents that ``labels`` (doc_id, quality) marks.

    A document adds at most ``PASSAGES`` passages, so what reaches the driver is bounded.
    """
    sample = F.broadcast(labelled_sample(labels, "quality", max_labelled))
    chosen = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(sample, "doc_id")

    def encode(batches):
        for frame in batches:
            for first, last, texts in slices(pa.array(frame["text"], pa.large_string())):
                x, bag = passages(texts)
                yield pd.DataFrame({"label": frame["label"].to_numpy()[first:last],
                                    "passages": [x[a:b].astype("f4").tobytes() for a, b in zip(bag, bag[1:])]})

    known = chosen.select("label", "text").mapInPandas(encode, "label int, passages binary").toPandas()
    model = AttentionModel()
    if known["label"].nunique() < 2:
        # One kind of label only: its share is the best constant score.
        model.weights["out"][:] = 0
        model.weights["out"][-1] = 0.0 if known.empty else (4.0 if known["label"].iloc[0] == 1 else -4.0)
        return model
    bags = [np.frombuffer(b, dtype="f4").reshape(-1, N_FEATURES) for b in known["passages"]]
    bag = np.concatenate([[0], np.cumsum([len(b) for b in bags])])
    return model.fit(np.concatenate(bags).astype(float), bag, known["label"].to_numpy(dtype=float))


def score_quality(documents: DataFrame, model: AttentionModel, keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability that a document's whole text is good.

    A null text counts as empty; an empty text is one passage without words.
    An input column named ``score`` is replaced. Repeated rows are scored alike.
    """
    def measure(texts):
        return {"score": model.score(*passages(texts))}
    return with_text_columns(documents, measure, StructType([StructField("score", DoubleType())]), keep=keep)


def quality_attention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the documents is held out from training."""
    documents = read_corpus(spark, data_dir, "documents")
    labels = read_corpus(spark, data_dir, "labels")
    held_out = remainder("doc_id", 4) == 2
    model = train(documents, labels.filter(~held_out))
    scored = score_quality(documents, model, keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
