"""Quality rules: an ordered list of threshold conjunctions learned from labelled statistics.

Every text gets counts of words, symbols and repetition. Sequential covering
then learns when to reject: a rule grows one threshold at a time on one part of
the labelled rows, is pruned on the other part, and the rows it covers are set
aside before the next rule is grown. The list becomes a Spark ``CASE``
expression, so scoring runs no Python beyond the counting.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ridelake.llm.tables import labelled_sample, read_corpus
from ridelake.llm.texts import (CONTINUATION, SEPARATOR, Texts, distinct_per_owner, mix,
                                     with_text_columns)

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_digits",
          "n_punctuation", "n_echoes", "n_short_words"]
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), range(65, 91))
_DIGITS = np.isin(np.arange(256), range(48, 58))
_PUNCTUATION = np.isin(np.arange(256), list(b"!?.,;:'\"()[]{}/\\=+-_^~@`"))


def text_counts(texts: Texts) -> dict[str, np.ndarray]:
    """The counts of every text; an empty text has zeros."""
    starts, ends = texts.words
    chars = ~(SEPARATOR | CONTINUATION)[texts.data]
    found = {"n_words": texts.n_words, "word_chars": texts.per_text(chars),
             "n_dup_lines": _repeated_lines(texts), "n_repeat_words": _repeated_words(texts, 3)}
    for name, table in (("n_symbols", _SYMBOLS), ("n_upper", _UPPER), ("n_digits", _DIGITS),
                        ("n_punctuation", _PUNCTUATION)):
        found[name] = texts.per_text(table[texts.data])
    hashes = texts.hashes(starts, ends, lower=True)
    echo = (hashes[1:] == hashes[:-1]) & (texts.word_text[1:] == texts.word_text[:-1])
    found["n_echoes"] = np.bincount(texts.word_text[1:][echo], minlength=texts.count)
    found["n_short_words"] = np.bincount(texts.word_text[ends - starts == 1], minlength=texts.count)
    return {name: values.astype(np.int64) for name, values in found.items()}


def _repeated_lines(texts: Texts) -> np.ndarray:
    """Lines holding a word that equal an earlier line of their text."""
    breaks = texts.data == 0x0A
    starts = np.union1d(np.flatnonzero(breaks) + 1, texts.ends[:-1])
    starts = starts[starts < len(texts.data)]
    ends = np.append(starts, len(texts.data))[1:]
    ends = ends - breaks[ends - 1]
    holds_word = np.searchsorted(texts.words[0], ends) > np.searchsorted(texts.words[0], starts)
    starts, ends = starts[holds_word], ends[holds_word]
    owner = np.searchsorted(texts.ends, starts, "right") - 1
    distinct = distinct_per_owner(texts.hashes(starts, ends), owner, texts.count)
    return np.bincount(owner, minlength=texts.count) - distinct


def _repeated_words(texts: Texts, size: int) -> np.ndarray:
    """Words inside a window of ``size`` words that occurs at least twice in its text."""
    windows, first = texts.windows(texts.hashes(*texts.words), size)
    keys = windows ^ mix(texts.word_text[first].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(texts.word_text), dtype=bool)
    for k in range(size):
        covered[first[twice] + k] = True
    return np.bincount(texts.word_text[covered], minlength=texts.count)


def statistics(prefix: str = "") -> dict[str, Column]:
    """The ratios that rules may test, as Spark expressions over the count columns."""
    words = F.greatest(F.col(f"{prefix}n_words"), F.lit(1))
    chars = F.greatest(F.col(f"{prefix}word_chars"), F.lit(1))
    ratios = {"mean_word_chars": F.col(f"{prefix}word_chars") / words}
    for count in ("n_dup_lines", "n_repeat_words", "n_echoes", "n_short_words"):
        ratios[f"{count}_per_word"] = F.col(f"{prefix}{count}") / words
    for count in ("n_symbols", "n_upper", "n_digits", "n_punctuation"):
        ratios[f"{count}_per_char"] = F.col(f"{prefix}{count}") / chars
    return ratios


@dataclass
class Rule:
    """Reject a row when every (statistic, '>=' or '<=', threshold) holds."""

    tests: list[tuple[str, str, float]] = field(default_factory=list)

    def covers(self, table: dict[str, np.ndarray], size: int) -> np.ndarray:
        hit = np.ones(size, dtype=bool)
        for name, sign, bound in self.tests:
            hit &= table[name] >= bound if sign == ">=" else table[name] <= bound
        return hit

    def expression(self, columns: dict[str, Column]) -> Column:
        hit = F.lit(True)
        for name, sign, bound in self.tests:
            hit = hit & (columns[name] >= bound if sign == ">=" else columns[name] <= bound)
        return hit


def _grow(table, bad, rows, max_tests):
    """Add the threshold with the highest information gain until only bad rows are covered."""
    rule = Rule()
    covered = rows.copy()
    while len(rule.tests) < max_tests and (~bad & covered).any():
        p, n = (bad & covered).sum(), (~bad & covered).sum()
        best = (1e-9, None)
        for name, values in table.items():
            inside = values[covered]
            for bound in np.unique(np.quantile(inside, np.linspace(0, 1, 65))):
                for sign, hit in ((">=", inside >= bound), ("<=", inside <= bound)):
                    pp = (hit & bad[covered]).sum()
                    nn = hit.sum() - pp
                    if pp:
                        gain = pp * (np.log2(pp / (pp + nn)) - np.log2(p / (p + n)))
                        if gain > best[0]:
                            best = (gain, (name, sign, float(bound)))
        if best[1] is None:
            break
        rule.tests.append(best[1])
        covered = rows & rule.covers(table, len(bad))
    return rule


def _prune(rule, table, bad, rows):
    """Keep the leading tests that separate best on rows the rule was not grown on."""
    def worth(tests):
        hit = rows & Rule(tests).covers(table, len(bad))
        return ((bad & hit).sum() - (~bad & hit).sum()) / hit.sum() if hit.any() else -1.0
    lengths = range(1, len(rule.tests) + 1)
    best = max(lengths, key=lambda k: (worth(rule.tests[:k]), -k))
    return Rule(rule.tests[:best]), worth(rule.tests[:best])


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, max_rules: int = 24, max_tests: int = 4,
                least_precision: float = 0.9, least_rows: int = 5, seed: int = 7) -> list[Rule]:
    """Sequential covering of the ``bad`` rows; each rule must be right for ``least_precision`` of its rows."""
    left = np.ones(len(bad), dtype=bool)
    rng = np.random.RandomState(seed)
    rules: list[Rule] = []
    misses = 0
    while len(rules) < max_rules and misses < 4 and (bad & left).sum() >= least_rows:
        growing = rng.rand(len(bad)) < 2 / 3
        rule = _grow(table, bad, left & growing, max_tests)
        if not rule.tests:
            break
        rule, _ = _prune(rule, table, bad, left & ~growing)
        hit = left & rule.covers(table, len(bad))
        if (bad & hit).sum() < max(least_rows, least_precision * hit.sum()):
            misses += 1
            continue
        rules.append(rule)
        left &= ~hit
    return rules


def decision(rules: list[Rule], columns: dict[str, Column]) -> Column:
    """The number of the first rule that rejects the row, null if none does."""
    chosen = F.lit(None).cast("int")
    for i in reversed(range(len(rules))):
        chosen = F.when(rules[i].expression(columns), F.lit(i + 1)).otherwise(chosen)
    return chosen


def count_texts(documents: DataFrame, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    fields = StructType([StructField(c, LongType()) for c in COUNTS])
    return with_text_columns(documents, text_counts, fields, text=text, keep=keep)


def apply_rules(documents: DataFrame, labels: DataFrame, keep: list[str] | None = None,
                max_labelled: int = 20_000) -> DataFrame:
    """Add the counts, ``rejected_by`` (the rule's number, else null) and ``kept`` to every document.

    ``labels`` holds (doc_id, quality), 0 for a bad text. Rules are learned from
    at most ``max_labelled`` labelled documents; every document is judged. A
    null text counts as empty. Without bad labelled rows nothing is rejected.
    Repeated rows are judged one by one.
    """
    sample = labelled_sample(labels, "quality", max_labelled)
    chosen = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    known = count_texts(chosen, keep=["label"]).select(
        (F.col("label") == 0).alias("bad"), *[c.alias(n) for n, c in statistics().items()]).toPandas()
    table = {n: known[n].to_numpy(dtype=float) for n in statistics()}
    rules = learn_rules(table, known["bad"].to_numpy(dtype=bool))
    counted = count_texts(documents, keep=keep)
    return counted.withColumn("rejected_by", decision(rules, statistics())).withColumn(
        "kept", F.col("rejected_by").isNull())


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the counts, whether it fails the fixed base limits, and whether it is kept."""
    judged = apply_rules(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "labels"),
                         keep=["doc_id"])
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), "rejected_by")
