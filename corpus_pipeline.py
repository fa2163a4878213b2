"""From raw documents to packed token sequences, one stored step after another.

Low-quality documents are dropped, then near-duplicates, then documents that
hold a benchmark passage. Secrets in the rest are blanked out, and what remains
is tokenized and packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.decontamination import remove_leaked
from ridelake.llm.near_duplicates import drop_near_duplicates
from ridelake.llm.packing import TOKENIZER_FILE, pack
from ridelake.llm.quality_attention import score_quality, train
from ridelake.llm.secrets import redact
from ridelake.llm.tables import read_corpus, stored

# Documents that score lower are dropped.
LEAST_QUALITY = 0.7


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, trained on the labelled ones among them, scores at least LEAST_QUALITY."""
    model = train(docs, read_corpus(spark, sf_dir, "labels"))
    return score_quality(docs, model).filter(F.col("score") >= LEAST_QUALITY).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies. Documents without an id all stay."""
    return drop_near_duplicates(docs)


def unleaked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item, also not with some words replaced."""
    return remove_leaked(docs, read_corpus(spark, sf_dir, "benchmark"))


def documents_without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the credentials in their texts blanked out."""
    return redact(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of all documents, cut into pieces and laid out in sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("quality", good_documents),
    ("near-duplicates", distinct_documents),
    ("decontamination", unleaked_documents),
    ("secrets", documents_without_secrets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; each one's result is stored before the next begins."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
