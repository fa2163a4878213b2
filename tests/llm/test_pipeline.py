import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline_end_to_end(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    left = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, left = left, corpus_pipeline.stored(stage(spark, left, sf0001), name)
        assert left.columns == documents.columns
        assert 0 < left.count() <= before.count()
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.select("doc_id").distinct().count() == left.count()
    assert packed.agg({"length": "max"}).first()[0] <= 1024


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Made-up documents: nulls everywhere, repeated rows, an empty text, a very long one and columns with names that stages use."""
    long_text = " ".join(f"word{i % 977}" for i in range(60_000))
    texts = [(1, "A short text."), (1, "A short text."), (1, "Another text with the same id."), (None, None), (None, "No id here."),
             (2, ""), (3, None), (4, long_text), (5, long_text)]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    return rows.select("*", *[F.lit(None).cast("string").alias(c) for c in ("lang", "score", "bands", "spans", "item_id", "set_key")])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_on_odd_documents(spark, sf0001, odd_documents, name, stage):
    found = stage(spark, odd_documents, sf0001)
    ids = {r.doc_id for r in found.select("doc_id").collect()}
    assert ids <= {None, 1, 2, 3, 4, 5}
    if name == "packing":
        assert ids == {None, 1, 2, 3, 4, 5}
    else:
        assert found.columns == odd_documents.columns
    if name == "near-duplicates":
        assert 4 in ids and 5 not in ids
    if name in ("decontamination", "secrets"):
        assert {1, 2, 3, 4, 5} <= ids


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_without_documents(spark, sf0001, odd_documents, name, stage):
    assert stage(spark, odd_documents.limit(0), sf0001).count() == 0
