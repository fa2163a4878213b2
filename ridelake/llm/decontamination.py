"""Benchmark decontamination by spaced seeds.

A seed is a window of words of which a fixed mask ignores some positions, so a
passage with substituted words still shares seeds with its source. Equal seed
hashes of a text and a benchmark item line the two up; the words around each
hit then decide whether the passage is there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.tables import read_corpus, stored

# 1: the word counts, 0: it is ignored.
MASKS = ("1101100101", "11010010011", "111011001")
# Words around a hit that are compared, and how many of them must agree.
SPAN_WORDS, LEAST_EQUAL = 13, 11
# Seeds of at most 20 bytes each that may be sent to every executor; beyond, both sides are shuffled.
BROADCAST_SEEDS = 2_000_000


def normalized_words(text: Column) -> Column:
    """Lower-case words without punctuation; none for a null or empty text."""
    words = F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.filter(words, lambda w: w != "")


def seed_hash(words: Column, at: Column, mask: str) -> Column:
    """Hash of the words that ``mask`` keeps in the window that begins at ``at``; null past the last word."""
    kept = [F.get(words, at + k) for k, flag in enumerate(mask) if flag == "1"]
    whole = at + len(mask) <= F.size(words)
    return F.when(whole, F.xxhash64(F.lit(mask), *kept))


def seeds(df: DataFrame, words: str) -> DataFrame:
    """One row for every window and mask, with the window's first word ``at`` and its ``seed``."""
    shortest = min(map(len, MASKS))
    places = F.when(F.size(words) >= shortest, F.sequence(F.lit(0), F.size(words) - shortest))
    placed = df.withColumn("at", F.explode(places))
    hashes = F.array(*[seed_hash(F.col(words), F.col("at"), mask) for mask in MASKS])
    return placed.withColumn("seed", F.explode(hashes)).filter("seed IS NOT NULL")


def find_leaks(documents: DataFrame, benchmark: DataFrame, key: list[Column]) -> DataFrame:
    """Benchmark passages inside texts: the ``key`` columns, item_id, first_word, equal_words, item_words.

    A passage counts where ``LEAST_EQUAL`` of ``SPAN_WORDS`` words in a row
    agree. An item with fewer words than that must agree in all but a sixth of
    its words; one with fewer words than the shortest mask proves nothing and
    is never found. Null and empty texts hold no passage. Several places of one
    item in a text give one row, the one with most equal words; so do repeated rows.
    """
    items = benchmark.select("item_id", normalized_words(F.col("text")).alias("item_words")).filter(
        F.size("item_words") > 0).distinct()
    known = stored(seeds(items, "item_words").select("seed", "item_id", "item_words", F.col("at").alias("item_at")),
                   "decontamination")
    index = known.select("seed", F.xxhash64("item_words").alias("words_key"), F.size("item_words").alias("item_size"),
                         "item_at").distinct()
    texts = documents.select(*key, normalized_words(F.col("text")).alias("words"))
    items = items.withColumn("words_key", F.xxhash64("item_words"))
    n, shift = F.size("item_words"), F.col("at") - F.col("item_at")
    # Only the words beside the item go on from a hit: a long text may have a great many hits.
    start = F.greatest(shift, F.lit(0))
    beside = F.slice("words", start + 1, F.greatest(F.lit(0), F.least(F.size("words"), shift + F.col("item_size")) - start))
    # Where a text begins or ends inside a passage, the words it lacks count as differing.
    edge = SPAN_WORDS - LEAST_EQUAL
    first, last = F.greatest(F.lit(0), -shift - edge), F.least(n, F.col("text_size") - shift + edge) - 1
    if known.count() <= BROADCAST_SEEDS:
        hits = seeds(texts, "words").join(F.broadcast(index), "seed")
        hits = hits.withColumns({"beside": beside, "text_size": F.size("words")}).drop("words")
        hits = hits.join(F.broadcast(items), "words_key")
        # Every span that touches the hit is tried.
        first = F.greatest(first, F.col("item_at") - SPAN_WORDS + 1)
        last = F.least(last, F.col("item_at") + max(map(len, MASKS)) + SPAN_WORDS - 2)
    else:
        # Places and seeds are shuffled alone. Texts join later, once for each way to lay an item beside them.
        texts = texts.withColumn("text_key", F.xxhash64("words"))
        places = seeds(texts, "words").drop("words").join(index, "seed")
        places = places.groupBy(*texts.columns[:-2], "text_key", "words_key", "item_size",
                                shift.alias("at")).agg(F.lit(0).alias("item_at"))
        words = texts.select("text_key", "words").dropDuplicates(["text_key"])
        hits = places.join(words, "text_key").withColumns({"beside": beside, "text_size": F.size("words")})
        hits = hits.drop("text_key", "words").join(items, "words_key")

    def same(j):
        return (shift + j >= 0) & F.get("beside", shift + j - start).eqNullSafe(F.get("item_words", j))

    def equal_words():
        return F.size(F.filter(F.sequence(F.lit(0), n - 1), same))

    span = F.least(n, F.lit(SPAN_WORDS))
    spare = span - F.ceil(span * F.lit(LEAST_EQUAL / SPAN_WORDS) - 0.001).cast("int")
    differing = F.concat(F.array(first - 1), F.filter(F.sequence(first, last), lambda j: ~same(j)), F.array(last + 1))

    def has_span(d):
        """Whether two differing words are a whole span apart with no more than the spare ones in between."""
        end = F.size(d) - 1
        return F.exists(F.sequence(F.lit(0), end - 1), lambda i: F.get(d, F.least(i + spare + 1, end)) - F.get(d, i) > span)

    names = [c for c in texts.columns if c not in ("words", "text_key")]
    sure = hits.filter(F.exists(F.array(differing), has_span))
    found = sure.select(*names, "item_id", F.greatest(shift, F.lit(0)).alias("first_word"),
                        equal_words().alias("equal_words"), n.alias("item_words"))
    best = F.max(F.struct("equal_words", (-F.col("first_word")).alias("place"), "item_words"))
    return found.groupBy(*names, "item_id").agg(best.alias("best")).select(
        *names, "item_id", (-F.col("best.place")).alias("first_word"), "best.equal_words", "best.item_words")


def text_key() -> list[Column]:
    """Two hashes that stand for a whole text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return [F.xxhash64(text).alias("_key_a"), F.xxhash64(F.lit(1), text).alias("_key_b")]


def remove_leaked(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents whose texts hold no benchmark passage, with all of their columns."""
    leaked = stored(find_leaks(documents, benchmark, text_key()).select("_key_a", "_key_b").distinct(),
                    "decontamination")
    return documents.select("*", *text_key()).join(leaked, ["_key_a", "_key_b"], "left_anti").select(
        *[f"`{c}`" for c in documents.columns])


def decontamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage found in a document."""
    return find_leaks(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"),
                      [F.col("doc_id")])
