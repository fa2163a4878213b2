"""Chat formatting: keep only the longest snapshot of each logged conversation, then render it.

Logs often hold a conversation again after every turn. A rolling hash over the
turns identifies each prefix, and a conversation whose last hash is also a
prefix of a longer one is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.tables import read_corpus, stored

# Turns numbered or rendered in one go; a longer conversation is worked on in several parts.
PART_TURNS = 512


def number_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): turns in order from 0.

    Exactly repeated rows count once. Equal turn numbers are ordered by role and
    text, turns without a number come last. Blocks of turns are numbered on
    their own first, so no conversation is sorted as a whole in one task.
    """
    turns = conversations.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("user")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).distinct()
    turns = turns.withColumn("block", F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit((1 << 62))))
    sizes = turns.groupBy("conv_id", "block").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("conv_id", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin"))
    inside = Window.partitionBy("conv_id", "block").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    return turns.withColumn("place", F.row_number().over(inside) - 1).join(begins, ["conv_id", "block"]).select(
        "conv_id", (F.col("begin") + F.col("place")).alias("place"), "role", "text")


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """(conv_id, length, a, b): two hashes of the first ``length`` turns, for every length."""
    hashed = turns.select("conv_id", "place", F.floor(F.col("place") / PART_TURNS).alias("part"),
                          F.xxhash64("place", "role", "text").alias("a"), F.xxhash64("text", "role", "place").alias("b"))
    parts = hashed.groupBy("conv_id", "part").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = parts.select("conv_id", "part", F.coalesce(F.bit_xor("a").over(before), F.lit(0)).alias("before_a"),
                           F.coalesce(F.bit_xor("b").over(before), F.lit(0)).alias("before_b"))
    so_far = Window.partitionBy("conv_id", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    rolled = hashed.withColumn("a", F.bit_xor("a").over(so_far)).withColumn("b", F.bit_xor("b").over(so_far))
    return rolled.join(earlier, ["conv_id", "part"]).select(
        "conv_id", (F.col("place") + 1).alias("length"), F.col("a").bitwiseXOR(F.col("before_a")).alias("a"),
        F.col("b").bitwiseXOR(F.col("before_b")).alias("b"))


def longest_snapshots(turns: DataFrame) -> DataFrame:
    """conv_id of every conversation that no other one continues; of equal ones the least id stays."""
    prefixes = stored(prefix_hashes(turns), "conversations")
    lengths = prefixes.groupBy("conv_id").agg(F.max(F.struct("length", "a", "b")).alias("whole"))
    whole = lengths.groupBy("whole").agg(F.min("conv_id").alias("conv_id")).select("conv_id", "whole.*")
    inner = prefixes.join(lengths.select("conv_id", F.col("whole.length").alias("n")), "conv_id").filter("length < n")
    continued = inner.select("length", "a", "b").distinct()
    return whole.join(continued, ["length", "a", "b"], "left_anti").select("conv_id")


def render(conversations: DataFrame) -> DataFrame:
    """(conv_id, part, n_turns, text): the longest snapshots as marked-up chat text.

    Rows without conv_id belong to no conversation and are left out; a null role
    counts as the user's, a null text as empty. Further columns are dropped. A
    conversation has one part for every ``PART_TURNS`` turns.
    """
    turns = stored(number_turns(conversations), "conversations")
    kept = turns.join(longest_snapshots(turns), "conv_id")
    line = F.concat(F.lit("<|im_start|>"), "role", F.lit("\n"), "text", F.lit("<|im_end|>\n"))
    parts = kept.select("conv_id", F.floor(F.col("place") / PART_TURNS).alias("part"), "place", line.alias("line"))
    grouped = parts.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list(F.struct("place", "line"))).alias("lines"))
    return grouped.select("conv_id", "part", F.size("lines").alias("n_turns"),
                          F.concat_ws("", F.col("lines.line")).alias("text"))


def conversations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged conversation once, in its longest form, as chat text."""
    return render(read_corpus(spark, data_dir, "conversations"))
