"""URL filters: site rules given by hand, and token rules mined from labelled pages.

FP-growth finds combinations of URL tokens that go with bad pages. Those with
enough support and confidence become rules. An inverted index from token to
rule finds the rules whose tokens a URL holds in full.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.tables import read_corpus, stored

# (site with path, verdict): holds for the host and all of its subdomains.
SITE_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
BAD = "label:bad"


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash; empty without ``://``."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def site_rule(rules: tuple[tuple[str, str], ...], host_column: str = "host", path_column: str = "path") -> Column:
    """The longest rule that fits, as (rule, verdict); null if none does."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        site, slash, rest = rule.partition("/")
        fits = ((F.col(host_column) == site) | F.endswith(F.col(host_column), F.lit("." + site))) & F.startswith(
            F.col(path_column), F.lit(slash + rest))
        chosen = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def tokens(url: Column) -> Column:
    """The words of host, path and query, each marked with its place; numbers count as one word."""
    def words(text, mark, gaps):
        found = F.filter(F.split(F.regexp_replace(text, r"[0-9]+", "0"), gaps), lambda w: w != "")
        return F.transform(found, lambda w: F.concat(F.lit(mark), w))

    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    all_words = F.concat(words(host(url), "host:", r"[.]"), words(_lower(path(url)), "path:", r"[/._-]+"),
                         words(_lower(query), "query:", r"[&]"))
    return F.coalesce(F.array_distinct(all_words), F.array().cast("array<string>"))


def folded(baskets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(baskets with one token for each group that always occurs together, the groups as leader and members).

    Two hashes over the numbers of its baskets tell where a token occurs.
    """
    places = baskets.select("basket", F.explode("words").alias("word")).groupBy("word").agg(
        F.bit_xor(F.xxhash64("basket")).alias("a"), F.bit_xor(F.xxhash64(F.lit(1), "basket")).alias("b"),
        F.count(F.lit(1)).alias("n"))
    groups = stored(places.groupBy("a", "b", "n").agg(F.min("word").alias("leader"), F.collect_list("word").alias("members")),
                    "url_filter").select("leader", "members")
    held = baskets.select("basket", "bad", F.explode("words").alias("leader")).join(groups.select("leader"), "leader")
    return held.groupBy("basket", "bad").agg(F.collect_list("leader").alias("_leaders")).select(
        F.concat("_leaders", F.when(F.col("bad"), F.array(F.lit(BAD))).otherwise(F.array().cast("array<string>"))).alias("items")
    ), groups


def mine_rules(labelled: DataFrame, least_rows: int = 20, min_support: float = 0.001,
               min_confidence: float = 0.8) -> DataFrame:
    """(rule number, its tokens, confidence) from (url, bad) rows.

    A rule's tokens occur with bad pages in at least ``least_rows`` rows and the
    share ``min_support``, and ``min_confidence`` of the pages with these tokens are bad.
    Tokens that always occur together count as one while combinations are mined.
    """
    known = labelled.filter("url IS NOT NULL AND bad IS NOT NULL").select("bad", tokens(F.col("url")).alias("words"))
    baskets = stored(known.filter("size(words) > 0").withColumn("basket", F.monotonically_increasing_id()), "url_filter")
    rows = baskets.count()
    support = max(min_support, least_rows / max(rows, 1))
    if support > 1:
        return labelled.sparkSession.createDataFrame([], "rule long, items array<string>, confidence double")
    items, groups = folded(baskets)
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(stored(items, "url_filter"))
    rules = model.associationRules.filter(F.col("consequent")[0] == BAD).select(
        F.xxhash64(F.array_sort("antecedent")).alias("rule"), "confidence", F.explode("antecedent").alias("leader"))
    return stored(rules.join(groups, "leader").groupBy("rule", "confidence").agg(
        F.flatten(F.collect_list("members")).alias("items")).select("rule", "items", "confidence"), "url_filter")


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, confidence) of every distinct URL that holds all tokens of a rule; its surest rule counts."""
    index = rules.select("rule", "confidence", F.size("items").alias("needed"), F.explode("items").alias("token"))
    held = urls.select("url").filter("url IS NOT NULL").distinct().select(
        "url", F.explode(tokens(F.col("url"))).alias("token"))
    full = held.join(index, "token").groupBy("url", "rule").agg(
        F.count(F.lit(1)).alias("met"), F.first("needed").alias("needed"), F.first("confidence").alias("confidence"))
    return full.filter("met = needed").groupBy("url").agg(F.max("confidence").alias("confidence"))


def judge_urls(pages: DataFrame, labelled: DataFrame,
               site_rules: tuple[tuple[str, str], ...] = SITE_RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``confidence`` to every page.

    A site rule decides first. Where none fits, a mined rule blocks and
    everything else is allowed. A null URL, or one without ``://``, has an empty
    host and path and is allowed unless mined tokens say otherwise. Input
    columns with these names are replaced. Repeated rows are judged alike.
    """
    added = ["host", "path", "rule", "verdict", "confidence"]
    kept = [f"`{c}`" for c in pages.columns if c not in added]
    mined = stored(match_rules(pages, mine_rules(labelled)), "url_filter")
    judged = pages.select(*kept).join(mined, "url", "left").withColumn("host", host(F.col("url"))).withColumn(
        "path", path(F.col("url"))).withColumn("_site", site_rule(site_rules))
    by_method = F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")
    return judged.select(*kept, "host", "path", F.col("_site.rule").alias("rule"),
                         F.coalesce("_site.verdict", by_method).alias("verdict"), "confidence")


def url_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict on every page's URL; a page is known to be bad where its label says low quality."""
    pages = read_corpus(spark, data_dir, "pages")
    labels = read_corpus(spark, data_dir, "labels").select(
        F.col("doc_id").alias("page_id"), (F.col("quality") == 0).alias("bad"))
    judged = judge_urls(pages.select("page_id", "url"), pages.select("page_id", "url").join(labels, "page_id"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "confidence")
