"""Secret scanning with a trigram index.

For each rule the trigrams that any match must contain are read off its
pattern. An inverted index over just these trigrams is intersected to find the
texts a rule may match, and only those are searched. A rule whose matches need
hold no particular trigram searches every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _parser as parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.decontamination import text_key
from ridelake.llm.tables import read_corpus, stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose ``value`` group has under ``least`` characters are dropped."""

    kind: str
    pattern: str
    value: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
RULES = BASE_RULES + MORE_RULES
# More readings of a stretch of a pattern than this are not spelled out.
MAX_READINGS = 64


def _readings(op, value) -> list[str] | None:
    """All texts that one part of a pattern matches, null if there are too many."""
    name = str(op)
    if name == "LITERAL":
        return [chr(value).lower()]
    if name == "IN" and all(str(o) == "LITERAL" for o, _ in value):
        return sorted({chr(v).lower() for _, v in value})
    if name == "SUBPATTERN":
        return _spell(value[3])
    if name == "BRANCH":
        parts = [_spell(part) for part in value[1]]
        return None if None in parts else [text for part in parts for text in part]
    if name == "MAX_REPEAT" and value[1] in (0, 1):
        inner = _spell(value[2])
        return None if inner is None else ([""] if value[0] == 0 else []) + inner
    return None


def _spell(parts) -> list[str] | None:
    texts = [""]
    for op, value in parts:
        more = _readings(op, value)
        if more is None or len(texts) * len(more) > MAX_READINGS:
            return None
        texts = [a + b for a, b in product(texts, more)]
    return texts


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Lower-case trigrams that matches contain: all of at least one of the sets. Empty: nothing is certain."""
    best: list[frozenset[str]] = []
    stretch = [""]
    for op, value in [*parser.parse(pattern), ("END", None)]:
        more = _readings(op, value)
        if more is not None and len(stretch) * len(more) <= MAX_READINGS:
            stretch = [a + b for a, b in product(stretch, more)]
            continue
        sets = {frozenset(t[i:i + 3] for i in range(len(t) - 2)) for t in stretch}
        if all(sets):
            # Another set's superset adds nothing.
            sets = [s for s in sets if not any(o < s for o in sets)]
            if not best or min(map(len, sets)) > min(map(len, best)):
                best = sorted(sets, key=sorted)
        stretch = more if more is not None else [""]
    return best


def candidates(documents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(text key, kinds): the texts that hold the trigrams of a rule, with the kinds of these rules."""
    queries = [(rule.kind, k, alternative) for rule in rules
               for k, alternative in enumerate(trigram_query(rule.pattern))]
    grams = sorted({g for *_, alternative in queries for g in alternative})
    text = F.lower(F.coalesce(F.col("text").cast("string"), F.lit("")))
    held = F.array_compact(F.array(*[F.when(F.contains(F.col("_lower"), F.lit(g)), F.lit(g)) for g in grams]))
    postings = documents.select(text.alias("_lower"), *text_key()).select(
        F.explode(held).alias("gram"), "_key_a", "_key_b")
    wanted = documents.sparkSession.createDataFrame(
        [(g, kind, k, 1 << i, (1 << len(alternative)) - 1) for kind, k, alternative in queries
         for i, g in enumerate(sorted(alternative))], "gram string, kind string, part int, bit long, all_bits long")
    # The number of wanted trigrams is that of the rules, whatever the size of the corpus.
    met = postings.join(F.broadcast(wanted), "gram").groupBy("_key_a", "_key_b", "kind", "part").agg(
        F.bit_or("bit").alias("bits"), F.first("all_bits").alias("all_bits"))
    return met.filter("bits = all_bits").groupBy("_key_a", "_key_b").agg(F.collect_set("kind").alias("kinds"))


SPAN = "struct<start:int,number:int,end:int,kind:string>"
# Arrays are worked on in parts of so many entries, as adding to an array copies it.
PART = 64


def _given(value: Column, body) -> Column:
    """``body(value)``, with the value worked out once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _parts(values: Column, kind: str) -> Column:
    """The array cut into arrays of at most ``PART`` entries."""
    whole = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / PART).cast("int")),
                        lambda i: F.slice(values, i * PART + 1, F.lit(PART)))
    return F.when(F.size(values) > 0, whole).otherwise(F.array().cast(f"array<array<{kind}>>"))


def running(values: Column, combine) -> Column:
    """For every entry of an array of integers, ``combine`` (sum or greatest) of all entries up to it, from 0."""
    def add(done, value):
        return F.concat(done, F.array(combine(F.element_at(done, -1), value)))

    def within(part, before):
        return F.slice(F.aggregate(part, F.array(before), add), 2, PART)

    def over(parts):
        befores = F.aggregate(parts, F.array(F.lit(0)), lambda done, part: add(done, F.aggregate(part, F.lit(0), combine)))
        return _given(befores, lambda b: F.flatten(F.zip_with(parts, F.slice(b, F.lit(1), F.size(parts)), within)))
    return _given(values, lambda v: _given(_parts(v, "int"), over))


def _spans(text: Column, number: int, rule: Rule) -> Column:
    """Matches as (start, number, end, kind), counted in characters, end exclusive."""
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    value = F.regexp_extract_all(text, pattern, F.lit(rule.value))
    between = F.split(text, rule.pattern, -1)
    steps = F.arrays_zip(F.transform(F.slice(between, 1, F.size(whole)), F.length).alias("gap"),
                         F.transform(whole, F.length).alias("size"), F.transform(value, F.length).alias("value"))

    def placed(found):
        ends = running(F.transform(found, lambda m: m["gap"] + m["size"]), lambda a, b: a + b)
        spans = F.zip_with(found, ends, lambda m, end: F.when(m["value"] >= rule.least, F.struct(
            (end - m["size"]).alias("start"), F.lit(number).alias("number"), end.alias("end"), F.lit(rule.kind).alias("kind"))))
        return F.array_compact(spans)
    return F.when(F.regexp_like(text, pattern), _given(steps, placed)).otherwise(F.array().cast(f"array<{SPAN}>"))


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES, keep: list[str] | None = None,
                 name: str = "secrets") -> DataFrame:
    """Add the column ``name``, all matches as (start, number of the rule, end, kind) in order, to every document.

    A null or empty text has none. Repeated rows are searched alike. An input
    column of that name is replaced.
    """
    kept = [c for c in (documents.columns if keep is None else keep) if c != name]
    found = stored(candidates(documents, rules), "secrets").withColumnRenamed("kinds", "_kinds")
    text = F.coalesce(F.col("_text"), F.lit(""))
    source = documents.select(*[f"`{c}`" for c in kept], F.col("text").cast("string").alias("_text"), *text_key())
    joined = source.join(found, ["_key_a", "_key_b"], "left")
    parts = []
    for number, rule in enumerate(rules):
        spans = _spans(text, number, rule)
        if trigram_query(rule.pattern):
            spans = F.when(F.array_contains("_kinds", rule.kind), spans)
        parts.append(F.coalesce(spans, F.array().cast(f"array<{SPAN}>")))
    return joined.select(*[f"`{c}`" for c in kept], F.array_sort(F.concat(*parts)).alias(name))


def redact(documents: DataFrame, rules: tuple[Rule, ...] = RULES, mark: str = "[secret]") -> DataFrame:
    """Replace every secret in the texts by ``mark``; ``n_chars`` follows where the table has it."""
    text = F.col("text")

    def part_text(pieces):
        """The pieces of the text before some secrets; they are cut from the stretch that holds them all."""
        first = pieces[0]["begin"]
        stretch = F.substring(text, first + 1, F.element_at(pieces, -1)["until"] - first)
        return _given(stretch, lambda t: F.concat_ws("", F.transform(pieces, lambda p: F.when(
            p["begin"] <= p["until"], F.concat(F.substring(t, p["begin"] - first + 1, p["until"] - p["begin"]), F.lit(mark))))))

    def without(reach):
        """``reach``: where the secrets up to each one end at the latest. One that begins before that is part of them."""
        befores = F.concat(F.array(F.lit(0)), F.slice(reach, F.lit(1), F.size(reach) - 1))
        pieces = F.zip_with(befores, "_secrets", lambda b, s: F.struct(b.alias("begin"), s["start"].alias("until")))
        rest = F.substring(text, F.element_at(reach, -1) + 1, F.length(text))
        return F.concat(F.concat_ws("", _given(pieces, lambda p: F.transform(_parts(p, "struct<begin:int,until:int>"), part_text))),
                        rest)

    clean = _given(running(F.transform("_secrets", lambda s: s["end"]), lambda a, b: F.greatest(a, b)), without)
    changed = find_secrets(documents, rules, name="_secrets").withColumn(
        "text", F.when(F.size("_secrets") > 0, clean).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return changed.select(*[f"`{c}`" for c in documents.columns])


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of secrets of the base kinds, a digest of where they lie, and all places."""
    found = find_secrets(read_corpus(spark, data_dir, "documents"), keep=["doc_id"])

    def places(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def number_of(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["number"] < len(BASE_RULES))
    counts = [number_of(rule.kind) for rule in BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(places(base).cast("binary"), 256).alias("base_sha256"),
                        places(F.col("secrets")).alias("spans"))
