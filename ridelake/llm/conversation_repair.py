"""Conversation structure repair: the cheapest edits that make roles alternate.

A repaired conversation is empty, or an optional system turn followed by pairs
of user and assistant. The ways to get there form a lattice of (turns read, last
role). Dijkstra searches run from both of its ends and meet in the middle; of
all cheapest ways the one whose letters come first in the alphabet is taken.

Conversations are cut into parts of bounded length. A conversation in one part
is solved at once. For longer ones the best ways through every part are worked
out by themselves and then joined.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridelake.llm.tables import stored

# Turns whose place differs only in this many low bits belong to one part: 512 at most.
PART_BITS = 9
WHITE_SPACE = " \t\n\x0b\x0c\r"

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5

# What the last kept turn was. A conversation may end after nothing or after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
# The end of a whole conversation, whichever of the two it is.
END = -1
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}


def wanted(state: int) -> int:
    """The only state that an inserted or changed turn can lead to."""
    return ASSISTANT if state == USER else USER


@lru_cache(maxsize=4096)
def steps(initial: str, fault: str) -> tuple:
    """(state before, state after, cost, edit) for every way to deal with one turn."""
    found = [(s, s, COST[DELETE], DELETE) for s in range(4)]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault == "truncated" else 0
        found += [(s, wanted(s), COST[REROLE] + extra, REROLE) for s in range(4)]
        found += [(s, FOLLOWS[s, initial], extra, KEEP) for s in range(4) if (s, initial) in FOLLOWS]
    return tuple(found)


@lru_cache(maxsize=20_000)
def cheapest_edits(turns: tuple, start: int, end: int) -> tuple[int, str] | None:
    """Cost and edits of the best way through ``turns``, pairs of role initial and fault; None if there is none.

    Turns are inserted before others. Only a conversation's last part (``end``
    is END) can also get some after its last turn, so that every place for an
    insertion belongs to one part.
    """
    last = len(turns)
    inserts = [(s, wanted(s), COST[INSERT], INSERT) for s in range(4)]

    def ahead(node):
        at, state = node
        for before, after, cost, edit in steps(*turns[at]) if at < last else ():
            if before == state:
                yield (at + 1, after), cost, edit
        if at < last or end == END:
            yield (at, wanted(state)), COST[INSERT], INSERT

    def behind(node):
        at, state = node
        for before, after, cost, edit in steps(*turns[at - 1]) if at else ():
            if after == state:
                yield (at - 1, before), cost, edit
        for before, after, cost, edit in inserts if at < last or end == END else ():
            if after == state:
                yield (at, before), cost, edit

    source = (0, start)
    sinks = [(last, s) for s in ((START, ASSISTANT) if end == END else (end,))]
    reached = [{source: 0}, dict.fromkeys(sinks, 0)]
    heaps = [[(0, source)], [(0, s) for s in sinks]]
    settled: list[dict] = [{}, {}]
    level, best = [0, 0], float("inf")

    def settle(side):
        nonlocal best
        cost, node = heappop(heaps[side])
        if node in settled[side]:
            return
        settled[side][node] = level[side] = cost
        best = min(best, cost + reached[1 - side].get(node, best))
        for other, step, _ in (behind if side else ahead)(node):
            if cost + step < reached[side].get(other, float("inf")):
                reached[side][other] = cost + step
                heappush(heaps[side], (cost + step, other))

    # Equal sums are searched to the end too, so that every cheapest way has a crossing.
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        settle(0 if heaps[0][0][0] <= heaps[1][0][0] else 1)
    for side in (0, 1):
        while heaps[side] and heaps[side][0][0] <= level[side]:
            settle(side)
    if best == float("inf"):
        return None

    # Cost still to go: known behind the crossings, and before them along the cheapest ways back to the start.
    to_go = dict(settled[1])
    crossing = [u for u, cost in settled[0].items() if u not in to_go and any(
        v in settled[1] and cost + step + settled[1][v] == best for v, step, _ in ahead(u))]
    while crossing:
        node = crossing.pop()
        to_go[node] = best - settled[0][node]
        crossing += [u for u, step, _ in behind(node)
                     if u not in to_go and u in settled[0] and settled[0][u] + step == settled[0][node]]
    if source not in to_go or to_go[source] != best:
        raise AssertionError("the searches did not meet")
    node, edits = source, []
    while node[0] < last or to_go[node]:
        edit, node = min((edit, other) for other, step, edit in ahead(node)
                         if other in to_go and step + to_go[other] == to_go[node])
        edits.append(edit)
    return best, "".join(edits)


def in_order(conversations: DataFrame) -> DataFrame:
    """(conv_id, place, turn, role, text), stored: ``place`` rises along each conversation.

    Turns without a number come first; equal numbers are ordered by role, then
    text. Rows are sorted by range, so a long conversation spans several tasks.
    """
    rows = conversations.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit(" ")).alias("text"))
    spread = rows.repartitionByRange("conv_id", F.col("turn").asc_nulls_first(), "role", F.left("text", F.lit(100)))
    ordered = spread.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    return stored(ordered.withColumn("place", F.monotonically_increasing_id()), "repair")


def parts(ordered: DataFrame) -> DataFrame:
    """(conv_id, part, notes): what is known of each turn, and which turns are a conversation's first and last.

    A turn is a duplicate unless noted as the first with its role and text. Notes
    of one turn meet by its place, so no group of equal texts is ever gathered.
    """
    rest = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = F.when(rest == "", "blank").when(F.right(rest, F.lit(1)).isin(".", "!", "?"), "").otherwise("truncated")
    turns = ordered.select("conv_id", "place", fault.alias("note"), F.left("role", F.lit(1)).alias("initial"))
    firsts = ordered.groupBy("conv_id", "role", F.md5("text")).agg(F.min("place").alias("place"))
    ends = ordered.groupBy("conv_id").agg(F.min("place").alias("opens"), F.max("place").alias("closes"))
    notes = turns.unionByName(
        firsts.select("conv_id", "place", F.lit("first").alias("note"), F.lit(None).cast("string").alias("initial"))
    ).unionByName(ends.unpivot("conv_id", ["opens", "closes"], "note", "place").select(
        "conv_id", "place", "note", F.lit(None).cast("string").alias("initial")))
    return notes.groupBy("conv_id", F.shiftright("place", PART_BITS).alias("part")).agg(
        F.collect_list(F.struct("place", "note", "initial")).alias("notes"))


WAYS = "array<struct<start: int, end: int, cost: long, edits: string>>"
TURNS = "opens boolean, closes boolean, places array<long>, initials array<string>, faults array<string>"


def _solved(notes: list) -> tuple:
    """A part's turns in order, and the best way between any two states at its ends."""
    turns, firsts, edges = {}, set(), set()
    for n in notes:
        if n["initial"] is not None:
            turns[n["place"]] = (n["initial"], n["note"])
        elif n["note"] == "first":
            firsts.add(n["place"])
        else:
            edges.add(n["note"])
    places = sorted(turns)
    initials = [turns[p][0] for p in places]
    faults = [turns[p][1] if p in firsts or turns[p][1] == "blank" else "duplicate" for p in places]
    ways = []
    for start in (START,) if "opens" in edges else range(4):
        for end in (END,) if "closes" in edges else range(4):
            found = cheapest_edits(tuple(zip(initials, faults)), start, end)
            if found:
                ways.append({"start": start, "end": end, "cost": found[0], "edits": found[1]})
    return "opens" in edges, "closes" in edges, places, initials, faults, ways


def solve(noted: DataFrame) -> DataFrame:
    """Add each part's turns and the best ways through it, in place of its notes."""
    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 200):
                some = batch.slice(at, 200)
                found = [_solved(notes) for notes in some.column(2).to_pylist()]
                yield some.select([0, 1]), list(zip(*found))

    return _mapped(noted, run, ["conv_id", "part"], f"{TURNS}, ways {WAYS}")


def _mapped(source: DataFrame, run, keys: list[str], new: str) -> DataFrame:
    """``mapInArrow`` for functions that give (batch of the ``keys``, lists of values for the ``new`` columns)."""
    target = StructType([source.schema[k] for k in keys] + StructType.fromDDL(new).fields)
    arrow = to_arrow_schema(target)

    def convert(batches):
        for kept, columns in run(batches):
            if len(kept):
                added = [pa.array(list(c), arrow.field(len(keys) + i).type) for i, c in enumerate(columns)]
                yield pa.RecordBatch.from_arrays([*kept.columns, *added], target.names)

    return source.mapInArrow(convert, target)


def join_parts(solved: DataFrame) -> DataFrame:
    """Choose one way through each part of the conversations that were cut.

    One pass from the last part to the first leaves the best way from every
    state, one in reading order follows them. Both hold a single part at a time.
    """
    def best_from_each_state(batches):
        rest: dict = {}
        for batch in batches:
            kept = []
            for closes, ways in zip(batch.column("closes").to_pylist(), batch.column("ways").to_pylist()):
                rest = {END: 0} if closes else rest
                found = {}
                for way in ways:
                    if way["end"] in rest:
                        rank = (way["cost"] + rest[way["end"]], way["edits"])
                        if way["start"] not in found or rank < found[way["start"]][0]:
                            found[way["start"]] = rank, way
                rest = {start: rank[0] for start, (rank, _) in found.items()}
                kept.append([way for _, way in found.values()])
            yield batch.select(names[:-1]), [kept]

    def followed(batches):
        state = START
        for batch in batches:
            chosen = []
            for opens, ways in zip(batch.column("opens").to_pylist(), batch.column("ways").to_pylist()):
                state = START if opens else state
                way = next(w for w in ways if w["start"] == state)
                chosen.append([way])
                state = way["end"]
            yield batch.select(names[:-1]), [chosen]

    names, ways = solved.columns, f"ways {WAYS}"
    backward = solved.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("part"))
    forward = _mapped(backward, best_from_each_state, names[:-1], ways)
    return _mapped(forward.repartition("conv_id").sortWithinPartitions("conv_id", "part"), followed, names[:-1], ways)


def spell_out(chosen: DataFrame) -> DataFrame:
    """(conv_id, place, step, edit, fault, new_role): one row per edit; an inserted turn shares a neighbour's place."""
    def run(batches):
        for batch in batches:
            conv, out = [], []
            columns = (batch.column(c).to_pylist() for c in ("places", "initials", "faults", "ways"))
            for row, (places, initials, faults, ways) in enumerate(zip(*columns)):
                state, at = ways[0]["start"], 0
                for step, edit in enumerate(ways[0]["edits"]):
                    role = None
                    if edit in (REROLE, INSERT):
                        state = wanted(state)
                        role = "user" if state == USER else "assistant"
                    elif edit == KEEP:
                        state = FOLLOWS[state, initials[at]]
                    conv.append(row)
                    fault = None if edit == INSERT else faults[at] or None
                    out.append((places[min(at, len(places) - 1)], step, edit, fault, role))
                    at += edit != INSERT
            yield batch.select(["conv_id"]).take(pa.array(conv, pa.int64())), list(zip(*out))

    return _mapped(chosen, run, ["conv_id"], "place long, step int, edit string, fault string, new_role string")


def repair(conversations: DataFrame) -> DataFrame:
    """Every edit of the cheapest repair as a row: (conv_id, place, step, edit, fault, old_role, role, text, turn).

    ``edit`` is K (keep), R (give the role user or assistant), D (delete) or I
    (insert an empty turn). The rows without D, ordered by place and step, are the
    repaired conversations. ``fault`` is a turn's first fault: blank, duplicate
    (role and text occurred earlier) or truncated (no full stop, question or
    exclamation mark at its end). Blank and duplicate turns are always deleted.

    Rows without ``conv_id`` are left out; a null role or text counts as one
    space; further columns are dropped. Repeated rows are duplicate turns.
    """
    ordered = in_order(conversations)
    solved = stored(solve(parts(ordered)), "repair")
    whole = F.col("opens") & F.col("closes")
    edits = spell_out(solved.filter(whole).unionByName(join_parts(solved.filter(~whole))))
    joined = edits.join(ordered.drop("conv_id"), "place")
    new = F.col("edit") == INSERT
    return joined.select("conv_id", "place", "step", "edit", "fault", F.when(~new, F.col("role")).alias("old_role"),
                         F.coalesce("new_role", "role").alias("role"), F.when(new, "").otherwise(F.col("text")).alias("text"),
                         F.when(~new, F.col("turn")).alias("turn"))


class _Report:
    """Running figures of one conversation, fed edit by edit."""

    def __init__(self):
        self.turns, self.least, self.most, self.distinct = None, None, None, 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.cost, self.edits, self.before = 0, 0, [], None
        self.text, self.empty = hashlib.sha256(), True

    def add(self, edit, fault, old_role, role, text, turn):
        if turn is not None:
            self.least = turn if self.least is None else self.least
            self.distinct += turn != self.most
            self.most = turn
        if fault:
            self.faults[fault] += 1
        if edit != INSERT:
            initial = old_role[:1]
            self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial
        self.cost += COST[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
        self.edits.append(edit)
        if edit != DELETE:
            self.text.update(("" if self.empty else "\n").encode() + f"{role}:{text}".encode())
            self.empty = False

    def row(self):
        gaps = 0 if self.least is None else self.most - self.least + 1 - self.distinct
        return (gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits), self.text.hexdigest())


def repair_report(edits: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers, faults, role breaks, cost, edits, and a digest of the repaired text.

    A digest needs a conversation's turns one after the other, so they are
    sorted into one task, which reads them as a stream and holds none of them.
    """
    fields = ["edit", "fault", "old_role", "role", "text", "turn"]

    def run(batches):
        current, report = None, None
        for batch in batches:
            done = []
            for conv, *edit in zip(*(batch.column(c).to_pylist() for c in ["conv_id", *fields])):
                if report is None or conv != current:
                    if report is not None:
                        done.append((current, *report.row()))
                    current, report = conv, _Report()
                report.add(*edit)
            yield from emitted(done, batch)
        if report is not None:
            yield from emitted([(current, *report.row())], batch)

    def emitted(rows, like):
        if rows:
            keys, *columns = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(keys, like.column("conv_id").type)], ["conv_id"]), columns

    rows = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select("conv_id", *fields)
    return _mapped(rows, run, ["conv_id"], "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                                           "audit string, repaired_sha256 string")
