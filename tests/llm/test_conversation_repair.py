import hashlib
import random
from functools import cache

import pytest

from ridelake.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def best_by_enumeration(turns):
    """Cheapest edits, found by trying every edit at every turn."""
    @cache
    def best(at, state, inserted=0):
        options = [(float("inf"), "")]
        if at < len(turns):
            for before, after, cost, edit in repair.steps(*turns[at]):
                if before == state:
                    rest = best(at + 1, after)
                    options.append((cost + rest[0], edit + rest[1]))
        elif state in (repair.START, repair.ASSISTANT):
            options.append((0, ""))
        if inserted < 3:
            rest = best(at, repair.wanted(state), inserted + 1)
            options.append((5 + rest[0], "I" + rest[1]))
        return min(options)
    return best(0, repair.START)


def test_search_from_both_ends_finds_the_first_of_the_cheapest_ways():
    rng = random.Random(3)
    for _ in range(1500):
        turns = tuple((rng.choice("suaua "), rng.choice(["", "", "", "truncated", "blank", "duplicate"]))
                      for _ in range(rng.randint(1, 7)))
        assert repair.cheapest_edits(turns, repair.START, repair.END) == best_by_enumeration(turns), turns


def expected(rows):
    """The whole report from plain lists, one conversation at a time."""
    found = {}
    for conv in {r[0] for r in rows if r[0] is not None}:
        turns = sorted(((t is not None, t or 0, r or " ", " " if x is None else x) for c, t, r, x in rows if c == conv))
        seen, faults = set(), []
        for _, _, role, text in turns:
            rest = text.rstrip(" \t\n\x0b\x0c\r")
            faults.append("blank" if not rest else "duplicate" if (role, text) in seen
                          else "" if rest[-1] in ".!?" else "truncated")
            seen.add((role, text))
        cost, audit = best_by_enumeration(tuple((t[2][:1], f) for t, f in zip(turns, faults)))
        at, state, lines = 0, None, []
        for edit in audit:
            role, text = turns[at][2:] if edit != "I" else ("", "")
            if edit in "IR":
                role = "assistant" if state == "u" else "user"
            if edit != "D":
                lines.append(f"{role}:{text}")
                state = role[:1]
            at += edit != "I"
        numbers = [t[1] for t in turns if t[0]]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        roles = [t[2][:1] for t in turns]
        found[conv] = (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
                       sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, audit,
                       hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return found


def made_up(longest):
    """Made-up chats with missing turns and numbers, equal numbers, wrong roles, cut-off and empty texts."""
    rng = random.Random(5)
    rows = []
    for conv in range(60):
        for turn in range(rng.randint(1, longest)):
            rows.append((conv, rng.choice([turn, turn, turn, turn + 1, None]),
                         rng.choice(["user", "assistant", ["assistant", "user"][turn % 2], "system", None]),
                         rng.choice(["Hi.", "Yes!", "cut", " \n", None, f"no. {turn}?", f"é {turn}.\t", "\x85"])))
    return rows + rows[:20] + [(None, 1, "user", "x")]


def check(spark, rows):
    frame = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    found = repair.repair_report(repair.repair(frame)).collect()
    want = expected(rows)
    assert len(found) == len(want)
    for row in found:
        assert tuple(row)[1:] == want[row.conv_id], row.conv_id


def test_report_equals_plain_version(spark):
    check(spark, made_up(8))


@pytest.mark.parametrize("bits", [0, 1, 2])
def test_conversations_cut_into_parts(spark, monkeypatch, bits):
    monkeypatch.setattr(repair, "PART_BITS", bits)
    check(spark, made_up(14))


def test_empty_table(spark):
    assert repair.repair_report(repair.repair(spark.createDataFrame([], SCHEMA))).count() == 0
