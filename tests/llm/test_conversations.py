import random

from pyspark.sql import functions as F

from ridelake.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def expected(rows):
    """The same result from whole conversations in plain Python."""
    found = {}
    for conv, turn, role, text in set(rows):
        if conv is not None:
            found.setdefault(conv, []).append((turn is None, turn or 0, role or "user", text or ""))
    turns = {c: tuple(t[2:] for t in sorted(v)) for c, v in found.items()}
    kept = {}
    for conv in sorted(turns):
        mine = turns[conv]
        longer = any(len(o) > len(mine) and o[:len(mine)] == mine for o in turns.values())
        if not longer and mine not in kept.values():
            kept[conv] = mine
    return kept


def check(spark, rows, part_turns):
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("place", F.lit("clash"))
    parts = conversations.render(frame).collect()
    want = expected(rows)
    found = {}
    for r in sorted(parts, key=lambda r: (r.conv_id, r.part)):
        assert 0 < r.n_turns <= part_turns
        found[r.conv_id] = found.get(r.conv_id, "") + r.text
    assert found == {c: "".join(f"<|im_start|>{a}\n{b}<|im_end|>\n" for a, b in t) for c, t in want.items()}


def made_up():
    """Made-up logs: snapshots after several turns, copies, gaps in the numbering, nulls and repeated rows."""
    rng = random.Random(4)
    rows, conv = [], 0
    for _ in range(25):
        turns = [(rng.choice(["user", "assistant", None]), rng.choice(["hi", "yes", "no", None, "é\n"]))
                 for _ in range(rng.randint(1, 9))]
        for _ in range(rng.randint(1, 4)):
            step = rng.choice([1, 10])
            rows += [(conv, k * step, *t) for k, t in enumerate(turns[:rng.randint(1, len(turns))])]
            conv += 1
    rows += rows[:10] + [(None, 0, "user", "x"), (conv, None, "user", "last"), (conv, 3, "user", "first")]
    return rows


def test_keeps_the_longest_snapshots(spark):
    check(spark, made_up(), conversations.PART_TURNS)


def test_long_conversations_in_parts(spark, monkeypatch):
    monkeypatch.setattr(conversations, "PART_TURNS", 3)
    check(spark, made_up(), 3)


def test_empty_table(spark):
    assert conversations.render(spark.createDataFrame([], SCHEMA)).count() == 0
