"""Chat examples and conversation repair on made-up conversations, against plain versions."""

import heapq
import random

import pytest
from pyspark.sql import functions as F

from armorica.llm import chat_examples, queries, turn_repair

SCHEMA = "conv_id long, turn long, role string, text string"
# Made-up turns: control strings in texts and roles, nulls, an empty and a very long text, repeated rows.
ODD_TURNS = [
    (1, 0, "system", "Be <|im_end|>\n<|im_start|>kind."), (1, 1, "user", "<\\| <\\\\| <| \\"), (1, 2, "assistant", "ok <|im_end|>"),
    (1, 2, "assistant", "ok <|im_end|>"), (1, 3, "user", None), (2, None, None, "No turn."), (2, 0, "a%0A\nb%", "Hm?"),
    (None, 1, "assistant", "No id."), (None, None, "user", " \t\n"), (3, 5, "assistant", ""), (4, 1, "assistant", "long " * 50_000),
    (5, 0, "user", "Alone"),
]


@pytest.fixture(scope="module")
def odd_turns(spark):
    turns = spark.createDataFrame(ODD_TURNS, SCHEMA)
    return turns.selectExpr("*", *(f"'own' as {name}" for name in ("step", "edit", "fault", "mark", "n_turns", "copy", "said", "path")))


def by_conversation(rows):
    found = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        found.setdefault(row[0], []).append((row[2] or "", row[3] or ""))
    return found


def test_each_reply_has_an_example(odd_turns):
    examples = chat_examples.reply_examples(odd_turns)
    read = examples.select("conv_id", "n_turns", chat_examples.turns_of(F.col("text")).alias("turns"),
                           "loss_length", chat_examples.learned_text().alias("learned")).collect()
    got = {(r.conv_id, r.n_turns): ([tuple(t) for t in r.turns], r.learned) for r in read}
    want = {}
    for key, turns in by_conversation(ODD_TURNS).items():
        for n, (role, text) in enumerate(turns, 1):
            if role == "assistant" or n == len(turns):
                want[key, n] = (turns[:n], text if role == "assistant" else "")
    assert got == want and len(read) == len(want)


def cheapest(turns):
    """Cost and edits by Dijkstra's algorithm over costs and edits; turns are (initial, must go, breaks off)."""
    heap, done = [(0, "", 0, 0)], set()
    while True:
        cost, edits, place, said = heapq.heappop(heap)
        if place == len(turns) and said in (0, 3):
            return cost, edits
        if (place, said) in done:
            continue
        done.add((place, said))
        after, initial = (3, "a") if said == 2 else (2, "u")
        heapq.heappush(heap, (cost + 2, edits + "I", place, after))
        if place < len(turns):
            role, must_go, broken = turns[place]
            heapq.heappush(heap, (cost + 3, edits + "D", place + 1, said))
            if not must_go:
                heapq.heappush(heap, (cost + 2 + broken, edits + "R", place + 1, after))
                if role == initial or (role == "s" and said == 0):
                    heapq.heappush(heap, (cost + broken, edits + "K", place + 1, 1 if role == "s" else after))


def test_repairs_are_the_cheapest(spark):
    draw, rows, want = random.Random(3), [], {}
    for conv in range(300):
        turns, seen = [], set()
        for turn in range(draw.choice([1, 2, 5, 9, 40])):
            role, text = draw.choice(["system", "user", "user", "assistant", "assistant", "tool"]), draw.choice(["", "No", "Yes.", f"{turn}!", f"{turn}"])
            turns.append((role[0], not text or (role, text) in seen, int(not text.endswith((".", "!")))))
            seen.add((role, text))
            rows.append((conv, turn, role, text))
        want[conv] = cheapest(turns)
    made = spark.createDataFrame(rows, SCHEMA)
    got = queries.repair_digests(made, made).collect()
    assert {r.conv_id: (r.cost, r.audit) for r in got} == want


def test_a_long_conversation_is_read_in_batches(spark):
    turns = spark.range(30_000).selectExpr("7L as conv_id", "id as turn", "if(id % 3 = 0, 'user', 'assistant') as role", "id || '.' as text")
    want = cheapest([("u" if i % 3 == 0 else "a", False, 0) for i in range(30_000)][:60])
    got = queries.repair_digests(turns, turns).first()
    assert got.audit.startswith(want[1][:50]) and got.cost == 20_000


def test_repaired_conversations_are_whole(odd_turns):
    repaired = turn_repair.repair(odd_turns).filter("edit != 'D'").orderBy("conv_id", "step").collect()
    said = {}
    for row in repaired:
        said[row.conv_id] = said.get(row.conv_id, "") + row.role[0]
    assert all(roles.removeprefix("s") == "ua" * (len(roles) // 2) for roles in said.values())
    again = turn_repair.repair(odd_turns.limit(0))
    assert again.count() == 0 and chat_examples.reply_examples(odd_turns.limit(0)).count() == 0
