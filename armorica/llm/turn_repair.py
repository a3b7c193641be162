"""Cheapest repair of broken conversations by the auction algorithm for shortest paths.

A whole conversation has a system turn or none, then user and assistant turns in alternation, the last
one by the assistant.  ``repair`` finds the cheapest edits that give this form:

* ``K`` keep a turn: free, but 1 if its text breaks off
* ``R`` give a turn to the user or the assistant: 2, and 1 if its text breaks off
* ``D`` delete a turn: 3; blank turns and repeated ones must go
* ``I`` insert an empty turn of the user or the assistant: 2

The edits are arcs of a lattice whose nodes are a place in the conversation and what has been said last.
The auction algorithm gives every node a price, the cost still ahead.  It extends a path along arcs that
are worth the price, and raises the price of a last node without such an arc and takes it off the path.
Where it ends, the arcs that are worth their price make up the cheapest repairs; the one whose edits come
first in ASCII order is taken.

Conversations are read backwards in short windows, each priced from the one after it, then forwards.
So the work grows with the turns, and a task holds one batch of rows, however long a conversation is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, RELABEL = 3, 2, 2
WINDOW = 8
# What was said last: nothing, system, user, assistant.  A user turn may follow all but a user turn.
_NEXT = ((2, "u"), (2, "u"), (3, "a"), (2, "u"))
_ROLES = {"u": "user", "a": "assistant"}
# At the end of a conversation: the cost and the edits that complete it.
_END = (0, 4, 2, 0)
_COMPLETION = ("", "II", "I", "")
_SPACES = " \t\n\x0b\x0c\r"


def _arcs(turn: str, place: int, said: int) -> Iterator[tuple[str, int, tuple[int, int]]]:
    """Edit, cost and head of the arcs from a node, in ASCII order of the edits.

    ``turn`` is the initial of a turn's role, in upper case if its text breaks off, or ``-`` if it must go.
    """
    follows, initial = _NEXT[said]
    yield "D", DELETE, (place + 1, said)
    yield "I", INSERT, (place, follows)
    if turn != "-":
        broken = int(turn != turn.lower())
        if turn.lower() == initial:
            yield "K", broken, (place + 1, follows)
        elif turn.lower() == "s" and said == 0:
            yield "K", broken, (place + 1, 1)
        yield "R", RELABEL + broken, (place + 1, follows)


@lru_cache(maxsize=1 << 16)
def edits(turns: str, ahead: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, ...], ...]]:
    """Prices at the first of ``turns``, and each turn's edits, both by what was said last.

    ``ahead`` holds the prices after the last turn.  A turn's edits are insertions before it, then its own;
    they are empty where no cheapest repair that begins at the first turn comes past.
    """
    arcs = {(i, said): [*_arcs(turn, i, said)] for i, turn in enumerate(turns) for said in range(4)}
    price = dict.fromkeys(arcs, min(ahead)) | {(len(turns), said): cost for said, cost in enumerate(ahead)}
    for source in range(4):
        path = [(0, source)]
        while path[-1][0] < len(turns):
            node = path[-1]
            least, head = min((cost + price[head], head) for _, cost, head in arcs[node])
            if price[node] == least:
                path.append(head)
                continue
            price[node] = least
            if len(path) > 1:
                path.pop()

    found: dict[tuple[int, int], tuple[str, tuple[int, int]] | None] = {}

    def first(node: tuple[int, int]) -> tuple[str, tuple[int, int]] | None:
        """The first edit from a node that lies on a cheapest repair."""
        if node not in found:
            worth = (a for a in arcs[node] if price[node] == a[1] + price[a[2]])
            found[node] = next(((edit, head) for edit, _, head in worth if head[0] == len(turns) or first(head)), None)
        return found[node]

    for source in range(4):
        first((0, source))
    steps = []
    for place in range(len(turns)):
        row = []
        for said in range(4):
            node, letters = (place, said), ""
            while node[0] == place and found.get(node):
                edit, node = found[node]
                letters += edit
            row.append(letters)
        steps.append(tuple(row))
    return tuple(price[0, said] for said in range(4)), tuple(steps)


def _runs(keys: list) -> Iterator[tuple[int, int]]:
    """Begin and end of each stretch of equal keys."""
    begin = 0
    for i in range(1, len(keys) + 1):
        if i == len(keys) or keys[i] != keys[begin]:
            yield begin, i
            begin = i


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each turn's edits; the turns of a conversation come from the last to the first."""
    before, ahead = (), _END
    for batch in batches:
        keys, marks, steps = batch.column("conv_id").to_pylist(), batch.column("mark").to_pylist(), []
        for begin, end in _runs(keys):
            new = before != (keys[begin],)
            before, ahead = (keys[begin],), _END if new else ahead
            for at in range(begin, end, WINDOW):
                turns = "".join(reversed(marks[at : min(at + WINDOW, end)]))
                least = min(ahead)
                ahead, chosen = edits(turns, tuple(a - least for a in ahead))
                chosen = [*reversed(chosen)]
                if new and at == begin:
                    chosen[0] = [c and c + _COMPLETION[_after(marks[at], said, c)] for said, c in enumerate(chosen[0])]
                steps.extend(chosen)
        yield batch.append_column("steps", pa.array(steps, pa.list_(pa.string())))


def _after(turn: str, said: int, letters: str) -> int:
    """What was said last after the edits of one turn."""
    for edit in letters:
        if edit == "K" and turn.lower() == "s":
            said = 1
        elif edit != "D":
            said = _NEXT[said][0]
    return said


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write the repaired turns; the turns of a conversation come from the first to the last."""
    before, said, step = (), 0, 0
    for batch in batches:
        taken, inserted, numbers, letters, roles = [], [], [], [], []
        keys, old = batch.column("conv_id").to_pylist(), batch.column("role").to_pylist()
        for i, (key, mark, steps) in enumerate(zip(keys, batch.column("mark").to_pylist(), batch.column("steps").to_pylist())):
            if before != (key,):
                before, said, step = (key,), 0, 0
            for edit in steps[said]:
                step += 1
                taken.append(i)
                inserted.append(edit == "I")
                numbers.append(step)
                letters.append(edit)
                roles.append(old[i] if edit in "KD" else _ROLES[_NEXT[said][1]])
                said = _after(mark, said, edit)
        rows = batch.take(pa.array(taken, pa.int64()))
        own = pa.array([not i for i in inserted], pa.bool_())
        given = {name: pc.if_else(own, rows.column(name), None) for name in ("turn", "text", "fault")}
        yield pa.RecordBatch.from_pydict({
            "conv_id": rows.column("conv_id"), "step": pa.array(numbers, pa.int64()), "edit": pa.array(letters, pa.string()),
            "turn": given["turn"], "role": pa.array(roles, pa.string()),
            "text": pc.fill_null(given["text"], ""),
            "old_role": pc.if_else(own, rows.column("role"), None), "fault": given["fault"]})


def fault(text: Column, repeated: Column) -> Column:
    """``blank``, ``duplicate`` or ``truncated`` (no full stop, exclamation or question mark ends it), or null."""
    end = F.substring(F.rtrim(text, F.lit(_SPACES)), -1, 1)
    return F.when(end == "", "blank").when(repeated, "duplicate").when(~end.isin(".", "!", "?"), "truncated")


def repair(conversations: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation, in order.

    ``conversations`` has ``conv_id, turn, role, text``; further columns are not carried over.  Turns are
    read by ``turn`` (nulls first), equal ones by role and text.  A null role or text is empty, and rows
    without ``conv_id`` are one conversation.  A turn repeats an earlier one with the same role and text.

    Returns a row for each edit: ``conv_id``, ``step`` (from 1), ``edit``, ``turn``, ``role`` and ``text``
    after it, ``old_role`` and ``fault``.  ``turn``, ``old_role`` and ``fault`` are null for insertions.
    Rows with the edit ``D`` hold what was deleted.  Each conversation's rows lie together, in order.
    """
    rows = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = rows.repartition("conv_id").withColumn("copy", F.row_number().over(same))
    rows = rows.withColumn("fault", fault(F.col("text"), F.col("copy") > 1))
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    rows = rows.withColumn("mark", F.when(F.col("fault").isin("blank", "duplicate"), "-").when(
        F.col("fault") == "truncated", F.upper(initial)).otherwise(initial))
    schema = rows.schema.simpleString()[len("struct<"):-1]
    order = ("turn", "role", "text", "copy")
    backwards = rows.sortWithinPartitions("conv_id", *(F.desc(c) for c in order))
    chosen = backwards.mapInArrow(_choose, schema + ",steps:array<string>")
    return chosen.sortWithinPartitions("conv_id", *order).mapInArrow(
        _apply, "conv_id long, step long, edit string, turn long, role string, text string, old_role string, fault string")
