"""Repair the order of speakers in conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn and then pairs of a user
and an assistant turn.  Every turn is kept, given another role or deleted, and
missing turns are inserted.  This is an alignment with a small automaton whose
costs are computed by the method of the Four Russians: the costs to go from the
automaton's states, less their minimum, take only a few different values,
so the values before a block of turns can be looked up from those after it.
Blocks are processed from the end of a conversation to its start.  The edits are then
read from the front: each block is expanded backward from its right edge, and
where several edits cost the same, the alphabetically first one is taken.

Conversations of any length are spread over tasks: turns are sorted across the
table, and where a conversation goes on in the next task, the first pass
finds out what it hands over for every value that it may get.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.llm.staging import saved

# Cost of each edit, and what a turn that breaks off adds unless it is deleted.
COSTS = {"Delete": 2, "Insert": 5, "Keep": 0, "Rerole": 1}
TRUNCATED = 5
# Turns in a block, and in a task on average.
BLOCK = 4
TASK_TURNS = 50_000

# States of the automaton: nothing yet, after a system, a user and an assistant turn.
START, ACCEPTED = 0, (0, 3)
# The state that a kept turn of each role (system, user, assistant) leads to, and an inserted or changed one.
KEPT = ({0: 1, 1: 2}, {1: 2}, {2: 3}, {1: 2})
FILLED = (2, 2, 3, 2)
# Symbols of turns: 0 must be deleted, 1 + 2 * role + truncated otherwise (role 3 is any other), and the last one fills up blocks.
SYMBOLS, NOTHING = 10, 9


def options(state: int, symbol: int) -> list[tuple[str, int, int]]:
    """Edits of a turn in alphabetical order: initial, cost and next state."""
    found = [("D", COSTS["Delete"], state)]
    if symbol:
        role, truncated = divmod(symbol - 1, 2)
        if role in KEPT[state]:
            found.append(("K", COSTS["Keep"] + TRUNCATED * truncated, KEPT[state][role]))
        found.append(("R", COSTS["Rerole"] + TRUNCATED * truncated, FILLED[state]))
    return found


def with_inserts(costs: list[float]) -> list[float]:
    """Costs to go from each state if turns may be inserted first; two are enough to get anywhere."""
    for _ in range(2):
        costs = [min(c, COSTS["Insert"] + costs[FILLED[state]]) for state, c in enumerate(costs)]
    return costs


class Tables(NamedTuple):
    """What a cost vector (numbered) and a symbol or block after it lead to.

    ``step`` and ``block`` give the vector before a turn or a block, ``passes`` the
    state after a block for each state before it, ``edits`` for each vector, state and
    turn the initials of its edits and of the roles they make, and the next state, and
    ``finish`` the same for the end of a conversation.
    """

    step: np.ndarray
    block: np.ndarray
    passes: np.ndarray
    edits: list
    finish: list


@lru_cache(maxsize=1)
def tables() -> Tables:
    """All tables, from the costs of edits."""

    def traced(after: tuple, state: int, symbol: int) -> tuple[str, str, int]:
        direct = [min(c + after[to] for _, c, to in options(s, symbol)) for s in range(4)]
        costs, edits, roles = with_inserts(direct), "", ""
        while True:
            fitting = [(e, to) for e, c, to in options(state, symbol) if c + after[to] == costs[state]]
            if not (fitting and fitting[0][0] == "D") and COSTS["Insert"] + costs[FILLED[state]] == costs[state]:
                edits, state = edits + "I", FILLED[state]
                roles += "-sua"[state]
                continue
            edit, state = fitting[0]
            return edits + edit, roles + ("-" if edit == "D" else "-sua"[state]), state

    def numbered(costs: list[float]) -> int:
        vector = tuple(c - min(costs) for c in costs)
        if vector not in vectors:
            vectors.append(vector)
        return vectors.index(vector)

    vectors: list[tuple] = []
    numbered(with_inserts([0 if s in ACCEPTED else math.inf for s in range(4)]))
    step, edits = [], []
    for number, after in enumerate(vectors):  # grows until no new vector turns up
        before = [with_inserts([min(c + after[to] for _, c, to in options(s, x)) for s in range(4)]) for x in range(NOTHING)]
        step.append([*map(numbered, before), number])
        edits.append([[*(traced(after, s, x) for x in range(NOTHING)), ("", "", s)] for s in range(4)])
    step = np.array(step)
    one = np.array([[[e[2] for e in turns] for turns in states] for states in edits])
    block, passes = np.arange(len(step))[:, None], np.tile(np.arange(4), (len(step), 1))[:, :, None]
    for _ in range(BLOCK):  # put one more turn before the blocks
        after = block
        size = after.shape[1]
        block = step[after].transpose(0, 2, 1).reshape(len(step), -1)
        states = one[after].transpose(0, 2, 3, 1)  # vector, state, turn, rest of the block
        passes = passes[np.arange(len(step))[:, None, None, None], states, np.arange(size)].reshape(len(step), 4, -1)
    return Tables(step, block, passes, edits, [("", ""), ("II", "ua"), ("I", "a"), ("", "")])


def _runs(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """First turn of every conversation in a sorted table, and the end."""
    ids = pc.dictionary_encode(group["conversation"].combine_chunks(), null_encoding="encode").indices.to_numpy()
    return np.flatnonzero(np.append(True, ids[1:] != ids[:-1])), len(ids)


def _blocks(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of one conversation as rows of ``BLOCK``, filled up at the end, and the number of each block."""
    rows = np.append(symbols, np.full(-len(symbols) % BLOCK, NOTHING)).reshape(-1, BLOCK)
    return rows, rows @ SYMBOLS ** np.arange(BLOCK - 1, -1, -1)


def handed_over(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """For each cost vector after these turns: the one before them, and the state after them for each state before them."""
    own = tables()
    _, blocks = _blocks(symbols)
    after = [np.arange(len(own.step))]
    for block in blocks[::-1]:
        after.append(own.block[after[-1], block])
    states = np.tile(np.arange(4), (len(own.step), 1))
    for vectors, block in zip(after[-2::-1], blocks):
        states = own.passes[vectors[:, None], states, block]
    return after[-1].tolist(), states.ravel().tolist()


def cheapest_edits(symbols: np.ndarray, vector: int = 0, state: int = START, ends: bool = True) -> list[tuple[str, str]]:
    """Initials of the edits at each turn, and of the roles they make, ``-`` for none.

    Inserted turns come before the turn they stand with, but for those at the very end.
    ``vector`` numbers the costs after the last turn, ``state`` is that before the first one.
    """
    own = tables()
    rows, blocks = _blocks(symbols)
    after = [vector]
    for block in blocks[::-1].tolist():
        after.append(own.block[after[-1], block])
    found = []
    for vector, turns in zip(after[-2::-1], rows.tolist()):
        inner = [vector]
        for symbol in turns[:0:-1]:
            inner.append(own.step[inner[-1], symbol])
        for vector, symbol in zip(inner[::-1], turns):
            edits, roles, state = own.edits[vector][state][symbol]
            found.append((edits, roles))
    found = found[: len(symbols)]
    if ends:
        found[-1] = tuple(map("".join, zip(found[-1], own.finish[state])))
    return found


def _edges(group: pa.Table) -> pa.Table:
    """What the first and the last conversation of a task hand over, and the values next to the border."""
    starts, size = _runs(group)
    symbols = group["symbol"].to_numpy()
    first, last = handed_over(symbols[: starts[1] if len(starts) > 1 else size]), handed_over(symbols[starts[-1] :])
    value = {
        "task": group["task"][0].as_py(), "single": len(starts) == 1, "first_id": group["conversation"][0].as_py(),
        "last_id": group["conversation"][-1].as_py(), "last_turn": group["turn"][-1].as_py(), "last_role": group["role"][-1].as_py(),
        "vectors": first[0], "states": last[1],
    }
    kinds = {"task": pa.int64(), "single": pa.bool_(), "last_turn": pa.int64(), "last_role": pa.int32()}
    kinds |= dict.fromkeys(["vectors", "states"], pa.list_(pa.int32())) | dict.fromkeys(["first_id", "last_id"], group.schema.field("conversation").type)
    return pa.Table.from_pylist([value], pa.schema([(name, kinds[name]) for name in value]))


class Border(NamedTuple):
    """What a task gets from its neighbours: cost vector and whether its last conversation ends; state, turn and role before its first."""

    vector: int = 0
    ends: bool = True
    state: int = START
    goes_on: bool = False
    turn: int | None = None
    role: int | None = None


def _borders(edges: list) -> dict[int, Border]:
    """The values at the borders of all tasks, from the last one back and then from the first one on."""
    found = {}
    for task, following in zip(edges[::-1], [None, *edges[:0:-1]]):
        border = Border()
        if following and following.first_id == task.last_id:
            after = found[following.task].vector if following.single else 0
            border = Border(vector=following.vectors[after], ends=False)
        found[task.task] = border
    for task, before in zip(edges[1:], edges):
        if before.last_id == task.first_id:
            left = found[before.task]
            state = before.states[4 * left.vector + (left.state if before.single else START)]
            found[task.task] = found[task.task]._replace(
                state=state, goes_on=True, turn=before.last_turn, role=before.last_role
            )
    return found


def _edited(borders: dict[int, Border]) -> Callable[[pa.Table], pa.Table]:
    def run(group: pa.Table) -> pa.Table:
        border = borders[group["task"][0].as_py()]
        starts, size = _runs(group)
        symbols, roles = group["symbol"].to_numpy(), group["role"].to_numpy()
        edits = []
        for start, end in zip(starts, [*starts[1:], size]):
            state = border.state if start == 0 else START
            vector, ends = (border.vector, border.ends) if end == size else (0, True)
            edits += cheapest_edits(symbols[start:end], vector, state, ends)
        first = np.zeros(size, bool)
        first[starts] = True
        first[0] = not border.goes_on
        before = np.append(-1 if border.role is None else border.role, roles[:-1])
        follows = ((before == 0) & (roles == 1)) | ((before == 1) & (roles == 2)) | ((before == 2) & (roles == 1))
        turns = group["turn"].combine_chunks()
        known = turns.is_valid().to_numpy(zero_copy_only=False)
        numbers = turns.fill_null(0).to_numpy()
        same = np.append(border.turn == numbers[0], (numbers[1:] == numbers[:-1]) & known[:-1])
        columns = {
            "row": group["row"], "edits": [e for e, _ in edits], "roles": [r for _, r in edits],
            "illegal": ~first & ~follows, "new_turn": known & (first | ~same),
        }
        return pa.table(columns)

    return run


def repair_conversations(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The cheapest edits that give every conversation a sound order of speakers.

    Returns a row for each turn, deleted ones too, and each inserted one: ``conv_id``,
    ``place`` (sorts the turns of a conversation), ``turn``, ``edit`` (Keep, Rerole,
    Delete or Insert), ``role`` and ``text`` as repaired, ``fault`` (blank, duplicate or truncated,
    the first that applies), ``illegal`` (the speaker may not follow the one before)
    and ``new_turn`` (no earlier row has this turn's number).  These are NULL for inserted turns.

    Turns are sorted by their number, NULL first, then by role and text.  Blank turns and repeated ones
    (role and text seen earlier in the conversation) are deleted.  A turn is
    truncated if its last visible character isn't one of ``.!?``.  NULL roles
    and texts count as empty; turns without a conversation are one conversation.  Other columns are left out.
    An empty table gives an empty result.
    """
    filled = lambda column: F.coalesce(F.col(column), F.lit(""))
    given = turns.select(
        F.col(conv_id).alias("conversation"), F.col(turn).cast("long").alias("turn"), filled(role).alias("role"), filled(text).alias("text")
    )
    order = ["conversation", "turn", "role"]
    tasks = max(1, -(-given.count() // TASK_TURNS))
    sorted_turns = saved(
        given.repartitionByRange(tasks, *order, F.left("text", F.lit(40)))
        .sortWithinPartitions(*order, "text")
        .withColumn("row", F.monotonically_increasing_id()),
        "sorted-turns",
    )
    same = ["conversation", "role", F.sha2("text", 256)]
    first = sorted_turns.groupBy(*same).agg(F.min("row").alias("first")).select("first")
    visible = F.rtrim("text", F.lit(" \t\n\x0b\f\r"))
    fault = (
        F.when(visible == "", "blank").when(F.col("first").isNull(), "duplicate").when(~F.right(visible, F.lit(1)).isin(*".!?"), "truncated")
    )
    initial = F.left("role", F.lit(1))
    number = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), 0).otherwise(1 + 2 * F.col("role") + F.coalesce(F.col("fault") == "truncated", F.lit(False)).cast("int"))
    marked = saved(
        sorted_turns.join(first, F.col("row") == F.col("first"), "left")
        .select("conversation", "turn", number.alias("role"), fault.alias("fault"), "row", F.shiftright("row", 33).alias("task"))
        .withColumn("symbol", symbol),
        "marked-turns",
    )
    by_task = marked.repartition(tasks, "task").groupBy("task")
    id_type = given.schema["conversation"].dataType.simpleString()
    edges = by_task.applyInArrow(
        lambda group: _edges(group.sort_by("row")),
        f"task long, single boolean, first_id {id_type}, last_id {id_type}, last_turn long, last_role int, vectors array<int>, states array<int>",
    )
    edited = _edited(_borders(edges.orderBy("task").collect()))
    edits = by_task.applyInArrow(
        lambda group: edited(group.sort_by("row")), "row long, edits string, roles string, illegal boolean, new_turn boolean"
    )
    at = lambda column: F.substring(F.col(column), F.col("step") + 1, F.lit(1))
    edit, made, own = at("edits"), at("roles"), F.col("edit") != "Insert"
    return (
        sorted_turns.join(edits, "row")
        .join(marked.select("row", "fault"), "row")
        .select("*", F.explode(F.sequence(F.lit(0), F.length("edits") - 1)).alias("step"))
        .withColumn("edit", F.element_at(F.create_map(*[F.lit(x) for name in COSTS for x in (name[0], name)]), edit))
        .select(
            F.col("conversation").alias("conv_id"),
            (F.col("row") * 8 + F.col("step")).alias("place"),
            F.when(own, F.col("turn")).alias("turn"),
            "edit",
            F.when(F.col("edit").isin("Keep", "Delete"), F.col("role")).when(made == "u", "user").otherwise("assistant").alias("role"),
            F.when(own, F.col("text")).otherwise("").alias("text"),
            *[F.when(own, F.col(c)).alias(c) for c in ("fault", "illegal", "new_turn")],
        )
    )


def edit_cost(edit: Column, fault: Column) -> Column:
    """Cost of an edit of a turn with a fault."""
    cost = F.element_at(F.create_map(*[F.lit(x) for item in COSTS.items() for x in item]), edit)
    return cost + F.when((edit != "Delete") & (fault == "truncated"), TRUNCATED).otherwise(0)


def repair_report(repaired: DataFrame) -> DataFrame:
    """What was wrong with each conversation, what its repair costs, and a digest of the repaired turns.

    Returns ``conv_id, gaps`` (numbers missing between its first and last
    turn), ``blank, duplicate, truncated, illegal, cost, audit`` (initials of all
    edits in order) and ``repaired_sha256`` (of its lines ``role:text``).
    """
    line = F.when(F.col("edit") != "Delete", F.concat_ws(":", "role", "text"))
    turns = F.array_sort(F.collect_list(F.struct("place", F.left("edit", F.lit(1)).alias("initial"), line.alias("line"))))
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")
    return (
        repaired.groupBy("conv_id")
        .agg(
            F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
            *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
            F.count_if("illegal").alias("illegal"),
            F.sum(edit_cost(F.col("edit"), F.col("fault"))).cast("long").alias("cost"),
            turns.alias("turns"),
        )
        .withColumn("audit", F.array_join("turns.initial", ""))
        .withColumn("repaired_sha256", F.sha2(F.array_join("turns.line", "\n"), 256))
        .drop("turns")
    )
