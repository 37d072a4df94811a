"""Conversation repair compared with a plain search over all edits."""

import hashlib
import random
from collections import defaultdict
from functools import lru_cache

import pytest

from callscope.llm import conversation_repair as repair

BLANKS = " \t\n\x0b\f\r"
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest(turns):
    """Cost and initials of the cheapest edits of ``(role initial, fault)``, by trying every edit everywhere."""

    @lru_cache(None)
    def best(i, state, inserts):
        made = "a" if state == "u" else "u"
        found = [(0, "")] if i == len(turns) and state in ("", "a") else []
        if inserts < 2:
            cost, edits = best(i, made, inserts + 1)
            found.append((cost + 5, "I" + edits))
        if i < len(turns):
            role, fault = turns[i]
            cost, edits = best(i + 1, state, 0)
            found.append((cost + 2, "D" + edits))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                for edit, price, to in [("K", 0, NEXT.get((state, role))), ("R", 1, made)]:
                    if to:
                        cost, edits = best(i + 1, to, 0)
                        found.append((cost + price + extra, edit + edits))
        return min(found, default=(10**9, ""))

    return best(0, "", 0)


def plain_report(turns):
    """The report on one conversation's ``(turn, role, text)``."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    seen, faults = set(), []
    for _, role, text in turns:
        visible = text.rstrip(BLANKS)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None)
        seen.add((role, text))
    numbers = {t for t, _, _ in turns if t is not None}
    initials = [r[:1] for _, r, _ in turns]
    cost, audit = cheapest(tuple(zip(initials, faults)))
    lines, left, last = [], iter(turns), ""
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)[1:]
        if edit != "D":
            role = role if edit == "K" else "assistant" if last == "u" else "user"
            last = role[0]
            lines.append(f"{role}:{text}")
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


@pytest.mark.parametrize("task_turns", [50_000, 30, 3])
def test_repair_matches_a_plain_search(spark, monkeypatch, task_turns):
    monkeypatch.setattr(repair, "TASK_TURNS", task_turns)
    draw = random.Random(task_turns)
    # Turns made up for the test: roles in any order, blank, repeated and broken-off texts.
    texts = ["Yes.", "No!", "and then", "", " \n", "Why? \t", "Well,  ", "ok.", "so.", "x "]
    rows = []
    for conv in [None, *range(60)]:
        for i in range(70 if conv == 7 else draw.randint(1, 12)):
            role = draw.choice(["system", "user", "assistant", "user", "assistant", "tool", None])
            text = draw.choice([*texts, None, f"text {i}.", f"text {i}.", f"text {i}."])
            rows.append((conv, draw.choice([None, i, i, i, i + 3]), role, text, "x"))
    given = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        given[conv].append((turn, role or "", text or ""))
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, edits string")
    got = {r.conv_id: tuple(r)[1:] for r in repair.repair_report(repair.repair_conversations(table)).collect()}
    assert got == {conv: plain_report(turns) for conv, turns in given.items()}


def test_repair_of_one_conversation_and_of_none(spark):
    # A made-up conversation: the second question has no answer, the third answer came twice.
    turns = ["user:Hello.", "assistant:Hi.", "user:One more.", "user:Another.", "assistant:Yes.", "assistant:Yes."]
    rows = [("a", i, *t.split(":")) for i, t in enumerate(turns)]
    repaired = repair.repair_conversations(spark.createDataFrame(rows, "conv_id string, turn int, role string, text string"))
    got = [(r.edit, r.role, r.text, r.fault) for r in repaired.orderBy("place").collect()]
    assert got == [
        ("Keep", "user", "Hello.", None), ("Keep", "assistant", "Hi.", None), ("Delete", "user", "One more.", None),
        ("Keep", "user", "Another.", None), ("Keep", "assistant", "Yes.", None), ("Delete", "assistant", "Yes.", "duplicate"),
    ]
    assert repair.repair_report(repair.repair_conversations(spark.createDataFrame(rows, repaired.select("conv_id", "turn", "role", "text").schema).limit(0))).count() == 0
