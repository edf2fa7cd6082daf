"""Conversation repair against trying all edits, on short chats made up here."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

from genrecast.llm import conversations
from genrecast.llm.conversations import FOLLOWS, ROLES


def exhaustive(roles: str, marks: str) -> tuple[int, str]:
    """Cost and audit by plain recursion over the rows that are left."""

    @lru_cache(None)
    def best(row: int, last: str, inserts: int) -> tuple[float, str]:
        ways = [(0, "")] if row == len(roles) and last in ("", "a") else []
        # More than three inserts in a row never pay off.
        options = [(3, "I", (row, role, inserts + 1)) for role in FOLLOWS[last] if role != "s" and inserts < 3]
        if row < len(roles):
            options.append((4, "D", (row + 1, last, 0)))
            extra = 3 if marks[row] == "t" else 0
            for role in FOLLOWS[last] if marks[row] in "-t" else "":
                if role == roles[row]:
                    options.append((extra, "K", (row + 1, role, 0)))
                elif role != "s":
                    options.append((3 + extra, "R", (row + 1, role, 0)))
        for cost, edit, to in options:
            more, audit = best(*to)
            ways.append((cost + more, edit + audit))
        return min(ways, default=(float("inf"), ""))

    # From the end, so that long conversations need no deep recursion.
    for row in range(len(roles), 0, -1):
        for last in FOLLOWS:
            best(row, last, 0)
    return best(0, "", 0)


def test_search_finds_the_cheapest_edits_with_the_least_audit():
    draw = random.Random(2)
    for _ in range(1500):
        size = draw.randint(0, 9)
        roles, marks = "".join(draw.choices("suuaa?", k=size)), "".join(draw.choices("---tbd", k=size))
        assert conversations.cheapest(roles, marks, "", ("", "a")) == exhaustive(roles, marks)


def summary(rows: list[tuple]) -> tuple:
    """The report on one conversation, worked out in Python."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    marks, seen = "", set()
    for _, role, text in rows:
        last = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)[-1:]
        marks += "b" if not last else "d" if (role, text) in seen else "-" if last in ".!?" else "t"
        seen.add((role, text))
    roles = "".join(r[1][:1] if r[1][:1] in ROLES else "?" for r in rows)
    cost, audit = exhaustive(roles, marks)
    lines, last, at = [], "", 0
    for edit in audit:
        if edit != "D":
            last = roles[at] if edit == "K" else FOLLOWS[last].strip("s")
            role = rows[at][1] if edit == "K" else ROLES[last]
            lines.append(f"{role}:{'' if edit == 'I' else rows[at][2]}")
        at += edit != "I"
    turns = {r[0] for r in rows} - {None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    return (gaps, *map(marks.count, "bdt"), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_report_on_odd_and_long_conversations(spark):
    draw = random.Random(4)
    chats = {None: 6, 1: 1, 2: 40, 3: 900} | {i: draw.randint(2, 8) for i in range(10, 40)}
    rows = []
    for chat, size in chats.items():
        for turn in range(size):
            text = draw.choice([f"Made up {turn}.", f"Made up {turn}", "Yes.", "", " \n", None, f"Ä{turn}? ", "漢!"])
            row = (chat, draw.choice([turn, turn, turn, None, turn + 1]), draw.choice(["user", "assistant", "system", None, "tool"]), text, "x", 1)
            rows += [row] * draw.choice([1, 1, 1, 2])
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string, place int").repartition(5)
    found = {r[0]: tuple(r[1:]) for r in conversations.report(frame).collect()}
    assert found == {chat: summary([r[1:4] for r in rows if r[0] == chat]) for chat in chats}
    messages = conversations.repair(frame).where("conv_id = 3").orderBy("segment", "place").collect()
    text = "\n".join(f"{m['role']}:{m['text']}" for m in messages)
    assert hashlib.sha256(text.encode()).hexdigest() == found[3][-1]
    assert conversations.report(frame.limit(0)).count() == 0
