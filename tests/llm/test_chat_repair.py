"""Conversation repair against a search over all lists of edits."""

import hashlib
import heapq

import numpy as np
import pytest

from salesmart.llm import chat_repair

DUE = {"": "user", "system": "user", "user": "assistant", "assistant": "user"}


def cheapest(messages):
    """Least cost and first audit of (must go, role, truncated) messages: the shortest path, ties by text."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, i, last = heapq.heappop(heap)
        if i == len(messages) and last in ("", "assistant"):
            return cost, audit
        if (i, last) in seen:
            continue
        seen.add((i, last))
        heapq.heappush(heap, (cost + 2, audit + "I", i, DUE[last]))
        if i < len(messages):
            gone, role, truncated = messages[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, last))
            if not gone:
                heapq.heappush(heap, (cost + 2 + truncated, audit + "R", i + 1, DUE[last]))
                if role == DUE[last] or (role == "system" and not last):
                    heapq.heappush(heap, (cost + truncated, audit + "K", i + 1, role))


@pytest.mark.parametrize("length", [1, 3, 4])
def test_repairs_are_the_cheapest_and_first(length):
    tables, rng = chat_repair.BlockTables(length), np.random.default_rng(length)
    for _ in range(1500):
        messages = [(bool(rng.random() < .2), str(rng.choice(["system", "user", "assistant", "tool"])), int(rng.random() < .3))
                    for _ in range(rng.integers(0, 14))]
        symbols = bytes(0 if gone else 1 + 2 * chat_repair.INITIALS.get(role[0], 0) + truncated for gone, role, truncated in messages)
        assert tables.repair(symbols) == cheapest(messages)


def test_faults_and_repaired_conversations(spark):
    """Chat turns made up for the test."""
    turns = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"),  # sound
        (2, 3, "user", "One"), (2, 0, "user", "Two."), (2, 3, "user", "One"), (2, 7, "assistant", " \n"),
        (3, None, None, None), (3, None, "user", "When?"), (3, 5, "user", "When?"),
        (None, 0, "assistant", "So. \n"),
    ]
    rows = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn long, role string, text string, cost int")
    known = spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    found = {r["conv_id"]: tuple(r)[1:] for r in chat_repair.repair_report(rows, known).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Hello.", "assistant:Hi!")),
        2: (5, 1, 1, 1, 2, 9, "KRDD", digest("user:Two.", "assistant:One")),
        3: (0, 1, 1, 0, 2, 8, "DKDI", digest("user:When?", "assistant:")),
        None: (0, 0, 0, 0, 0, 2, "IK", digest("user:", "assistant:So. \n")),
        9: (0, 0, 0, 0, 0, 0, "", digest()),
    }
    repaired = chat_repair.repair_turns(rows).where("conv_id is null").orderBy("place").collect()
    assert [tuple(r) for r in repaired] == [(None, 1, "insert", "user", ""), (None, 2, "keep", "assistant", "So. \n")]
    assert chat_repair.repair_report(rows.where("false")).collect() == []


def test_a_long_conversation_keeps_its_order(spark):
    """One conversation over many batches, made up for the test."""
    rows = spark.range(30_000).selectExpr(
        "7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('t', id, '.') as text")
    report = chat_repair.repair_report(rows.repartition(7)).first()
    lines = "\n".join(f"{'assistant' if i % 2 else 'user'}:t{i}." for i in range(30_000))
    assert tuple(report) == (7, 0, 0, 0, 0, 0, 0, "K" * 30_000, hashlib.sha256(lines.encode()).hexdigest())
