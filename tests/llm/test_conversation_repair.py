"""Conversation repair against all possible edits, on chat turns made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from factloom.llm import conversation_repair

WHOLE = re.compile(r"(s?(ua)+)?\Z")


def all_repairs(messages: str) -> tuple[int, str]:
    """The cheapest of all edits with up to two insertions."""
    pairs, found = [messages[i:i + 2] for i in range(0, len(messages), 2)], []

    def go(i: int, roles: str, edits: str, cost: int, inserted: int) -> None:
        if i == len(pairs) and WHOLE.match(roles):
            found.append((cost, edits))
        if inserted < 2:
            for role in "ua":
                go(i, roles + role, edits + "I", cost + 5, inserted + 1)
        if i < len(pairs):
            role, fault = pairs[i]
            go(i + 1, roles, edits + "D", cost + 2, inserted)
            if fault not in "bd":
                kept = cost + (5 if fault == "t" else 0)
                go(i + 1, roles + role, edits + "K", kept, inserted)
                for new in "ua":
                    go(i + 1, roles + new, edits + "R", kept + 1, inserted)

    go(0, "", "", 0, 0)
    return min(found)


@pytest.mark.parametrize("block", [2, 1024])
def test_edits_are_the_cheapest_and_first(monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK", block)
    conversation_repair.cheapest_edits.cache_clear()
    rng = random.Random(2)
    for _ in range(150):
        messages = "".join(rng.choice("suuaax") + rng.choice("----bdt") for _ in range(rng.randint(0, 5)))
        assert conversation_repair.cheapest_edits(messages) == all_repairs(messages)
    conversation_repair.cheapest_edits.cache_clear()


def test_repaired_conversations(spark):
    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    rows = [(1, 0, "system", "Hi."), (1, 1, "user", "A?"), (1, 2, "assistant", "B."), (1, 2, "assistant", "B."),
            (2, 0, "user", "C?"), (2, 5, "user", "D."), (3, 0, "user", " \n"), (4, None, None, None), (4, 7, "user", "cut"),
            (None, 0, "user", "E?"), (None, 1, "assistant", "F! ")]
    messages = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, n int")
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,), (9,)], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in conversation_repair.repair_conversations(messages, ids).collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, edits, digest
    assert got == {
        1: (0, 0, 1, 0, 1, 2, "KKKD", digest("system:Hi.", "user:A?", "assistant:B.")),
        2: (4, 0, 0, 0, 1, 1, "KR", digest("user:C?", "assistant:D.")),
        3: (0, 1, 0, 0, 0, 2, "D", digest("")), 4: (0, 1, 0, 1, 1, 4, "DD", digest("")),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:E?", "assistant:F! ")), 9: (0, 0, 0, 0, 0, 0, "", digest(""))}
    assert conversation_repair.repair_conversations(messages.where("false")).count() == 0


def test_a_long_conversation(spark):
    rows = spark.range(30_000).selectExpr("7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role",
                                          "concat(id, '.') as text")
    got = conversation_repair.repair_conversations(rows).first()
    assert (got.cost, got.illegal, got.audit) == (0, 0, "K" * 30_000)
    lines = (f"{('user', 'assistant')[i % 2]}:{i}." for i in range(30_000))
    assert got.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
