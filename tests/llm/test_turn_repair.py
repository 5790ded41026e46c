"""Repairs of conversations against a search through all edits."""

import hashlib
import random
from functools import lru_cache

from pagetables.llm import turn_repair

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """Cost and audit of the best repair, by trying every edit at every turn in every state."""
    @lru_cache(None)
    def best(i, state, inserted):
        options = [(0, "")] if i == len(turns) and state in ("", "a") else []
        due = NEXT[state][-1]
        if i < len(turns):
            turn = turns[i]
            def then(edit, cost, state):
                more, audit = best(i + 1, state, 0)
                options.append((cost + more, edit + audit))
            then("D", 3, state)
            if turn != "x":
                extra = turn.isupper()
                if turn.lower() in NEXT[state]:
                    then("K", extra, turn.lower())
                then("R", 2 + extra, due)
        if inserted < 3:
            more, audit = best(i, due, inserted + 1)
            options.append((2 + more, "I" + audit))
        return min(options, default=(10**9, ""))
    return best(0, "", 0)


def test_repairs_are_the_cheapest_and_least_of_all(monkeypatch):
    random.seed(5)
    cases = ["", "s", "x", "S", "ss", "sss", "aaaa", "uuuuuuu", "asasas"] + [
        "".join(random.choices("suaxSUAoO", [2, 6, 6, 2, 1, 1, 1, 1, 1], k=random.randint(1, 14))) for _ in range(1500)]
    for turns in cases:
        assert turn_repair.best_repair([turns] if turns else []) == cheapest(turns), turns
        for size in (1, 3):
            assert turn_repair.best_repair(turns[i:i + size] for i in range(0, len(turns), size)) == cheapest(turns), (turns, size)


def test_conversations_are_counted_and_repaired(spark):
    # Chat turns made up for this test.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),
        (2, 3, "user", "Hi."), (2, 3, "user", "Hi."), (2, 5, "user", "cut"), (2, 9, "assistant", " \t"), (2, None, None, None),
        (3, None, "assistant", ""), (4, 7, "assistant", "Well. "), (5, 1, "", "é 😀!"), (None, 1, "user", "Who?"),
    ] + [(6, i, ("user", "assistant")[i % 2], f"{i}.") for i in range(turn_repair.BLOCK * 2 + 100)]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, audit string").repartition(3)
    plans = turn_repair.plan_repairs(frame).cache()
    found = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    long = turn_repair.BLOCK * 2 + 100
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (4, 2, 1, 1, 3, 12, "DKDRD"), 3: (0, 1, 0, 0, 0, 3, "D"), 4: (0, 0, 0, 0, 0, 2, "IK"),
        5: (0, 0, 0, 0, 0, 3, "D"), None: (0, 0, 0, 0, 0, 2, "KI"), 6: (0, 0, 0, 0, 0, 0, "K" * (turn_repair.BLOCK * 2 + 100))}
    repaired = turn_repair.repaired_turns(frame, plans)
    lines = {}
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        assert r.place == len(lines.setdefault(r.conv_id, []))
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    assert lines[2] == ["user:Hi.", "assistant:cut"] and lines[4] == ["user:", "assistant:Well. "] and lines[None] == ["user:Who?", "assistant:"]
    hashes = {r.conv_id: r.sha256 for r in turn_repair.text_hashes(repaired).collect()}
    assert hashes == {i: hashlib.sha256("\n".join(own).encode()).hexdigest() for i, own in lines.items()}
    assert turn_repair.plan_repairs(frame.limit(0)).count() == 0
    assert turn_repair.repaired_turns(frame.limit(0), plans.limit(0)).count() == 0
