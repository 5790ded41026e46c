"""Repair the turns of conversations so that user and assistant alternate.

A valid conversation is an optional system turn and pairs of a user and an assistant turn,
or nothing.  For every length there is thus one string of roles for turns with and one for
turns without a system turn.  A conversation is aligned with each feasible one by the edit
distance of Wagner and Fischer.  The cost of a first, greedy repair bounds the band of the
table that is computed (Ukkonen).  Of the cheapest alignments, the one with the
ASCII-least audit is taken.

An audit has one letter for each edit: K(eep), R(erole to user or assistant), D(elete) and
I(nsert a turn without text).  Blank and repeated turns must be deleted.

Turns are planned without their texts.  A long conversation is aligned block by block, with
the cheapest audit for every role that a block can end in, so time and memory stay in
proportion to its length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from math import inf

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
BLOCK = 200
SPACES = " \t\n\v\f\r"
FAULTS = ("blank", "duplicate", "truncated")
LEGAL = {"su", "ua", "au"}
ROLES = {"u": "user", "a": "assistant"}
#: What a conversation can have come to: nothing, a system turn, a user's turn, or a whole pair.
NOTHING, SYSTEM, USER, PAIR = "", "s", "u", "a"


class Table:
    """Least cost of making the last m roles of an alternation that ends in ``last`` from the turns i and later.

    ``turns`` has one character for each turn: its role's initial, in upper case if the turn
    is truncated, or ``x`` if it must be deleted.
    """

    def __init__(self, turns: str, last: str, incumbent: int):
        self.turns, self.last, spare = turns, last, incumbent - DELETE * turns.count("x")
        self.rows: list[dict[int, float]] = [{}] * (len(turns) + 1)
        wanted = 0
        for i in range(len(turns), -1, -1):
            wanted += i < len(turns) and turns[i] != "x"
            row = self.rows[i] = {}
            for m in range(max(0, wanted - spare // DELETE), wanted + spare // INSERT + 1):
                row[m] = min((cost for _, cost, _, _ in self.edits(i, m)), default=0 if i == len(turns) and not m else inf)

    def at(self, i: int, m: int) -> float:
        return self.rows[i].get(m, inf)

    def edits(self, i: int, m: int) -> Iterator[tuple[str, float, int, int]]:
        """(edit, cost of the rest with it, next i, next m) of each edit, by its letter."""
        role = self.last if m % 2 else "ua"[self.last == "u"]
        if i < len(self.turns):
            yield "D", self.at(i + 1, m) + DELETE, i + 1, m
        if m:
            yield "I", self.at(i, m - 1) + INSERT, i, m - 1
        if m and i < len(self.turns) and (turn := self.turns[i]) != "x":
            same = turn.lower() == role
            yield "K" if same else "R", self.at(i + 1, m - 1) + (0 if same else REROLE) + TRUNCATED * turn.isupper(), i + 1, m - 1

    def audit(self, i: int, m: int) -> str:
        """The ASCII-least audit among the cheapest for turns i and later."""
        found = []
        while i < len(self.turns) or m:
            edit, _, i, m = next(e for e in self.edits(i, m) if e[1] == self.at(i, m))
            found.append(edit)
        return "".join(found)


def greedy_cost(turns: str, start: str, end: str) -> int:
    """What it costs to delete what must go, rerole every turn out of order, and complete the end."""
    cost, state = 0, start
    for turn in turns:
        role = "a" if state == USER else "u"
        if turn == "x":
            cost += DELETE
        elif turn in "sS" and state == NOTHING:
            cost, state = cost + TRUNCATED * turn.isupper(), SYSTEM
        else:
            cost, state = cost + REROLE * (turn.lower() != role) + TRUNCATED * turn.isupper(), role
    missing = 0 if state == end else 1 if (state == USER) != (end == USER) else 2
    return cost + missing * INSERT


@lru_cache(maxsize=50_000)
def align(turns: str, start: str, ends: str) -> dict[str, tuple[float, str]]:
    """Cost and audit of the best repair of ``turns`` after ``start``, for each state in ``ends`` that it can lead to.

    NOTHING is always among the ends if it can be reached.
    """
    found = {start: (DELETE * len(turns), "D" * len(turns))} if start in (NOTHING, *ends) else {}
    if start == NOTHING and SYSTEM in ends:
        single = [(DELETE * (len(turns) - 1) + TRUNCATED * t.isupper(), "D" * i + "K" + "D" * (len(turns) - 1 - i)) for i, t in enumerate(turns) if t in "sS"]
        found |= {SYSTEM: min(single)} if single else {}
    for end in set(ends) & {USER, PAIR}:
        table = Table(turns, end, greedy_cost(turns, start, end))
        # Lengths whose first role may follow the start; none at all only where that is the end already.
        odd = (end == USER) != (start == USER)
        lengths = [m for m in table.rows[0] if m % 2 == odd and (m or start == end)]
        options = [(table.at(0, m), 0, m, "") for m in lengths]
        if start == NOTHING:
            before = 0
            for i, turn in enumerate(turns):
                if turn in "sS":
                    options += [(before + TRUNCATED * turn.isupper() + table.at(i + 1, m), i + 1, m, "D" * i + "K") for m in table.rows[i + 1] if m and m % 2 == odd]
                before += DELETE
        least = min((cost for cost, *_ in options), default=inf)
        if least < inf:
            audits = [head + table.audit(i, m) for cost, i, m, head in options if cost == least]
            found[end] = min(found.get(end, (inf, "")), (least, min(audits)), key=lambda x: (x[0], x[1]))
    return found


def best_repair(blocks: Iterable[str]) -> tuple[int, str]:
    """Cost and audit of the best repair of a conversation whose turns come in blocks."""
    blocks = list(blocks)
    reached = {NOTHING: (0, "")}
    for number, block in enumerate(blocks, 1):
        after: dict[str, tuple[float, str]] = {}
        for start, (cost, audit) in reached.items():
            for end, (more, edits) in align(block, start, PAIR if number == len(blocks) else SYSTEM + USER + PAIR).items():
                after[end] = min(after.get(end, (inf, "")), (cost + more, audit + edits))
        reached = after
    cost, audit = min(reached[end] for end in (NOTHING, PAIR) if end in reached)
    return int(cost), audit


def _order(text: Column) -> list[Column]:
    return [F.col("conv_id"), F.col("kind"), F.col("turn"), F.col("role"), F.md5(text.cast("binary"))]


def _filled(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])


def plan_repairs(turns: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit) of every conversation in ``turns``.

    ``turns`` has conv_id, turn, role and text.  Turns are taken by number, those without one
    first and those with the same one by role and a digest of the text.  A null role or text is one space.
    Each turn counts for its first fault: blank, duplicate (role and text were there before) or
    truncated (it doesn't end in ``.``, ``!`` or ``?``).  ``gaps`` is how many numbers
    are missing between the first and the last, ``illegal`` how many neighbours are not in
    order.  Rows without conv_id are one conversation.
    """
    text = F.rtrim("text", F.lit(SPACES))
    rows = _filled(turns).select("conv_id", "turn", "role", F.md5(F.col("text").cast("binary")).alias("digest"), F.right(text, F.lit(1)).alias("last"))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    fault = F.when(F.col("last") == "", 0).when(again, 1).when(~F.col("last").isin(*".!?"), 2).otherwise(3)
    rows = rows.select("conv_id", "turn", "role", "digest", fault.alias("fault"))
    dealt = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest", F.col("fault") == 1)

    def plans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, done = None, []
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "fault")]
            for conv_id, group in groupby(zip(*columns), key=lambda row: row[0]):
                if own is None or own.conv_id != conv_id:
                    done += [own.plan()] if own else []
                    own = Conversation(conv_id)
                for _, turn, role, fault in group:
                    own.add(turn, role[:1], fault)
            if len(done) >= 10_000:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        done += [own.plan()] if own else []
        yield pa.RecordBatch.from_pylist(done, schema)

    counts = ["gaps", *FAULTS, "illegal", "cost"]
    kind = turns.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", _arrow(kind)), *[(c, pa.int64()) for c in counts], ("audit", pa.string())])
    return dealt.mapInArrow(plans, f"conv_id {kind.simpleString()}, {', '.join(f'{c} long' for c in counts)}, audit string")


def _arrow(kind) -> pa.DataType:
    return {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64()}[kind.simpleString()]


class Conversation:
    """Counts of one conversation's faults, and its turns as characters for ``align``."""

    def __init__(self, conv_id):
        self.conv_id, self.faults, self.illegal, self.before = conv_id, [0, 0, 0, 0], 0, None
        self.first, self.last, self.numbers = None, None, 0
        self.turns = bytearray()

    def add(self, turn: int | None, initial: str, fault: int) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last, self.numbers = turn if self.first is None else self.first, turn, self.numbers + 1
        self.faults[fault] += 1
        self.illegal += self.before is not None and self.before + initial not in LEGAL
        self.before = initial
        letter = initial if initial in ("s", "u", "a") else "o"
        self.turns += ("x" if fault < 2 else letter.upper() if fault == 2 else letter).encode()

    def plan(self) -> dict:
        turns = self.turns.decode()
        cost, audit = best_repair(turns[at:at + BLOCK] for at in range(0, len(turns), BLOCK))
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return {"conv_id": self.conv_id, "gaps": gaps, **dict(zip(FAULTS, self.faults)), "illegal": self.illegal, "cost": cost, "audit": audit}


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, place, role, text) of every turn after the repair that ``plans`` has for its conversation.

    The turns of a conversation come in order and in one partition.
    """
    text = F.col("text")
    rows = _filled(turns).select("conv_id", F.lit(1).alias("kind"), "turn", "role", "text")
    heads = plans.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    dealt = heads.union(rows).repartition("conv_id").sortWithinPartitions(*_order(text)).select("conv_id", "kind", "role", "text")

    def replay(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, state = "", 0, 0, NOTHING
        for batch in batches:
            rows, role_of, text_of, places = [], [], [], []

            def put(row: int, role: str, text: str) -> None:
                rows.append(row), role_of.append(role), text_of.append(text), places.append(place)

            for row, (kind, role, text) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("kind", "role", "text")))):
                if kind == 0:
                    audit, at, place, state = text, 0, 0, NOTHING
                else:
                    edit, at = audit[at], at + 1
                    if edit != "D":
                        due = "a" if state == USER else "u"
                        state = role[:1] if edit == "K" else due
                        put(row, role if edit == "K" else ROLES[due], text)
                        place += 1
                while audit[at:at + 1] == "I":
                    state, at = "a" if state == USER else "u", at + 1
                    put(row, ROLES[state], "")
                    place += 1
            yield pa.RecordBatch.from_arrays([batch.column("conv_id").take(pa.array(rows, pa.int64())), pa.array(places, pa.int64()),
                                              pa.array(role_of, pa.string()), pa.array(text_of, pa.string())], ["conv_id", "place", "role", "text"])

    return dealt.mapInArrow(replay, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, place long, role string, text string")


def text_hashes(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of the ``role:text`` lines of each conversation, as ``repaired_turns`` returns them.

    A hash needs the whole text in order, so each conversation is read by one task, which holds one batch of it.
    """
    def hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, found, ids = None, [], []
        for batch in batches:
            for conv_id, place, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "place", "role", "text"))):
                if not place:
                    if own:
                        found.append(own.hexdigest())
                    own = hashlib.sha256()
                    ids.append(conv_id)
                own.update((f"\n{role}:{text}" if place else f"{role}:{text}").encode())
            if len(found) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(ids[:-1], kind), pa.array(found)], ["conv_id", "sha256"])
                found, ids = [], ids[-1:]
        if own:
            yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array([*found, own.hexdigest()])], ["conv_id", "sha256"])

    kind = _arrow(repaired.schema["conv_id"].dataType)
    return repaired.mapInArrow(hashes, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string")
