"""Repair of chat conversations by their cheapest edits."""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import batched, chain, count, groupby
from math import isqrt
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.merkle import row_digest

BLANKS = " \t\n\x0b\x0c\r"
ROLES = ("system", "user", "assistant")
FAULTS = (None, "truncated", "blank", "duplicate")
DELETE, INSERT, REROLE, CUT_OFF = 2, 5, 1, 5  # costs; the last for each truncated turn that stays

# What a conversation ends in so far: nothing (0), a system turn (1), a user's (2) or an assistant's (3).
# By that, where a turn by the system, a user or an assistant leads; None where it may not follow.
FOLLOW = ((1, 2, None), (None, 2, None), (None, None, 3), (None, 2, None))
FILL = (2, 2, 3, 2)  # where the one kind of turn leads that may be inserted
Costs = tuple[int, int, int, int]  # of the rest, by what the conversation ends in


def _or_insert(costs: list[int]) -> Costs:
    user, assistant = min(costs[2], INSERT + costs[3]), min(costs[3], INSERT + costs[2])
    return min(costs[0], INSERT + user), min(costs[1], INSERT + user), user, assistant


END = _or_insert([0, 1 << 60, 1 << 60, 0])


def _keep(code: int, state: int, ahead: Costs) -> tuple[int | None, int]:
    """Costs of keeping a turn (None if it can't stay as it is) and of giving it the role that may follow."""
    role, fault = code & 3, code >> 2
    extra = CUT_OFF * fault
    follow = FOLLOW[state][role] if role < 3 else None
    return None if follow is None else extra + ahead[follow], REROLE + extra + ahead[FILL[state]]


def _before(code: int, ahead: Costs) -> Costs:
    """Least costs from a turn on, given those from the next one on."""
    costs = [DELETE + c for c in ahead]
    if code >> 2 < 2:
        for state in range(4):
            kept, reroled = _keep(code, state, ahead)
            costs[state] = min(costs[state], reroled if kept is None else min(kept, reroled))
    return _or_insert(costs)


def cheapest_edits(codes: bytes | bytearray) -> Iterator[str]:
    """Edits for each turn (insertions before it, then its own), and last the insertions at the end.

    A code is the role's number, or 3, plus four times the fault's. Of all cheapest ways to a
    legal order, the one whose letters D, I, K, R come first in the alphabet is taken.
    Costs of the rest are kept at every √n-th turn; the others are worked out again,
    one stretch at a time, on the way forward.
    """
    stretch = isqrt(len(codes)) + 1
    marks, ahead = {}, END
    for i in range(len(codes) - 1, -1, -1):
        if (i + 1) % stretch == 0:
            marks[i + 1] = ahead
        ahead = _before(codes[i], ahead)
    state = 0
    for start in range(0, len(codes), stretch):
        part = codes[start : start + stretch]
        costs = [marks.get(start + len(part), END)]
        for code in reversed(part):
            costs.append(_before(code, costs[-1]))
        for code in part:
            here, ahead, edits = costs.pop(), costs[-1], ""
            while here[state] != DELETE + ahead[state] and here[state] == INSERT + here[FILL[state]]:
                edits, state = edits + "I", FILL[state]
            if here[state] == DELETE + ahead[state]:
                yield edits + "D"
            elif here[state] == _keep(code, state, ahead)[0]:
                state = FOLLOW[state][code & 3]
                yield edits + "K"
            else:
                state = FILL[state]
                yield edits + "R"
    yield {1: "II", 2: "I"}.get(state, "")


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Rows of the edits; of each conversation come the counted turns first, then those with texts."""
    for conversation, turns in groupby(rows, itemgetter(0)):
        codes, edits, place, state = bytearray(), None, count(), 0
        for _, kind, turn, role, text, copies, fault, first in turns:
            code = "sua".find(role[0]) % 4 if role else 3
            if kind == 0:
                again = code + 4 * max(fault, 2 if fault == 2 else 3)
                codes += bytes([code + 4 * fault if first else again]) + bytes([again]) * (copies - 1)
                continue
            if edits is None:
                edits, faults = cheapest_edits(codes), (FAULTS[c >> 2] for c in codes)
            *insertions, edit = next(edits)
            for _ in insertions:
                state = FILL[state]
                yield conversation, next(place), None, None, "", None, "I", ROLES[state - 1]
            if edit != "D":
                state = FOLLOW[state][code] if edit == "K" else FILL[state]
            yield conversation, next(place), turn, role, text, next(faults), edit, {"K": role, "R": ROLES[state - 1]}.get(edit)
        for _ in next(edits):
            state = FILL[state]
            yield conversation, next(place), None, None, "", None, "I", ROLES[state - 1]


def _stream(table: DataFrame, step: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Pass each partition's rows through ``step`` as they come."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        head = next(batches, None)
        if head is not None:
            rows = step(row for b in chain([head], batches) for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
            for part in batched(rows, 1000):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*part, strict=True)], names)

    return table.mapInArrow(run, schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Edits that bring every conversation into the order ``(system? (user assistant)+)?``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. A conversation
    stands by turn (nulls first), role and a digest. Its faults are blank
    texts, repeats of an earlier role and text, and texts that don't end in ``. ! ?``; the
    first two are always deleted. A null text is blank; a null role is none of the three.
    Returns ``conv_id, place, turn, role, text, fault, edit, new_role``, one row per turn
    and insertion, with a conversation's rows in order and in one partition. Edits are K
    (keep), R (other role), D (delete) and I (insert). An empty table gives no rows.

    Turns are spread to find repeats. Then each conversation is read as one stream, which holds
    a byte per turn in memory, and never its texts.
    """
    ending = F.substring(F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANKS)), -1, 1)
    fault = F.when(ending == "", 2).when(ending.isin(*".!?"), 0).otherwise(1)
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text", row_digest("conv_id", "role", "text").alias("digest"),
                        fault.alias("fault"))
    counted = rows.groupBy("conv_id", "turn", "role", "digest").agg(F.count(F.lit(1)).alias("copies"), F.max("fault").alias("fault"))
    counted = counted.withColumn("at", F.coalesce("turn", F.lit(-(1 << 63))))
    first = counted.groupBy("digest").agg(F.min("at").alias("at")).withColumn("first", F.lit(True))
    counted = counted.join(first, ["digest", "at"], "left")
    stream = counted.withColumns({"kind": F.lit(0), "text": F.lit(None).cast("string")}).unionByName(
        rows.drop("fault").withColumn("kind", F.lit(1)), allowMissingColumns=True)
    kind = turns.schema["conv_id"].dataType.simpleString()
    ordered = stream.repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "digest").select(
        "conv_id", "kind", "turn", "role", "text", "copies", "fault", "first")
    return _stream(ordered, _repaired, f"conv_id {kind}, place long, turn long, role string, text string, fault string, edit string, "
                                       "new_role string")


def _summaries(rows: Iterator[tuple]) -> Iterator[tuple]:
    costs = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}
    for conversation, edits in groupby(rows, itemgetter(0)):
        audit, faults, digest, between = [], Counter(), hashlib.sha256(), ""
        first = last = before = None
        turns = illegal = cost = 0
        for _, _, turn, role, text, fault, edit, new_role in edits:
            audit.append(edit)
            faults[fault] += 1
            cost += costs[edit] + CUT_OFF * (fault == "truncated" and edit != "D")
            if new_role is not None:
                digest.update(f"{between}{new_role}:{text}".encode())
                between = "\n"
            if edit == "I":
                continue
            initial = (role or "")[:1]
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            if turn is not None and turn != last:
                first, last, turns = turn if first is None else first, turn, turns + 1
        yield (conversation, last - first + 1 - turns if turns else 0, faults["blank"], faults["duplicate"], faults["truncated"],
               illegal, cost, "".join(audit), digest.hexdigest())


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_conversations`, whose rows are taken in the order in which it returns them.

    ``gaps`` counts turn numbers missing between the first and the last, ``blank, duplicate,
    truncated`` the faults, and ``illegal`` neighbours whose roles may not follow each
    other, all before the repair. ``cost`` and ``audit`` are those of the edits, and
    ``repaired_sha256`` is the digest of all ``role:text`` lines afterwards.
    """
    kind = edits.schema["conv_id"].dataType.simpleString()
    return _stream(edits, _summaries, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                                      "audit string, repaired_sha256 string")
