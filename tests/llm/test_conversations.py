"""Cheapest repairs against all possible edits, on conversations made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from stridelake.llm import conversations

ROLE_OF = {"s": "system", "u": "user", "a": "assistant"}


def repairs(codes):
    """(cost, letters) of every legal way to repair up to three turns."""
    for letters in itertools.chain.from_iterable(itertools.product("DIKR", repeat=n) for n in range(len(codes) + 5)):
        if sum(x != "I" for x in letters) != len(codes):
            continue
        options, turns, cost = [], iter(codes), 0
        for x in letters:
            code = next(turns) if x != "I" else 3
            if x == "K":
                options.append("sua?"[code & 3])
            elif x != "D":
                options.append("ua")
            if x in "KR" and code >> 2 > 1:
                cost += 1000
            cost += {"K": 0, "R": 1, "D": 2, "I": 5}[x] + 5 * (x in "KR" and code >> 2 == 1)
        if any(re.fullmatch("(s?(ua)+)?", "".join(o)) for o in itertools.product(*options)):
            yield cost, "".join(letters)


def test_edits_are_cheapest_and_least():
    for codes in itertools.chain.from_iterable(itertools.product(range(13), repeat=n) for n in range(3)):
        assert "".join(conversations.cheapest_edits(bytes(codes))) == min(repairs(codes))[1], codes
    for codes in random.Random(3).sample(list(itertools.product(range(13), repeat=3)), 60):
        assert "".join(conversations.cheapest_edits(bytes(codes))) == min(repairs(codes))[1], codes


def test_long_conversations_need_few_edits():
    codes = bytes([0] + [1, 2] * 50_000 + [1])
    assert "".join(conversations.cheapest_edits(codes)) == "K" * 100_001 + "D"


def plain(turns):
    """Faults and repaired turns of one conversation, with its codes worked out row by row."""
    seen, codes, faults = set(), [], []
    for _, role, text in turns:
        tail = (text or "").rstrip(" \t\n\x0b\x0c\r")[-1:]
        fault = 2 if not tail else 3 if (role, text) in seen else int(tail not in ".!?")
        seen.add((role, text))
        codes.append({"s": 0, "u": 1, "a": 2}.get((role or "?")[0], 3) + 4 * fault)
        faults.append(fault)
    return faults, min(repairs(codes))


def test_tables_of_conversations(spark):
    rng = random.Random(5)
    texts = ["Hello.", "Well?", "no end", " \t", "", None, "Fine!  ", "Ü "]
    rows = [(c, t, rng.choice(["user", "assistant", "system", "tool", None]), rng.choice(texts), "x")
            for c in range(40) for t in sorted(rng.sample(range(6), rng.randint(1, 3)))]
    rows += [(None, 1, "user", "Hello.", "x"), (None, 2, "assistant", "Hello.", "x"), (99, None, "user", "Hello.", "x"),
             (99, None, "user", "Hello.", "x"), (99, 7, "user", "Hello.", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, digest string")
    log = conversations.repair_conversations(table)
    found = {r["conv_id"]: r for r in conversations.summarise_repairs(log).collect()}
    assert set(found) == {r[0] for r in rows}
    for conversation, group in itertools.groupby(rows, key=lambda r: r[0]):
        turns = [r[1:4] for r in group]
        faults, (cost, audit) = plain(turns)
        row = found[conversation]
        assert (row["cost"], row["audit"]) == (cost, audit)
        assert [row["truncated"], row["blank"], row["duplicate"]] == [faults.count(k) for k in (1, 2, 3)]
        numbers = [t for t, *_ in turns if t is not None]
        assert row["gaps"] == max(numbers) - min(numbers) + 1 - len(set(numbers))
        initials = [(r or "?")[0] for _, r, _ in turns]
        assert row["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))
    lines = {}
    for r in sorted(log.where("new_role is not null").collect(), key=lambda r: r["place"]):
        lines.setdefault(r["conv_id"], []).append((r["new_role"], r["text"]))
    for conversation, row in found.items():
        kept = lines.get(conversation, [])
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in kept))
        assert row["repaired_sha256"] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()


def test_empty_table(spark):
    table = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversations.summarise_repairs(conversations.repair_conversations(table)).count() == 0
