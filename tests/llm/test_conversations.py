"""Conversation repair against an exhaustive search; all chat turns are made up for the test."""

import hashlib
import itertools
import random
import re

import pytest

from kassenbuch.llm import conversations as chats


def cheapest_by_search(codes):
    """Cheapest, then alphabetically first edits, by the cost of every (roles so far, turn) state."""
    best = {"": (0, "")}
    step = {"": "su", "s": "u", "u": "a", "a": "u"}

    def insert(states):
        for _ in range(4):
            for last, (cost, edits) in list(states.items()):
                for new in step[last].replace("s", ""):
                    states[new] = min(states.get(new, (99**9, "")), (cost + 2, edits + "I"))
        return states

    for code in codes:
        after = {}
        for last, (cost, edits) in insert(dict(best)).items():
            ways = [(last, 3, "D")]
            if code != "x":
                fault = code.isupper()
                ways += [(code.lower(), fault, "K")] * (code.lower() in step[last])
                ways += [(new, 2 + fault, "R") for new in step[last].replace("s", "")]
            for new, price, letter in ways:
                after[new] = min(after.get(new, (99**9, "")), (cost + price, edits + letter))
        best = after
    best = insert(best)
    return min(best[last] for last in ("", "a") if last in best)


def cost_of(codes, edits):
    rest, cost = iter(codes), 0
    for letter, _ in edits:
        code = "" if letter == "I" else next(rest)
        cost += {"K": 0, "R": 2, "D": 3, "I": 2}[letter] + (letter != "D" and code.isupper())
    return cost


def test_edits_are_the_cheapest_and_the_first():
    rng = random.Random(1)
    cases = ["".join(c) for n in range(1, 5) for c in itertools.product("suaxUo", repeat=n)]
    cases += ["".join(rng.choice("suaSUAox" + "ua" * 4) for _ in range(rng.randint(5, 60))) for _ in range(300)]
    for codes in cases:
        edits = chats.cheapest_edits(codes)
        assert (cost_of(codes, edits), "".join(letter for letter, _ in edits)) == cheapest_by_search(codes), codes


def invented_turns():
    rng = random.Random(8)
    rows = []
    for conv in range(60):
        for turn in range(rng.choice([0, 1, 3, 6, 40])):
            role = rng.choice(["user", "assistant"] * 6 + ["system", "tool", "", None])
            text = rng.choice(["Hi.", "How are you? ", "é cut off", " \n", "", None, f"Turn {turn}!", f"No {rng.random()}."])
            rows += [(conv, rng.choice([turn, turn, turn, None]), role, text, "clash")] * rng.choice([1, 1, 1, 2])
    return rows + [(None, 1, "user", "Lost.", "clash"), (99, 5, "user", "long " * 200_000 + ".", "clash")]


@pytest.mark.parametrize("segment_turns", [chats.SEGMENT_TURNS, 3])
def test_repairs_of_whole_tables(spark, segment_turns):
    rows = invented_turns()
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, segment string").repartition(4)
    repairs = chats.plan_repairs(turns, segment_turns)
    new = chats.repaired_turns(turns, repairs)
    hashes = {r["conv_id"]: r["sha256"] for r in chats.conversation_hashes(new).collect()}
    got = {r["conv_id"]: r for r in chats.summarize_repairs(repairs).collect()}
    by_conv = {}
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            role, text = (" " if x is None else x for x in (role, text))
            order = (turn is not None, turn or 0, role, hashlib.md5(text.encode()).digest())
            by_conv.setdefault(conv, []).append((order, turn, role, text))
    assert set(got) == set(by_conv)
    for conv, own in by_conv.items():
        own.sort(key=lambda t: t[0])
        seen, codes, faults = set(), "", []
        for _, _, role, text in own:
            fault = "" if re.search(r"[.!?][\x20\x09-\x0D]*\Z", text) else "truncated"
            fault = "duplicate" if (role, text) in seen else fault
            fault = fault if re.search(r"[^\x20\x09-\x0D]", text) else "blank"
            seen.add((role, text))
            initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
            codes += {"": initial, "truncated": initial.upper()}.get(fault, "x")
            faults.append(fault)
        cost, audit = cheapest_by_search(codes)
        lines, rest, last = [], iter(own), ""
        for letter in audit:
            _, _, role, text = (0, 0, "", "") if letter == "I" else next(rest)
            if letter != "D":
                role = role if letter == "K" else "assistant" if last == "u" else "user"
                last = role[0]
                lines.append(f"{role}:{text}")
        numbers = {t for _, t, _, _ in own if t is not None}
        initials = [role[:1] for _, _, role, _ in own]
        r = got[conv]
        assert (r["cost"], r["audit"]) == (cost, audit)
        assert [r[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert r["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert hashes.get(conv) == (hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    repairs = chats.plan_repairs(turns)
    assert chats.summarize_repairs(repairs).count() == 0
    assert chats.conversation_hashes(chats.repaired_turns(turns, repairs)).count() == 0
