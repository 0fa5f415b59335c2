"""Repair of chat conversations at the least cost.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user's
and an assistant's turn. Turns can be kept, given another role, deleted or inserted. The
edits are a shortest path over a lattice of (turns read, role written last), found by an
auction: a path grows along its best arc, or its end raises its price and steps back. The
final prices show which arcs lie on cheapest paths, and the first such path by its letters wins.

Long conversations are cut into segments that different tasks handle. What a segment
needs to know of the turns behind it is only the price of each of the four roles at its end.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassenbuch.llm.tables import map_batches
from kassenbuch.operators.sequence import rank_in_groups
from kassenbuch.session import materialize

START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {
    (START, "s"): SYSTEM,
    (START, "u"): USER,
    (SYSTEM, "u"): USER,
    (USER, "a"): ASSISTANT,
    (ASSISTANT, "u"): USER,
}
DELETE, INSERT, RENAME, CUT_OFF = 3, 2, 2, 1  # costs; keeping a turn is free
SEGMENT_TURNS = 4096  # turns of a conversation that one task handles together
BLOCK_TURNS = 12  # turns of one auction
# Prices of two roles at one place differ by 5 at most, so a higher one rules a role out.
RULED_OUT = 8

Prices = tuple[int, ...] | None  # of the four roles behind the last turn; None at the end
Arcs = list[list[tuple[str, int, int]]]


def _lattice(codes: str, exits: Prices) -> Arcs:
    """Arcs (letter, cost, target) of each node ``4 * turns read + role``, by letter.

    A code is the initial of a turn's role, a capital if its text is cut off, or ``x`` if the
    turn has to go. The last node is the goal.
    """
    goal, arcs = 4 * len(codes) + 4, []
    for i, code in enumerate([*codes, ""]):
        for role in range(4):
            here: list[tuple[str, int, int]] = []
            other = ASSISTANT if role == USER else USER
            if code:
                here.append(("D", DELETE, 4 * i + 4 + role))
            elif exits:
                here.append(("", exits[role], goal))
            elif role in (START, ASSISTANT):
                here.append(("", 0, goal))
            if code or not exits:
                here.append(("I", INSERT, 4 * i + other))
            if code not in ("", "x"):
                fault = CUT_OFF if code.isupper() else 0
                if (role, code.lower()) in FOLLOWS:
                    here.append(("K", fault, 4 * i + 4 + FOLLOWS[role, code.lower()]))
                here.append(("R", RENAME + fault, 4 * i + 4 + other))
            arcs.append(here)
    return arcs


def _auction(arcs: Arcs, prices: list[int], origin: int) -> None:
    """Raise prices until a path of arcs that cost what the price drops joins origin and goal."""
    path = [origin]
    while path[-1] < len(arcs):
        node = path[-1]
        best, target = min((cost + prices[to], to) for _, cost, to in arcs[node])
        if prices[node] == best:
            path.append(target)
        else:
            prices[node] = best
            if len(path) > 1:
                path.pop()


def _first_path(arcs: Arcs, prices: list[int], node: int, closed: set[int]) -> list[tuple[str, int]] | None:
    """The alphabetically first path to the goal over arcs on cheapest paths."""
    if node == len(arcs):
        return []
    for letter, cost, to in arcs[node]:
        if to not in closed and prices[node] == cost + prices[to]:
            rest = _first_path(arcs, prices, to, closed)
            if rest is not None:
                return [(letter, to % 4), *rest]
    closed.add(node)
    return None


@lru_cache(1 << 16)
def _block_prices(codes: str, exits: Prices) -> tuple[int, ...]:
    arcs = _lattice(codes, exits)
    prices = [0] * (len(arcs) + 1)
    for role in range(4):
        _auction(arcs, prices, role)
    return tuple(prices[:4])


@lru_cache(1 << 16)
def _block_edits(codes: str, exits: Prices, role: int) -> tuple[tuple[str, int], ...]:
    arcs = _lattice(codes, exits)
    prices = [0] * (len(arcs) + 1)
    _auction(arcs, prices, role)
    return tuple(_first_path(arcs, prices, role, set())[:-1])


def _blocks(codes: str, exits: Prices) -> tuple[list[tuple[str, Prices]], int]:
    """The blocks of a segment, each with the prices behind it, and what these leave out."""
    blocks, base = [], 0
    for start in range((len(codes) - 1) // BLOCK_TURNS * BLOCK_TURNS, -1, -BLOCK_TURNS):
        if blocks:
            exits = _block_prices(*blocks[-1])
        if exits:
            base += min(exits)
            exits = tuple(p - min(exits) for p in exits)
        blocks.append((codes[start : start + BLOCK_TURNS], exits))
    return blocks[::-1], base


def entry_prices(codes: str, exits: Prices) -> list[int]:
    """The least cost from each role before a segment to the end, given the prices behind it."""
    blocks, base = _blocks(codes, exits)
    return [base + p for p in _block_prices(*blocks[0])]


def cheapest_edits(codes: str, exits: Prices = None, role: int = START) -> list[tuple[str, int]]:
    """The edits of a segment as (initial, role written last)."""
    edits: list[tuple[str, int]] = []
    for block, behind in _blocks(codes, exits)[0]:
        edits += _block_edits(block, behind, role)
        role = edits[-1][1]
    return edits


def _codes(turns: list[dict]) -> str:
    def code(turn: dict) -> str:
        initial = turn["role"][:1]
        initial = initial if initial in ("s", "u", "a") else "o"
        return {"blank": "x", "duplicate": "x", "truncated": initial.upper()}.get(turn["fault"], initial)

    return "".join(map(code, turns))


def _turns_with_faults(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Segments of all conversations: their turns in order, each with its first fault."""
    text = F.coalesce("text", F.lit(" "))
    narrow = turns.where("conv_id is not null").select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.unhex(F.md5(text)).alias("digest"),
        F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
        .otherwise("")
        .alias("fault"),
    )
    ranked = materialize(rank_in_groups(narrow, ["conv_id"], ["turn", "role", "digest"]), "ranked-turns")
    firsts = ranked.groupBy("conv_id", "role", "digest").agg(F.min("rank").alias("rank"))
    firsts = firsts.select("conv_id", "rank", F.lit(True).alias("first"))
    again = (F.col("fault") != "blank") & F.col("first").isNull()
    rows = ranked.join(firsts, ["conv_id", "rank"], "left").withColumn(
        "fault", F.when(again, "duplicate").otherwise(F.col("fault"))
    )
    segment = F.floor((F.col("rank") - 1) / segment_turns).cast("int")
    return rows.groupBy("conv_id", segment.alias("segment")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "turn", "role", "fault", "digest"))).alias("turns")
    )


def _borders(segments: DataFrame) -> DataFrame:
    """For the segments of long conversations the role before them and the prices behind them.

    Each segment is priced, and later passed, for every role that may stand at its borders;
    joining the results takes a few numbers a segment.
    """
    key = segments.schema["conv_id"].dataType.simpleString()
    last = segments.groupBy("conv_id").agg(F.max("segment").alias("last")).where("last > 0")
    long = segments.join(last, "conv_id")

    def price(batch: pa.RecordBatch) -> pa.RecordBatch:
        costs = []
        for turns, segment, end in zip(*(batch.column(c).to_pylist() for c in ("turns", "segment", "last"))):
            ends = [None] if segment == end else [tuple(RULED_OUT * (i != r) for i in range(4)) for r in range(4)]
            costs.append([entry_prices(_codes(turns), exits) for exits in ends])
        kept = {c: batch.column(c) for c in ("conv_id", "segment")}
        return pa.record_batch(kept | {"costs": pa.array(costs, pa.list_(pa.list_(pa.int64())))})

    def look_ahead(group: pd.DataFrame) -> pd.DataFrame:
        group, exits, behind = group.sort_values("segment", ascending=False), None, []
        for costs in group["costs"]:
            behind.append(exits)
            if exits is None:
                exits = [int(c) for c in costs[0]]
            else:
                exits = [min(int(c[role]) + p for c, p in zip(costs, exits)) for role in range(4)]
            exits = [p - min(exits) for p in exits]
        return group[["conv_id", "segment"]].assign(exits=behind)

    def cross(batch: pa.RecordBatch) -> pa.RecordBatch:
        leads = []
        for turns, exits in zip(batch.column("turns").to_pylist(), batch.column("exits").to_pylist()):
            exits = exits and tuple(exits)
            leads.append([cheapest_edits(_codes(turns), exits, role)[-1][1] for role in range(4)])
        kept = {c: batch.column(c) for c in ("conv_id", "segment", "exits")}
        return pa.record_batch(kept | {"leads": pa.array(leads, pa.list_(pa.int64()))})

    def walk(group: pd.DataFrame) -> pd.DataFrame:
        group, role, entries = group.sort_values("segment"), START, []
        for leads in group["leads"]:
            entries.append(role)
            role = int(leads[role])
        return group[["conv_id", "segment", "exits"]].assign(entry=entries)

    keys = f"conv_id {key}, segment int"
    priced = map_batches(long, price, f"{keys}, costs array<array<long>>")
    exits = priced.groupBy("conv_id").applyInPandas(look_ahead, f"{keys}, exits array<long>")
    crossed = map_batches(
        segments.join(exits, ["conv_id", "segment"]), cross, f"{keys}, exits array<long>, leads array<long>"
    )
    return crossed.groupBy("conv_id").applyInPandas(walk, f"{keys}, exits array<long>, entry int")


def plan_repairs(turns: DataFrame, segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """The cheapest edits of every conversation in ``turns (conv_id, turn, role, text)``.

    One row for each segment of a conversation: ``turns`` with their first ``fault``,
    ``audit`` (the initials of the edits Keep, Rerole, Delete and Insert in order), ``cost``, and
    ``repaired``, the turns that result. Other columns are not used.

    Turns are ordered by ``turn``, nulls first; equal numbers by role and then by a hash of the
    text. Blank turns, and turns whose role and text stood before, are always deleted. A turn
    that does not end in ``.``, ``!`` or ``?`` is truncated and costs 1 more unless it is deleted.
    Null roles and texts count as one space; turns without a conversation are left out.
    """
    segments = materialize(_turns_with_faults(turns, segment_turns), "conversation-segments")
    rows = segments.join(_borders(segments), ["conv_id", "segment"], "left")
    turn = pa.struct([("position", pa.int64()), ("role", pa.string()), ("old_role", pa.string()), ("digest", pa.binary())])

    def edit(batch: pa.RecordBatch) -> pa.RecordBatch:
        audits, costs, repaired = [], [], []
        columns = (batch.column(c).to_pylist() for c in ("segment", "turns", "exits", "entry"))
        for segment, old, exits, entry in zip(*columns):
            edits = cheapest_edits(_codes(old), exits and tuple(exits), entry or START)
            rest, cost, new = iter(old), 0, []
            for at, (letter, role) in enumerate(edits, 4 * segment_turns * segment):
                source = {"role": None, "digest": None, "fault": ""} if letter == "I" else next(rest)
                cost += {"K": 0, "R": RENAME, "D": DELETE, "I": INSERT}[letter]
                if letter != "D":
                    cost += CUT_OFF * (source["fault"] == "truncated")
                    name = source["role"] if letter == "K" else ("user", "assistant")[role == ASSISTANT]
                    new.append({"position": at, "role": name, "old_role": source["role"], "digest": source["digest"]})
            audits.append("".join(letter for letter, _ in edits))
            costs.append(cost)
            repaired.append(new)
        kept = {c: batch.column(c) for c in ("conv_id", "segment", "turns")}
        added = {"audit": pa.array(audits, pa.string()), "cost": pa.array(costs, pa.int64())}
        return pa.record_batch(kept | added | {"repaired": pa.array(repaired, pa.list_(turn))})

    kept = ", ".join(f"{c} {segments.schema[c].dataType.simpleString()}" for c in ("conv_id", "segment", "turns"))
    schema = f"{kept}, audit string, cost long, repaired array<struct<position:long,role:string,old_role:string,digest:binary>>"
    return materialize(map_batches(rows, edit, schema), "conversation-repairs")


def summarize_repairs(repairs: DataFrame) -> DataFrame:
    """One row for each conversation: its faults before the repair, the cost and the audit.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may not follow each
    other; the other counts are turns by their first fault.
    """
    pairs = ["su", "ua", "au"]

    def initial(turn):
        return F.substring(turn["role"], 1, 1)

    def faults(name: str):
        return F.size(F.filter("turns", lambda t: t["fault"] == name))

    legal = lambda t, i: F.concat(initial(F.get("turns", i - 1)), initial(t)).isin(pairs)
    inner = F.size("turns") - 1 - F.size(F.filter("turns", lambda t, i: (i > 0) & legal(t, i)))
    parts = repairs.select(
        "conv_id",
        F.struct(
            "segment",
            "audit",
            initial(F.element_at("turns", 1)).alias("first"),
            initial(F.element_at("turns", -1)).alias("last"),
        ).alias("part"),
        *[faults(name).alias(name) for name in ("blank", "duplicate", "truncated")],
        inner.alias("inner"),
        "cost",
    )
    counts = ("blank", "duplicate", "truncated", "cost")
    whole = parts.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("part")).alias("parts"),
        *[F.sum(c).cast("long").alias(c) for c in counts],
        F.sum("inner").alias("inner"),
    )
    joints = F.filter(
        "parts", lambda p, i: (i > 0) & ~F.concat(F.get("parts", i - 1)["last"], p["first"]).isin(pairs)
    )
    numbers = repairs.select("conv_id", F.explode("turns.turn").alias("turn")).groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps")
    )
    return whole.join(numbers, "conv_id").select(
        "conv_id",
        F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"),
        *counts[:3],
        (F.col("inner") + F.size(joints)).cast("long").alias("illegal"),
        "cost",
        F.array_join("parts.audit", "").alias("audit"),
    )


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``position`` (ascending), ``role`` and ``text``.

    Inserted turns have empty texts.
    """
    text = F.coalesce("text", F.lit(" "))
    texts = turns.groupBy(
        "conv_id", F.coalesce("role", F.lit(" ")).alias("old_role"), F.unhex(F.md5(text)).alias("digest")
    ).agg(F.first(text).alias("text"))
    new = repairs.select("conv_id", F.inline("repaired"))
    return new.join(texts, ["conv_id", "old_role", "digest"], "left").select(
        "conv_id", "position", "role", F.coalesce("text", F.lit("")).alias("text")
    )


def conversation_hashes(turns: DataFrame) -> DataFrame:
    """The SHA-256 of every conversation's ``role:text`` lines in order of ``position``.

    A conversation is read as a stream, so its size does not matter for memory.
    """
    key = turns.schema["conv_id"].dataType.simpleString()

    def hash_lines(batches):
        current, state = None, None
        for batch in batches:
            done: dict = {}
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if state and conv == current:
                    state.update(b"\n")
                else:
                    if state:
                        done[current] = state.hexdigest()
                    current, state = conv, sha256()
                state.update(f"{role}:{text}".encode())
            yield pa.record_batch([pa.array(done.keys(), batch.column("conv_id").type), pa.array(done.values(), pa.string())], ["conv_id", "sha256"])
        if state:
            yield pa.record_batch([pa.array([current], batch.column("conv_id").type), pa.array([state.hexdigest()])], ["conv_id", "sha256"])

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.mapInArrow(hash_lines, f"conv_id {key}, sha256 string")
