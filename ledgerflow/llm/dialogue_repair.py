"""Repair of damaged conversations with the cheapest edits.

A sound conversation is empty, or has turns of user and assistant in pairs after at most one
system turn.  Every turn can be kept, given the other role or deleted, and empty turns can be
inserted.  Turns read so far and the last role written make a lattice of states; edits are its
edges.  Two Dijkstra searches, one from the start and one from the end, meet in the middle.  They
go on until no other crossing can cost as little, and of the equal ones the edits that come first
in ASCII order win.

Long conversations are solved in blocks of turns, for each state in which a block can begin and
end, so that time grows with the number of turns.  Texts take no part in the search: they are
joined to the chosen edits afterwards and never held as one conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
BLOCK = 256
SPACES = " \t\n\x0b\x0c\r"
#: What the last written turn allows next: by state, the state that each role's initial leads to.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ROLE = {USER: "user", ASSISTANT: "assistant"}
SOUND = (START, ASSISTANT)

Turn = tuple[str, str | None]  # a role's initial and the turn's fault
Plan = tuple[int, str]  # cost and edits


def edges(turns: list[Turn]) -> tuple[list, list]:
    """The lattice's edges (cost, edit, other node) by the node they leave and by the node they
    enter.  Node 4 * k + state has k turns read."""
    ahead = [[] for _ in range(4 * len(turns) + 4)]
    back = [[] for _ in ahead]

    def edge(a: int, b: int, edit: str, extra: int = 0) -> None:
        ahead[a].append((COST[edit] + extra, edit, b))
        back[b].append((COST[edit] + extra, edit, a))

    for k in range(len(turns) + 1):
        for state, roles in NEXT.items():
            node, written = 4 * k + state, next(s for s in roles.values() if s != SYSTEM)
            edge(node, 4 * k + written, INSERT)
            if k < len(turns):
                initial, fault = turns[k]
                edge(node, node + 4, DELETE)
                if fault not in ("blank", "duplicate"):
                    extra = int(fault == "truncated")
                    edge(node, 4 * k + 4 + written, REROLE, extra)
                    if initial in roles:
                        edge(node, 4 * k + 4 + roles[initial], KEEP, extra)
    return ahead, back


def cheapest(turns: list[Turn], lattice: tuple[list, list], entry: int, exits: Iterable[int]) -> Plan | None:
    """The least cost, and the first edits in ASCII order that have it, from state ``entry``
    before the turns to one of ``exits`` after them."""
    # Only keeping a turn can be free.  With the turns read as second key, a node leaves its heap
    # after all nodes that lead to it at the same cost, so its edits are the least by then.
    heaps = ([(0, 0, "", entry)], sorted((0, 0, "", 4 * len(turns) + s) for s in exits))
    settled: tuple[dict[int, Plan], dict[int, Plan]] = ({}, {})
    best: Plan | None = None
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best[0]):
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, _, edits, node = heappop(heaps[side])
        if node in settled[side]:
            continue
        settled[side][node] = cost, edits
        for step, edit, other in lattice[side][node]:
            longer = edit + edits if side else edits + edit
            if other in settled[1 - side]:
                far, rest = settled[1 - side][other]
                whole = cost + step + far, rest + longer if side else longer + rest
                best = whole if best is None else min(best, whole)
            if other not in settled[side]:
                read = len(turns) - other // 4 if side else other // 4
                heappush(heaps[side], (cost + step, read, longer, other))
    return best


def repair(turns: list[Turn]) -> Plan:
    """The cheapest edits that make the turns sound."""
    plans: dict[int, Plan] = {START: (0, "")}
    for at in range(0, len(turns), BLOCK):
        part = turns[at : at + BLOCK]
        lattice, found = edges(part), {}
        for exits in [SOUND] if at + BLOCK >= len(turns) else [(s,) for s in NEXT]:
            ways = [(cost + more[0], edits + more[1]) for entry, (cost, edits) in plans.items()
                    if (more := cheapest(part, lattice, entry, exits))]
            if ways:
                found[exits[0]] = min(ways)
        plans = found
    return min(plans.values())


def _steps(turns: list[Turn], edits: str) -> list[tuple[int | None, str, str | None]]:
    """(number of the turn, edit, new role) of each edit."""
    steps, state, at = [], START, 0
    for edit in edits:
        role = None
        if edit == KEEP:
            state = NEXT[state][turns[at][0]]
        elif edit != DELETE:
            state = next(s for s in NEXT[state].values() if s != SYSTEM)
            role = ROLE[state]
        steps.append((None if edit == INSERT else at + 1, edit, role))
        at += edit != INSERT
    return steps


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Sorted rows by their first column, across batches."""
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
    return groupby(rows, key=itemgetter(0))


def _plan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    step = pa.struct([("n", pa.int32()), ("edit", pa.string()), ("role", pa.string())])
    for conv, rows in _groups(batches):
        turns = [(initial, fault) for _, _, initial, fault in rows]
        cost, edits = repair(turns)
        steps = [dict(zip(("n", "edit", "role"), s)) for s in _steps(turns, edits)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([conv], pa.int64()), pa.array([cost], pa.int64()), pa.array([edits]), pa.array([steps], pa.list_(step))],
            ["conv_id", "cost", "audit", "steps"])


def _hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for conv, rows in _groups(batches):
        digest, gap = hashlib.sha256(), b""
        for _, _, role, text in rows:
            digest.update(gap + f"{role}:{text}".encode("utf-8", "replace"))
            gap = b"\n"
        yield pa.RecordBatch.from_arrays([pa.array([conv], pa.int64()), pa.array([digest.hexdigest()])],
                                         ["conv_id", "repaired_sha256"])


def _marked(turns: DataFrame) -> DataFrame:
    """Every turn with its place n in the conversation and its first fault."""
    place = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy("n")
    end = F.rtrim(F.col("text"), F.lit(SPACES))
    fault = (F.when(end == "", "blank").when(F.row_number().over(earlier) > 1, "duplicate")
             .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated"))
    pair = F.concat(F.lag("initial").over(place), F.col("initial"))
    return turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).withColumn("initial", F.left("role", F.lit(1))).withColumns({
            "n": F.row_number().over(place),
            "illegal": ~pair.isin("su", "ua", "au"),
            "new_turn": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(place)),
        }).withColumn("fault", fault)


def _by_conversation(rows: DataFrame, order: str) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", order)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on each conversation of ``turns`` (conv_id, turn, role, text), and its repaired turns.

    The report has conv_id; gaps (turn numbers missing between the least and the greatest); how
    many turns are blank, duplicate (role and text stand earlier too) or truncated (no mark ends
    the sentence), each turn by its first fault; illegal, the neighbours whose roles can't follow
    each other; cost and audit, the cheapest edits as letters (keep K, rerole R, delete D, insert
    I); and repaired_sha256 of the result as lines ``role:text``.  The repaired turns have
    conv_id, position, role, text and edit.

    Turns go by number, null ones first, then by role and text.  Null roles and texts count as
    empty; a null conv_id is a conversation of its own; blank and repeated turns are deleted; an
    empty table gives two empty ones; other columns play no part.
    """
    marked = _marked(turns).checkpoint()
    plans = _by_conversation(marked.select("conv_id", "n", "initial", "fault"), "n").mapInArrow(
        _plan, "conv_id long, cost long, audit string, steps array<struct<n: int, edit: string, role: string>>").checkpoint()
    steps = plans.select("conv_id", F.posexplode("steps").alias("position", "step")).select(
        F.col("conv_id").alias("_id"), "position", F.col("step.n").alias("_n"), "step.edit", F.col("step.role").alias("_role"))
    repaired = steps.filter(F.col("edit") != DELETE).join(
        marked.select("conv_id", "n", "role", "text"), F.col("_id").eqNullSafe(F.col("conv_id")) & (F.col("_n") == F.col("n")),
        "left").select(F.col("_id").alias("conv_id"), "position", F.coalesce("_role", "role").alias("role"),
                       F.coalesce("text", F.lit("")).alias("text"), "edit")
    digests = _by_conversation(repaired.select("conv_id", "position", "role", "text"), "position").mapInArrow(
        _hashed, "conv_id long, repaired_sha256 string")
    count = lambda fault: F.count_if(F.coalesce(F.col("fault") == fault, F.lit(False))).alias(fault)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long")
    report = marked.groupBy("conv_id").agg(
        gaps.alias("gaps"), *map(count, ("blank", "duplicate", "truncated")),
        F.count_if(F.coalesce("illegal", F.lit(False))).alias("illegal"))
    for more in (plans.select("conv_id", "cost", "audit"), digests):
        report = _joined(report, more)
    nothing = F.lit(hashlib.sha256().hexdigest())
    return report.withColumn("repaired_sha256", F.coalesce("repaired_sha256", nothing)), repaired


def _joined(left: DataFrame, right: DataFrame) -> DataFrame:
    """A left join on conv_id that also matches nulls."""
    right = right.withColumnRenamed("conv_id", "_id")
    match: Column = F.col("conv_id").eqNullSafe(F.col("_id"))
    return left.join(right, match, "left").drop("_id")
