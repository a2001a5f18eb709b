"""Repair of conversations whose turns are missing, repeated, cut off or out of role.

A conversation should read: an optional system turn, then user and assistant in
turn, ending with the assistant. Turns can be kept (K, free), given the other
role (R, 3), deleted (D, 4) or inserted empty (I, 3); a turn whose text is cut
off costs 3 more if it stays, and blank or repeated turns have to go. The
cheapest edits are found by iterative-deepening A*: depth-first searches that try
edits in the order D, I, K, R under a rising cost bound, with a table of what
failed states are known to cost. The first path that ends well is the answer, so
of equally cheap ones it is the first in alphabetical order.

Turns stream through a task in order, so a conversation of any length needs only
the memory of one stretch of turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

INSERT, REROLE, DELETE, CUT_OFF = 3, 3, 4, 3
# Turns that are searched together; longer conversations are joined from such stretches.
STRETCH = 512
SPACE = r"\x20\x09-\x0D"

# States: nothing yet, after system, after user, after assistant.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
KEPT = {(EMPTY, "s"): SYSTEM, (USER, "a"): ASSISTANT} | {(s, "u"): USER for s in (EMPTY, SYSTEM, ASSISTANT)}
# The state after an inserted or re-roled turn, which takes the role that is due.
DUE = (USER, USER, ASSISTANT, USER)
ROLE_DUE = ("user", "user", "assistant", "user")
INFINITE = float("inf")


class _Search:
    """Cheapest edits of one stretch of turns that end in one of the ``goals`` states.

    ``turns`` holds (role initial, fault) with fault 0, 1 (cut off) or 2 (must go).
    ``need`` has, for each place and state, what getting to a goal costs at
    least; it starts from the faults that lie ahead and rises where a search fails.
    """

    def __init__(self, turns: list[tuple[str, int]], goals: tuple[int, ...]) -> None:
        self.turns, self.goals = turns, goals
        ahead = [0]
        for _, fault in reversed(turns):
            ahead.append(ahead[-1] + (0, CUT_OFF, DELETE)[fault])
        self.need = [[cost] * 4 for cost in reversed(ahead)]

    def reachable(self, state: int) -> bool:
        if USER in self.goals or ASSISTANT in self.goals:
            return True
        if SYSTEM in self.goals and state == EMPTY:
            return any(initial == "s" and fault < 2 for initial, fault in self.turns)
        return state in self.goals

    def edits(self, at: int, state: int) -> list[tuple[str, int, int, int]]:
        """(edit, cost, next place, next state) in alphabetical order."""
        due = DUE[state]
        if at == len(self.turns):
            return [("I", INSERT, at, due)]
        initial, fault = self.turns[at]
        found = [("D", DELETE, at + 1, state), ("I", INSERT, at, due)]
        if fault < 2:
            after = KEPT.get((state, initial))
            if after is not None:
                found.append(("K", CUT_OFF * fault, at + 1, after))
            found.append(("R", REROLE + CUT_OFF * fault, at + 1, due))
        return found

    def within(self, state: int, bound: int) -> str | None:
        """The first path from ``state`` that costs at most ``bound``; on failure ``need`` has grown."""
        need, end = self.need, len(self.turns)
        path: list[str] = []
        # Each frame: place, state, money left, edits still to try, least need seen among those tried.
        stack = [[0, state, bound, iter(self.edits(0, state)), INFINITE]]
        while stack:
            frame = stack[-1]
            at, state, left, edits, least = frame
            if at == end and state in self.goals:
                return "".join(path)
            for edit, cost, then, after in edits:
                if cost + need[then][after] <= left:
                    path.append(edit)
                    stack.append([then, after, left - cost, iter(self.edits(then, after)), INFINITE])
                    break
                frame[4] = min(frame[4], cost + need[then][after])
            else:
                need[at][state] = max(need[at][state], frame[4])
                stack.pop()
                if stack:
                    path.pop()
                    parent = stack[-1]
                    parent[4] = min(parent[4], parent[2] - left + need[at][state])
        return None

    def cheapest(self, state: int) -> tuple[int, str] | None:
        """Cost and edits of the cheapest way from ``state`` to a goal; None if there is none."""
        if not self.reachable(state):
            return None
        while True:
            bound = self.need[0][state]
            path = self.within(state, bound)
            if path is not None:
                return bound, path


class _Conversation:
    """One pass over the turns of a conversation in order."""

    def __init__(self) -> None:
        self.counts = [0, 0, 0, 0]
        self.illegal = 0
        self.before: str | None = None
        self.first = self.last = None
        self.distinct = 0
        self.stretch: list[tuple[str, int]] = []
        # The cheapest edits so far that lead to each state.
        self.ways: dict[int, tuple[int, str]] = {EMPTY: (0, "")}

    def add(self, turn: int | None, initial: str, fault: int) -> None:
        if len(self.stretch) == STRETCH:
            self.settle([(goal,) for goal in range(4)])
        self.counts[fault] += 1
        if self.before is not None and self.before + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.before = initial
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.distinct += 1
        # Kinds of fault: 0 none, 1 cut off, 2 blank, 3 repeated.
        self.stretch.append((initial, min(fault, 2)))

    def settle(self, goals: list[tuple[int, ...]]) -> None:
        """Search the stretch from every state reached so far to each of the goals."""
        reached: dict[int, tuple[int, str]] = {}
        for goal in goals:
            search = _Search(self.stretch, goal)
            for state, (cost, path) in self.ways.items():
                found = search.cheapest(state)
                if found:
                    way = (cost + found[0], path + found[1])
                    reached[goal[0]] = min(way, reached.get(goal[0], way))
        self.ways, self.stretch = reached, []

    def result(self) -> tuple[int, int, int, int, int, int, str]:
        self.settle([(EMPTY, ASSISTANT)])
        cost, path = self.ways[EMPTY]
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        _, truncated, blank, duplicate = self.counts
        return min(gaps, 2**63 - 1), blank, duplicate, truncated, self.illegal, cost, path


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, fault) with each conversation's turns in one partition and in order.

    Order: turn with nulls first, then role and text, so that ties have one
    order too. ``fault`` is the first that applies: 2 blank, 3 role and text seen
    earlier, 1 cut off (the last visible character ends no sentence), else 0. A
    null role or text counts as one space.
    """
    from pyspark.sql import Window

    filled = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    fault = (
        F.when(~F.col("text").rlike(f"[^{SPACE}]"), 2)
        .when(F.col("seen") > 1, 3)
        .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), 1)
        .otherwise(0)
    )
    return (
        filled.withColumn("seen", F.row_number().over(same))
        .withColumn("fault", fault)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "seen")
        .select("conv_id", "turn", "role", "text", "fault")
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation of :func:`ordered_turns`: its faults and its cheapest edits.

    Columns: ``conv_id``; ``gaps`` in the turn numbers, repeats and nulls left
    out; the numbers of ``blank``, ``duplicate`` and ``truncated`` turns;
    ``illegal`` successions of roles; the edits' ``cost``; and ``audit``, the
    edits' initials. Turns without a ``conv_id`` form one conversation.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = StructType(
        [
            turns.schema["conv_id"],
            *StructType.fromDDL(
                "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
            ),
        ]
    )

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def plans() -> Iterator[tuple]:
            for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0]):
                conversation = _Conversation()
                for _, turn, initial, fault in rows:
                    conversation.add(turn, initial, fault)
                yield conv_id, *conversation.result()

        yield from _batches(plans(), to_arrow_schema(schema))

    return turns.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault").mapInArrow(plan, schema)


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: (conv_id, position from 0, role, text), in order within partitions.

    ``plans`` has the ``audit`` of each conversation in ``turns``. Only one
    conversation's edits are in memory at a time, never its texts.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL("position long, role string, text string")])
    kind = "cast(null as {0}) as {1}"
    script = plans.selectExpr(
        "conv_id", "0 as kind", kind.format("bigint", "turn"), "audit as role", "'' as text", "0 as fault"
    )
    both = (
        script.unionByName(turns.selectExpr("conv_id", "1 as kind", "turn", "role", "text", "fault"))
        .repartition("conv_id")
        # A repeated turn sorts behind the turn that it repeats: equal rows differ in their fault alone.
        .sortWithinPartitions("conv_id", "kind", F.asc_nulls_first("turn"), "role", "text", F.col("fault") == 3)
    )

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repaired() -> Iterator[tuple]:
            for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0]):
                audit, state, position = next(rows)[1], EMPTY, 0
                for step in audit:
                    role, text = next(rows)[1:] if step != "I" else ("", "")
                    if step == "D":
                        continue
                    if step == "K":
                        state = KEPT[state, role[:1]]
                    else:
                        role, state = ROLE_DUE[state], DUE[state]
                    yield conv_id, position, role, text
                    position += 1

        yield from _batches(repaired(), to_arrow_schema(schema), 256)

    return both.select("conv_id", "role", "text").mapInArrow(edit, schema)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation of :func:`apply_repairs`, written as ``role:text`` lines."""
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = StructType([repaired.schema["conv_id"], *StructType.fromDDL("repaired_sha256 string")])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0]):
                total, between = hashlib.sha256(), b""
                for _, role, text in rows:
                    total.update(between + f"{role}:{text}".encode())
                    between = b"\n"
                yield conv_id, total.hexdigest()

        yield from _batches(digests(), to_arrow_schema(schema))

    return repaired.select("conv_id", "role", "text").mapInArrow(digest, schema)


def repair_report(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation: :func:`plan_repairs` and ``repaired_sha256``.

    ``ids`` names conversations (``conv_id``) that get a row even if no turn of
    theirs is left: zeros, no edits and the digest of an empty text. An empty
    table gives no other rows.
    """
    turns = ordered_turns(conversations)
    plans = plan_repairs(turns)
    digests = conversation_digests(apply_repairs(turns, plans)).withColumnRenamed("conv_id", "repaired_id")
    known = (plans if ids is None else plans.select("conv_id").union(ids.select("conv_id"))).select(
        F.col("conv_id").alias("id")
    )
    found = (
        known.distinct()
        .join(plans, F.col("id").eqNullSafe(F.col("conv_id")), "left")
        .join(digests, F.col("id").eqNullSafe(F.col("repaired_id")), "left")
    )
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.select(
        F.col("id").alias("conv_id"),
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in numbers],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )
