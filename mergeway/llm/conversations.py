"""Chat turns mended so that roles alternate, by the cheapest edits.

A repaired conversation is empty, or it has an optional system turn and then pairs of a user's and an assistant's turn.
Turns can be kept, given another role or deleted, and empty turns can be inserted. What the rest of a
conversation costs at least depends only on the turns left and on the role of the last turn so far. These costs
are worked out from the end backwards and stored only at checkpoints, about a square root of all turns apart.
Then a walk from the beginning works out one block's costs again at a time, and takes at each turn the first
edit in alphabetical order that still leads to the least total.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice
from math import inf, isqrt
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mergeway.llm.tables import settle

BLANKS = " \t\n\x0b\x0c\r"
#: The states are the role of the last turn so far: none yet, system, user, assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)
#: The role that the next turn has, unless it is the system turn at the beginning.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = (None, "system", "user", "assistant")
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: Turns are one byte each: the state that their role leads to (0 for other roles), and what is wrong with them.
CUT, UNUSABLE = 4, 8


def _moves(turn: int) -> list[list[tuple[str, int, int]]]:
    """For each state the edits of a turn in alphabetical order, each with its cost and the state after it."""
    moves = []
    for state in range(4):
        found = [("D", DELETE, state)]
        if turn != UNUSABLE:
            role, extra = turn % CUT, TRUNCATED if turn & CUT else 0
            if role and (role == NEXT[state] or (role == SYSTEM and state == NONE)):
                found.append(("K", KEEP + extra, role))
            found.append(("R", REROLE + extra, NEXT[state]))
        moves.append(found)
    return moves


MOVES = [_moves(turn) for turn in range(UNUSABLE + 1)]


def _with_inserts(least: list[float]) -> list[float]:
    """Costs from each state when empty turns may be inserted first."""
    user, assistant = min(least[USER], INSERT + least[ASSISTANT]), min(least[ASSISTANT], INSERT + least[USER])
    return [min(least[NONE], INSERT + user), min(least[SYSTEM], INSERT + user), user, assistant]


#: A conversation may end before its first turn or after an assistant's.
AT_END = _with_inserts([0, inf, inf, 0])


def _costs(turns: bytes, ahead: list[float]) -> Iterator[list[float]]:
    """The costs before each of ``turns``, from the last to the first, given those after them."""
    for turn in reversed(turns):
        ahead = _with_inserts([min([cost + ahead[then] for _, cost, then in moves]) for moves in MOVES[turn]])
        yield ahead


def cheapest_edits(turns: bytes) -> Iterator[tuple[str, int | None, int, int]]:
    """Edits in order: letter, the turn's place (none for inserted ones), the role after it and the cost."""
    size = isqrt(len(turns)) + 1
    ahead, checkpoints = AT_END, []
    for first in reversed(range(0, len(turns), size)):
        checkpoints.append(ahead)
        for costs in _costs(turns[first : first + size], ahead):
            ahead = costs
    state = NONE
    for first in range(0, len(turns), size):
        block, after = turns[first : first + size], checkpoints.pop()
        costs = [after, *_costs(block, after)]
        for at, turn in enumerate(block, first):
            here, ahead = costs.pop(), costs[-1]
            letter = "I"
            while letter == "I":
                tight = [move for move in MOVES[turn][state] if move[1] + ahead[move[2]] == here[state]]
                if INSERT + here[NEXT[state]] == here[state]:
                    tight.append(("I", INSERT, NEXT[state]))
                letter, cost, state = min(tight)
                yield letter, None if letter == "I" else at, state, cost
    while AT_END[state]:
        state = NEXT[state]
        yield "I", None, state, INSERT


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``turns`` in order and with their faults, written to the shared folder.

    Takes ``conv_id, turn, role, text``. Returns ``conv_id, at`` (from 0), ``turn, role, text``, ``fault``,
    ``misplaced`` (its role can't follow the one before) and ``new_turn`` (no row before has its turn number).
    Turns are ordered by ``turn`` (null first), role and text. Null roles and texts count as one space. The first
    fault that applies counts: ``blank`` (nothing but white space), ``duplicate`` (an earlier turn has the same
    role and text), ``truncated`` (doesn't end with a full stop, question or exclamation mark).
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    initial, before = F.substring("role", 1, 1), F.lag(F.substring("role", 1, 1)).over(order)
    shown = F.btrim("text", F.lit(BLANKS))
    same = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy("at")
    fault = (
        F.when(shown == "", "blank").when(F.row_number().over(same) > 1, "duplicate").when(~F.substring(shown, -1, 1).isin(".", "!", "?"), "truncated")
    )
    placed = rows.select(
        "conv_id",
        (F.row_number().over(order) - 1).alias("at"),
        "turn",
        "role",
        "text",
        (before.isNotNull() & ~F.concat(before, initial).isin("su", "ua", "au")).alias("misplaced"),
        (F.col("turn").isNotNull() & ~F.coalesce(F.lag("turn").over(order) == F.col("turn"), F.lit(False))).alias("new_turn"),
    )
    return settle(placed.withColumn("fault", fault), "ordered-turns")


def _code(role: Column, fault: Column) -> Column:
    initial = F.substring(role, 1, 1)
    state = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    return F.when(fault.isin("blank", "duplicate"), UNUSABLE).when(fault == "truncated", state + CUT).otherwise(state).cast("int")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _in_order(rows: DataFrame, by: str, work: Callable[[Iterator[tuple]], Iterator[tuple]], returns: dict[str, str]) -> DataFrame:
    """``work`` on each conversation's ``rows`` as they stream by in order.

    It yields the columns that ``returns`` names, each a ``long`` or ``string``; the ``conv_id`` goes before them.
    """
    fields = [pa.field(name, pa.int64() if kind == "long" else pa.string()) for name, kind in returns.items()]
    schema = ", ".join(f"{name} {kind}" for name, kind in returns.items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            own = pa.schema([first.schema.field("conv_id"), *fields])
            turns = _rows(chain([first], batches))
            found = ((conv_id, *row) for conv_id, some in groupby(turns, itemgetter(0)) for row in work(some))
            while some := list(islice(found, 10_000)):
                yield pa.RecordBatch.from_pylist([dict(zip(own.names, row, strict=True)) for row in some], own)

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", by)
    return ordered.mapInArrow(run, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {schema}")


def repair_conversations(ordered: DataFrame) -> DataFrame:
    """The edits of each conversation of ``ordered_turns``, with the turns that they leave.

    ``conv_id, step`` (from 0), ``edit`` (K keep, R change the role, D delete, I insert), ``cost``, and the ``role`` and
    ``text`` after it (null for deleted turns, empty text for inserted ones). A conversation's turns go through one task
    in order, as one byte each, so a very long one takes little memory. Texts are joined to the edits afterwards.
    """

    def edits(turns: Iterator[tuple]) -> Iterator[tuple]:
        for step, (letter, at, state, cost) in enumerate(cheapest_edits(bytes(map(itemgetter(2), turns)))):
            yield step, letter, at, ROLES[state], cost

    codes = ordered.select("conv_id", "at", _code(F.col("role"), F.col("fault")).alias("code"))
    found = _in_order(codes, "at", edits, {"step": "long", "edit": "string", "at": "long", "next_role": "string", "cost": "long"})
    texts = ordered.select(F.col("conv_id").alias("of"), F.col("at").alias("place"), "role", "text")
    joined = found.join(texts, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("at") == F.col("place")), "left")
    kept = F.col("edit") != "D"
    return joined.select(
        "conv_id",
        "step",
        "edit",
        "cost",
        F.when(kept, F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("next_role"))).alias("role"),
        F.when(kept, F.coalesce("text", F.lit(""))).alias("text"),
    )


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """One row for each conversation: ``conv_id, cost, audit`` (its edits' letters) and ``repaired_sha256``.

    The hash is that of the repaired turns as ``role:text``, joined by line breaks. It is fed turn by turn, so no task
    holds a conversation's texts.
    """

    def summary(edits: Iterator[tuple]) -> Iterator[tuple]:
        total, audit, digest, between = 0, [], hashlib.sha256(), ""
        for _, _, letter, cost, role, text in edits:
            total += cost
            audit.append(letter)
            if role is not None:
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
        yield total, "".join(audit), digest.hexdigest()

    return _in_order(repaired, "step", summary, {"cost": "long", "audit": "string", "repaired_sha256": "string"})


def count_faults(ordered: DataFrame) -> DataFrame:
    """One row for each conversation: turn numbers missing between its first and last (``gaps``), and turns by fault."""
    faults = [F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")]
    numbers = F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")
    return ordered.groupBy("conv_id").agg(F.coalesce(numbers, F.lit(0)).alias("gaps"), *faults, F.count_if("misplaced").alias("illegal"))
