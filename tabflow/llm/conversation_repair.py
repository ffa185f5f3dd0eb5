"""Repairing the turn structure of conversations by the cheapest edits.

A sound conversation is empty, or has an optional system turn and then user and assistant turns
in pairs.  Rows are kept (K, no cost), given the role user or assistant (R, 3), deleted (D, 4;
always for blank and duplicate rows) or preceded by an inserted empty turn (I, 3); a truncated row
that stays costs 3 more.  Of equally cheap repairs the one whose letters come first in ASCII counts.

Four states tell how far a conversation is: nothing yet, after the system turn, after a user
turn, after an assistant turn.  The search divides a conversation in the middle: costs of reaching
each state run forward to there, costs of ending well run backward, and the best crossing splits
the task in two (Hirschberg).  So it holds eight numbers, not a table of all rows and states.
Spark sends one short code per row to the search; texts never leave the JVM.

Rows are taken by turn, null turns first; rows of one turn by role and text.  Null role and text
count as one space.  A conversation is a single row of the result and must fit into one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ArrowUDFType, arrow_udf

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
WHITE_SPACE = " \t\n\v\f\r"
SOUND_PAIRS = ("su", "ua", "au")
#: By state: the state after a user or assistant turn that fits there, that turn's role, and turns missing at the end.
NEXT, ROLE, MISSING = (2, 2, 3, 2), ("user", "user", "assistant", "user"), (0, 2, 1, 0)
STATES = range(4)
INFINITE = float("inf")
PLAN = "struct<audit:string,cost:long,illegal:long,turns:array<struct<row:int,role:string>>>"


def after_kept(state: int, initial: str) -> int | None:
    """The state after a kept row with this role initial, or None where it does not fit."""
    if initial == "s":
        return 1 if state == 0 else None
    return NEXT[state] if ROLE[state][0] == initial else None


@lru_cache(maxsize=None)
def steps(code: str) -> list[tuple[int, int, int, str]]:
    """The best way over one row between any two states: from, to, cost and letters.

    ``code`` is the role's initial and the fault: b blank, d duplicate, t truncated, - none.
    Letters of a step end with the row's own, so no step's letters begin another's.
    """
    initial, fault = code
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for start in STATES:
        state = start
        for inserted in range(3):
            ways = [(state, DELETE_COST, DELETE)]
            if fault not in "bd":
                stays = TRUNCATED_COST * (fault == "t")
                ways += [(after_kept(state, initial), stays, KEEP), (NEXT[state], stays + REROLE_COST, REROLE)]
            for end, cost, letter in ways:
                if end is not None:
                    way = (cost + INSERT_COST * inserted, INSERT * inserted + letter)
                    best[start, end] = min(best.get((start, end), way), way)
            state = NEXT[state]
    return [(start, end, *way) for (start, end), way in best.items()]


def forward(codes: list[str], start: int) -> tuple[list[float], list[int]]:
    """Least cost from ``start`` to each state over all rows, and the order of the letters that lead there."""
    costs, ranks = [INFINITE] * 4, [0] * 4
    costs[start] = 0
    for code in codes:
        found = [(INFINITE, 0, "")] * 4
        for a, b, cost, letters in steps(code):
            way = (costs[a] + cost, ranks[a], letters)
            if way < found[b]:
                found[b] = way
        costs = [way[0] for way in found]
        order = sorted(STATES, key=lambda s: found[s][1:])
        ranks = [order.index(s) for s in STATES]
    return costs, ranks


def backward(codes: list[str], costs: list[float]) -> list[float]:
    """Least cost from each state over all rows, given the cost of ending in each."""
    for code in reversed(codes):
        before = [INFINITE] * 4
        for a, b, cost, _ in steps(code):
            before[a] = min(before[a], cost + costs[b])
        costs = before
    return costs


def crossing(codes: list[str], start: int, ending: list[float]) -> tuple[int, int]:
    """The state to be in after ``codes`` so that the whole is cheapest and its letters come first; the cost."""
    costs, ranks = forward(codes, start)
    total, _, state = min((costs[s] + ending[s], ranks[s], s) for s in STATES)
    return state, total


def letters_between(codes: list[str], start: int, end: int) -> str:
    """The letters of the best way over all rows from one state to another."""
    if len(codes) == 1:
        return next(letters for a, b, _, letters in steps(codes[0]) if (a, b) == (start, end))
    middle = len(codes) // 2
    ending = [0 if s == end else INFINITE for s in STATES]
    state, _ = crossing(codes[:middle], start, backward(codes[middle:], ending))
    return letters_between(codes[:middle], start, state) + letters_between(codes[middle:], state, end)


@lru_cache(maxsize=20_000)
def plan(text: str) -> dict:
    """The edits of a conversation, from two characters per row (see ``steps``).

    ``turns`` lists the repaired conversation: each turn's row, null if inserted, and its new
    role, null if kept.
    """
    codes = [text[i:i + 2] for i in range(0, len(text), 2)]
    illegal = sum(a[0] + b[0] not in SOUND_PAIRS for a, b in zip(codes, codes[1:]))
    if not codes:
        return {"audit": "", "cost": 0, "illegal": 0, "turns": []}
    end, cost = crossing(codes, 0, [INSERT_COST * n for n in MISSING])
    audit = letters_between(codes, 0, end) + INSERT * MISSING[end]
    turns, row, state = [], 0, 0
    for letter in audit:
        if letter != DELETE:
            turns.append({"row": None if letter == INSERT else row, "role": None if letter == KEEP else ROLE[state]})
            state = after_kept(state, codes[row][0]) if letter == KEEP else NEXT[state]
        row += letter != INSERT
    return {"audit": audit, "cost": cost, "illegal": illegal, "turns": turns}


def plans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    kind = pa.struct([("audit", pa.string()), ("cost", pa.int64()), ("illegal", pa.int64()),
                      ("turns", pa.list_(pa.struct([("row", pa.int32()), ("role", pa.string())])))])
    for codes in batches:
        yield pa.array([plan(c) for c in codes.to_pylist()], kind)


def repair_conversations(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row for each ``key`` of ``turns`` (columns turn, role, text; others are ignored).

    Returns the key, gaps (turn numbers missing between the first and the last), rows by their
    first fault (blank, duplicate, truncated), illegal (neighbours whose roles cannot follow each
    other), the cost and the letters of the repair, and ``repaired``, its turns as (role, text).
    """
    rows = turns.select(F.col(key).alias("key"), F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]).repartition("key")
    seen = F.row_number().over(Window.partitionBy("key", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    said = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (F.when(said == "", "b").when(F.col("seen"), "d").when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "t").otherwise("-"))
    initial = F.left("role", F.lit(1))
    code = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("x"), fault)
    rows = rows.withColumn("seen", seen).select("key", "turn", "role", "text", "seen", code.alias("code"))
    faults = {"blank": "b", "duplicate": "d", "truncated": "t"}
    whole = rows.groupBy("key").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.right("code", F.lit(1)) == letter).alias(name) for name, letter in faults.items()],
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "seen", "code"))).alias("rows"))
    codes = F.array_join(F.transform("rows", lambda r: r["code"]), "")
    planned = whole.withColumn("plan", arrow_udf(plans, PLAN, ArrowUDFType.SCALAR_ITER)(codes))

    def turn(t):
        row = F.get(F.col("rows"), t["row"])
        return F.struct(F.coalesce(t["role"], row["role"]).alias("role"), F.coalesce(row["text"], F.lit("")).alias("text"))

    return planned.select(F.col("key").alias(key), "gaps", *faults, "plan.illegal", "plan.cost", "plan.audit",
                          F.transform("plan.turns", turn).alias("repaired"))
