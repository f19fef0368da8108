"""Conversations mended to alternate between user and assistant, by the cheapest edits.

A sound conversation is empty or has user and assistant in turns, a system turn
before them at most.  Blank turns and repeats of an earlier turn have to go; a turn
whose text breaks off may stay at a price.  Edits, by their initials:

    K  keep a turn                          0
    R  make it a user or assistant turn     1
    D  delete it                            2
    I  insert an empty turn                 5

and 5 for each turn kept that breaks off.  The edits are found by iterative
deepening: a depth-first search that tries edits in the order of their initials and
gives up where the cost so far and the least cost known of the rest pass the bound.
Each failure raises what is known of the rest there; the next bound is what is then
known of the whole.  So the first way through is a cheapest one, and of those the
first in the order of its initials.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"
_DELETE, _INSERT, _REROLE, _BROKEN = 2, 5, 1, 5
#: What may come next after nothing, a system, a user and an assistant turn, and where that leads.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_WANTED = "uuau"
_AFTER = (_USER, _USER, _ASSISTANT, _USER)
#: What is left of a long conversation is priced first, from the end, in stretches of so many turns.
_STRETCH = 20


def _moves(initials: str, faults: str, i: int, last: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits open at turn i after `last`, in the order of their initials: initial, cost, next turn, what is then last."""
    if i == len(initials):
        yield "I", _INSERT, i, _AFTER[last]
        return
    yield "D", _DELETE, i + 1, last
    yield "I", _INSERT, i, _AFTER[last]
    if faults[i] in (BLANK, DUPLICATE):
        return
    price = _BROKEN if faults[i] == TRUNCATED else 0
    if initials[i] == _WANTED[last]:
        yield "K", price, i + 1, _AFTER[last]
        return
    if last == _NOTHING and initials[i] == "s":
        yield "K", price, i + 1, _SYSTEM
    yield "R", _REROLE + price, i + 1, _AFTER[last]


def cheapest_edits(initials: str, faults: str) -> tuple[str, int]:
    """The edits' initials and their cost, for the turns' role initials and their faults."""
    n = len(initials)
    least = [0] * (n + 1)
    failed: dict[tuple[int, int], int] = {}

    def rest(i: int, last: int) -> int:
        return failed.get((i, last), least[i])

    def first_way(start: int, last: int, goal: int = n) -> tuple[str, int]:
        """The edits from turn `start` up to turn `goal`, the rest of which has its true price; their cost, rest included."""
        while True:
            bound, edits = rest(start, last), []
            stack = [[start, last, bound, 0, _moves(initials, faults, start, last), None]]
            while stack:
                i, last_here, left, price, moves, lowest = stack[-1]
                if i == goal and (goal < n or last_here in (_NOTHING, _ASSISTANT)):
                    return "".join(edits), bound
                for edit, cost, j, then in moves:
                    total = cost + rest(j, then)
                    if total <= left:
                        edits.append(edit)
                        stack.append([j, then, left - cost, cost, _moves(initials, faults, j, then), None])
                        break
                    lowest = total if lowest is None else min(lowest, total)
                    stack[-1][5] = lowest
                else:
                    failed[i, last_here] = lowest
                    stack.pop()
                    if stack:
                        edits.pop()
                        above = stack[-1]
                        above[5] = price + lowest if above[5] is None else min(above[5], price + lowest)

    goal = n
    while goal:
        start = max(goal - _STRETCH, 0)
        for i in reversed(range(start, goal)):
            least[i] = least[i + 1] + (0 if faults[i] == SOUND else _DELETE)
        if start:
            least[start] = min(first_way(start, last, goal)[1] for last in range(4))
        goal = start
    return first_way(0, _NOTHING)


def _edits(initials: pd.Series, faults: pd.Series) -> pd.DataFrame:
    known, out = {}, []
    for key in zip(initials, faults):
        if key not in known:
            audit, cost = cheapest_edits(*key)
            origin, i = [], 0
            for edit in audit:
                if edit != "D":
                    origin.append(-1 if edit == "I" else i)
                i += edit != "I"
            known[key] = audit, cost, origin
        out.append(known[key])
    return pd.DataFrame(out, columns=["audit", "cost", "origin"])


def _fault(text: Column, repeated: Column) -> Column:
    end = F.rtrim(text, F.lit(SPACE))
    return (F.when(end == "", BLANK).when(repeated, DUPLICATE)
            .when(F.substring(end, -1, 1).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED))


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong with it, the edits, and its turns after them.

    conversations has conv_id, turn, role and text; other columns are left out.
    gaps counts turn numbers missing between the first and the last; blank, duplicate
    and truncated count turns by their first fault; illegal counts neighbours whose
    roles don't follow each other; cost and audit tell the edits, and turns holds
    (role, text).  Turns are taken by number, null first, then by role and text.  Null
    roles and texts are empty ones, a repeated row is a duplicate turn, and rows
    without conv_id make one conversation.  An empty table gives no rows.  A
    conversation must fit in one row (two gigabytes).
    """
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    rows = conversations.select("conv_id", "turn", role, text).repartition("conv_id")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    judged = rows.withColumn("fault", _fault(F.col("text"), again))
    whole = judged.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text", "fault"))).alias("rows"))

    initial = F.transform("rows", lambda r: F.when(r.role.rlike("^[sua]"), F.substring(r.role, 1, 1)).otherwise("-"))
    numbers = F.col("rows.turn")
    told = whole.select(
        "conv_id", "rows", F.array_join(initial, "").alias("initials"), F.array_join("rows.fault", "").alias("faults"),
        F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_compact(F.array_distinct(numbers))), F.lit(0)).cast("long").alias("gaps"),
    ).withColumn("found", F.pandas_udf(_edits, "audit string, cost long, origin array<int>")("initials", "faults"))

    origin = F.col("found.origin")

    def repaired(source: Column, place: Column) -> Column:
        row = F.get("rows", source)
        wanted = F.when((F.size(origin) % 2 == 1) & (place == 0), "system").when((place + F.size(origin)) % 2 == 0, "user").otherwise("assistant")
        kept = F.substring(row.role, 1, 1) == F.substring(wanted, 1, 1)
        return F.struct(F.when((source >= 0) & kept, row.role).otherwise(wanted).alias("role"),
                        F.when(source >= 0, row.text).otherwise("").alias("text"))

    def count(fault: str) -> Column:
        return F.regexp_count("faults", F.lit(fault)).cast("long")

    return told.select(
        "conv_id", "gaps", count(BLANK).alias("blank"), count(DUPLICATE).alias("duplicate"), count(TRUNCATED).alias("truncated"),
        (F.length("initials") - 1 - F.regexp_count("initials", F.lit("(?=su|ua|au)"))).cast("long").alias("illegal"),
        F.col("found.cost").alias("cost"), F.col("found.audit").alias("audit"), F.transform(origin, repaired).alias("turns"))
