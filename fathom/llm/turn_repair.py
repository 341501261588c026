"""Repair conversations whose turns are missing, repeated, cut off or out of role, at the least cost.

A repaired conversation is an optional system turn and then pairs of a user and an assistant turn.
It costs nothing to keep a turn, and INSERT, REROLE or DELETE to add, relabel or drop one. Blank
turns and repeats are always dropped, and a truncated turn that stays costs TRUNCATED more.

The cheapest edits come from dynamic programming over rows that Spark sorts by conversation and
turn. The first stream runs from the last turn to the first and knows what the rest of a
conversation costs in each state, so only four numbers pass from batch to batch. It keeps what
to do in each state as two bytes for a turn. These choices leave as rows of at most CHOICES turns,
so a conversation of any length takes little memory. The second stream runs from the first turn
on, meets the choices in front of their turns, and follows them.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.llm.anchors import stored

INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3
#: Turns whose choices travel in one row, at most.
CHOICES = 1 << 15
#: Repaired turns that leave in one batch, about.
BATCH = 4096
SPACE = " \t\n\x0b\x0c\r"

# What a repaired conversation can end with so far, and the turn that may be added next.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = [USER, USER, ASSISTANT, USER]
ROLE = ["", "system", "user", "assistant"]
#: The cost of a proper end from each state: the pair that is open must be closed.
AT_END = (0, 2 * INSERT, INSERT, 0)


def options(initial: str, fault: str) -> list[list[tuple[int, str, int]]]:
    """For each state, what can be done with a turn: (cost, edits, state after it).

    The edits are up to two insertions (more would go round in circles), and then D, K or R.
    """
    found = []
    for before in range(4):
        here = []
        state, edits, cost = before, "", 0
        for _ in range(3):
            here.append((cost + DELETE, edits + "D", state))
            if fault not in ("blank", "duplicate"):
                kept = cost + (TRUNCATED if fault == "truncated" else 0)
                if initial == "s" and state == NOTHING:
                    here.append((kept, edits + "K", SYSTEM))
                if initial == ROLE[NEXT[state]][0]:
                    here.append((kept, edits + "K", NEXT[state]))
                here.append((kept + REROLE, edits + "R", NEXT[state]))
            state, edits, cost = NEXT[state], edits + "I", cost + INSERT
        found.append(here)
    return found


@lru_cache(maxsize=None)
def choose(ahead: tuple[int, ...], initial: str, fault: str) -> tuple[int, tuple[int, ...], int]:
    """The best choice of each state in four bits, and the costs from this turn on, as differences and their least.

    `ahead` holds the cost of all later turns in each state. They differ by a few edits at most,
    so few different arguments occur. Of equally cheap edits the first in the alphabet win.
    """
    code, costs = 0, []
    for state, here in enumerate(options(initial, fault)):
        cost, edits, _ = min((cost + ahead[after], edits, after) for cost, edits, after in here)
        code |= (len(edits) - 1 << 2 | "DKR".index(edits[-1])) << 4 * state
        costs.append(cost)
    return code, tuple(c - min(costs) for c in costs), min(costs)


def _known(initial: str) -> str:
    return initial if initial in ("s", "u", "a") else "?"


def plan(batches: Iterator[pd.DataFrame], most: int = CHOICES) -> Iterator[pd.DataFrame]:
    """Choices for all turns, from turns in descending order, `most` in a row.

    The row of a conversation's first turns has its totals.
    """
    talk, out = None, []

    def leave(last: bool) -> None:
        totals = {c: talk[c] if last else None for c in TOTALS}
        if last:
            totals["cost"] = talk["cost"] + talk["ahead"][NOTHING]
            turns = talk["turns"]
            totals["gaps"] = turns[0] - turns[1] + 1 - turns[2] if turns else 0
        out.append({"conv": talk["conv"], **talk["at"], "choices": np.array(talk["codes"][::-1], "<u2").tobytes(), **totals})
        talk["codes"] = []

    for batch in batches:
        for conv, turn, role, digest, again, fault in zip(*(batch[c].tolist() for c in ("conv", "turn", "role", "digest", "again", "fault")), strict=True):
            if talk is None or talk["conv"] != conv:
                if talk is not None:
                    leave(True)
                talk = {"conv": conv, "codes": [], "ahead": AT_END, "turns": None, "later": None, **dict.fromkeys(TOTALS, 0)}
            elif len(talk["codes"]) == most:
                leave(False)
            if again > 1 and fault != "blank":
                fault = "duplicate"
            initial = role[:1]
            code, talk["ahead"], least = choose(talk["ahead"], _known(initial), fault)
            talk["codes"].append(code)
            talk["cost"] += least
            if fault:
                talk[fault] += 1
            if talk["later"] is not None and initial + talk["later"] not in ("su", "ua", "au"):
                talk["illegal"] += 1
            talk["later"], talk["at"] = initial, {"turn": turn, "role": role, "digest": digest}
            if turn:
                last_turn, later_turn, different = talk["turns"] or (int(turn), None, 0)
                talk["turns"] = last_turn, int(turn), different + (later_turn != int(turn))
        if len(out) >= BATCH:
            yield pd.DataFrame(out)
            out.clear()
    if talk is not None:
        leave(True)
        yield pd.DataFrame(out)


def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All turns with their edits, and inserted ones, from turns in ascending order behind the rows of their choices."""
    conv, state, place, codes, out = None, NOTHING, 0, deque(), []

    def add(edit: str, turn: str, role: str, text: str) -> None:
        nonlocal place
        place += 1
        out.append((conv, place, edit, turn, role, text))

    def insert(times: int) -> None:
        nonlocal state
        for _ in range(times):
            state = NEXT[state]
            add("I", "", ROLE[state], "")

    for batch in batches:
        for this, turn, role, text, choices in zip(*(batch[c].tolist() for c in ("conv", "turn", "role", "text", "choices")), strict=True):
            if this != conv:
                insert(AT_END[state] // INSERT)
                conv, state, place = this, NOTHING, 0
            if choices is not None:
                codes.extend(np.frombuffer(choices, "<u2").tolist())
                continue
            code = codes.popleft() >> 4 * state & 15
            insert(code >> 2)
            edit = "DKR"[code & 3]
            if edit == "K":
                state = SYSTEM if state == NOTHING and role[:1] == "s" else NEXT[state]
            elif edit == "R":
                state = NEXT[state]
                role = ROLE[state]
            add(edit, turn, role, text)
        if len(out) >= BATCH:
            yield pd.DataFrame(out, columns=REPAIRED)
            out.clear()
    insert(AT_END[state] // INSERT)
    yield pd.DataFrame(out, columns=REPAIRED)


def digests(turns: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The edits of each conversation in order, and the SHA-256 of its repaired turns, from repaired turns in order."""
    conv, edits, said, out = None, [], None, []

    def leave() -> None:
        if said is not None:
            out.append((conv, "".join(edits), said.hexdigest()))

    for batch in turns:
        for this, edit, role, text in zip(*(batch[c].tolist() for c in ("conv", "edit", "role", "text")), strict=True):
            if said is None or this != conv:
                leave()
                conv, edits, said, first = this, [], hashlib.sha256(), True
            edits.append(edit)
            if edit != "D":
                said.update(f"{'' if first else chr(10)}{role}:{text}".encode())
                first = False
        if len(out) >= BATCH:
            yield pd.DataFrame(out, columns=DIGESTS)
            out.clear()
    leave()
    yield pd.DataFrame(out, columns=DIGESTS)


TOTALS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
REPAIRED = ["conv", "place", "edit", "turn", "role", "text"]
DIGESTS = ["conv", "audit", "repaired_sha256"]


def _rows(turns: DataFrame) -> DataFrame:
    """Turns under plain names. Ids become text, since a null would turn a column of numbers into floats."""
    said = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    return turns.select(F.col("conv_id").alias("id"), F.col("turn").cast("long").alias("at"), *said).withColumn("digest", F.unhex(F.sha2("text", 256)))


def _text(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


class Repairs:
    """The repairs of all conversations of a table, planned once and stored.

    `turns` has conv_id, turn, role and text; other columns are ignored. Turns are ordered by
    turn, nulls first, then by role and text. A null role or text counts as one space, so such
    a text is blank, and such a role can't be kept. Repeated rows are duplicates. All turns
    without a conv_id are one conversation.
    """

    def __init__(self, turns: DataFrame, most: int = CHOICES):
        self.rows = _rows(turns)
        self.type = turns.schema["conv_id"].dataType.simpleString()
        trimmed = F.rtrim("text", F.lit(SPACE))
        fault = F.when(trimmed == "", "blank").when(~F.substring(trimmed, -1, 1).isin(".", "!", "?"), "truncated").otherwise("")
        # The count of repeats and the stream both keep to the rows of a conversation, so texts stay behind and the rest moves once.
        light = self.rows.select("id", "at", "role", "digest", fault.alias("fault")).repartition("id")
        light = light.selectExpr("*", "row_number() over (partition by id, role, digest order by at nulls first) as again")
        light = (light.sortWithinPartitions(F.desc_nulls_last("id"), F.desc_nulls_last("at"), F.desc("role"), F.desc("digest"), F.desc("again"))
                 .select(_text("id").alias("conv"), _text("at").alias("turn"), "role", "digest", "again", "fault"))
        totals = ", ".join(f"{c} long" for c in TOTALS)
        self.choices = stored(light.mapInPandas(lambda b: plan(b, most), f"conv string, turn string, role string, digest binary, choices binary, {totals}"), "turn-repairs")

    def _in_order(self) -> DataFrame:
        """Turns in order, each behind the row that holds its choice."""
        ids = [F.expr(f"cast(nullif({a}, '') as {t})").alias(b) for a, b, t in (("conv", "id", self.type), ("turn", "at", "long"))]
        choices = self.choices.select(*ids, "role", "digest", "choices")
        return (self.rows.unionByName(choices, allowMissingColumns=True).repartition("id")
                .sortWithinPartitions("id", "at", "role", "digest", F.isnull("choices"))
                .select(_text("id").alias("conv"), _text("at").alias("turn"), "role", "text", "choices"))

    def turns(self) -> DataFrame:
        """Every turn, also dropped ones, and those that were added.

        Returns conv_id, place (from 1), edit (K kept, R given another role, D dropped, I added),
        turn, role and text. Without the dropped turns, this is the repaired conversation.
        """
        done = self._in_order().mapInPandas(follow, "conv string, place long, edit string, turn string, role string, text string")
        return done.select(self._id(), "place", "edit", F.expr("cast(nullif(turn, '') as long)").alias("turn"), "role", "text")

    def summary(self) -> DataFrame:
        """One row per conversation: its faults, what the repair costs, and digests of the repair.

        Returns conv_id, gaps (turn numbers missing between the first and the last), blank,
        duplicate, truncated, illegal (neighbours whose roles can't follow each other), cost,
        audit (the edits in order) and repaired_sha256 (`role:text` of the repaired turns, joined
        by line breaks).
        """
        done = self._in_order().mapInPandas(lambda b: digests(follow(b)), "conv string, audit string, repaired_sha256 string")
        return self.choices.where("cost is not null").select("conv", *TOTALS).join(done, "conv").select(self._id(), *TOTALS, "audit", "repaired_sha256")

    def _id(self) -> Column:
        return F.expr(f"cast(nullif(conv, '') as {self.type})").alias("conv_id")


def repair_summary(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """`Repairs.summary` with a row for every conv_id of `conversations`, also where no turn is left: nothing to repair."""
    every = conversations.select(F.col("conv_id").alias("id")).distinct()
    found = Repairs(turns).summary()
    none = {c: 0 for c in TOTALS} | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return (every.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left")
            .select(F.col("id").alias("conv_id"), *(F.coalesce(c, F.lit(v)).alias(c) for c, v in none.items())))
