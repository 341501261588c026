"""Repairs of conversations against every possible way to edit them. All turns are made up."""

import hashlib
import random
import re
from itertools import product

import pytest

from fathom.llm.turn_repair import Repairs, repair_summary

SPACE = " \t\n\x0b\x0c\r"
TURNS = "conv_id long, turn long, role string, text string, place string"


def faults_of(turns):
    seen, out = set(), []
    for turn in turns:
        text = turn[1].strip(SPACE)
        out.append("" if text and turn not in seen and text[-1] in ".!?" else "truncated" if text and turn not in seen else "duplicate" if text else "blank")
        seen.add(turn)
    return out


def cheapest(turns):
    """(cost, edits, repaired turns) of the best of all ways to edit a short conversation."""
    faults, best = faults_of(turns), None
    rows = [[f"{'I' * n}{e}" for n in range(3) for e in ("D" if f in ("blank", "duplicate") else "DKR")] for f in faults]
    for way in product(*rows, ["", "I", "II"]):
        edits, cost, said, at = "".join(way), 0, [], 0
        for edit in edits:
            wanted = "assistant" if said and said[-1][0][:1] == "u" else "user"
            if edit == "I":
                cost += 3
                said.append((wanted, ""))
                continue
            cost += {"D": 4, "K": 0, "R": 3}[edit] + (3 if edit != "D" and faults[at] == "truncated" else 0)
            if edit != "D":
                said.append(turns[at] if edit == "K" else (wanted, turns[at][1]))
            at += 1
        if re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in said)) and (best is None or (cost, edits) < best[:2]):
            best = cost, edits, said
    return best


@pytest.fixture(scope="module")
def talks():
    rng = random.Random(8)
    texts = ["One.", "Two!", "cut off", " \t", "", "Three?\n"]
    return {k: [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool"]), rng.choice(texts)) for _ in range(k % 5)] for k in range(100)}


def test_repairs_are_the_cheapest(spark, talks):
    rows = [(k, 2 * n, *turn, "extra") for k, talk in talks.items() for n, turn in enumerate(talk)]
    ids = spark.createDataFrame([(k,) for k in talks], "conv_id long")
    got = {r["conv_id"]: r for r in repair_summary(spark.createDataFrame(rows, TURNS).repartition(3), ids).collect()}
    assert got.keys() == talks.keys()
    for k, talk in talks.items():
        cost, edits, said = cheapest(talk)
        faults = faults_of(talk)
        expected = {"gaps": max(0, len(talk) - 1), **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
                    "illegal": sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(talk, talk[1:], strict=False)),
                    "cost": cost, "audit": edits, "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{t}" for r, t in said).encode()).hexdigest()}
        assert got[k].asDict() == {"conv_id": k} | expected


def test_long_conversations_pass_in_parts(spark, talks):
    long = [turn for talk in talks.values() for turn in talk]
    rows = [(k, n, role, f"{text}{n if n % 9 else ''}", "") for k in (1, None) for n, (role, text) in enumerate(long)] + [(2, None, None, None, ""), (2, None, "user", "Hi.", ""), (2, 5, "user", "Hi.", "")]
    turns = spark.createDataFrame(rows, TURNS)
    whole, parts = (Repairs(turns, most).turns().orderBy("conv_id", "place").collect() for most in (1 << 15, 7))
    assert whole == parts and len(whole) > 2 * len(long)
    kept = "".join(r["role"][0] for r in whole if r["conv_id"] is None and r["edit"] != "D")
    assert re.fullmatch("s?(ua)+", kept)
    assert [(r["edit"], r["turn"], r["role"]) for r in whole if r["conv_id"] == 2] == [("D", None, " "), ("K", None, "user"), ("D", 5, "user"), ("I", None, "assistant")]


def test_nothing_to_repair(spark):
    none = spark.createDataFrame([], TURNS)
    assert repair_summary(none, none).count() == 0 and Repairs(none).turns().count() == 0
    only = repair_summary(none, spark.createDataFrame([(4,), (4,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == [(4, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())]
