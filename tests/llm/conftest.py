"""Small tables made up for the tests: texts of invented words, with copies, odd rows and an extra column."""

import os
import random
import sys
from pathlib import Path

import pytest
from invented import sentence

ROOT = str(Path(__file__).resolve().parents[2])
# Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])
sys.path.insert(0, ROOT)

DOCS = "doc_id long, text string, lang string, source string, n_chars int, score string"


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    rng = random.Random(5)
    base = sentence(rng, 150)
    passage = sentence(rng, 60)
    out: dict[int, str | None] = {k: sentence(rng, rng.randint(1, 300)) for k in range(60)}
    out |= {60: base, 61: base, 62: base.replace(" ", "\n", 3), 63: base.upper()}
    for k in range(64, 80):  # near copies, some further from each other than from the original
        words = base.split()
        for _ in range(k % 5):
            words[rng.randrange(len(words))] = "changed"
        out[k] = " ".join(words)
    out |= {k: f"{sentence(rng, 40)}\t{passage}  {sentence(rng, 30)}" for k in range(80, 85)}
    out |= {85: None, 86: "", 87: " \n\t ", 88: "one", 89: "One two", 90: "123 !?", 91: "same " * 400, 92: sentence(rng, 6000), 93: "ñandú é́ ß <|endoftext|> it's A.B,c"}
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(k, t, None if k % 7 == 0 else "aa", "s", k, "extra") for k, t in texts.items()]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
