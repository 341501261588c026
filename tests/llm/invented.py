"""Texts of invented words, made up for the tests."""

import random


def sentence(rng: random.Random, words: int, syllables: str = "ka lo mi ter un das") -> str:
    parts = syllables.split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words))
