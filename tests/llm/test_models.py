import math
import random
import re
from collections import Counter

import numpy as np
from invented import sentence
from pyspark.sql import functions as F

from fathom.llm import katz
from fathom.llm.katz import Symbols, Totals, bigram_scores, score_documents, tally_bigrams
from fathom.llm.language_id import forward_backward, identify_languages, learn_languages
from fathom.llm.words import mix


def test_bigram_probabilities_add_up_to_one():
    rng = np.random.default_rng(1)
    for size in (5, 300):
        # The last two symbols are the unknown word and the start of a text.
        first = np.append(rng.integers(0, size + 2, 30000), np.zeros(9000, int))
        second = np.minimum(rng.integers(0, size, 39000), rng.integers(0, size, 39000))
        hashes, counts = np.sort(mix(np.arange(size + 2, dtype=np.uint64))), np.append(rng.integers(1, 400, size), [0, 0])
        followed = np.bincount(first, minlength=size + 2)
        hot = followed > 1000
        symbols = Symbols(hashes, counts, Totals(hashes, counts, hashes[hot], followed[hot], int(counts.sum()), size))
        every = np.repeat(np.arange(size + 2), size + 1), np.tile(np.arange(size + 1), size + 2)
        tally = tally_bigrams(first, second, symbols)
        training = np.append(np.ones(39000, bool), np.zeros(len(every[0]), bool))
        score = bigram_scores(np.append(first, every[0]), np.append(second, every[1]), training, symbols, tally)[39000:]
        assert hot.any() and np.allclose((10**score).reshape(size + 2, -1).sum(axis=1), 1)


def test_packed_bigrams_come_back():
    rng = np.random.default_rng(6)
    words = mix(np.arange(900, dtype=np.uint64))
    given = np.sort(rng.choice(words, 5000)), rng.choice(words, 5000), rng.integers(0, 70000, 5000), rng.random(5000) < 0.8
    assert all(np.array_equal(a, b) for a, b in zip(given, katz.unpack(katz.pack(*given)), strict=True))


def test_words_beyond_those_held_keep_their_bigrams(docs, monkeypatch):
    def scores():
        return {r["doc_id"]: r["score"] for r in score_documents(docs, F.col("doc_id") % 5 == 1).collect()}

    expected = scores()
    monkeypatch.setattr(katz, "HELD_WORDS", 20)
    got = scores()
    assert got.keys() == expected.keys() and all(math.isclose(got[k], v, rel_tol=1e-9) for k, v in expected.items())


def test_single_counts_are_exact_and_bigrams_help(docs, texts):
    got = {r["doc_id"]: r for r in score_documents(docs, F.col("doc_id") % 5 == 1).collect()}
    tokens = {k: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), t or "")), None] for k, t in texts.items()}
    count = Counter(w for k, words in tokens.items() if k % 5 != 1 for w in words)
    total, different = sum(count.values()), len(count)
    for k, words in tokens.items():
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (different + 1))) for w in words)
        r = got[k]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (k % 5 == 1, len(words), sum(count[w] > 0 for w in words), total)
        assert math.isclose(r["base_score"], base, abs_tol=1e-6) and r["score"] < 0
    assert got[71]["score"] > got[71]["base_score"]  # a held-out near copy


def test_scores_follow_katz_whatever_the_buckets(docs, texts, monkeypatch):
    monkeypatch.setattr(katz, "BUCKET_TOKENS", 700)
    monkeypatch.setattr(katz, "HOT", 1 / 100)
    got = {r["doc_id"]: r["score"] for r in score_documents(docs, F.col("doc_id") % 5 == 1).collect()}
    tokens = {k: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), t or "")), None] for k, t in texts.items()}
    pairs = {k: list(zip(["", *words], words, strict=False)) for k, words in tokens.items()}
    single = Counter(w for k, words in tokens.items() if k % 5 != 1 for w in words)
    double = Counter(p for k, ps in pairs.items() if k % 5 != 1 for p in ps)
    every = sum(single.values()) + 0.5 * (len(single) + 1)
    times = Counter(double.values())
    common = 6 * times[6] / times[1]
    keep = {r: (r - 0.5) / r for r in range(1, 6)}
    if all(times[r] for r in range(1, 7)) and common < 1:
        turing = {r: ((r + 1) * times[r + 1] / times[r] / r - common) / (1 - common) for r in keep}
        keep = {r: turing[r] if 0 < turing[r] < 1 else v for r, v in keep.items()}
    total, kept, lower = Counter(), Counter(), Counter()
    for (a, b), n in double.items():
        total[a] += n
        kept[a] += keep.get(n, 1) * n
        lower[a] += (single[b] + 0.5) / every

    def chance(a, b):
        if n := double[a, b]:
            return keep.get(n, 1) * n / (total[a] + 0.5)
        return (1 - kept[a] / (total[a] + 0.5)) / (1 - lower[a]) * (single[b] + 0.5) / every

    assert max(total.values()) > sum(total.values()) / 100
    assert all(math.isclose(got[k], sum(math.log10(chance(*p)) for p in ps), rel_tol=1e-9) for k, ps in pairs.items())


def test_scores_without_training(docs, no_docs):
    assert score_documents(no_docs, F.lit(False)).count() == 0
    assert {r["n_known"] for r in score_documents(docs.limit(5), F.lit(True)).collect()} == {0}


def test_forward_backward_equals_all_paths():
    rng = np.random.default_rng(0)
    scores, change = rng.normal(size=(1, 4, 3)), rng.normal(size=(3, 3))
    belief, _ = forward_backward(scores, change, np.array([[True, True, True, False]]))
    paths = {(a, b, c): math.exp(scores[0, 0, a] + scores[0, 1, b] + scores[0, 2, c] + change[a, b] + change[b, c]) for a in range(3) for b in range(3) for c in range(3)}
    for place in range(3):
        share = [sum(v for p, v in paths.items() if p[place] == k) / sum(paths.values()) for k in range(3)]
        assert np.allclose(belief[0, place], share)


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    syllables = {"aa": "ka lo mi ter un das", "bb": "sch ein ung kel öd", "cc": "eau oi que ment é"}
    rows = [(k, sentence(rng, rng.randint(20, 90), syllables[lang]), lang) for k in range(240) for lang in [("aa", "bb", "cc")[k % 3]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(docs.where("doc_id < 180"))
    mixed = rows[180][1] + " " + " ".join([rows[181][1]] * 8)
    odd = spark.createDataFrame([(900, None, "aa"), (901, "", None), (902, "12 !?", "bb"), (903, mixed, None)], docs.schema)
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify_languages(docs.where("doc_id >= 180").union(odd), model).collect()}
    assert np.mean([got[k][0] == lang for k, _, lang in rows[180:]]) > 0.95
    assert got[900] == got[901] == got[902] == ("und", 0.0)
    assert got[903][0] == "bb" and 0.5 < got[903][1] < 0.99
    nothing = learn_languages(docs.where("lang is null"))
    assert nothing is None and identify_languages(odd, nothing).where("lang_pred = 'und'").count() == 4
