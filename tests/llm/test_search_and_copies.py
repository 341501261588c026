"""Exact copies and ranked search against plain Python versions on small texts."""

import hashlib
import math
import re
from collections import Counter

import pytest

from fathom.llm import ranked_search as search
from fathom.llm.exact_dedup import equal_texts, split_buckets

SPACE = dict.fromkeys(map(ord, " \t\n\x0b\x0c\r"))


@pytest.mark.parametrize("room", [32 << 20, 3000])
def test_the_longest_of_equal_texts_stays(docs, texts, room):
    groups = {}
    for k, text in texts.items():
        groups.setdefault((text or "").translate(SPACE), []).append((-len(text or ""), k))
    expected = {(k, min(group)[1], len(group), min(group)[1] == k, hashlib.sha256(body.encode()).hexdigest()) for body, group in groups.items() for _, k in group}
    got = equal_texts(docs, room).collect()
    assert len(got) == len(texts) and {tuple(r) for r in got} == expected


def test_odd_rows_among_copies(spark, no_docs):
    assert equal_texts(no_docs).count() == 0
    rows = [(None, "a b"), (7, "ab"), (7, "ab"), (None, "z"), (3, "　ab")]
    got = sorted(map(tuple, equal_texts(spark.createDataFrame(rows, "doc_id long, text string")).drop("text_sha256").collect()), key=str)
    assert got == sorted([(None, None, 3, True), (7, None, 3, False), (7, None, 3, False), (None, None, 1, True), (3, 3, 1, True)], key=str)


def test_full_buckets_are_split():
    loads = {0: 5, 1: 5, 2: 1, 6: 40, 7: 1}
    # The last half is split until the copies of one text are alone; these get a chain of pages.
    assert split_buckets(loads, 3, 10) == [(0, 2, 1), (2, 2, 1), (4, 2, 1), (6, 1, 4), (7, 1, 1)]
    assert split_buckets({}, 2, 10) == [(0, 4, 1)]


def terms_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


@pytest.mark.parametrize("block", [50_000, 30])
def test_ranks_by_the_terms_in_common(spark, docs, texts, monkeypatch, block):
    monkeypatch.setattr(search, "BLOCK_TERMS", block)
    items = [(k, texts[k] and texts[k][:400], "extra") for k in (3, 20, 60, 80, 85, 86, 88, 90, 93)] + [(3, "only-here ONE", "")]
    counts = {k: Counter(terms_of(t)) for k, t in texts.items()}
    some, total = sum(bool(c) for c in counts.values()), sum(sum(c.values()) for c in counts.values())
    held = Counter(t for c in counts.values() for t in c)
    expected = set()
    for item in {i[0] for i in items}:
        wanted = {t for k, text, _ in items if k == item for t in terms_of(text)}
        scores = []
        for k, count in counts.items():
            long = 10 + 90 * sum(count.values()) * some // total
            score = sum(math.floor(1000 * math.log((2 * some + 2) / (2 * held[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 8 * long)) for t in wanted & count.keys())
            scores.append((-score, k))
        expected |= {(item, n + 1, k, -score) for n, (score, k) in enumerate(sorted(scores)[:10]) if score}
    got = search.ranked_search(docs, spark.createDataFrame(items, "item_id long, text string, doc_id string")).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_search_without_rows(spark, docs, no_docs):
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert search.ranked_search(no_docs, items).count() == 0 and search.ranked_search(docs, items.limit(0)).count() == 0
