import random
import re
from collections import Counter

from invented import sentence

from fathom.llm import anchors
from fathom.llm.decontamination import contaminated_documents
from fathom.llm.substring_dedup import remove_repeated
from fathom.llm.suffix_dedup import repeated_passages


def words_of(texts):
    return {k: re.findall(r"[^\x20\x09-\x0D]+", t or "") for k, t in texts.items()}


def covered(words, size):
    """Which words lie in a window of `size` words that occurs at two places: by counting all windows."""
    count = Counter(tuple(w[i : i + size]) for w in words.values() for i in range(len(w) - size + 1))
    out = {}
    for k, w in words.items():
        gone = [False] * len(w)
        for i in range(len(w) - size + 1):
            if count[tuple(w[i : i + size])] > 1:
                gone[i : i + size] = [True] * size
        out[k] = gone
    return out


def test_removes_exactly_the_words_of_repeated_windows(docs, texts):
    words = words_of(texts)
    gone = covered(words, 35)
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in remove_repeated(docs).collect()}
    assert got == {k: (len(w), sum(gone[k]), " ".join(x for x, g in zip(w, gone[k], strict=True) if not g)) for k, w in words.items()}
    assert sum(map(sum, gone.values())) > 500


def test_removes_repeats_of_an_anchor_that_fills_several_buckets(spark, monkeypatch):
    # One line in all documents; what stands around it is the same in some of them.
    monkeypatch.setattr(anchors, "BUCKET_PLACES", 3)
    rng = random.Random(4)
    line, ends = sentence(rng, 30), [sentence(rng, 9) for _ in range(12)]
    texts = {k: f"{sentence(rng, 5)} {rng.choice(ends)} {line} {rng.choice(ends)} {sentence(rng, 5)}" for k in range(60)}
    texts |= {60: texts[0], 61: f"{line} alone {sentence(rng, 40)}"}
    gone = covered(words_of(texts), 35)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r["doc_id"]: r["n_removed"] for r in remove_repeated(docs).collect()} == {k: sum(g) for k, g in gone.items()}
    assert 0 in map(sum, gone.values())


def test_texts_that_lose_nothing_can_keep_their_spacing(docs, texts):
    got = {r["doc_id"]: r for r in remove_repeated(docs, whole_as_is=True).collect()}
    assert {k: r["text"] for k, r in got.items() if not r["n_removed"]} == {k: texts[k] for k, r in got.items() if not r["n_removed"]}
    assert got[85]["text"] is None and got[87]["text"] == texts[87]


def test_reports_passages_with_their_places(docs, texts):
    gone = covered(words_of(texts), 50)
    got = {r["doc_id"]: r for r in repeated_passages(docs).collect()}
    assert set(got) == {k for k, g in gone.items() if any(g)}
    for k, r in got.items():
        marked = {i for s in r["spans"] for i in range(s["first"], s["end"])}
        assert marked == {i for i, g in enumerate(gone[k]) if g} and r["repeated_words"] == len(marked)


def test_finds_passages_among_many_places_of_a_frequent_line(spark):
    # Two documents share 50 words; more of what follows their line stands in many other documents.
    rng = random.Random(3)
    before, line, one, other = (sentence(rng, n) for n in (20, 30, 12, 12))
    texts = {0: f"{before} {line} {one}", 1: f"{before} {line} {other}"}
    for k in range(2, 80):
        texts[k] = f"{sentence(rng, 25)} {line} {(one, other)[k % 2]} {sentence(rng, 5)}"
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in repeated_passages(docs).collect()}
    gone = covered(words_of(texts), 50)
    assert {k for k, g in gone.items() if any(g)} == set(got) == {0, 1}
    assert got == {0: [(0, 50)], 1: [(0, 50)]}


def test_finds_benchmark_items_in_any_order(spark, docs, texts):
    item = texts[10] if len(texts[10].split()) > 30 else texts[92][:400]
    words = item.split()
    half = len(words) // 2
    leaks = spark.createDataFrame(
        [(200, f"start {item.upper()}! end"), (201, " ".join([*words[half:], "between", *words[:half]])), (202, " ".join(words[:8])), (203, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "one")], "item_id long, text string")
    found = contaminated_documents(docs.select("doc_id", "text").union(leaks), items, block_chars=1)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} - {(10, 1), (92, 1)} == {(200, 1), (201, 1)}
    assert contaminated_documents(docs, items.limit(0)).count() == 0


def test_empty_tables(no_docs):
    assert remove_repeated(no_docs).count() == repeated_passages(no_docs).count() == 0
