import re

import numpy as np
import pytest

from fathom.llm.components import connected_components
from fathom.llm.embedding_dedup import near_duplicate_vectors, possible_pairs
from fathom.llm.jaccard_join import Bands, Segments, shingle_sets, similar_documents
from fathom.llm.words import slices


def smallest_reached(ids, links):
    """Component ids by walking the links one at a time."""
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(8, 30)] + [(3, 3), (40, 41), (41, 40)]
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame([*links, (None, 5)], "x long, y long")).collect()}
    expected = smallest_reached({i for link in links for i in link}, links)
    assert got == {k: v for k, v in expected.items() if k != v}


@pytest.mark.parametrize("similarity", [90, 60])
def test_links_all_similar_documents(docs, texts, similarity):
    sets = {}
    for k, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), t or ""))
        sets[k] = {tuple(w[i : i + 3]) for i in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} - {()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b])]
    component = smallest_reached(sets, links)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(docs, similarity=similarity).collect()}
    assert got == {k: (len(s), component[k]) for k, s in sets.items()}


def test_similar_sets_always_meet():
    rng, bands = np.random.default_rng(3), Bands(90)
    for size in [*range(1, 60), 200, 1000]:
        for _ in range(20):
            a = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
            b = np.append(rng.permutation(a)[rng.integers(0, 1 + size // 10) :], rng.integers(0, 1 << 63, rng.integers(0, 1 + size // 10), dtype=np.uint64))
            common = len(np.intersect1d(a, b))
            if common < size and 100 * common >= 90 * (len(a) + len(b) - common):
                # Each leaves out as many keys as it can spare, in an order that both share: here the largest.
                kept = []
                for step in (0, 1):
                    segments = Segments(np.concatenate([a, b]), np.array([len(a), len(b)]), bands, step)
                    keys, owner = segments.keys()
                    kept += [(k, np.sort(keys[owner == k])[: (owner == k).sum() - segments.spare[k]]) for k in (0, 1)]
                assert len(np.intersect1d(*(np.concatenate([x for k, x in kept if k == own]) for own in (0, 1))))


def test_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    centre = rng.normal(size=(12, 16))
    vectors = [(centre[k % 12] + rng.normal(scale=0.045, size=16)).tolist() for k in range(300)]
    rows = [(k, v, k % 2) for k, v in enumerate(vectors)] + [(300 + k, vectors[0], 0) for k in range(5)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [None] + [1.0] * 15, [1.0] * 3]
    rows += [(400 + k, v, 0) for k, v in enumerate(odd)] + [(450, vectors[0], None)]
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in
           near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), block=40).collect()}
    good = [(k, np.array(v) / np.linalg.norm(v), label) for k, v, label in rows[:305]]
    links = [(a, b) for a, u, x in good for b, v, y in good if a < b and x == y and u @ v >= 0.98]
    component = smallest_reached([r[0] for r in rows], links)
    count = {r[0]: 0 for r in rows}
    for a, b in links:
        count[a] += 1
        count[b] += 1
    assert got == {k: (count[k], component[k], component[k] == k) for k in count} and len(links) > 300


def test_quantised_products_miss_no_pair():
    rng = np.random.default_rng(4)
    unit = rng.normal(size=(20, 2000))[np.arange(200) % 20] + rng.uniform(0, 1, 200)[:, None] * rng.normal(size=(200, 2000))
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    threshold = 0.8
    possible = set(zip(*(x.tolist() for x in possible_pairs(unit, unit, threshold)), strict=True))
    true = set(zip(*(x.tolist() for x in np.nonzero(unit @ unit.T >= threshold)), strict=True))
    assert true <= possible and len(possible) < 1.2 * len(true)


def test_empty_tables(spark, no_docs):
    assert similar_documents(no_docs).count() == 0
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_shingles_of_short_texts():
    import pyarrow as pa

    (_, _, words), = slices(pa.array(["a b", "a b", "a", "b a c"]))
    one, two, three, four = shingle_sets(words, 3)
    assert one == two and len({int(one[0]), int(three[0]), int(four[0])}) == 3
