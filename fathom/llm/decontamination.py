"""Find documents that hold passages of a benchmark, also in another order, by greedy string tiling.

Documents and benchmark items meet where they share a few words in a row. For each such pair, the
longest match of unmarked words is marked again and again, found by rolling hashes of falling
length, so a passage whose sentences were reordered is still covered. A document is contaminated
if the marked words cover enough of an item. Case and punctuation are overlooked.

The benchmark is a query set of any size: it is taken in blocks of bounded size, and each block
meets all documents where they lie, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.llm.words import PUNCTUATION, run_hashes, slices
from fathom.sources.tables import read_table

#: The shortest match that counts, in words.
SEED_WORDS = 5
#: The share of an item's words that matches must cover.
COVERAGE = 0.6
#: A block of the benchmark holds about this many characters, or one item.
BLOCK_CHARS = 32 << 20


def tile(item: np.ndarray, doc: np.ndarray, shortest: int) -> int:
    """How many words of `item` are covered by matches with `doc` that don't overlap.

    Both are word hashes. Matches of at least `shortest` words are marked from the longest down.
    """
    item_free, doc_free = np.ones(len(item), bool), np.ones(len(doc), bool)
    covered, length = 0, min(len(item), len(doc))
    while length >= shortest:
        a, b = (run_hashes(x, length)[: len(x) - length + 1] for x in (item, doc))
        free_a, free_b = (np.convolve(x, np.ones(length, int), "valid") == length for x in (item_free, doc_free))
        common = np.isin(a, b[free_b]) & free_a
        if not common.any():
            # No match this long is left: look for the longest that is, by halving.
            low, high = shortest - 1, length
            while high - low > 1:
                middle = (low + high) // 2
                a, b = (run_hashes(x, middle)[: len(x) - middle + 1] for x in (item, doc))
                free_a, free_b = (np.convolve(x, np.ones(middle, int), "valid") == middle for x in (item_free, doc_free))
                if np.isin(a[free_a], b[free_b]).any():
                    low = middle
                else:
                    high = middle
            length = low
            continue
        for i in np.flatnonzero(common):
            if not item_free[i : i + length].all():
                continue
            for j in np.flatnonzero(b == a[i]):
                if doc_free[j : j + length].all():
                    item_free[i : i + length] = doc_free[j : j + length] = False
                    covered += length
                    break
    return covered


class Block:
    """Some items of a benchmark, with their seeds in order."""

    def __init__(self, ids: list[int], texts: list[str], seed: int):
        parts = [w for _, _, w in slices(pa.array(texts, pa.string()), True, PUNCTUATION)]
        self.ids = np.array(ids, np.int64)
        self.hashes = [h for w in parts for h in np.split(w.hashes, w.first[1:-1])]
        self.sizes = np.array([len(h) for h in self.hashes])
        seeds = [run_hashes(h, seed)[: max(0, len(h) - seed + 1)] for h in self.hashes]
        item = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
        place = np.concatenate([np.arange(len(s)) for s in seeds])
        key = np.concatenate(seeds)
        order = np.argsort(key, kind="stable")
        self.key, self.item, self.place = key[order], item[order], place[order]


def _near(hits: np.ndarray, size: int, words: int) -> np.ndarray:
    """Positions that lie in a seed hit, in order, with a gap kept between hits that don't touch."""
    marked = np.zeros(words + 1, bool)
    for k in range(size):
        marked[np.minimum(hits + k, words)] = True
    marked[-1] = False
    return np.flatnonzero(marked)


def _matches(column: pa.Array, block: Block, seed: int, coverage: float) -> Iterator[tuple[int, int, int, int]]:
    """(row, item, words of the item, words covered) of texts that cover enough of an item."""
    for row, _, words in slices(column, True, PUNCTUATION):
        runs = words.runs(seed)
        low = np.searchsorted(block.key, runs, "left")
        hit = np.flatnonzero((low < len(block.key)) & (block.key[np.minimum(low, len(block.key) - 1)] == runs) & words.fits(seed))
        if not len(hit):
            continue
        count = np.searchsorted(block.key, runs[hit], "right") - low[hit]
        at = np.repeat(low[hit] - np.cumsum(count) + count, count) + np.arange(count.sum())
        where = np.repeat(hit, count)
        text, item, place = words.text_of[where], block.item[at], block.place[at]
        order = np.lexsort((place, item, text))
        text, item, place, where = text[order], item[order], place[order], where[order]
        new = np.flatnonzero(np.diff(text, prepend=-1).astype(bool) | np.diff(item, prepend=-1).astype(bool))
        for a, b in zip(new, np.append(new[1:], len(text)), strict=True):
            k, size = int(item[a]), int(block.sizes[item[a]])
            # The seeds bound what tiling can cover.
            if len(_near(place[a:b], seed, size)) < coverage * size:
                continue
            first = words.first[text[a]]
            at = _near(np.unique(where[a:b]) - first, seed, int(words.counts[text[a]]))
            # Parts of the text between hits can't match; a word that no text has stands for each gap.
            part = words.hashes[first + at]
            gaps = np.flatnonzero(np.diff(at) > 1) + 1
            part = np.insert(part, gaps, np.arange(1, len(gaps) + 1, dtype=np.uint64))
            covered = tile(block.hashes[k], part, seed)
            if covered >= coverage * size:
                yield row + int(text[a]), int(block.ids[k]), size, covered


def _blocks(items: DataFrame, limit: int) -> Iterator[tuple[list[int], list[str]]]:
    ids, texts, held = [], [], 0
    for r in items.select("item_id", "text").where("item_id is not null and text is not null").toLocalIterator():
        ids.append(r["item_id"])
        texts.append(r["text"])
        held += len(r["text"])
        if held >= limit:
            yield ids, texts
            ids, texts, held = [], [], 0
    if ids:
        yield ids, texts


def contaminated_documents(docs: DataFrame, items: DataFrame, seed: int = SEED_WORDS, coverage: float = COVERAGE,
                           block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Documents (doc_id, text) that hold at least `coverage` of the words of a benchmark item.

    `items` has item_id and text. Returns one row per document and item: doc_id, item_id,
    item_words, covered_words. Null or empty texts, and items of fewer than `seed` words, match
    nothing. An item with a repeated id is compared on its own. Documents are read once for each
    `block_chars` characters of the benchmark.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("item_words", pa.int64()), ("covered_words", pa.int64())])

    def search(ids: list[int], texts: list[str]) -> DataFrame:
        shared = spark.sparkContext.broadcast((ids, texts))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block = Block(*shared.value, seed)
            for batch in batches if len(block.key) else ():
                found = list(_matches(batch.column(1), block, seed, coverage))
                if found:
                    row, *rest = zip(*found, strict=True)
                    doc = batch.column(0).take(pa.array(row))
                    yield pa.record_batch([doc, *(pa.array(x, pa.int64()) for x in rest)], schema=schema)

        return rows.mapInArrow(find, "doc_id long, item_id long, item_words long, covered_words long")

    found = [search(*block) for block in _blocks(items, block_chars)]
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], "doc_id long, item_id long, item_words long, covered_words long")


def benchmark_leaks(spark, folder: str) -> DataFrame:
    """Documents that hold most of a benchmark item, with the item."""
    return contaminated_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
