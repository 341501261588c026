"""Rank documents for many queries at once, by scanning the texts for all query terms together.

No index of the documents is built. The terms of all queries form one Aho-Corasick automaton that
every task holds. Each term is guarded by a break on both sides, and texts are read with every
character that can't be in a term turned into a break, so only whole terms match. One scan counts
how many documents hold each term, and a second one scores every document for every query and
keeps the best of each task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import islice
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.words import PUNCTUATION, texts_of
from fathom.sources.tables import read_table

BEST = 10
#: Terms of the queries that are searched at once, about; more queries take more scans.
BLOCK_TERMS = 50_000
#: Cells of the table of scores that a task fills at a time.
CELLS = 1 << 22
#: Each byte of a text as the automaton reads it: A-Z in lower case, and a break for what is in no term.
READ = bytes(32 if PUNCTUATION[c] else c + 32 if 65 <= c <= 90 else c for c in range(256))
TERM = re.compile("[^ ]+")


def readable(text: bytes) -> str:
    """UTF-8 bytes as the automaton reads them, one character for each."""
    return f" {text.translate(READ).decode('latin-1')} "


@dataclass
class Queries:
    """The different terms of a block of queries, and which query has which."""

    items: list  # ids of the queries
    terms: list[str]
    item_of: np.ndarray  # positions in items and terms of each pair
    term_of: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for k, term in enumerate(self.terms):
            found.add_word(f" {term} ", k)
        found.make_automaton()
        return found

    @cached_property
    def holds(self) -> np.ndarray:
        """A row for each term and a column for each query."""
        table = np.zeros((len(self.terms), len(self.items)))
        table[self.term_of, self.item_of] = 1
        return table

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("automaton", "holds")}

    def count(self, text: str) -> np.ndarray:
        """The number of each term that occurs in the text, as often as it does."""
        return np.fromiter(map(itemgetter(1), self.automaton.iter(text)), np.int64) if self.terms else np.zeros(0, np.int64)


def read_queries(items: DataFrame) -> Iterator[Queries]:
    """The queries in blocks of about BLOCK_TERMS terms. They are read one at a time and never all held."""
    found, terms = {}, {}
    rows = items.select("item_id", "text").orderBy("item_id").toLocalIterator(prefetchPartitions=True)
    for item, text in rows:
        if len(terms) > BLOCK_TERMS and item not in found:
            yield _block(found, terms)
            found, terms = {}, {}
        found.setdefault(item, set()).update(terms.setdefault(t, len(terms)) for t in TERM.findall(readable((text or "").encode())))
    if found:
        yield _block(found, terms)


def _block(found: dict, terms: dict[str, int]) -> Queries:
    pairs = np.array([(i, t) for i, held in enumerate(found.values()) for t in sorted(held)], np.int64).reshape(-1, 2)
    return Queries(list(found), list(terms), pairs[:, 0], pairs[:, 1])


def read_texts(column: pa.Array) -> Iterator[tuple[int, str, int]]:
    """(row, readable text, number of terms) of each text that has a term."""
    data, offsets = texts_of(column)
    for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        inside = ~PUNCTUATION[data[a:b]]
        terms = int(np.count_nonzero(inside[1:] & ~inside[:-1])) + int(b > a and inside[0])
        if terms:
            yield row, readable(data[a:b].tobytes()), terms


@dataclass
class Corpus:
    documents: int  # with a term
    terms: int  # of all documents, with repeats


def count_documents(docs: DataFrame, queries: Queries) -> tuple[Corpus, np.ndarray]:
    """How many documents and terms there are, and how many documents hold each term of the queries."""
    shared = docs.sparkSession.sparkContext.broadcast(queries)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, documents, total = np.zeros(len(shared.value.terms), np.int64), 0, 0
        for batch in batches:
            for _, text, terms in read_texts(batch.column(0)):
                held[np.unique(shared.value.count(text))] += 1
                documents += 1
                total += terms
        some = np.flatnonzero(held)
        yield pa.record_batch([pa.array(np.append(some, [-1, -2])), pa.array(np.append(held[some], [documents, total]))], names=["term", "n"])

    sums = dict(docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())  # a row for each term
    corpus = Corpus(sums.pop(-1, 0), sums.pop(-2, 0))
    held = np.zeros(len(queries.terms), np.int64)
    held[np.fromiter(sums.keys(), np.int64, len(sums))] = np.fromiter(sums.values(), np.int64, len(sums))
    return corpus, held


def gains(times: np.ndarray, length: np.ndarray, weight: np.ndarray, corpus: Corpus) -> np.ndarray:
    """What terms add to the score of documents that hold them so many times, in whole numbers.

    A term adds less with each repeat, and less in a document that is long against the average.
    """
    long = 10 + 90 * length * corpus.documents // corpus.terms
    return weight * (1_000_000_000 * times // (1000 * times + 8 * long))


def _best(score: np.ndarray, docs: np.ndarray, best: int) -> np.ndarray:
    """The places of the highest scores above 0, equal ones by doc_id."""
    some = np.flatnonzero(score > 0)
    if len(some) > best:
        some = some[score[some] >= np.partition(score[some], -best)[-best]]
    return some[np.lexsort((docs[some], -score[some]))][:best]


def search_block(docs: DataFrame, queries: Queries, best: int) -> DataFrame:
    """The best documents for the queries of a block: item (its position), doc_id and score; more than `best` of each."""
    corpus, held = count_documents(docs, queries)
    queries.weights = np.floor(1000 * np.log((2 * corpus.documents + 2) / (2 * held + 1))).astype(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        top = np.zeros((0, 3), np.int64)  # query, document, score
        size = max(1, CELLS // max(1, len(own.terms), len(own.items)))
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            texts = read_texts(batch.column(1))
            while part := list(islice(texts, size)):
                gain = np.zeros((len(part), len(own.terms)))
                for k, (_, text, length) in enumerate(part):
                    term, times = np.unique(own.count(text), return_counts=True)
                    gain[k, term] = gains(times, np.int64(length), own.weights[term], corpus)
                # Sums of whole numbers below 2**53 are exact in doubles.
                score = (gain @ own.holds).astype(np.int64)
                doc = ids[[row for row, _, _ in part]]
                new = [np.column_stack([np.full(len(at), q), doc[at], score[at, q]]) for q in range(len(own.items)) if len(at := _best(score[:, q], doc, best))]
                top = np.concatenate([top, *new])
                top = top[np.lexsort((top[:, 1], -top[:, 2], top[:, 0]))]
                place = np.arange(len(top)) - np.searchsorted(top[:, 0], top[:, 0])
                top = top[place < best]
        yield pa.record_batch([pa.array(top[:, k]) for k in range(3)], names=["item", "doc_id", "score"])

    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(search, "item long, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The `best` documents for each query.

    `docs` has doc_id and text, `items` has item_id and text; other columns are ignored. Terms are
    runs of ASCII letters and digits and of all characters beyond ASCII, with only A-Z in lower
    case. A term weighs more the fewer documents hold it. Returns item_id, rank (from 1), doc_id
    and score, for documents that share a term with the query; equal scores rank by doc_id.
    Null texts have no terms. Queries with one item_id count as one. Documents without a doc_id
    count in the statistics but are not returned; rows that repeat one are ranked one by one.
    """
    spark = docs.sparkSession
    item_id = items.schema["item_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {item_id}, rank int, doc_id long, score long")
    for queries in read_queries(items):
        names = spark.createDataFrame(list(enumerate(queries.items)), f"item long, item_id {item_id}")
        ranked = search_block(docs, queries, best).selectExpr("*", "row_number() over (partition by item order by score desc, doc_id) as rank").where(F.col("rank") <= best)
        found = found.unionByName(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return found


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
