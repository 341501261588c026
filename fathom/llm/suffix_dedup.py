"""Find passages that repeat across a corpus with a sparse suffix array.

Only the suffixes that begin at anchors are kept, about one in twenty, and only where the anchor
occurs more than once. Sorted by their words, suffixes with a long common beginning are
neighbours, and comparing neighbours tells how far to the right of its anchor each one matches.
Matches are then extended to the left, among all neighbours with enough words in common, and
those of enough words are reported at every place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.llm.anchors import RUN, repeated_anchors, select_anchors
from fathom.llm.words import mix, slices
from fathom.sources.tables import read_table

PASSAGE_WORDS = 50


def _suffixes(batches: Iterator[pa.RecordBatch], passage: int) -> Iterator[pa.RecordBatch]:
    """The words before the listed anchors, nearest first, and those after, as far as the next anchor may be."""
    reach = passage - min(RUN, passage)
    for batch in batches:
        doc_id, text, wanted = batch.columns
        for row, end, words in slices(text):
            listed = wanted.slice(row, end - row)
            repeated = listed.flatten().to_numpy() + np.repeat(words.first[:-1], np.diff(listed.offsets.to_numpy()))
            anchor, key, _, _ = select_anchors(words, passage)
            anchor, first = np.unique(anchor, return_index=True)
            use = np.isin(anchor, repeated)
            anchor, key = anchor[use], key[first[use]]
            of = words.text_of[anchor]
            low = np.maximum(anchor - reach, words.first[of])
            high = np.minimum(anchor + passage, words.first[of + 1])
            held = words.data.tobytes()
            parts = [held[a:b].split() for a, b in zip(words.starts[low].tolist(), words.ends[high - 1].tolist(), strict=True)]
            before = (anchor - low).tolist()
            yield pa.record_batch([
                pa.array(key.view(np.int64)), doc_id.take(pa.array(row + of)), pa.array((anchor - words.first[of]).astype(np.int32)),
                pa.array([b" ".join(p[:n][::-1]) for p, n in zip(parts, before, strict=True)], pa.binary()),
                # Closed by a space, so that suffixes with the same first words follow one another.
                pa.array([b" ".join([*p[n:], b""]) for p, n in zip(parts, before, strict=True)], pa.binary())],
                names=["key", "doc_id", "at", "before", "suffix"])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Word hashes of each text in a row of `width` places, 0 where it has no more words."""
    out = np.zeros((len(column), width), np.uint64)
    for row, _, words in slices(column.cast(pa.string())):
        place = np.arange(len(words.starts)) - words.first[words.text_of]
        out[row + words.text_of, place] = words.hashes
    return out


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many places agree from the first on."""
    return np.logical_and.accumulate((a == b) & (a != 0), axis=1).sum(axis=1)


def _contexts(left: np.ndarray) -> np.ndarray:
    """A hash of the nearest 0, 1, 2 ... words before each anchor."""
    weights = mix(np.arange(1, left.shape[1] + 1, dtype=np.uint64))
    return np.column_stack([np.zeros(len(left), np.uint64), np.cumsum(left * weights, axis=1, dtype=np.uint64)])


def _matches(common: np.ndarray, contexts: np.ndarray, known: np.ndarray, passage: int) -> np.ndarray:
    """Which passages around each anchor occur at another one, by the number of words before it.

    Neighbours with enough words in common after the anchor form an interval. Any two places of
    one interval match if the words before them agree as well.
    """
    out = np.zeros(contexts.shape, bool)
    for before in range(contexts.shape[1]):
        starts = common < passage - before
        # Places that share an interval with a neighbour; the others match nothing.
        rows = np.flatnonzero(~(starts & np.append(starts[1:], True)) & (known >= before))
        if not len(rows):
            continue
        code = mix(contexts[rows, before] + mix(np.cumsum(starts)[rows].astype(np.uint64)))
        order = np.argsort(code)
        same = code[order][1:] == code[order][:-1]
        out[rows[order], before] = np.append(same, False) | np.append(False, same)
    return out


def _neighbours(batches: Iterator[pa.RecordBatch], passage: int) -> Iterator[pa.RecordBatch]:
    """Passages that occur more than once, from suffixes in sorted order.

    Between batches, one place of each different context of the last anchor is kept.
    """
    run = min(RUN, passage)
    reach = passage - run
    last = np.zeros((1, passage), np.uint64)  # the suffix before this batch
    place, common, known = np.zeros((0, 2), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    contexts, told = np.zeros((0, reach + 1), np.uint64), np.zeros((0, reach + 1), bool)
    for batch in batches:
        if not len(batch):
            continue
        held = len(place)
        left, right = _matrix(batch.column(3), reach), _matrix(batch.column(4), passage)
        earlier = np.concatenate([last, right[:-1]])
        place = np.concatenate([place, np.column_stack([batch.column(k).to_numpy() for k in (1, 2)])])
        common = np.append(common, _common(right, earlier))
        known = np.append(known, (left != 0).sum(axis=1))
        contexts = np.concatenate([contexts, _contexts(left)])
        told = np.concatenate([told, np.zeros((len(left), reach + 1), bool)])
        found = _matches(common, contexts, known, passage)
        # Neighbouring passages of one anchor are reported as one span.
        new = np.pad(found & ~told, ((0, 0), (1, 1)))
        row, least = np.nonzero(new[:, 1:-1] & ~new[:, :-2])
        _, most = np.nonzero(new[:, 1:-1] & ~new[:, 2:])
        doc, at = place[row].T
        yield pa.record_batch([pa.array(doc), pa.array(at - most), pa.array(at - least + passage)], names=["doc_id", "first", "end"])
        copy = np.append(np.zeros(held, bool), (right == earlier).all(axis=1))
        copy[1:] &= contexts[1:, -1] == contexts[:-1, -1]
        copy[0] = False
        begin = np.flatnonzero(common < run)
        keep = np.flatnonzero(~copy)
        keep = keep[keep >= (begin[-1] if len(begin) else 0)]
        last = right[-1:]
        place, common, known, contexts, told = (x[keep] for x in (place, common, known, contexts, told | found))


def merged(spans: Column) -> Column:
    """Join spans (first, end) that touch or overlap."""
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["first"].alias("first"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(span["first"] <= last["end"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(span)))

    ordered = F.sort_array(spans)
    return F.aggregate(ordered, F.slice(ordered, 1, 1), add)


def repeated_passages(docs: DataFrame, passage: int = PASSAGE_WORDS) -> DataFrame:
    """Passages of at least `passage` words that occur at two places or more, word for word.

    `docs` has doc_id (unique) and text; other columns are ignored. Returns one row for each
    document that has any: doc_id, repeated_words and spans (first word and the word after the
    last, counted from 0), where passages that touch are one span. Null, empty and shorter texts
    have none.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    suffixes = texts.join(repeated_anchors(texts, passage).drop("buckets"), "doc_id").mapInArrow(
        lambda b: _suffixes(b, passage), "key long, doc_id long, at int, before binary, suffix binary")
    found = (suffixes.repartition("key").sortWithinPartitions("key", "suffix", "before")
             .mapInArrow(lambda b: _neighbours(b, passage), "doc_id long, first long, end long"))
    spans = found.groupBy("doc_id").agg(merged(F.collect_set(F.struct("first", "end"))).alias("spans"))
    return spans.select("doc_id", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"]).alias("repeated_words"), "spans")


def repeated_document_passages(spark, folder: str) -> DataFrame:
    """All documents with passages of 50 words or more that also occur elsewhere."""
    return repeated_passages(read_table(spark, folder, "documents"))
