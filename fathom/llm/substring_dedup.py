"""Remove passages that occur more than once in a corpus, word for word.

A window is a fixed number of words in a row. Neighbouring windows that select the same anchor
travel together, as one packed string of their words, to the bucket of that anchor. Equal windows
always meet there, and their sorted hashes say which occur more than once. Strings are only sent
for anchors that occur more than once.

The strings of a frequent anchor are dealt to several buckets. Each of them then passes on one place
of every different window, and these few places are counted by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fathom.llm.anchors import repeated_anchors, select_anchors, stored
from fathom.llm.words import Words, mix, slices
from fathom.sources.tables import read_table

WINDOW_WORDS = 35


def _packed(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Strings of neighbouring windows around the listed anchors of each document."""
    for batch in batches:
        doc_id, text, wanted, buckets = batch.columns
        for row, end, words in slices(text):
            listed = wanted.slice(row, end - row)
            size = np.diff(np.append(listed.offsets.to_numpy()[:-1], listed.offsets.to_numpy()[-1]))
            repeated = listed.flatten().to_numpy() + np.repeat(words.first[:-1], size)
            anchor, key, low, high = select_anchors(words, window)
            use = np.isin(anchor, repeated)
            anchor, key, low, high = anchor[use], key[use], low[use], high[use]
            count = buckets.slice(row, end - row).flatten().to_numpy()[np.searchsorted(repeated, anchor)]
            held = words.data.tobytes()
            strings = [held[a:b] for a, b in zip(words.starts[low].tolist(), words.ends[high + window - 1].tolist(), strict=True)]
            of = words.text_of[low]
            docs, first = doc_id.take(pa.array(row + of)), low - words.first[of]
            # By place, so that a task that runs again deals alike.
            part = mix(docs.to_numpy().view(np.uint64) + mix(first.astype(np.uint64))) % count.astype(np.uint64)
            yield pa.record_batch([pa.array(mix(key + part).view(np.int64)), pa.array(key.view(np.int64)), pa.array(count > 1), docs, pa.array(first.astype(np.int32)),
                                   pa.array(strings, pa.binary())], names=["bucket", "key", "split", "doc_id", "first", "words"])


def _repeated(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Windows that occur more than once in a bucket, from strings in the order of their buckets.

    Where an anchor has several buckets, one place of each different window follows with the
    anchor's key and the window's code. Between batches only one place for each different window
    of the last bucket is kept, however often it occurs.
    """
    seen = np.zeros(0, np.uint64)  # windows of the last bucket: code, place, and whether it was reported
    seen_doc, seen_at, seen_told = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    last = None
    for batch in batches:
        for row, end, words in slices(batch.column("words").cast(pa.string())):
            bucket, key, split, doc, first = (batch.column(k).slice(row, end - row).to_numpy(zero_copy_only=False) for k in range(5))
            at = np.flatnonzero(words.fits(window))
            text = words.text_of[at]
            if last is None or bucket[0] != last:
                seen, seen_doc, seen_at, seen_told = seen[:0], seen_doc[:0], seen_at[:0], seen_told[:0]
            held = len(seen)
            code = np.append(seen, mix(words.runs(window)[at] + mix(key.view(np.uint64)[text])))
            doc, place = np.append(seen_doc, doc[text]), np.append(seen_at, first[text] + at - words.first[text])
            told = np.append(seen_told, np.zeros(len(at), bool))
            _, one, which, count = np.unique(code, return_index=True, return_inverse=True, return_counts=True)
            again = count[which] > 1
            found = np.flatnonzero(again & ~told)
            # Neighbouring windows are reported as one row.
            begin = np.flatnonzero(np.append(True, (np.diff(doc[found]) != 0) | (np.diff(place[found]) != 1))[: len(found)])
            new = one[one >= held]
            new = new[split[text[new - held]]]
            rows = np.append(found[begin], new)
            size = np.append(np.diff(np.append(begin, len(found))), np.ones(len(new), np.int64))
            here = np.arange(len(rows)) < len(begin)
            yield pa.record_batch([pa.array(doc[rows]), pa.array(place[rows].astype(np.int32)), pa.array(size.astype(np.int32)),
                                   pa.array(np.append(np.zeros(len(begin), np.int64), key[text[new - held]]), mask=here),
                                   pa.array(code[rows].view(np.int64), mask=here)], names=["doc_id", "at", "size", "key", "code"])
            last = bucket[-1]
            carried = np.append(np.full(held, bucket[0] == last), bucket[text] == last)
            keep = one[carried[one]]
            seen, seen_doc, seen_at, seen_told = code[keep], doc[keep], place[keep], (told | again)[keep]


def covered_words(words: Words, text: np.ndarray, at: np.ndarray, size: np.ndarray, window: int) -> np.ndarray:
    """Which words lie in the `size` neighbouring windows from word `at` of text `text` on."""
    change = np.zeros(len(words.starts) + 1, np.int64)
    start = words.first[text] + at
    np.add.at(change, start, 1)
    np.add.at(change, start + size - 1 + window, -1)
    return np.cumsum(change[:-1]) > 0


def repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Windows of `window` words that occur elsewhere too: doc_id and `windows`, where runs of
    neighbouring ones begin (`at`) and how many windows they hold (`size`).

    `docs` has doc_id and text, where doc_id is unique. Documents without any are left out.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    strings = texts.join(repeated_anchors(texts, window), "doc_id").mapInArrow(
        lambda b: _packed(b, window), "bucket long, key long, split boolean, doc_id long, first int, words binary")
    found = stored(strings.repartition("bucket").sortWithinPartitions("bucket")
                   .mapInArrow(lambda b: _repeated(b, window), "doc_id long, at int, size int, key long, code long"), "repeated-windows")
    # No window has more places here than its anchor has buckets.
    places = F.count("*").over(Window.partitionBy("key", "code"))
    across = found.where("key is not null").withColumn("places", places).where("places > 1")
    found = found.where("key is null").union(across.drop("places"))
    return found.groupBy("doc_id").agg(F.collect_list(F.struct("at", "size")).alias("windows"))


def remove_repeated(docs: DataFrame, window: int = WINDOW_WORDS, carry: str | None = None, whole_as_is: bool = False) -> DataFrame:
    """Remove every word that a repeated window covers, each time that it occurs.

    `docs` has doc_id (unique) and text; of other columns, only the one named by `carry` is kept.
    Returns one row per document: doc_id, n_words, n_removed and text, the words that are left,
    joined by a space. With `whole_as_is`, a text that loses nothing keeps its own spacing, and null
    stays null. Windows are judged on the input. A null or empty text has no words. Windows of one
    anchor are compared by 64-bit hashes of their words.
    """
    kept_columns = [carry] if carry else []
    texts = docs.select(F.col("doc_id").cast("long"), "text", *kept_columns)
    fields = [(c, dict(docs.dtypes)[c]) for c in kept_columns]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, words in slices(batch.column(1)):
                found = batch.column("windows").slice(row, end - row)
                runs = np.array([0 if n is None else n for n in pc.list_value_length(found).to_pylist()], np.int64)
                at, size = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in found.flatten().flatten())
                gone = covered_words(words, np.repeat(np.arange(end - row), runs), at, size, window)
                removed = np.diff(np.append(0, np.cumsum(gone))[words.first])
                held = words.data.tobytes()
                starts, ends = words.starts[~gone].tolist(), words.ends[~gone].tolist()
                kept = [held[a:b] for a, b in zip(starts, ends, strict=True)]
                at = np.append(0, np.cumsum(~gone))[words.first].tolist()
                left = [b" ".join(kept[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
                text = pa.array(left, pa.binary()).cast(pa.string())
                if whole_as_is:
                    text = pc.if_else(pa.array(removed == 0), batch.column(1).slice(row, end - row).cast(pa.string()), text)
                yield pa.record_batch([batch.column(0).slice(row, end - row), pa.array(words.counts), pa.array(removed), text, *(batch.column(c).slice(row, end - row) for c in kept_columns)],
                                      names=["doc_id", "n_words", "n_removed", "text", *kept_columns])

    return (texts.join(repeated_windows(docs, window), "doc_id", "left")
            .mapInArrow(remove, ", ".join(["doc_id long, n_words long, n_removed long, text string", *(f"{c} {t}" for c, t in fields)])))


def documents_without_repeats(spark, folder: str) -> DataFrame:
    """All documents without passages of 35 words or more that occur more than once."""
    left = remove_repeated(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
