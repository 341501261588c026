"""Anchors: places of a text that its content selects, so that equal passages have them in common.

Every few words in a row have a hash. The place with the smallest hash among a number of
neighbours is an anchor. Two equal passages at least that long select the same places, whatever
stands around them. Jobs that look for repeated passages first count anchors, which are few and
small, and go back to the texts only where an anchor occurs more than once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.llm.words import Words, slices, sliding_min
from fathom.sources.store import shared_dir

#: Words in the run whose hash selects an anchor.
RUN = 12
#: Places of one anchor that a task may compare at once; more are dealt to several buckets.
BUCKET_PLACES = 1000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder of the shared storage and read it back: cuts the lineage."""
    path = f"{shared_dir(df.sparkSession)}/{name}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def select_anchors(words: Words, passage: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of every window of `passage` words.

    Returns (anchor, its hash, first window, last window) by word position, for each run of
    neighbouring windows that select the same anchor. Of equal hashes the leftmost counts.
    """
    run = min(RUN, passage)
    windows = np.flatnonzero(words.fits(passage))
    none = np.zeros(0, np.int64)
    if not len(windows):
        return none, none.astype(np.uint64), none, none
    width = passage - run + 1
    hashes = words.runs(run)
    # The upper bits hold the hash and the lower ones the place, so one minimum finds both.
    bits = np.uint64(max(1, len(hashes)).bit_length())
    places = np.arange(len(hashes), dtype=np.uint64)
    least = sliding_min((hashes >> bits << bits) | places, width)[windows]
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(windows, prepend=-2) != 1))
    last = np.append(new[1:], len(windows)) - 1
    return anchor[new], hashes[anchor[new]], windows[new], windows[last]


def repeated_anchors(docs: DataFrame, passage: int) -> DataFrame:
    """Documents with anchors that occur elsewhere too.

    Returns doc_id, `anchors`, their word positions, and `buckets`, into how many buckets of
    BUCKET_PLACES the places of each are to be dealt.
    """
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, words in slices(batch.column(1)):
                anchor, key, _, _ = select_anchors(words, passage)
                anchor, first = np.unique(anchor, return_index=True)
                text = words.text_of[anchor]
                yield pa.record_batch([pa.array(key[first].view(np.int64)), batch.column(0).take(pa.array(row + text)),
                                       pa.array((anchor - words.first[text]).astype(np.int32))], names=["key", "doc_id", "at"])

    anchors = stored(docs.mapInArrow(select, "key long, doc_id long, at int"), "anchors")
    # Stored, so that the join below can split an anchor that very many documents share.
    again = stored(anchors.groupBy("key").count().where("count > 1")
                   .select("key", F.ceil(F.col("count") / BUCKET_PLACES).cast("int").alias("buckets")), "repeated-anchors")
    found = anchors.join(again, "key").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("at", "buckets"))).alias("found"))
    return found.select("doc_id", F.col("found.at").alias("anchors"), F.col("found.buckets").alias("buckets"))
