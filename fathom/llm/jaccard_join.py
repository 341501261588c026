"""Link documents whose sets of word shingles are nearly equal, exactly and without comparing all.

Shingle hashes are dealt into segments, a quarter more than the sets of a size band can differ
by. A set's key for a segment is a hash of the shingles there. Two sets that are similar enough
agree on all segments but those that their differences spoil. So each set may leave out some of
its keys, as long as one more remain than a set of its size can differ by. It leaves out those that
cost most: the keys that the most sets share, as passages do that stand in many documents. As all
sets order keys alike, two similar ones still meet. Keys of one set only bring nobody together but
count as remaining, so most documents that just quote others meet nobody.

Empty segments have no key. Where too few others remain, a set also takes part with each segment
less one shingle, which makes every remaining segment good for two differences.

Equal sets count as one node. Nodes that meet, directly or through others, form a candidate
group. Groups are verified on their whole sets in tiles of bounded size, as products of 0/1
matrices. A tile returns one link for each of its nodes that has any, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fathom.llm.anchors import stored
from fathom.llm.components import connected_components, least_reached
from fathom.llm.words import Words, mix, run_hashes, slices
from fathom.sources.tables import read_table

SHINGLE_WORDS = 3
SIMILARITY = 90
#: Segments beyond those that the allowed differences need: so many, and a quarter of the allowed differences.
SPARE = 2
#: The sizes in a band grow by so many percent at least. Wide bands need more segments, but fewer sets take part in two.
BAND_GROWTH = 60
#: Rows of one key that a task holds to count them; all longer ones count as equally frequent.
MOST_COUNTED = 1 << 18
#: Nodes in a block of a large candidate group, on average.
BLOCK = 512
#: Shingles that are counted at a time.
COLUMNS = 4096


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """The sorted different shingle hashes of each text; a shorter text is one shingle."""
    runs = words.runs(size)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= size:
            yield np.unique(runs[a : b - size + 1])
        else:
            yield run_hashes(words.hashes[a:b], size)[:1]


def set_codes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A number for each of the sets that follow one another, from a sum that no order changes."""
    total, used = np.zeros(len(sizes), np.uint64), sizes > 0
    if used.any():
        total[used] = np.add.reduceat(mix(shingles), (np.cumsum(sizes) - sizes)[used])
    return mix(total + sizes.astype(np.uint64)).view(np.int64)


class Bands:
    """Sizes in bands so wide that similar sets lie in the same band or in neighbouring ones."""

    def __init__(self, similarity: int):
        self.similarity = similarity
        self.first = [1]

    def _next(self) -> None:
        self.first.append(self.first[-1] * max(100 + BAND_GROWTH, 10000 // self.similarity + 1) // 100 + 1)

    def of(self, sizes: np.ndarray) -> np.ndarray:
        while self.first[-1] <= sizes.max(initial=0):
            self._next()
        return np.searchsorted(self.first, sizes, side="right") - 1

    def limits(self, band: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The smallest and the largest size of each band."""
        while len(self.first) < band.max(initial=0) + 2:
            self._next()
        first = np.array(self.first)
        return first[band], first[band + 1] - 1

    def differences(self, size: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many shingles two similar sets of these sizes can differ by."""
        return (size + other) * (100 - self.similarity) // (100 + self.similarity)


class Segments:
    """The shingles of many sets in segments, for comparison with sets of at most one band of sizes.

    That is the band of the set itself, or the next one if `step` is 1. Sets that are similar only
    to equal ones there have no segments.
    """

    def __init__(self, shingles: np.ndarray, sizes: np.ndarray, bands: Bands, step: int):
        self.band = bands.of(sizes) + step
        least, most = bands.limits(self.band)
        largest = np.minimum(100 * sizes // bands.similarity, most)  # that a similar set can be
        self.allowed = np.where((sizes > 0) & (largest >= least), bands.differences(sizes, largest), 0)
        some, limit = self.allowed > 0, bands.differences(most, most)
        count = np.where(some, limit + 1 + SPARE + limit // 4, 0)
        self.start = np.cumsum(count) - count
        self.set_of = np.repeat(np.arange(len(sizes)), count)
        self.shingles, self.owner = shingles[np.repeat(some, sizes)], np.repeat(np.arange(len(sizes)), np.where(some, sizes, 0))
        self.segment = self.start[self.owner] + (mix(self.shingles) % count.astype(np.uint64)[self.owner]).astype(np.int64)
        self.size = np.bincount(self.segment, minlength=len(self.set_of))
        self.filled = self._sets_with(self.size > 0)

    def _sets_with(self, segments: np.ndarray) -> np.ndarray:
        """How many of the marked segments each set has."""
        return np.bincount(self.set_of[segments], minlength=len(self.band))

    @property
    def spare(self) -> np.ndarray:
        """How many keys each set may leave out."""
        return np.where(self.allowed > 0, np.maximum(0, self.filled - self.allowed - 1), 0)

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes under which sets meet others, and whose they are; the last bit tells odd bands from even ones."""
        low, high = (np.bincount(self.segment, half.astype(float), len(self.set_of)).astype(np.uint64)
                     for half in (self.shingles & np.uint64(0xFFFFFFFF), self.shingles >> np.uint64(32)))
        total = (high << np.uint64(32)) + low
        place = mix((np.arange(len(self.set_of)) - self.start[self.set_of] + (self.band[self.set_of] << 32)).astype(np.uint64))
        few = self.filled <= self.allowed
        part = (self.size[self.segment] > 1) & few[self.owner]
        at = self.segment[part]
        used = (self.size > 0) | (few & (2 * self._sets_with(self.size > 1) <= self.allowed))[self.set_of]
        keys = np.concatenate([mix(total[at] - self.shingles[part] + place[at]), mix(total[used] + place[used])])
        owner = np.concatenate([self.owner[part], self.set_of[used]])
        return keys >> np.uint64(1) << np.uint64(1) | (self.band[owner] & 1).astype(np.uint64), owner


def _sets(column: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, shingles, set sizes) of successive slices of texts; a text without words has an empty set."""
    for row, end, words in slices(column, lower=True):
        sets = list(shingle_sets(words, size))
        yield row, end, np.concatenate(sets), np.array([len(s) for s in sets])


def _describe(batches: Iterator[pa.RecordBatch], size: int, similarity: int) -> Iterator[pa.RecordBatch]:
    bands = Bands(similarity)
    for batch in batches:
        for row, end, shingles, sizes in _sets(batch.column(1), size):
            own, after = (Segments(shingles, sizes, bands, step) for step in (0, 1))
            odd = own.band & 1 == 1
            yield pa.record_batch([batch.column(0).slice(row, end - row), pa.array(sizes), pa.array(set_codes(shingles, sizes), mask=sizes == 0),
                                   pa.array(np.where(odd, after.spare, own.spare).astype(np.int32)), pa.array(np.where(odd, own.spare, after.spare).astype(np.int32))],
                                  names=["doc_id", "n_shingles", "node", "spare_even", "spare_odd"])


def _sign(batches: Iterator[pa.RecordBatch], size: int, similarity: int) -> Iterator[pa.RecordBatch]:
    """A row for each key of each different set of a slice."""
    bands = Bands(similarity)
    for batch in batches:
        for _, _, shingles, sizes in _sets(batch.column(0), size):
            node, first = np.unique(set_codes(shingles, sizes), return_index=True)
            new = np.zeros(len(sizes), bool)
            new[first] = True
            shingles, sizes, node = shingles[np.repeat(new, sizes)], sizes[new], node[np.argsort(first)]
            for step in (0, 1):
                keys, owner = Segments(shingles, sizes, bands, step).keys()
                yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(node[owner])], names=["key", "node"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (key, node, nodes of the key) of keys with more than one node, from rows (key, node) in order."""
    held, told = np.zeros((0, 2), np.int64), None  # rows of the last key, and that key if some of its rows are told

    def counted(rows: np.ndarray) -> pa.RecordBatch:
        start = np.flatnonzero(np.append(True, rows[1:, 0] != rows[:-1, 0])[: len(rows)])
        length = np.diff(np.append(start, len(rows)))
        if told is not None and len(rows) and rows[0, 0] == told:
            length[0] = MOST_COUNTED
        count = np.repeat(np.minimum(length, MOST_COUNTED), np.diff(np.append(start, len(rows))))
        keep = count > 1
        return pa.record_batch([pa.array(rows[keep, 0]), pa.array(rows[keep, 1]), pa.array(count[keep].astype(np.int32))], names=["key", "node", "count"])

    for batch in batches:
        rows = np.concatenate([held, np.column_stack([c.to_numpy() for c in batch.columns])])
        rows = rows[np.append(True, (rows[1:] != rows[:-1]).any(axis=1))[: len(rows)]]
        if not len(rows):
            continue
        last = int(np.searchsorted(rows[:, 0], rows[-1, 0]))
        yield counted(rows[:last])
        held = rows[last:]
        if len(held) > MOST_COUNTED:  # the last row stays, to tell repeats of it
            yield counted(held[:-1])
            held, told = held[-1:], held[-1, 0]
    yield counted(held)


def common_counts(sets: list[np.ndarray], split: int) -> np.ndarray:
    """How many shingles each of the first `split` sets shares with each of the others (all, if 0)."""
    every = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(every, return_inverse=True, return_counts=True)
    shared = count > 1
    column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    total = np.zeros((split or len(sets), len(sets) - split), np.float32)
    for k in range(0, int(shared.sum()), COLUMNS):
        low, high = np.searchsorted(column, [k, k + COLUMNS])
        part = np.zeros((len(sets), COLUMNS), np.float32)
        part[owner[low:high], column[low:high] - k] = 1
        total += part[: split or None] @ part[split:].T
    return total


def _verify(table: pa.Table, similarity: int) -> pa.Table:
    """One link for each node of a tile, or of several small groups, that is similar to another."""
    table = table.sort_by([("group", "ascending"), ("block", "ascending"), ("node", "ascending")])
    group, block, node = (table.column(c).to_numpy() for c in ("group", "block", "node"))
    held = table.column("shingles").to_pylist()
    i, j = table.column("i")[0].as_py(), table.column("j")[0].as_py()
    nodes, roots = [], []
    ends = np.append(np.flatnonzero(np.diff(group)) + 1, len(group))
    for a, b in zip(np.append(0, ends[:-1]).tolist(), ends.tolist(), strict=True):
        split = int((block[a:b] == i).sum()) if i != j else 0
        if b - a < 2 or i != j and split in (0, b - a):
            continue
        sets = [np.frombuffer(x, np.uint64) for x in held[a:b]]
        size = np.array([len(x) for x in sets])
        common = common_counts(sets, split).astype(np.int64)
        x, y = np.nonzero(100 * common >= similarity * (size[: split or None, None] + size[split:] - common))
        root = least_reached(b - a, x, y + split)
        linked = root != np.arange(b - a)
        nodes.append(node[a:b][linked])
        roots.append(node[a:b][root[linked]])
    return pa.table({"node": np.concatenate([np.zeros(0, np.int64), *nodes]), "root": np.concatenate([np.zeros(0, np.int64), *roots])})


def _cheapest(keys: DataFrame, first: DataFrame) -> DataFrame:
    """The keys (key, node) that remain when each set leaves out the most frequent ones that it can spare."""
    odd = F.col("key").bitwiseAND(1)
    dearest = Window.partitionBy("node", "odd").orderBy(F.desc("count"), F.desc("key"))
    spare = F.when(F.col("odd") == 1, F.col("spare_odd")).otherwise(F.col("spare_even"))
    return (keys.withColumn("odd", odd).join(first, "node").withColumn("place", F.row_number().over(dearest))
            .where(F.col("place") > spare).select("key", "node"))


def _links(meetings: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Verified links that connect all nodes that any chain of similar sets connects."""
    hub = meetings.groupBy("key").agg(F.min("node").alias("hub"))
    near = connected_components(meetings.join(hub, "key").select("node", "hub"))
    grouped = (sets.join(near, F.col("node") == F.col("id"), "left")
               .select("node", "shingles", F.coalesce("component", "node").alias("group")))
    size = grouped.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    batches = 1 + sets.count() // BLOCK
    tiles = (grouped.join(size, "group").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             # Small groups share a call; each tile of a large one has its own.
             .select("group", "block", "node", "shingles", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                     F.when(F.col("blocks") > 1, F.col("group")).otherwise(F.pmod(F.xxhash64("group"), F.lit(batches))).alias("batch"),
                     (F.col("blocks") > 1).alias("large")))
    return stored(tiles.groupBy("batch", "large", "i", "j").applyInArrow(lambda t: _verify(t, similarity), "node long, root long"), "verified-links")


def similar_documents(docs: DataFrame, shingle: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Group documents by a Jaccard similarity of at least `similarity` percent.

    `docs` has doc_id (unique) and text; other columns are ignored. A document's set holds its
    different runs of `shingle` words, with A-Z in lower case; a shorter one is a single run.
    Returns one row per document: doc_id, n_shingles, and component_id, the smallest doc_id that
    links reach. A null or empty text has no shingles and links with nothing. Shingles are
    compared by 64-bit hashes.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    described = stored(texts.mapInArrow(lambda b: _describe(b, shingle, similarity),
                                        "doc_id long, n_shingles long, node long, spare_even int, spare_odd int"), "shingle-sets")
    first = described.where("node is not null").groupBy("node").agg(*(F.min(c).alias(c) for c in ("doc_id", "spare_even", "spare_odd")))
    keys = (texts.select("text").mapInArrow(lambda b: _sign(b, shingle, similarity), "key long, node long")
            .repartition("key").sortWithinPartitions("key", "node").mapInArrow(_shared, "key long, node long, count int"))
    meetings = stored(_cheapest(keys, first), "shared-segments")

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, words in slices(batch.column(1), lower=True):
                yield pa.record_batch([batch.column(2).slice(row, end - row), pa.array([s.tobytes() for s in shingle_sets(words, shingle)], pa.binary())],
                                      names=["node", "shingles"])

    wanted = first.select("node", "doc_id").join(meetings.select("node").distinct(), "node")
    sets = stored(texts.join(wanted, "doc_id").select("doc_id", "text", "node").mapInArrow(sets_of, "node long, shingles binary"), "compared-sets")

    component = connected_components(_links(meetings, sets, similarity))
    members = first.join(component, F.col("node") == F.col("id"), "left").select("node", "doc_id", F.coalesce("component", "node").alias("group"))
    groups = members.join(members.groupBy("group").agg(F.min("doc_id").alias("component_id")), "group").select("node", "component_id")
    return (described.select("doc_id", "n_shingles", "node").join(groups, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicate_documents(spark, folder: str) -> DataFrame:
    """Groups of all documents whose three-word shingles agree by 90 percent or more."""
    return similar_documents(read_table(spark, folder, "documents"))
