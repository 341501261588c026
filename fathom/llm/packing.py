"""Pack tokenised documents into fixed-size training sequences with few wasted places.

The tokens of a document, closed by an end id, form one piece, or several if they are longer
than a sequence. Only the histogram of piece lengths decides how pieces combine: a pattern is a
few lengths that fill a sequence together, non-negative least squares says how often to repeat
each pattern, and what rounding leaves over is packed by best fit. Pieces then take their places
by their rank among the pieces of their length, so no task ever holds more than its own rows.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fathom.llm.words import byte_slices, split_words
from fathom.sources.tables import read_table

SEQUENCE_TOKENS = 2048
#: A worker forgets the token ids of the words it has met when there are this many.
KNOWN_WORDS = 1_500_000
#: Pieces of one length are ranked in groups of about this many.
RANK_GROUP = 50_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _byte_letters() -> dict[int, int]:
    """The printable letter that a byte-level vocabulary writes for each byte."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: b for b in shown} | {b: 256 + k for k, b in enumerate(hidden)}


class WordTokenizer:
    """Token ids of whole texts by a lower-casing tokenizer that never joins words across white space.

    The ids of a text are the ids of its words one after another, so each different word is
    encoded once and then looked up. Words of Latin letters go straight to the tokenizer's model.
    """

    TAIL = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "'")
    LETTERS = _byte_letters()

    def __init__(self, path: str, end_id: int):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.end_id = end_id
        self.tails: dict[str, list[int]] = {"": []}
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # hashes of the words met, sorted
        self.place = np.zeros(0, np.int64)
        self.ids = np.array([self.end_id], np.uint32)  # word 0 stands for the end of a document
        self.at = np.array([0, 1])

    def _encode(self, word: str) -> list[int]:
        core = word.rstrip(self.TAIL)
        tail = word[len(core) :]
        if core.isalpha() and max(core) < "\u0250" and core == core.lower() and (tail in self.tails or len(tail) < 9):
            if tail not in self.tails:
                self.tails[tail] = self.tokenizer.encode(tail, add_special_tokens=False).ids
            letters = core if core.isascii() else core.encode().decode("latin-1").translate(self.LETTERS)
            return [t.id for t in self.tokenizer.model.tokenize(letters)] + self.tails[tail]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each closed by the end id, and where each text begins."""
        words = split_words(data, offsets, lower=True)
        held = words.data.tobytes()
        if any(s in held for s in self.special):  # their names count only as they are written
            words = split_words(data, offsets)
            held = data.tobytes()
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        different, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, different)
        new = np.flatnonzero(np.append(self.known, 0)[at] != different) if len(self.known) else np.arange(len(different))
        if len(new):
            starts, ends = words.starts[first[new]].tolist(), words.ends[first[new]].tolist()
            found = [self._encode(held[a:b].decode()) for a, b in zip(starts, ends, strict=True)]
            self.known = np.insert(self.known, at[new], different[new])
            self.place = np.insert(self.place, at[new], len(self.at) - 1 + np.arange(len(new)))
            self.ids = np.concatenate([self.ids, np.array([i for x in found for i in x], np.uint32)])
            self.at = np.concatenate([self.at, self.at[-1] + np.cumsum([len(x) for x in found])])
            at = np.searchsorted(self.known, different)
        word = np.insert(self.place[at][which], words.first[1:], 0)
        size = self.at[word + 1] - self.at[word]
        end = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(self.at[word] - end[:-1], size) + np.arange(end[-1])]
        return ids, end[words.first + np.arange(len(words.first))]


@lru_cache(maxsize=1)
def _tokenizer(path: str, end_id: int) -> WordTokenizer:
    return WordTokenizer(path, end_id)


def document_pieces(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS,
                    end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Tokenise whole texts and cut those longer than `size` tokens into pieces.

    `docs` has doc_id and text; other columns are ignored. A null or empty text is a document of
    the end id alone. Returns doc_id, piece, start, length and the CRC-32 of the piece's ids as
    little-endian 32-bit numbers, and the ids themselves as `ids` if asked for.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids_crc32", pa.int64())])
    if with_ids:
        schema = schema.append(pa.field("ids", pa.list_(pa.int64())))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path, end_id)
        for batch in batches:
            for row, end, data, offsets in byte_slices(batch.column(1)):
                ids, at = tokenizer.encode(data, offsets)
                pieces = -(-np.diff(at) // size)
                piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                begin = np.repeat(at[:-1], pieces) + piece * size
                stop = np.minimum(begin + size, np.repeat(at[1:], pieces))
                held = memoryview(ids.astype("<u4").tobytes())
                crc = [zlib.crc32(held[4 * a : 4 * b]) for a, b in zip(begin.tolist(), stop.tolist(), strict=True)]
                doc = batch.column(0).slice(row, end - row).take(pa.array(np.repeat(np.arange(end - row), pieces)))
                columns = [doc, piece.astype(np.int32), piece * size, stop - begin, np.array(crc, np.int64)]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(np.append(begin, stop[-1]).astype(np.int32), ids.astype(np.int64)))
                yield pa.record_batch([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES + (", ids array<long>" if with_ids else ""))


def fill_patterns(size: int) -> np.ndarray:
    """Patterns of two or three lengths that fill a sequence exactly; 0 stands for no third one.

    All pairs are listed, and for each shortest length about eight triples.
    """
    pairs = [(a, size - a, 0) for a in range(1, size // 2 + 1)]
    step = max(1, size // 32)
    triples = [(a, b, size - a - b) for a in range(1, size // 3 + 1) for b in range(a, (size - a) // 2 + 1, step)]
    return np.array(pairs + triples, np.int64).reshape(-1, 3)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 2000) -> np.ndarray:
    """How often to repeat each pattern: non-negative least squares by accelerated projected steps.

    Returns whole numbers that never use more pieces of a length than there are.
    """
    target = histogram.astype(float)
    target[0] = 0

    def used(x: np.ndarray) -> np.ndarray:
        out = np.bincount(patterns.ravel(), np.repeat(x, patterns.shape[1]), len(target))
        out[0] = 0
        return out

    probe = np.ones(len(patterns))
    for _ in range(30):  # the largest curvature, by power iteration
        probe = used(probe)[patterns].sum(1)
        norm = np.linalg.norm(probe)
        probe /= norm
    x = ahead = np.zeros(len(patterns))
    t = 1.0
    for _ in range(rounds):
        new = np.maximum(0, ahead - (used(ahead) - target)[patterns].sum(1) / (1.05 * norm))
        t, before = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        ahead = new + (before - 1) / t * (new - x)
        x = new
    share = np.minimum(1, target / np.maximum(used(x), 1e-9))
    share[0] = 1
    return np.floor(x * share[patterns].min(1) + 1e-9).astype(np.int64)


def plan_sequences(histogram: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths that share a sequence, number of such sequences), using every piece once.

    `histogram[n]` counts the pieces of n tokens, up to `size`.
    """
    left = histogram.astype(np.int64).copy()
    plan = [((size,), int(left[size]))] if left[size] else []
    left[size] = 0
    if left.sum() and size > 1:
        patterns = fill_patterns(size)
        repeats = fit_repeats(patterns, left)
        for k in np.flatnonzero(repeats):
            plan.append((tuple(int(n) for n in patterns[k] if n), int(repeats[k])))
        left[1:] -= np.bincount(patterns.ravel(), np.repeat(repeats, 3), size + 1).astype(np.int64)[1:]
    open_lengths = np.flatnonzero(left).tolist()
    while open_lengths:  # each turn uses up one length at least
        taken: Counter[int] = Counter()
        room = size
        while room:
            k = bisect_right(open_lengths, room) - 1
            while k >= 0 and taken[open_lengths[k]] == left[open_lengths[k]]:
                k -= 1
            if k < 0:
                break
            n = open_lengths[k]
            fits = min(room // n, int(left[n]) - taken[n])
            taken[n] += fits
            room -= n * fits
        times = min(int(left[n]) // c for n, c in taken.items())
        plan.append((tuple(taken.elements()), times))
        for n, c in taken.items():
            left[n] -= c * times
        open_lengths = [n for n in open_lengths if left[n]]
    return plan


def _places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), sorted: where runs of ranks go."""
    rank: Counter[int] = Counter()
    rows, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for n in lengths:
            rows.append((n, rank[n], sequence, offset))
            rank[n] += times
            offset += n
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to pieces of at most `size` tokens (columns doc_id, piece, length).

    Every piece gets one place; places in a sequence leave no gap from 0. An empty table stays
    empty. The pieces are checkpointed, so that they are made once.
    """
    spark = pieces.sparkSession
    pieces = pieces.checkpoint()
    names = pieces.columns
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # `size` rows at most
    histogram = np.zeros(size + 1, np.int64)
    for n, c in counts.items():
        histogram[n] = c
    places = spark.sparkContext.broadcast(_places(plan_sequences(histogram, size)))

    groups = F.lit(1) + F.element_at(F.lit(histogram.tolist()), (F.col("length") + 1).cast("int")) / RANK_GROUP
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), groups.cast("long")))
    before = (grouped.groupBy("length", "_group").count()
              .withColumn("_before", F.sum("count").over(Window.partitionBy("length").orderBy("_group")) - F.col("count"))
              .drop("count"))
    in_group = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece"))
    ranked = (grouped.withColumn("_rank", in_group - 1).join(before, ["length", "_group"])
              .select(*names, (F.col("_rank") + F.col("_before")).alias("_rank")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = places.value
        key = table[:, 0] << 44 | table[:, 1]
        for batch in batches:
            length = batch.column("length").to_numpy(zero_copy_only=False)
            rank = batch.column("_rank").to_numpy(zero_copy_only=False)
            run = table[np.searchsorted(key, length << 44 | rank, side="right") - 1]
            kept = [batch.column(c) for c in names]
            yield pa.record_batch([*kept, pa.array(run[:, 2] + rank - run[:, 1]), pa.array(run[:, 3])],
                                  names=[*names, "sequence_id", "offset"])

    fields = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes)
    return ranked.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise, cut and pack documents: one row per piece with its sequence and place there."""
    return pack_pieces(document_pieces(docs, tokenizer_path or default_tokenizer(), size), size)


def packed_documents(spark, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
