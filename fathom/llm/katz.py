"""Score texts with a bigram language model that backs off by Katz's rule.

Counts come from all training documents. Bigrams are dealt by their first word into buckets, and
a bucket holds everything that its words need: discounted counts, the mass they leave over, and
the backoff weights that share it out, so that the probabilities after each word add up to one.
Tokens travel to the bucket of their first word with their document, and only sums per document
come back. The buckets are read twice: first to tally how many bigrams were seen how often in all
training texts, which gives one set of discounts, and then to score.

Every word has bigrams of its own, keyed by its hash. All tasks hold the single counts of the most
frequent words; those of the others are joined to the buckets that meet them. The bigrams of a very
frequent first word are dealt to several buckets by their second word. What they leave over is then
summed in the tallies, so its backoff weight is that of all its bigrams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.llm.anchors import stored
from fathom.llm.language_id import fold
from fathom.llm.words import Words, mix, slices
from fathom.sources.tables import read_table

#: Words whose single counts every task holds, at most. Results don't depend on it.
HELD_WORDS = 1 << 19
#: Tokens in a bucket, about.
BUCKET_TOKENS = 1_500_000
#: Bytes of text whose bigrams travel together: the more, the better they compress.
SENT_BYTES = 2 << 20
#: The bigrams of a first word with more than this share of all tokens are dealt to PARTS. Results don't depend on it.
HOT = 1 / 1000
PARTS = 64
#: Bigrams seen more often than this keep their counts.
DISCOUNTED = 5
END = np.uint64(0x5851F42D4C957F2D)
START = np.uint64(0x14057B7EF767814F)


def with_ends(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts, each closed by the end token, and where each text begins."""
    return np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(words.first))


def find(hashes: np.ndarray, known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The value of each hash among the sorted known ones; 0 for others."""
    if not len(known):
        return np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, values[at], 0)


@dataclass
class Totals:
    """What every task knows of the training texts."""

    known: np.ndarray  # sorted hashes of the most frequent words
    counts: np.ndarray
    hot: np.ndarray  # sorted hashes of the first words that are split
    followed: np.ndarray  # how often each of them comes first
    total: int  # training tokens
    words: int  # different ones


class Symbols:
    """Words by position: the share of each in all tokens, and its number among the split first words, from 1, or 0.

    A word with a count of 0 is unknown. All unknown words stand for one.
    """

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, totals: Totals):
        every = totals.total + 0.5 * (totals.words + 1)
        self.share = (counts + 0.5) / every
        self.unknown = 0.5 / every
        self.split = find(hashes, totals.hot, np.arange(1, len(totals.hot) + 1))
        self.followed = np.append(0, totals.followed)


def part_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(PARTS)).astype(np.int64)


def discounts(times: np.ndarray) -> np.ndarray:
    """The share that bigrams seen 0 to DISCOUNTED times keep, by Good and Turing; 1 for more.

    `times` says how many bigrams were seen 0, 1, 2 ... times. Where too few were seen to tell,
    half a count is taken off.
    """
    r = np.arange(1, DISCOUNTED + 1)
    keep = (r - 0.5) / r
    if times[1 : DISCOUNTED + 2].all():
        common = (DISCOUNTED + 1) * times[DISCOUNTED + 1] / times[1]
        turing = ((r + 1) * times[r + 1] / times[r] / r - common) / (1 - common) if common < 1 else np.zeros(len(r))
        keep = np.where((turing > 0) & (turing < 1), turing, keep)
    return np.concatenate([[1], keep, [1]])


@dataclass
class Tally:
    """Training bigrams by the number of their first word, 0 for all that are not split."""

    times: np.ndarray  # how many different ones were seen 0, 1 ... DISCOUNTED + 1 times, and more often
    share: np.ndarray  # the share of their second words in all tokens


def tally_bigrams(first: np.ndarray, second: np.ndarray, symbols: Symbols) -> Tally:
    size, shape = len(symbols.share), (len(symbols.followed), DISCOUNTED + 3)
    different, count = np.unique(first * size + second, return_counts=True)
    cell = symbols.split[different // size] * shape[1] + np.minimum(count, DISCOUNTED + 2)
    share = symbols.share[different % size]
    times, shares = (np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in (None, share))
    return Tally(times, shares.astype(float))


def bigram_scores(first: np.ndarray, second: np.ndarray, training: np.ndarray, symbols: Symbols, tally: Tally) -> np.ndarray:
    """log10 of the probability of each second symbol after its first one.

    `training` says which of the bigrams count. All bigrams of a first symbol must be here, or,
    for one that is split, all with the same second symbols. `tally` is that of all training bigrams.
    """
    size = len(symbols.share)
    different, at, which = np.unique(first * size + second, return_index=True, return_inverse=True)
    count = np.bincount(which[training], minlength=len(different))
    begins, group = np.unique(different // size, return_inverse=True)
    lower = symbols.share[second[at]]
    keep = discounts(tally.times.sum(axis=0))
    higher = keep[np.minimum(count, DISCOUNTED + 1)] * count
    r = np.arange(DISCOUNTED + 1)
    off = tally.times[:, : DISCOUNTED + 1] @ (r * (1 - keep[: DISCOUNTED + 1]))
    split = symbols.split[begins]

    def of_all(here: np.ndarray, everywhere: np.ndarray) -> np.ndarray:
        return np.where(split > 0, everywhere[split], np.bincount(group, here))

    # Half a count more in the total always leaves something for bigrams not seen.
    total = of_all(count, symbols.followed) + 0.5
    left = 1 - of_all(higher, symbols.followed - off) / total
    unseen = np.maximum(1 - of_all(lower * (count > 0), tally.share.sum(axis=1)), symbols.unknown)
    return np.log10(np.where(count > 0, higher / total[group], (left / unseen)[group] * lower))[which]


def pack(first: np.ndarray, second: np.ndarray, text: np.ndarray, training: np.ndarray) -> bytes:
    """Bigrams in the order of their first words, as bytes that compress well: each hash once, and numbers by byte."""
    words, which = np.unique(np.concatenate([first, second]), return_inverse=True)
    numbers = np.stack([np.diff(which[: len(first)], prepend=0), which[len(first) :], text]).astype(np.int32)
    planes = numbers.view(np.uint8).reshape(3, -1, 4).transpose(0, 2, 1)
    held = b"".join(x.tobytes() for x in (np.uint64(len(words)), words, planes, training))
    return len(held).to_bytes(8, "little") + pa.compress(held, "zstd", asbytes=True)


def unpack_places(blob: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The different words in order, where in them each first and second word is, and the texts."""
    held = pa.decompress(blob[8:], int.from_bytes(blob[:8], "little"), "zstd", asbytes=True)
    size = int(np.frombuffer(held, np.uint64, 1)[0])
    begin = 8 + 8 * size
    n = (len(held) - begin) // 13
    words = np.frombuffer(held, np.uint64, size, 8)
    planes = np.frombuffer(held, np.uint8, 12 * n, begin).reshape(3, 4, n)
    step, second, text = np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.int32).reshape(3, n)
    return words, np.cumsum(step, dtype=np.int32), second, text, np.frombuffer(held, bool, n, begin + 12 * n)


def unpack(blob: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    words, first, second, text, training = unpack_places(blob)
    return words[first], words[second], text, training


def count_tokens(training: DataFrame) -> DataFrame:
    """How often each token occurs in all training texts: word (its hash) and n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for _, _, words in slices(batch.column(0), lower=True):
                new, times = np.unique(with_ends(words)[0], return_counts=True)
                both = np.concatenate([held, new])
                held, which = np.unique(both, return_inverse=True)
                n = np.bincount(which, np.concatenate([n, times])).astype(np.int64)
                if len(held) > HELD_WORDS:
                    yield pa.record_batch([pa.array(held.view(np.int64)), pa.array(n)], names=["word", "n"])
                    held, n = held[:0], n[:0]
        yield pa.record_batch([pa.array(held.view(np.int64)), pa.array(n)], names=["word", "n"])

    return training.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def totals_of(counts: DataFrame, documents: int) -> Totals:
    """Sums over all words, and the counts of the most frequent ones, as many whole ranks as fit into HELD_WORDS."""
    ranks = counts.groupBy("n").count().toPandas().sort_values("n", ascending=False)  # one row for each different count
    total, words = int((ranks["n"] * ranks["count"]).sum()), int(ranks["count"].sum())
    fits = ranks[ranks["count"].cumsum() <= HELD_WORDS]
    least = int(fits["n"].min()) if len(fits) else 1 << 62

    def sorted_counts(rows: DataFrame, *more: tuple[np.uint64, int]) -> tuple[np.ndarray, np.ndarray]:
        found = rows.toPandas()
        word = np.append(found["word"].to_numpy(np.int64).view(np.uint64), np.array([w for w, _ in more], np.uint64))
        order = np.argsort(word)
        return word[order], np.append(found["n"].to_numpy(np.int64), np.array([n for _, n in more], np.int64))[order]

    start = [(START, documents)] if documents > HOT * total else []
    return Totals(*sorted_counts(counts.where(F.col("n") >= least)), *sorted_counts(counts.where(F.col("n") > HOT * total), *start), total, words)


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score whole texts with a model of those that are not held out.

    `docs` has doc_id (unique) and text; other columns are ignored. Tokens are the words, with A-Z
    in lower case, and one end. Returns doc_id, held_out, n_tokens, n_known (tokens that occur in
    training), train_tokens, base_score (log10 of the probability by single counts, half a count
    added to each) and score (log10 of the probability by the model). A null text is an empty one.
    Without training documents, all tokens are equally unknown.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = texts.where("not held_out")
    counts = stored(count_tokens(training), "token-counts")
    shared = spark.sparkContext.broadcast(totals_of(counts, training.count()))
    total, different = shared.value.total, shared.value.words
    buckets = 1 + total // BUCKET_TOKENS

    def deal(tokens: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The word before each token, and the bucket of both."""
        first = np.insert(tokens[:-1], 0, START)
        first[at[:-1]] = START
        spread = np.where(find(first, shared.value.hot, shared.value.followed) > 0, part_of(tokens) + 1, 0)
        return first, (mix(first + mix(spread.astype(np.uint64))) % np.uint64(buckets)).astype(np.int64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Bigrams of each slice by bucket, and one row with its documents."""
        for batch in batches:
            for row, end, words in slices(batch.column(1), lower=True, size=SENT_BYTES):
                tokens, at = with_ends(words)
                first, bucket = deal(tokens, at)
                text = np.repeat(np.arange(end - row), np.diff(at))
                order = np.lexsort((first, bucket))
                ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
                ids = batch.column(0).slice(row, end - row)
                chunk = int(mix(np.add.reduce(mix(ids.fill_null(-1).to_numpy().astype(np.uint64)), keepdims=True)).view(np.int64)[0])
                count = find(tokens, shared.value.known, shared.value.counts)
                frequent = count > 0
                base = np.bincount(text[frequent], np.log10(count[frequent] + 0.5), end - row)
                known = np.bincount(text[frequent], minlength=end - row)
                train = ~batch.column(2).slice(row, end - row).to_numpy(zero_copy_only=False)
                about = pa.array([list(zip(ids.to_pylist(), (~train).tolist(), np.diff(at).tolist(), known.tolist(), base.tolist(), strict=True))], ABOUT)
                yield pa.record_batch([pa.array([chunk % buckets]), pa.array([chunk]), pa.array([None], pa.binary()), about], names=NAMES)
                for k in np.flatnonzero(np.diff(ends)).tolist():
                    part = order[ends[k] : ends[k + 1]]
                    packed = pack(first[part], tokens[part], text[part], train[text[part]])
                    yield pa.record_batch([pa.array([k]), pa.array([chunk]), pa.array([packed], pa.binary()), pa.nulls(1, ABOUT)], names=NAMES)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every place of the words whose counts the tasks don't hold: its document, and the bucket that meets the word there."""
        for batch in batches:
            for row, _, words in slices(batch.column(1), lower=True):
                tokens, at = with_ends(words)
                other = np.flatnonzero(find(tokens, shared.value.known, shared.value.counts) == 0)
                text = np.searchsorted(at, other, side="right") - 1
                yield pa.record_batch([batch.column(0).take(pa.array(row + text)), pa.array(deal(tokens, at)[1][other]), pa.array(tokens[other].view(np.int64))],
                                      names=["doc_id", "bucket", "word"])

    def bigrams(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, Symbols, list[np.ndarray]]:
        """First and second words of a bucket, which of them count, its words, and the texts of each slice."""
        parts = [unpack_places(blob) for blob in table.column("tokens").to_pylist() if blob]
        words = np.unique(np.concatenate([np.zeros(0, np.uint64), *(p[0] for p in parts)]))
        places = [np.searchsorted(words, p[0]) for p in parts]
        none = np.zeros(0, np.int64)
        first, second = (np.concatenate([none, *(at[p[k]] for at, p in zip(places, parts, strict=True))]) for k in (1, 2))
        train = np.concatenate([none.astype(bool), *(p[4] for p in parts)])
        joined = table.filter(pc.is_valid(table.column("word"))).sort_by("word")
        word, n = (joined.column(c).to_numpy() for c in ("word", "n"))
        count = find(words, shared.value.known, shared.value.counts) + find(words.view(np.int64), word, n)
        return first, second, train, Symbols(words, count, shared.value), [p[3] for p in parts]

    def tally(table: pa.Table) -> pa.Table:
        first, second, train, symbols, _ = bigrams(table.combine_chunks())
        found = tally_bigrams(first[train], second[train], symbols)
        word, seen = np.nonzero(found.times)
        return pa.table({"word": word, "seen": seen, "times": found.times[word, seen], "share": found.share[word, seen]})

    def score(table: pa.Table, tallies: pa.Table) -> pa.Table:
        """Sums of scores of each slice's documents over one bucket."""
        table = table.combine_chunks()
        first, second, train, symbols, texts_of = bigrams(table)
        shape = len(symbols.followed), DISCOUNTED + 3
        every = Tally(np.zeros(shape, np.int64), np.zeros(shape))
        for row in tallies.column("tallies")[0].as_py():
            every.times[row["word"], row["seen"]], every.share[row["word"], row["seen"]] = row["times"], row["share"]
        value = bigram_scores(first, second, train, symbols, every)
        at = np.cumsum([0, *map(len, texts_of)])
        sums = [np.bincount(text, value[a:b]).tobytes() for text, a, b in zip(texts_of, at[:-1], at[1:], strict=True)]
        chunks = table.filter(pc.is_valid(table.column("tokens"))).column("chunk").to_pylist()
        about = table.filter(pc.is_valid(table.column("about")))
        return pa.table({"chunk": pa.array([*chunks, *about.column("chunk").to_pylist()], pa.int64()),
                         "sums": pa.array([*sums, *[None] * about.num_rows], pa.binary()),
                         "about": pa.chunked_array([pa.nulls(len(chunks), ABOUT), *about.column("about").chunks], ABOUT)})

    def add(table: pa.Table) -> pa.Table:
        """The documents of a slice with their scores over all buckets."""
        about = next(x for x in table.column("about").to_pylist() if x is not None)
        value = np.zeros(len(about))
        for sums in table.column("sums").to_pylist():
            if sums is not None:
                part = np.frombuffer(sums, np.float64)
                value[: len(part)] += part
        return pa.Table.from_pylist([x | {"score": float(v)} for x, v in zip(about, value, strict=True)], schema=pa.schema([*ABOUT.value_type, ("score", pa.float64())]))

    fields = "doc_id long, held_out boolean, n_tokens long, n_known long, base double"
    about = f"about array<struct<{fields.replace(' long', ':long').replace(' boolean', ':boolean').replace(' double', ':double')}>>"
    places = texts.mapInArrow(look_up, "doc_id long, bucket long, word long")
    looked_up = places.select("bucket", "word").distinct().join(counts, "word")
    dealt = texts.mapInArrow(send, f"bucket long, chunk long, tokens binary, {about}").unionByName(looked_up, allowMissingColumns=True).groupBy("bucket")
    tallies = (dealt.applyInArrow(tally, "word long, seen long, times long, share double")
               .groupBy("word", "seen").agg(F.sum("times").alias("times"), F.sum("share").alias("share"))
               .agg(F.collect_list(F.struct("word", "seen", "times", "share")).alias("tallies"))  # a few for each split word
               .crossJoin(spark.range(buckets).withColumnRenamed("id", "bucket")))
    scored = (dealt.cogroup(tallies.groupBy("bucket")).applyInArrow(score, f"chunk long, sums binary, {about}")
              .groupBy("chunk").applyInArrow(add, f"{fields}, score double"))

    rare = (places.join(counts, "word", "left")
            .groupBy("doc_id").agg(F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_base")))
    base = F.col("base") + F.coalesce("rare_base", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(total + 0.5 * (different + 1)))
    return scored.join(rare, "doc_id", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), "score")


NAMES = ["bucket", "chunk", "tokens", "about"]
ABOUT = pa.list_(pa.struct([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64())]))


def scored_documents(spark, folder: str) -> DataFrame:
    """All documents scored by a model of the four fifths that are not held out."""
    return score_documents(read_table(spark, folder, "documents"), fold(F.col("doc_id")) == 1)
