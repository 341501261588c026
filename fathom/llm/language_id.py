"""Tell the language of texts with a linear-chain conditional random field over their words.

Each word has features: its beginning, its end, its runs of three bytes, and the word itself as a
lexicon entry. Their weights and the weights of language changes between neighbours are learned
together from labelled documents. Forward and backward sums then give every word a probability
for each language, so words of a text that switches languages are labelled apart. A document's
language is the one with the largest mean over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.llm.words import PUNCTUATION, Words, slices
from fathom.sources.tables import read_table

#: Documents of each language that the weights are fitted on, about.
SAMPLE = 600
#: Feature hashes are folded into this many weights for each language.
WEIGHTS = 1 << 18
#: Words in a chain; longer texts are several chains.
CHAIN = 32
UNKNOWN = "und"
#: A document whose best language has a lower mean probability is rejected.
CONFIDENCE = 0.4


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray  # WEIGHTS x languages
    change: np.ndarray  # languages x languages, from one word to the next


def word_features(words: Words, use: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position in `use`, weight number) of every feature of the chosen words."""
    starts, ends = words.starts[use], words.ends[use]
    word, code = [], []

    def add(which: np.ndarray, a: np.ndarray, b: np.ndarray, kind: int) -> None:
        word.append(which)
        code.append((words.hash_bytes(a, b) + np.uint64(kind * 0x9E3779B9)) % np.uint64(WEIGHTS))

    every = np.arange(len(use))
    add(every, starts, ends, 0)
    for size in (2, 3, 4):
        add(every, starts, np.minimum(starts + size, ends), size)
        add(every, np.maximum(ends - size, starts), ends, size + 8)
    count = np.maximum(0, ends - starts - 2)
    which = np.repeat(every, count)
    at = starts[which] + np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
    add(which, at, at + 3, 16)
    return np.concatenate(word), np.concatenate(code).astype(np.int64)


def _scores(words: Words, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Language scores of the different words, which of them each word is, and their features."""
    _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    word, code = word_features(words, first)
    scores = np.column_stack([np.bincount(word, column[code], len(first)) for column in weights.T])
    return scores, which, (word, code)


def _chains(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The chain and the place in it of each word."""
    place = np.arange(len(words.starts)) - words.first[words.text_of]
    first = np.append(0, np.cumsum(-(-words.counts // CHAIN)))
    return first[words.text_of] + place // CHAIN, place % CHAIN


def forward_backward(scores: np.ndarray, change: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word probabilities, and expected language changes, of chains (chain x place x language).

    `used` says which places hold words; they are the first ones of each chain.
    """
    emit = np.exp(scores - scores.max(axis=2, keepdims=True)) * used[..., None] + ~used[..., None]
    step = np.exp(change - change.max())
    ahead, back = np.empty_like(emit), np.ones_like(emit)
    ahead[:, 0] = emit[:, 0]
    for t in range(emit.shape[1]):
        if t:
            ahead[:, t] = np.where(used[:, t, None], (ahead[:, t - 1] @ step) * emit[:, t], ahead[:, t - 1])
        ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
    expected = np.zeros_like(step)
    for t in range(emit.shape[1] - 2, -1, -1):
        later = emit[:, t + 1] * back[:, t + 1]
        both = ahead[:, t, :, None] * step * later[:, None, :] * used[:, t + 1, None, None]
        expected += (both / np.maximum(both.sum(axis=(1, 2), keepdims=True), 1e-300)).sum(axis=0)
        back[:, t] = np.where(used[:, t + 1, None], later @ step.T, back[:, t + 1])
        back[:, t] /= back[:, t].sum(axis=1, keepdims=True)
    belief = ahead * back
    return belief / belief.sum(axis=2, keepdims=True), expected


def _believe(words: Words, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Probabilities of each word, expected changes, and which different word with what features."""
    scores, which, features = _scores(words, model.weights)
    chain, place = _chains(words)
    shape = (int(chain[-1]) + 1, CHAIN)
    table, used = np.zeros((*shape, scores.shape[1])), np.zeros(shape, bool)
    table[chain, place], used[chain, place] = scores[which], True
    belief, expected = forward_backward(table, model.change, used)
    return belief[chain, place], expected, which, features


def fit(texts: list[str], labels: list[str], rounds: int = 4, rate: float = 0.3) -> Model:
    """Learn from texts whose words are taken to have the text's language, by adaptive gradient steps."""
    languages = sorted(set(labels))
    size = len(languages)
    model = Model(languages, np.zeros((WEIGHTS, size)), np.zeros((size, size)))
    seen, seen_change = np.full((WEIGHTS, size), 1e-2), np.full((size, size), 1e-2)
    label = np.array([languages.index(x) for x in labels])
    order = np.random.default_rng(7)
    for _ in range(rounds):
        mixed = order.permutation(len(texts))
        for k in range(0, len(texts), 60):
            part = mixed[k : k + 60]
            for row, _, words in slices(pa.array([texts[i] for i in part], pa.string()), True, PUNCTUATION):
                if not len(words.starts):
                    continue
                belief, expected, which, (word, code) = _believe(words, model)
                truth = label[part[row + words.text_of]]
                error = -belief
                error[np.arange(len(truth)), truth] += 1
                chain, _ = _chains(words)
                follows = np.flatnonzero(chain[1:] == chain[:-1])
                pairs = np.bincount(truth[follows] * size + truth[follows + 1], minlength=size * size).reshape(size, size)
                for c in range(size):
                    by_word = np.bincount(which, error[:, c])
                    step = np.bincount(code, by_word[word], WEIGHTS) / len(truth)
                    seen[:, c] += step * step
                    model.weights[:, c] += rate * step / np.sqrt(seen[:, c])
                step = (pairs - expected) / len(truth)
                seen_change += step * step
                model.change += rate * step / np.sqrt(seen_change)
    model.weights = model.weights.astype(np.float32)
    return model


def predict(column: pa.Array, model: Model | None) -> tuple[list[str], np.ndarray]:
    """The language and score of each text; `und` and 0 for null and for texts without letters."""
    found, score = [UNKNOWN] * len(column), np.zeros(len(column))
    if model is None:
        return found, score
    for row, end, words in slices(column, True, PUNCTUATION):
        if not len(words.starts):
            continue
        belief = _believe(words, model)[0]
        # Numbers tell nothing of a language: only words with a letter count.
        letter = np.append(0, np.cumsum(words.data > 57))
        counts = letter[words.ends] > letter[words.starts]
        total = np.column_stack([np.bincount(words.text_of, b * counts, end - row) for b in belief.T])
        plain = np.append(0, np.cumsum((words.data >= 97) & (words.data <= 122)))[words.offsets]
        share = total / np.maximum(total.sum(axis=1, keepdims=True), 1e-300)
        for k in np.flatnonzero(total.sum(axis=1) > 0).tolist():
            if plain[k + 1] > plain[k] or any(c.isalpha() for c in column[row + k].as_py()):
                best = int(share[k].argmax())
                found[row + k], score[row + k] = model.languages[best], min(1.0, float(share[k, best]))
    return found, score


def learn_languages(labelled: DataFrame, sample: int = SAMPLE) -> Model | None:
    """Fit a model on about `sample` documents of each language (columns doc_id, text, lang).

    The documents are chosen by a hash of doc_id, the same at each call. Null texts and languages
    are left out; without any labelled document there is no model.
    """
    usable = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    shares = usable.groupBy("lang").agg((F.lit(float(sample)) / F.count("*")).alias("share"))
    chosen = (usable.join(F.broadcast(shares), "lang")
              .where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.col("share") * (1 << 30)).select("doc_id", "text", "lang").toPandas())
    if chosen.empty:
        return None
    chosen = chosen.sort_values("doc_id")
    return fit(chosen["text"].tolist(), chosen["lang"].tolist())


def identify_languages(docs: DataFrame, model: Model | None) -> DataFrame:
    """Add lang_pred and score to documents; every other column stays.

    A null text and one without letters are `und` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = docs.columns
    at = names.index("text")

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, score = predict(batch.column(at), shared.value)
            yield pa.record_batch([*batch.columns, pa.array(found, pa.string()), pa.array(score)], names=[*names, "lang_pred", "score"])

    return docs.mapInArrow(label, ", ".join(f"`{n}` {t}" for n, t in docs.dtypes) + ", lang_pred string, score double")


def fold(doc_id: Column, folds: int = 5) -> Column:
    """A fixed fold of a document, from 0."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def document_languages(spark, folder: str) -> DataFrame:
    """The language of every document, learned from the four fifths that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = learn_languages(docs.where(fold(F.col("doc_id")) != 0))
    rows = docs.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "text")
    return identify_languages(rows, model).select("doc_id", "held_out", "lang_pred", "score")
