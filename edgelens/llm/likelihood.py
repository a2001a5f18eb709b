"""Masked pseudo-likelihood of documents under a small bidirectional network.

Every word is hidden in turn and predicted from the words on both sides; the sum
of the log-probabilities scores the document. Words are first reduced to a fixed
number of classes: the corpus' most frequent words have their own, all others
share classes by their ending. That bounds the number of distinct contexts, so
the network learns from exact counts over the whole corpus, and each prediction
is computed once and then looked up. A word's probability is that of its class
times its exact share of the class, so rare words are told apart as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgelens.llm.textbytes import blocks, prefix_hashes, texts, window_hashes, word_bounds

EDGE = 0  # the class on either side of a text


class Vocabulary(NamedTuple):
    """Sorted hashes of the frequent words with their classes, and the number of classes.

    ``common`` has the sorted hashes of these and further words, and ``counts`` how often each occurs.
    """

    words: np.ndarray
    classes: np.ndarray
    size: int
    common: np.ndarray
    counts: np.ndarray


def _hashes_and_endings(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts, ends, at = word_bounds(data, offsets)
    prefix = prefix_hashes(data, lower=True)
    return window_hashes(prefix, starts, ends), window_hashes(prefix, np.maximum(starts, ends - 2), ends), at


def word_classes(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The class of every word, with an EDGE before and after each text, the offsets of the texts' first words,
    and the words' hashes."""
    words, endings, at = _hashes_and_endings(data, offsets)
    own = len(vocabulary.words)
    shared = vocabulary.size - own - 1
    out = (own + 1 + (endings % np.uint64(shared)).astype(np.int64)).astype(np.int64)
    if own:
        place = np.minimum(np.searchsorted(vocabulary.words, words), own - 1)
        out = np.where(vocabulary.words[place] == words, vocabulary.classes[place], out)
    starts = at[:-1] + 2 * np.arange(len(at) - 1) + 1
    padded = np.full(len(words) + 2 * (len(at) - 1), EDGE)
    padded[np.arange(len(words)) + 2 * np.repeat(np.arange(len(at) - 1), np.diff(at)) + 1] = out
    return padded, np.append(starts, len(padded) + 1), words


def frequent_words(docs: DataFrame, own: int, size: int, common: int) -> Vocabulary:
    """Give the ``own`` most frequent words of all texts a class each, and count the ``common`` most frequent ones;
    ties go to the smaller hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = texts(batch.column(0))
            found = [
                _hashes_and_endings(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])[0]
                for i, j in blocks(offsets)
            ]
            words, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    top = (
        docs.select("text")
        .mapInArrow(count, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "word")
        .limit(max(own, common))
        .toPandas()
    )
    words = top["word"].to_numpy(np.int64).view(np.uint64)
    order, all_words = np.argsort(words[:own]), np.argsort(words)
    return Vocabulary(words[order], order + 1, size, words[all_words], top["n"].to_numpy(np.int64)[all_words])


def window_counts(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How often each class stands between each pair of neighbours: an array (left, right, word) over all texts."""
    spark, size = docs.sparkSession, vocabulary.size
    shared = spark.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size**3, np.int64)
        for batch in batches:
            data, offsets = texts(batch.column(0))
            for i, j in blocks(offsets, 4 << 20):
                c, starts, _ = word_classes(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], shared.value)
                cell = _cells(c, starts, size)
                total += np.bincount(cell, minlength=size**3)
        seen = np.flatnonzero(total)
        for first in range(0, len(seen), 1 << 18):
            some = seen[first : first + (1 << 18)]
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["cell", "n"])

    rows = docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(size**3)
    out[rows["cell"].to_numpy(np.int64)] = rows["n"]
    return out.reshape(size, size, size)


def _cells(c: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """For every word, the index of (left, right, word)."""
    inner = np.ones(len(c), bool)
    inner[starts[:-1] - 1] = False
    inner[starts[1:] - 2] = False
    at = np.flatnonzero(inner)
    return (c[at - 1] * size + c[at + 1]) * size + c[at]


def fit_network(counts: np.ndarray, width: int = 16, hidden: int = 64, steps: int = 200, seed: int = 0) -> np.ndarray:
    """Train embeddings, a hidden layer and a softmax on all windows; return log-probabilities (left, right, word).

    Contexts are drawn in proportion to their counts, so the loss is the
    corpus' mean masked log-likelihood.
    """
    size, rng = len(counts), np.random.default_rng(seed)
    flat = counts.reshape(size * size, size)
    weight = flat.sum(1)
    words = flat.sum(0) + 0.5
    left, right = rng.standard_normal((2, size, width)).astype(np.float32)
    inner = (rng.standard_normal((2 * width + 1, hidden)) / np.sqrt(2 * width)).astype(np.float32)
    outer = np.zeros((hidden + 1, size), np.float32)
    outer[-1] = np.log(words / words.sum())
    weights = [left, right, inner, outer]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]

    def forward(context: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        one = np.ones((len(context), 1), np.float32)
        x = np.hstack([left[context // size], right[context % size], one])
        h = np.hstack([np.tanh(x @ inner), one])
        z = h @ outer
        z -= z.max(1, keepdims=True)
        return x, h, z - np.log(np.exp(z).sum(1, keepdims=True))

    chance = np.cumsum(weight) / max(weight.sum(), 1)
    for step in range(1, steps + 1 if weight.sum() else 1):
        context = np.minimum(np.searchsorted(chance, rng.random(4096)), size * size - 1)
        x, h, logp = forward(context)
        target = flat[context] / np.maximum(weight[context], 1)[:, None]
        error = ((np.exp(logp) - target) / len(context)).astype(np.float32)
        back = (error @ outer.T)[:, :-1] * (1 - h[:, :-1] ** 2)
        dx = back @ inner.T
        slopes = [np.zeros_like(left), np.zeros_like(right), x.T @ back, h.T @ error]
        np.add.at(slopes[0], context // size, dx[:, :width])
        np.add.at(slopes[1], context % size, dx[:, width:-1])
        for w, slope, (m, s) in zip(weights, slopes, moments, strict=True):
            m += 0.1 * (slope - m)
            s += 0.01 * (slope * slope - s)
            w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    out = [forward(np.arange(first, first + size))[2] for first in range(0, size * size, size)]
    return np.concatenate(out).astype(np.float32).reshape(size, size, size)


def _rare_words(rows: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of row and word, and how often each occurs."""
    order = np.lexsort((words, rows))
    rows, words = rows[order], words[order]
    first = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (words[1:] != words[:-1]))[: len(rows)])
    return rows[first], words[first], np.diff(np.append(first, len(rows)))


def score_likelihood(docs: DataFrame, own: int = 96, size: int = 128, common: int = 1 << 12) -> DataFrame:
    """Pseudo-log-likelihood of every row of ``docs`` (doc_id, text).

    Vocabulary and network are learned from all the rows themselves; what goes
    to the driver is bounded by ``size`` cubed counts and ``common`` words.
    The counts of all other words meet the rows that hold them in a shuffle, so
    ``common`` decides where a word is looked up, not its score. Returns doc_id,
    ``n_tokens``, ``log_likelihood`` (the sum over all words) and
    ``mean_log_likelihood``. A text without words, such as an empty or null
    one, has the sum 0 and a null mean. Repeated rows are kept.
    """
    vocabulary = frequent_words(docs, own, size, common)
    counts = window_counts(docs, vocabulary)
    # A word's count is added to this, which makes it the word's share of its class.
    table = (fit_network(counts) - np.log(np.maximum(counts.sum((0, 1)), 1))).astype(np.float32).ravel()
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, table))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, logp = shared.value
        log_counts = np.log(known.counts)
        names = ["row", "doc_id", "n_tokens", "s", "word", "n"]
        for batch in batches:
            data, offsets = texts(batch.column("text"))
            ids, row = batch.column("doc_id"), batch.column("row").to_numpy()
            for i, j in blocks(offsets):
                c, starts, words = word_classes(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], known)
                n = np.diff(starts) - 2
                at = np.repeat(np.arange(j - i), n)
                value = logp[_cells(c, starts, known.size)].astype(np.float64)
                rare = np.ones(len(words), bool)
                if len(known.common):
                    place = np.minimum(np.searchsorted(known.common, words), len(known.common) - 1)
                    rare = known.common[place] != words
                    value += np.where(rare, 0, log_counts[place])
                # One row per text, which counts no word and is dealt out by its number, and one per rare word in it.
                total = np.bincount(at, value, j - i)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row[i:j]), ids[i:j], pa.array(n), pa.array(total), pa.array(row[i:j]),
                     pa.array(np.zeros(j - i, np.int64))], names
                )
                at, words, times = _rare_words(at[rare], words[rare])
                none = np.zeros(len(at), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row[i + at]), ids.take(pa.array(i + at)), pa.array(none), pa.array(none.astype(np.float64)),
                     pa.array(words.view(np.int64)), pa.array(times)], names
                )

    count = F.sum("n").over(Window.partitionBy("word"))
    return (
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
        .mapInArrow(score, "row long, doc_id long, n_tokens long, s double, word long, n long")
        .withColumn("s", F.col("s") + F.when(F.col("n") > 0, F.col("n") * F.ln(count)).otherwise(0))
        .groupBy("row", "doc_id")
        .agg(F.sum("n_tokens").alias("n_tokens"), F.sum("s").alias("log_likelihood"))
        .drop("row")
        .withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_tokens"))
    )


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-log-likelihood of every document under a network trained on all documents."""
    return score_likelihood(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
