"""Toxicity by the nearest labelled examples, with the examples as evidence.

Documents and examples are TF-IDF vectors over every word of the examples; a
word weighs more the more its presence depends on the label. An inverted index
holds the examples. Rare words have lists of the examples with them. Frequent
words have a row over all examples, with the largest weight in every block of
examples, so that a block whose sum of maxima can't reach the nearest ones is
never opened. The examples found are exactly the nearest. Their votes, weighted
by nearness, are mapped to calibrated scores.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgelens.llm.labelled import held_out, labelled_texts
from edgelens.llm.lineage import cut, extended, only_value
from edgelens.llm.textbytes import ALPHANUMERIC, blocks, mix, texts, word_hashes

BLOCK = 64


def term_counts(data: np.ndarray, offsets: np.ndarray, terms: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, the indices of the sorted ``terms`` in it and how often each occurs."""
    words, at = word_hashes(data, offsets, ALPHANUMERIC)
    place = np.minimum(np.searchsorted(terms, words), max(0, len(terms) - 1))
    known = terms[place] == words if len(terms) else np.zeros(len(words), bool)
    hits = np.flatnonzero(known)
    cuts = np.searchsorted(hits, at)
    found = place[hits]
    for i in range(len(at) - 1):
        yield np.unique(found[cuts[i] : cuts[i + 1]], return_counts=True)


def term_weights(n_docs: int, seen: np.ndarray, held: np.ndarray, positive: np.ndarray, prior: float) -> np.ndarray:
    """Inverse document frequency of each term, raised by how surely its presence depends on the label.

    ``seen`` counts the documents with the term, ``held`` the examples, and
    ``positive`` those of label 1, whose share among all examples is ``prior``. By Chernoff's
    bound, ``surprise`` reaches the logarithm of the number of terms for less than one
    term by chance; such a term weighs double.
    """
    idf = np.log((n_docs + 1) / (1 + seen)) + 1e-3
    if not 0 < prior < 1:
        return idf
    share = positive / held
    surprise = held * (
        share * np.log(np.maximum(share, 1e-12) / prior) + (1 - share) * np.log(np.maximum(1 - share, 1e-12) / (1 - prior))
    )
    return idf * (1 + surprise / np.log(len(held) + 1))


class ExampleIndex(NamedTuple):
    """Postings over the examples. ``frequent`` is a term's row in ``grid``, or -1 if it has a list instead."""

    terms: np.ndarray
    weights: np.ndarray
    frequent: np.ndarray
    grid: np.ndarray
    maxima: np.ndarray
    starts: np.ndarray
    rows: np.ndarray
    values: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    prior: float

    def vector(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        w = (1 + np.log(counts)) * self.weights[found]
        return w / max(np.sqrt((w * w).sum()), 1e-12)

    def nearest(self, found: np.ndarray, w: np.ndarray, k: int, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples with the largest cosine above zero, and their cosines.

        Of equally near examples, those with the smaller hash of their id come first.
        """
        often = self.frequent[found] >= 0
        first, last = self.starts[found[~often]], self.starts[found[~often] + 1]
        n = last - first
        at = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
        listed = np.bincount(self.rows[at], self.values[at] * np.repeat(w[~often], n), self.maxima.shape[1] * BLOCK)
        listed = listed.reshape(-1, BLOCK)
        lines, w = self.frequent[found[often]], w[often].astype(np.float32)
        bound = listed.max(1) + w @ self.maxima[lines]

        def cosines(some: np.ndarray) -> np.ndarray:
            # Rounded, so that equal texts are equally near whatever the order of summation.
            return np.round(listed[some] + np.tensordot(w, self.grid[lines[:, None], some], 1), 5)

        # The most promising blocks show how near the others must come to matter.
        first = np.argsort(-bound, kind="stable")[:8]
        sure = np.sort(cosines(first), axis=None)[::-1][: k + 1]
        some = np.flatnonzero(bound >= max(sure[-1] if len(sure) > k else 0, 0) - 1e-5)
        near = cosines(some).ravel()
        best = (some[:, None] * BLOCK + np.arange(BLOCK)).ravel()
        kept = np.flatnonzero((near > 0) & (best != skip))
        if len(kept) > k:
            kept = kept[near[kept] >= np.partition(near[kept], len(kept) - k)[len(kept) - k]]
        best, near = best[kept], near[kept]
        ranked = np.lexsort((mix(self.ids[best].astype(np.uint64)), -near))[:k]
        return best[ranked], near[ranked]

    def vote(self, best: np.ndarray, near: np.ndarray) -> float:
        weight = near**2
        # Rounded, so that equal neighbours give equal votes whatever the order of summation.
        return round(float((weight @ self.labels[best] + 0.5 * self.prior) / (weight.sum() + 0.5)), 6)


def build_index(
    ids: np.ndarray, labels: np.ndarray, bags: list[tuple[np.ndarray, np.ndarray]], terms: np.ndarray, weights: np.ndarray
) -> ExampleIndex:
    """Index examples, given as ``bags`` of indices into ``terms`` and counts."""
    sizes = np.array([len(t) for t, _ in bags], int)
    term = np.concatenate([np.zeros(0, int), *(t for t, _ in bags)])
    held = np.bincount(term, minlength=len(terms))
    # A row over all examples takes at most four times the room of the list it replaces.
    often = np.flatnonzero(held * 8 > len(ids))
    often = often[np.argsort(-held[often], kind="stable")]
    frequent = np.full(len(terms), -1, np.int32)
    frequent[often] = np.arange(len(often))
    # Examples that share the most frequent words, such as those of one language, stand together: their maxima are tight.
    has = np.zeros((len(often), len(ids)), bool)
    owner = np.repeat(np.arange(len(ids)), sizes)
    line = frequent[term]
    has[line[line >= 0], owner[line >= 0]] = True
    order = np.lexsort((ids, *has[:32][::-1]))
    row = np.zeros(len(ids), np.int32)
    row[order] = np.arange(len(ids))
    row = row[owner]
    n_blocks = -(-max(1, len(ids)) // BLOCK)
    index = ExampleIndex(
        terms, weights, frequent, np.zeros((len(often), n_blocks, BLOCK), np.float32), np.zeros(0), np.zeros(0), np.zeros(0),
        np.zeros(0), ids[order], labels[order], (labels.sum() + 0.5) / (len(labels) + 1),
    )
    value = np.concatenate([np.zeros(0), *(index.vector(t, c) for t, c in bags)]).astype(np.float32)
    index.grid.reshape(len(often), n_blocks * BLOCK)[line[line >= 0], row[line >= 0]] = value[line >= 0]
    listed = np.flatnonzero(line < 0)
    listed = listed[np.argsort(term[listed], kind="stable")]
    return index._replace(
        maxima=index.grid.max(2),
        starts=np.searchsorted(term[listed], np.arange(len(terms) + 1)),
        rows=row[listed],
        values=value[listed],
    )


def calibration(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of a monotone map from votes to the share of label 1 among examples with such votes."""
    prior = (labels.sum() + 0.5) / (len(labels) + 1)
    if not len(votes):
        return np.array([0.0, 1.0]), np.array([prior, prior])
    # Pool neighbouring votes until the observed share of toxic examples never falls.
    pools: list[list[float]] = []
    levels, level = np.unique(votes, return_inverse=True)
    for vote, positive, n in zip(levels, np.bincount(level, labels), np.bincount(level), strict=True):
        pools.append([vote, vote, float(positive), float(n)])
        while len(pools) > 1 and pools[-2][2] / pools[-2][3] >= pools[-1][2] / pools[-1][3]:
            low, high, y, n = pools.pop()
            pools[-1] = [pools[-1][0], high, pools[-1][2] + y, pools[-1][3] + n]
    at = np.array([x for p in pools for x in p[:2]])
    share = np.repeat([(p[2] + prior) / (p[3] + 1) for p in pools], 2)
    return at, np.maximum.accumulate(share)


def score_toxicity(docs: DataFrame, examples: DataFrame, k: int = 15, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) by its ``k`` nearest ``examples`` (doc_id, text, label).

    ``examples`` must be a bounded sample: one task indexes it, and the index goes
    to every task. Document frequencies are counted over all of ``docs``.
    Returns the ``keep`` columns, ``score`` and ``evidence``, the ids of up to
    three nearest examples. A text that shares no word with any example, such as an
    empty or null one, gets the score of examples of that kind. Repeated rows are
    kept. Whether equally near examples count never depends on their labels.
    """
    spark = docs.sparkSession

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = texts(batch.column("text"))
            bags = []
            for i in range(len(batch)):
                words, _ = word_hashes(data[offsets[i] : offsets[i + 1]], offsets[i : i + 2] - offsets[i], ALPHANUMERIC)
                terms, counts = np.unique(words, return_counts=True)
                bags.append(np.stack([terms, counts.astype(np.uint64)]).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(bags, pa.binary()), batch.column("label")], ["doc_id", "bag", "label"]
            )

    def vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = [np.frombuffer(bag.as_py(), np.uint64).reshape(2, -1)[0] for batch in batches for bag in batch.column("bag")]
        yield pa.RecordBatch.from_arrays([pa.array([np.unique(np.concatenate([np.zeros(0, np.uint64), *words])).tobytes()])], ["terms"])

    known = cut(examples.select("doc_id", "text", "label").mapInArrow(distinct_words, "doc_id long, bag binary, label int"))
    terms = np.frombuffer(only_value(known.coalesce(1).mapInArrow(vocabulary, "terms binary")), np.uint64)
    wanted = spark.sparkContext.broadcast(terms)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(len(wanted.value), np.int64)
        for batch in batches:
            data, offsets = texts(batch.column("text"))
            n += len(batch)
            for i, j in blocks(offsets):
                for found, _ in term_counts(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], wanted.value):
                    total[found] += 1
        seen = np.flatnonzero(total)
        for i in range(0, len(seen) + 1, 1 << 16):
            part = seen[i : i + (1 << 16)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(part, -1)), pa.array(np.append(total[part], 0 if i else n))], ["term", "n"]
            )

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The number of documents, which has the term -1, comes last.
        total = np.zeros(len(wanted.value) + 1, np.int64)
        for batch in batches:
            total[batch.column("term").to_numpy()] = batch.column("n").to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["seen"])

    counted = docs.select("text").mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    # One array instead of a row per term, which would take many times the room in the driver.
    seen = np.frombuffer(only_value(counted.repartition(1).mapInArrow(packed, "seen binary")), np.int64)
    n_docs = int(seen[-1])
    frequency = spark.sparkContext.broadcast(seen[:-1].astype(float))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((tuple(row.values()) for batch in batches for row in batch.to_pylist()), key=lambda row: row[:2])
        bags = [np.frombuffer(row[1], np.uint64).reshape(2, -1) for row in rows]
        found = [(np.searchsorted(wanted.value, words), n.astype(np.int64)) for words, n in bags]
        labels = np.array([row[2] for row in rows], float)
        held, positive = np.zeros(len(wanted.value)), np.zeros(len(wanted.value))
        for (t, _), label in zip(found, labels, strict=True):
            held[t] += 1
            positive[t] += label
        weights = term_weights(n_docs, frequency.value, held, positive, labels.mean() if len(labels) else 0.0)
        built = build_index(np.array([row[0] for row in rows], np.int64), labels, found, wanted.value, weights)
        # Every task has the terms already.
        small = zlib.compress(pickle.dumps(built._replace(terms=None)), 1)
        yield pa.RecordBatch.from_arrays([pa.array([small], pa.binary())], ["built"])

    # The driver only passes the index on and never unpacks it.
    index = spark.sparkContext.broadcast(only_value(known.coalesce(1).mapInArrow(fit, "built binary")))

    def unpacked() -> ExampleIndex:
        return pickle.loads(zlib.decompress(index.value))._replace(terms=wanted.value)

    def example_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The vote that each example gets from the others."""
        known = unpacked()
        place = {int(i): row for row, i in enumerate(known.ids)}
        for batch in batches:
            votes = []
            for doc_id, bag in zip(batch.column("doc_id").to_pylist(), batch.column("bag").to_pylist(), strict=True):
                words, n = np.frombuffer(bag, np.uint64).reshape(2, -1)
                t = np.searchsorted(known.terms, words)
                votes.append(known.vote(*known.nearest(t, known.vector(t, n.astype(float)), k, place[doc_id])))
            yield pa.RecordBatch.from_arrays([pa.array(votes, pa.float64()), batch.column("label")], ["vote", "label"])

    judged = known.mapInArrow(example_votes, "vote double, label int").toPandas()
    at, share = calibration(judged["vote"].to_numpy(float), judged["label"].to_numpy(float))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = unpacked()
        for batch in batches:
            data, offsets = texts(batch.column("text"))
            votes, evidence = [], []
            for i, j in blocks(offsets):
                for t, c in term_counts(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], known.terms):
                    best, near = known.nearest(t, known.vector(t, c), k) if len(t) else (np.zeros(0, int), np.zeros(0))
                    votes.append(known.vote(best, near))
                    evidence.append(known.ids[best[:3]])
            score = np.interp(votes, at, share)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(score), pa.array(evidence, pa.list_(pa.int64()))],
                [*keep, "score", "evidence"],
            )

    schema = extended(docs, keep, "score double, evidence array<long>")
    return docs.select(*keep, "text").mapInArrow(scores, schema)


def document_toxicity(spark: SparkSession, data_dir: str, examples: int = 8192) -> DataFrame:
    """Toxicity score of every document.

    The examples are up to ``examples`` labelled documents outside the held-out
    fifth. Returns doc_id, held_out, score, predicted and evidence.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    apart = held_out(F.col("doc_id"), 5, 0)
    known = labelled_texts(docs, labels.where(~apart), "toxic", examples)
    return score_toxicity(docs, known).select(
        "doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence"
    )
