"""Mixing documents to target shares of soft domains.

A classifier learned from a labelled table gives every document a probability
for each domain. Each document then gets a nonnegative rate (how often it is used)
such that the expected number of tokens per domain meets its target. The rates
are found by projected gradient on the squared misses, starting from one use of
every document. A gradient step has one number per domain, so tasks replay the
steps for their documents and no rate is ever stored or shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgelens.llm.labelled import labelled_texts
from edgelens.llm.lineage import cut, extended
from edgelens.llm.textbytes import ALPHANUMERIC, NOT_SPACE, blocks, texts, word_hashes

BUCKETS = 1 << 14


def hashed_features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For each text: hashed word and symbol buckets, their weights (of length 1 together), and its word count."""
    words, at = word_hashes(data, offsets, ALPHANUMERIC)
    tokens = word_hashes(data, offsets, NOT_SPACE)[1]
    buckets = (words % np.uint64(BUCKETS - 256)).astype(np.int64) + 256
    for i in range(len(at) - 1):
        text = data[offsets[i] : offsets[i + 1]]
        symbols = np.bincount(text, minlength=256) / max(1, len(text))
        found, counts = np.unique(buckets[at[i] : at[i + 1]], return_counts=True)
        weight = np.log1p(counts)
        weight /= max(np.sqrt((weight**2).sum()), 1e-12)
        seen = np.flatnonzero(symbols)
        yield np.concatenate([seen, found]), np.concatenate([np.sqrt(symbols[seen]), weight]), int(tokens[i + 1] - tokens[i])


def fit_domains(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, domains: int, epochs: int = 30) -> np.ndarray:
    """Softmax regression on sparse features (adaptive gradient steps)."""
    w, seen = np.zeros((BUCKETS, domains)), np.full((BUCKETS, 1), 1e-8)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            found, x = rows[i]
            z = x @ w[found]
            p = np.exp(z - z.max())
            p /= p.sum()
            p[labels[i]] -= 1
            slope = x[:, None] * p
            seen[found] += (slope**2).sum(1, keepdims=True)
            w[found] -= 0.3 * slope / np.sqrt(seen[found])
    return w


def domain_posteriors(docs: DataFrame, examples: DataFrame, domains: int, keep: Sequence[str]) -> DataFrame:
    """The ``keep`` columns, ``n_tokens`` and ``posterior`` (one probability per domain) for every row of ``docs`` (text).

    ``examples`` (doc_id, text, label from 0) must be a bounded sample.
    """

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = texts(batch.column("text"))
            # Block by block, as the hashes of a text take many times its size.
            rows = [
                (found.astype(np.int32), weights)
                for i, j in blocks(offsets)
                for found, weights, _ in hashed_features(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([r[0].tobytes() for r in rows], pa.binary()),
                    pa.array([r[1].tobytes() for r in rows], pa.binary()),
                    batch.column("label"),
                ],
                ["doc_id", "buckets", "weights", "label"],
            )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sorted((row for batch in batches for row in batch.to_pylist()), key=lambda row: row["doc_id"])
        rows = [(np.frombuffer(row["buckets"], np.int32), np.frombuffer(row["weights"])) for row in known]
        fitted = fit_domains(rows, np.array([row["label"] for row in known], int), domains)
        yield pa.RecordBatch.from_arrays([pa.array([fitted.tobytes()])], ["model"])

    # The sample is bounded, so one task can learn from it; the driver only sees the model.
    schema = "doc_id long, buckets binary, weights binary, label int"
    known = examples.select("doc_id", "text", "label").mapInArrow(featurise, schema)
    fitted = np.frombuffer(known.repartition(1).mapInArrow(fit, "model binary").first().model).reshape(BUCKETS, domains)
    model = docs.sparkSession.sparkContext.broadcast(fitted)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = model.value
        for batch in batches:
            data, offsets = texts(batch.column("text"))
            n, z = [], []
            for i, j in blocks(offsets):
                for found, x, words in hashed_features(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]):
                    n.append(words)
                    z.append(x @ w[found])
            p = np.exp(np.array(z).reshape(len(n), -1) - np.max(z, axis=1, keepdims=True)) if n else np.zeros((0, 1))
            p = pa.array(list(p / p.sum(1, keepdims=True)), pa.list_(pa.float64()))
            columns = [*(batch.column(c) for c in keep), pa.array(n, pa.int64()), p]
            yield pa.RecordBatch.from_arrays(columns, [*keep, "n_tokens", "posterior"])

    schema = extended(docs, keep, "n_tokens long, posterior array<double>")
    return docs.select(*keep, "text").mapInArrow(classify, schema)


def document_rates(posterior: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The rate of each document after accelerated projected-gradient ``steps`` (one row of misses per step)."""
    rate = ahead = np.ones(len(posterior))
    momentum = 1.0
    for misses in steps:
        after = np.maximum(ahead - posterior @ misses, 0)
        faster = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead = after + (momentum - 1) / faster * (after - rate)
        rate, momentum = after, faster
    return rate


def fit_steps(
    posteriors: DataFrame, targets: Mapping[str, float], steps: int = 80, tolerance: float = 1e-3
) -> tuple[np.ndarray, list[str]]:
    """Gradient steps whose rates bring the domains' expected tokens to ``targets``, and the targets not met.

    Targets are shares of all present tokens. The squared misses are weighted by
    the inverse of the domains' overlap in the documents. A unit step is then
    safe, and as long as no rate is held at zero, it meets all targets at once.
    """
    wanted = np.array(list(targets.values()), float)
    taken = np.zeros((0, len(wanted)))
    overlap = _domain_overlap(posteriors, len(wanted))
    # A document's probabilities add up to one, so the rows add up to the present shares.
    present = reached = overlap.sum(axis=1)
    weights = np.linalg.pinv(overlap, rcond=1e-9, hermitian=True)
    while np.abs(reached - wanted).sum() >= tolerance and len(taken) < steps and present.any():
        taken = np.vstack([taken, weights @ (reached - wanted)])
        reached = _domain_shares(posteriors, taken)
    misses = np.abs(reached - wanted)
    if misses.sum() < tolerance or not present.any():
        return taken, []
    far = misses >= tolerance / len(wanted)
    return taken, [f"{name}: {got:.4f} of {share:.4f}" for (name, share), got, bad in zip(targets.items(), reached, far, strict=True) if bad]


def _domain_shares(posteriors: DataFrame, steps: np.ndarray) -> np.ndarray:
    """Each domain's expected tokens at the rates after ``steps``, as a share of all present tokens."""
    return _per_token(posteriors, steps.shape[1], lambda p, n: (n * document_rates(p, steps)) @ p)


def _domain_overlap(posteriors: DataFrame, domains: int) -> np.ndarray:
    """How much each two domains share the same documents, per token."""
    return _per_token(posteriors, domains, lambda p, n: ((p * n[:, None]).T @ p).ravel()).reshape(domains, domains)


def _per_token(posteriors: DataFrame, domains: int, sums: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``sums`` of posteriors and token counts, added up over all rows and divided by all tokens."""
    width = len(sums(np.zeros((0, domains)), np.zeros(0)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + width)
        for batch in batches:
            p, n = _matrix(batch.column("posterior"), domains), batch.column("n_tokens").to_numpy()
            total += np.concatenate([[n.sum()], sums(p, n)])
        yield pa.RecordBatch.from_arrays([pa.array(range(1 + width)), pa.array(total)], ["place", "total"])

    rows = posteriors.select("n_tokens", "posterior").mapInArrow(add, "place long, total double")
    found = dict(rows.groupBy("place").agg(F.sum("total")).collect())
    return np.array([found.get(k, 0.0) for k in range(1, 1 + width)]) / max(found.get(0, 0.0), 1.0)


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def mixing_rates(
    docs: DataFrame,
    examples: DataFrame,
    targets: Mapping[str, float],
    keep: Sequence[str] = ("doc_id",),
    strict: bool = True,
) -> DataFrame:
    """How often to use every row of ``docs`` (doc_id, text) to reach the ``targets``.

    ``targets`` maps each domain, in the order of the examples' labels, to its
    wanted tokens as a share of all present tokens. Returns the ``keep``
    columns, n_tokens, posterior, ``rate`` and ``copies``: the rate rounded up or
    down by the document's hash, so that copies match the rates on average. A
    text without words has no tokens and keeps the rate that its posterior
    gives. Repeated rows are kept; an empty table gives no rows.

    Targets that cannot be reached raise ValueError; unless ``strict``, the
    nearest mixture is returned instead, and ``unmet`` names them in every row.
    """
    docs = docs.withColumn("hash", F.xxhash64("doc_id"))
    posteriors = cut(domain_posteriors(docs, examples, len(targets), ["hash", *keep]))
    steps, missed = fit_steps(posteriors, targets)
    if missed and strict:
        raise ValueError(f"The documents cannot be mixed to the target shares; reached {', '.join(missed)}")

    def rates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rate = document_rates(_matrix(batch.column("posterior"), len(targets)), steps)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rate)], [*batch.schema.names, "rate"])

    chance = F.pmod("hash", F.lit(1 << 20)) / (1 << 20)
    return (
        posteriors.mapInArrow(rates, extended(posteriors, posteriors.columns, "rate double"))
        .withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))
        .withColumn("unmet", F.array(*(F.lit(m.split(":")[0]) for m in missed)).cast("array<string>"))
        .drop("hash")
    )


def mix_known_domains(
    docs: DataFrame, examples: DataFrame, targets: Mapping[str, float], keep: Sequence[str] = ("doc_id",), strict: bool = True
) -> DataFrame:
    """:func:`mixing_rates` for the domains that have examples.

    A domain without a labelled example cannot be told apart, so its target
    cannot be reached: ``unmet`` names it, and the others get their targets.
    Without any example every document is used once.
    """
    names = list(targets)
    present = sorted(r.label for r in examples.select("label").distinct().collect())
    missing = F.array(*(F.lit(name) for i, name in enumerate(names) if i not in present)).cast("array<string>")
    if not present:
        once = domain_posteriors(docs, examples, len(names), keep)
        return once.withColumns({"rate": F.lit(1.0), "copies": F.lit(1), "unmet": missing})
    place = F.array_position(F.array(*map(F.lit, present)), F.col("label")) - 1
    known = examples.withColumn("label", place.cast("int"))
    rates = mixing_rates(docs, known, {names[i]: targets[names[i]] for i in present}, keep, strict)
    return rates.withColumn("unmet", F.concat("unmet", missing))


# Tokens wanted of each kind of text, as a share of all present tokens.
DEFAULT_TARGETS = {"clean": 0.93, "noisy": 0.05, "toxic": 0.015, "noisy and toxic": 0.005}


def domain_labels(labels: DataFrame) -> DataFrame:
    """(doc_id, domain): the place in DEFAULT_TARGETS that a labelled document belongs to."""
    return labels.select("doc_id", ((1 - F.col("quality")) + 2 * F.col("toxic")).alias("domain"))


def document_mixture(spark: SparkSession, data_dir: str, examples: int = 8192) -> DataFrame:
    """Rate and copies of every document, for the default targets; see :func:`mix_known_domains`."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = domain_labels(spark.read.parquet(f"{data_dir}/labels.parquet"))
    return mix_known_domains(docs, labelled_texts(docs, labels, "domain", examples), DEFAULT_TARGETS)
