"""Document quality by attention over passages (multiple-instance learning).

Only whole documents carry labels, but often a few passages decide them. Each
passage is encoded, a gated attention network learns from the document labels
how much each passage counts, and the weighted sum of the encodings is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgelens.llm.labelled import held_out, labelled_texts
from edgelens.llm.textbytes import blocks, texts, word_hashes_at

PASSAGE_BYTES = 512
MAX_PASSAGES = 256
# Byte frequencies, the share of words that repeat the word before, the text's length, and a constant.
FEATURES = 256 + 3


class AttentionModel(NamedTuple):
    encode: np.ndarray
    gate: np.ndarray
    attend: np.ndarray
    weigh: np.ndarray
    score: np.ndarray


def passage_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row of FEATURES per passage, and the n + 1 passage offsets of the texts.

    Passages cover the whole text and are PASSAGE_BYTES long; in a very long
    text they grow, so that it has at most MAX_PASSAGES. An empty text is one
    empty passage.
    """
    sizes = np.diff(offsets)
    step = np.maximum(PASSAGE_BYTES, -(-sizes // MAX_PASSAGES))
    counts = np.maximum(1, -(-sizes // step))
    at = np.concatenate([[0], np.cumsum(counts)])
    own = np.arange(at[-1]) - np.repeat(at[:-1], counts)
    starts = np.repeat(offsets[:-1], counts) + own * np.repeat(step, counts)
    lengths = np.minimum(starts + np.repeat(step, counts), np.repeat(offsets[1:], counts)) - starts
    cell = np.repeat(np.arange(at[-1]) * 256, lengths) + data
    share = np.bincount(cell, minlength=at[-1] * 256).reshape(-1, 256) / np.maximum(1, lengths)[:, None]
    words, places = word_hashes_at(data, offsets)
    home = np.searchsorted(starts, places, side="right") - 1
    again = np.concatenate([[False], (words[1:] == words[:-1]) & (home[1:] == home[:-1])]) if len(words) else []
    repeated = np.bincount(home, again, at[-1]) / np.maximum(1, np.bincount(home, minlength=at[-1]))
    length = np.repeat(np.log1p(sizes) / 8, counts)
    return np.column_stack([np.sqrt(share), repeated, length, np.ones(at[-1])]).astype(np.float32), at


def _forward(m: AttentionModel, x: np.ndarray, at: np.ndarray) -> dict[str, np.ndarray]:
    h = np.tanh(x @ m.encode)
    t, g = np.tanh(h @ m.attend), 1 / (1 + np.exp(-(h @ m.gate)))
    e = (t * g) @ m.weigh
    rows = np.repeat(np.arange(len(at) - 1), np.diff(at))
    e = np.exp(e - np.maximum.reduceat(e, at[:-1])[rows])
    a = e / np.add.reduceat(e, at[:-1])[rows]
    z = np.add.reduceat(a[:, None] * h, at[:-1])
    p = 1 / (1 + np.exp(-(z @ m.score[:-1] + m.score[-1])))
    return {"h": h, "t": t, "g": g, "a": a, "z": z, "p": p, "rows": rows}


def bag_scores(model: AttentionModel, x: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each text."""
    return _forward(model, x, at)["p"]


def fit_attention(
    bags: list[np.ndarray], labels: np.ndarray, width: int = 32, epochs: int = 30, seed: int = 0
) -> AttentionModel:
    """Learn encoder, gated attention and scorer together from document labels (Adam, cross-entropy)."""
    rng = np.random.default_rng(seed)
    features = bags[0].shape[1] if bags else FEATURES

    def init(*shape: int) -> np.ndarray:
        return rng.standard_normal(shape) / np.sqrt(shape[0])

    share = (labels.sum() + 1) / (len(labels) + 2)
    score = np.append(np.zeros(width), np.log(share / (1 - share)))
    model = AttentionModel(2 * init(features, width), init(width, width), init(width, width), init(width), score)
    moments, step = [(np.zeros_like(w), np.zeros_like(w)) for w in model], 0
    for _ in range(epochs):
        order = rng.permutation(len(bags))
        for some in np.array_split(order, max(1, len(order) // 64)):
            if not len(some):
                continue
            x, y = np.vstack([bags[i] for i in some]), labels[some]
            at = np.concatenate([[0], np.cumsum([len(bags[i]) for i in some])])
            f = _forward(model, x, at)
            d = (f["p"] - y) / len(some)
            dz = d[:, None] * model.score[:-1]
            da = (dz[f["rows"]] * f["h"]).sum(1)
            de = f["a"] * (da - np.add.reduceat(f["a"] * da, at[:-1])[f["rows"]])
            dt = de[:, None] * model.weigh * f["g"] * (1 - f["t"] ** 2)
            dg = de[:, None] * model.weigh * f["t"] * f["g"] * (1 - f["g"])
            dh = f["a"][:, None] * dz[f["rows"]] + dt @ model.attend.T + dg @ model.gate.T
            slopes = (
                x.T @ (dh * (1 - f["h"] ** 2)),
                f["h"].T @ dg,
                f["h"].T @ dt,
                (f["t"] * f["g"]).T @ de,
                np.append(f["z"].T @ d, d.sum()),
            )
            step += 1
            for w, slope, (m, s) in zip(model, slopes, moments, strict=True):
                m += 0.1 * (slope - m)
                s += 0.001 * (slope * slope - s)
                w -= 0.005 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return model


def score_quality(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) after learning from ``examples`` (doc_id, text, label).

    ``examples`` must be a bounded sample: its passage features go to the
    driver. Without examples every score is 0.5. Returns doc_id and ``score``; a
    null text scores as an empty one, repeated rows are kept.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = texts(batch.column("text"))
            for i in range(len(batch)):
                x, _ = passage_features(data[offsets[i] : offsets[i + 1]], offsets[i : i + 2] - offsets[i])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(i, 1), pa.array([x.tobytes()]), batch.column("label").slice(i, 1)],
                    ["doc_id", "features", "label"],
                )

    known = examples.select("doc_id", "text", "label").mapInArrow(features, "doc_id long, features binary, label int")
    rows = known.toPandas().sort_values(["doc_id", "features"])
    bags = [np.frombuffer(b, np.float32).reshape(-1, FEATURES) for b in rows["features"]]
    model = docs.sparkSession.sparkContext.broadcast(fit_attention(bags, rows["label"].to_numpy(float)))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = texts(batch.column("text"))
            out = np.zeros(len(batch))
            for i, j in blocks(offsets):
                some = data[offsets[i] : offsets[j]]
                out[i:j] = bag_scores(model.value, *passage_features(some, offsets[i : j + 1] - offsets[i]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scores, "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str, examples: int = 8192) -> DataFrame:
    """Quality score of every document.

    The model learns from up to ``examples`` labelled documents outside the
    held-out third. Returns doc_id, held_out, score and predicted.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    apart = held_out(F.col("doc_id"), 3, 1)
    known = labelled_texts(docs, labels.where(~apart), "quality", examples)
    return score_quality(docs, known).select(
        "doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
