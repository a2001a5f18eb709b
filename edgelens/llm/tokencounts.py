"""Token budgets for any context limit from one exact histogram of document lengths.

Each document is encoded once and only its length is kept. Documents of one
length are counted together, and suffix sums over the lengths answer, for every
context limit at once, how many documents exceed it and how many tokens remain
when longer documents are cut at it.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgelens.llm.lineage import cut

# The public split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LENGTH_BUCKET = 1024

_encoders: dict[str, object] = {}


def _encoder(path: str):
    if path not in _encoders:
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in lines if line.strip())}
        _encoders[path] = tiktoken.Encoding(
            os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
    return _encoders[path]


def encoded_lengths(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """One row (``n_tokens`` int) per row of ``docs``: the whole text's length in tokens.

    ``rank_file`` is a byte-level BPE rank file on the driver; Spark ships it to
    the executors. A null text has no tokens.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(rank_file)
    name = os.path.basename(rank_file)

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(SparkFiles.get(name)).encode_ordinary
        for batch in batches:
            counts = [len(encode(t.as_py())) if t.is_valid else 0 for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.int64())], ["n_tokens"])

    return docs.select(F.col(text).alias("text")).mapInArrow(lengths, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Exact histogram of ``n_tokens`` with suffix sums.

    Columns: ``n_tokens``, ``documents`` of exactly that length, ``tokens`` in
    them, ``documents_longer`` than it, and ``tokens_if_truncated``: what the whole
    corpus holds when every document is cut at ``n_tokens``. An empty table
    gives no rows.

    Sums run within buckets of neighbouring lengths; only one total per bucket
    is summed across buckets, so no task holds all lengths.
    """
    counts = (
        # Used twice below; without the cut every document would be encoded twice.
        cut(lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents")))
        .withColumn("tokens", F.col("documents") * F.col("n_tokens"))
        .withColumn("bucket", F.floor(F.col("n_tokens") / LENGTH_BUCKET))
    )
    above = Window.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    below = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        counts.groupBy("bucket")
        .agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
        .select(
            "bucket",
            F.coalesce(F.sum("d").over(above), F.lit(0)).alias("documents_above"),
            F.coalesce(F.sum("t").over(below), F.lit(0)).alias("tokens_below"),
        )
    )
    longer = Window.partitionBy("bucket").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("bucket").orderBy("n_tokens")
    return (
        counts.join(totals, "bucket")
        .withColumn("documents_longer", F.col("documents_above") + F.coalesce(F.sum("documents").over(longer), F.lit(0)))
        .withColumn("kept_whole", F.col("tokens_below") + F.sum("tokens").over(upto))
        .select(
            "n_tokens",
            "documents",
            "tokens",
            "documents_longer",
            (F.col("kept_whole") + F.col("documents_longer") * F.col("n_tokens")).alias("tokens_if_truncated"),
        )
    )


def truncated_total(histogram: DataFrame, limit: int) -> DataFrame:
    """One row: ``documents``, ``tokens``, and ``kept_tokens`` when documents are cut at ``limit``."""
    kept = F.least(F.col("n_tokens"), F.lit(limit)) * F.col("documents")
    return histogram.agg(
        F.coalesce(F.sum("documents"), F.lit(0)).alias("documents"),
        F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"),
        F.coalesce(F.sum(kept), F.lit(0)).alias("kept_tokens"),
    )


def length_quantile(histogram: DataFrame, q: float) -> DataFrame:
    """One row: the smallest length that at least a share ``q`` of the documents does not exceed."""
    total = histogram.agg(F.sum("documents").alias("all_documents"))
    return (
        histogram.join(F.broadcast(total))
        .where(F.col("all_documents") - F.col("documents_longer") >= F.col("all_documents") * q)
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def document_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of the token lengths of all documents, with the totals for every context limit.

    The vocabulary is ``byte_bpe_50k.tiktoken`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return length_histogram(encoded_lengths(docs, rank_file))
