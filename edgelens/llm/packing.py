"""Packing tokenised documents into as few training sequences as possible.

Sequences of a fixed capacity are planned from the histogram of piece lengths,
which has at most ``capacity`` entries however large the corpus is. Patterns of
two or three lengths that fill a sequence exactly get repeat counts by
non-negative least squares; the counts are rounded down and what is left over is
packed best fit, longest first. Every piece then looks up its place from its
length and its number among the pieces of that length, so no task holds more
than a stream of rows.
"""

from __future__ import annotations

import bisect
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edgelens.llm.lineage import cut

CAPACITY = 2048
# One length of a three-piece pattern is a multiple of this, which bounds the number of patterns.
PATTERN_GRID = 32
FIT_STEPS = 300

_encoders: dict[str, _Encoder] = {}


class _Encoder(dict):
    """Token ids as little-endian 32-bit integers, remembered for each piece of text between spaces or line ends.

    No token reaches over a space or from a letter to a punctuation mark, so a
    text's ids are those of its parts one after another. Latin words, nearly all
    parts of most texts, go straight to the merging step of the tokenizer; its
    general path does the rest.
    """

    def __init__(self, path: str, remembered: int = 500_000) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.remembered = remembered
        # How the byte-level alphabet writes each Latin letter.
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.alphabet = {c: spell(chr(c))[0][0] for c in range(0x41, 0x100) if chr(c).isalpha()}

    def __missing__(self, part: str) -> bytes:
        latin = max(part, default="") <= "\u00ff"
        if latin and part[-1:] in tuple(".,;:!?") and part[:-1].isalpha():
            ids = self[part[:-1]] + self[part[-1]]
        elif latin and part.isalpha():
            tokens = self.tokenizer.model.tokenize(part.lower().translate(self.alphabet))
            ids = np.array([t.id for t in tokens], "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(part, add_special_tokens=False).ids, "<u4").tobytes()
        if len(part) <= 64:
            if len(self) >= self.remembered:
                self.clear()
            self[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """The token ids of every document, cut into pieces only where they exceed ``capacity``.

    Columns: ``doc_id``, ``piece`` from 0, ``start`` (ids of the document before
    the piece), ``length`` and ``ids`` (binary: unsigned 32-bit little-endian).
    ``end_id`` closes each document. A null or empty text is one piece that
    holds only that id; repeated rows are packed as often as they occur.

    ``tokenizer_file`` lies on the driver and Spark ships it to the executors. It
    must be a byte-level vocabulary that lower-cases texts and drops white space.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = SparkFiles.get(name)
        if path not in _encoders:
            _encoders[path] = _Encoder(path)
        encoder = _encoders[path]
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                row, piece, start, ids = [], [], [], []
                for at, text in enumerate(part.column(1).to_pylist()):
                    whole = encoder.encode(text or "") + end
                    for number, low in enumerate(range(0, len(whole), 4 * capacity)):
                        row.append(at)
                        piece.append(number)
                        start.append(low // 4)
                        ids.append(whole[low : low + 4 * capacity])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(row, pa.int64())),
                        pa.array(piece, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array([len(x) // 4 for x in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL("piece int, start long, length long, ids binary")])
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def exact_patterns(histogram: np.ndarray, grid: int = PATTERN_GRID) -> np.ndarray:
    """Rows of three lengths, of which the last may be 0, that add up to the capacity and all occur."""
    capacity = len(histogram) - 1
    first = np.arange(1, capacity)
    second = np.arange(0, capacity, grid)
    a, b = (x.ravel() for x in np.meshgrid(first, second))
    c = capacity - a - b
    found = np.sort(np.stack([a, b, c], 1)[c > 0], axis=1)[:, ::-1]
    found = np.unique(found, axis=0)
    return found[((histogram[found] > 0) | (found == 0)).all(axis=1)]


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = FIT_STEPS) -> np.ndarray:
    """Non-negative repeat counts whose patterns come closest, in least squares, to the histogram.

    Accelerated projected gradient; each length's error is weighted by the
    inverse of the number of patterns that hold it, which makes the unit step safe.
    """
    x = np.zeros(len(patterns))
    if not len(patterns):
        return x
    size = len(histogram)
    used = np.maximum(np.bincount(patterns.ravel(), minlength=size), 1)
    target, ahead, momentum = histogram.astype(float), x, 1.0
    for _ in range(steps):
        made = np.bincount(patterns.ravel(), np.repeat(ahead, 3), minlength=size)
        error = (target - made) / used
        error[0] = 0
        after = np.maximum(ahead + error[patterns].sum(axis=1) / 3, 0)
        faster = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead = after + (momentum - 1) / faster * (after - x)
        x, momentum = after, faster
    return x


def plan_sequences(histogram: np.ndarray) -> tuple[np.ndarray, int]:
    """Places for all pieces of a histogram (index: length), and the number of sequences.

    Each row of the result covers a run of pieces of one length: ``length``,
    the ``first`` piece's number within the length, the ``sequence`` of that
    piece, how many pieces stand in ``each`` sequence, and the ``offset`` of the
    first one there. Rows are sorted by length and first.

    The number of rows depends on the capacity alone: a group of equal sequences
    at least halves its free space whenever a length fills it, and a length
    splits at most one group.
    """
    capacity = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    taken = np.zeros_like(left)
    runs: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def place(length: int, sequence: int, each: int, offset: int, count: int) -> None:
        runs.append((length, int(taken[length]), sequence, each, offset))
        taken[length] += count
        left[length] -= count

    patterns = exact_patterns(left)
    repeats = np.floor(fit_repeats(patterns, left) + 1e-9).astype(np.int64)
    for at in np.argsort(-repeats, kind="stable"):
        if repeats[at] < 1:
            break
        lengths, times = np.unique(patterns[at][patterns[at] > 0], return_counts=True)
        count = int(min(repeats[at], (left[lengths] // times).min()))
        if count < 1:
            continue
        offset = 0
        for length, each in zip(lengths.tolist(), times.tolist(), strict=True):
            place(length, sequences, each, offset, each * count)
            offset += each * length
        sequences += count

    # Groups of equally filled sequences, by free space: [(first sequence, how many)].
    groups: dict[int, list[tuple[int, int]]] = {}
    spaces: list[int] = []

    def free(space: int, sequence: int, count: int) -> None:
        if space and count:
            if space not in groups:
                groups[space] = []
                bisect.insort(spaces, space)
            groups[space].append((sequence, count))

    for length in range(capacity, 0, -1):
        while left[length] > 0:
            n = int(left[length])
            at = bisect.bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                sequence, count = groups[space].pop()
                if not groups[space]:
                    del groups[space], spaces[at]
            else:
                space, sequence = capacity, sequences
                count = -(-n // (capacity // length))
                sequences += count
            each = space // length
            full = min(count, n // each)
            if full:
                place(length, sequence, each, capacity - space, full * each)
                free(space - each * length, sequence, full)
            rest = int(min(left[length], each - 1)) if full < count else 0
            if rest:
                place(length, sequence + full, rest, capacity - space, rest)
                free(space - rest * length, sequence + full, 1)
            free(space, sequence + full + bool(rest), count - full - bool(rest))
    return np.array(sorted(runs), np.int64).reshape(-1, 5), sequences


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the task's number and each row's number among the task's rows of its length (the first column)."""
    seen: dict[int, int] = {}
    block = TaskContext.get().partitionId()
    for batch in batches:
        lengths = batch.column(0).to_numpy(zero_copy_only=False)
        order = np.argsort(lengths, kind="stable")
        values, starts, counts = np.unique(lengths[order], return_index=True, return_counts=True)
        base = np.array([seen.get(v, 0) for v in values.tolist()], np.int64)
        ranks = np.empty(len(lengths), np.int64)
        ranks[order] = np.arange(len(lengths)) - np.repeat(starts - base, counts)
        seen |= dict(zip(values.tolist(), (base + counts).tolist(), strict=True))
        added = [pa.array(np.full(len(lengths), block, np.int32)), pa.array(ranks)]
        yield pa.RecordBatch.from_arrays([*batch.columns, *added], ["length", "row", "block", "nth"])


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: each sequence is filled without gaps from 0.

    ``pieces`` has a column ``length`` from 1 to ``capacity``; all its columns
    are kept. An empty table gives no rows. Which of several pieces of equal
    length gets which place is left open.
    """
    rows = pieces.select(F.col("length").cast("long").alias("length"), F.struct("*").alias("row"))
    schema = StructType([*rows.schema, *StructType.fromDDL("block int, nth long")])
    rows = cut(rows.mapInArrow(_numbered, schema))
    counts = cut(rows.groupBy("block", "length").agg(F.count(F.lit(1)).alias("n")))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():
        if not 1 <= length <= capacity:
            raise ValueError(f"a piece of length {length} does not fit a sequence of {capacity}")
        histogram[length] = n
    runs, _ = plan_sequences(histogram)
    # A piece's run is the last one of its length that does not start after it.
    keys = runs[:, 0] * (int(histogram.max()) + 1) + runs[:, 1]
    width = int(histogram.max()) + 1

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, nth = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            run = runs[np.searchsorted(keys, length * width + nth, side="right") - 1]
            sequence, within = np.divmod(nth - run[:, 1], run[:, 3])
            placed = [pa.array(run[:, 2] + sequence), pa.array(run[:, 4] + within * length)]
            yield pa.RecordBatch.from_arrays([batch.column(2), *placed], ["row", "sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    base = counts.select("block", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    numbered = rows.join(base, ["block", "length"]).select("length", (F.col("base") + F.col("nth")).alias("nth"), "row")
    placed = numbered.mapInArrow(places, StructType([rows.schema["row"], *StructType.fromDDL("sequence_id long, offset long")]))
    return placed.select("row.*", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document stands in training sequences of 2048 tokens.

    The token ids appear as a checksum. The vocabulary is ``word_bpe_49k.json`` in
    the folder that the environment variable TOKENIZER_DIR names.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
