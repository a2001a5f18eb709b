"""Removal of long repeated passages by a distributed merge of sorted suffixes.

A byte goes if it lies in a string of LENGTH bytes that also starts elsewhere.
Sorting every suffix would multiply the corpus, so only some are sorted: each
string of LENGTH bytes is represented by its smallest ANCHOR-byte piece, which
is the same piece wherever the string stands. Neighbouring strings mostly share
their piece, so there is one suffix for about 85 bytes.

Each task sorts its suffixes and writes them front-coded, as the length of the
prefix shared with the suffix before and the rest. A loser tree merges the runs
of one range of pieces. It knows how much each suffix shares with the last one
put out, and compares only what comes after. Suffixes with a common piece come
out side by side; within them, strings that occur twice are found exactly.
"""

from __future__ import annotations

import hashlib
import pickle
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgelens.llm.lineage import extended, stored
from edgelens.llm.textbytes import blocks, mix, prefix_hashes, rolling_hashes, texts, window_hashes

LENGTH, ANCHOR = 200, 32
# Longer texts are anchored in segments of this many bytes, so that a place fits beside its hash.
SEGMENT = 1 << 23
PLACE_BITS = np.uint64((1 << 24) - 1)
CODEC = pa.Codec("zstd", compression_level=3)


def anchored(pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group the strings of a text by their smallest piece.

    ``pieces`` has the hash of the piece at every place. Returns, for each
    group, its first and last string and the place of its piece.
    """
    low = (pieces & ~PLACE_BITS) | np.arange(len(pieces), dtype=np.uint64)
    width, size = LENGTH - ANCHOR + 1, 1
    while 2 * size <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    low = np.minimum(low[: len(low) - width + size], low[width - size :]) & PLACE_BITS
    edges = np.flatnonzero(np.diff(low)) + 1
    first = np.concatenate([[0], edges])
    return first, np.append(edges, len(low)) - 1, low[first].astype(np.int64)


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings whose first ``known`` bytes are equal."""
    n = min(len(a), len(b))
    if known >= n or a[known] != b[known]:
        return min(known, n)
    apart = int.from_bytes(a[known:n], "big") ^ int.from_bytes(b[known:n], "big")
    return n - (apart.bit_length() + 7) // 8


def front_code(sorted_strings: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Each string as the length it shares with the one before, and the rest."""
    shared, rest, before = [], [], b""
    for s in sorted_strings:
        n = common_prefix(before, s)
        shared.append(n)
        rest.append(s[n:])
        before = s
    return shared, rest


def front_decode(shared: list[int], rest: list[bytes]) -> list[bytes]:
    out, before = [], b""
    for n, tail in zip(shared, rest, strict=True):
        before = before[:n] + tail
        out.append(before)
    return out


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs of strings with a loser tree; yields (run, index, length shared with the string before).

    A run is its strings and the length that each shares with its predecessor.
    Of two candidates, the one that shares more with the last output is
    smaller; only when both share the same are they compared, from there on.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    strings = [r[0] for r in runs] + [[]] * (size - len(runs))
    shared = [r[1] for r in runs]
    at = [0] * size
    heads = [s[0] if s else b"" for s in strings]
    common = [0 if s else -1 for s in strings]

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser remembers what it shares with the winner."""
        if common[a] != common[b]:
            return (a, b) if common[a] > common[b] else (b, a)
        if common[a] < 0:
            return a, b
        x, y = heads[a], heads[b]
        n = common_prefix(x, y, common[a])
        if n == len(x) or n < len(y) and x[n] < y[n]:
            common[b] = n
            return a, b
        common[a] = n
        return b, a

    losers, winners = [0] * size, [*([0] * size), *range(size)]
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1]
    while common[best] >= 0:
        yield best, at[best], common[best]
        at[best] += 1
        if at[best] < len(strings[best]):
            heads[best], common[best] = strings[best][at[best]], shared[best][at[best]]
        else:
            common[best] = -1
        node = (best + size) >> 1
        while node:
            best, losers[node] = play(best, losers[node])
            node >>= 1


def joined_spans(owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join the overlapping and touching spans of each owner."""
    if not len(owner):
        return owner, start, end
    order = np.lexsort((start, owner))
    owner, start, end = owner[order], start[order], end[order]
    fresh = np.append(True, owner[1:] != owner[:-1])
    # Ends are compared within an owner only: each owner's begin above all earlier ones.
    base = np.cumsum(fresh) * np.int64(end.max() + 1)
    reach = np.maximum.accumulate(end + base)
    fresh[1:] |= start[1:] + base[1:] > reach[:-1]
    first = np.flatnonzero(fresh)
    return owner[first], start[first], (reach - base)[np.append(first[1:], len(owner)) - 1]


def suffix_runs(data: np.ndarray, offsets: np.ndarray, refs: np.ndarray, buckets: int) -> Iterator[tuple[int, bytes]]:
    """One sorted, front-coded run per bucket of pieces, for the texts of one block.

    Groups of strings that occur more than once in the block need no answer from
    elsewhere: their spans are known, and one of them goes along as a witness.
    """
    prefix = prefix_hashes(data)
    parts = [np.zeros((0, 5), np.int64)]
    for row, (start, stop) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        for low in range(start, stop - LENGTH + 1, SEGMENT):
            high = min(stop, low + SEGMENT + LENGTH - 1)
            first, last, piece = anchored(rolling_hashes(prefix, low, high, ANCHOR))
            whole = np.full(len(first), row), first + low, last + low + LENGTH, piece + low, np.full(len(first), start)
            parts.append(np.column_stack(whole))
    row, low, high, piece, start = np.concatenate(parts).T
    content = window_hashes(prefix, low, high) ^ mix((piece - low).astype(np.uint64))
    _, sample, inverse, count = np.unique(content, return_index=True, return_inverse=True, return_counts=True)
    twice = count[inverse] > 1
    known = joined_spans(refs[row[twice]], (low - start)[twice], (high - start)[twice])
    home = (window_hashes(prefix, piece, piece + ANCHOR)[sample] % np.uint64(buckets)).astype(np.int64)
    known_home = (mix(known[0].view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
    text = data.tobytes()
    for bucket in np.union1d(home, known_home).tolist():
        own = sample[home == bucket]
        suffix = [text[a:b] for a, b in zip(piece[own].tolist(), high[own].tolist(), strict=True)]
        order = sorted(range(len(own)), key=suffix.__getitem__)
        own = own[order]
        shared, rest = front_code([suffix[i] for i in order])
        left = [text[a:b] for a, b in zip(low[own].tolist(), piece[own].tolist(), strict=True)]
        here = known_home == bucket
        run = (
            np.array(shared, np.uint16),
            np.array([len(s) for s in rest], np.uint16),
            b"".join(rest),
            np.array([len(s) for s in left], np.uint16),
            b"".join(left),
            refs[row[own]],
            (low - start)[own],
            twice[own],
            [k[here] for k in known],
        )
        packed = pickle.dumps(run, protocol=5)
        yield bucket, len(packed).to_bytes(8, "little") + CODEC.compress(packed, asbytes=True)


def _cut_up(joined: bytes, lengths: np.ndarray) -> list[bytes]:
    ends = np.cumsum(lengths, dtype=np.int64).tolist()
    return [joined[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)] if ends else []


def repeated_spans(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge one bucket's runs and return the spans (ref, start, end) of strings that occur more than once."""
    loaded = [pickle.loads(CODEC.decompress(p[8:], int.from_bytes(p[:8], "little"), asbytes=True)) for p in packed]
    known = [np.concatenate(k) for k in zip(*(run[8] for run in loaded), strict=True)]
    decoded = [front_decode(run[0].tolist(), _cut_up(run[2], run[1])) for run in loaded]
    pieces = Counter(s[:ANCHOR] for strings in decoded for s in strings)
    runs, origin = [], []
    for strings, run in zip(decoded, loaded, strict=True):
        kept, shared, rows, least = [], [], [], 1 << 16
        for i, (s, n) in enumerate(zip(strings, run[0].tolist(), strict=True)):
            least = min(least, n)
            if pieces[s[:ANCHOR]] > 1:
                kept.append(s)
                shared.append(least if rows else 0)
                rows.append(i)
                least = 1 << 16
        runs.append((kept, shared))
        origin.append(rows)
    lefts = [_cut_up(run[4], run[3]) for run in loaded]
    whole, ref, start, weight = [], [], [], []
    for r, i, _ in merge_runs(runs) if runs else ():
        row = origin[r][i]
        whole.append(lefts[r][row] + runs[r][0][i])
        ref.append(loaded[r][5][row])
        start.append(loaded[r][6][row])
        weight.append(2 if loaded[r][7][row] else 1)
    if not whole:
        return tuple(known)
    # Every string of LENGTH bytes in these texts, by its hash; witnesses count twice.
    sizes = np.array([len(w) for w in whole])
    ends = np.cumsum(sizes)
    strings = sizes - LENGTH + 1
    owner = np.repeat(np.arange(len(whole)), strings)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
    places = np.repeat(ends - sizes, strings) + inside
    hashes = window_hashes(prefix_hashes(np.frombuffer(b"".join(whole), np.uint8)), places, places + LENGTH)
    _, inverse = np.unique(hashes, return_inverse=True)
    weight = np.array(weight)
    again = (np.bincount(inverse, weight[owner])[inverse] > 1) & (weight[owner] == 1)
    ref, first = np.array(ref, np.int64)[owner[again]], (np.array(start, np.int64)[owner] + inside)[again]
    return joined_spans(*(np.concatenate(x) for x in zip(known, (ref, first, first + LENGTH), strict=True)))


def row_key(doc_id: Column, text: Column) -> Column:
    """Tells rows apart whose id or text differs; rows equal in both have equal spans."""
    return F.xxhash64(doc_id, text)


def repeated_passages(docs: DataFrame, bucket_bytes: int = 4 << 20) -> DataFrame:
    """(ref, start, end): the byte spans of ``docs`` (doc_id, text) to remove.

    ``ref`` is the row's ``row_key``. The spans of a row may still touch or
    overlap. Null, empty and short texts have none. ``bucket_bytes`` is the text
    that one merge answers for.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-size // bucket_bytes))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = texts(batch.column("text"))
            refs = batch.column("ref").to_numpy()
            for i, j in blocks(offsets, 2 << 20):
                some = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], refs[i:j]
                for bucket, run in suffix_runs(*some, buckets):
                    yield pa.RecordBatch.from_arrays([pa.array([bucket]), pa.array([run], pa.binary())], ["bucket", "run"])

    def merge(runs: pa.Table) -> pa.Table:
        return pa.table(dict(zip(["ref", "start", "end"], repeated_spans(runs["run"].to_pylist()), strict=True)))

    return (
        docs.select(row_key(F.col("doc_id"), F.col("text")).alias("ref"), "text")
        .mapInArrow(write, "bucket long, run binary")
        .groupBy("bucket")
        .applyInArrow(merge, "ref long, start long, end long")
    )


def with_spans(docs: DataFrame, spans: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and text of every row, with its spans as ``starts`` and ``ends``."""
    ordered = F.array_sort(F.collect_list(F.struct("start", "end")))
    of_row = spans.groupBy("ref").agg(ordered.alias("spans"))
    return (
        docs.select(*keep, "text", row_key(F.col("doc_id"), F.col("text")).alias("ref"))
        .join(of_row, "ref", "left")
        .select(*keep, "text", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends"))
    )


def _row_spans(batch: pa.RecordBatch, i: int) -> tuple[np.ndarray, np.ndarray]:
    starts = np.array(batch.column("starts")[i].as_py() or [], np.int64)
    ends = np.array(batch.column("ends")[i].as_py() or [], np.int64)
    return joined_spans(np.zeros(len(starts), np.int64), starts, ends)[1:]


def removal_digest(docs: DataFrame) -> DataFrame:
    """What removing repeated passages does to every row of ``docs`` (doc_id, text).

    Returns doc_id, n_bytes, n_removed, n_spans and the SHA-256 of the bytes
    that stay. A null text is an empty one; repeated rows are kept, and count as
    repeats of each other.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = texts(batch.column("text"))
            out = []
            for i in range(len(batch)):
                text, (starts, ends) = data[offsets[i] : offsets[i + 1]].tobytes(), _row_spans(batch, i)
                kept = b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)], strict=True))
                out.append((len(text), len(text) - len(kept), len(starts), hashlib.sha256(kept).hexdigest()))
            columns = [pa.array(c) for c in zip(*out, strict=True)]
            if columns:
                names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return with_spans(docs, stored(repeated_passages(docs)), ["doc_id"]).mapInArrow(digest, schema)


def _boundary(text: bytes, at: int, step: int) -> int:
    """The nearest place in one direction where a character begins or the text ends."""
    while at < len(text) and text[at] & 0xC0 == 0x80:
        at += step
    return at


def without_repeats(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of every row of ``docs`` (doc_id, text) and its ``stripped`` text.

    A character of which only a part is repeated stays.
    """

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = texts(batch.column("text"))
            out = []
            for i in range(len(batch)):
                text, (starts, ends) = data[offsets[i] : offsets[i + 1]].tobytes(), _row_spans(batch, i)
                starts = [_boundary(text, s, 1) for s in starts.tolist()]
                ends = [_boundary(text, e, -1) for e in ends.tolist()]
                out.append(b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)], strict=True)).decode())
            stripped = pa.array(out, pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), stripped], [*keep, "stripped"])

    spans = with_spans(docs, stored(repeated_passages(docs)), keep)
    return spans.mapInArrow(strip, extended(docs, keep, "stripped string"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removal of repeated 200-byte strings from all documents: counts and a digest of what stays."""
    return removal_digest(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
