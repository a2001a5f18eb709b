"""Near-duplicate documents by SuperMinHash signatures, banding and exact verification.

A SuperMinHash signature lets every shingle visit the signature's places in an
order of its own, one place per turn. A place keeps the smallest value of the
first turn that reaches it, so a text is done as soon as all places are taken;
for most texts that is after two or three turns. The values are less scattered
than independent hashes, which makes estimates sharper.

Documents that agree on a whole band of places share a bucket. First each is
compared with its buckets' smallest document. Where that leaves a bucket with
several groups, tasks compare the documents of different groups block by block:
pairs with similar signatures are confirmed on the full shingle sets, and only
links that join two groups leave the task. So pairs are never written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgelens.llm.components import components
from edgelens.llm.lineage import cut, small
from edgelens.llm.textbytes import blocks, mix, seeds, shingles, texts, word_hashes

BANDS, ROWS = 32, 6
PLACES = BANDS * ROWS
# Documents of a bucket are compared in blocks of about this many shingles.
BLOCK_SHINGLES = 1 << 20
TURNS = seeds(PLACES, 5)


def superminhash(items: np.ndarray, places: int = PLACES) -> np.ndarray:
    """Signature of a set of 64-bit hashes; two sets agree on a place with the probability of their Jaccard similarity."""
    out = np.zeros(places, np.uint64)
    if not len(items):
        return out
    free, order = np.ones(places, bool), None
    for turn in range(places):
        draw = mix(items + TURNS[turn])
        pick = turn + (draw % np.uint64(places - turn)).astype(np.int64)
        if order is None:
            place, first = pick, pick
        else:
            rows = np.arange(len(items))
            place = order[rows, pick]
            order[rows, pick] = order[:, turn]
            order[rows, turn] = place
        best = np.full(places, np.iinfo(np.uint64).max)
        np.minimum.at(best, place, draw)
        hit = np.zeros(places, bool)
        hit[place] = True
        hit &= free
        out[hit] = best[hit]
        free &= ~hit
        if not free.any():
            break
        if order is None:
            order = np.tile(np.arange(places, dtype=np.int16), (len(items), 1))
            order[np.arange(len(items)), first] = 0
            order[:, 0] = first
    return out


def profiles(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, ``same`` (equal for equal shingle sets), ``bands`` and ``signature`` for each row of ``docs``."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = seeds(ROWS, 3)
        for batch in batches:
            data, offsets = texts(batch.column("text"))
            n, same, bands, signs = [], [], [], []
            for i, j in blocks(offsets):
                for s in shingles(*word_hashes(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])):
                    sign = superminhash(s)
                    n.append(len(s))
                    same.append(np.array([mix(s).sum(), mix(s ^ weights[0]).sum(), len(s)], np.uint64).tobytes())
                    keys = mix((mix(sign.reshape(BANDS, ROWS)) * weights).sum(1) + np.arange(BANDS, dtype=np.uint64))
                    bands.append(keys.view(np.int64))
                    signs.append(sign.astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(n, pa.int64()),
                    pa.array(same, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                    pa.array(signs, pa.binary()),
                ],
                ["doc_id", "n_shingles", "same", "bands", "signature"],
            )

    schema = "doc_id long, n_shingles long, same binary, bands array<long>, signature binary"
    return docs.select("doc_id", "text").mapInArrow(profile, schema)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """doc_id and its sorted distinct shingle hashes."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = texts(batch.column("text"))
            found = [
                s.view(np.int64)
                for i, j in blocks(offsets)
                for s in shingles(*word_hashes(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]))
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.list_(pa.int64()))], ["doc_id", "shingles"]
            )

    return docs.select("doc_id", "text").mapInArrow(sets, "doc_id long, shingles array<long>")


def new_links(rows: pa.Table, percent: int, least: float) -> pa.Table:
    """Links (a, b) that join the groups of one unit of work, at most one for each group that they join.

    ``rows`` has key, keys (all buckets of a document), id, component, signature,
    shingles and side (0, or 1 and 2 if only pairs between the sides count). A
    pair is looked at in the first bucket that it shares, and only while its ends
    are in different groups. Those whose signatures agree on at least ``least`` of
    all places are compared by their full sets.
    """
    ids, group, side = (rows[c].to_numpy().copy() for c in ("id", "component", "side"))
    signs = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint8).reshape(len(ids), -1)
    keys = [frozenset(k) for k in rows["keys"].to_pylist()]
    sets = [s.values.to_numpy().view(np.uint64) for s in rows["shingles"]]
    sizes, key = np.array([len(s) for s in sets]), rows["key"][0].as_py()
    found = []
    for i in range(len(ids) - 1):
        rest = slice(i + 1, None)
        fits = (group[rest] != group[i]) & ((side[rest] == 0) | (side[rest] != side[i]))
        fits &= 100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i])
        others = i + 1 + np.flatnonzero(fits)
        others = others[np.count_nonzero(signs[others] == signs[i], axis=1) >= least * signs.shape[1]]
        others = [j for j in others.tolist() if min(keys[i] & keys[j]) == key]
        if not others:
            continue
        theirs = np.concatenate([sets[j] for j in others])
        place = np.minimum(np.searchsorted(sets[i], theirs), sizes[i] - 1)
        starts = np.cumsum(sizes[others]) - sizes[others]
        common = np.add.reduceat((sets[i][place] == theirs).astype(np.int64), starts)
        linked = 100 * common >= percent * (sizes[i] + sizes[others] - common)
        for j in np.array(others)[linked].tolist():
            if group[j] != group[i]:
                found.append((ids[i], ids[j]))
                group[group == group[j]] = group[i]
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def alike(pairs: DataFrame, signatures: DataFrame, least: float) -> DataFrame:
    """Those ``pairs`` (a, b) whose signatures agree on at least ``least`` of all places."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, PLACES) for c in ("x", "y")
            )
            yield batch.select(["a", "b"]).filter(pa.array((x == y).mean(1) >= least))

    first = signatures.select(F.col("id").alias("a"), F.col("signature").alias("x"))
    second = signatures.select(F.col("id").alias("b"), F.col("signature").alias("y"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "x", "y").mapInArrow(keep, "a long, b long")


def confirmed(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Those ``pairs`` (a, b) whose full shingle sets have ``percent`` hundredths of all shingles in common."""
    ends = (pairs.select(F.col(end).alias("doc_id")).distinct() for end in ("a", "b"))
    wanted = cut(next(ends).union(next(ends)).distinct())
    sets = cut(shingle_sets(docs.join(small(wanted), "doc_id", "left_semi")))
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b"
    )
    common = both.select("a", "b", (F.size("x") + F.size("y")).alias("n"), F.size(F.array_intersect("x", "y")).alias("c"))
    return common.where(100 * F.col("c") >= percent * (F.col("n") - F.col("c"))).select("a", "b").distinct()


def open_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of all buckets that still hold several groups, dealt into units that a task can compare.

    In each bucket, documents of the smallest document's group are settled among
    themselves. Settled and other documents are cut into blocks of about
    BLOCK_SHINGLES. The units are all pairs of blocks but those of two settled
    ones, so one large group with a few strangers costs about one pass over it.
    """
    rows = members.join(groups, "id", "left").withColumn("component", F.coalesce("component_id", "id"))
    lows = groups.select(F.col("id").alias("low"), F.col("component_id").alias("low_component"))
    rows = rows.join(lows, "low", "left").withColumn(
        "settled", F.col("component") == F.coalesce("low_component", "low")
    )
    weight = F.col("n_shingles") + PLACES

    def count(which: Column) -> Column:
        return F.ceil(F.coalesce(F.sum(F.when(which, weight)), F.lit(0)) / BLOCK_SHINGLES).cast("int")

    several = (
        rows.groupBy("key")
        .agg(count(F.col("settled")).alias("settled_blocks"), count(~F.col("settled")).alias("blocks"))
        .where("blocks > 0")
    )
    own = F.pmod(F.xxhash64("id"), F.when(F.col("settled"), F.col("settled_blocks")).otherwise(F.col("blocks")))
    # Settled blocks are numbered below zero: -1, -2 and so on.
    own = F.when(F.col("settled"), -1 - own).otherwise(own).cast("int")
    lowest = F.when(F.col("settled"), F.lit(0)).otherwise(-F.col("settled_blocks"))
    return (
        rows.join(several, "key")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(lowest, F.col("blocks") - 1)))
        .select(
            "key",
            F.least("own", "other").alias("first"),
            F.greatest("own", "other").alias("second"),
            "id",
            "component",
            F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side"),
        )
    )


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) that are linked by similar texts.

    Texts are compared by their distinct five-word shingles (A-Z lower-cased);
    two are linked if the common shingles are at least ``percent`` hundredths of
    all. Returns doc_id, n_shingles, ``component_id`` (the smallest id that
    links lead to) and ``kept`` (whether that is the row's own id).

    A text without words, null included, is linked with nothing. Rows that share
    an id are one document. A row without an id has no component and is kept.
    """
    share = percent / 100
    least = share - 4.5 * np.sqrt(share * (1 - share) / PLACES)
    docs = docs.select("doc_id", "text")
    known = cut(profiles(docs))
    filled = known.where("n_shingles > 0 and doc_id is not null")
    copies = cut(filled.groupBy("same").agg(F.min("doc_id").alias("id")))
    singles = filled.withColumnRenamed("doc_id", "id").join(copies, ["same", "id"], "left_semi")
    keys = singles.select("id", F.explode("bands").alias("key")).distinct()
    # Many bands bring the same documents together; one bucket for each such set is enough.
    who = F.sum(F.xxhash64("id") % (1 << 40))
    buckets = cut(
        keys.groupBy("key")
        .agg(F.count("id").alias("n"), F.min("id").alias("low"), who.alias("who"))
        .where("n > 1")
        .groupBy("n", "low", "who")
        .agg(F.min("key").alias("key"))
    )
    members = cut(keys.join(buckets.select("key", "low"), "key"))
    signatures = cut(
        singles.join(members.select("id").distinct(), "id")
        .select("id", "n_shingles", "signature")
        .dropDuplicates(["id"])
    )
    pairs = members.where("id > low").select(F.col("id").alias("a"), F.col("low").alias("b")).distinct()
    links = cut(confirmed(alike(pairs, signatures, least), docs, percent))
    groups = components(links)
    units = cut(open_buckets(members.join(signatures.select("id", "n_shingles"), "id"), groups))
    wanted = cut(units.select(F.col("id").alias("doc_id")).distinct())
    sets = shingle_sets(docs.join(small(wanted), "doc_id", "left_semi")).dropDuplicates(["doc_id"])
    compared = (
        sets.withColumnRenamed("doc_id", "id")
        .join(signatures.select("id", "signature"), "id")
        .join(members.groupBy("id").agg(F.collect_set("key").alias("keys")), "id")
    )
    more_links = cut(
        units.join(compared, "id")
        .groupBy("key", "first", "second")
        .applyInArrow(lambda rows: new_links(rows, percent, least), "a long, b long")
    )
    if not more_links.isEmpty():
        groups = components(links.unionByName(more_links))
    ids = F.coalesce("component_id", "id", "doc_id")
    return (
        known.select("doc_id", "n_shingles", "same")
        .join(copies, "same", "left")
        .join(groups, "id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("n_shingles") > 0, ids).otherwise(F.col("doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, at a similarity of 85 percent."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), 85)
