"""Operators on text against brute-force versions, on small made-up rows that include odd ones."""

import glob
import hashlib
import math
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from edgelens.llm import benchmarks, likelihood, lineage, neardup, suffixes, textbytes, tokencounts
from edgelens.llm.components import components

random.seed(5)
WORDS = [a + b for a in ("ka", "lo", "mi", "tur", "ves") for b in ("na", "rit", "sol", "ub", "wen", "é")]
ODD = [None, "", "   ", "one", "one two", "\x00\x00", "é" * 150]


def prose(n):
    return " ".join(random.choice(WORDS) for _ in range(n))


def test_word_hashes_follow_the_words():
    import pyarrow as pa

    texts = ["A b\tc", None, "", "a B  c\n", "ab c"]
    hashes, at = textbytes.word_hashes(*textbytes.texts(pa.array(texts)))
    rows = [hashes[a:b].tolist() for a, b in zip(at[:-1], at[1:], strict=True)]
    assert rows[0] == rows[3] and rows[1] == rows[2] == [] and rows[4] != rows[0][:2] and len(rows[4]) == 2


def test_components_are_exact(spark):
    links = [(random.randrange(200), random.randrange(200)) for _ in range(150)] + [(i, i + 1) for i in range(300, 340)]
    root = {i: i for link in links for i in link}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    linked = {i for a, b in links if a != b for i in (a, b)}
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component_id for r in found} == {i: find(i) for i in linked}
    assert len(found) == len(linked)


def test_superminhash_estimates_similarity():
    a = textbytes.seeds(400, 1)
    b = np.concatenate([a[:300], textbytes.seeds(100, 2)])
    x, y = neardup.superminhash(a), neardup.superminhash(b)
    assert abs((x == y).mean() - 300 / 500) < 0.15
    assert (neardup.superminhash(a[:3]) != 0).all()


def near_duplicates_by_hand(texts, percent):
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            common, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if union and common and 100 * common >= percent * union:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return [(i, len(s), r, i == r) for i, (s, r) in enumerate(zip(sets, root, strict=True))]


def test_near_duplicates_match_all_pairs(docs_of):
    texts = [*ODD, *ODD]
    for _ in range(12):
        base = prose(120).split()
        for edits in (0, 0, 1, 2, 3, 5, 8):
            copy = list(base)
            for _ in range(edits):
                copy[random.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    found = neardup.near_duplicates(docs_of(texts), 85).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == near_duplicates_by_hand(texts, 85)


def test_near_duplicates_of_empty_table(docs_of):
    assert neardup.near_duplicates(docs_of([])).count() == 0


def removal_by_hand(texts):
    data = [(t or "").encode() for t in texts]
    seen = {}
    for t in data:
        for i in range(len(t) - 199):
            seen[t[i : i + 200]] = seen.get(t[i : i + 200], 0) + 1
    out = []
    for row, t in enumerate(data):
        gone = np.zeros(len(t) + 2, bool)
        for i in range(len(t) - 199):
            if seen[t[i : i + 200]] > 1:
                gone[i + 1 : i + 201] = True
        kept = bytes(c for c, g in zip(t, gone[1:], strict=False) if not g)
        spans = int((gone[1:] & ~gone[:-1]).sum())
        out.append((row, len(t), len(t) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
    return out


def test_repeated_passages_match_every_string(docs_of):
    shared = [prose(40), prose(60), "é" * 130, prose(34)[:203]]
    texts = [*ODD, *ODD, "ab " * 150, "x" * 450, shared[0]]
    for _ in range(30):
        texts.append(" ".join([prose(30), *random.sample(shared, 2), prose(20), random.choice(shared)[7:], prose(5)]))
    found = suffixes.removal_digest(docs_of(texts)).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == removal_by_hand(texts)
    assert suffixes.removal_digest(docs_of([])).count() == 0


def test_loser_tree_merges_and_counts_common_prefixes():
    strings = [[prose(3).encode() for _ in range(n)] for n in (7, 0, 1, 20, 4)]
    runs = [(sorted(s), suffixes.front_code(sorted(s))[0]) for s in strings]
    merged = [(runs[r][0][i], shared) for r, i, shared in suffixes.merge_runs(runs)]
    assert [m[0] for m in merged] == sorted(s for run in strings for s in run)
    for (before, _), (after, shared) in zip(merged, merged[1:], strict=False):
        assert shared == len(os.path.commonprefix([before, after]))


def test_benchmark_items_are_found_with_other_names_and_numbers(spark, docs_of):
    item = "then Anna Berg buys 12 red apples and gives 5 km of rope to Carl before Anna sells 3 more apples"
    changed = item.replace("Anna", "Rosa").replace("12", "7").replace("Carl", "Otto")
    mixed = changed.replace("before Rosa", "before Otto")
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (1, item)], "item_id long, text string")
    texts = [prose(30) + ". So " + item, changed + " " + prose(9), mixed, prose(50), *ODD]
    found = benchmarks.benchmark_matches(docs_of(texts), benchmark)
    assert sorted(r.doc_id for r in found.collect()) == [0, 1]
    assert benchmarks.benchmark_matches(docs_of([]), benchmark).count() == 0


def test_benchmark_copies_are_judged_where_they_stand(spark, docs_of):
    series = "which number comes next after 2, 4, 8, 16, 32, 64, 128, 256, 512"
    question = "a farmer sells 12 baskets of ripe plums on monday and 30 baskets of pears on friday"
    other = question.replace("12", "30").replace("30 baskets of pears", "7 baskets of pears")
    longer = question.replace("plums on", "plums and figs on")
    benchmark = spark.createDataFrame([(1, series), (2, question)], "item_id long, text string")
    stray = "she sells 99 baskets of ripe plums on monday"
    texts = [series, f"{question}. {prose(9)}. {other}", f"{question}. {prose(40)}. {stray}", longer, stray]
    found = benchmarks.benchmark_matches(docs_of(texts), benchmark)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 1), (1, 2), (2, 2), (3, 2)]


def test_short_benchmark_items_are_found_whole(spark, docs_of):
    items = ["What is the capital of France?", "What is 2 + 3?", "Name all seven oceans", "Who wrote the long book about Anna Berg?"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [*(f"{prose(n)} {item} {prose(5)}" for n, item in enumerate(items, 7)), items[0].replace("France", "Peru")]
    texts += ["What is 7 + 9?", "What is the capital of", prose(40), *ODD]
    found = benchmarks.benchmark_matches(docs_of(texts), benchmark)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 0)]


def test_lists_of_numbers_are_no_copies_of_each_other(spark, docs_of):
    item = "which number comes next after 2, 4, 8, 16, 32, 64, 128, 256, 512, 1024, 2048, 4096, 8192"
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    primes = "the first primes are 2, 3, 5, 7, 11, 13, 17, 19, 23, 29, 31, 37, 41, 43 and so on"
    matches = benchmarks.benchmark_matches(docs_of([primes, f"so {item} then"]), items)
    assert [r.doc_id for r in matches.collect()] == [1]


def test_documents_are_encoded_once(docs_of):
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    histogram = tokencounts.length_histogram(tokencounts.encoded_lengths(docs_of(["a b", "", None]), rank_file))
    assert "MapInArrow" not in histogram._jdf.queryExecution().executedPlan().toString()
    assert histogram.agg({"documents": "sum"}).first()[0] == 3


def test_token_lengths_and_suffix_sums(docs_of):
    rank_file = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
    if not os.path.exists(rank_file):
        pytest.skip("TOKENIZER_DIR holds no rank file")
    lengths = tokencounts.encoded_lengths(docs_of([*ODD, prose(10), prose(10), prose(900)]), rank_file)
    every = [r.n_tokens for r in lengths.collect()]
    rows = tokencounts.length_histogram(lengths).collect()
    assert sum(r.documents for r in rows) == len(every) and every[0] == 0
    for r in rows:
        assert r.documents == every.count(r.n_tokens)
        assert r.documents_longer == sum(n > r.n_tokens for n in every)
        assert r.tokens_if_truncated == sum(min(n, r.n_tokens) for n in every)


def test_likelihood_prefers_usual_order(docs_of):
    pattern = "the red fox sees the old dog and"
    texts = [" ".join([pattern] * 20)] * 30 + [" ".join(sorted((pattern + " ").split() * 20))] + ODD
    rows = likelihood.score_likelihood(docs_of(texts), own=10, size=16).orderBy("doc_id").collect()
    assert len(rows) == len(texts) and rows[0].mean_log_likelihood > rows[30].mean_log_likelihood
    assert rows[31].n_tokens == 0 and rows[31].log_likelihood == 0 and rows[31].mean_log_likelihood is None


def test_likelihood_tells_rare_words_of_one_class_apart(docs_of):
    # Made up for the test: both words end alike, so they share a class.
    texts = ["the morning ran"] * 6 + ["the evening ran"] * 2 + ["the the ran ran"] * 5 + [None]
    for common in (0, 1 << 12):
        rows = likelihood.score_likelihood(docs_of(texts), own=2, size=5, common=common).orderBy("doc_id").collect()
        assert [r.n_tokens for r in rows] == [3] * 8 + [4] * 5 + [0]
        assert abs(rows[0].log_likelihood - rows[6].log_likelihood - math.log(6 / 2)) < 1e-4


def test_shuffled_data_goes_once_its_result_is_stored(spark):
    env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    folders = list(env.blockManager().diskBlockManager().localDirsString())

    def shuffled():
        return {f for folder in folders for f in glob.glob(f"{folder}/*/shuffle_*.data")}

    before = shuffled()
    kept = lineage.stored(spark.range(1000).repartition(4, "id").groupBy((F.col("id") % 3).alias("k")).count())
    end = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not shuffled() - before
    assert sorted(tuple(r) for r in kept.collect()) == [(0, 334), (1, 333), (2, 333)]
