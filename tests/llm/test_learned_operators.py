"""Learned operators: held-out accuracy and recall on small made-up rows, and odd rows."""

import random

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

import corpus_pipeline
from edgelens.llm import mixing, neighbours, passages, toxicity, urlfilter

random.seed(9)
WORDS = [a + b for a in "bdfgklmnprst" for b in ("an", "el", "iro", "ot", "um")]
ODD = [None, "", " ", "a"]


def prose(n, extra=()):
    words = [random.choice(WORDS) for _ in range(n)]
    for w in extra:
        words[random.randrange(n)] = w
    return " ".join(words)


def labelled(docs, labels):
    rows = docs.sparkSession.createDataFrame(list(enumerate(labels)), "doc_id long, label int")
    return docs.join(rows, "doc_id")


def test_toxicity_finds_held_out_documents(docs_of):
    bad = [i % 3 == 0 for i in range(240)]
    texts = [prose(60, random.sample(["vile", "dumb", "awful"], 2) if b else ()) for b in bad]
    docs = docs_of(texts + ODD)
    rows = toxicity.score_toxicity(docs, labelled(docs, [int(b) for b in bad[:160]])).orderBy("doc_id").collect()
    assert [r.score >= 0.5 for r in rows[160:240]] == bad[160:]
    assert all(0 <= r.score < 0.5 for r in rows[240:]) and len(rows[0].evidence) == 3
    assert toxicity.score_toxicity(docs_of([]), labelled(docs, [1, 0])).count() == 0


def test_toxicity_neighbours_equal_brute_force():
    rng = np.random.default_rng(4)
    terms = np.arange(900, dtype=np.uint64)
    chance = np.concatenate([np.full(20, 0.5), np.full(880, 0.01)])
    bags = [np.flatnonzero(rng.random(900) < chance) for _ in range(700)]
    bags[5:40] = [bags[4]] * 35
    bags[50] = np.zeros(0, int)
    counts = [rng.integers(1, 4, len(b)) if i > 40 else np.ones(len(b), int) for i, b in enumerate(bags)]
    weights = rng.random(900) + 0.1
    ids = rng.permutation(700)
    index = toxicity.build_index(ids, rng.integers(0, 2, 700).astype(float), list(zip(bags, counts, strict=True)), terms, weights)
    dense = np.zeros((700, 900))
    for i, (b, c) in enumerate(zip(bags, counts, strict=True)):
        dense[i, b] = (1 + np.log(c)) * weights[b]
    dense /= np.maximum(np.sqrt((dense**2).sum(1, keepdims=True)), 1e-12)
    for i in range(0, 700, 7):
        best, near = index.nearest(bags[i], index.vector(bags[i], counts[i]), 15)
        cosine = dense @ dense[i]
        assert np.allclose(near, np.sort(cosine[cosine > 0])[::-1][:15], atol=1e-5)
        place = {int(d): row for row, d in enumerate(ids)}
        assert np.allclose(cosine[[place[int(d)] for d in index.ids[best]]], near, atol=1e-5)


def test_toxicity_ties_do_not_depend_on_labels(docs_of):
    docs = docs_of(["vile"] * 120 + ["fine"] * 300)
    for toxic in (range(100), range(20, 120)):
        labels = [int(i in toxic) for i in range(420)]
        scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labelled(docs, labels)).collect()}
        assert min(scores[i] for i in range(120)) > 0.5 > max(scores[i] for i in range(120, 420))


def test_toxicity_counts_words_outside_the_driver(docs_of, monkeypatch):
    docs = docs_of([prose(30) for _ in range(20)])
    frame, sizes = type(docs), []
    whole = frame.toPandas

    def counted(self):
        sizes.append(len(out := whole(self)))
        return out

    monkeypatch.setattr(frame, "toPandas", counted)
    # Two examples have far more than two words.
    assert toxicity.score_toxicity(docs, labelled(docs, [1, 0])).count() == 20
    assert max(sizes) <= 2


def test_toxicity_hands_on_a_packed_index(docs_of, monkeypatch):
    sent = []
    broadcast = SparkContext.broadcast
    monkeypatch.setattr(SparkContext, "broadcast", lambda self, value: sent.append(value) or broadcast(self, value))
    docs = docs_of([prose(12) for _ in range(1500)])
    assert toxicity.score_toxicity(docs, labelled(docs, [i % 2 for i in range(1500)])).count() == 1500
    # Most of the index is room for words that an example lacks, which must not take any on the way.
    assert max(len(bytes(value)) for value in sent) < 1500 * 12 * 6


def test_toxicity_reads_very_long_texts_to_the_end(docs_of):
    texts = [prose(60, ["vile", "dumb"] if i % 3 == 0 else ()) for i in range(150)]
    long = ["fine " * 300_000 + "vile dumb " * 40_000, "fine " * 400_000]
    docs = docs_of(texts + long)
    rows = toxicity.score_toxicity(docs, labelled(docs, [int(i % 3 == 0) for i in range(150)])).orderBy("doc_id").collect()
    assert rows[150].score > 0.5 > rows[151].score


def test_quality_finds_bad_passages(docs_of):
    bad = [i % 2 == 0 for i in range(300)]
    texts = [prose(200) + (" ##%% $$" * 40 if b else "") + " " + prose(200) for b in bad]
    docs = docs_of(texts + ODD)
    rows = passages.score_quality(docs, labelled(docs, [int(not b) for b in bad[:200]])).orderBy("doc_id").collect()
    right = [(r.score < 0.5) == b for r, b in zip(rows[200:300], bad[200:], strict=True)]
    assert np.mean(right) > 0.95 and all(0 <= r.score <= 1 for r in rows)


def test_mixing_reaches_targets(docs_of):
    kinds = [int(i % 4 == 0) for i in range(200)]
    docs = docs_of([prose(80, ["zeta"] * 9 if k else ()) for k in kinds] + ODD)
    rates = mixing.mixing_rates(docs, labelled(docs, kinds), {"plain": 0.5, "zeta": 0.5})
    share = rates.agg(*(F.sum(F.col("rate") * F.col("n_tokens") * F.col("posterior")[k]) / F.sum("n_tokens") for k in (0, 1)))
    assert np.allclose(share.first(), [0.5, 0.5], atol=0.02) and rates.where("rate < 0").isEmpty()


def test_mixing_reaches_rare_domains_or_says_so(docs_of):
    kinds = [int(i % 20 == 0) for i in range(400)]
    docs = docs_of([prose(80, ["zeta"] * 9 if k else ()) for k in kinds])
    rates = mixing.mixing_rates(docs, labelled(docs, kinds), {"plain": 0.5, "zeta": 0.5})
    share = rates.agg(*(F.sum(F.col("rate") * F.col("n_tokens") * F.col("posterior")[k]) / F.sum("n_tokens") for k in (0, 1)))
    assert np.allclose(share.first(), [0.5, 0.5], atol=0.002)
    plain = docs.where("doc_id % 20 > 0")
    with pytest.raises(ValueError, match="zeta"):
        mixing.mixing_rates(plain, labelled(docs, kinds), {"plain": 0.0, "zeta": 1.0})


def test_mixture_names_domains_without_examples(spark, docs_of, tmp_path):
    kinds = [(i, int(i % 8 > 0), int(i % 8 == 1)) for i in range(240)]
    docs = docs_of([prose(80, ["zeta"] * 9 if not quality else ["vile"] * 9 if toxic else ()) for _, quality, toxic in kinds])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(kinds, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rates = mixing.document_mixture(spark, str(tmp_path))
    share = rates.agg(*(F.sum(F.col("rate") * F.col("n_tokens") * F.col("posterior")[k]) / F.sum("n_tokens") for k in range(3)))
    assert np.allclose(share.first(), [0.93, 0.05, 0.015], atol=0.002)
    assert rates.select("unmet").distinct().collect()[0].unmet == ["noisy and toxic"]


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(3)
    x = np.vstack([rng.standard_normal((900, 8)) + 4 * rng.standard_normal((1, 8)) * (i % 2) for i in range(2)])
    x[50:60] = x[40]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(9000, None), (9100, [0.0] * 8), (9200, [float("nan")] * 8), (9300, [None] * 8)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.search(vectors, vectors.where("vec_id % 40 = 0"), levels=2, block=300).collect()
    hits = 0
    for q in range(0, 1800, 40):
        d = np.sqrt(((x - x[q]) ** 2).sum(1))
        d[q] = np.inf
        best = np.lexsort((np.arange(len(x)), d))[:10].tolist()
        hits += len({r.vec_id for r in found if r.query_id == q} & set(best))
    assert hits >= 0.9 * 450 and len(found) == 450
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 40] == list(range(50, 60))


def test_repeated_vectors_take_no_places():
    rng = np.random.default_rng(4)
    x, ids = rng.standard_normal((200, 8)), np.arange(200)
    once = neighbours.nearest_in(ids, x, ids[:9], x[:9], 10)
    for times in (2, 30):
        again = neighbours.nearest_in(np.tile(ids, times), np.tile(x, (times, 1)), ids[:9], x[:9], 10)
        assert len(once) == 90 and again.equals(once)


def test_url_rules_and_templates(spark):
    urls = {
        1: ("http://Example.COM/en/1?x#y", "example.com", "/en/1", "example.com/en/", "block"),
        2: ("https://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
        3: ("http://a.net/fr/9", "a.net", "/fr/9", "net/fr/", "block"),
        4: ("http://notexample.com", "notexample.com", "", None, "allow"),
        5: (None, "", "", None, "allow"),
        6: ("no scheme/en/", "", "", None, "allow"),
    }
    spam = [(100 + i, f"http://shop.org/deal/{i}") for i in range(60)]
    pages = spark.createDataFrame([(k, v[0]) for k, v in urls.items()] + spam, "page_id long, url string")
    labels = spark.createDataFrame([(k, False) for k, _ in spam[:40]] + [(None, True)], "page_id long, good boolean")
    rows = {r.page_id: r for r in urlfilter.judge_urls(pages, labels).collect()}
    for k, v in urls.items():
        assert (rows[k].host, rows[k].path, rows[k].rule) == v[1:4]
    assert [rows[k].verdict for k in (1, 2, 3)] == ["block", "allow", "block"]
    assert rows[159].verdict == "block" and rows[159].template == "shop.org/deal/*"


def test_pipeline_stages_keep_columns(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumn("score", F.lit("mine")).withColumn("row", F.lit(1))
    for _, stage in corpus_pipeline.STAGES[:1] + corpus_pipeline.STAGES[2:4]:
        result = stage(spark, docs, odd)
        assert result.columns == docs.columns and 0 < result.count() <= docs.count()


def test_pipeline_mixes_a_corpus_without_noisy_documents(spark, docs_of, tmp_path):
    docs = docs_of([prose(60 + i % 7) for i in range(120)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    # Labels of documents that earlier stages dropped stay in the table.
    labels = [(i, int(i < 120), 0) for i in range(140)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    mixed = corpus_pipeline.mix(spark, docs, str(tmp_path)).collect()
    assert mixed and {tuple(r.unmet_targets) for r in mixed} == {("noisy",)}
    no_examples = corpus_pipeline.mix(spark, docs_of([prose(60)] * 5, 500), str(tmp_path)).collect()
    assert sorted(r.doc_id for r in no_examples) == [500, 501, 502, 503, 504]


def test_pipeline_keeps_one_of_each_group_of_near_duplicates(spark, docs_of, tmp_path):
    base = prose(200)
    docs = docs_of([base, base + " end", prose(200), *ODD, None]).withColumn("kept", F.lit("mine"))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4, 5, 6, 7]
