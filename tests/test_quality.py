"""Per-minute quality and the tables derived from it."""

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

import oracles
from edgelens.plans import batch
from helpers import assert_same, bag


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_flagship_matches_oracle(spark, request, which):
    d = request.getfixturevalue(which)
    got = batch.cdn_quality(spark, d).collect()
    exp = oracles.quality(oracles.records(d))
    exp_rows = [dict(window_start=k[0], owner_id=k[1], pop=k[2], **v) for k, v in exp.items()]
    cols = ["window_start", "window_end", "owner_id", "pop", "exec_dt", "dt", "total", "http_error", "long_response_time"]
    assert_same(bag(got, cols), bag(exp_rows, cols), which)


def test_flagship_laws(spark, sf):
    q = batch.cdn_quality_frame(spark, sf)
    assert q.where((F.col("http_error") > F.col("total")) | (F.col("long_response_time") > F.col("total"))).count() == 0
    usable = [r for r in oracles.records(sf) if r["status_code"] is not None and r["ts"] is not None]
    assert q.agg(F.sum("total")).first()[0] == len(usable)
    assert q.groupBy("window_start", "owner_id", "pop").count().where("count > 1").count() == 0


def test_written_by_hour(spark, sf, tmp_path):
    out = batch.cdn_quality(spark, sf, output_root=str(tmp_path))
    folders = {p.name for p in (tmp_path / "cdn_quality").iterdir() if p.name.startswith("exec_dt=")}
    assert folders == {f"exec_dt={r[0]}" for r in out.select("exec_dt").distinct().collect()}
    assert dict(out.dtypes)["exec_dt"] == "string"


def test_hour_rewrite_is_idempotent(spark, sf, tmp_path):
    root = str(tmp_path)
    full = batch.cdn_quality(spark, sf, output_root=root)
    before = bag(full.collect())
    hour = sorted(r[0] for r in full.select("exec_dt").distinct().collect())[3]
    table = f"{root}/cdn_quality"
    expected_hour = bag(full.where(F.col("exec_dt") == hour).collect())
    first = batch.cdn_quality_hour_rewrite(spark, sf, hour, table)
    assert bag(first.collect()) == expected_hour
    batch.cdn_quality_hour_rewrite(spark, sf, hour, table)
    after = bag(spark.read.schema(batch.QUALITY_SCHEMA).parquet(table).select(*full.columns).collect())
    assert after == before


def test_rollup_and_status_classes(spark, sf):
    recs = [r for r in oracles.records(sf) if r["status_code"] is not None and r["ts"] is not None]
    roll = {(r["hour"], r["owner_id"], r["pop"]): r for r in batch.quality_hourly_rollup(spark, sf).collect()}
    exp = collections.Counter()
    for r in recs:
        exp[(oracles.floor_hour(r["ts"]).replace(tzinfo=None), r["owner_id"], r["pop"])] += 1
    assert {k: v["total"] for k, v in roll.items()} == dict(exp)
    classes = collections.Counter()
    for r in recs:
        c = r["status_code"]
        cls = f"{c // 100}xx" if 100 <= c <= 599 else "other"
        classes[(oracles.floor_hour(r["ts"]).replace(tzinfo=None), r["pop"], cls)] += 1
    got = {(r["hour"], r["pop"], r["status_class"]): r["requests"] for r in batch.status_class_counts(spark, sf).collect()}
    assert got == dict(classes)


def test_bytes_and_cache(spark, sf):
    recs = [r for r in oracles.records(sf) if r["ts"] is not None]
    exp = {}
    for r in recs:
        k = (oracles.floor_hour(r["ts"]).replace(tzinfo=None), r["owner_id"], r["pop"])
        e = exp.setdefault(k, [0, 0, 0])
        e[0] += 1
        e[1] += r["bytes_out"] or 0
        e[2] += r["bytes_out"] is None
    got = {(r["hour"], r["owner_id"], r["pop"]): [r["requests"], r["bytes_out"], r["missing_bytes"]]
           for r in batch.bytes_delivered(spark, sf).collect()}
    assert got == exp
    hits = {}
    for r in recs:
        if r["cache_status"] is None:
            continue
        k = (oracles.floor_hour(r["ts"]).replace(tzinfo=None), r["pop"])
        h = hits.setdefault(k, [0, 0])
        h[0] += 1
        h[1] += "HIT" in r["cache_status"].upper()
    got = {(r["hour"], r["pop"]): [r["requests"], r["hits"]] for r in batch.cache_hit_ratio(spark, sf).collect()}
    assert got == hits


def test_percentiles_within_rank_bounds(spark, sf):
    recs = [r for r in oracles.records(sf) if r["ts"] is not None and r["status_code"] is not None and r["write_time"] is not None]
    groups = collections.defaultdict(list)
    for r in recs:
        groups[(oracles.floor_hour(r["ts"]).replace(tzinfo=None), r["pop"])].append(r["write_time"])
    for row in batch.response_time_percentiles(spark, sf).collect():
        vals = sorted(groups[(row["hour"], row["pop"])])
        n = len(vals)
        assert row["requests"] == n
        assert row["p50"] <= row["p95"] <= row["p99"]
        for q, v in ((0.5, row["p50"]), (0.95, row["p95"]), (0.99, row["p99"])):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1


def test_pop_ranking(spark, sf):
    rows = batch.pop_error_ranking(spark, sf).collect()
    per_hour = collections.defaultdict(list)
    for r in rows:
        per_hour[r["hour"]].append(r)
    for hour, rs in per_hour.items():
        rs.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rs] == list(range(1, len(rs) + 1)) and len(rs) <= 3
        keys = [(-r["error_rate"], -r["total"], r["pop"]) for r in rs]
        assert keys == sorted(keys)


def test_late_report(spark, sf):
    recs = [r for r in oracles.records(sf) if r["ts"] is not None]
    exp = {}
    for r in recs:
        d = (r["broker_ts"] - r["ts"]).total_seconds()
        e = exp.setdefault(r["exec_dt"], [0, 0, 0, 0, None, None])
        e[0] += 1
        e[1] += d > 60
        e[2] += d > 300
        e[3] += d > 3600
        e[4] = d if e[4] is None else max(e[4], d)
        e[5] = d if e[5] is None else min(e[5], d)
    got = {r["exec_dt"]: [r["records"], r["over_1m"], r["over_5m"], r["over_60m"],
                          round(r["max_delay_s"], 6), round(r["min_delay_s"], 6)]
           for r in batch.late_record_report(spark, sf).collect()}
    assert got == {k: v[:4] + [round(v[4], 6), round(v[5], 6)] for k, v in exp.items()}


def test_backfill_replays_lines(spark, sf):
    out = batch.cdn_log_backfill(spark, sf)
    assert {r[0] for r in out.select("exec_dt").distinct().collect()} == {"2025061500"}
    lines = oracles.load(sf, "log_lines")
    msgs = [{"topic": "cdnlogs", "partition": 0, "offset": i, "value": r["line"].encode(),
             "timestamp": dt.datetime(2025, 6, 15, tzinfo=oracles.UTC)} for i, r in enumerate(lines)]
    import brute_force as bf

    recs = []
    for r in bf.records(msgs):
        r["ts"] = bf.event_time(r["timestamp"])
        r["owner_id"], _ = oracles.ids(r["rewritten_path"])
        recs.append(r)
    exp = oracles.quality(recs)
    got = {(r["window_start"].replace(tzinfo=oracles.UTC), r["owner_id"], r["pop"]): r["total"] for r in out.collect()}
    assert got == {k: v["total"] for k, v in exp.items()}


def test_hour_rewrite_empties_an_hour_without_rows(spark, sf, tmp_path):
    root = str(tmp_path)
    full = batch.cdn_quality(spark, sf, output_root=root)
    before = bag(full.collect())
    table = f"{root}/cdn_quality"
    out = batch.cdn_quality_hour_rewrite(spark, sf, "2030010100", table)
    assert out.count() == 0
    after = bag(spark.read.schema(batch.QUALITY_SCHEMA).parquet(table).select(*full.columns).collect())
    assert after == before


def test_hour_rewrite_rejects_bad_labels(spark, sf, tmp_path):
    for bad in ("2025-06-14", "20250614", "2025061405x"):
        with pytest.raises(ValueError):
            batch.cdn_quality_hour_rewrite(spark, sf, bad, str(tmp_path / "t"))
