"""Audience KPIs checked against plain-Python plays and segments."""

import collections

import pytest

import oracles
from edgelens.plans import batch


@pytest.fixture(scope="module", params=["sf", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def logs(data):
    return oracles.playback(oracles.records(data))


def _naive(t):
    return t.replace(tzinfo=None)


def test_views_family(spark, data, logs):
    plays = oracles.plays(logs)
    exp_views = collections.Counter(v for (_, v) in plays)
    assert {r["video_id"]: r["views"] for r in batch.views(spark, data).collect()} == dict(exp_views)
    exp_pm = collections.Counter((_naive(oracles.floor_minute(p["start"])), v) for (_, v), p in plays.items())
    got_pm = {(r["window_start"], r["video_id"]): r["views"] for r in batch.views_per_minute(spark, data).collect()}
    assert got_pm == dict(exp_pm)
    by_owner = collections.defaultdict(list)
    for (_, v), p in plays.items():
        by_owner[(_naive(oracles.floor_hour(p["start"])), p["first"]["owner_id"])].append(v)
    got = {(r["hour"], r["owner_id"]): (r["views"], r["videos"]) for r in batch.views_by_owner(spark, data).collect()}
    assert got == {k: (len(v), len(set(v))) for k, v in by_owner.items()}


def test_failed_starts(spark, data, logs):
    plays = oracles.plays(logs)
    att = oracles.attempts(logs)
    exp = collections.defaultdict(lambda: [0, 0])
    for k, first in att.items():
        key = (_naive(oracles.floor_hour(first["ts"])), first["owner_id"])
        exp[key][0] += 1
        exp[key][1] += k not in plays
    got = {(r["hour"], r["owner_id"]): [r["attempts"], r["failed"]] for r in batch.failed_starts(spark, data).collect()}
    assert got == dict(exp)


def test_unique_views_exact_and_approx(spark, data, logs):
    viewers = collections.defaultdict(set)
    for r in logs:
        if r["qualifies"] and r["client_ip"] is not None and r["user_agent"] is not None:
            viewers[r["video_id"]].add((r["client_ip"], r["user_agent"]))
    exact = {k: len(v) for k, v in viewers.items()}
    assert {r["video_id"]: r["unique_viewers"] for r in batch.unique_views(spark, data).collect()} == exact
    approx = {r["video_id"]: r["unique_viewers"] for r in batch.unique_views_approx(spark, data).collect()}
    assert set(approx) == set(exact)
    for k, e in exact.items():
        assert abs(approx[k] - e) <= max(0.05 * e, 2 if e < 40 else 0) or abs(approx[k] - e) <= 0.15 * e


def test_viewers_per_minute(spark, data, logs):
    per_min = collections.defaultdict(set)
    for r in logs:
        if r["qualifies"] and r["client_ip"] is not None and r["user_agent"] is not None:
            per_min[_naive(oracles.floor_minute(r["ts"]))].add((r["client_ip"], r["user_agent"]))
    got = {r["minute"]: r["viewers"] for r in batch.viewers_per_minute_approx(spark, data).collect()}
    assert set(got) == set(per_min)
    for k, v in per_min.items():
        e = len(v)
        assert abs(got[k] - e) <= max(0.15 * e, 2)


def test_startup_buffering_watch(spark, data, logs):
    plays = oracles.plays(logs)
    segs = oracles.arrivals(logs)
    first = oracles.first_request_ms(logs)
    got = {(r["session_id"], r["video_id"]): r for r in batch.startup_time(spark, data).collect()}
    assert set(got) == set(plays)
    for k, row in got.items():
        s = segs[k]
        assert row["segments"] == len(s)
        assert row["first_request_ms"] == first[k]
        assert row["startup_ms"] == s[0][1] - first[k]
    buf = {(r["session_id"], r["video_id"]): r for r in batch.buffering(spark, data).collect()}
    assert set(buf) == set(plays)
    for k, row in buf.items():
        s = segs[k]
        lags = [(a - s[0][1]) - (n - s[0][0]) * 4000 for n, a in s]
        highs = sum(1 for i in range(1, len(lags)) if lags[i] > max(lags[:i]))
        assert (row["segments"], row["stall_ms"], row["stall_count"]) == (len(s), max(lags), highs)
    wt = {r["video_id"]: (r["plays"], r["segments"], r["watch_seconds"]) for r in batch.watch_time(spark, data).collect()}
    exp = collections.defaultdict(lambda: [0, 0])
    for (sid, v), s in segs.items():
        exp[v][0] += 1
        exp[v][1] += len(s)
    assert wt == {v: (p, n, n * 4) for v, (p, n) in exp.items()}


def test_startup_percentiles_and_rebuffering(spark, data, logs):
    plays = oracles.plays(logs)
    pct = batch.startup_time_percentiles(spark, data).collect()
    assert sum(r["plays"] for r in pct) == len(plays)
    assert all(r["p50_ms"] <= r["p90_ms"] for r in pct)
    reb = batch.rebuffering_by_pop(spark, data).collect()
    assert sum(r["plays"] for r in reb) == len(plays)
    assert all(0 <= r["stall_ratio"] <= 1 for r in reb)


def test_geo_and_device_breakdowns(spark, data, logs):
    plays = oracles.plays(logs)
    nets = oracles.networks(oracles.load(data, "ip_ranges"))
    exp = collections.Counter()
    for (_, v), p in plays.items():
        _, cc, rg, city = oracles.geo(p["first"]["client_ip"], nets)
        exp[(v, cc, rg, city)] += 1
    got = {(r["video_id"], r["country_code"], r["region"], r["city"]): r["views"] for r in batch.geo_popularity(spark, data).collect()}
    assert got == dict(exp)
    rules = oracles.load(data, "device_rules")
    dev = collections.Counter(oracles.device(p["first"]["user_agent"], rules) for p in plays.values())
    got = {(r["os"], r["browser"], r["player"]): r["views"] for r in batch.device_breakdown(spark, data).collect()}
    assert got == dict(dev)


def test_top_videos(spark, data):
    rows = batch.top_videos(spark, data).collect()
    per_hour = collections.defaultdict(list)
    for r in rows:
        per_hour[r["hour"]].append(r)
    for rs in per_hour.values():
        rs.sort(key=lambda r: r["rank"])
        assert len(rs) <= 10
        keys = [(-r["views"], r["video_id"]) for r in rs]
        assert keys == sorted(keys)


def test_profile_mix(spark, data, logs):
    exp = collections.defaultdict(lambda: [0, 0])
    for r in logs:
        if r["ts"] is None or r["segment_id"] is None or r["status_code"] is None or not 200 <= r["status_code"] <= 299:
            continue
        k = (_naive(oracles.floor_hour(r["ts"])), r["owner_id"], r["profile_id"])
        exp[k][0] += 1
        exp[k][1] += r["bytes_out"] or 0
    totals = collections.Counter()
    for (h, o, _), (n, _) in exp.items():
        totals[(h, o)] += n
    got = {(r["hour"], r["owner_id"], r["profile_id"]): r for r in batch.profile_mix(spark, data).collect()}
    assert set(got) == set(exp)
    for k, (n, b) in exp.items():
        row = got[k]
        assert (row["requests"], row["bytes_out"]) == (n, b)
        assert abs(row["request_share"] - n / totals[k[:2]]) < 1e-12


def test_startup_percentiles_rank_bounds(spark, data, logs):
    plays = oracles.plays(logs)
    segs = oracles.arrivals(logs)
    first = oracles.first_request_ms(logs)
    groups = collections.defaultdict(list)
    for k, p in plays.items():
        startup = segs[k][0][1] - first[k]
        hour = oracles.dt.datetime.fromtimestamp(first[k] // 1000, oracles.UTC).replace(minute=0, second=0, microsecond=0)
        groups[(hour.replace(tzinfo=None), p["first"]["pop"])].append(startup)
    rows = batch.startup_time_percentiles(spark, data).collect()
    assert {(r["hour"], r["pop"]) for r in rows} == set(groups)
    for r in rows:
        vals = sorted(groups[(r["hour"], r["pop"])])
        n = len(vals)
        assert r["plays"] == n
        for q, v in ((0.5, r["p50_ms"]), (0.9, r["p90_ms"])):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1


def test_viewers_per_minute_error_bounds(spark, data, logs):
    per_min = collections.defaultdict(set)
    for r in logs:
        if r["qualifies"] and r["client_ip"] is not None and r["user_agent"] is not None:
            per_min[_naive(oracles.floor_minute(r["ts"]))].add((r["client_ip"], r["user_agent"]))
    got = {r["minute"]: r["viewers"] for r in batch.viewers_per_minute_approx(spark, data).collect()}
    close = 0
    for k, v in per_min.items():
        e = len(v)
        assert abs(got[k] - e) <= 0.15 * e
        close += abs(got[k] - e) <= (2 if e < 40 else 0.05 * e)
    assert close >= 0.99 * len(per_min)
