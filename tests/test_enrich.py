"""Joins and enrichment: salted joins equal plain joins, lookups keep rows."""

import collections
import datetime as dt

import duckdb
import pytest
from hypothesis import strategies as st

import oracles
from edgelens.plans import batch
from helpers import assert_same, bag


keys = st.one_of(st.none(), st.sampled_from(["a", "b", "A", ""]))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_owner_salted_joins_match_plain(spark, sf, how):
    fn = {"inner": batch.salted_join_inner, "left": batch.salted_join_left,
          "semi": batch.salted_join_semi, "anti": batch.salted_join_anti}[how]
    got = fn(spark, sf)
    left, build = batch._normalized_with_directory(spark, sf)
    plain = left.join(build, left["owner_id"] == build["owner_id"],
                      {"semi": "left_semi", "anti": "left_anti"}.get(how, how))
    plain = plain.select(*[left[c] for c in left.columns],
                         *([build[c] for c in build.columns if c != "owner_id"] if how in ("inner", "left") else []))
    assert bag(got.collect()) == bag(plain.collect())
    assert batch.salted_join_inner(spark, sf, salt=1).count() == batch.salted_join_inner(spark, sf, salt=7).count()


def test_theta_join_matches_brute_force(spark, sf):
    import ipaddress

    recs = oracles.records(sf)
    nets = [(n, r) for n, r in oracles.networks(oracles.load(sf, "ip_ranges")) if n.version == 4]
    exp = collections.Counter()
    for r in recs:
        ip = r["client_ip"]
        a = oracles.parse_ip(ip)
        if a is None or a.version != 4 or ":" in (ip or ""):
            continue
        for n, nr in nets:
            if a in n:
                exp[(r["partition"], r["offset"], r["record_index"], ip, nr["range_id"], nr["network"])] += 1
    got = bag(batch.salted_join_theta(spark, sf).collect())
    assert_same(got, exp, "theta")
    assert ipaddress  # the brute force uses the standard library's networks


def test_owner_enrich(spark, sf):
    got = batch.owner_enrich(spark, sf)
    normalized = batch.cdn_normalized(spark, sf)
    assert got.count() == normalized.count()
    assert bag(got.drop("owner_name").collect()) == bag(normalized.collect())
    cur = oracles.directory_current(oracles.load(sf, "owner_directory"))
    for r in got.collect():
        if r["owner_id"] in cur and r["owner_id"] != "":
            assert r["owner_name"] == cur[r["owner_id"]]["owner_name"]
        else:
            assert r["owner_name"] == "key_not_exists"


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_geo_enrich(spark, request, which):
    d = request.getfixturevalue(which)
    nets = oracles.networks(oracles.load(d, "ip_ranges"))
    exp = [dict(partition=r["partition"], offset=r["offset"], record_index=r["record_index"], client_ip=r["client_ip"],
                **dict(zip(["range_id", "country_code", "region", "city"], oracles.geo(r["client_ip"], nets))))
           for r in oracles.records(d)]
    got = batch.geo_enrich(spark, d).collect()
    assert_same(bag(got), bag(exp), which)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_device_enrich(spark, request, which):
    d = request.getfixturevalue(which)
    rules = oracles.load(d, "device_rules")
    exp = [dict(partition=r["partition"], offset=r["offset"], record_index=r["record_index"], user_agent=r["user_agent"],
                **dict(zip(["os", "browser", "player"], oracles.device(r["user_agent"], rules))))
           for r in oracles.records(d)]
    assert_same(bag(batch.device_enrich(spark, d).collect()), bag(exp), which)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_lookup_cache_matches_replay(spark, request, which):
    d = request.getfixturevalue(which)
    msgs = oracles.load(d, "log_messages")
    recs = oracles.records(d)
    cache, stats = oracles.lookup_cache_replay(msgs, recs, oracles.directory_current(oracles.load(d, "owner_directory")))
    got = {r["key"]: (r["value"], r["failed"], r["last_access"]) for r in batch.lookup_cache_refresh(spark, d).collect()}
    assert got == {k: (v[0], v[1], v[2].replace(tzinfo=None)) for k, v in cache.items()}
    got_stats = sorted((r["batch_minute"], r["requests"], r["hits"], r["misses"], r["failures"])
                       for r in batch.lookup_stats(spark, d).collect())
    assert got_stats == [(s[0].replace(tzinfo=None), *s[1:]) for s in stats]
