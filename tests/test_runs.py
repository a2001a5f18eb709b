"""Unbroken runs, and audience reach from stored summaries."""

import random

import oracles
from edgelens.plans import batch


def test_reach_is_close_to_the_exact_audience(spark, sf, tmp_path):
    seen = {}
    for r in oracles.playback(oracles.records(sf)):
        if r["qualifies"] and r["client_ip"] is not None and r["user_agent"] is not None:
            hour = oracles.floor_hour(r["ts"]).replace(tzinfo=None)
            seen.setdefault((hour, r["owner_id"]), set()).add((r["client_ip"], r["user_agent"]))
    rows = batch.audience_reach(spark, sf, str(tmp_path)).collect()
    assert {(r.hour, r.owner_id) for r in rows} == set(seen) and len(rows) == len(seen)
    for r in rows:
        upto = set().union(*(v for (h, o), v in seen.items() if o == r.owner_id and h <= r.hour and h.date() == r.hour.date()))
        for got, exact in ((r.viewers, len(seen[r.hour, r.owner_id])), (r.reach, len(upto))):
            assert abs(got - exact) <= max(2, 0.05 * exact)
