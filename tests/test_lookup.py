"""The lookup cache for other keys and sources, and tables kept in versions."""

import datetime as dt

import pytest

import oracles
from edgelens.plans import batch


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_region_cache_matches_replay(spark, request, which):
    d = request.getfixturevalue(which)
    nets = oracles.networks(oracles.load(d, "ip_ranges"))
    # The replay's key is owner_id; here it is the address, and its source the networks.
    recs = [{"broker_ts": r["broker_ts"], "owner_id": r["client_ip"]} for r in oracles.records(d) if r["client_ip"] is not None]
    regions = {ip: row for ip in {r["owner_id"] for r in recs} if (row := located(ip, nets)) is not None}
    msgs = oracles.load(d, "log_messages")
    # The replay leaves out empty owners, but an empty address is a key like any other.
    for r in recs:
        r["owner_id"] = "ip " + r["owner_id"]
    want, _ = oracles.lookup_cache_replay(msgs, recs, {"ip " + ip: {"owner_name": region[0]} for ip, region in regions.items()})
    got = {"ip " + r["key"]: (r["value"], r["failed"], r["last_access"]) for r in batch.region_lookup_cache(spark, d).collect()}
    assert got == {k: (v[0], v[1], v[2].replace(tzinfo=None)) for k, v in want.items()}


def located(ip, nets):
    """(region,) of the address' network, whose region may be null; None without a network."""
    address = oracles.parse_ip(ip)
    fits = [n for n in nets if address is not None and n[0].version == address.version and address in n[0]]
    best = max(fits, key=lambda n: (n[0].prefixlen, -n[1]["range_id"]), default=None)
    return None if best is None else (best[1]["region"],)
