"""Plain-Python statements of the jobs' rules over rows loaded with pyarrow.

Each function follows the written rules literally (loops, dicts, sorting), as
an independent check of the Spark plans. Timestamps are aware UTC datetimes.
"""

from __future__ import annotations

import collections
import datetime as dt
import ipaddress
import math
import re

import pyarrow.parquet as pq

import brute_force as bf

UTC = dt.timezone.utc


def load(data_dir: str, table: str) -> list[dict]:
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    for r in rows:
        for k, v in r.items():
            if isinstance(v, dt.datetime) and v.tzinfo is None:
                r[k] = v.replace(tzinfo=UTC)
    return rows


def floor_minute(t):
    return t.replace(second=0, microsecond=0)


def floor_hour(t):
    return t.replace(minute=0, second=0, microsecond=0)


SLICES = re.compile(r"/slices(.*?)(?=/slices|\Z)", re.S)
PAIR = re.compile(r"/([0-9a-fA-F]{32})/([0-9a-fA-F]{32})/")
MEDIA = re.compile(r"/([^/]*)([0-9A-F]{8})\.(?:ts|m4f)\Z")
PBS = re.compile(r"(?:^|&)pbs=([^&]*)")


def ids(path):
    if path is None:
        return "", ""
    m = SLICES.search(path)
    if not m:
        return "", ""
    p = PAIR.search(m.group(1))
    return (p.group(1), p.group(2)) if p else ("", "")


def segment(path):
    if path is None:
        return None, None
    m = MEDIA.search(path)
    return (m.group(1), m.group(2)) if m else (None, None)


def session_of(query):
    if query is None:
        return None
    m = PBS.search(query)
    return m.group(1) or None if m else None


def records(data_dir):
    out = []
    for r in bf.records(load(data_dir, "log_messages")):
        r["ts"] = bf.event_time(r["timestamp"])
        r["dt"] = r["ts"].strftime("%Y%m%d%H%M") if r["ts"] else None
        r["owner_id"], r["video_id"] = ids(r["rewritten_path"])
        out.append(r)
    return out


def quality(recs, window_key=lambda r: floor_minute(r["ts"])):
    groups = {}
    for r in recs:
        if r["status_code"] is None or r["ts"] is None:
            continue
        k = (window_key(r), r["owner_id"], r["pop"])
        g = groups.setdefault(k, [0, 0, 0, None])
        g[0] += 1
        g[1] += r["status_code"] > 299
        g[2] += r["write_time"] is not None and r["write_time"] > 0.2
        g[3] = r["exec_dt"] if g[3] is None else min(g[3], r["exec_dt"])
    return {
        k: dict(window_end=k[0] + dt.timedelta(minutes=1), exec_dt=v[3], dt=k[0].strftime("%Y%m%d%H%M"),
                total=v[0], http_error=v[1], long_response_time=v[2])
        for k, v in groups.items()
    }


# --- plays ----------------------------------------------------------------------

def playback(recs):
    for r in recs:
        r["session_id"] = session_of(r["query"])
        r["profile_id"], r["segment_id"] = segment(r["rewritten_path"])
        r["attempt"] = r["session_id"] is not None and r["video_id"] != "" and r["ts"] is not None
        r["qualifies"] = (r["attempt"] and r["segment_id"] is not None and r["status_code"] is not None
                          and 200 <= r["status_code"] <= 299)
    return recs


def order_key(r):
    return (r["ts"], r["partition"], r["offset"], r["record_index"])


def plays(recs):
    out = {}
    for r in recs:
        if not r["qualifies"]:
            continue
        k = (r["session_id"], r["video_id"])
        p = out.get(k)
        if p is None or order_key(r) < order_key(p["first"]):
            out[k] = {"first": r, "start": r["ts"]}
    return out


def attempts(recs):
    out = {}
    for r in recs:
        if not r["attempt"]:
            continue
        k = (r["session_id"], r["video_id"])
        if k not in out or order_key(r) < order_key(out[k]):
            out[k] = r
    return out


def arrivals(recs):
    seg = {}
    for r in recs:
        if not r["qualifies"]:
            continue
        wt = r["write_time"] if r["write_time"] is not None else 0.0
        a = math.floor((r["timestamp"] + wt) * 1000)
        k = (r["session_id"], r["video_id"], int(r["segment_id"], 16))
        seg[k] = a if k not in seg else min(seg[k], a)
    per_play = collections.defaultdict(list)
    for (s, v, n), a in seg.items():
        per_play[(s, v)].append((n, a))
    return {k: sorted(v) for k, v in per_play.items()}


def first_request_ms(recs):
    out = {}
    for r in recs:
        if r["attempt"]:
            k = (r["session_id"], r["video_id"])
            ms = math.floor(r["timestamp"] * 1000)
            out[k] = ms if k not in out else min(out[k], ms)
    return out


# --- geo / device -----------------------------------------------------------------

def networks(ranges):
    nets = []
    for r in ranges:
        try:
            n = ipaddress.ip_network(r["network"], strict=False)
        except ValueError:
            continue
        nets.append((n, r))
    return nets


def parse_ip(text):
    if text is None:
        return None
    if re.fullmatch(r"(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})", text):
        if all(int(o) <= 255 for o in text.split(".")):
            return ipaddress.IPv4Address(".".join(str(int(o)) for o in text.split(".")))
        return None
    if re.fullmatch(r"[0-9A-Fa-f:]+(:\d+\.\d+\.\d+\.\d+)?", text):
        try:
            return ipaddress.IPv6Address(text)
        except ValueError:
            return None
    return None


def geo(ip_text, nets):
    a = parse_ip(ip_text)
    best = None
    if a is not None:
        for n, r in nets:
            if n.version == a.version and a in n:
                key = (n.prefixlen, -r["range_id"])
                if best is None or key > best[0]:
                    best = (key, r)
    if best is None:
        return None, "unknown", "unknown", "unknown"
    r = best[1]
    return r["range_id"], r["country_code"] or "unknown", r["region"] or "unknown", r["city"] or "unknown"


def device(ua, rules):
    active = sorted((r for r in rules if r["pattern"] is not None), key=lambda r: (r["priority"], r["rule_id"]))
    out = []
    for attr in ("os", "browser", "player"):
        val = "unknown"
        if ua is not None:
            for r in active:
                if r[attr] is not None and re.search(r["pattern"], ua):
                    val = r[attr]
                    break
        out.append(val)
    return tuple(out)


# --- owner directory and lookup cache --------------------------------------------------

def directory_current(rows):
    best = {}
    for r in rows:
        k = r["owner_id"]
        key = (r["updated_at"], *[(v is not None, v or "") for v in (r["owner_name"], r["plan"], r["country"])])
        if k not in best or key > best[k][0]:
            best[k] = (key, r)
    return {k: v[1] for k, v in best.items()}


def lookup_cache_replay(msgs, recs, current, ttl=dt.timedelta(hours=1), max_size=50, default="key_not_exists"):
    """The cache loop run literally, one batch (broker minute) at a time."""
    minutes = sorted({floor_minute(m["timestamp"]) for m in msgs if m["topic"] == "cdnlogs"})
    reqs = collections.defaultdict(list)
    for r in recs:
        if r["owner_id"] != "":
            reqs[floor_minute(r["broker_ts"])].append(r["owner_id"])
    cache, stats = {}, []
    for now in minutes:
        cache = {k: v for k, v in cache.items() if now - v[2] < ttl}
        keys = reqs.get(now, [])
        misses = {k for k in set(keys) if k not in cache}
        failures = 0
        for k in misses:
            if k in current:
                cache[k] = (current[k]["owner_name"], False, now)
            else:
                cache[k] = (default, True, now)
                failures += 1
        for k in set(keys):
            cache[k] = (cache[k][0], cache[k][1], now)
        while len(cache) > max_size:
            victim = min(cache, key=lambda k: (cache[k][2], k))
            del cache[victim]
        stats.append((now, len(keys), len(keys) - len(misses), len(misses), failures))
    return cache, stats


# --- sessions ---------------------------------------------------------------------

def session_events(msgs):
    import json

    out = []
    for m in msgs:
        if m["topic"] != "sessions" or m["value"] is None:
            continue
        try:
            v = json.loads(m["value"].decode("utf-8"))
        except ValueError:
            continue
        if not isinstance(v, dict):
            continue

        def s(k):
            x = v.get(k)
            return x if isinstance(x, str) else None

        ts = None
        if s("timestamp") is not None:
            try:
                ts = dt.datetime.fromisoformat(s("timestamp").replace("Z", "+00:00"))
                if ts.tzinfo is None:
                    ts = ts.replace(tzinfo=UTC)
                ts = ts.astimezone(UTC)
            except ValueError:
                ts = None
        out.append({"session_id": s("sessionId"), "event_type": s("eventType"), "ts": ts})
    return out


def sessionize(events):
    kinds = {"sessionopen": 0, "sessionclose": 2}
    per = collections.defaultdict(set)
    for e in events:
        if e["session_id"] is None or e["ts"] is None:
            continue
        k = kinds.get((e["event_type"] or "").lower(), 1) if e["event_type"] is not None else 1
        per[e["session_id"]].add((e["ts"], k))
    out = []
    hour = dt.timedelta(hours=1)
    for sid, evs in per.items():
        evs = sorted(evs)
        i = 0
        while i < len(evs):
            deadline = evs[i][0] + hour
            j, end, reason = i, None, None
            while j < len(evs) and evs[j][0] <= deadline:
                if evs[j][1] == 2:
                    end, reason = evs[j][0], "close"
                    break
                j += 1
            if end is None:
                end, reason, last = deadline, "timeout", j - 1
            else:
                last = j
            held = evs[i : last + 1]
            opens = [t for t, k in held if k == 0]
            start = opens[0] if opens else None
            if start is None:
                dur, dmin = -1, 0
            else:
                dur = math.floor((end - start).total_seconds())
                dmin = max(1, math.ceil(dur / 60))
            out.append({"session_id": sid, "start": start, "close": end, "events": len(held), "end_reason": reason,
                        "duration_s": dur, "duration_min": dmin, "close_dt": end.strftime("%Y%m%d%H"),
                        "first_event": held[0][0]})
            i = last + 1
    return out


def load_arrow(data_dir: str, table: str):
    return pq.read_table(f"{data_dir}/{table}.parquet")
