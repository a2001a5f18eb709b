"""Plain-Python statements of the record rules, used as test oracles.

They scan each message character by character, which is the most literal
reading of the unpacking rules, and share no code with the Spark operators.
"""

from __future__ import annotations

import datetime as dt
import json
import math

from edgelens.schemas import RECORD_FIELDS

_INT64 = (-(2**63), 2**63 - 1)


def _reject_constant(name):
    raise ValueError(name)


def loads(text):
    return json.loads(text, parse_constant=_reject_constant)


def top_level_objects(s: str) -> list[str]:
    out, i, n = [], 0, len(s)
    while True:
        j = s.find("{", i)
        if j < 0:
            return out
        depth, k, in_str = 0, j, False
        while k < n:
            ch = s[k]
            if in_str:
                if ch == "\\":
                    k += 1
                elif ch == '"':
                    in_str = False
            elif ch == '"':
                in_str = True
            elif ch == "{":
                depth += 1
            elif ch == "}":
                depth -= 1
                if depth == 0:
                    break
            k += 1
        if k >= n:
            return out
        out.append(s[j : k + 1])
        i = k + 1


def array_elements(s: str) -> list:
    try:
        v = loads(s)
        if isinstance(v, list):
            return v
    except ValueError:
        pass
    dec = json.JSONDecoder(parse_constant=_reject_constant)
    out, i, n = [], 1, len(s)
    while True:
        while i < n and s[i].isspace():
            i += 1
        if i >= n:
            return out
        try:
            v, i = dec.raw_decode(s, i)
        except ValueError:
            return out
        out.append(v)
        while i < n and s[i].isspace():
            i += 1
        if i < n and s[i] == ",":
            i += 1
            continue
        return out


def unpack(value: bytes | None) -> list:
    """Record payloads of one message: dicts, text, or None for a broken one."""
    if value is None:
        return [None]
    s = value.decode("utf-8").strip()
    if s.startswith("["):
        items = array_elements(s)
    else:
        items = top_level_objects(s)
    if items:
        return items
    return [None] if "}" in s else []


def parse(item) -> dict:
    rec = item
    if isinstance(item, str):
        try:
            rec = loads(item)
        except ValueError:
            rec = None
    out = {}
    for name, typ in RECORD_FIELDS:
        v = rec.get(name) if isinstance(rec, dict) else None
        kind = typ.simpleString()
        if kind == "bigint":
            ok = isinstance(v, int) and not isinstance(v, bool) and _INT64[0] <= v <= _INT64[1]
        elif kind == "double":
            ok = isinstance(v, (int, float)) and not isinstance(v, bool)
            if ok:
                v = float(v)
        else:
            ok = isinstance(v, str)
        out[name] = v if ok else None
    return out


def records(rows, topic="cdnlogs"):
    """rows: dicts of log_messages. Yields record dicts with position and exec_dt."""
    for r in rows:
        if r["topic"] != topic:
            continue
        for i, item in enumerate(unpack(r["value"])):
            rec = parse(item)
            rec.update(
                topic=r["topic"], partition=r["partition"], offset=r["offset"], record_index=i,
                exec_dt=r["timestamp"].astimezone(dt.timezone.utc).strftime("%Y%m%d%H"),
                broker_ts=r["timestamp"],
            )
            yield rec


def event_time(t):
    if t is None or math.isnan(t) or t < 0 or t >= 253402300800:
        return None
    return dt.datetime.fromtimestamp(math.floor(t), dt.timezone.utc)
