import collections
import datetime as dt
import math

UTC = dt.timezone.utc


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=UTC) if v.tzinfo is None else v.astimezone(UTC)
    return v


def bag(rows, cols=None):
    out = collections.Counter()
    for r in rows:
        d = r.asDict() if hasattr(r, "asDict") else r
        keys = cols or list(d.keys())
        out[tuple(norm(d[c]) for c in keys)] += 1
    return out


def assert_same(got, exp, label=""):
    missing = exp - got
    extra = got - exp
    assert not missing and not extra, (
        f"{label}: {sum(missing.values())} missing, {sum(extra.values())} extra;"
        f" e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
