"""Records read with a caller's schema, and the report on schema drift."""

import collections
import datetime
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

import brute_force as bf
import oracles
from edgelens.operators import records
from edgelens.plans import batch
from edgelens.schemas import MESSAGE_SCHEMA, RECORD_FIELDS

# Made-up records: right, missing, null and wrong values, at the top and inside an object.
CASES = [
    {"uuid": "a", "geo": {"lat": 59.5, "lon": 10}, "read_time": 1, "status_code": 200},
    {"uuid": 7, "UUID": "b", "geo": {"lat": "59", "lon": 10.25, "alt": 3}, "read_time": "1", "status_code": 200.5},
    {"geo": {"lat": None}, "client_city": {"name": "x"}, "status_code": 2**63},
    {"geo": "59,10", "client_city": "Tromsø", "uuid": None, "tags": ["a", "b"]},
    {"geo": [1, 2], "tags": ["a", 5], "open": True},
    {"geo": {}, "tags": ["a", None], "open": "true", "uuid": ""},
    [1],
    None,
]


def fits(value, kind):
    """The value if JSON wrote it as the declared type, tried out case by case."""
    if isinstance(kind, T.StructType):
        return tuple(fits(value.get(f.name), f.dataType) for f in kind.fields) if isinstance(value, dict) else None
    if isinstance(kind, T.ArrayType):
        if not isinstance(value, list) or any(v is not None and fits(v, kind.elementType) is None for v in value):
            return None
        return value
    if isinstance(kind, T.StringType):
        return value if isinstance(value, str) else None
    if isinstance(kind, T.BooleanType):
        return value if isinstance(value, bool) else None
    if isinstance(value, bool) or not isinstance(value, int | float):
        return None
    if isinstance(kind, T.DoubleType):
        return float(value)
    return value if isinstance(value, int) and -(2**63) <= value < 2**63 else None


def record_objects(messages):
    """(partition, offset, record_index, exec_dt, object or None) of every record, by plain scanning."""
    for m in messages:
        if m["topic"] != "cdnlogs":
            continue
        for i, item in enumerate(bf.unpack(m["value"])):
            if isinstance(item, str):
                try:
                    item = bf.loads(item)
                except ValueError:
                    item = None
            hour = m["timestamp"].astimezone(oracles.UTC).strftime("%Y%m%d%H")
            yield m["partition"], m["offset"], i, hour, item if isinstance(item, dict) else None


def plain(value):
    return tuple(plain(v) for v in value) if isinstance(value, T.Row) else value


def messages(spark, values):
    at = datetime.datetime(2025, 6, 15, 17, 5, 9)
    rows = [(None, json.dumps([v]).encode(), "cdnlogs", 0, i, at, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_position_names_are_taken(spark):
    with pytest.raises(ValueError, match="offset"):
        records.records_by_schema(messages(spark, []), T.StructType([T.StructField("Offset", T.LongType())]))


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_schema_drift(spark, request, which):
    d = request.getfixturevalue(which)
    declared = dict(RECORD_FIELDS)
    want = collections.defaultdict(lambda: [0, 0, 0])
    for *_, hour, item in record_objects(oracles.load(d, "log_messages")):
        for name, value in (item or {}).items():
            counts = want[hour, name]
            counts[0] += 1
            counts[1] += value is None
            counts[2] += name in declared and value is not None and fits(value, declared[name]) is None
    rows = batch.schema_drift_report(spark, d).collect()
    assert {(r.exec_dt, r.field): [r.records, r.nulls, r.conflicts] for r in rows} == want
    assert all(r.declared == (r.field in declared) for r in rows) and len(rows) == len(want)


def test_repeated_keys_count_once(spark):
    value = b'{"pop": "osl", "pop": null, "x": null, "x": 1, "status_code": "no"}'
    frame = messages(spark, [0]).withColumn("value", F.lit(value))
    rows = {r.field: (r.records, r.nulls, r.conflicts) for r in records.schema_drift(frame).collect()}
    assert rows == {"pop": (1, 1, 0), "x": (1, 0, 0), "status_code": (1, 0, 1)}
