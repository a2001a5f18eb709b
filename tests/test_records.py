"""Unpacking, parsing and normalizing CDN records."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

import brute_force as bf
import oracles
from edgelens.operators import records
from edgelens.plans import batch
from edgelens.schemas import MESSAGE_SCHEMA, RECORD_COLUMNS
from helpers import assert_same, bag


def _rec(**kw):
    base = {c: None for c in RECORD_COLUMNS}
    base.update(kw)
    return base


# Invented access-log records for the tests.
A = "0123456789abcdef0123456789abcdef"
B = "fedcba9876543210fedcba9876543210"
V = "00112233445566778899aabbccddeeff"
REC1 = {"status_code": 206, "write_time": 0.731, "timestamp": 1750000012.25, "pop": "osl",
        "rewritten_path": f"/7/live/slices/0f3/{A}/{V}/Q0000000C.ts", "client_ip": "198.51.100.7"}
REC2 = {"status_code": 410, "write_time": 0.2, "timestamp": 1750000047.75, "pop": "waw",
        "rewritten_path": f"/7/live/slices/0f3/{B}/{V}/Q0000000D.ts", "extra": {"geo": {"lat": 1}}}


def _messages(spark, values, topic="cdnlogs"):
    rows = [(None, None if v is None else v.encode(), topic, 0, i, datetime.datetime(2025, 6, 15, 17, 5, 9), 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


# Made-up messages, several of them deliberately broken (cut off, a key
# missing its quote, stray braces, wrong JSON types).
CASES = [
    json.dumps(REC1),
    json.dumps([json.dumps(REC1), json.dumps(REC2)]),
    json.dumps([REC1, REC2]),
    json.dumps(REC1) + json.dumps(REC2),
    json.dumps(REC1) + "\n" + json.dumps(REC2) + "\n",
    json.dumps([json.dumps(REC1), json.dumps(REC2)])[:-30],
    '["{bytes_out\\":1, \\"status_code\\": 200}", ' + json.dumps(json.dumps(REC2)) + "]",
    "letters with one stray } here",
    None,
    "",
    "   ",
    "[]",
    "no braces",
    json.dumps({"status_code": "200", "write_time": "0.5", "pop": "x}y\"z"}),
    json.dumps({"a": 1, "geo": {"x": 2}})[:-1],
    "[1, null, \"x\", {\"status_code\": 5}]",
    json.dumps({"status_code": 1.5, "timestamp": 9.9e15, "bytes_out": 2**70}),
    json.dumps({"pop": 5, "client_ip": {"x": 1}, "query": True, "host": None, "method": "GET", "status_code": 200}),
    json.dumps([json.dumps({"pop": ["a"], "user_agent": 1.5, "status_code": 201})]),
]


def test_unpack_matches_scanner_on_made_up_messages(spark):
    got = records.cdn_records(records.parse_records(_messages(spark, CASES))).collect()
    rows = [{"topic": "cdnlogs", "partition": 0, "offset": i, "value": None if v is None else v.encode(),
             "timestamp": __import__("datetime").datetime(2025, 6, 15, 17, 5, 9, tzinfo=oracles.UTC)}
            for i, v in enumerate(CASES)]
    exp = list(bf.records(rows))
    cols = RECORD_COLUMNS + ["partition", "offset", "record_index", "exec_dt"]
    assert_same(bag(got, cols), bag(exp, cols), "records")


def test_unpack_counts(spark):
    got = records.cdn_records(records.parse_records(_messages(spark, CASES))).groupBy("offset").count().collect()
    counts = {r["offset"]: r["count"] for r in got}
    assert counts[0] == 1 and counts[1] == 2 and counts[2] == 2 and counts[3] == 2 and counts[4] == 2
    assert counts[5] == 1  # cut-off batch keeps the complete element
    assert counts[6] == 2  # corrupt element becomes a row of nulls
    assert counts[7] == 1 and counts[8] == 1  # stray brace, null value: one broken record
    assert 9 not in counts and 10 not in counts and 11 not in counts and 12 not in counts
    assert counts[14] == 1  # unclosed object with a nested one: nothing of its own, but a '}'


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_records_match_scanner_on_tables(spark, request, which):
    d = request.getfixturevalue(which)
    got = batch.cdn_records(spark, d).collect()
    exp = list(bf.records(oracles.load(d, "log_messages")))
    cols = RECORD_COLUMNS + ["topic", "partition", "offset", "record_index", "exec_dt"]
    assert_same(bag(got, cols), bag(exp, cols), which)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_normalized(spark, request, which):
    d = request.getfixturevalue(which)
    got = batch.cdn_normalized(spark, d).collect()
    exp = oracles.records(d)
    cols = ["exec_dt", "dt", "ts", "owner_id", "pop", "status_code", "write_time"]
    assert_same(bag(got, cols), bag(exp, cols), which)


def test_owner_id_rules(spark):
    paths = [
        f"/a/o/slices/abc/{A}/{V}/x.ts",
        f"/a/o/slices/abc/{A.upper()}/{V}/x.ts",
        f"/a/o/slices/abc/{A}/{V}",
        f"/a/o/slices/abc/slices/{A}/{V}/x.ts",
        f"/a/o/x/{A}/{V}/slices/y",
        "/a/slices",
        None,
        "/edge/slices/static/static.vtt",
    ]
    df = spark.createDataFrame([(p,) for p in paths], "rewritten_path string")
    from edgelens.functions import paths as P

    got = [r[0] for r in df.select(P.owner_id(F.col("rewritten_path"))).collect()]
    assert got == [A, A.upper(), "", "", "", "", "", ""]


def test_validation_partitions_records(spark, sf):
    parsed = batch.parsed_messages(spark, sf)
    bad = records.record_validation(parsed)
    total = parsed.count()
    usable = records.drop_malformed(records.with_normalized(parsed)).count()
    assert bad.count() + usable == total
    reasons = {r["reason"] for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"unparsed", "no_status", "no_time"}


def test_flagship_parses_each_record_once(spark, sf):
    plan = batch.cdn_quality_frame(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(StructField(") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def _statuses(spark, value):
    rows = records.parse_records(_messages(spark, [value])).orderBy("record_index").collect()
    return [r.status_code for r in rows]


def _nested(levels):
    return '{"status_code": 201, "deep": ' + '{"x":' * levels + "1" + "}" * levels + "}"


# Made-up messages: deep nesting, text that is not JSON, and arrays cut off.
@pytest.mark.parametrize(
    ("value", "statuses"),
    [
        (_nested(40) + '{"status_code": 202}', [201, 202]),
        (json.dumps([_nested(40), '{"status_code": 202}']), [201, 202]),
        (json.dumps(['{"status_code": 200} junk', '{"status_code": 200}{"status_code": 200}']), [None, None]),
        ("{'status_code': 200}", [None]),
        ('[{"status_code": 200}, [1, 2], {"status_code": 203}, {"sta', [200, None, 203]),
        ('{"status_code": 200} {"open": {"status_code": 500}', [200]),
    ],
)
def test_records_are_strict_json_of_any_depth(spark, value, statuses):
    assert _statuses(spark, value) == statuses
