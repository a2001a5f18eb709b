"""Sources: envelope decoding, archived log files, topic fan-out."""

import datetime as dt
import json

import pytest

from edgelens.operators import records
from edgelens.schemas import MESSAGE_SCHEMA
from edgelens.sources.messages import decode_envelope, topic_messages

OWNER = "0123456789abcdef0123456789abcdef"
VIDEO = "00112233445566778899aabbccddeeff"


def _rec(ts, status=200):
    # Made-up access-log record.
    return {"status_code": status, "write_time": 0.3, "timestamp": ts, "pop": "mic",
            "rewritten_path": f"/1/o/slices/abc/{OWNER}/{VIDEO}/P0000000A.ts"}


def test_envelope_and_topic(spark):
    rows = [(b"k", b'{"a": 1}', "cdnlogs", 1, 5, dt.datetime(2021, 1, 1), 0),
            (None, None, "CDNLogs", 1, 6, dt.datetime(2021, 1, 1), 0)]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    env = decode_envelope(df)
    assert env.columns == ["key", "topic", "value", "timestamp"]
    assert dict(env.dtypes)["value"] == "string"
    assert topic_messages(df).count() == 1  # topic match is exact
