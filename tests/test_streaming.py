"""Streaming jobs on small made-up message files, one file per trigger."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
from edgelens.streaming import  state_store

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 6, 14, 0, 0, tzinfo=UTC)
OWNER = "0123456789abcdef0123456789abcdef"
VIDEO = "00112233445566778899aabbccddeeff"


def _cdn(ts_s, status=200, wt=0.01):
    # Made-up access-log record.
    return {"status_code": status, "write_time": wt, "timestamp": ts_s, "pop": "dce",
            "rewritten_path": f"/1/o/slices/abc/{OWNER}/{VIDEO}/P0000000A.ts"}


ARROW_SCHEMA = pa.schema([
    ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
    ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
])


def _write_batches(spark, folder, batches, topic="cdnlogs", broker_minutes=None):
    """Each batch becomes one Parquet file; modification times follow batch order."""
    offset = 0
    for i, values in enumerate(batches):
        rows = []
        minute = broker_minutes[i] if broker_minutes else 30
        for v in values:
            rows.append({"key": None, "value": v.encode(), "topic": topic, "partition": 0, "offset": offset,
                         "timestamp": T0 + dt.timedelta(minutes=minute, seconds=7), "timestampType": 0})
            offset += 1
        path = os.path.join(folder, f"batch-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=ARROW_SCHEMA), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


def _ts(minutes, seconds=0):
    return (T0 + dt.timedelta(minutes=minutes, seconds=seconds)).timestamp()


def _event(sid, kind, minutes, seconds=0):
    # Made-up player event.
    ts = (T0 + dt.timedelta(minutes=minutes, seconds=seconds)).isoformat().replace("+00:00", "Z")
    return json.dumps({"sessionId": sid, "eventType": kind, "timestamp": ts})


def test_files_on_a_local_disk_are_put_in_place_by_a_plain_rename(spark, tmp_path):
    before = spark.conf.get(state_store.WRITER, None)
    with state_store.rocksdb_state(spark, f"{tmp_path}/out", f"file://{tmp_path}/checkpoint"):
        assert spark.conf.get(state_store.WRITER) == state_store.PLAIN_RENAME
    assert spark.conf.get(state_store.WRITER, None) == before
    # One folder elsewhere is enough to keep Spark's own way.
    with state_store.rocksdb_state(spark, f"{tmp_path}/out", "hdfs://elsewhere/checkpoint"):
        assert spark.conf.get(state_store.WRITER, None) == before
