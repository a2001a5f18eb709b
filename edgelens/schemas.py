"""Declared schemas: the broker envelope and the 22-field CDN access record."""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 declared fields of a CDN access-log record, in declaration order,
# with their types. Undeclared keys in a record are ignored.
RECORD_FIELDS: list[tuple[str, T.DataType]] = [
    ("bytes_out", T.LongType()),
    ("client_ip", T.StringType()),
    ("client_ip_version", T.StringType()),
    ("client_port", T.LongType()),
    ("host", T.StringType()),
    ("referer", T.StringType()),
    ("user_agent", T.StringType()),
    ("bytes_in", T.LongType()),
    ("query", T.StringType()),
    ("path", T.StringType()),
    ("rewritten_path", T.StringType()),
    ("auth_user", T.StringType()),
    ("file_size", T.LongType()),
    ("method", T.StringType()),
    ("write_time", T.DoubleType()),
    ("cache_status", T.StringType()),
    ("server_ip", T.StringType()),
    ("server_port", T.LongType()),
    ("status_code", T.LongType()),
    ("timestamp", T.DoubleType()),
    ("custom_field", T.StringType()),
    ("pop", T.StringType()),
]

RECORD_COLUMNS = [name for name, _ in RECORD_FIELDS]

RECORD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RECORD_FIELDS])

# Broker record as a Kafka consumer delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# Normalized request (one row per parsed CDN record).
NORMALIZED_COLUMNS = ["exec_dt", "dt", "ts", "owner_id", "pop", "status_code", "write_time"]

# Per-minute delivery quality.
QUALITY_COLUMNS = [
    "window_start", "window_end", "owner_id", "pop", "exec_dt", "dt",
    "total", "http_error", "long_response_time",
]

# Player session events and folded sessions.
SESSION_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("sessionId", T.StringType(), True),
        T.StructField("eventType", T.StringType(), True),
        T.StructField("timestamp", T.StringType(), True),
    ]
)

SESSION_COLUMNS = [
    "session_id", "start", "close", "events", "end_reason",
    "duration_s", "duration_min", "close_dt",
]

CANONICAL_COLUMNS = [
    "cdn_type", "cdn_pop", "session_id", "video_id", "video_owner",
    "segment_id", "profile_id", "http_status_code", "http_latency", "timestamp",
]
