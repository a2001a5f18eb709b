"""Landed input tables: broker messages, archived edge logs, a second CDN's
export, and the lookup tables (owner directory, IP networks, device rules).

Each reader applies a fixed schema, so nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from edgelens.schemas import MESSAGE_SCHEMA

LOG_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("line", T.StringType()),
])

ALT_CDN_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("req_time_ms", T.LongType()),
    T.StructField("edge_code", T.StringType()),
    T.StructField("client_addr", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("latency_ms", T.DoubleType()),
    T.StructField("uri", T.StringType()),
    T.StructField("query_string", T.StringType()),
    T.StructField("ua", T.StringType()),
    T.StructField("bytes_sent", T.LongType()),
    T.StructField("cache_result", T.StringType()),
])

OWNER_DIRECTORY_SCHEMA = T.StructType([
    T.StructField("owner_id", T.StringType()),
    T.StructField("owner_name", T.StringType()),
    T.StructField("plan", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

IP_RANGES_SCHEMA = T.StructType([
    T.StructField("range_id", T.LongType()),
    T.StructField("network", T.StringType()),
    T.StructField("ip_version", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("city", T.StringType()),
])

DEVICE_RULES_SCHEMA = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("pattern", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("browser", T.StringType()),
    T.StructField("player", T.StringType()),
])

_SCHEMAS = {
    "log_messages": MESSAGE_SCHEMA,
    "log_lines": LOG_LINES_SCHEMA,
    "alt_cdn_logs": ALT_CDN_SCHEMA,
    "owner_directory": OWNER_DIRECTORY_SCHEMA,
    "ip_ranges": IP_RANGES_SCHEMA,
    "device_rules": DEVICE_RULES_SCHEMA,
}


class Tables:
    """Reads ``<root>/<name>.parquet`` with the declared schema."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(_SCHEMAS[name]).parquet(f"{self.root}/{name}.parquet")

    def messages(self) -> DataFrame:
        return self.read("log_messages")

    def log_lines(self) -> DataFrame:
        return self.read("log_lines")

    def alt_cdn_logs(self) -> DataFrame:
        return self.read("alt_cdn_logs")

    def owner_directory(self) -> DataFrame:
        return self.read("owner_directory")

    def ip_ranges(self) -> DataFrame:
        return self.read("ip_ranges")

    def device_rules(self) -> DataFrame:
        return self.read("device_rules")
