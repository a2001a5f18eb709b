"""Batch jobs: each takes a SparkSession and the folder holding the input
tables, and returns the job's result as a DataFrame.

Jobs that publish a table (quality by hour, quarantine, sessions, the current
owner directory) write it under ``output_root`` (default: a new folder under
``spark.checkpoint.dir``) and return what was written, read back with its
declared schema.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgelens import runtime
from edgelens.functions import labels
from edgelens.operators import canonical, compare, enrich, kpis, lookup_cache, monitor, quality, records, sessions
from edgelens.operators.joins import salted_join
from edgelens.schemas import QUALITY_COLUMNS, RECORD_COLUMNS, SESSION_COLUMNS
from edgelens.sources import sinks, versions
from edgelens.sources.replay import DEFAULT_REPLAY_TIME, replay_lines
from edgelens.sources.schema_files import CLIENT_DETAILS, load_schema
from edgelens.sources.tables import Tables

QUALITY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("owner_id", T.StringType()),
    T.StructField("pop", T.StringType()),
    T.StructField("dt", T.StringType()),
    T.StructField("total", T.LongType()),
    T.StructField("http_error", T.LongType()),
    T.StructField("long_response_time", T.LongType()),
    T.StructField("exec_dt", T.StringType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("record_index", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("exec_dt", T.StringType()),
])

SESSION_SCHEMA = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("start", T.TimestampType()),
    T.StructField("close", T.TimestampType()),
    T.StructField("events", T.LongType()),
    T.StructField("end_reason", T.StringType()),
    T.StructField("duration_s", T.LongType()),
    T.StructField("duration_min", T.LongType()),
    T.StructField("close_dt", T.StringType()),
])


def _setup(spark: SparkSession, data_dir: str) -> Tables:
    runtime.use_utc(spark)
    return Tables(spark, data_dir)


def _out(spark: SparkSession, output_root: str | None, name: str) -> str:
    root = output_root.rstrip("/") if output_root else runtime.fresh_dir(spark, "edgelens")
    return f"{root}/{name}"


# --- records and the flagship ------------------------------------------------

def parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.parse_records(_setup(spark, data_dir).messages())


def cdn_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.cdn_records(parsed_messages(spark, data_dir))


def cdn_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.cdn_normalized(parsed_messages(spark, data_dir))


def records_by_schema(spark: SparkSession, data_dir: str, schema_file: str = CLIENT_DETAILS) -> DataFrame:
    """CDN records read with the fields of ``schema_file`` instead of the 22 declared ones."""
    return records.records_by_schema(_setup(spark, data_dir).messages(), load_schema(spark, schema_file))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which record fields appeared, went missing or changed their type, hour by hour."""
    return records.schema_drift(_setup(spark, data_dir).messages())


def quality_from_messages(messages: DataFrame, **params) -> DataFrame:
    """Flagship plan: unpack and parse, normalize, drop malformed, aggregate."""
    parsed = records.parse_records(messages, fields=records.QUALITY_FIELDS)
    usable = records.drop_malformed(records.with_normalized(parsed))
    return quality.quality_aggregate(usable, **params)


def cdn_quality_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship result, not written (for composition and inspection)."""
    return quality_from_messages(_setup(spark, data_dir).messages())


def cdn_quality(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Per-minute quality by owner and POP, written as Parquet by exec_dt."""
    path = _out(spark, output_root, "cdn_quality")
    sinks.write_partitioned(cdn_quality_frame(spark, data_dir), path, ["exec_dt"], cluster_by=["window_start"])
    return sinks.read_partitioned(spark, path, QUALITY_SCHEMA, QUALITY_COLUMNS)


def cdn_quality_hour_rewrite(
    spark: SparkSession, data_dir: str, hour: str, table_path: str
) -> DataFrame:
    """Recompute exec_dt ``hour`` over the whole input and replace only that
    partition of the table at ``table_path`` (an hour with no rows leaves the
    partition empty). Other partitions are untouched; rerunning gives the
    same table."""
    if not hour.isdigit() or len(hour) != 10:
        raise ValueError(f"hour must be a yyyyMMddHH label, got {hour!r}")
    fresh = cdn_quality_frame(spark, data_dir).where(F.col("exec_dt") == F.lit(hour))
    sinks.replace_partition(spark, fresh, table_path, QUALITY_SCHEMA, "exec_dt", hour)
    return sinks.read_partitioned(spark, table_path, QUALITY_SCHEMA, QUALITY_COLUMNS).where(
        F.col("exec_dt") == F.lit(hour)
    )


def cdn_log_backfill(
    spark: SparkSession,
    data_dir: str,
    replay_time: dt.datetime = DEFAULT_REPLAY_TIME,
    output_root: str | None = None,
) -> DataFrame:
    """Quality from archived edge log lines replayed as cdnlogs messages."""
    t = _setup(spark, data_dir)
    frame = quality_from_messages(replay_lines(t.log_lines(), replay_time))
    path = _out(spark, output_root, "cdn_quality_backfill")
    sinks.write_partitioned(frame, path, ["exec_dt"], cluster_by=["window_start"])
    return sinks.read_partitioned(spark, path, QUALITY_SCHEMA, QUALITY_COLUMNS)


def cdn_record_validation(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Quarantine table of records the quality job cannot use."""
    bad = records.record_validation(parsed_messages(spark, data_dir))
    path = _out(spark, output_root, "cdn_quarantine")
    sinks.write_partitioned(bad, path, ["exec_dt"])
    return sinks.read_partitioned(
        spark, path, QUARANTINE_SCHEMA, ["topic", "partition", "offset", "record_index", "exec_dt", "reason"]
    )


def quality_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.hourly_rollup(cdn_quality_frame(spark, data_dir))


def quality_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_incidents(cdn_quality_frame(spark, data_dir))


def pop_error_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.pop_error_ranking(cdn_quality_frame(spark, data_dir))


def _usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.drop_malformed(records.with_normalized(parsed_messages(spark, data_dir)))


def _timed(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.with_normalized(parsed_messages(spark, data_dir)).where(F.col("ts").isNotNull())


def status_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.status_class_counts(_usable(spark, data_dir))


def bytes_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.bytes_delivered(_timed(spark, data_dir))


def cache_hit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.cache_hit_ratio(_timed(spark, data_dir))


def response_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.response_time_percentiles(_usable(spark, data_dir))


def late_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.late_record_report(records.with_normalized(parsed_messages(spark, data_dir)))


# --- broker bookkeeping ------------------------------------------------------

def consumed_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.consumed_offsets(_setup(spark, data_dir).messages())


def message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.message_dedup(_setup(spark, data_dir).messages())


# --- reconciliation ----------------------------------------------------------

def _streamed_and_archived(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    t = _setup(spark, data_dir)
    left = records.parse_records(t.messages()).select(*RECORD_COLUMNS)
    right = records.parse_records(replay_lines(t.log_lines())).select(*RECORD_COLUMNS)
    return left, right


def table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    left, right = _streamed_and_archived(spark, data_dir)
    return compare.table_diff(left, right)


def table_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    left, right = _streamed_and_archived(spark, data_dir)
    return compare.table_equals(left, right)


def cdn_quality_reconciled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality table with the requests that only the archived log files kept."""
    t = _setup(spark, data_dir)
    sources = (t.messages(), replay_lines(t.log_lines()))
    return quality.reconciled_quality(*(records.with_normalized(records.parse_records(s)) for s in sources))


# --- joins and enrichment -------------------------------------------------------

def _normalized_with_directory(spark: SparkSession, data_dir: str):
    t = _setup(spark, data_dir)
    left = records.cdn_normalized(records.parse_records(t.messages()))
    build = t.owner_directory().select("owner_id", "owner_name", "plan", "country", "updated_at")
    return left, build


def salted_owner_join(spark: SparkSession, data_dir: str, how: str, salt: int = 3) -> DataFrame:
    left, build = _normalized_with_directory(spark, data_dir)
    return salted_join(left, build, ["owner_id"], how, salt)


def salted_join_inner(spark: SparkSession, data_dir: str, salt: int = 3) -> DataFrame:
    return salted_owner_join(spark, data_dir, "inner", salt)


def salted_join_left(spark: SparkSession, data_dir: str, salt: int = 3) -> DataFrame:
    return salted_owner_join(spark, data_dir, "left", salt)


def salted_join_semi(spark: SparkSession, data_dir: str, salt: int = 3) -> DataFrame:
    return salted_owner_join(spark, data_dir, "left_semi", salt)


def salted_join_anti(spark: SparkSession, data_dir: str, salt: int = 3) -> DataFrame:
    return salted_owner_join(spark, data_dir, "left_anti", salt)


def salted_join_theta(spark: SparkSession, data_dir: str, salt: int = 3) -> DataFrame:
    from edgelens.operators.ranges import ipv4_containment_join

    t = _setup(spark, data_dir)
    left = records.cdn_records(records.parse_records(t.messages())).select(
        "partition", "offset", "record_index", "client_ip"
    )
    return ipv4_containment_join(left, t.ip_ranges(), "client_ip", salt)


def owner_directory_current(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Upsert the directory's change rows into the current table and publish it.

    The published table under ``output_root`` is merged with the changes into its
    next version, so repeated runs add what is new and change nothing else.
    """
    t = _setup(spark, data_dir)
    path = _out(spark, output_root, "owner_directory_current")
    changes = t.owner_directory()
    versions.publish(enrich.upsert_directory(versions.read_latest(spark, path, changes.schema), changes), path)
    return versions.read_latest(spark, path, changes.schema)


def owner_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _setup(spark, data_dir)
    normalized = records.cdn_normalized(records.parse_records(t.messages()))
    return enrich.owner_lookup(normalized, enrich.directory_current(t.owner_directory()))


def geo_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _setup(spark, data_dir)
    recs = records.cdn_records(records.parse_records(t.messages())).select(
        "partition", "offset", "record_index", "client_ip"
    )
    return enrich.geo_enrich(recs, t.ip_ranges())


def device_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _setup(spark, data_dir)
    recs = records.cdn_records(records.parse_records(t.messages())).select(
        "partition", "offset", "record_index", "user_agent"
    )
    return enrich.device_enrich(recs, t.device_rules())


def errors_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _setup(spark, data_dir)
    usable = records.drop_malformed(records.with_normalized(records.parse_records(t.messages()))).select(
        "client_ip", "ts", "status_code"
    )
    placed = enrich.geo_enrich(usable, t.ip_ranges())
    return quality_by_region(placed)


def quality_by_region(placed: DataFrame, window: str = "1 minute") -> DataFrame:
    agg = placed.groupBy(F.window("ts", window).alias("w"), "country_code", "region").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("status_code") > 299).alias("http_error")
    )
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "country_code", "region", "total", "http_error",
    )


def lookup_cache_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _setup(spark, data_dir)
    msgs = lookup_cache.last_hour(t.messages().where(F.col("topic") == "cdnlogs"))
    normalized = records.with_normalized(records.parse_records(msgs, topic=None, fields=["rewritten_path", "timestamp"]))
    return lookup_cache.lookup_cache(msgs, normalized, enrich.directory_current(t.owner_directory()))


def region_lookup_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cache between client addresses and their regions: each address is located once."""
    t = _setup(spark, data_dir)
    msgs = lookup_cache.last_hour(t.messages().where(F.col("topic") == "cdnlogs"))
    parsed = records.parse_records(msgs, topic=None, fields=["client_ip"]).where("client_ip is not null")
    requests = parsed.select(labels.floor_minute(F.col("broker_ts")).alias("minute"), F.col("client_ip").alias("key"))
    return lookup_cache.cache_after(msgs, requests, lookup_cache.region_source(t.ip_ranges()))


def lookup_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _setup(spark, data_dir)
    msgs = t.messages().where(F.col("topic") == "cdnlogs")
    normalized = records.with_normalized(records.parse_records(msgs, topic=None))
    return lookup_cache.lookup_stats(msgs, normalized, enrich.directory_current(t.owner_directory()))


# --- canonical log ---------------------------------------------------------------

def canonical_log(spark: SparkSession, data_dir: str, cdn_type: str = "cdn_a") -> DataFrame:
    return canonical.canonical_log(cdn_records(spark, data_dir), cdn_type)


def multi_cdn_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _setup(spark, data_dir)
    a = canonical.canonical_log(records.cdn_records(records.parse_records(t.messages())), "cdn_a")
    b = canonical.alt_cdn_canonical(t.alt_cdn_logs(), "cdn_b")
    return canonical.multi_cdn_normalize([a, b])


def multi_cdn_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return canonical.multi_cdn_quality(multi_cdn_normalize(spark, data_dir))


def cdn_choice_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _setup(spark, data_dir)
    a = records.parse_records(t.messages())
    b = t.alt_cdn_logs()
    with_address = [
        canonical.canonical_log(a, "cdn_a", ["client_ip"]),
        canonical.alt_cdn_canonical(b.withColumnRenamed("client_addr", "client_ip"), "cdn_b", ["client_ip"]),
    ]
    return canonical.cdn_choice_by_country(with_address[0].unionByName(with_address[1]), t.ip_ranges())


# --- audience KPIs -----------------------------------------------------------------

def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.playback_logs(parsed_messages(spark, data_dir))


def _attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.play_attempts(_logs(spark, data_dir))


def _summary(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    return kpis.play_summary(kpis.play_segments(_logs(spark, data_dir)), n)


def views(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.views(kpis.plays(_attempts(spark, data_dir)))


def views_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.views_per_minute(kpis.plays(_attempts(spark, data_dir)))


def views_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.views_by_owner(kpis.plays(_attempts(spark, data_dir)))


def failed_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.failed_starts(_attempts(spark, data_dir))


def unique_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.unique_views(_logs(spark, data_dir))


def unique_views_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.unique_views_approx(_logs(spark, data_dir))


def viewers_per_minute_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.viewers_per_minute_approx(_logs(spark, data_dir))


def geo_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _setup(spark, data_dir)
    return kpis.geo_popularity(kpis.plays(_attempts(spark, data_dir)), t.ip_ranges())


def device_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _setup(spark, data_dir)
    return kpis.device_breakdown(kpis.plays(_attempts(spark, data_dir)), t.device_rules())


def startup_time(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    return kpis.startup_time(_summary(spark, data_dir, n))


def startup_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.startup_time_percentiles(_summary(spark, data_dir))


def watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.watch_time(_summary(spark, data_dir))


def buffering(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.buffering(_summary(spark, data_dir))


def rebuffering_by_pop(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.rebuffering_by_pop(_summary(spark, data_dir))


def audience_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.audience_retention(_logs(spark, data_dir))


def video_kpi_report(spark: SparkSession, data_dir: str, pattern: str = "yyyyMMddHH") -> DataFrame:
    return kpis.video_kpi_report(_logs(spark, data_dir), pattern)


def audience_reach(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Reach per content owner from stored hourly summaries, which are published first."""
    path = _out(spark, output_root, "audience_summaries")
    summaries = kpis.audience_summaries(_logs(spark, data_dir))
    summaries.write.parquet(path)
    return kpis.audience_reach(spark.read.schema(summaries.schema).parquet(path))


def top_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.top_videos(kpis.views_per_minute(kpis.plays(_attempts(spark, data_dir))))


# --- sessions --------------------------------------------------------------------

def session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_events(_setup(spark, data_dir).messages())


def sessionize_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.sessionize(session_events(spark, data_dir))


def sessionize(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Batch sessions, written as Parquet partitioned by close_dt."""
    path = _out(spark, output_root, "sessions")
    sinks.write_partitioned(sessionize_frame(spark, data_dir), path, ["close_dt"], cluster_by=["close"])
    return sinks.read_partitioned(spark, path, SESSION_SCHEMA, SESSION_COLUMNS)


def gap_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    return sessions.gap_sessions(session_events(spark, data_dir), gap_minutes)


def session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_duration(sessionize_frame(spark, data_dir))


def concurrent_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.concurrent_viewers(sessionize_frame(spark, data_dir))



def owner_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality per content owner over the whole input, with the owner's name."""
    t = _setup(spark, data_dir)
    q = quality_from_messages(t.messages())
    per_owner = q.groupBy("owner_id").agg(
        F.sum("total").cast("bigint").alias("total"),
        F.sum("http_error").cast("bigint").alias("http_error"),
        F.sum("long_response_time").cast("bigint").alias("long_response_time"),
        F.count_distinct("pop").alias("pops"),
        F.count_distinct("window_start").alias("minutes"),
    )
    named = enrich.owner_lookup(per_owner, enrich.directory_current(t.owner_directory()))
    return named.select("owner_id", "owner_name", "total", "http_error", "long_response_time", "pops", "minutes")


def profile_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, bytes and request share per hour, owner and rendition."""
    return kpis.profile_mix(_logs(spark, data_dir))


def session_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """CDN requests, errors, slow responses and bytes per player session."""
    t = _setup(spark, data_dir)
    detailed = sessions.sessionize(sessions.session_events(t.messages()), with_first_event=True)
    logs = kpis.playback_logs(records.parse_records(t.messages()))
    return sessions.session_quality(detailed, logs)
