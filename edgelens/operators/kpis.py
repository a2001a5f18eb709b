"""Audience KPIs from CDN requests: views, viewers, start-up time, buffering.

Definitions:

* A request *qualifies* when it has a playback session id (the ``pbs`` query
  parameter), a video id, a media segment in its path, a 2xx status and a
  valid time.
* A *play* is a (session_id, video_id) pair with at least one qualifying
  request; an *attempt* is such a pair with any request of valid time.
* A segment *arrives* at the earliest ``floor((timestamp + write_time) x 1000)``
  over its qualifying requests (null write_time counts as 0).

Per-play facts come from one aggregation keyed by (session_id, video_id), so
a hot video is spread over its sessions; every later KPI aggregates that
much smaller table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgelens.functions import labels, paths
from edgelens.operators import enrich

SEGMENT_SECONDS = 4
HLL_RSD = 0.01
PERCENTILE_ACCURACY = 10_000
SKETCH_LOG_SIZE = 13  # 8,192 registers: a standard error of about one percent


def playback_logs(parsed: DataFrame) -> DataFrame:
    """Parsed records plus ts, owner, video, segment, session and flags."""
    path = F.col("rewritten_path")
    logs = parsed.select(
        "*",
        labels.event_time(F.col("timestamp")).alias("ts"),
        paths.owner_id(path).alias("owner_id"),
        paths.video_id(path).alias("video_id"),
        paths.segment_id(path).alias("segment_id"),
        paths.session_id(F.col("query")).alias("session_id"),
    )
    attempt = F.col("session_id").isNotNull() & (F.col("video_id") != "") & F.col("ts").isNotNull()
    qualifies = (
        attempt
        & F.col("segment_id").isNotNull()
        & F.col("status_code").between(200, 299)
    )
    return logs.select(
        "*",
        F.coalesce(attempt, F.lit(False)).alias("is_attempt"),
        F.coalesce(qualifies, F.lit(False)).alias("qualifies"),
        F.conv(F.col("segment_id"), 16, 10).cast("bigint").alias("seg_no"),
        labels.epoch_millis(F.col("timestamp")).cast("bigint").alias("req_ms"),
        F.floor((F.col("timestamp") + F.coalesce(F.col("write_time"), F.lit(0.0))) * 1000).cast("bigint").alias("arrival_ms"),
    )


NOT_A_SEGMENT = -1


def play_segments(logs: DataFrame) -> DataFrame:
    """One row per (session_id, video_id, seg_key) over attempt records.

    seg_key is the segment number of a qualifying request, or -1 for any other
    request of the pair. This single aggregation carries everything the play
    and segment KPIs need, so the messages are parsed once even when a job
    needs both per-play facts and per-segment arrivals.
    """
    q = F.col("qualifies")
    order = ["ts", "partition", "offset", "record_index"]
    return logs.where(F.col("is_attempt")).groupBy(
        "session_id", "video_id", F.when(q, F.col("seg_no")).otherwise(F.lit(NOT_A_SEGMENT)).alias("seg_key")
    ).agg(
        F.min("req_ms").alias("min_req_ms"),
        F.min(F.when(q, F.col("arrival_ms"))).alias("arrival_ms"),
        F.min(F.struct(*order, "owner_id")).alias("first_any"),
        F.min(F.when(q, F.struct(*order, "owner_id", "pop", "client_ip", "user_agent"))).alias("first_q"),
    )


def play_attempts(logs: DataFrame) -> DataFrame:
    """One row per attempt with its play facts, in one aggregation.

    Columns: session_id, video_id, is_play, start (ts of the earliest
    qualifying request), first_request_ms (any request), the earliest
    record's owner_id and ts, and the earliest qualifying request's owner_id,
    pop, client_ip and user_agent (ties broken by source position).
    """
    q = F.col("qualifies")
    order = ["ts", "partition", "offset", "record_index"]
    agg = logs.where(F.col("is_attempt")).groupBy("session_id", "video_id").agg(
        F.max(q).alias("is_play"),
        F.min("req_ms").alias("first_request_ms"),
        F.min(F.struct(*order, "owner_id")).alias("_any"),
        F.min(F.when(q, F.struct(*order, "owner_id", "pop", "client_ip", "user_agent"))).alias("_q"),
    )
    return _attempt_columns(agg)


def _attempt_columns(agg: DataFrame, *extra: str) -> DataFrame:
    return agg.select(
        "session_id", "video_id", "is_play",
        F.col("_q.ts").alias("start"),
        "first_request_ms",
        F.col("_any.owner_id").alias("attempt_owner_id"),
        F.col("_any.ts").alias("attempt_ts"),
        F.col("_q.owner_id").alias("owner_id"),
        F.col("_q.pop").alias("pop"),
        F.col("_q.client_ip").alias("client_ip"),
        F.col("_q.user_agent").alias("user_agent"),
        *extra,
    )


def play_summary(segments: DataFrame, n: int = 1, segment_seconds: int = SEGMENT_SECONDS) -> DataFrame:
    """Per play, in one pass over :func:`play_segments`: the attempt facts
    plus segments, start-up time (n-th smallest segment's arrival minus the
    first request) and buffering (stall_ms, stall_count).

    Buffering: in segment order, lag_i = (a_i - a_0) - (s_i - s_0) x segment
    length; stall_ms is the largest lag and stall_count the number of lags
    after the first that exceed every earlier one.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    is_seg = F.col("seg_key") != NOT_A_SEGMENT
    w = Window.partitionBy("session_id", "video_id").orderBy("seg_key")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    a0 = F.first(F.when(is_seg, F.col("arrival_ms")), ignorenulls=True).over(running)
    s0 = F.first(F.when(is_seg, F.col("seg_key")), ignorenulls=True).over(running)
    lag = F.when(is_seg, (F.col("arrival_ms") - a0) - (F.col("seg_key") - s0) * (segment_seconds * 1000))
    marked = (
        segments.withColumn("_rank", F.sum(is_seg.cast("int")).over(running))
        .withColumn("_lag", lag)
        .withColumn("_new_high", F.coalesce(F.col("_lag") > F.max("_lag").over(before), F.lit(False)))
    )
    agg = marked.groupBy("session_id", "video_id").agg(
        F.max(is_seg).alias("is_play"),
        F.min("min_req_ms").alias("first_request_ms"),
        F.min("first_any").alias("_any"),
        F.min("first_q").alias("_q"),
        F.count_if(is_seg).alias("segments"),
        F.max(F.when(is_seg & (F.col("_rank") == n), F.col("arrival_ms"))).alias("_nth_arrival"),
        F.max("_lag").cast("bigint").alias("stall_ms"),
        F.count_if(F.col("_new_high")).alias("stall_count"),
    )
    return _attempt_columns(
        agg.withColumn("startup_ms", F.col("_nth_arrival") - F.col("first_request_ms")),
        "segments", "startup_ms", "stall_ms", "stall_count",
    ).where(F.col("is_play"))


def plays(attempts: DataFrame) -> DataFrame:
    return attempts.where(F.col("is_play"))


def views(play_rows: DataFrame) -> DataFrame:
    return play_rows.groupBy("video_id").agg(F.count(F.lit(1)).alias("views"))


def views_per_minute(play_rows: DataFrame) -> DataFrame:
    return play_rows.groupBy(labels.floor_minute(F.col("start")).alias("window_start"), "video_id").agg(
        F.count(F.lit(1)).alias("views")
    )


def views_by_owner(play_rows: DataFrame) -> DataFrame:
    return play_rows.groupBy(labels.floor_hour(F.col("start")).alias("hour"), "owner_id").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("video_id").alias("videos")
    )


def failed_starts(attempts: DataFrame) -> DataFrame:
    agg = attempts.groupBy(
        labels.floor_hour(F.col("attempt_ts")).alias("hour"), F.col("attempt_owner_id").alias("owner_id")
    ).agg(F.count(F.lit(1)).alias("attempts"), F.count_if(~F.col("is_play")).alias("failed"))
    return agg.withColumn("failure_ratio", F.col("failed") / F.col("attempts"))


def _viewer_rows(logs: DataFrame) -> DataFrame:
    return logs.where(F.col("qualifies") & F.col("client_ip").isNotNull() & F.col("user_agent").isNotNull())


def unique_views(logs: DataFrame) -> DataFrame:
    """Exact distinct (client_ip, user_agent) viewers per video."""
    return _viewer_rows(logs).groupBy("video_id").agg(
        F.count_distinct("client_ip", "user_agent").alias("unique_viewers")
    )


def unique_views_approx(logs: DataFrame, rsd: float = HLL_RSD) -> DataFrame:
    """HyperLogLog++ estimate of viewers per video: mergeable, order- and
    repeat-insensitive, no shuffle of the raw viewer pairs."""
    return _viewer_rows(logs).groupBy("video_id").agg(
        F.approx_count_distinct(F.struct("client_ip", "user_agent"), rsd).alias("unique_viewers")
    )


def viewers_per_minute_approx(logs: DataFrame, rsd: float = HLL_RSD) -> DataFrame:
    return _viewer_rows(logs).groupBy(labels.floor_minute(F.col("ts")).alias("minute")).agg(
        F.approx_count_distinct(F.struct("client_ip", "user_agent"), rsd).alias("viewers")
    )


def geo_popularity(play_rows: DataFrame, ranges: DataFrame) -> DataFrame:
    placed = enrich.geo_enrich(play_rows, ranges, "client_ip")
    return placed.groupBy("video_id", "country_code", "region", "city").agg(F.count(F.lit(1)).alias("views"))


def device_breakdown(play_rows: DataFrame, rules: DataFrame) -> DataFrame:
    typed = enrich.device_enrich(play_rows, rules, "user_agent")
    return typed.groupBy("os", "browser", "player").agg(F.count(F.lit(1)).alias("views"))


def startup_time(summary: DataFrame) -> DataFrame:
    return summary.select("session_id", "video_id", "segments", "first_request_ms", "startup_ms")


def buffering(summary: DataFrame) -> DataFrame:
    return summary.select("session_id", "video_id", "segments", "stall_ms", "stall_count")


def watch_time(summary: DataFrame, segment_seconds: int = SEGMENT_SECONDS) -> DataFrame:
    agg = summary.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("plays"), F.sum("segments").cast("bigint").alias("segments")
    )
    return agg.withColumn("watch_seconds", (F.col("segments") * segment_seconds).cast("bigint"))


def _play_hour(ms_col: str = "first_request_ms"):
    return labels.floor_hour(F.timestamp_millis(F.col(ms_col)))


def startup_time_percentiles(summary: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    rows = summary.where(F.col("startup_ms").isNotNull())
    agg = rows.groupBy(_play_hour().alias("hour"), "pop").agg(
        F.count(F.lit(1)).alias("plays"),
        F.percentile_approx("startup_ms", [0.5, 0.9], accuracy).alias("_p"),
    )
    return agg.select("hour", "pop", "plays", F.col("_p")[0].alias("p50_ms"), F.col("_p")[1].alias("p90_ms"))


def rebuffering_by_pop(summary: DataFrame) -> DataFrame:
    agg = summary.groupBy(_play_hour().alias("hour"), "pop").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("stall_count") > 0).alias("stalled_plays"),
        F.avg("stall_ms").alias("avg_stall_ms"),
    )
    return agg.select("hour", "pop", "plays", "stalled_plays",
                      (F.col("stalled_plays") / F.col("plays")).alias("stall_ratio"), "avg_stall_ms")


def top_videos(per_minute: DataFrame, top: int = 10) -> DataFrame:
    hourly = per_minute.groupBy(labels.floor_hour(F.col("window_start")).alias("hour"), "video_id").agg(
        F.sum("views").cast("bigint").alias("views")
    )
    w = Window.partitionBy("hour").orderBy(F.col("views").desc(), F.col("video_id").asc())
    return (
        hourly.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("hour", F.col("rank").cast("int").alias("rank"), "video_id", "views")
    )


def audience_retention(logs: DataFrame, segment_seconds: int = SEGMENT_SECONDS) -> DataFrame:
    """Per video and minute of media: the plays that received some of it, and their share of all the video's plays."""
    minute = F.floor(F.col("seg_no") * segment_seconds / 60)
    received = logs.where("qualifies").select("session_id", "video_id", minute.alias("media_minute")).distinct()
    # A play counts as a view in its first minute, so the views come from the same rows.
    first = F.col("media_minute") == F.min("media_minute").over(Window.partitionBy("session_id", "video_id"))
    minutes = (
        received.withColumn("first", first)
        .groupBy("video_id", "media_minute")
        .agg(F.count(F.lit(1)).alias("plays"), F.count_if("first").alias("begun"))
    )
    share = F.col("plays") / F.sum("begun").over(Window.partitionBy("video_id"))
    return minutes.select("video_id", "media_minute", "plays", share.alias("share"))


def video_kpi_report(logs: DataFrame, pattern: str = labels.HOUR_LABEL) -> DataFrame:
    """Views, viewers, watch time, start-up time and buffering per video and period.

    ``pattern`` writes the period of a play's start; all measures of a play go there.
    """
    period = labels.time_label(F.col("start"), pattern).alias("period")
    measured = (
        play_summary(play_segments(logs))
        .groupBy(period, "video_id")
        .agg(
            F.count(F.lit(1)).alias("views"),
            (F.sum("segments") * SEGMENT_SECONDS).cast("bigint").alias("watch_seconds"),
            F.avg("startup_ms").alias("avg_startup_ms"),
            F.count_if(F.col("stall_count") > 0).alias("stalled_plays"),
            F.avg("stall_ms").alias("avg_stall_ms"),
        )
    )
    # A play's requests may come from several addresses, and those without one still set its start.
    seen = logs.where("qualifies").groupBy("session_id", "video_id", "client_ip", "user_agent").agg(F.min("ts").alias("first"))
    start = F.min("first").over(Window.partitionBy("session_id", "video_id"))
    viewers = (
        seen.withColumn("start", start)
        .where("client_ip is not null and user_agent is not null")
        .groupBy(period, "video_id")
        .agg(F.count_distinct("client_ip", "user_agent").alias("unique_viewers"))
    )
    return measured.join(viewers, ["period", "video_id"], "left").select(
        "period", "video_id", "views", F.coalesce("unique_viewers", F.lit(0).cast("bigint")).alias("unique_viewers"),
        "watch_seconds", "avg_startup_ms", "stalled_plays", "avg_stall_ms",
    )


def audience_summaries(logs: DataFrame) -> DataFrame:
    """One mergeable sketch of the viewers per hour and content owner; it holds no viewer itself."""
    viewer = F.concat_ws("\n", "client_ip", "user_agent")
    return _viewer_rows(logs).groupBy(labels.floor_hour(F.col("ts")).alias("hour"), "owner_id").agg(
        F.hll_sketch_agg(viewer, SKETCH_LOG_SIZE).alias("audience")
    )


def audience_reach(summaries: DataFrame) -> DataFrame:
    """Estimated viewers of each hour, and of the day up to its end, from :func:`audience_summaries` alone."""
    day = F.date_trunc("day", "hour")
    earlier = summaries.select(day.alias("day"), "owner_id", F.col("hour").alias("earlier"), "audience")
    return (
        summaries.select(day.alias("day"), "owner_id", "hour")
        .join(earlier, ["day", "owner_id"])
        .where("earlier <= hour")
        .groupBy("hour", "owner_id")
        .agg(
            F.max(F.when(F.col("earlier") == F.col("hour"), F.hll_sketch_estimate("audience"))).alias("viewers"),
            F.hll_sketch_estimate(F.hll_union_agg("audience")).alias("reach"),
        )
    )


# --- the same definitions stated in SQL (DuckDB dialect), as an independent check ---

def _logs_sql() -> str:
    from edgelens.functions import paths as P
    from edgelens.operators.records import CDN_NORMALIZED_BASE_SQL

    slices = "regexp_extract(rewritten_path, '(?s)/slices(.*?)(?:/slices|$)', 1)"
    return f"""
SELECT *,
       session_id IS NOT NULL AND video_id <> '' AND ts IS NOT NULL AS is_attempt,
       session_id IS NOT NULL AND video_id <> '' AND ts IS NOT NULL AND segment_id IS NOT NULL
         AND status_code BETWEEN 200 AND 299 AS qualifies,
       CAST('0x' || segment_id AS BIGINT) AS seg_no,
       CAST(floor("timestamp" * 1000) AS BIGINT) AS req_ms,
       CAST(floor(("timestamp" + coalesce(write_time, 0.0)) * 1000) AS BIGINT) AS arrival_ms
FROM (
  SELECT *,
         coalesce(regexp_extract({slices}, '{P.ID_PAIR}', 2), '') AS video_id,
         CASE WHEN regexp_matches(rewritten_path, '{P.MEDIA_FILE}')
              THEN regexp_extract(rewritten_path, '{P.MEDIA_FILE}', 2) END AS segment_id,
         nullif(regexp_extract(query, '(?:^|&)pbs=([^&]*)', 1), '') AS session_id
  FROM ({CDN_NORMALIZED_BASE_SQL})
)
"""


PLAYBACK_LOGS_SQL = _logs_sql()

# One row per attempt: play flag, start, first request, and the earliest
# (qualifying) request's attributes by (ts, partition, offset, record_index).
_FIRST = 'struct_pack(a := ts, b := "partition", c := "offset", d := record_index)'

# arg_min skips NULL values, so each value is wrapped in a struct and unwrapped.
ATTEMPTS_SQL = f"""
SELECT session_id, video_id, is_play, start, first_request_ms, attempt_owner_id, attempt_ts,
       q.owner_id AS owner_id, q.pop AS pop, q.user_agent AS user_agent, q.client_ip AS client_ip
FROM (
  SELECT session_id, video_id,
         bool_or(qualifies) AS is_play,
         min(ts) FILTER (WHERE qualifies) AS start,
         min(req_ms) AS first_request_ms,
         arg_min(struct_pack(v := owner_id), {_FIRST}).v AS attempt_owner_id,
         min(ts) AS attempt_ts,
         arg_min(struct_pack(owner_id := owner_id, pop := pop, user_agent := user_agent, client_ip := client_ip),
                 {_FIRST})
           FILTER (WHERE qualifies) AS q
  FROM ({PLAYBACK_LOGS_SQL})
  WHERE is_attempt
  GROUP BY session_id, video_id
)
"""

VIEWS_SQL = f"""
SELECT video_id, count(*) AS views FROM ({ATTEMPTS_SQL}) WHERE is_play GROUP BY video_id
"""

VIEWS_PER_MINUTE_SQL = f"""
SELECT timezone('UTC', date_trunc('minute', timezone('UTC', start))) AS window_start, video_id, count(*) AS views
FROM ({ATTEMPTS_SQL}) WHERE is_play GROUP BY ALL
"""

VIEWS_BY_OWNER_SQL = f"""
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', start))) AS hour, owner_id,
       count(*) AS views, count(DISTINCT video_id) AS videos
FROM ({ATTEMPTS_SQL}) WHERE is_play GROUP BY ALL
"""

FAILED_STARTS_SQL = f"""
SELECT hour, owner_id, attempts, failed, failed / attempts AS failure_ratio FROM (
  SELECT timezone('UTC', date_trunc('hour', timezone('UTC', attempt_ts))) AS hour, attempt_owner_id AS owner_id,
         count(*) AS attempts, count(*) FILTER (WHERE NOT is_play) AS failed
  FROM ({ATTEMPTS_SQL}) GROUP BY ALL
)
"""

UNIQUE_VIEWS_SQL = f"""
SELECT video_id, count(DISTINCT (client_ip, user_agent)) AS unique_viewers
FROM ({PLAYBACK_LOGS_SQL})
WHERE qualifies AND client_ip IS NOT NULL AND user_agent IS NOT NULL
GROUP BY video_id
"""

_SEGMENTS_SQL = f"""
SELECT session_id, video_id, seg_no, min(arrival_ms) AS arrival_ms
FROM ({PLAYBACK_LOGS_SQL}) WHERE qualifies GROUP BY ALL
"""

STARTUP_TIME_SQL = f"""
SELECT s.session_id, s.video_id, s.segments, a.first_request_ms, s.first_arrival - a.first_request_ms AS startup_ms
FROM (SELECT session_id, video_id, count(*) AS segments, arg_min(arrival_ms, seg_no) AS first_arrival
      FROM ({_SEGMENTS_SQL}) GROUP BY ALL) s
JOIN ({ATTEMPTS_SQL}) a USING (session_id, video_id)
"""

BUFFERING_SQL = f"""
SELECT session_id, video_id, count(*) AS segments, CAST(max(lag_ms) AS BIGINT) AS stall_ms,
       count(*) FILTER (WHERE lag_ms > prev_max) AS stall_count
FROM (
  SELECT *, max(lag_ms) OVER (PARTITION BY session_id, video_id ORDER BY seg_no
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM (
    SELECT *, (arrival_ms - first_value(arrival_ms) OVER w) - (seg_no - first_value(seg_no) OVER w) * 4000 AS lag_ms
    FROM ({_SEGMENTS_SQL})
    WINDOW w AS (PARTITION BY session_id, video_id ORDER BY seg_no)
  )
)
GROUP BY session_id, video_id
"""

WATCH_TIME_SQL = f"""
SELECT video_id, count(*) AS plays, CAST(sum(segments) AS BIGINT) AS segments,
       CAST(sum(segments) * 4 AS BIGINT) AS watch_seconds
FROM (SELECT session_id, video_id, count(*) AS segments FROM ({_SEGMENTS_SQL}) GROUP BY ALL)
GROUP BY video_id
"""

TOP_VIDEOS_SQL = f"""
SELECT hour, CAST(rank AS INTEGER) AS rank, video_id, views FROM (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY views DESC, video_id ASC) AS rank FROM (
    SELECT timezone('UTC', date_trunc('hour', timezone('UTC', window_start))) AS hour, video_id,
           CAST(sum(views) AS BIGINT) AS views
    FROM ({VIEWS_PER_MINUTE_SQL}) GROUP BY ALL
  )
) WHERE rank <= 10
"""


DEVICE_BREAKDOWN_SQL = f"""
SELECT os, browser, player, count(*) AS views FROM (
  SELECT {", ".join(
      f"coalesce(arg_min(r.{a}, struct_pack(p := r.priority, i := r.rule_id)) "
      f"FILTER (WHERE r.{a} IS NOT NULL AND regexp_matches(p.user_agent, r.pattern)), 'unknown') AS {a}"
      for a in ("os", "browser", "player"))}
  FROM (SELECT *, row_number() OVER () AS rid FROM ({ATTEMPTS_SQL}) WHERE is_play) p
  LEFT JOIN (SELECT * FROM device_rules WHERE pattern IS NOT NULL) r ON p.user_agent IS NOT NULL
  GROUP BY p.rid
) GROUP BY ALL
"""

REBUFFERING_BY_POP_SQL = f"""
SELECT hour, pop, plays, stalled_plays, stalled_plays / plays AS stall_ratio, avg_stall_ms FROM (
  SELECT timezone('UTC', date_trunc('hour', epoch_ms(a.first_request_ms))) AS hour, a.pop,
         count(*) AS plays, count(*) FILTER (WHERE b.stall_count > 0) AS stalled_plays,
         avg(b.stall_ms) AS avg_stall_ms
  FROM ({BUFFERING_SQL}) b JOIN ({ATTEMPTS_SQL}) a USING (session_id, video_id)
  GROUP BY ALL
)
"""


def _geo_popularity_sql() -> str:
    from edgelens.operators.enrich import geo_join_sql

    play_rows = f"SELECT video_id, client_ip FROM ({ATTEMPTS_SQL}) WHERE is_play"
    placed = geo_join_sql(play_rows, "r.video_id")
    return f"SELECT video_id, country_code, region, city, count(*) AS views FROM ({placed}) GROUP BY ALL"


GEO_POPULARITY_SQL = _geo_popularity_sql()


def profile_mix(logs: DataFrame) -> DataFrame:
    """Rendition mix: per hour, content owner and profile, the 2xx media-segment
    requests and bytes delivered, and the profile's share of the owner's
    segment requests in that hour (which rungs of the bitrate ladder viewers
    actually receive).

    Every record with a valid time, a media segment in its path and a 2xx
    status counts, with or without a playback session.
    """
    seg = logs.where(
        F.col("ts").isNotNull() & F.col("segment_id").isNotNull() & F.col("status_code").between(200, 299)
    ).select(
        labels.floor_hour(F.col("ts")).alias("hour"), "owner_id",
        paths.profile_id(F.col("rewritten_path")).alias("profile_id"), "bytes_out",
    )
    agg = seg.groupBy("hour", "owner_id", "profile_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("bytes_out"), F.lit(0)).cast("bigint").alias("bytes_out"),
    )
    per_owner = Window.partitionBy("hour", "owner_id")
    return agg.withColumn("request_share", F.col("requests") / F.sum("requests").over(per_owner))


PROFILE_MIX_SQL = f"""
SELECT hour, owner_id, profile_id, requests, bytes_out,
       requests / sum(requests) OVER (PARTITION BY hour, owner_id) AS request_share
FROM (
  SELECT timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS hour, owner_id,
         regexp_extract(rewritten_path, '{paths.MEDIA_FILE}', 1) AS profile_id,
         count(*) AS requests, CAST(coalesce(sum(bytes_out), 0) AS BIGINT) AS bytes_out
  FROM ({PLAYBACK_LOGS_SQL})
  WHERE ts IS NOT NULL AND segment_id IS NOT NULL AND status_code BETWEEN 200 AND 299
  GROUP BY ALL
)
"""

AUDIENCE_RETENTION_SQL = f"""
SELECT r.video_id, media_minute, plays, plays / views AS share
FROM (SELECT video_id, seg_no * 4 // 60 AS media_minute, count(DISTINCT session_id) AS plays
      FROM ({PLAYBACK_LOGS_SQL}) WHERE qualifies GROUP BY ALL) r
JOIN ({VIEWS_SQL}) v ON r.video_id = v.video_id
"""

VIDEO_KPI_REPORT_SQL = f"""
WITH plays AS (
  SELECT session_id, video_id, strftime(timezone('UTC', start), '%Y%m%d%H') AS period FROM ({ATTEMPTS_SQL}) WHERE is_play
), viewers AS (
  SELECT period, p.video_id, count(DISTINCT (client_ip, user_agent)) AS unique_viewers
  FROM ({PLAYBACK_LOGS_SQL}) l JOIN plays p ON l.session_id = p.session_id AND l.video_id = p.video_id
  WHERE qualifies AND client_ip IS NOT NULL AND user_agent IS NOT NULL GROUP BY ALL
)
SELECT m.*, coalesce(unique_viewers, 0) AS unique_viewers FROM (
  SELECT period, video_id, count(*) AS views, CAST(sum(s.segments) * 4 AS BIGINT) AS watch_seconds,
         avg(startup_ms) AS avg_startup_ms, count(*) FILTER (WHERE stall_count > 0) AS stalled_plays,
         avg(stall_ms) AS avg_stall_ms
  FROM plays JOIN ({STARTUP_TIME_SQL}) s USING (session_id, video_id) JOIN ({BUFFERING_SQL}) b USING (session_id, video_id)
  GROUP BY ALL
) m LEFT JOIN viewers v ON m.period = v.period AND m.video_id = v.video_id
"""
