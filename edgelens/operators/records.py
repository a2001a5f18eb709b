"""CDN records: unpack broker messages, parse them, normalize them.

``parse_records`` is the one place where message text is turned into typed
rows. It keeps each record's source position (topic, partition, offset,
record_index) and broker time, so every later table can be traced back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgelens.functions import labels, paths
from edgelens.functions.unpack import record_texts, trimmed_text
from edgelens.schemas import NORMALIZED_COLUMNS, RECORD_COLUMNS, RECORD_SCHEMA
from edgelens.sources.messages import CDN_TOPIC, topic_messages

# A field of another JSON type parses as null instead of failing the record;
# "NaN" and "Infinity" strings are not numbers.
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}

PARSE_TASKS_CONF = "edgelens.parse.tasks"

POSITION_COLUMNS = ["topic", "partition", "offset", "record_index"]

RECORDS_OUTPUT = RECORD_COLUMNS + ["topic", "partition", "offset", "record_index", "exec_dt"]


# Fields the quality job reads; parsing only these skips building the rest.
QUALITY_FIELDS = ["rewritten_path", "write_time", "status_code", "timestamp", "pop"]


def record_schema(fields: list[str] | None = None) -> T.StructType:
    """The declared record schema, or the declared types of a subset of it."""
    if fields is None:
        return RECORD_SCHEMA
    unknown = set(fields) - set(RECORD_COLUMNS)
    if unknown:
        raise ValueError(f"not declared record fields: {sorted(unknown)}")
    return T.StructType([f for f in RECORD_SCHEMA.fields if f.name in fields])


def _parse_type(kind: T.DataType) -> T.DataType:
    """What the JSON reader is asked for: numbers as declared, strings as
    variants, so a string field holding another JSON type can be told apart
    (the reader would otherwise return that value's JSON text)."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _parse_type(f.dataType)) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_parse_type(kind.elementType))
    return T.VariantType() if isinstance(kind, T.StringType) else kind


def parse_record(text: Column, schema: T.StructType = RECORD_SCHEMA) -> Column:
    """Record JSON text -> struct of the schema's fields (never inferred);
    string fields arrive as variants, see :func:`declared_value`."""
    return F.from_json(text, _parse_type(schema), JSON_OPTIONS)


def declared_value(parsed: Column, kind: T.DataType) -> Column:
    """The declared value of a parsed field. A string is null unless the JSON
    value was a string; numbers were typed by the reader. In an object each
    field is judged by itself; an array with an element of another type is null."""
    if isinstance(kind, T.StringType):
        return F.when(F.schema_of_variant(parsed) == "STRING", F.variant_get(parsed, "$", "string"))
    if isinstance(kind, T.StructType):
        fields = [declared_value(parsed[f.name], f.dataType).alias(f.name) for f in kind.fields]
        return F.when(parsed.isNotNull(), F.struct(*fields))
    if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StringType):
        strings = F.transform(parsed, lambda e: declared_value(e, kind.elementType))
        other = F.exists(parsed, lambda e: e.isNotNull() & ~F.schema_of_variant(e).isin("STRING", "VOID"))
        return F.when(~other, strings)
    return parsed


def parse_records(
    messages: DataFrame,
    topic: str | None = CDN_TOPIC,
    fields: list[str] | None = None,
    min_tasks: int | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """One row per access-log record of the given topic's messages.

    Columns: the 22 record fields, topic, partition, offset, record_index,
    broker_ts (the message's broker time) and exec_dt (its UTC hour label).
    Pass ``topic=None`` when the input is already one topic's messages, and
    ``fields`` to parse only some declared fields (the others are then absent).
    With ``schema`` its fields take the place of the 22; their names match the
    records' keys with their case.
    ``min_tasks`` (or the session setting ``edgelens.parse.tasks``) deals the raw
    messages of a table out to so many tasks first: parsing is the CPU-heavy
    step, and a few large row groups scan as a handful of tasks. A stream's
    messages are dealt out only by ``min_tasks``.
    """
    schema = schema or record_schema(fields)
    rows = record_rows(messages, topic, min_tasks, lambda text: parse_record(text, schema))
    # By position: two fields may differ in the case of their names alone.
    places = T.StructType([T.StructField(f"f{i}", _parse_type(f.dataType)) for i, f in enumerate(schema.fields)])
    rows = rows.withColumn("_r", F.col("_r").cast(places))
    return rows.select(
        *[declared_value(F.col("_r")[f"f{i}"], f.dataType).alias(f.name) for i, f in enumerate(schema.fields)],
        "topic", "partition", "offset", "record_index", "broker_ts",
        labels.hour_label(F.col("broker_ts")).alias("exec_dt"),
    )


def record_rows(
    messages: DataFrame, topic: str | None, min_tasks: int | None, parse: Callable[[Column], Column]
) -> DataFrame:
    """One row per record: its source position, broker_ts, and ``_r``, what
    ``parse`` makes of its JSON text (null where there is no JSON object)."""
    src = topic_messages(messages, topic) if topic is not None else messages
    if min_tasks is None and not messages.isStreaming:
        min_tasks = int(messages.sparkSession.conf.get(PARSE_TASKS_CONF, "0"))
    if min_tasks:
        src = src.repartition(min_tasks, "partition", "offset")
    src = src.select(
        "topic", "partition", "offset",
        F.col("timestamp").alias("broker_ts"),
        trimmed_text(F.col("value")).alias("_text"),
    )
    # inline() materializes the parsed struct once in a Generate node, so the
    # optimizer cannot copy the JSON parse into every field reference.
    parsed = F.transform(
        record_texts(F.col("_text")),
        lambda t, i: F.struct(i.alias("record_index"), parse(t).alias("_r")),
    )
    return src.select("topic", "partition", "offset", "broker_ts", F.inline(parsed))


def cdn_records(parsed: DataFrame) -> DataFrame:
    """The public record table: 22 fields, source position and exec_dt."""
    return parsed.select(*RECORDS_OUTPUT)


def records_by_schema(messages: DataFrame, schema: T.StructType) -> DataFrame:
    """The records' source position and the fields of a caller's schema, in its order.

    One row per record under any schema. A field is null when it is absent,
    null or of another JSON type, inside nested objects as well; keys outside
    the schema are ignored.
    """
    taken = {"partition", "offset", "record_index"} & {name.lower() for name in schema.names}
    if taken:
        raise ValueError(f"the record's position already uses the names {sorted(taken)}")
    parsed = parse_records(messages, schema=schema)
    position = [F.col(name) for name in ("partition", "offset", "record_index")]
    # Picked by position, as names may differ in their case alone.
    names = [f"f{i}" for i in range(len(schema.names))]
    rows = parsed.toDF(*names, *parsed.columns[len(names) :]).select(*position, *names)
    return rows.toDF("partition", "offset", "record_index", *schema.names)


def schema_drift(messages: DataFrame) -> DataFrame:
    """Per hour and top-level key of the records: how many have it, and how well it fits the declared fields.

    ``records`` have the key (once each), in ``nulls`` of them its value is null,
    and ``conflicts`` counts values of another type than declared, which
    :func:`parse_records` reads as null; it is 0 for undeclared keys. Only JSON
    objects count. Where a record repeats a key, its last value decides whether it is null.

    Each record is parsed once, into its keys and into its declared fields, so
    records minus nulls minus conflicts is the number of declared values.
    """

    def parse(text: Column) -> Column:
        return F.struct(F.from_json(text, "map<string,string>", JSON_OPTIONS).alias("keys"), parse_record(text).alias("fields"))

    def entry(key: Column, sent: Column, null: Column, value: Column) -> Column:
        return F.struct(
            key.alias("field"), sent.cast("long").alias("sent"), null.cast("long").alias("null"), value.cast("long").alias("value")
        )

    rows = record_rows(messages, CDN_TOPIC, None, parse)
    keys, values = F.map_keys("_r.keys"), F.map_values("_r.keys")
    last = F.transform(keys, lambda key, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), key))
    sent = F.transform(F.arrays_zip(keys.alias("k"), values.alias("v"), last.alias("last")), lambda e: entry(e["k"], e["last"], e["last"] & e["v"].isNull(), F.lit(0)))
    declared = F.array(*(
        entry(F.lit(f.name), F.lit(0), F.lit(0), declared_value(F.col("_r.fields")[f.name], f.dataType).isNotNull())
        for f in RECORD_SCHEMA.fields
    ))
    found = rows.where("_r.keys is not null").select(
        labels.hour_label(F.col("broker_ts")).alias("exec_dt"), F.inline(F.concat(sent, declared))
    )
    known = F.col("field").isin(RECORD_COLUMNS)
    return (
        found.groupBy("exec_dt", "field")
        .agg(F.sum("sent").alias("records"), F.sum("null").alias("nulls"), F.sum("value").alias("valued"))
        .where("records > 0")
        .select(
            "exec_dt",
            "field",
            known.alias("declared"),
            "records",
            "nulls",
            F.when(known, F.col("records") - F.col("nulls") - F.col("valued")).otherwise(0).alias("conflicts"),
        )
    )


def with_normalized(parsed: DataFrame) -> DataFrame:
    """Adds ts, dt and owner_id to parsed records (all other columns kept)."""
    ts = labels.event_time(F.col("timestamp"))
    return parsed.withColumn("ts", ts).withColumns(
        {
            "dt": labels.minute_label(F.col("ts")),
            "owner_id": paths.owner_id(F.col("rewritten_path")),
        }
    )


def cdn_normalized(parsed: DataFrame) -> DataFrame:
    """Normalized request table: one row per record, malformed ones kept."""
    return with_normalized(parsed).select(*NORMALIZED_COLUMNS)


def drop_malformed(normalized: DataFrame) -> DataFrame:
    """Records the quality job can count: a status and a valid time."""
    return normalized.where(F.col("status_code").isNotNull() & F.col("ts").isNotNull())


def record_validation(parsed: DataFrame) -> DataFrame:
    """Quarantine table: every record the quality job cannot use, with the
    first reason that applies ('unparsed', 'no_status', 'no_time')."""
    all_null = F.lit(True)
    for c in RECORD_COLUMNS:
        all_null = all_null & F.col(c).isNull()
    ts = labels.event_time(F.col("timestamp"))
    reason = (
        F.when(all_null, "unparsed")
        .when(F.col("status_code").isNull(), "no_status")
        .when(ts.isNull(), "no_time")
    )
    return (
        parsed.select(*POSITION_COLUMNS, "exec_dt", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


# --- the same rules stated in SQL (DuckDB dialect), as an independent check -----

def _sql_text(pattern: str) -> str:
    return "'" + pattern.replace("'", "''") + "'"


MESSAGES_VIEW_SQL = "SELECT topic, \"partition\", \"offset\", \"timestamp\", value FROM log_messages"

# Archived log lines replayed as cdnlogs messages at 2025-06-15 00:00 UTC.
REPLAYED_LINES_SQL = (
    "SELECT 'cdnlogs' AS topic, 0 AS \"partition\", line_number AS \"offset\", "
    "TIMESTAMPTZ '2025-06-15 00:00:00+00' AS \"timestamp\", encode(line) AS value FROM log_lines"
)


def _array_prefix(obj: str) -> str:
    """The opening bracket plus every element complete before a cut, for SQL's pattern engine."""
    elem = r'(?:"(?:[^"\\]+|\\.)*"|' + obj + r'|[^\s,\[\]{}"]+)'
    return r"^\[\s*(?:" + elem + r"(?:\s*,\s*" + elem + r")*)?"


def _records_sql(depth: int = 6, source: str = MESSAGES_VIEW_SQL) -> str:
    from edgelens.functions.unpack import object_pattern

    obj = object_pattern(depth, possessive=False)
    fields = []
    for f in RECORD_SCHEMA.fields:
        path = f"'$.{f.name}'"
        kind = f.dataType.simpleString()
        if kind == "bigint":
            expr = (f"CASE WHEN json_type(j, {path}) IN ('BIGINT', 'UBIGINT') "
                    f"THEN TRY_CAST(json_extract_string(j, {path}) AS BIGINT) END")
        elif kind == "double":
            expr = (f"CASE WHEN json_type(j, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
                    f"THEN TRY_CAST(json_extract_string(j, {path}) AS DOUBLE) END")
        else:
            expr = f"CASE WHEN json_type(j, {path}) = 'VARCHAR' THEN json_extract_string(j, {path}) END"
        fields.append(f"{expr} AS \"{f.name}\"")
    return f"""
WITH m AS (
  SELECT topic, "partition", "offset", "timestamp" AS broker_ts,
         trim(decode(value), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS t
  FROM ({source}) WHERE topic = 'cdnlogs'
), found AS (
  SELECT *,
    CASE
      WHEN starts_with(t, '[') THEN list_transform(
        coalesce(
          CASE WHEN json_valid(t) THEN TRY_CAST(t AS JSON[]) END,
          TRY_CAST(regexp_extract(t, {_sql_text(_array_prefix(obj))}, 0) || ']' AS JSON[]),
          []),
        lambda e: CASE json_type(e) WHEN 'VARCHAR' THEN json_extract_string(e, '$')
                               WHEN 'OBJECT' THEN CAST(e AS VARCHAR) END)
      ELSE regexp_extract_all(regexp_extract(t, {_sql_text('^((?:[^{]*' + obj + ')*)')}, 1), {_sql_text(obj)}, 0)
    END AS texts
  FROM m
), items AS (
  SELECT topic, "partition", "offset", broker_ts,
    CASE WHEN len(coalesce(texts, [])) > 0 THEN texts
         WHEN t IS NULL OR contains(t, '}}') THEN [NULL::VARCHAR]
         ELSE []::VARCHAR[] END AS texts
  FROM found
), recs AS (
  SELECT topic, "partition", "offset", broker_ts,
         unnest(texts) AS r, unnest(range(len(texts))) AS record_index
  FROM items
), typed AS (
  SELECT *, CASE WHEN json_valid(r) AND json_type(r) = 'OBJECT' THEN r END AS j FROM recs
)
SELECT {", ".join(fields)},
       topic, "partition", "offset", CAST(record_index AS INTEGER) AS record_index,
       strftime(timezone('UTC', broker_ts), '%Y%m%d%H') AS exec_dt, broker_ts
FROM typed
"""


CDN_RECORDS_SQL = _records_sql()
REPLAYED_RECORDS_SQL = _records_sql(source=REPLAYED_LINES_SQL)

# Normalized requests over the records above (view-free: the records query is
# inlined), with broker_ts kept for the derived reports.
def normalized_base_sql(records_sql: str) -> str:
    return f"""
SELECT *,
       strftime(timezone('UTC', ts), '%Y%m%d%H%M') AS dt,
       coalesce(regexp_extract(regexp_extract(rewritten_path, '(?s)/slices(.*?)(?:/slices|$)', 1),
                               '/([0-9a-fA-F]{{32}})/([0-9a-fA-F]{{32}})/', 1), '') AS owner_id
FROM (
  SELECT *, CASE WHEN "timestamp" >= 0 AND "timestamp" < {labels.MAX_EPOCH_SECONDS}
                 THEN to_timestamp(floor("timestamp")) END AS ts
  FROM ({records_sql})
)
"""


CDN_NORMALIZED_BASE_SQL = normalized_base_sql(CDN_RECORDS_SQL)

CDN_NORMALIZED_SQL = f"""
SELECT exec_dt, dt, ts, owner_id, pop, status_code, write_time FROM ({CDN_NORMALIZED_BASE_SQL})
"""

CDN_RECORD_VALIDATION_SQL = f"""
SELECT topic, "partition", "offset", record_index, exec_dt, reason FROM (
  SELECT *, CASE WHEN {" AND ".join(f'"{c}" IS NULL' for c in RECORD_COLUMNS)} THEN 'unparsed'
                 WHEN status_code IS NULL THEN 'no_status'
                 WHEN ts IS NULL THEN 'no_time' END AS reason
  FROM ({CDN_NORMALIZED_BASE_SQL})
) WHERE reason IS NOT NULL
"""

CDN_RECORDS_OUTPUT_SQL = f"""
SELECT {", ".join(f'"{c}"' for c in RECORDS_OUTPUT)} FROM ({CDN_RECORDS_SQL})
"""
