"""Jobs over landed message-bus records (``topic_records``), in batch.

Each temperature record counts once per (topic, partition, offset), also when a
replayed landing batch repeated it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.operators import records as rec
from heatwatch.sources.tables import read_topic_records

ROUND_SECONDS = 2

# SQL pieces: unique temperature records, decoded.
_UNIQUE = """
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records WHERE topic = 'temperature'
"""
_DECODED = f"""
  SELECT *,
    CASE WHEN regexp_full_match(decode(value), '[+-]?[0-9]+')
         THEN TRY_CAST(decode(value) AS INTEGER) END AS temperature,
    CASE WHEN regexp_full_match(decode(key), '[+-]?[0-9]+')
         THEN TRY_CAST(decode(key) AS INTEGER) END AS pos,
    decode(key) AS key_text,
    CASE WHEN regexp_full_match(decode(list_filter(headers, lambda h: h.key = 'sensor')[1].value),
                                '[+-]?[0-9]+')
         THEN TRY_CAST(decode(list_filter(headers, lambda h: h.key = 'sensor')[1].value) AS BIGINT)
         END AS sensor_id,
    CASE WHEN regexp_full_match(decode(list_filter(headers, lambda h: h.key = 'frame')[1].value),
                                '[+-]?[0-9]+')
         THEN TRY_CAST(decode(list_filter(headers, lambda h: h.key = 'frame')[1].value) AS BIGINT)
         END AS frame_id
  FROM ({_UNIQUE})
"""
_VERDICT = """CASE WHEN hot_count > 0 AND cold_count > 0 THEN 'strange'
         WHEN hot_count > 0 THEN 'hot' WHEN cold_count > 0 THEN 'cold'
         ELSE 'comfortable' END"""
_MESSAGE = """CASE verdict
    WHEN 'hot' THEN 'Today is hot! There is at least one temperature data greater than 90 degree. '
    WHEN 'cold' THEN 'Today is cold! There is at least one temperature data lower than 32 degree. '
    WHEN 'strange' THEN 'Strange day, both hot and cold! There is at least one temperature data greater than 90 degree, and another lower than 32 degree. '
    ELSE 'A comfortable day! All temperature data are between 32 and 90 degree. ' END"""
_WINDOWS = f"""
  SELECT to_timestamp(floor(epoch_us("timestamp") / 2000000) * 2) AS window_start,
         count(*) FILTER (WHERE temperature IS NULL) AS n_invalid,
         count(temperature) AS n_readings,
         count(*) FILTER (WHERE temperature >= 90) AS hot_count,
         count(*) FILTER (WHERE temperature <= 32) AS cold_count
  FROM ({_DECODED}) GROUP BY 1
"""


def _decoded(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Temperature records, each once, as the typed fields of the given columns.

    Copies of a record decode alike, so decoding comes first and only small typed fields are shuffled.
    """
    records = read_topic_records(spark, data_dir).where(F.col("topic") == rec.TEMPERATURE_TOPIC)
    decoded = rec.decode_records(records.select("partition", "offset", *columns))
    return decoded.drop("key", "value", "headers").distinct()


# Columns each kind of job needs from a record.
_VALUES = ["value", "timestamp"]
_WITH_HEADERS = ["key", "value", "timestamp", "headers"]


def dedup_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic's records, each once per (topic, partition, offset)."""
    return rec.unique_records(read_topic_records(spark, data_dir), topic=None)


DEDUP_TOPIC_RECORDS_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records
"""


def topic_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each temperature record as ``offset = N, key = K, value = V``."""
    unique = rec.unique_records(read_topic_records(spark, data_dir), columns=["key", "value"])
    return rec.dump_lines(unique)


TOPIC_DUMP_LINES_SQL = f"""
SELECT "partition", "offset",
       'offset = ' || CAST("offset" AS VARCHAR) || ', key = ' || coalesce(decode(key), 'null')
       || ', value = ' || coalesce(decode(value), 'null') AS line
FROM ({_UNIQUE})
"""


def topic_record_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature records as typed readings with sensor, frame, position and validity."""
    return _decoded(spark, data_dir, _WITH_HEADERS).select(
        "partition", "offset", "timestamp", "sensor_id", "frame_id", "pos", "temperature",
        "is_valid",
    )


TOPIC_RECORD_VALUES_SQL = f"""
SELECT "partition", "offset", "timestamp", sensor_id, frame_id, pos, temperature,
       temperature IS NOT NULL AS is_valid
FROM ({_DECODED})
"""


def topic_window_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per two-second round of record time; invalid values counted, not judged."""
    return rec.window_verdicts(_decoded(spark, data_dir, _VALUES), ROUND_SECONDS)


TOPIC_WINDOW_VERDICTS_SQL = f"""
SELECT window_start, window_start + INTERVAL 2 SECOND AS window_end, n_invalid, n_readings,
       hot_count, cold_count, hot_count > 0 AS is_hot, cold_count > 0 AS is_cold,
       {_VERDICT} AS verdict
FROM ({_WINDOWS}) WHERE n_readings > 0
"""


def topic_window_verdicts_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-second rounds where any invalid value voids the whole round."""
    return rec.window_verdicts(_decoded(spark, data_dir, _VALUES), ROUND_SECONDS, strict=True)


TOPIC_WINDOW_VERDICTS_STRICT_SQL = f"""
SELECT window_start, window_start + INTERVAL 2 SECOND AS window_end, n_readings,
       hot_count, cold_count, hot_count > 0 AS is_hot, cold_count > 0 AS is_cold,
       {_VERDICT} AS verdict
FROM ({_WINDOWS}) WHERE n_invalid = 0
"""


def round_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reply sentence of each two-second round of temperature records."""
    rounds = rec.window_verdicts(_decoded(spark, data_dir, _VALUES), ROUND_SECONDS)
    return rec.round_messages(rounds, ["window_start"])


ROUND_MESSAGES_SQL = f"""
SELECT window_start, verdict, {_MESSAGE} AS message
FROM (SELECT window_start, {_VERDICT} AS verdict FROM ({_WINDOWS}) WHERE n_readings > 0)
"""


def topic_frame_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames reassembled from records by their headers, judged, with position coverage."""
    return rec.frame_verdicts(_decoded(spark, data_dir, ["key", "value", "headers"]))


TOPIC_FRAME_VERDICTS_SQL = f"""
SELECT sensor_id, frame_id, n_positions, n_positions = 10 AS complete, n_invalid, n_readings,
       hot_count, cold_count, hot_count > 0 AS is_hot, cold_count > 0 AS is_cold,
       {_VERDICT} AS verdict
FROM (SELECT sensor_id, frame_id,
             count(DISTINCT key_text) FILTER (WHERE regexp_full_match(key_text, '[0-9]'))
               AS n_positions,
             count(*) FILTER (WHERE temperature IS NULL) AS n_invalid,
             count(temperature) AS n_readings,
             count(*) FILTER (WHERE temperature >= 90) AS hot_count,
             count(*) FILTER (WHERE temperature <= 32) AS cold_count
      FROM ({_DECODED}) WHERE sensor_id IS NOT NULL AND frame_id IS NOT NULL
      GROUP BY sensor_id, frame_id)
WHERE n_readings > 0
"""


def record_key_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, valid readings and rule matches per record key (position in the frame)."""
    return rec.key_rule_counts(_decoded(spark, data_dir, ["key", "value"]))


RECORD_KEY_RULE_COUNTS_SQL = f"""
SELECT key_text, count(*) AS n_records, count(temperature) AS n_readings,
       count(*) FILTER (WHERE temperature >= 90) AS hot_count,
       count(*) FILTER (WHERE temperature <= 32) AS cold_count
FROM ({_DECODED}) GROUP BY key_text
"""


def topic_partition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing quality per topic partition: repeats, invalid values, missing headers, gaps."""
    return rec.partition_quality(read_topic_records(spark, data_dir))


TOPIC_PARTITION_QUALITY_SQL = """
WITH u AS (
  SELECT topic, "partition", "offset", count(*) AS copies,
         bool_or(NOT coalesce(regexp_full_match(decode(value), '[+-]?[0-9]+')
                              AND TRY_CAST(decode(value) AS INTEGER) IS NOT NULL, false)) AS invalid,
         bool_or(headers IS NULL) AS no_headers
  FROM topic_records GROUP BY ALL
)
SELECT topic, "partition", CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_records,
       CAST(sum(copies) AS BIGINT) - count(*) AS n_repeated,
       count(*) FILTER (WHERE invalid) AS n_invalid,
       count(*) FILTER (WHERE no_headers) AS n_no_headers,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS n_offset_gaps
FROM u GROUP BY topic, "partition"
"""


def topic_sensor_daily_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per sensor header and UTC day over valid temperature records."""
    return rec.sensor_daily_verdicts(_decoded(spark, data_dir, ["value", "timestamp", "headers"]))


TOPIC_SENSOR_DAILY_VERDICTS_SQL = f"""
SELECT sensor_id, day, n_invalid, n_readings, hot_count, cold_count,
       hot_count > 0 AS is_hot, cold_count > 0 AS is_cold, {_VERDICT} AS verdict
FROM (SELECT sensor_id, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day,
             count(*) FILTER (WHERE temperature IS NULL) AS n_invalid,
             count(temperature) AS n_readings,
             count(*) FILTER (WHERE temperature >= 90) AS hot_count,
             count(*) FILTER (WHERE temperature <= 32) AS cold_count
      FROM ({_DECODED}) WHERE sensor_id IS NOT NULL GROUP BY ALL)
WHERE n_readings > 0
"""

