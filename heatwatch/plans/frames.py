"""Jobs over raw device frames (``frames``): parse, quarantine, judge, deduplicate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.operators import frames as fr
from heatwatch.sources.tables import read_frames

# SQL pieces: first line, tokens, strictly parsed first ten values and reason.
_PARSED = r"""
  SELECT *, CASE WHEN payload IS NULL THEN 'null_frame'
                 WHEN len(toks) < 10 THEN 'short_frame'
                 WHEN list_count(vals) < 10 THEN 'bad_token' END AS reason
  FROM (SELECT *, list_transform(toks[1:10], lambda x:
                    CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN TRY_CAST(x AS INTEGER) END)
                  AS vals
        FROM (SELECT *, string_split(line, ', ') AS toks
              FROM (SELECT *, regexp_extract(payload, '^[^\r\n]*', 0) AS line FROM frames)))
"""
_VERDICT = """CASE WHEN hot_count > 0 AND cold_count > 0 THEN 'strange'
         WHEN hot_count > 0 THEN 'hot' WHEN cold_count > 0 THEN 'cold'
         ELSE 'comfortable' END"""


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.parse_frames(read_frames(spark, data_dir))


def frame_first_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first line of each payload (up to its first CR or LF) as the frame text."""
    return _parsed(spark, data_dir).select("frame_id", "sensor_id", "received_at", "line")


FRAME_FIRST_LINE_SQL = r"""
SELECT frame_id, sensor_id, received_at, regexp_extract(payload, '^[^\r\n]*', 0) AS line FROM frames
"""


def frame_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten tokens of each frame line and the number of tokens before truncation."""
    return _parsed(spark, data_dir).select("frame_id", "sensor_id", "tokens", "n_tokens")


FRAME_TOKENS_SQL = f"""
SELECT frame_id, sensor_id, toks[1:10] AS tokens, CAST(len(toks) AS INTEGER) AS n_tokens
FROM ({_PARSED})
"""


def frame_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each frame validated: its ten readings when accepted, else the reason for rejection."""
    return _parsed(spark, data_dir).select(
        "frame_id", "sensor_id", "received_at", "readings", "reason"
    )


FRAME_PARSE_SQL = f"""
SELECT frame_id, sensor_id, received_at, CASE WHEN reason IS NULL THEN vals END AS readings, reason
FROM ({_PARSED})
"""


def frame_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined frames with every input column and the reason."""
    return fr.rejected(_parsed(spark, data_dir)).select(
        "frame_id", "sensor_id", "sent_at", "received_at", "payload", "reason"
    )


FRAME_REJECTS_SQL = f"""
SELECT frame_id, sensor_id, sent_at, received_at, payload, reason
FROM ({_PARSED}) WHERE reason IS NOT NULL
"""


def frame_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reading of every accepted frame, with its position 0..9."""
    return fr.explode_readings(_parsed(spark, data_dir), ["frame_id", "sensor_id", "received_at"])


FRAME_READINGS_SQL = f"""
SELECT frame_id, sensor_id, received_at, CAST(i - 1 AS INTEGER) AS pos, vals[i] AS temperature
FROM ({_PARSED}), range(1, 11) r(i) WHERE reason IS NULL
"""


def frame_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted frame judged as one round of ten readings."""
    return fr.frame_verdicts(_parsed(spark, data_dir), ["frame_id", "sensor_id", "received_at"])


FRAME_VERDICTS_SQL = f"""
SELECT frame_id, sensor_id, received_at, n_readings, hot_count, cold_count,
       hot_count > 0 AS is_hot, cold_count > 0 AS is_cold, {_VERDICT} AS verdict
FROM (SELECT frame_id, sensor_id, received_at, CAST(10 AS BIGINT) AS n_readings,
             CAST(len(list_filter(vals, lambda v: v >= 90)) AS BIGINT) AS hot_count,
             CAST(len(list_filter(vals, lambda v: v <= 32)) AS BIGINT) AS cold_count
      FROM ({_PARSED}) WHERE reason IS NULL)
"""


def frame_daily_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per sensor and UTC arrival day over all accepted frame readings."""
    out = fr.daily_frame_verdicts(_parsed(spark, data_dir))
    return out.select(
        "sensor_id", "day", "n_readings", "hot_count", "cold_count", "is_hot", "is_cold", "verdict"
    )


FRAME_DAILY_VERDICTS_SQL = f"""
SELECT sensor_id, day, n_readings, hot_count, cold_count,
       hot_count > 0 AS is_hot, cold_count > 0 AS is_cold, {_VERDICT} AS verdict
FROM (SELECT sensor_id, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day,
             CAST(10 * count(*) AS BIGINT) AS n_readings,
             CAST(sum(len(list_filter(vals, lambda v: v >= 90))) AS BIGINT) AS hot_count,
             CAST(sum(len(list_filter(vals, lambda v: v <= 32))) AS BIGINT) AS cold_count
      FROM ({_PARSED}) WHERE reason IS NULL GROUP BY ALL)
"""


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected frames per sensor and reason, with distinct frame ids among them."""
    return fr.reject_counts(_parsed(spark, data_dir))


REJECT_REASON_COUNTS_SQL = f"""
SELECT sensor_id, reason, count(*) AS n_frames, count(DISTINCT frame_id) AS n_distinct_frames
FROM ({_PARSED}) WHERE reason IS NOT NULL GROUP BY sensor_id, reason
"""


def dedup_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per frame id: the first arrival, ties broken by payload bytes, nulls first."""
    return fr.first_arrivals(read_frames(spark, data_dir))


DEDUP_FRAMES_SQL = """
SELECT frame_id, sensor_id, sent_at, received_at, payload FROM (
  SELECT *, row_number() OVER (PARTITION BY frame_id
                               ORDER BY received_at, encode(payload) ASC NULLS FIRST,
                                        sensor_id NULLS FIRST, sent_at NULLS FIRST) AS pick
  FROM frames)
WHERE pick = 1
"""


def frame_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: frames landed more than once, the extra rows, and the longest resend delay.

    A frame landed twice is either an identical re-landed row or a resend with
    a later arrival; both cost the gateway. Counting is per (sensor, frame),
    aggregated partially, then per sensor.
    """
    per_frame = read_frames(spark, data_dir).groupBy("sensor_id", "frame_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.unix_micros(F.max("received_at")) - F.unix_micros(F.min("received_at"))).alias("span_us"),
    )
    return per_frame.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_frames"),
        F.count_if(F.col("n_rows") > 1).alias("n_resent"),
        F.sum(F.col("n_rows") - 1).cast("bigint").alias("n_extra_rows"),
        (F.max("span_us") / F.lit(1_000_000.0)).alias("max_resend_seconds"),
    )


FRAME_RESENDS_SQL = """
SELECT sensor_id, count(*) AS n_frames, count(*) FILTER (WHERE n_rows > 1) AS n_resent,
       CAST(sum(n_rows - 1) AS BIGINT) AS n_extra_rows, max(span_us) / 1000000.0 AS max_resend_seconds
FROM (SELECT sensor_id, frame_id, count(*) AS n_rows,
             epoch_us(max(received_at)) - epoch_us(min(received_at)) AS span_us
      FROM frames GROUP BY sensor_id, frame_id)
GROUP BY sensor_id
"""
