"""Jobs over the reading archive (``sensor_readings``) and the sensor registry.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the tables as
``<name>.parquet``, and returns a DataFrame. Where a job's result can be stated
exactly in SQL, the statement sits next to it as ``<JOB>_SQL``; the tests run
it in DuckDB over the same files and compare.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.functions.rules import (
    classify,
    cold_indicator,
    default_rules,
    hot_indicator,
    with_verdict,
)
from heatwatch.functions.time import shift, window_start
from heatwatch.operators import climate, lateness, quality, reports, rounds
from heatwatch.operators.records import encode_readings
from heatwatch.session import new_run_dir
from heatwatch.sources import sinks
from heatwatch.sources.tables import read_readings, read_sensors

# The days checked for silent sensors: the span the archive covers.
SERVICE_FIRST_DAY = dt.date(2026, 3, 2)
SERVICE_LAST_DAY = dt.date(2026, 3, 29)

# Shared SQL pieces: counted readings with their UTC day, and the verdict rule.
_COUNTED = """
  SELECT sensor_id, ts, temperature, frame_id, pos, ingested_at,
         CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day
  FROM sensor_readings WHERE ts IS NOT NULL AND temperature IS NOT NULL
"""
_VERDICT = """CASE WHEN hot_count > 0 AND cold_count > 0 THEN 'strange'
         WHEN hot_count > 0 THEN 'hot' WHEN cold_count > 0 THEN 'cold'
         ELSE 'comfortable' END"""
_MESSAGE = """CASE verdict
    WHEN 'hot' THEN 'Today is hot! There is at least one temperature data greater than 90 degree. '
    WHEN 'cold' THEN 'Today is cold! There is at least one temperature data lower than 32 degree. '
    WHEN 'strange' THEN 'Strange day, both hot and cold! There is at least one temperature data greater than 90 degree, and another lower than 32 degree. '
    ELSE 'A comfortable day! All temperature data are between 32 and 90 degree. ' END"""
_DAILY = f"""
  SELECT sensor_id, day, n_readings, hot_count, cold_count,
         hot_count > 0 AS is_hot, cold_count > 0 AS is_cold, {_VERDICT} AS verdict
  FROM (SELECT sensor_id, day, count(*) AS n_readings,
               count(*) FILTER (WHERE temperature >= 90) AS hot_count,
               count(*) FILTER (WHERE temperature <= 32) AS cold_count
        FROM ({_COUNTED}) GROUP BY sensor_id, day)
"""


def daily_sensor_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of each sensor's UTC day from all its archived readings.

    Readings without time or value are left out; repeated rows and error codes
    count like any reading. The plan is one scan of three columns, a partial
    aggregate, one exchange on (sensor_id, day) and a final aggregate.
    """
    return rounds.daily_verdicts(read_readings(spark, data_dir))


DAILY_SENSOR_VERDICTS_SQL = _DAILY


def sensor_hourly_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per sensor and whole UTC hour of sensor time."""
    return rounds.window_verdicts(read_readings(spark, data_dir), 3600, keys=("sensor_id",))


SENSOR_HOURLY_VERDICTS_SQL = f"""
SELECT sensor_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       n_readings, hot_count, cold_count, hot_count > 0 AS is_hot, cold_count > 0 AS is_cold,
       {_VERDICT} AS verdict
FROM (SELECT sensor_id, to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS window_start,
             count(*) AS n_readings,
             count(*) FILTER (WHERE temperature >= 90) AS hot_count,
             count(*) FILTER (WHERE temperature <= 32) AS cold_count
      FROM ({_COUNTED}) GROUP BY ALL)
"""


def global_two_second_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of all sensors together per epoch-aligned two-second round of sensor time."""
    out = rounds.window_verdicts(read_readings(spark, data_dir), 2)
    return out.drop("window_end")


GLOBAL_TWO_SECOND_VERDICTS_SQL = f"""
SELECT window_start, n_readings, hot_count, cold_count,
       hot_count > 0 AS is_hot, cold_count > 0 AS is_cold, {_VERDICT} AS verdict
FROM (SELECT to_timestamp(floor(epoch_us(ts) / 2000000) * 2) AS window_start,
             count(*) AS n_readings,
             count(*) FILTER (WHERE temperature >= 90) AS hot_count,
             count(*) FILTER (WHERE temperature <= 32) AS cold_count
      FROM ({_COUNTED}) GROUP BY ALL)
"""


def rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per sensor, day and rule that fired, with its number of matches."""
    daily = rounds.daily_verdicts(read_readings(spark, data_dir))
    return rounds.rule_alerts(daily, ["sensor_id", "day"])


RULE_ALERTS_SQL = f"""
SELECT sensor_id, day, 'hot' AS rule, hot_count AS n_matches FROM ({_DAILY}) WHERE hot_count > 0
UNION ALL
SELECT sensor_id, day, 'cold' AS rule, cold_count AS n_matches FROM ({_DAILY}) WHERE cold_count > 0
"""


def daily_verdict_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: how many sensors had a hot, cold, strange or comfortable day."""
    daily = rounds.daily_verdicts(read_readings(spark, data_dir))
    return rounds.verdict_mix(daily, ["day"], "n_sensors")


DAILY_VERDICT_MIX_SQL = f"""
SELECT day, count(*) AS n_sensors,
       count(*) FILTER (WHERE verdict = 'hot') AS n_hot,
       count(*) FILTER (WHERE verdict = 'cold') AS n_cold,
       count(*) FILTER (WHERE verdict = 'strange') AS n_strange,
       count(*) FILTER (WHERE verdict = 'comfortable') AS n_comfortable
FROM ({_DAILY}) GROUP BY day
"""


def sensor_verdict_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor over its whole history: days under each verdict, first and last day."""
    daily = rounds.daily_verdicts(read_readings(spark, data_dir))
    span = {"first_day": F.min("day"), "last_day": F.max("day")}
    return rounds.verdict_mix(daily, ["sensor_id"], "n_days", extra=span)


SENSOR_VERDICT_SUMMARY_SQL = f"""
SELECT sensor_id, count(*) AS n_days,
       count(*) FILTER (WHERE verdict = 'hot') AS n_hot,
       count(*) FILTER (WHERE verdict = 'cold') AS n_cold,
       count(*) FILTER (WHERE verdict = 'strange') AS n_strange,
       count(*) FILTER (WHERE verdict = 'comfortable') AS n_comfortable,
       min(day) AS first_day, max(day) AS last_day
FROM ({_DAILY}) GROUP BY sensor_id
"""


def top_hot_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten sensors with the most hot readings, ranked (ties by sensor id)."""
    return rounds.top_by_hot(read_readings(spark, data_dir), 10)


TOP_HOT_SENSORS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY hot_count DESC, sensor_id) AS INTEGER) AS rank,
         sensor_id, hot_count, n_readings
  FROM (SELECT sensor_id, count(*) FILTER (WHERE temperature >= 90) AS hot_count,
               count(*) AS n_readings
        FROM ({_COUNTED}) GROUP BY sensor_id))
WHERE rank <= 10
"""


def reading_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archived reading with its hot and cold indicators (null for a null reading)."""
    r = read_readings(spark, data_dir)
    t = F.col("temperature")
    return r.select(
        "sensor_id", "ts", "temperature",
        hot_indicator(t).alias("is_hot"), cold_indicator(t).alias("is_cold"),
    )


READING_RULE_FLAGS_SQL = """
SELECT sensor_id, ts, temperature, temperature >= 90 AS is_hot, temperature <= 32 AS is_cold
FROM sensor_readings
"""


def _daily_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = rounds.daily_verdicts(read_readings(spark, data_dir))
    return rounds.with_message(daily.select("sensor_id", "day", "verdict"))


def verdict_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor-day, the running report of all that sensor's daily messages so far."""
    out = reports.cumulative_report(_daily_messages(spark, data_dir))
    return out.select("sensor_id", "day", "verdict", "message", "n_rounds", "report")


VERDICT_REPORT_HISTORY_SQL = f"""
SELECT sensor_id, day, verdict, message,
       count(*) OVER w AS n_rounds, string_agg(message, '') OVER w AS report
FROM (SELECT sensor_id, day, verdict, {_MESSAGE} AS message FROM ({_DAILY}))
WINDOW w AS (PARTITION BY sensor_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def verdict_report_last_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor-day, the running report bounded to the last seven judged days."""
    out = reports.cumulative_report(_daily_messages(spark, data_dir), last_n=7)
    return out.select("sensor_id", "day", "n_rounds", "report")


VERDICT_REPORT_LAST_WEEK_SQL = f"""
SELECT sensor_id, day, count(*) OVER w AS n_rounds, string_agg(message, '') OVER w AS report
FROM (SELECT sensor_id, day, verdict, {_MESSAGE} AS message FROM ({_DAILY}))
WINDOW w AS (PARTITION BY sensor_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


def verdict_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor-days whose verdict differs from the sensor's previous judged day."""
    daily = rounds.daily_verdicts(read_readings(spark, data_dir))
    return reports.verdict_changes(daily.select("sensor_id", "day", "verdict"))


VERDICT_CHANGES_SQL = f"""
SELECT sensor_id, day, verdict, previous_day, previous_verdict FROM (
  SELECT sensor_id, day, verdict,
         lag(day) OVER (PARTITION BY sensor_id ORDER BY day) AS previous_day,
         lag(verdict) OVER (PARTITION BY sensor_id ORDER BY day) AS previous_verdict
  FROM ({_DAILY}))
WHERE previous_day IS NOT NULL AND verdict <> previous_verdict
"""


def hot_day_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, its longest run of consecutive hot days (earliest on ties)."""
    daily = rounds.daily_verdicts(read_readings(spark, data_dir))
    return reports.longest_streak(daily.where("is_hot"))


HOT_DAY_STREAKS_SQL = f"""
SELECT sensor_id, streak_start, streak_end, n_days FROM (
  SELECT sensor_id, min(day) AS streak_start, max(day) AS streak_end, count(*) AS n_days,
         row_number() OVER (PARTITION BY sensor_id ORDER BY count(*) DESC, min(day)) AS pick
  FROM (SELECT sensor_id, day,
               day - CAST(row_number() OVER (PARTITION BY sensor_id ORDER BY day) AS INTEGER) AS run
        FROM ({_DAILY}) WHERE is_hot)
  GROUP BY sensor_id, run)
WHERE pick = 1
"""


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reading archive without repeated identical rows."""
    return quality.distinct_rows(read_readings(spark, data_dir))


DEDUP_READINGS_SQL = "SELECT DISTINCT * FROM sensor_readings"


def unknown_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor ids that send readings but are missing from the registry."""
    return quality.unknown_sensors(read_readings(spark, data_dir), read_sensors(spark, data_dir))


UNKNOWN_SENSOR_READINGS_SQL = """
SELECT sensor_id, count(*) AS n_readings, min(ts) AS first_ts, max(ts) AS last_ts
FROM sensor_readings
WHERE sensor_id NOT IN (SELECT sensor_id FROM sensors WHERE sensor_id IS NOT NULL)
GROUP BY sensor_id
"""


def silent_sensor_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered, in-service sensor-days without any reading."""
    return quality.silent_days(
        read_sensors(spark, data_dir), read_readings(spark, data_dir),
        SERVICE_FIRST_DAY, SERVICE_LAST_DAY,
    )


SILENT_SENSOR_DAYS_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-03-02', DATE '2026-03-30', INTERVAL 1 DAY) t(d)
), active AS (
  SELECT s.sensor_id, days.day, s.site FROM sensors s JOIN days
    ON s.installed_at < (CAST(days.day + 1 AS TIMESTAMP) AT TIME ZONE 'UTC')
   AND (s.retired_at IS NULL OR s.retired_at > (CAST(days.day AS TIMESTAMP) AT TIME ZONE 'UTC'))
)
SELECT a.sensor_id, a.day, a.site FROM active a
WHERE NOT EXISTS (SELECT 1 FROM sensor_readings r
                  WHERE r.sensor_id = a.sensor_id AND r.ts IS NOT NULL
                    AND CAST(r.ts AT TIME ZONE 'UTC' AS DATE) = a.day)
"""


def site_daily_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of each site's day over the readings of its registered sensors."""
    counts = quality.site_round_counts(read_readings(spark, data_dir), read_sensors(spark, data_dir))
    return with_verdict(counts).select(
        "site", "day", "n_sensors", "n_readings", "hot_count", "cold_count",
        "is_hot", "is_cold", "verdict",
    )


SITE_DAILY_VERDICTS_SQL = f"""
SELECT site, day, n_sensors, n_readings, hot_count, cold_count,
       hot_count > 0 AS is_hot, cold_count > 0 AS is_cold, {_VERDICT} AS verdict
FROM (SELECT s.site, r.day, count(DISTINCT r.sensor_id) AS n_sensors, count(*) AS n_readings,
             count(*) FILTER (WHERE r.temperature >= 90) AS hot_count,
             count(*) FILTER (WHERE r.temperature <= 32) AS cold_count
      FROM ({_COUNTED}) r JOIN sensors s ON r.sensor_id = s.sensor_id
      GROUP BY s.site, r.day)
"""


def daily_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's daily sentence addressed to the device's reply endpoint."""
    daily = _daily_messages(spark, data_dir)
    sensors = read_sensors(spark, data_dir).where(
        F.col("reply_host").isNotNull() & F.col("reply_port").isNotNull()
    )
    joined = quality.registered_daily(daily, sensors, ["reply_host", "reply_port"])
    return joined.select("sensor_id", "day", "reply_host", "reply_port", "verdict", "message")


DAILY_REPLIES_SQL = f"""
SELECT d.sensor_id, d.day, s.reply_host, s.reply_port, d.verdict, d.message
FROM (SELECT sensor_id, day, verdict, {_MESSAGE} AS message FROM ({_DAILY})) d
JOIN sensors s ON d.sensor_id = s.sensor_id
WHERE s.reply_host IS NOT NULL AND s.reply_port IS NOT NULL
"""


def frame_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: archived frames, frames with all ten positions, and rows."""
    return quality.frame_completeness(read_readings(spark, data_dir))


FRAME_COMPLETENESS_SQL = """
SELECT sensor_id, count(*) AS n_frames, count(*) FILTER (WHERE complete) AS n_complete,
       sum(n_rows)::BIGINT AS n_rows
FROM (SELECT sensor_id, frame_id, count(*) AS n_rows,
             count(DISTINCT pos) FILTER (WHERE pos BETWEEN 0 AND 9) = 10 AS complete
      FROM sensor_readings WHERE frame_id IS NOT NULL GROUP BY sensor_id, frame_id)
GROUP BY sensor_id
"""


def approx_distinct_sensors_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct sensors per day (about 1% standard error) and exact rows."""
    return quality.approx_distinct_per_day(read_readings(spark, data_dir))


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, approximate median, 90th and 99th percentile of archive delay in seconds."""
    return quality.arrival_delay_quantiles(read_readings(spark, data_dir))


def late_reading_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor-day: readings archived more than ten minutes late, and the largest delay."""
    return quality.late_counts(read_readings(spark, data_dir), 600)


LATE_READING_COUNTS_SQL = """
SELECT sensor_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_readings,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(ts) > 600000000) AS n_late,
       CAST(floor(max(epoch_us(ingested_at) - epoch_us(ts)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM sensor_readings WHERE ts IS NOT NULL GROUP BY ALL
"""


def late_day_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor-days whose verdict one hour after the day ended differs from the final one."""
    return lateness.late_day_revisions(read_readings(spark, data_dir), 3600)


LATE_DAY_REVISIONS_SQL = """
WITH r AS (
  SELECT sensor_id, day, temperature,
         ingested_at < (CAST(day + 1 AS TIMESTAMP) AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS on_time
  FROM (SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM sensor_readings
        WHERE ts IS NOT NULL AND temperature IS NOT NULL)
), c AS (
  SELECT sensor_id, day,
         count(*) FILTER (WHERE temperature >= 90) AS hot,
         count(*) FILTER (WHERE temperature <= 32) AS cold,
         count(*) FILTER (WHERE on_time) AS n_on_time,
         count(*) FILTER (WHERE on_time AND temperature >= 90) AS hot_on_time,
         count(*) FILTER (WHERE on_time AND temperature <= 32) AS cold_on_time,
         count(*) FILTER (WHERE NOT on_time) AS n_late
  FROM r GROUP BY sensor_id, day
), v AS (
  SELECT sensor_id, day, n_late,
         CASE WHEN n_on_time = 0 THEN NULL
              WHEN hot_on_time > 0 AND cold_on_time > 0 THEN 'strange'
              WHEN hot_on_time > 0 THEN 'hot' WHEN cold_on_time > 0 THEN 'cold'
              ELSE 'comfortable' END AS provisional_verdict,
         CASE WHEN hot > 0 AND cold > 0 THEN 'strange' WHEN hot > 0 THEN 'hot'
              WHEN cold > 0 THEN 'cold' ELSE 'comfortable' END AS final_verdict
  FROM c
)
SELECT sensor_id, day, provisional_verdict, final_verdict, n_late FROM v
WHERE provisional_verdict IS NULL OR provisional_verdict <> final_verdict
"""


def watermark_dropped_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor-day, readings a one-hour watermark drops when replayed in arrival order."""
    return lateness.watermark_drops(read_readings(spark, data_dir), 3600)


WATERMARK_DROPPED_READINGS_SQL = """
WITH r AS (
  SELECT sensor_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
         epoch_us(ts) AS event_us, epoch_us(ingested_at) AS arrival_us
  FROM sensor_readings WHERE ts IS NOT NULL AND temperature IS NOT NULL
), k AS (
  SELECT arrival_us, max(event_us) AS instant_max FROM r GROUP BY arrival_us
), m AS (
  SELECT arrival_us, max(instant_max) OVER (ORDER BY arrival_us
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM k
)
SELECT sensor_id, day,
       count(*) FILTER (WHERE event_us < prior_max - 3600000000) AS n_dropped,
       count(*) AS n_readings
FROM r JOIN m USING (arrival_us)
GROUP BY sensor_id, day
HAVING count(*) FILTER (WHERE event_us < prior_max - 3600000000) > 0
"""


def write_daily_verdicts(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the per-sensor daily verdicts partitioned by day and return the table read back.

    Each day's partition is replaced, never appended to, so running the job
    twice or rerunning some days leaves the same rows. The default location is
    a fresh folder under the session's checkpoint folder.
    """

    path = path or f"{new_run_dir(spark, 'daily_verdicts')}/table"
    sinks.write_daily_verdicts(rounds.daily_verdicts(read_readings(spark, data_dir)), path)
    return sinks.read_daily_verdicts(spark, path).select(
        "sensor_id", "day", *rounds.VERDICT_COLUMNS
    )


WRITE_DAILY_VERDICTS_SQL = _DAILY


def readings_to_records(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Encode archived readings as temperature records keyed by position, publish, read back.

    The records go to a parquet records folder (a fresh one under the
    checkpoint folder unless ``target`` is given); ``sources.sinks.publish_records``
    sends the same frame to a Kafka topic instead.
    """

    readings = read_readings(spark, data_dir).where(F.col("temperature").isNotNull())
    records = encode_readings(readings.withColumnRenamed("ts", "timestamp"))
    target = target or f"{new_run_dir(spark, 'records')}/records"
    sinks.publish_records(records.select(*sinks.RECORDS.fieldNames()), target)
    return sinks.read_back(spark, target, sinks.RECORDS).select(
        "sensor_id", "frame_id", "key", "value", "topic", "timestamp"
    )


READINGS_TO_RECORDS_SQL = """
SELECT sensor_id, frame_id, encode(CAST(pos AS VARCHAR)) AS key,
       encode(CAST(temperature AS VARCHAR)) AS value, 'temperature' AS topic, ts AS "timestamp"
FROM sensor_readings WHERE temperature IS NOT NULL
"""


def sensor_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors grouped into climate types by their daily temperature profiles.

    Columns: sensor_id, n_days, daily_median, daily_spread, cluster (0 is the
    coldest type), center_median, center_spread.
    """
    profiles = climate.climate_profiles(read_readings(spark, data_dir))
    return climate.climate_clusters(profiles).select(
        "sensor_id", "n_days", "daily_median", "daily_spread", "cluster",
        "center_median", "center_spread",
    )


# The device error code: a reading the device sends when it could not measure.
DEVICE_ERROR_CODE = -999


def error_code_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor-days whose verdict changes when device error codes are left out.

    The rules count an error code like any reading, so a day with an error
    code is at least cold. This lists the sensor-days where that decides the
    verdict: the verdict over all readings next to the verdict without error
    codes (null when the day holds nothing else), with how many codes it had.
    """
    hot, cold = default_rules()
    t = F.col("temperature")
    is_code = t == F.lit(DEVICE_ERROR_CODE)
    days = rounds.with_day(rounds.counted_readings(read_readings(spark, data_dir)))
    counts = days.groupBy("sensor_id", "day").agg(
        F.count_if(is_code).alias("n_error_codes"),
        F.count_if(~is_code).alias("n_other"),
        F.count_if(hot.matches(t)).alias("hot"),
        F.count_if(cold.matches(t)).alias("cold"),
        F.count_if(cold.matches(t) & ~is_code).alias("cold_other"),
    )
    verdict = classify(F.col("hot") > 0, F.col("cold") > 0)
    without = F.when(F.col("n_other") > 0, classify(F.col("hot") > 0, F.col("cold_other") > 0))
    out = counts.where(F.col("n_error_codes") > 0).select(
        "sensor_id", "day", "n_error_codes", verdict.alias("verdict"),
        without.alias("verdict_without_errors"),
    )
    return out.where(
        F.col("verdict_without_errors").isNull()
        | (F.col("verdict") != F.col("verdict_without_errors"))
    )


ERROR_CODE_VERDICTS_SQL = """
WITH c AS (
  SELECT sensor_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
         count(*) FILTER (WHERE temperature = -999) AS n_error_codes,
         count(*) FILTER (WHERE temperature <> -999) AS n_other,
         count(*) FILTER (WHERE temperature >= 90) AS hot,
         count(*) FILTER (WHERE temperature <= 32) AS cold,
         count(*) FILTER (WHERE temperature <= 32 AND temperature <> -999) AS cold_other
  FROM sensor_readings WHERE ts IS NOT NULL AND temperature IS NOT NULL GROUP BY ALL
), v AS (
  SELECT sensor_id, day, n_error_codes,
         CASE WHEN hot > 0 AND cold > 0 THEN 'strange' WHEN hot > 0 THEN 'hot'
              WHEN cold > 0 THEN 'cold' ELSE 'comfortable' END AS verdict,
         CASE WHEN n_other = 0 THEN NULL
              WHEN hot > 0 AND cold_other > 0 THEN 'strange' WHEN hot > 0 THEN 'hot'
              WHEN cold_other > 0 THEN 'cold' ELSE 'comfortable' END AS verdict_without_errors
  FROM c WHERE n_error_codes > 0
)
SELECT * FROM v WHERE verdict_without_errors IS NULL OR verdict <> verdict_without_errors
"""


def sensor_stuck_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor-days on which every counted reading (at least two) has the same value."""
    return quality.stuck_days(read_readings(spark, data_dir))


SENSOR_STUCK_DAYS_SQL = f"""
SELECT sensor_id, day, count(*) AS n_readings, min(temperature) AS temperature
FROM ({_COUNTED}) GROUP BY sensor_id, day
HAVING count(*) >= 2 AND min(temperature) = max(temperature)
"""


def site_hourly_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per site and whole UTC hour over the readings of its registered sensors."""
    counts = quality.site_round_counts(
        read_readings(spark, data_dir), read_sensors(spark, data_dir),
        "window_start", window_start(F.col("ts"), 3600),
    )
    out = with_verdict(counts).withColumn("window_end", shift(F.col("window_start"), 3600))
    return out.select(
        "site", "window_start", "window_end", "n_sensors", "n_readings", "hot_count", "cold_count",
        "is_hot", "is_cold", "verdict",
    )


SITE_HOURLY_VERDICTS_SQL = f"""
SELECT site, window_start, window_start + INTERVAL 1 HOUR AS window_end, n_sensors, n_readings,
       hot_count, cold_count, hot_count > 0 AS is_hot, cold_count > 0 AS is_cold, {_VERDICT} AS verdict
FROM (SELECT s.site, to_timestamp(floor(epoch_us(r.ts) / 3600000000) * 3600) AS window_start,
             count(DISTINCT r.sensor_id) AS n_sensors, count(*) AS n_readings,
             count(*) FILTER (WHERE r.temperature >= 90) AS hot_count,
             count(*) FILTER (WHERE r.temperature <= 32) AS cold_count
      FROM ({_COUNTED}) r JOIN sensors s ON r.sensor_id = s.sensor_id
      GROUP BY ALL)
"""


# Default plausible range of an outdoor temperature reading in degrees Fahrenheit;
# readings outside it (error codes, spikes) are set aside by plausible_daily_verdicts.
PLAUSIBLE_LOW = -60
PLAUSIBLE_HIGH = 150


def plausible_daily_verdicts(
    spark: SparkSession, data_dir: str, low: int = PLAUSIBLE_LOW, high: int = PLAUSIBLE_HIGH
) -> DataFrame:
    """Daily verdicts over physically plausible readings, next to the verdict over all readings.

    Readings outside ``[low, high]`` (device error codes, spikes) are counted
    in ``n_discarded`` and left out of the verdict; ``verdict`` is null when a
    day holds nothing plausible. ``raw_verdict`` is the verdict over every
    reading, as the rules alone give it.
    """
    hot, cold = default_rules()
    t = F.col("temperature")
    ok = t.between(low, high)
    days = rounds.with_day(rounds.counted_readings(read_readings(spark, data_dir)))
    counts = days.groupBy("sensor_id", "day").agg(
        F.count_if(ok).alias("n_readings"),
        F.count_if(~ok).alias("n_discarded"),
        F.count_if(ok & hot.matches(t)).alias("hot_count"),
        F.count_if(ok & cold.matches(t)).alias("cold_count"),
        F.count_if(hot.matches(t)).alias("raw_hot"),
        F.count_if(cold.matches(t)).alias("raw_cold"),
    )
    is_hot, is_cold = F.col("hot_count") > 0, F.col("cold_count") > 0
    return counts.select(
        "sensor_id", "day", "n_readings", "n_discarded", "hot_count", "cold_count",
        is_hot.alias("is_hot"), is_cold.alias("is_cold"),
        F.when(F.col("n_readings") > 0, classify(is_hot, is_cold)).alias("verdict"),
        classify(F.col("raw_hot") > 0, F.col("raw_cold") > 0).alias("raw_verdict"),
    )


PLAUSIBLE_DAILY_VERDICTS_SQL = f"""
SELECT sensor_id, day, n_readings, n_discarded, hot_count, cold_count,
       hot_count > 0 AS is_hot, cold_count > 0 AS is_cold,
       CASE WHEN n_readings = 0 THEN NULL ELSE {_VERDICT} END AS verdict,
       CASE WHEN raw_hot > 0 AND raw_cold > 0 THEN 'strange' WHEN raw_hot > 0 THEN 'hot'
            WHEN raw_cold > 0 THEN 'cold' ELSE 'comfortable' END AS raw_verdict
FROM (SELECT sensor_id, day,
             count(*) FILTER (WHERE temperature BETWEEN -60 AND 150) AS n_readings,
             count(*) FILTER (WHERE temperature NOT BETWEEN -60 AND 150) AS n_discarded,
             count(*) FILTER (WHERE temperature BETWEEN -60 AND 150 AND temperature >= 90) AS hot_count,
             count(*) FILTER (WHERE temperature BETWEEN -60 AND 150 AND temperature <= 32) AS cold_count,
             count(*) FILTER (WHERE temperature >= 90) AS raw_hot,
             count(*) FILTER (WHERE temperature <= 32) AS raw_cold
      FROM ({_COUNTED}) GROUP BY sensor_id, day)
"""


# Consecutive hot days after which a sensor raises a streak alert.
HOT_STREAK_ALERT_DAYS = 3


def hot_streak_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per sensor and run of consecutive hot days, on the day the run reaches three days."""
    daily = rounds.daily_verdicts(read_readings(spark, data_dir))
    return reports.streak_alerts(daily.where("is_hot"), HOT_STREAK_ALERT_DAYS)


HOT_STREAK_ALERTS_SQL = f"""
SELECT sensor_id, day, streak_start FROM (
  SELECT sensor_id, day, run,
         row_number() OVER (PARTITION BY sensor_id, run ORDER BY day) AS position,
         min(day) OVER (PARTITION BY sensor_id, run) AS streak_start
  FROM (SELECT sensor_id, day,
               day - CAST(row_number() OVER (PARTITION BY sensor_id ORDER BY day) AS INTEGER) AS run
        FROM ({_DAILY}) WHERE is_hot))
WHERE position = 3
"""


def sensor_daily_profile(
    spark: SparkSession, data_dir: str, low: int = PLAUSIBLE_LOW, high: int = PLAUSIBLE_HIGH
) -> DataFrame:
    """Per sensor-day over plausible readings: count, minimum, approximate median, maximum.

    The median comes from a mergeable quantile sketch (rank error about 1/10,000),
    so a sensor that sends a large share of all readings is summarised per task
    and never gathered whole into one place.
    """
    t = F.col("temperature")
    days = rounds.with_day(rounds.counted_readings(read_readings(spark, data_dir)))
    plausible = days.where(t.between(low, high))
    return plausible.groupBy("sensor_id", "day").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min(t).alias("min_temperature"),
        F.percentile_approx(t, 0.5, 10_000).alias("median_temperature"),
        F.max(t).alias("max_temperature"),
    )
