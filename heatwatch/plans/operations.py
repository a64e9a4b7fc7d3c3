"""Jobs for the people who run the service: clean data, false alarms, threshold changes, replies owed, weekly reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatwatch.functions.rules import Rule, default_rules
from heatwatch.operators import compaction, episodes, history, operations
from heatwatch.operators.rounds import VERDICT_COLUMNS
from heatwatch.plans.archive import (
    _COUNTED,
    _DAILY,
    _MESSAGE,
    RULE_ALERTS_SQL,
    SERVICE_FIRST_DAY,
    SERVICE_LAST_DAY,
    SILENT_SENSOR_DAYS_SQL,
)
from heatwatch.plans.frames import _PARSED
from heatwatch.session import new_run_dir
from heatwatch.sources.sinks import DAILY_VERDICTS, read_back
from heatwatch.sources.tables import SENSOR_READINGS, read_frames, read_readings, read_sensors, read_table_stream
from heatwatch.sources.versions import last_version, publish_version, publish_versions, read_version, versions
from heatwatch.streaming import alerts
from heatwatch.streaming.runner import AVAILABLE_NOW, await_completion

#: The week that forecasts are made for starts here.
FORECAST_START = dt.datetime(2026, 3, 23, tzinfo=dt.timezone.utc)

#: Older readings are kept as hourly counts.
COMPACT_BEFORE = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)

_DAY = T.StructField("day", T.DateType())
CLEAN_READINGS = T.StructType(
    [*SENSOR_READINGS.fields, T.StructField("site", T.StringType()), T.StructField("model", T.StringType()), _DAY]
)
FAULTY_READINGS = T.StructType([*SENSOR_READINGS.fields, T.StructField("fault", T.StringType()), _DAY])
COMPACT_READINGS = T.StructType([*SENSOR_READINGS.fields, T.StructField("n_readings", T.LongType())])
REPLY_LOG = T.StructType(
    [
        T.StructField("sensor_id", T.LongType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("reply_host", T.StringType()),
        T.StructField("reply_port", T.IntegerType()),
        T.StructField("verdict", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("due_at", T.TimestampType()),
        T.StructField("is_current", T.BooleanType()),
        _DAY,
    ]
)
REPLY_KEY = ["sensor_id", "day", "revision"]
DELIVERIES = T.StructType([REPLY_LOG[c] for c in REPLY_KEY] + [T.StructField("delivered_at", T.TimestampType())])


def clean_reading_archive(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write distinct fault-free readings with their sensor's site and model by day, and return them.

    The table is ``<path>/clean``; faulty readings go to ``<path>/quarantine``
    with their fault. A rerun replaces the whole content of both.
    """
    path = path or new_run_dir(spark, "clean_readings")
    clean, faulty = operations.split_faults(read_readings(spark, data_dir))
    sensors = read_sensors(spark, data_dir).select("sensor_id", "site", "model")
    described = clean.join(sensors, "sensor_id", "left").select(*CLEAN_READINGS.names)
    publish_version(described.hint("rebalance", "day"), f"{path}/clean", partition_by=["day"])
    publish_version(faulty.select(*FAULTY_READINGS.names).hint("rebalance", "day"), f"{path}/quarantine", partition_by=["day"])
    return read_version(spark, f"{path}/clean", CLEAN_READINGS).select(*SENSOR_READINGS.names, "day", "site", "model")


def faulty_readings(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine of the clean reading table below ``path``."""
    return read_version(spark, f"{path}/quarantine", FAULTY_READINGS)


CLEAN_READING_ARCHIVE_SQL = f"""
SELECT r.sensor_id, r.ts, r.temperature, r.frame_id, r.pos, r.ingested_at, r.day, s.site, s.model
FROM (SELECT DISTINCT * FROM ({_COUNTED}) WHERE day <> DATE '1970-01-01' AND temperature <> -999) r
LEFT JOIN sensors s ON r.sensor_id = s.sensor_id
"""


def false_alarm_days(spark: SparkSession, data_dir: str, spike_degrees: int = 30) -> DataFrame:
    """Sensor-days whose verdict rests only on readings far from their hour's median."""
    days = operations.false_alarm_days(read_readings(spark, data_dir), spike_degrees)
    return days.select("sensor_id", "day", "verdict", "steady_verdict", "n_readings", "n_spikes")


def _verdict_sql(hot: str, cold: str) -> str:
    return f"CASE WHEN {hot} AND {cold} THEN 'strange' WHEN {hot} THEN 'hot' WHEN {cold} THEN 'cold' ELSE 'comfortable' END"


FALSE_ALARM_DAYS_SQL = f"""
SELECT * FROM (
  SELECT sensor_id, day, {_verdict_sql('max(temperature) >= 90', 'min(temperature) <= 32')} AS verdict,
         CASE WHEN count(calm) > 0 THEN
           {_verdict_sql('coalesce(max(calm) >= 90, false)', 'coalesce(min(calm) <= 32, false)')} END AS steady_verdict,
         count(*) AS n_readings, count(*) - count(calm) AS n_spikes
  FROM (SELECT *, CASE WHEN abs(temperature - m) < 30 THEN temperature END AS calm
        FROM (SELECT *, median(temperature) OVER (PARTITION BY sensor_id, epoch_us(ts) // 3600000000) AS m
              FROM ({_COUNTED})))
  GROUP BY sensor_id, day)
WHERE verdict IS DISTINCT FROM steady_verdict
"""


def rule_change_impact(
    spark: SparkSession, data_dir: str, current: list[Rule] | None = None, proposed: list[Rule] | None = None
) -> DataFrame:
    """Per site, past sensor-days by their verdict under the current and the proposed hot and cold rules."""
    return operations.threshold_impact(
        read_readings(spark, data_dir), read_sensors(spark, data_dir),
        current or default_rules(), proposed or default_rules(hot=95, cold=28),
    )


RULE_CHANGE_IMPACT_SQL = f"""
SELECT site, verdict, proposed_verdict, count(*) AS n_sensor_days, count(DISTINCT d.sensor_id) AS n_sensors
FROM (SELECT sensor_id, day, {_verdict_sql('max(temperature) >= 90', 'min(temperature) <= 32')} AS verdict,
             {_verdict_sql('max(temperature) >= 95', 'min(temperature) <= 28')} AS proposed_verdict
      FROM ({_COUNTED}) GROUP BY sensor_id, day) d LEFT JOIN sensors s ON d.sensor_id = s.sensor_id
GROUP BY site, verdict, proposed_verdict
"""


def rule_episodes(spark: SparkSession, data_dir: str, gap_seconds: int = 3 * 3600) -> DataFrame:
    """Each sensor's heat and cold spells, also across midnight: begin, end, matches and peak."""
    return episodes.rule_episodes(read_readings(spark, data_dir), gap_seconds)


RULE_EPISODES_SQL = f"""
WITH matches AS (
  SELECT sensor_id, 'hot' AS rule, ts, temperature FROM ({_COUNTED}) WHERE temperature >= 90
  UNION ALL SELECT sensor_id, 'cold', ts, temperature FROM ({_COUNTED}) WHERE temperature <= 32
), opened AS (
  SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 3 HOUR, true) AS opens FROM matches
  WINDOW w AS (PARTITION BY sensor_id, rule ORDER BY ts)
), numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY sensor_id, rule ORDER BY ts) AS episode FROM opened
)
SELECT sensor_id, rule, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_matches,
       CASE rule WHEN 'hot' THEN max(temperature) ELSE min(temperature) END AS peak
FROM numbered GROUP BY sensor_id, rule, episode
"""


def reply_delivery_log(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write every reply owed to a device endpoint, one row per verdict its day took, and return the log.

    The log is ``<path>/log``, whose whole content a rerun replaces. Marks of
    delivered messages lie beside it in ``<path>/deliveries`` and stay.
    """
    path = path or new_run_dir(spark, "reply_log")
    endpoints = read_sensors(spark, data_dir).where("reply_host is not null and reply_port is not null")
    owed = operations.verdict_revisions(read_readings(spark, data_dir)).join(
        endpoints.select("sensor_id", "reply_host", "reply_port"), "sensor_id"
    )
    publish_version(owed.select(*REPLY_LOG.names).hint("rebalance", "day"), f"{path}/log", partition_by=["day"])
    return read_version(spark, f"{path}/log", REPLY_LOG).select(
        *REPLY_KEY, "reply_host", "reply_port", "verdict", "message", "due_at", "is_current"
    )


def mark_delivered(replies: DataFrame, path: str) -> None:
    """Note that these rows of the log below ``path`` were delivered."""
    marks = replies.select(*REPLY_KEY, F.current_timestamp().alias("delivered_at"))
    marks.write.mode("append").parquet(f"{path}/deliveries")


def undelivered_replies(spark: SparkSession, path: str) -> DataFrame:
    """Current messages of the log below ``path`` that are still to be sent, or sent again after a revision."""
    delivered = read_back(spark, f"{path}/deliveries", DELIVERIES)
    return read_version(spark, f"{path}/log", REPLY_LOG).where("is_current").join(delivered, REPLY_KEY, "left_anti")


REPLY_DELIVERY_LOG_SQL = f"""
WITH known AS (
  SELECT *, greatest(ingested_at, (CAST(day + 1 AS TIMESTAMP) AT TIME ZONE 'UTC')) AS known_at FROM ({_COUNTED})
), states AS (
  SELECT DISTINCT sensor_id, day, known_at, {_verdict_sql('max(temperature) OVER w >= 90', 'min(temperature) OVER w <= 32')} AS verdict
  FROM known WINDOW w AS (PARTITION BY sensor_id, day ORDER BY known_at)
), changes AS (
  SELECT *, lag(verdict) OVER (PARTITION BY sensor_id, day ORDER BY known_at) AS before FROM states
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, day ORDER BY known_at) AS revision,
         count(*) OVER (PARTITION BY sensor_id, day) AS n
  FROM changes WHERE verdict IS DISTINCT FROM before
)
SELECT d.sensor_id, day, revision, reply_host, reply_port, verdict, {_MESSAGE} AS message, known_at AS due_at, revision = n AS is_current
FROM numbered d JOIN sensors s ON d.sensor_id = s.sensor_id WHERE reply_host IS NOT NULL AND reply_port IS NOT NULL
"""


def site_weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and week: verdicts, silent sensors, late readings and rejected frames."""
    return operations.site_weeks(
        read_readings(spark, data_dir), read_frames(spark, data_dir), read_sensors(spark, data_dir),
        SERVICE_FIRST_DAY, SERVICE_LAST_DAY,
    )


SITE_WEEKLY_REPORT_SQL = f"""
WITH facts AS (
  SELECT s.site, d.day, 'day' AS kind, d.sensor_id AS id, d.verdict AS detail FROM ({_DAILY}) d JOIN sensors s USING (sensor_id)
  UNION ALL SELECT site, day, 'silent', sensor_id, NULL FROM ({SILENT_SENSOR_DAYS_SQL})
  UNION ALL SELECT s.site, CAST(r.ts AT TIME ZONE 'UTC' AS DATE), 'late', r.sensor_id, NULL
    FROM sensor_readings r JOIN sensors s USING (sensor_id) WHERE r.ingested_at - r.ts > INTERVAL 10 MINUTE
  UNION ALL SELECT s.site, CAST(f.received_at AT TIME ZONE 'UTC' AS DATE), 'frame', f.frame_id, f.reason
    FROM ({_PARSED}) f JOIN sensors s USING (sensor_id)
)
SELECT site, CAST(date_trunc('week', day) AS DATE) AS week,
       count(DISTINCT id) FILTER (WHERE kind = 'day') AS n_sensors,
       count(*) FILTER (WHERE kind = 'day' AND detail = 'hot') AS n_hot,
       count(*) FILTER (WHERE kind = 'day' AND detail = 'cold') AS n_cold,
       count(*) FILTER (WHERE kind = 'day' AND detail = 'strange') AS n_strange,
       count(*) FILTER (WHERE kind = 'day' AND detail = 'comfortable') AS n_comfortable,
       count(*) FILTER (WHERE kind = 'silent') AS n_silent_days,
       count(*) FILTER (WHERE kind = 'late') AS n_late,
       count(DISTINCT id) FILTER (WHERE kind = 'frame') AS n_frames,
       count(DISTINCT id) FILTER (WHERE kind = 'frame' AND detail IS NOT NULL) AS n_rejected
FROM facts GROUP BY ALL
"""


def hot_day_forecast(spark: SparkSession, data_dir: str, start: dt.datetime = FORECAST_START) -> DataFrame:
    """How likely each sensor has a hot or a cold reading on each day of the week from ``start``."""
    return operations.rule_day_forecast(read_readings(spark, data_dir), start)


def verdict_table_versions(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Publish the daily verdict table as it stood at the end of each arrival date, and return what each version changed.

    ``verdicts_as_of`` reads a version. Running the job again replaces its versions one by one.
    """
    path = path or new_run_dir(spark, "verdict_versions")
    changes = history.verdict_changes_by_arrival(read_readings(spark, data_dir))
    publish_versions(history.verdict_versions(changes), path, "version")
    counts = changes.groupBy("version").agg(F.count_if("is_new").alias("n_new"), F.count_if("is_revised").alias("n_revised"))
    total = F.sum("n_new").over(Window.orderBy("version"))  # one row per arrival date
    return counts.select("version", total.alias("n_sensor_days"), "n_new", "n_revised")


def verdicts_as_of(spark: SparkSession, path: str, version: dt.date | None = None) -> DataFrame:
    """The daily verdict table below ``path`` as known at the end of a date, by default the last one."""
    schema = T.StructType([f for f in DAILY_VERDICTS.fields if f.name != "day"] + [_DAY])
    return read_version(spark, path, schema, version and version.isoformat()).select("sensor_id", "day", *VERDICT_COLUMNS)


VERDICT_TABLE_VERSIONS_SQL = f"""
WITH counted AS (SELECT *, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS arrived FROM ({_COUNTED})),
table_versions AS (
  SELECT version, sensor_id, day, {_verdict_sql('max(temperature) >= 90', 'min(temperature) <= 32')} AS verdict
  FROM (SELECT DISTINCT arrived AS version FROM counted) JOIN counted ON arrived <= version GROUP BY ALL
), compared AS (
  SELECT *, lag(verdict) OVER (PARTITION BY sensor_id, day ORDER BY version) AS before FROM table_versions
)
SELECT version, count(*) AS n_sensor_days, count(*) FILTER (WHERE before IS NULL) AS n_new,
       count(*) FILTER (WHERE before <> verdict) AS n_revised
FROM compared GROUP BY version
"""


def live_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per sensor, day and rule from the reading stream: hot, cold and device errors."""
    run = new_run_dir(spark, "rule_alerts")
    value = F.col("temperature")
    rules = {r.name: r.matches(value) for r in default_rules()}
    rules["device_error"] = value == operations.ERROR_CODE
    readings = read_table_stream(spark, data_dir, "sensor_readings")
    await_completion(alerts.alert_on_rules(readings, rules, f"{run}/alerts", f"{run}/checkpoint", AVAILABLE_NOW))
    return alerts.read_alerts(spark, f"{run}/alerts").drop("batch_id")


LIVE_RULE_ALERT_KEYS_SQL = f"""
SELECT sensor_id, day, rule FROM ({RULE_ALERTS_SQL})
UNION ALL SELECT DISTINCT sensor_id, day, 'device_error' FROM ({_COUNTED}) WHERE temperature = -999
"""


def compact_reading_archive(
    spark: SparkSession, data_dir: str, path: str | None = None, cutoff: dt.datetime = COMPACT_BEFORE, arrived_by: dt.datetime | None = None
) -> DataFrame:
    """Write the archive with readings before ``cutoff`` as hourly counts per temperature, and return it.

    Each run makes a complete version of the table, named after the last arrival
    in it. It takes the version before, and of the archive only what arrived since,
    up to ``arrived_by`` (by default everything). A run for the same arrivals
    replaces its version, so nothing counts twice. Readings that the last version
    but one holds are not read again and may be deleted from the archive; later
    ones must stay. Every reading needs its arrival time ``ingested_at``.
    """
    path = path or new_run_dir(spark, "compact_readings")
    arrival = F.unix_micros("ingested_at")
    readings = read_readings(spark, data_dir)
    if arrived_by is not None:
        readings = readings.where(F.col("ingested_at") <= F.lit(arrived_by))
    last = readings.agg(F.max(arrival).alias("last")).first()["last"]
    version = f"{last:020d}" if last is not None else last_version(spark, path)
    before = max((v for v in versions(spark, path) if version and v < version), default=None)
    rows = readings
    if before is not None:
        earlier = read_version(spark, path, COMPACT_READINGS, before)
        rows = readings.where(arrival > int(before)).withColumn("n_readings", F.lit(1).cast("bigint")).unionByName(earlier)
    if last is not None:
        publish_version(compaction.compact(rows, cutoff).select(*COMPACT_READINGS.names), path, version)
    return read_version(spark, path, COMPACT_READINGS, version)


COMPACT_READING_ARCHIVE_SQL = f"""
SELECT sensor_id, to_timestamp(epoch_us(ts) // 3600000000 * 3600) AS ts, temperature, NULL::BIGINT AS frame_id, NULL::INTEGER AS pos,
       NULL::TIMESTAMPTZ AS ingested_at, count(*) AS n_readings
FROM ({_COUNTED}) WHERE ts < TIMESTAMPTZ '2026-03-16 00:00:00+00' GROUP BY 1, 2, 3
UNION ALL SELECT sensor_id, ts, temperature, frame_id, pos, ingested_at, 1
FROM ({_COUNTED}) WHERE ts >= TIMESTAMPTZ '2026-03-16 00:00:00+00'
"""
