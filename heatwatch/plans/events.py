"""Sensor-day verdicts over a generic event table.

Any table of (entity, time, number) can feed the rule engine: each user is
taken as a sensor and the floored value as its temperature. The event time has
no time zone, so the day is its plain calendar date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.operators.rounds import VERDICT_COLUMNS, judge
from heatwatch.sources.tables import read_events


def events_as_readings(events: DataFrame) -> DataFrame:
    """``(sensor_id, day, temperature)`` from ``(user_id, ts, value)``; incomplete rows left out.

    A value that is not a number counts as missing. ``temperature`` is a BIGINT, so large values stay readings.
    """
    rows = events.where(
        F.col("value").isNotNull() & ~F.isnan("value") & F.col("ts").isNotNull() & F.col("user_id").isNotNull()
    )
    return rows.select(
        F.col("user_id").alias("sensor_id"),
        F.to_date("ts").alias("day"),
        F.floor("value").alias("temperature"),
    )


def events_sensor_day_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per user-as-sensor and day over floored event values."""
    readings = events_as_readings(read_events(spark, data_dir))
    return judge(readings, ["sensor_id", "day"]).select("sensor_id", "day", *VERDICT_COLUMNS)


EVENTS_SENSOR_DAY_VERDICTS_SQL = """
SELECT sensor_id, day, n_readings, hot_count, cold_count,
       hot_count > 0 AS is_hot, cold_count > 0 AS is_cold,
       CASE WHEN hot_count > 0 AND cold_count > 0 THEN 'strange'
            WHEN hot_count > 0 THEN 'hot' WHEN cold_count > 0 THEN 'cold'
            ELSE 'comfortable' END AS verdict
FROM (SELECT user_id AS sensor_id, CAST(ts AS DATE) AS day, count(*) AS n_readings,
             count(*) FILTER (WHERE floor(value) >= 90) AS hot_count,
             count(*) FILTER (WHERE floor(value) <= 32) AS cold_count
      FROM events WHERE value IS NOT NULL AND NOT isnan(value) AND ts IS NOT NULL AND user_id IS NOT NULL
      GROUP BY ALL)
"""
