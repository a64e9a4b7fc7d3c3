"""Data-quality operators over the reading archive and the sensor registry.

Joins with the registry always come after aggregating the readings, so what
meets the registry is one row per sensor (or sensor-day), not one per reading.
Spark's adaptive execution then broadcasts the smaller side only when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and falls back
to a shuffle join above it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwatch.functions.rules import Rule, rule_counts
from heatwatch.functions.time import delay_micros, floor_div, utc_date
from heatwatch.operators.rounds import counted_readings, with_day


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct combination of all columns (nulls compare equal).

    ``distinct`` plans as a hash aggregate with a partial step, so repeated rows
    collapse inside each task before the shuffle, whatever their number.
    """
    return df.distinct()


def unknown_sensors(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Sensor ids that send readings but are missing from the registry."""
    per_sensor = readings.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    registered = (
        sensors.select("sensor_id").where(F.col("sensor_id").isNotNull())
        .withColumn("registered", F.lit(True))
    )
    # A left join on the aggregated side (rather than an anti join, which the
    # optimizer would push below the aggregation) keeps the readings reduced to
    # one row per sensor before they meet the registry, whatever its size.
    joined = per_sensor.join(registered, "sensor_id", "left")
    return joined.where(F.col("registered").isNull()).drop("registered")


def service_days(sensors: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """(sensor_id, day, site) for every day in ``[first_day, last_day]`` a sensor was in service.

    In service on day d means installed before the end of d and not retired by
    the start of d. Each sensor expands to its own range of days with
    ``sequence``, so no cross join with a calendar is needed.
    """
    start = F.greatest(F.lit(first_day), utc_date(F.col("installed_at")))
    # retired_at > midnight of d  <=>  d <= UTC date of (retired_at - 1 microsecond)
    retired_last = utc_date(F.timestamp_micros(F.unix_micros("retired_at") - F.lit(1)))
    end = F.least(F.lit(last_day), F.coalesce(retired_last, F.lit(last_day)))
    days = F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 DAY")))
    return sensors.select(
        "sensor_id", "site", F.explode(days).alias("day")
    ).select("sensor_id", "day", "site")


def silent_days(
    sensors: DataFrame, readings: DataFrame, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """In-service sensor-days without any reading, the rounds that get no verdict."""
    active = service_days(sensors, first_day, last_day)
    heard = (
        with_day(readings.where(F.col("ts").isNotNull()))
        .where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
        .select("sensor_id", "day")
        .distinct()
    )
    return active.join(heard, ["sensor_id", "day"], "left_anti")


def stuck_days(readings: DataFrame, min_readings: int = 2) -> DataFrame:
    """Sensor-days with at least ``min_readings`` readings, all of the same value.

    A device that repeats one value all day is likely frozen; its verdict for
    that day says more about the device than about the weather. ``min`` equal
    to ``max`` replaces a distinct count, so the check aggregates partially.
    """
    t = F.col("temperature")
    per_day = with_day(counted_readings(readings)).groupBy("sensor_id", "day").agg(
        F.count(F.lit(1)).alias("n_readings"), F.min(t).alias("low"), F.max(t).alias("high")
    )
    stuck = per_day.where((F.col("n_readings") >= min_readings) & (F.col("low") == F.col("high")))
    return stuck.select("sensor_id", "day", "n_readings", F.col("low").alias("temperature"))


def frame_completeness(readings: DataFrame, frame_size: int = 10) -> DataFrame:
    """Per sensor: frames seen, frames with every position, and rows.

    Each frame's positions are folded into a bit mask with ``bit_or``; a frame
    is complete when all ``frame_size`` bits are set. This replaces a distinct
    over positions with a partial aggregate.
    """
    full = (1 << frame_size) - 1
    pos = F.col("pos")
    bit = F.when(
        pos.between(0, frame_size - 1), F.call_function("shiftleft", F.lit(1), pos)
    ).otherwise(F.lit(0))
    frames = (
        readings.where(F.col("frame_id").isNotNull())
        .groupBy("sensor_id", "frame_id")
        .agg(F.bit_or(bit).alias("mask"), F.count(F.lit(1)).alias("n_rows"))
    )
    return frames.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_frames"),
        F.count_if(F.col("mask") == full).alias("n_complete"),
        F.sum("n_rows").cast("bigint").alias("n_rows"),
    )


def late_counts(readings: DataFrame, lateness_seconds: int = 600) -> DataFrame:
    """Per sensor-day: readings, readings archived later than the lateness, largest delay."""
    delay = delay_micros(F.col("ingested_at"), F.col("ts"))
    rows = with_day(readings.where(F.col("ts").isNotNull())).withColumn("delay_us", delay)
    out = rows.groupBy("sensor_id", "day").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(F.col("delay_us") > F.lit(lateness_seconds * 1_000_000)).alias("n_late"),
        F.max("delay_us").alias("max_delay_us"),
    )
    return out.select(
        "sensor_id",
        "day",
        "n_readings",
        "n_late",
        floor_div(F.col("max_delay_us"), 1_000_000).alias("max_delay_seconds"),
    )


def approx_distinct_per_day(readings: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct sensors per day (HyperLogLog++) with the exact row count."""
    rows = with_day(readings.where(F.col("ts").isNotNull()))
    return rows.groupBy("day").agg(
        F.approx_count_distinct("sensor_id", relative_sd).cast("double").alias("approx_sensors"),
        F.count(F.lit(1)).alias("n_readings"),
    )


def arrival_delay_quantiles(
    readings: DataFrame, probabilities: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Per day: approximate quantiles of archive delay in seconds (rank error <= 1/accuracy)."""
    delay = delay_micros(F.col("ingested_at"), F.col("ts")) / F.lit(1_000_000.0)
    rows = with_day(readings.where(F.col("ts").isNotNull())).withColumn("delay", delay)
    q = F.percentile_approx("delay", list(probabilities), accuracy)
    out = rows.groupBy("day").agg(F.count(F.lit(1)).alias("n_readings"), q.alias("q"))
    names = [f"p{round(p * 100):d}" for p in probabilities]
    return out.select(
        "day", "n_readings", *[F.col("q")[i].alias(n) for i, n in enumerate(names)]
    )


def registered_daily(daily: DataFrame, sensors: DataFrame, columns: list[str]) -> DataFrame:
    """Join per-sensor rounds with registry columns; unregistered sensors drop out."""
    return daily.join(sensors.select("sensor_id", *columns), "sensor_id", "inner")


def site_round_counts(
    readings: DataFrame,
    sensors: DataFrame,
    round_col: str = "day",
    round_expr: Column | None = None,
    rules: list[Rule] | None = None,
) -> DataFrame:
    """Per (site, round) counts over registered sensors, aggregated per sensor first.

    The round is the UTC day by default, or any column expression of the
    reading (for example an hourly window start) named ``round_col``.
    """
    counted = counted_readings(readings)
    counted = with_day(counted) if round_expr is None else counted.withColumn(round_col, round_expr)
    per_sensor = (
        counted
        .groupBy("sensor_id", round_col)
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            *[c.alias(n) for n, c in rule_counts(F.col("temperature"), rules).items()],
        )
    )
    joined = registered_daily(per_sensor, sensors, ["site"])
    sums = [c for c in per_sensor.columns if c not in ("sensor_id", round_col)]
    return joined.groupBy("site", round_col).agg(
        F.count(F.lit(1)).alias("n_sensors"),
        *[F.sum(c).cast("bigint").alias(c) for c in sums],
    )

