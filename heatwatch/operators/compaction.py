"""Smaller archives: old readings as hourly counts of each temperature, from which every verdict still follows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwatch.functions.time import window_start

READING = ["sensor_id", "ts", "temperature", "frame_id", "pos", "ingested_at"]
HOUR = ["sensor_id", "ts", "temperature"]


def compact(readings: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """``readings`` with a time and a value, those before ``cutoff`` merged per sensor, hour and temperature.

    ``n_readings`` tells how many readings a row stands for. Rows that have it
    already, from an earlier call, keep their weight, so results can be compacted
    again with a later cutoff or together with new readings.
    """
    if "n_readings" not in readings.columns:
        readings = readings.withColumn("n_readings", F.lit(1).cast("bigint"))
    known = readings.where("ts is not null and temperature is not null").select(*READING, "n_readings")
    old = known.where(F.col("ts") < F.lit(cutoff)).withColumn("ts", window_start(F.col("ts"), 3600))
    hours = old.groupBy(*HOUR).agg(F.sum("n_readings").alias("n_readings"))
    empty = [F.lit(None).cast(known.schema[c].dataType).alias(c) for c in READING if c not in HOUR]
    return hours.select(*HOUR, *empty, "n_readings").unionByName(known.where(F.col("ts") >= F.lit(cutoff)))
