"""One regular series of hours per sensor from irregular readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatwatch.functions.time import delay_micros, window_start

HOUR = 3600


def hourly_series(readings: DataFrame, start: dt.datetime, end: dt.datetime, longest_gap: int = 3) -> DataFrame:
    """``sensor_id, hour, n_readings, temperature, state``: every UTC hour from a sensor's first reading to its last in ``[start, end)``.

    Hours with readings are ``measured`` and hold their mean. Up to ``longest_gap``
    empty hours in a row are ``filled`` along the straight line between the measured
    hours beside them; longer runs are ``missing``. Readings shrink to one row per
    hour first; each then adds the empty hours that follow it.
    """
    inside = (F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end))
    measured = readings.where(inside).groupBy("sensor_id", window_start(F.col("ts"), HOUR).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("temperature").alias("mean")
    )
    onward = Window.partitionBy("sensor_id").orderBy("hour")
    steps = F.coalesce(delay_micros(F.lead("hour").over(onward), F.col("hour")) / F.lit(HOUR * 1_000_000), F.lit(1)).cast("int")
    spread = measured.select("*", steps.alias("steps"), F.lead("mean").over(onward).alias("next_mean")).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("steps") - 1)).alias("i")
    )
    state = F.when(F.col("i") == 0, "measured").when(F.col("steps") - 1 <= longest_gap, "filled").otherwise("missing")
    between = F.col("mean") + (F.col("next_mean") - F.col("mean")) * F.col("i") / F.col("steps")
    return spread.withColumn("state", state).select(
        "sensor_id",
        F.timestamp_micros(F.unix_micros("hour") + F.col("i").cast("bigint") * F.lit(HOUR * 1_000_000)).alias("hour"),
        F.when(F.col("i") == 0, F.col("n")).otherwise(0).cast("bigint").alias("n_readings"),
        F.when(F.col("state") == "measured", F.col("mean")).when(F.col("state") == "filled", between).alias("temperature"),
        "state",
    )
