"""Distinct sensors and arrival delays of any span of days, from sketches stored per site and day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatwatch.functions.time import delay_micros
from heatwatch.operators.rounds import with_day

SITE_DAYS = T.StructType(
    [
        T.StructField("site", T.StringType()),
        T.StructField("n_readings", T.LongType()),
        T.StructField("sensors", T.BinaryType()),
        T.StructField("delays", T.BinaryType()),
        T.StructField("day", T.DateType()),
    ]
)
#: Sizes of the sketches: about 0.8 % error for distinct sensors, 0.3 % of the ranks for delays.
SENSORS_SIZE, DELAYS_SIZE = 14, 800
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def summarize_site_days(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """One row per site and UTC day: the number of readings, a sketch of their sensors and one of their delays.

    Readings are summarised per sensor and day before they meet the registry, so a
    busy sensor never gathers in one task.
    """
    delay = delay_micros(F.col("ingested_at"), F.col("ts"))
    sensor_days = (
        with_day(readings.where("ts is not null"))
        .groupBy("sensor_id", "day")
        .agg(F.count(F.lit(1)).alias("n_readings"), F.kll_sketch_agg_bigint(delay, F.lit(DELAYS_SIZE)).alias("delays"))
    )
    return (
        sensor_days.join(sensors.select("sensor_id", "site"), "sensor_id")
        .groupBy("site", "day")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            F.hll_sketch_agg("sensor_id", F.lit(SENSORS_SIZE)).alias("sensors"),
            F.kll_merge_agg_bigint("delays", F.lit(DELAYS_SIZE)).alias("delays"),
        )
        .select(*SITE_DAYS.fieldNames())
    )


def span_statistics(site_days: DataFrame, spans: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Per site and span of days (both inclusive): readings, distinct sensors, and quantiles of the delay in seconds."""
    listed = F.array(*[F.struct(F.lit(a).alias("first_day"), F.lit(b).alias("last_day")) for a, b in spans])
    holding = F.filter(listed, lambda s: F.col("day").between(s["first_day"], s["last_day"]))
    merged = (
        site_days.select("*", F.inline(holding))
        .groupBy("site", "first_day", "last_day")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            F.hll_sketch_estimate(F.hll_union_agg("sensors")).cast("double").alias("approx_sensors"),
            F.kll_merge_agg_bigint("delays", F.lit(DELAYS_SIZE)).alias("delays"),
        )
    )
    quantile = lambda q: F.kll_sketch_get_quantile_bigint("delays", F.lit(q)) / F.lit(1_000_000.0)
    return merged.select(
        "site", "first_day", "last_day", "n_readings", "approx_sensors", *[quantile(q).alias(name) for name, q in QUANTILES.items()]
    )
