"""What the daily verdict table said on each day, as readings arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatwatch.functions.rules import rule_counts, with_verdict
from heatwatch.functions.time import utc_date
from heatwatch.operators.rounds import VERDICT_COLUMNS, counted_readings, with_day

KEY = ["sensor_id", "day"]
COUNTS = ["n_readings", "hot_count", "cold_count"]


def verdict_changes_by_arrival(readings: DataFrame) -> DataFrame:
    """The row of each sensor-day after each date on which readings for it arrived (``version``).

    Readings are reduced to one row per sensor-day and arrival date first, so the
    running totals see few rows however busy a sensor is. ``is_new`` marks a
    sensor-day's first row, ``is_revised`` a verdict other than the one before.
    """
    arrived = (
        with_day(counted_readings(readings))
        .where(F.col("ingested_at").isNotNull())
        .groupBy(*KEY, utc_date(F.col("ingested_at")).alias("version"))
        .agg(F.count(F.lit(1)).alias("n_readings"), *[c.alias(n) for n, c in rule_counts(F.col("temperature")).items()])
    )
    so_far = Window.partitionBy(*KEY).orderBy("version")
    running = arrived.withColumns({c: F.sum(c).over(so_far) for c in COUNTS})
    before = F.lag("verdict").over(so_far)
    return with_verdict(running).withColumns({"is_new": before.isNull(), "is_revised": F.coalesce(before != F.col("verdict"), F.lit(False))})


def verdict_versions(changes: DataFrame) -> DataFrame:
    """Every version of the verdict table in full: each row is repeated until a later one takes its place."""
    dates = changes.select("version").distinct()
    # one row of a few thousand dates at most
    calendar = dates.agg(F.array_sort(F.collect_set("version")).alias("dates"))
    until = F.lead("version").over(Window.partitionBy(*KEY).orderBy("version"))
    lasting = changes.withColumn("until", until).join(F.broadcast(calendar))
    valid = F.filter("dates", lambda d: (d >= F.col("version")) & (F.col("until").isNull() | (d < F.col("until"))))
    return lasting.select(F.explode(valid).alias("version"), *KEY, *VERDICT_COLUMNS)
