"""Per-sensor daily verdicts kept current from the reading stream.

Each micro-batch is reduced to counts per (sensor, day), which are appended to a
table of counts. Late readings therefore revise old days; no reading is dropped
for lateness, and whoever reads the verdicts finds one row per (sensor, day) at
all times. The table itself is the state, so the stream keeps no state store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from heatwatch.functions.rules import Rule, rule_counts, with_verdict
from heatwatch.operators.rounds import counted_readings, with_day
from heatwatch.sources.sinks import DAILY_VERDICTS
from heatwatch.streaming.counts import add_counts, current_counts, sum_up
from heatwatch.streaming.runner import start_batches

COUNTS = ["n_readings", "hot_count", "cold_count"]
SENSOR_DAYS = T.StructType([DAILY_VERDICTS[c] for c in ("sensor_id", "day", *COUNTS)])


def sensor_day_handler(table: str, rules: list[Rule] | None = None) -> Callable[[DataFrame, int], None]:
    """The per-micro-batch step: add the batch's sensor-day counts to ``table``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        t = F.col("temperature")
        days = with_day(counted_readings(batch)).groupBy("sensor_id", "day")
        add_counts(days.agg(F.count(t).alias("n_readings"), *[c.alias(n) for n, c in rule_counts(t, rules).items()]), table, batch_id)

    return handle


def upsert_sensor_days(
    readings: DataFrame, table: str, checkpoint: str, trigger: dict | None = None, rules: list[Rule] | None = None
) -> StreamingQuery:
    """Start the stream that keeps the sensor-day counts in ``table`` current.

    ``rules`` are the hot and the cold rule, with thresholds of your own. They must
    stay the same for the life of a table.
    """
    return start_batches(readings, sensor_day_handler(table, rules), checkpoint, trigger)


def current_sensor_days(spark: SparkSession, table: str) -> DataFrame:
    """The sensor-day verdicts as currently known."""
    return with_verdict(current_counts(spark, table, SENSOR_DAYS, COUNTS)).select(*DAILY_VERDICTS.names)


def sum_up_sensor_days(spark: SparkSession, table: str) -> None:
    """Store the totals so far, so that reading the table stays fast. May run beside the stream."""
    sum_up(spark, table, SENSOR_DAYS, COUNTS, "day")
