"""Live alerts: the first reading of each sensor-day that matches a rule."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from heatwatch.operators.episodes import rule_matches
from heatwatch.operators.rounds import counted_readings, with_day
from heatwatch.sources.sinks import read_back, replace_partitions, with_batch_id
from heatwatch.streaming.runner import start_batches

ALERTS = T.StructType(
    [
        T.StructField("sensor_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("rule", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("temperature", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def alert_on_rules(
    readings: DataFrame, predicates: Mapping[str, Column], path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append one alert per sensor, day and named predicate to ``path`` when its first match arrives.

    The state holds one key per alert ever raised, so late readings never raise
    one again. A replayed batch replaces the alerts it wrote before.
    """
    matches = rule_matches(with_day(counted_readings(readings)), predicates)
    first = matches.select(*ALERTS.fieldNames()[:-1]).dropDuplicates(["sensor_id", "day", "rule"])

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_partitions(with_batch_id(batch, batch_id), path, ["batch_id"])

    return start_batches(first, write, checkpoint, trigger)


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    return read_back(spark, path, ALERTS)
