"""Jobs that keep small tables to answer from: daily curves, site summaries, records sorted for lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatwatch.functions.text import utf8_text
from heatwatch.operators import spans, usual
from heatwatch.operators.operations import split_faults
from heatwatch.operators.records import decode_records, unique_records
from heatwatch.operators.series import hourly_series
from heatwatch.session import new_run_dir
from heatwatch.sources.sinks import read_back, replace_partitions
from heatwatch.sources.tables import read_readings, read_sensors, read_topic_records
from heatwatch.sources.versions import publish_version, read_version

CURVES = T.StructType([T.StructField("sensor_id", T.LongType()), *[T.StructField(c, T.DoubleType()) for c in "abc"]])
FRAME_RECORDS = T.StructType(
    [
        T.StructField("frame_id", T.LongType()),
        T.StructField("sensor_id", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key_text", T.StringType()),
        T.StructField("value_text", T.StringType()),
    ]
)
_MONDAY = dt.date(2026, 3, 2)
#: The four weeks of March 2026, and all of them together.
WEEKS = [(_MONDAY + dt.timedelta(days=7 * i), _MONDAY + dt.timedelta(days=7 * i + 6)) for i in range(4)]
SPANS = [*WEEKS, (WEEKS[0][0], WEEKS[-1][1])]


def unusual_temperature_days(spark: SparkSession, data_dir: str, degrees: float = 20, path: str | None = None) -> DataFrame:
    """Each sensor's days judged against its own daily curve. The curves are written to ``path``."""
    path = path or new_run_dir(spark, "daily_curves")
    clean, _ = split_faults(read_readings(spark, data_dir))
    hourly = usual.hourly_counts(clean)
    publish_version(usual.daily_curves(hourly), path)
    return usual.unusual_days(hourly, read_version(spark, path, CURVES), degrees)


def site_span_statistics(
    spark: SparkSession, data_dir: str, periods: list[tuple[dt.date, dt.date]] | None = None, path: str | None = None
) -> DataFrame:
    """Readings, distinct sensors and arrival delays per site and span of days, from a summary stored in ``path``.

    The summary is partitioned by day: summarising more days leaves the others alone.
    """
    path = path or new_run_dir(spark, "site_days")
    summary = spans.summarize_site_days(read_readings(spark, data_dir), read_sensors(spark, data_dir))
    replace_partitions(summary, path, ["day"])
    return spans.span_statistics(read_back(spark, path, spans.SITE_DAYS), periods or SPANS)


def hourly_temperature_series(spark: SparkSession, data_dir: str, longest_gap: int = 3) -> DataFrame:
    """One row per sensor and hour of March 2026 (2nd to 29th) from its fault-free readings, with short gaps filled."""
    clean, _ = split_faults(read_readings(spark, data_dir))
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    return hourly_series(clean, start, start + dt.timedelta(days=28), longest_gap)


def store_frame_records(records: DataFrame, path: str, files: int | None = None) -> None:
    """Write the temperature records once, sorted by frame, so that a lookup skips files and row groups without its frames."""
    files = files or int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    decoded = decode_records(unique_records(records, columns=["key", "value", "timestamp", "headers"]))
    ordered = decoded.withColumn("value_text", utf8_text(F.col("value"))).select(*FRAME_RECORDS.fieldNames())
    ordered = ordered.where("frame_id is not null").repartitionByRange(files, "frame_id", "partition", "offset").sortWithinPartitions("frame_id")
    publish_version(ordered, path)


def frame_records(spark: SparkSession, path: str, frame_ids: list[int]) -> DataFrame:
    """All stored records of the given frames."""
    return read_version(spark, path, FRAME_RECORDS).where(F.col("frame_id").isin(sorted(set(frame_ids))))


def frame_record_lookup(spark: SparkSession, data_dir: str, frame_ids: list[int] | None = None, path: str | None = None) -> DataFrame:
    """The records of a few frames, by default the last frame of each topic partition."""
    path = path or new_run_dir(spark, "frame_records")
    store_frame_records(read_topic_records(spark, data_dir), path)
    if frame_ids is None:  # one for each partition of the topic
        last = read_version(spark, path, FRAME_RECORDS).groupBy("partition").agg(F.max_by("frame_id", "offset").alias("frame_id"))
        frame_ids = [r.frame_id for r in last.collect()]
    return frame_records(spark, path, frame_ids)


FRAME_RECORD_LOOKUP_SQL = """
WITH header_ids AS (
  SELECT DISTINCT "partition", "offset", "timestamp", decode(key) AS key_text, decode(value) AS value_text,
         TRY_CAST(decode(list_filter(headers, lambda h: h.key = 'sensor')[1].value) AS BIGINT) AS sensor_id,
         TRY_CAST(decode(list_filter(headers, lambda h: h.key = 'frame')[1].value) AS BIGINT) AS frame_id
  FROM topic_records WHERE topic = 'temperature'
)
SELECT frame_id, sensor_id, "partition", "offset", "timestamp", key_text, value_text FROM header_ids
WHERE frame_id IN (SELECT arg_max(frame_id, "offset") FROM header_ids WHERE frame_id IS NOT NULL GROUP BY "partition")
"""
