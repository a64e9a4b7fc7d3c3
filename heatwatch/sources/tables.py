"""Declared schemas and readers for the tables the jobs work on.

Batch readers select the declared columns so that Catalyst prunes the parquet
scan to what a job needs; stream readers pass the declared schema because a
file stream cannot infer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from heatwatch.session import is_directory

SENSORS = T.StructType(
    [
        T.StructField("sensor_id", T.LongType()),
        T.StructField("device_code", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("installed_at", T.TimestampType()),
        T.StructField("retired_at", T.TimestampType()),
        T.StructField("reply_host", T.StringType()),
        T.StructField("reply_port", T.IntegerType()),
    ]
)

SENSOR_READINGS = T.StructType(
    [
        T.StructField("sensor_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("temperature", T.IntegerType()),
        T.StructField("frame_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

FRAMES = T.StructType(
    [
        T.StructField("frame_id", T.LongType()),
        T.StructField("sensor_id", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

# Columns of a record as the message-bus connector delivers them, with headers.
HEADER = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
TOPIC_RECORDS = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField("headers", T.ArrayType(HEADER)),
    ]
)

EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

SCHEMAS = {
    "sensors": SENSORS,
    "sensor_readings": SENSOR_READINGS,
    "frames": FRAMES,
    "topic_records": TOPIC_RECORDS,
    "events": EVENTS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of a table, projected to its declared columns."""
    schema = SCHEMAS[name]
    return spark.read.parquet(table_path(data_dir, name)).select(*schema.fieldNames())


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream read of a table's parquet files with the declared schema.

    A table stored as a folder ``<name>.parquet/`` is streamed file by file; a
    table stored as one file is picked out of ``data_dir`` by name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def read_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "frames")


def read_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records")


def read_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensors")


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "events")
