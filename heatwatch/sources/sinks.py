"""Writers for verdict tables, record folders and the message bus.

Tables are parquet folders partitioned by a key such as ``day`` or
``batch_id``. Writes replace whole partitions (dynamic partition overwrite),
so rerunning a day or replaying a micro-batch replaces what it wrote before
instead of adding copies. Reads pass the declared schema, so a table that has
no rows yet still reads with the right columns and types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatwatch.session import adaptive_execution, path_exists

VERDICT_FIELDS = [
    T.StructField("n_readings", T.LongType()),
    T.StructField("hot_count", T.LongType()),
    T.StructField("cold_count", T.LongType()),
    T.StructField("is_hot", T.BooleanType()),
    T.StructField("is_cold", T.BooleanType()),
    T.StructField("verdict", T.StringType()),
]

DAILY_VERDICTS = T.StructType(
    [T.StructField("sensor_id", T.LongType()), *VERDICT_FIELDS, T.StructField("day", T.DateType())]
)

RECORDS = T.StructType(
    [
        T.StructField("sensor_id", T.LongType()),
        T.StructField("frame_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)


def replace_partitions(
    df: DataFrame, path: str, partition_by: list[str], rebalance: bool = True
) -> None:
    """Write ``df`` so that each partition it holds replaces the stored one.

    The ``rebalance`` hint lets adaptive execution group rows by partition
    value before writing, merging small groups and splitting large ones, so a
    partition gets a few well-sized files instead of one small file per task.
    Outputs known to be a handful of rows (one verdict per round) skip it.
    """
    with adaptive_execution(df.sparkSession):
        if rebalance:
            df = df.hint("rebalance", *partition_by)
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(path)
        )


def read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written table with its declared schema; empty when nothing was written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_daily_verdicts(verdicts: DataFrame, path: str) -> None:
    """Store per-sensor daily verdicts partitioned by day; rerun days replace their partition."""
    replace_partitions(verdicts.select(*DAILY_VERDICTS.fieldNames()), path, ["day"])


def read_daily_verdicts(spark: SparkSession, path: str) -> DataFrame:
    return read_back(spark, path, DAILY_VERDICTS)


def publish_records(
    records: DataFrame,
    target: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Publish bus records to a topic or a records folder.

    ``fmt="kafka"`` sends ``key``, ``value``, ``topic`` and ``headers`` through Spark's
    Kafka sink (``target`` is then the bootstrap servers; delivery is at least
    once). Any file format writes a folder, replacing its content, so a rerun
    does not duplicate records.
    """
    if fmt == "kafka":
        writer = records.select(*[c for c in ("key", "value", "topic", "headers") if c in records.columns]).write.format("kafka")
        writer = writer.option("kafka.bootstrap.servers", target)
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    writer = records.write.mode("overwrite").format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(target)


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
