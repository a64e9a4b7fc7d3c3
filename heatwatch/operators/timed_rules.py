"""Verdicts under thresholds that differ by site and change over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatwatch.functions.rules import classify
from heatwatch.functions.time import utc_date, window_start
from heatwatch.operators.rounds import counted_readings

#: A table of thresholds: those of ``site`` hold from ``valid_from`` until its next row; no site means everywhere else.
TIMED_RULES = "site string, valid_from timestamp, hot int, cold int"


def latest_before(moments: DataFrame, facts: DataFrame, key: str, moment: str, known_from: str, values: list[str]) -> DataFrame:
    """Each distinct (key, moment) with the ``values`` of its key's latest fact at or before the moment, null if none.

    Moments and facts are put in one order of time, in which the last fact is
    carried on. Null keys count as one key.
    """
    fact = F.struct(*values)
    both = facts.select(key, F.col(known_from).alias(moment), F.lit(0).alias("asks"), fact.alias("fact")).unionByName(
        moments.select(key, moment).distinct().withColumn("asks", F.lit(1)), allowMissingColumns=True
    )
    carried = F.last("fact", ignorenulls=True).over(Window.partitionBy(key).orderBy(moment, "asks"))
    return both.withColumn("fact", carried).where("asks = 1").select(key, moment, *[F.col(f"fact.{v}").alias(v) for v in values])


def timed_verdicts(readings: DataFrame, sensors: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per sensor and UTC day, each reading judged by the rule in force at its site when it was taken.

    Sites without a rule of their own at that time, sensors without a site and
    unregistered sensors follow the latest rule without a site; readings that no
    rule covers are neither hot nor cold.

    Within a clock hour in which no rule begins, all readings of a sensor have
    the same rule. They are counted per temperature before anything is joined, so
    a busy sensor shrinks in every task, and rules only meet distinct moments.
    """
    hour = lambda time: window_start(F.col(time), 3600).alias("hour")
    changes = rules.select(hour("valid_from")).distinct().withColumn("changes", F.lit(True))
    moment = F.when(F.col("changes"), F.col("ts")).otherwise(F.col("hour")).alias("moment")
    counted = (
        counted_readings(readings)
        .select("sensor_id", "ts", "temperature", hour("ts"))
        .join(changes, "hour", "left")
        .groupBy("sensor_id", moment, "temperature")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(sensors.select("sensor_id", "site"), "sensor_id", "left")
    )
    limits = ["hot", "cold"]
    general = latest_before(
        counted.select(F.lit(None).cast("string").alias("site"), "moment"), rules.where("site is null"), "site", "moment", "valid_from", limits
    )
    own = latest_before(counted.where("site is not null"), rules.where("site is not null"), "site", "moment", "valid_from", limits)
    renamed = lambda df, prefix: df.withColumnsRenamed({c: f"{prefix}_{c}" for c in limits})
    judged = counted.join(renamed(own, "own"), ["site", "moment"], "left").join(renamed(general, "general").drop("site"), "moment", "left")

    def limit(name: str) -> Column:
        return F.when(F.col("own_hot").isNotNull(), F.col(f"own_{name}")).otherwise(F.col(f"general_{name}"))

    matching = lambda hit: F.sum(F.when(hit, F.col("n")).otherwise(0)).cast("bigint")
    days = judged.groupBy("sensor_id", utc_date(F.col("moment")).alias("day")).agg(
        F.sum("n").cast("bigint").alias("n_readings"),
        matching(F.col("temperature") >= limit("hot")).alias("hot_count"),
        matching(F.col("temperature") <= limit("cold")).alias("cold_count"),
    )
    return days.withColumn("verdict", classify(F.col("hot_count") > 0, F.col("cold_count") > 0))
