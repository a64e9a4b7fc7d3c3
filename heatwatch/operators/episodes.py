"""Spells of readings that match a rule: when they began and ended, and how extreme they were."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatwatch.functions.rules import Rule, default_rules
from heatwatch.functions.time import delay_micros
from heatwatch.operators.rounds import counted_readings, with_day


def rule_matches(readings: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """One row per reading and rule that it matches, with the rule's name in ``rule``."""
    names = F.array_compact(F.array(*[F.when(p, F.lit(name)) for name, p in predicates.items()]))
    return readings.withColumn("rule", F.explode(names))


def _joined_runs(runs: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Runs of the same keys joined where one starts at most the gap after the one before ends."""
    in_order = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    pause = delay_micros(F.col("started_at"), F.lag("ended_at").over(in_order))
    starts = runs.withColumn("opens", F.coalesce(pause > F.lit(gap_seconds * 1_000_000), F.lit(True)))
    numbered = starts.withColumn("run", F.count_if("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "run").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_matches").alias("n_matches"),
        F.max("highest").alias("highest"),
        F.min("lowest").alias("lowest"),
    ).drop("run")


def rule_episodes(readings: DataFrame, gap_seconds: int, rules: list[Rule] | None = None) -> DataFrame:
    """One row per sensor, rule and longest run of matches that are at most the gap apart.

    ``peak`` is the lowest value for rules that look for low values, else the
    highest. Runs are found within each day first and then joined across
    midnight, so the readings of a busy sensor spread over as many tasks as it
    has days.
    """
    rules = rules if rules is not None else default_rules()
    matches = rule_matches(
        with_day(counted_readings(readings)), {r.name: r.matches(F.col("temperature")) for r in rules}
    )
    single = matches.select(
        "sensor_id", "rule", "day", F.col("ts").alias("started_at"), F.col("ts").alias("ended_at"),
        F.lit(1).cast("bigint").alias("n_matches"),
        F.col("temperature").alias("highest"), F.col("temperature").alias("lowest"),
    )
    daily = _joined_runs(single, ["sensor_id", "rule", "day"], gap_seconds).drop("day")
    low = F.col("rule").isin([r.name for r in rules if r.op.startswith("<")])
    return _joined_runs(daily, ["sensor_id", "rule"], gap_seconds).select(
        "sensor_id", "rule", "started_at", "ended_at", "n_matches",
        F.when(low, F.col("lowest")).otherwise(F.col("highest")).alias("peak"),
    )
