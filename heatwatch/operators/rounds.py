"""Rounds: grouping readings and judging each group.

``judge`` is the core operator. It evaluates every rule in one aggregation, so
the plan is a partial aggregate next to the scan, one exchange on the round
keys and a final aggregate. Partial aggregation also absorbs skew: a sensor
that sends a large share of all readings is collapsed to one row per task
before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatwatch.functions.rules import Rule, default_rules, message_for, rule_counts, with_verdict
from heatwatch.functions.time import shift, utc_date, window_start

VERDICT_COLUMNS = ["n_readings", "hot_count", "cold_count", "is_hot", "is_cold", "verdict"]


def counted_readings(readings: DataFrame, ts: str = "ts", temperature: str = "temperature") -> DataFrame:
    """Readings that can be judged: both time and value present."""
    return readings.where(F.col(ts).isNotNull() & F.col(temperature).isNotNull())


def with_day(df: DataFrame, ts: str = "ts", name: str = "day") -> DataFrame:
    """Add the UTC calendar date of ``ts``."""
    return df.withColumn(name, utc_date(F.col(ts)))


def with_window(df: DataFrame, seconds: int, ts: str = "ts", end: bool = True) -> DataFrame:
    """Add the epoch-aligned tumbling window ``[window_start, window_end)`` of ``ts``."""
    out = df.withColumn("window_start", window_start(F.col(ts), seconds))
    if end:
        out = out.withColumn("window_end", shift(F.col("window_start"), seconds))
    return out


def judge(
    readings: DataFrame,
    keys: list[str | Column],
    temperature: str = "temperature",
    rules: list[Rule] | None = None,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """One verdict row per group of ``keys``.

    Output: the keys, ``n_readings`` (non-null readings), one ``<rule>_count``
    per rule, any ``extra`` aggregates, then ``is_hot``, ``is_cold`` and
    ``verdict`` if the rules include ``hot`` and ``cold``. With no keys the whole input is one round; an empty input then
    gives no row (not a comfortable round of zero readings).
    """
    rules = rules if rules is not None else default_rules()
    aggs = {"n_readings": F.count(F.col(temperature))}
    aggs.update(rule_counts(F.col(temperature), rules))
    if extra:
        aggs.update(extra)
    grouped = readings.groupBy(*keys).agg(*[c.alias(n) for n, c in aggs.items()])
    if not keys:
        grouped = grouped.where(F.col("n_readings") > 0)
    return with_verdict(grouped) if {"hot", "cold"} <= {r.name for r in rules} else grouped


def rule_set(
    readings: DataFrame, keys: list[str | Column], predicates: Mapping[str, Column]
) -> DataFrame:
    """Counts and fired flags of any named boolean predicates, per group of ``keys``.

    One aggregation evaluates all predicates (one scan, one shuffle, no join):
    ``<name>_count`` is how many rows matched and ``<name>_fired`` whether any
    did. ``n_rows`` counts the group's rows.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(p).alias(f"{name}_count") for name, p in predicates.items()]
    out = readings.groupBy(*keys).agg(*aggs)
    return out.withColumns({f"{name}_fired": F.col(f"{name}_count") > 0 for name in predicates})


def daily_verdicts(readings: DataFrame, keys: tuple[str, ...] = ("sensor_id",)) -> DataFrame:
    """Verdict per key and UTC day over counted readings (nulls left out)."""
    counted = with_day(counted_readings(readings))
    out = judge(counted, [*keys, "day"])
    return out.select(*keys, "day", *VERDICT_COLUMNS)


def window_verdicts(
    readings: DataFrame, seconds: int, keys: tuple[str, ...] = (), ts: str = "ts"
) -> DataFrame:
    """Verdict per key and epoch-aligned tumbling window of ``seconds``."""
    counted = with_window(counted_readings(readings, ts=ts), seconds, ts=ts, end=False)
    out = judge(counted, [*keys, "window_start"])
    return out.withColumn("window_end", shift(F.col("window_start"), seconds)).select(
        *keys, "window_start", "window_end", *VERDICT_COLUMNS
    )


def with_message(verdicts: DataFrame) -> DataFrame:
    """Add the reply sentence of each verdict."""
    return verdicts.withColumn("message", message_for(F.col("verdict")))


def rule_alerts(
    verdicts: DataFrame, keys: list[str], rules: list[Rule] | None = None
) -> DataFrame:
    """One row per round and rule that fired: ``(keys..., rule, n_matches)``.

    The per-rule counts are unpivoted, so alerts come from the verdict table
    without touching the readings again.
    """
    rules = rules if rules is not None else default_rules()
    counts = verdicts.select(
        *keys, *[F.col(f"{r.name}_count").alias(r.name) for r in rules]
    )
    long = counts.unpivot(keys, [r.name for r in rules], "rule", "n_matches")
    return long.where(F.col("n_matches") > 0)


def verdict_mix(
    verdicts: DataFrame, keys: list[str], count_name: str, extra: dict[str, Column] | None = None
) -> DataFrame:
    """How many rounds fell under each verdict, per group of ``keys`` (plus ``extra`` aggregates)."""
    v = F.col("verdict")
    return verdicts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.count_if(v == "hot").alias("n_hot"),
        F.count_if(v == "cold").alias("n_cold"),
        F.count_if(v == "strange").alias("n_strange"),
        F.count_if(v == "comfortable").alias("n_comfortable"),
        *[c.alias(n) for n, c in (extra or {}).items()],
    )


def top_by_hot(readings: DataFrame, n: int = 10, key: str = "sensor_id") -> DataFrame:
    """The ``n`` keys with the most hot readings, ranked 1..n (ties by key).

    ``orderBy(...).limit(n)`` plans as a top-k (``TakeOrderedAndProject``):
    each task keeps only its best ``n`` rows, so no global sort happens.
    """
    counted = counted_readings(readings)
    per_key = judge(counted, [key]).select(key, "hot_count", "n_readings")
    top = per_key.orderBy(F.desc("hot_count"), F.asc(key)).limit(n)
    # At most n rows remain, so ranking them in one window partition is cheap.
    rank = F.row_number().over(Window.orderBy(F.desc("hot_count"), F.asc(key)))
    return top.select(rank.cast("int").alias("rank"), key, "hot_count", "n_readings")
