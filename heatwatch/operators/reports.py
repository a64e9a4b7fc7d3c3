"""Per-sensor histories built on the verdict table.

These run on judged rounds (one row per sensor-day), never on raw readings, so
each window partition holds one sensor's days: a size bounded by the calendar,
not by how many readings the sensor sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cumulative_report(
    rounds: DataFrame,
    key: str = "sensor_id",
    order: str = "day",
    last_n: int | None = None,
) -> DataFrame:
    """Running report per key: the messages of its rounds so far, oldest first.

    ``report`` concatenates the ``message`` of every round up to and including
    the current one (only the last ``last_n`` when given) with nothing between
    them; ``n_rounds`` is how many messages it holds.
    """
    start = Window.unboundedPreceding if last_n is None else -(last_n - 1)
    w = Window.partitionBy(key).orderBy(order).rowsBetween(start, Window.currentRow)
    return rounds.withColumns(
        {
            "n_rounds": F.count(F.lit(1)).over(w),
            "report": F.array_join(F.collect_list("message").over(w), ""),
        }
    )


def verdict_changes(rounds: DataFrame, key: str = "sensor_id", order: str = "day") -> DataFrame:
    """Rounds whose verdict differs from the key's previous round.

    The first round of each key has no previous one and gives no row; rounds
    missing in between do not matter, only the latest earlier round does.
    """
    w = Window.partitionBy(key).orderBy(order)
    with_prev = rounds.withColumns(
        {
            f"previous_{order}": F.lag(order).over(w),
            "previous_verdict": F.lag("verdict").over(w),
        }
    )
    return with_prev.where(
        F.col(f"previous_{order}").isNotNull() & (F.col("verdict") != F.col("previous_verdict"))
    ).select(key, order, "verdict", f"previous_{order}", "previous_verdict")


def longest_streak(days: DataFrame, key: str = "sensor_id", day: str = "day") -> DataFrame:
    """Longest run of consecutive calendar days per key; ties go to the earliest run.

    Gaps and islands: within a run, ``day - row_number`` is constant, so runs
    become ordinary groups. Picking the longest run is a ``min`` over a struct
    ordered by (-length, start), which aggregates partially before the shuffle.
    """
    w = Window.partitionBy(key).orderBy(day)
    numbered = days.select(key, day).withColumn(
        "run", F.date_sub(F.col(day), F.row_number().over(w).cast("int"))
    )
    runs = numbered.groupBy(key, "run").agg(
        F.min(day).alias("streak_start"),
        F.max(day).alias("streak_end"),
        F.count(F.lit(1)).alias("n_days"),
    )
    best = runs.groupBy(key).agg(
        F.min(
            F.struct(
                (-F.col("n_days")).alias("neg_days"),
                F.col("streak_start"),
                F.col("streak_end"),
                F.col("n_days"),
            )
        ).alias("best")
    )
    return best.select(key, "best.streak_start", "best.streak_end", "best.n_days")


def streak_alerts(days: DataFrame, length: int, key: str = "sensor_id", day: str = "day") -> DataFrame:
    """The day on which each run of consecutive calendar days reaches ``length`` days.

    Runs are found as in ``longest_streak``; within a run, days are numbered
    from its start, and the day numbered ``length`` raises the alert (one per
    run that long). Output: key, ``day``, ``streak_start``.
    """
    w = Window.partitionBy(key).orderBy(day)
    numbered = days.select(key, day).withColumn(
        "run", F.date_sub(F.col(day), F.row_number().over(w).cast("int"))
    )
    in_run = Window.partitionBy(key, "run").orderBy(day)
    positioned = numbered.withColumns(
        {"position": F.row_number().over(in_run), "streak_start": F.min(day).over(in_run)}
    )
    return positioned.where(F.col("position") == length).select(key, day, "streak_start")
