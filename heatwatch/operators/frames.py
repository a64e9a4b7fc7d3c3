"""Device frames: validation, parsing, quarantine and per-frame verdicts.

A frame is one line of ``frame_size`` integers separated by ``", "``. A frame
is accepted whole or rejected whole:

* ``null_frame``  - the payload is null;
* ``short_frame`` - fewer than ``frame_size`` tokens;
* ``bad_token``   - one of the first ``frame_size`` tokens is not a strict
  signed 32-bit decimal;
* null reason     - accepted; tokens after the first ``frame_size`` are ignored.

Rule counts per frame are unrolled into ``frame_size`` plain column
expressions, so counting stays in Spark's generated code and frames are never
exploded to be judged. Nothing here shuffles except the explicit aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwatch.functions.rules import Rule, default_rules, with_verdict
from heatwatch.functions.text import first_line, parse_int, split_tokens
from heatwatch.functions.time import utc_date

FRAME_SIZE = 10

NULL_FRAME = "null_frame"
SHORT_FRAME = "short_frame"
BAD_TOKEN = "bad_token"


def parse_frames(
    frames: DataFrame, payload: str = "payload", frame_size: int = FRAME_SIZE
) -> DataFrame:
    """Add ``line``, ``tokens``, ``n_tokens``, ``readings`` and ``reason``.

    ``tokens`` holds the first ``frame_size`` pieces and ``n_tokens`` the count
    before truncation; ``readings`` is the array of parsed values for an
    accepted frame and null otherwise.

    Validation splits with a limit of ``frame_size + 1`` pieces, so the work
    per frame is bounded by its first ``frame_size`` tokens however long the
    line is; only ``n_tokens`` splits the whole line, and Catalyst prunes it
    from plans that do not select it. Validity is one ``exists`` over the
    parsed array, so a filter on ``reason`` that the optimizer pushes down
    repeats a single split rather than one per token.
    """
    line = F.col("line")
    head = split_tokens(line, limit=frame_size + 1)
    staged = frames.withColumn("line", first_line(F.col(payload)))
    staged = staged.withColumn("tokens", F.slice(head, 1, frame_size))
    staged = staged.withColumn(
        "_values", F.transform("tokens", lambda t: parse_int(t, "int"))
    )
    reason = (
        F.when(F.col(payload).isNull(), F.lit(NULL_FRAME))
        .when(F.size("tokens") < frame_size, F.lit(SHORT_FRAME))
        .when(F.exists("_values", lambda v: v.isNull()), F.lit(BAD_TOKEN))
    )
    out = staged.withColumns(
        {
            "n_tokens": F.when(line.isNotNull(), F.size(split_tokens(line))),
            "reason": reason,
        }
    )
    out = out.withColumn("readings", F.when(F.col("reason").isNull(), F.col("_values")))
    return out.drop("_values")


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull())


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull())


def explode_readings(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per reading of each accepted frame, with its zero-based ``pos``."""
    return accepted(parsed).select(*keep, F.posexplode("readings").alias("pos", "temperature"))


def frame_rule_counts(
    parsed: DataFrame, rules: list[Rule] | None = None, frame_size: int = FRAME_SIZE
) -> DataFrame:
    """Add ``n_readings`` and one ``<rule>_count`` per accepted frame, without exploding."""
    rules = rules if rules is not None else default_rules()
    counts = {"n_readings": F.lit(frame_size).cast("bigint")}
    for r in rules:
        hits = [
            F.when(r.matches(F.get(F.col("readings"), i)), 1).otherwise(0)
            for i in range(frame_size)
        ]
        total = hits[0]
        for h in hits[1:]:
            total = total + h
        counts[f"{r.name}_count"] = total.cast("bigint")
    return accepted(parsed).withColumns(counts)


def frame_verdicts(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Each accepted frame judged as one round."""
    counted = frame_rule_counts(parsed)
    return with_verdict(counted).select(
        *keep, "n_readings", "hot_count", "cold_count", "is_hot", "is_cold", "verdict"
    )


def daily_frame_verdicts(parsed: DataFrame, day_of: str = "received_at") -> DataFrame:
    """Verdict per sensor and UTC day of arrival over all accepted frame readings.

    Per-frame counts are summed directly, so the readings are never exploded
    and the shuffle carries one partial row per (sensor, day) and task.
    """
    counted = frame_rule_counts(parsed).withColumn("day", utc_date(F.col(day_of)))
    sums = counted.groupBy("sensor_id", "day").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("n_readings", "hot_count", "cold_count")]
    )
    return with_verdict(sums)


def reject_counts(parsed: DataFrame, distinct_frames: bool = True) -> DataFrame:
    """Rejected frames per sensor and reason (and distinct frame ids among them)."""
    aggs = [F.count(F.lit(1)).alias("n_frames")]
    if distinct_frames:
        aggs.append(F.count_distinct("frame_id").alias("n_distinct_frames"))
    return rejected(parsed).groupBy("sensor_id", "reason").agg(*aggs)


def first_arrivals(frames: DataFrame) -> DataFrame:
    """One row per ``frame_id``: the earliest arrival, ties broken by payload bytes (nulls first).

    A ``min`` over a struct ordered (received_at, payload present, payload, ...)
    picks the row; ``min`` aggregates partially, so a frame landed many times
    collapses inside each task before the shuffle.
    """
    pick = F.min(
        F.struct(
            F.col("received_at"),
            F.col("payload").isNotNull().alias("has_payload"),
            F.col("payload"),
            F.col("sensor_id"),
            F.col("sent_at"),
        )
    ).alias("first")
    return frames.groupBy("frame_id").agg(pick).select(
        "frame_id", "first.sensor_id", "first.sent_at", "first.received_at", "first.payload"
    )
