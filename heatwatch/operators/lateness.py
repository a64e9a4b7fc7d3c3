"""Late data: how arrival order changes what a streaming job would have said.

``late_day_revisions`` compares a day's verdict as known shortly after the day
closed with the final verdict. ``watermark_drops`` replays the archive in
arrival order and finds readings an event-time watermark would discard.

The watermark needs, for every reading, the largest event time among readings
that arrived strictly earlier: a prefix maximum in arrival order. It is
computed as a distributed scan, never in one task:

1. collapse readings to one row per arrival instant (partial aggregation, so
   a burst of readings sharing one arrival time cannot skew a task);
2. range-partition the arrival instants, so partition ``i`` holds an interval
   of arrival times entirely before partition ``i + 1``;
3. take a running maximum inside each partition (a window per partition);
4. carry each partition's maximum forward over the partitions, a window over
   as many rows as there are partitions (the ranged instants are checkpointed
   first, so every branch sees the same partition numbers);
5. join the resulting watermark back to the readings by arrival instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatwatch.functions.rules import classify, default_rules
from heatwatch.functions.time import MICROS_PER_DAY, MICROS_PER_SECOND
from heatwatch.operators.rounds import counted_readings, with_day
from heatwatch.session import reliable_checkpoint


def late_day_revisions(readings: DataFrame, grace_seconds: int = 3600) -> DataFrame:
    """Sensor-days whose provisional verdict differs from the final one.

    The provisional verdict uses only readings archived before the day's end
    (next UTC midnight) plus the grace period; it is null when there are none.
    One aggregation computes both verdicts.
    """
    hot, cold = default_rules()
    t = F.col("temperature")
    rows = with_day(counted_readings(readings))
    deadline = (F.unix_date("day").cast("bigint") + F.lit(1)) * F.lit(MICROS_PER_DAY) + F.lit(
        grace_seconds * MICROS_PER_SECOND
    )
    on_time = F.unix_micros("ingested_at") < deadline
    counts = rows.groupBy("sensor_id", "day").agg(
        F.count_if(hot.matches(t)).alias("hot"),
        F.count_if(cold.matches(t)).alias("cold"),
        F.count_if(on_time).alias("n_on_time"),
        F.count_if(on_time & hot.matches(t)).alias("hot_on_time"),
        F.count_if(on_time & cold.matches(t)).alias("cold_on_time"),
        F.count_if(~on_time).alias("n_late"),
    )
    final = classify(F.col("hot") > 0, F.col("cold") > 0)
    provisional = F.when(
        F.col("n_on_time") > 0, classify(F.col("hot_on_time") > 0, F.col("cold_on_time") > 0)
    )
    judged = counts.select(
        "sensor_id",
        "day",
        provisional.alias("provisional_verdict"),
        final.alias("final_verdict"),
        "n_late",
    )
    return judged.where(
        F.col("provisional_verdict").isNull()
        | (F.col("provisional_verdict") != F.col("final_verdict"))
    )


def arrival_watermark(rows: DataFrame, arrival: str, event: str, partitions: int) -> DataFrame:
    """Per distinct arrival instant: the largest event time that arrived strictly earlier.

    ``rows`` holds BIGINT microsecond columns ``arrival`` and ``event``; the
    result has ``arrival`` and ``prior_max`` (null for the first instant).
    """
    instants = rows.groupBy(arrival).agg(F.max(event).alias("instant_max"))
    ranged = instants.repartitionByRange(partitions, arrival).withColumn(
        "part", F.spark_partition_id()
    )
    # Both branches below must see the same partition numbers, so the ranged
    # instants are written out once (a reliable checkpoint) and read twice.
    ranged = reliable_checkpoint(ranged)
    inside = Window.partitionBy("part").orderBy(arrival).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("local_prior", F.max("instant_max").over(inside))
    part_max = ranged.groupBy("part").agg(F.max("instant_max").alias("part_max"))
    across = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carry = part_max.select("part", F.max("part_max").over(across).alias("carried"))
    # ``carry`` has one row per partition of the range exchange: a bounded size.
    return local.join(F.broadcast(carry), "part").select(
        arrival, F.greatest("carried", "local_prior").alias("prior_max")
    )


def watermark_drops(
    readings: DataFrame, delay_seconds: int = 3600, partitions: int | None = None
) -> DataFrame:
    """Per sensor-day: readings an event-time watermark of ``delay_seconds`` would drop.

    Replaying in arrival order, a reading is dropped when its event time is
    earlier than (largest event time among strictly earlier arrivals) minus the
    delay. Only sensor-days with at least one dropped reading are returned.
    """
    spark = readings.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = with_day(counted_readings(readings)).select(
        "sensor_id",
        "day",
        F.unix_micros("ts").alias("event_us"),
        F.unix_micros("ingested_at").alias("arrival_us"),
    )
    mark = arrival_watermark(rows, "arrival_us", "event_us", partitions)
    dropped = F.col("event_us") < F.col("prior_max") - F.lit(delay_seconds * MICROS_PER_SECOND)
    per_day = (
        rows.join(mark, "arrival_us")
        .groupBy("sensor_id", "day")
        .agg(
            F.count_if(dropped).alias("n_dropped"),
            F.count(F.lit(1)).alias("n_readings"),
        )
    )
    return per_day.where(F.col("n_dropped") > 0)
