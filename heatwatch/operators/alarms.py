"""An alarm with levels that takes one step at a time and doesn't flicker around a threshold.

What a reading does depends on the level before it, so a sensor's history has to be
followed in order. Yet each stretch of readings is a function from the level before
it to the level after it, and such functions can be chained whatever happened
earlier. So readings are sorted into ranges of (sensor, time). Each range gives the
function of its first and of its last sensor, the only ones that other ranges
share. Chaining these few functions gives the level at which each range starts, and
all ranges then report their changes side by side. One busy sensor simply fills
many ranges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwatch.session import reliable_checkpoint

LEVELS = ("normal", "watch", "alarm")
CHANGES = "sensor_id bigint, ts timestamp, temperature int, from_level string, to_level string"


@dataclass(frozen=True)
class AlarmLimits:
    """Readings at or above ``watch`` and ``alarm`` raise the level by a step; at or below ``calm`` an alarm, at or below ``normal`` a watch ends."""

    watch: int = 85
    alarm: int = 90
    calm: int = 84
    normal: int = 79

    def __post_init__(self) -> None:
        if not (self.normal < self.watch and self.calm < self.alarm and self.normal < self.alarm):
            raise ValueError("each limit for going down must lie below the limits for going up")

    def steps(self, temperatures: np.ndarray) -> np.ndarray:
        """The level after each reading, for each of the three levels before it."""
        t = temperatures
        return np.stack([t >= self.watch, 1 + (t >= self.alarm) - (t <= self.normal).astype(int), 2 - (t <= self.calm).astype(int)], axis=1).astype(np.int8)


def changing_readings(rows: pd.DataFrame, limits: AlarmLimits) -> tuple[pd.DataFrame, list[list[int]]]:
    """The readings that can change a level, and their steps.

    The same step three times in a row does no more than twice, so of a long calm
    or hot stretch only two readings stay.
    """
    steps = limits.steps(rows["temperature"].to_numpy())
    sensor = rows["sensor_id"].to_numpy()
    repeats = np.zeros(len(rows), bool)
    if len(rows) > 2:
        same = (steps[1:] == steps[:-1]).all(axis=1) & (sensor[1:] == sensor[:-1])
        repeats[2:] = same[1:] & same[:-1]
    return rows[~repeats], steps[~repeats].tolist()


def alarm_changes(readings: DataFrame, limits: AlarmLimits = AlarmLimits(), partitions: int | None = None) -> DataFrame:
    """One row per change of a sensor's alarm level: the reading that caused it, ``from_level`` and ``to_level``.

    Sensors start at ``normal``. Readings of a sensor at the same time count as
    one with their highest temperature; rows without sensor, time or temperature
    are left out. ``partitions`` is the number of ranges.
    """
    spark = readings.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    single = readings.where("sensor_id is not null and ts is not null and temperature is not null")
    single = single.groupBy("sensor_id", "ts").agg(F.max("temperature").alias("temperature"))
    ranges = single.repartitionByRange(partitions, "sensor_id", "ts").sortWithinPartitions("sensor_id", "ts")
    # both passes must see the same ranges
    ranges = reliable_checkpoint(ranges.withColumn("part", F.spark_partition_id()))

    def compose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The functions of a range's first and last sensor."""
        part, found = None, []
        for batch in batches:
            if len(batch):
                part = int(batch["part"].iloc[0])
                rows, steps = changing_readings(batch, limits)
                for sensor, step in zip(rows["sensor_id"].tolist(), steps):
                    if not found or found[-1][0] != sensor:
                        del found[1:]
                        found.append((sensor, [0, 1, 2]))
                    found[-1] = (sensor, [step[level] for level in found[-1][1]])
        yield pd.DataFrame([(part, n, sensor, levels) for n, (sensor, levels) in enumerate(found)], columns=["part", "n", "sensor_id", "levels"])

    edges = ranges.mapInPandas(compose, "part int, n int, sensor_id bigint, levels array<int>")
    # at most two rows a range
    starts, sensor, level = {}, None, 0
    for edge in sorted(edges.collect()):
        if edge.sensor_id != sensor:
            sensor, level = edge.sensor_id, 0
        if edge.n == 0:
            starts[edge.part] = (sensor, level)
        level = edge.levels[level]

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sensor, level = None, 0
        for batch in batches:
            if not len(batch):
                continue
            if sensor is None:
                sensor, level = starts[int(batch["part"].iloc[0])]
            rows, steps = changing_readings(batch, limits)
            before, after = [], []
            for reading_sensor, step in zip(rows["sensor_id"].tolist(), steps):
                if reading_sensor != sensor:
                    sensor, level = reading_sensor, 0
                before.append(level)
                level = step[level]
                after.append(level)
            names, before, after = np.array(LEVELS, object), np.array(before), np.array(after)
            changed = before != after
            yield rows[changed][["sensor_id", "ts", "temperature"]].assign(from_level=names[before[changed]], to_level=names[after[changed]])

    return ranges.mapInPandas(report, CHANGES)
