"""Rules with periods of validity and alarm levels: against SQL and plain loops."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from heatwatch.operators.alarms import LEVELS, AlarmLimits, alarm_changes
from heatwatch.operators.timed_rules import TIMED_RULES, timed_verdicts
from heatwatch.sources.tables import SENSORS
from tests.conftest import assert_same_rows

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def readings(spark, rows):
    """Readings of (sensor, hours since the start, temperature)."""
    return spark.createDataFrame([(s, START + dt.timedelta(hours=h), t) for s, h, t in rows], "sensor_id bigint, ts timestamp, temperature int")


def test_a_rule_that_starts_at_noon_splits_the_day(spark):
    sensors = spark.createDataFrame([(1, "a", "yard", "m", None, None, None, None), (2, "b", None, "m", None, None, None, None)], SENSORS)
    rules = spark.createDataFrame([("yard", START + dt.timedelta(hours=12), 60, 10), (None, START + dt.timedelta(hours=6), 80, 20)], TIMED_RULES)
    rows = [(s, h, 70) for s in (1, 2, 3) for h in (0, 11.9999, 12, 12.5, 23)] + [(1, 5, 99), (1, 7, 85), (2, 7, 15)]
    day = START.date()
    assert_same_rows(timed_verdicts(readings(spark, rows), sensors, rules), [
        (1, day, 7, 4, 0, "hot"), (2, day, 6, 0, 1, "cold"), (3, day, 5, 0, 0, "comfortable"),
    ])


def plain_changes(rows, limits: AlarmLimits):
    """One sensor after the other, one reading after the other."""
    highest = {}
    for s, h, t in rows:
        highest[s, h] = max(t, highest.get((s, h), t))
    found, levels = [], {}
    for (s, h), t in sorted(highest.items()):
        before = levels.get(s, 0)
        up = t >= (limits.watch, limits.alarm, 10**9)[before]
        down = t <= (-(10**9), limits.normal, limits.calm)[before]
        levels[s] = before + up - down
        if up or down:
            found.append((s, START + dt.timedelta(hours=h), t, LEVELS[before], LEVELS[levels[s]]))
    return found


@pytest.mark.parametrize("sensors, partitions", [(1, 7), (30, 4), (3, 40)])
def test_alarm_levels_follow_each_sensor_across_ranges(spark, sensors, partitions):
    rng = random.Random(sensors)
    rows = [(rng.randrange(sensors), rng.randrange(2000), rng.choice([70, 79, 80, 84, 85, 86, 89, 90, 95])) for _ in range(3000)]
    for limits in (AlarmLimits(), AlarmLimits(watch=80, alarm=86, calm=79, normal=79)):
        found = alarm_changes(readings(spark, rows).repartition(5), limits, partitions)
        assert_same_rows(found, plain_changes(rows, limits))


def test_alarm_example_and_no_readings(spark):
    rows = [(1, h, t) for h, t in enumerate((95, 95, 86, 84, 80, 79))]
    steps = [(r.from_level, r.to_level) for r in alarm_changes(readings(spark, rows)).orderBy("ts").collect()]
    assert steps == [("normal", "watch"), ("watch", "alarm"), ("alarm", "watch"), ("watch", "normal")]
    assert alarm_changes(readings(spark, rows).limit(0)).count() == 0
    with pytest.raises(ValueError):
        AlarmLimits(watch=79)
