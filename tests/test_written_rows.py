"""Jobs over a small written-out archive, with every expected row given."""

from __future__ import annotations

import datetime as dt

import pytest

from heatwatch.functions.rules import MESSAGES
from heatwatch.plans import archive, frames, operations
from heatwatch.sources.tables import FRAMES, SENSOR_READINGS, SENSORS
from tests.conftest import assert_same_rows

SECOND, THIRD = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
at = lambda day, hour, minute=0: dt.datetime(2026, 3, day, hour, minute)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Sensor 1 is hot on the second and serves until the fourth; 2 takes no replies; 7 isn't registered."""
    folder = str(tmp_path_factory.mktemp("tables"))
    sensors = [
        (1, "a", "yard", "m", at(1, 0), at(4, 0), "host", 80),
        (2, "b", "yard", "m", at(28, 12), None, None, 80),
        (3, "c", None, "m", at(29, 23), None, "host", None),
    ]
    readings = [(1, at(2, 5), 60 + pos, 11, pos, at(2, 5)) for pos in range(10)]
    readings += [
        (1, at(2, 6), 95, 12, 0, at(3, 2)),  # late: the day was comfortable before
        (1, at(2, 6), 95, 12, 0, at(3, 2)),
        (1, None, 50, 12, 1, at(3, 2)),
        (2, at(2, 7), -999, None, None, at(2, 7)),
        (2, at(2, 8), 70, 13, 4, at(2, 8, 10)),
        (7, at(3, 1), 40, 14, 0, at(3, 1, 11)),
    ]
    received = [
        (1, 1, None, at(2, 9), "second"), (1, 1, None, at(2, 8), "first"), (1, 1, None, at(2, 8), "first"), (2, 1, None, at(2, 8), None), (2, 1, None, at(2, 8), "x"),
    ]
    for name, rows, schema in (("sensors", sensors, SENSORS), ("sensor_readings", readings, SENSOR_READINGS), ("frames", received, FRAMES)):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


EXPECTED = {
    archive.site_daily_verdicts: [("yard", SECOND, 2, 14, 2, 1, True, True, "strange")],
    archive.daily_replies: [(1, SECOND, "host", 80, "hot", MESSAGES["hot"])],
    archive.silent_sensor_days: [(1, THIRD, "yard"), (2, dt.date(2026, 3, 28), "yard"), (2, dt.date(2026, 3, 29), "yard"), (3, dt.date(2026, 3, 29), None)],
    archive.unknown_sensor_readings: [(7, 1, at(3, 1), at(3, 1))],
    archive.frame_completeness: [(1, 2, 1, 13), (2, 1, 0, 1), (7, 1, 0, 1)],
    archive.late_reading_counts: [(1, SECOND, 12, 2, 72_000), (2, SECOND, 2, 0, 600), (7, THIRD, 1, 1, 660)],
    archive.late_day_revisions: [(1, SECOND, "comfortable", "hot", 2)],
    operations.rule_change_impact: [("yard", "hot", "hot", 1, 1), ("yard", "cold", "cold", 1, 1), (None, "comfortable", "comfortable", 1, 1)],
    frames.dedup_frames: [(1, 1, None, at(2, 8), "first"), (2, 1, None, at(2, 8), None)],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_every_row(spark, tables, job):
    assert_same_rows(job(spark, tables), EXPECTED[job])


def test_days_judged_by_error_codes(spark, tables):
    found = [(r.sensor_id, r.day, r.n_error_codes) for r in archive.error_code_verdicts(spark, tables).collect()]
    assert found == [(2, SECOND, 1)]
