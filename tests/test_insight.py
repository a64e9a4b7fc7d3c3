"""Daily curves, level shifts, copied frames, site summaries and record lookups against plain computations."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from heatwatch.operators.series import hourly_series
from heatwatch.plans import insight
from heatwatch.sources.tables import read_readings, read_sensors
from tests.conftest import assert_same_rows, duckdb_rows

START = dt.datetime(2026, 3, 2)


def test_spans_stay_within_their_error(spark, data_dir, tmp_path):
    found = {(r.site, r.first_day, r.last_day): r for r in insight.site_span_statistics(spark, data_dir, path=str(tmp_path)).collect()}
    readings = read_readings(spark, data_dir).where("ts is not null").join(read_sensors(spark, data_dir).select("sensor_id", "site"), "sensor_id")
    rows = [(r.site, r.ts.date(), r.sensor_id, (r.ingested_at - r.ts).total_seconds()) for r in readings.collect()]
    expected = 0
    for first, last in insight.SPANS:
        for site in {r[0] for r in rows}:
            inside = [r for r in rows if r[0] == site and first <= r[1] <= last]
            if not inside:
                continue
            expected += 1
            got, n, sensors = found[site, first, last], len(inside), len({r[2] for r in inside})
            assert got.n_readings == n and abs(got.approx_sensors - sensors) <= 0.05 * sensors
            delays = sorted(r[3] for r in inside)
            for q in (50, 90, 99):
                low, high = np.searchsorted(delays, got[f"p{q}"] - 1e-9), np.searchsorted(delays, got[f"p{q}"] + 1e-9, "right")
                assert low - 1 - 0.01 * n <= q / 100 * n <= high + 1 + 0.01 * n
    assert len(found) == expected


def test_lookups_read_the_frames_asked_for(spark, data_dir, tmp_path):
    found = insight.frame_record_lookup(spark, data_dir, path=str(tmp_path))
    assert_same_rows(found, duckdb_rows(data_dir, insight.FRAME_RECORD_LOOKUP_SQL), insight.FRAME_RECORDS.fieldNames())
    one = found.first().frame_id
    asked = insight.frame_records(spark, str(tmp_path), [one, one, -5])
    assert_same_rows(asked, found.where(F.col("frame_id") == one).collect())
    assert "PushedFilters: [In(frame_id" in asked._jdf.queryExecution().toString()
    assert insight.frame_records(spark, str(tmp_path), []).count() == 0


def test_short_gaps_are_filled(spark):
    rows = [(1, 0.1, 50), (1, 0.9, 70), (1, 3, 66), (1, 8, 10), (1, 12, 14), (2, 5.5, 1), (2, -1, 99), (2, 24, 99)]
    readings = spark.createDataFrame([(s, START + dt.timedelta(hours=h), t) for s, h, t in rows], "sensor_id bigint, ts timestamp, temperature int")
    at = lambda h: START.replace(tzinfo=dt.timezone.utc) + dt.timedelta(hours=h)
    lines = [(0, 2, 60, "measured"), (1, 0, 62, "filled"), (2, 0, 64, "filled"), (3, 1, 66, "measured")]
    lines += [(h, 0, None, "missing") for h in range(4, 8)] + [(8, 1, 10, "measured")]
    lines += [(h, 0, h + 2, "filled") for h in range(9, 12)] + [(12, 1, 14, "measured")]
    want = [(1, at(h), n, t, state) for h, n, t, state in lines] + [(2, at(5), 1, 1, "measured")]
    assert_same_rows(hourly_series(readings, at(0), at(24)), want)
