"""The event-table flagship against its SQL statement in DuckDB."""

from __future__ import annotations

from heatwatch.plans import events
from tests.conftest import assert_same_rows, duckdb_rows


def test_matches_sql(spark, data_dir):
    df = events.events_sensor_day_verdicts(spark, data_dir)
    assert_same_rows(df, duckdb_rows(data_dir, events.EVENTS_SENSOR_DAY_VERDICTS_SQL))
