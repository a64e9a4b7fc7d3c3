"""Archive jobs against their SQL statements, run in DuckDB over the same files."""

from __future__ import annotations

import pytest

from heatwatch.plans import archive
from tests.conftest import assert_same_rows, duckdb_rows

JOBS = [
    "daily_sensor_verdicts",
    "sensor_hourly_verdicts",
    "global_two_second_verdicts",
    "rule_alerts",
    "daily_verdict_mix",
    "sensor_verdict_summary",
    "top_hot_sensors",
    "reading_rule_flags",
    "verdict_report_history",
    "verdict_report_last_week",
    "verdict_changes",
    "hot_day_streaks",
    "dedup_readings",
    "unknown_sensor_readings",
    "silent_sensor_days",
    "site_daily_verdicts",
    "daily_replies",
    "frame_completeness",
    "late_reading_counts",
    "late_day_revisions",
    "watermark_dropped_readings",
    "write_daily_verdicts",
    "readings_to_records",
    "error_code_verdicts",
    "sensor_stuck_days",
    "site_hourly_verdicts",
    "plausible_daily_verdicts",
    "hot_streak_alerts",
]


@pytest.mark.parametrize("job", JOBS)
def test_matches_sql(spark, data_dir, job):
    df = getattr(archive, job)(spark, data_dir)
    sql = getattr(archive, f"{job.upper()}_SQL")
    assert_same_rows(df, duckdb_rows(data_dir, sql))


def test_hourly_counts_add_up_to_daily(spark, data_dir):
    """Merging rounds: the hourly counts of a sensor-day sum to its daily counts."""
    from pyspark.sql import functions as F

    from heatwatch.functions.time import utc_date

    hourly = archive.sensor_hourly_verdicts(spark, data_dir).groupBy(
        "sensor_id", utc_date(F.col("window_start")).alias("day")
    ).agg(*[F.sum(c).cast("bigint").alias(c) for c in ("n_readings", "hot_count", "cold_count")])
    daily = archive.daily_sensor_verdicts(spark, data_dir).select(
        "sensor_id", "day", "n_readings", "hot_count", "cold_count"
    )
    assert_same_rows(hourly, daily.collect())
