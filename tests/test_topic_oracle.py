"""Bus-record jobs against their SQL statements, run in DuckDB over the same files."""

from __future__ import annotations

import pytest

from heatwatch.plans import topic
from tests.conftest import assert_same_rows, duckdb_rows

JOBS = [
    "dedup_topic_records",
    "topic_dump_lines",
    "topic_record_values",
    "topic_window_verdicts",
    "topic_window_verdicts_strict",
    "round_messages",
    "topic_frame_verdicts",
    "record_key_rule_counts",
    "topic_partition_quality",
    "topic_sensor_daily_verdicts",
]


@pytest.mark.parametrize("job", JOBS)
def test_matches_sql(spark, data_dir, job):
    df = getattr(topic, job)(spark, data_dir)
    sql = getattr(topic, f"{job.upper()}_SQL")
    assert_same_rows(df, duckdb_rows(data_dir, sql))
