"""Jobs for running the service: against SQL over the tables, and on written-out rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from heatwatch.operators import episodes
from heatwatch.plans import archive, operations as jobs
from heatwatch.operators.rounds import daily_verdicts
from heatwatch.sources.tables import SENSOR_READINGS, SENSORS, read_readings
from tests.conftest import assert_same_rows, duckdb_rows

COLUMNS = {
    "clean_reading_archive": ["sensor_id", "ts", "temperature", "frame_id", "pos", "ingested_at", "day", "site", "model"],
    "false_alarm_days": ["sensor_id", "day", "verdict", "steady_verdict", "n_readings", "n_spikes"],
    "rule_change_impact": ["site", "verdict", "proposed_verdict", "n_sensor_days", "n_sensors"],
    "rule_episodes": ["sensor_id", "rule", "started_at", "ended_at", "n_matches", "peak"],
    "reply_delivery_log": [
        "sensor_id", "day", "revision", "reply_host", "reply_port", "verdict", "message", "due_at", "is_current"
    ],
    "site_weekly_report": [
        "site", "week", "n_sensors", "n_hot", "n_cold", "n_strange", "n_comfortable",
        "n_silent_days", "n_late", "n_frames", "n_rejected",
    ],
    "compact_reading_archive": ["sensor_id", "ts", "temperature", "frame_id", "pos", "ingested_at", "n_readings"],
    "verdict_table_versions": ["version", "n_sensor_days", "n_new", "n_revised"],
}


@pytest.mark.parametrize("job", COLUMNS)
def test_matches_sql(spark, data_dir, job):
    assert_same_rows(
        getattr(jobs, job)(spark, data_dir), duckdb_rows(data_dir, getattr(jobs, f"{job.upper()}_SQL")), COLUMNS[job]
    )


def at(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, minute)


def readings(spark, rows):
    """Readings of (sensor, time, temperature, arrival)."""
    return spark.createDataFrame([(s, t, v, 1, 0, i) for s, t, v, i in rows], SENSOR_READINGS)


def test_episode_crosses_midnight_and_ends_after_more_than_the_gap(spark):
    rows = [(1, t, v, at(4, 0)) for t, v in (
        (at(2, 23), 91), (at(3, 2), 99), (at(3, 2), 99), (at(3, 3), 50), (at(3, 5, 1), 90), (at(3, 6), 10),
    )]
    assert_same_rows(episodes.rule_episodes(readings(spark, rows), 3 * 3600), [
        (1, "hot", at(2, 23), at(3, 2), 3, 99), (1, "hot", at(3, 5, 1), at(3, 5, 1), 1, 90), (1, "cold", at(3, 6), at(3, 6), 1, 10),
    ])


def test_reruns_keep_replies_and_their_delivery_marks(spark, data_dir, tmp_path):
    path = str(tmp_path)
    log = jobs.reply_delivery_log(spark, data_dir, path)
    current = log.where("is_current").select("sensor_id", "day", "reply_host", "reply_port", "verdict", "message")
    assert_same_rows(current, archive.daily_replies(spark, data_dir).collect())
    rows = log.count()
    sent = jobs.undelivered_replies(spark, path).where("sensor_id % 2 = 0")
    n_owed, n_sent = jobs.undelivered_replies(spark, path).count(), sent.count()
    jobs.mark_delivered(sent, path)
    assert jobs.reply_delivery_log(spark, data_dir, path).count() == rows
    assert jobs.undelivered_replies(spark, path).count() == n_owed - n_sent


def test_clean_and_faulty_readings_add_up(spark, data_dir, tmp_path):
    for _ in range(2):
        clean = jobs.clean_reading_archive(spark, data_dir, str(tmp_path))
    faulty = jobs.faulty_readings(spark, str(tmp_path))
    assert clean.count() + faulty.count() == archive.dedup_readings(spark, data_dir).count()
    assert faulty.where("fault is null").count() == 0


def write_readings(spark, folder, rows) -> str:
    readings(spark, rows).write.mode("overwrite").parquet(f"{folder}/sensor_readings.parquet")
    spark.createDataFrame([(1, "a", "site", "m", at(1, 0), None, "host", 80)], SENSORS).write.mode("overwrite").parquet(f"{folder}/sensors.parquet")
    return str(folder)


def test_reruns_over_corrected_data_leave_no_old_row(spark, tmp_path):
    """A day's one faulty reading turns out to be another day's, and a sensor's readings go away."""
    tables, out = tmp_path / "tables", str(tmp_path / "out")
    for rows, clean, faulty, replies in (
        ([(1, at(2, 5), -999, at(2, 5)), (1, at(4, 5), 95, at(4, 5))], 1, 1, 2),
        ([(1, at(3, 5), 60, at(3, 5))], 1, 0, 1),
    ):
        data_dir = write_readings(spark, tables, rows)
        assert jobs.clean_reading_archive(spark, data_dir, out).count() == clean
        assert jobs.faulty_readings(spark, out).count() == faulty
        assert jobs.reply_delivery_log(spark, data_dir, f"{out}/replies").count() == replies


def test_each_version_is_the_table_of_its_date(spark, data_dir, tmp_path):
    path = str(tmp_path)
    for _ in range(2):
        jobs.verdict_table_versions(spark, data_dir, path)
    daily = archive.daily_sensor_verdicts(spark, data_dir)
    assert_same_rows(jobs.verdicts_as_of(spark, path), daily.collect(), daily.columns)
    day = dt.date(2026, 3, 10)
    known = read_readings(spark, data_dir).where(F.col("ingested_at") < F.lit(at(11, 0)))
    assert_same_rows(jobs.verdicts_as_of(spark, path, day), daily_verdicts(known).collect())
    assert jobs.verdicts_as_of(spark, path, dt.date(2020, 1, 1)).count() == 0


def test_live_alerts_are_raised_once(spark, data_dir):
    alerts = jobs.live_rule_alerts(spark, data_dir)
    assert_same_rows(alerts.select("sensor_id", "day", "rule"), duckdb_rows(data_dir, jobs.LIVE_RULE_ALERT_KEYS_SQL))


def test_compacting_step_by_step_counts_nothing_twice(spark, tmp_path):
    """The cutoff moves on, an old reading arrives late, and each run is repeated."""
    rows = [(1, at(2, 5, m), 95, at(2, 6)) for m in (0, 0, 7)] + [(1, at(4, 5), 60, at(4, 6)), (1, at(2, 5, 9), 95, at(5, 1)), (1, at(6, 5), 20, at(6, 6))]
    data_dir, table = write_readings(spark, tmp_path / "tables", rows), str(tmp_path / "out")
    for day, cutoff, counts in ((4, 3, [3, 1]), (5, 5, [4, 1]), (6, 5, [4, 1, 1])):
        for _ in range(2):
            got = jobs.compact_reading_archive(spark, data_dir, table, at(cutoff, 0), at(day, 23))
            assert [r["n_readings"] for r in got.orderBy("ts").collect()] == counts
    assert_same_rows(got, jobs.compact_reading_archive(spark, data_dir, None, at(5, 0)).collect())
    empty = write_readings(spark, tmp_path / "none", [])
    assert jobs.compact_reading_archive(spark, empty, str(tmp_path / "new")).count() == 0
