"""Physical plans: shuffles, pruning and pushdown; exact checks of the custom scans."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from heatwatch.operators import lateness
from heatwatch.plans import archive, frames, topic
from heatwatch.sources.tables import SENSOR_READINGS
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def smallest():
    return os.path.join(data_root(), "sf0.001")


def test_flagship_has_one_exchange_and_a_pruned_scan(spark, smallest):
    df = archive.daily_sensor_verdicts(spark, smallest)
    plan = _plan(df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<sensor_id:bigint,ts:timestamp,temperature:int>" in scan
    assert "IsNotNull(ts)" in scan and "IsNotNull(temperature)" in scan


def test_frame_parsing_does_not_shuffle(spark, smallest):
    for job in (frames.frame_parse, frames.frame_readings, frames.frame_verdicts, frames.frame_rejects):
        plan = _plan(job(spark, smallest))
        assert "Exchange" not in plan, job.__name__
        assert "EvalPython" not in plan


def test_topic_filter_reaches_the_scan(spark, smallest):
    plan = _plan(topic.topic_window_verdicts(spark, smallest))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "EqualTo(topic,temperature)" in scan
    # headers and key are not needed for window rounds, so they are never read
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint,timestamp:timestamp>" in scan


def _brute_force_drops(rows, delay_us):
    dropped = []
    for r in rows:
        earlier = [q["ts"] for q in rows if q["in"] < r["in"]]
        dropped.append(bool(earlier) and r["ts"] < max(earlier) - delay_us)
    return dropped


def test_watermark_prefix_scan_matches_brute_force(spark):
    rng = random.Random(3)
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(400):
        arrival = base + dt.timedelta(minutes=rng.randrange(0, 600))  # many ties
        event = arrival - dt.timedelta(minutes=rng.choice([0, 1, 5, 30, 90, 200]))
        rows.append((1 + i % 3, event, 50, None, None, arrival))
    df = spark.createDataFrame(rows, SENSOR_READINGS)
    got = lateness.watermark_drops(df, 3600, partitions=7)
    got_total = sum(r.n_dropped for r in got.collect())
    plain = [{"ts": int(r[1].timestamp() * 1e6), "in": int(r[5].timestamp() * 1e6)} for r in rows]
    assert got_total == sum(_brute_force_drops(plain, 3600 * 1_000_000))
    assert got_total > 0


def test_flagship_runs_in_two_generated_code_stages(spark, smallest):
    df = archive.daily_sensor_verdicts(spark, smallest)
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert "*(1) HashAggregate" in final and "*(2) HashAggregate" in final
    assert "*(1) Filter" in final and "*(2) Project" in final


def test_topic_jobs_shuffle_typed_fields_only(spark, data_dir):
    """Headers and binary values are decoded before records are deduplicated."""
    from heatwatch.plans import topic

    plan = topic.topic_frame_verdicts(spark, data_dir)._jdf.queryExecution().optimizedPlan().toString()
    aggregates = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert aggregates and not any(f"{c}#" in line.split("], [")[0] for line in aggregates for c in ("headers", "value"))
