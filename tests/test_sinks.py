"""Written tables: partition replacement on rerun, empty read-back, landing quarantine."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from heatwatch.operators import rounds
from heatwatch.sources import sinks
from heatwatch.sources.tables import read_readings
from tests.conftest import data_root, normalized


def test_rerunning_days_replaces_their_partitions(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    verdicts = rounds.daily_verdicts(read_readings(spark, data_dir))
    path = os.path.join(tempfile.mkdtemp(prefix="daily-"), "table")
    sinks.write_daily_verdicts(verdicts, path)
    first = normalized(sinks.read_daily_verdicts(spark, path).collect())
    sinks.write_daily_verdicts(verdicts, path)
    some_days = verdicts.where(F.dayofmonth("day").isin(2, 3, 17))
    sinks.write_daily_verdicts(some_days, path)
    again = normalized(sinks.read_daily_verdicts(spark, path).collect())
    assert first == again
    assert sum(first.values()) == verdicts.count()


def test_empty_table_reads_back_with_its_schema(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="empty-"), "never-written")
    df = sinks.read_daily_verdicts(spark, path)
    assert df.count() == 0
    assert df.schema == sinks.DAILY_VERDICTS


def test_plausible_verdicts_set_aside_codes_and_spikes(spark):
    from heatwatch.plans.archive import plausible_daily_verdicts
    from heatwatch.sources.tables import SENSOR_READINGS

    day = dt.datetime(2026, 3, 2, 8, tzinfo=dt.timezone.utc)
    other = dt.datetime(2026, 3, 3, 8, tzinfo=dt.timezone.utc)
    # Made-up readings: an error code and a spike beside normal values, and a day of nothing plausible.
    rows = [(1, day, 60, None, None, day), (1, day, -999, None, None, day),
            (1, day, 900, None, None, day), (1, day, None, None, None, day),
            (2, other, -999, None, None, other)]
    folder = tempfile.mkdtemp(prefix="plausible-")
    spark.createDataFrame(rows, SENSOR_READINGS).write.parquet(os.path.join(folder, "sensor_readings.parquet"))
    got = {
        r.sensor_id: (r.n_readings, r.n_discarded, r.verdict, r.raw_verdict)
        for r in plausible_daily_verdicts(spark, folder).collect()
    }
    assert got == {1: (1, 2, "comfortable", "strange"), 2: (0, 1, None, "cold")}
