"""Streaming jobs: final results, stop and restart, replayed batches, invalid-value policies."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from heatwatch.plans.archive import DAILY_SENSOR_VERDICTS_SQL
from heatwatch.plans.frames import FRAME_REJECTS_SQL
from heatwatch.plans.topic import TOPIC_WINDOW_VERDICTS_SQL
from heatwatch.sources.tables import SCHEMAS
from heatwatch.streaming import daily
from tests.conftest import data_root


def _split_table(name: str, parts: int) -> tuple[str, list]:
    """The sf0.001 table cut into ``parts`` arrival-ordered pieces, and a fresh source folder."""
    table = pq.read_table(os.path.join(data_root(), "sf0.001", f"{name}.parquet"))
    size = -(-table.num_rows // parts)
    pieces = [table.slice(i * size, size) for i in range(parts)]
    source = tempfile.mkdtemp(prefix="stream-src-")
    os.makedirs(os.path.join(source, f"{name}.parquet"))
    return source, pieces


def _land(source: str, name: str, pieces: list, start: int) -> None:
    for i, piece in enumerate(pieces):
        pq.write_table(piece, os.path.join(source, f"{name}.parquet", f"part-{start + i:03d}.parquet"))


def test_replayed_batch_adds_nothing(spark):
    """Running the same micro-batch twice leaves the counts of one run."""
    run = tempfile.mkdtemp(prefix="replay-")
    readings = spark.createDataFrame(
        [(1, dt.datetime(2026, 3, 2, 1), 95, None, None, dt.datetime(2026, 3, 2, 1))],
        SCHEMAS["sensor_readings"],
    )
    handle = daily.sensor_day_handler(f"{run}/table")
    handle(readings, 0)
    handle(readings, 0)
    rows = daily.current_sensor_days(spark, f"{run}/table").collect()
    assert [(r.n_readings, r.hot_count, r.verdict) for r in rows] == [(1, 1, "hot")]
    handle(readings, 1)
    rows = daily.current_sensor_days(spark, f"{run}/table").collect()
    assert [(r.n_readings, r.hot_count, r.verdict) for r in rows] == [(2, 2, "hot")]


def _record_batches(batches: list[list[str]], source: str | None = None, first: int = 0) -> str:
    """One parquet file per micro-batch of temperature records with the given values.

    Batch ``i`` (counting from ``first``) has record time second ``i`` and
    offsets continuing from ``100 * i``.
    """
    source = source or tempfile.mkdtemp(prefix="records-")
    folder = os.path.join(source, "topic_records.parquet")
    os.makedirs(folder, exist_ok=True)
    for i, values in enumerate(batches, start=first):
        offset = 100 * i
        ts = dt.datetime(2026, 3, 2, 0, 0, i, tzinfo=dt.timezone.utc)
        rows = [
            {"key": b"0", "value": v.encode(), "topic": "temperature", "partition": 0,
             "offset": offset + j, "timestamp": ts, "timestampType": 0, "headers": None}
            for j, v in enumerate(values)
        ]
        table = pa.Table.from_pylist(rows, schema=_arrow_schema())
        pq.write_table(table, os.path.join(folder, f"part-{i:03d}.parquet"))
    return source


def _arrow_schema():
    header = pa.struct([("key", pa.string()), ("value", pa.binary())])
    return pa.schema(
        [
            ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
            ("partition", pa.int32()), ("offset", pa.int64()),
            ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
            ("headers", pa.list_(header)),
        ]
    )
