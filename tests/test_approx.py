"""Approximate jobs within their stated error against exact answers computed in DuckDB."""

from __future__ import annotations

import bisect

from heatwatch.plans import archive
from tests.conftest import duckdb_rows

EXACT_DISTINCT = """
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT sensor_id), count(*)
FROM sensor_readings WHERE ts IS NOT NULL GROUP BY 1
"""
DELAYS = """
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
       list((epoch_us(ingested_at) - epoch_us(ts)) / 1e6 ORDER BY epoch_us(ingested_at) - epoch_us(ts))
FROM sensor_readings WHERE ts IS NOT NULL GROUP BY 1
"""


def test_distinct_sensors_within_five_percent(spark, data_dir):
    exact = {d: (n, rows) for d, n, rows in duckdb_rows(data_dir, EXACT_DISTINCT)}
    got = archive.approx_distinct_sensors_per_day(spark, data_dir).collect()
    assert {r.day for r in got} == set(exact)
    for r in got:
        n, rows = exact[r.day]
        assert abs(r.approx_sensors - n) <= 0.05 * n
        assert r.n_readings == rows


def test_delay_quantiles_within_rank_error(spark, data_dir):
    delays = {d: sorted(v) for d, v in duckdb_rows(data_dir, DELAYS)}
    got = archive.arrival_delay_quantiles(spark, data_dir).collect()
    assert {r.day for r in got} == set(delays)
    for r in got:
        values = delays[r.day]
        n = len(values)
        assert r.n_readings == n
        for p, q in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = bisect.bisect_left(values, q - 1e-6)
            hi = bisect.bisect_right(values, q + 1e-6)
            # some rank of q among the sorted delays lies within 0.01 n of p n
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1, (r.day, p, q)


PROFILE = """
SELECT sensor_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*), min(temperature),
       max(temperature), list(temperature ORDER BY temperature)
FROM sensor_readings
WHERE ts IS NOT NULL AND temperature BETWEEN -60 AND 150 GROUP BY ALL
"""


def test_daily_profile_median_within_rank_error(spark, data_dir):
    exact = {(s, d): (n, lo, hi, v) for s, d, n, lo, hi, v in duckdb_rows(data_dir, PROFILE)}
    got = archive.sensor_daily_profile(spark, data_dir).collect()
    assert {(r.sensor_id, r.day) for r in got} == set(exact)
    for r in got:
        n, lo, hi, values = exact[(r.sensor_id, r.day)]
        assert (r.n_readings, r.min_temperature, r.max_temperature) == (n, lo, hi)
        first = bisect.bisect_left(values, r.median_temperature)
        last = bisect.bisect_right(values, r.median_temperature)
        assert first - 0.01 * n - 1 <= 0.5 * n <= last + 0.01 * n + 1
