"""Column functions and operators on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatwatch.functions.rules import MESSAGES, classify, message_for
from heatwatch.functions.text import first_line, parse_int, split_tokens
from heatwatch.functions.time import utc_date, window_start
from heatwatch.operators import frames as fr
from heatwatch.operators import records as rec
from heatwatch.operators import reports, rounds
from heatwatch.sources.tables import FRAMES, TOPIC_RECORDS

BASE = "50, 51, 52, 53, 54, 55, 56, 57, 58"

# Frame lines made up for the test, many deliberately malformed, with their expected
# (hot_count, cold_count, verdict) or reject reason.
FRAME_CASES = [
    (1, f"{BASE}, 59", (0, 0, "comfortable")),
    (2, f"{BASE}, 90", (1, 0, "hot")),
    (3, f"{BASE}, 32", (0, 1, "cold")),
    (4, "14, 32, 50, 68, 86, 90, 108, 70, 71, 72", (2, 2, "strange")),
    (5, f"{BASE}, 59, 120", (0, 0, "comfortable")),
    (6, f"{BASE}, 59, junk", (0, 0, "comfortable")),
    (7, f"{BASE}, +007", (0, 1, "cold")),
    (8, BASE, "short_frame"),
    (9, f"{BASE}, ", "bad_token"),
    (10, f"{BASE}, 12.5", "bad_token"),
    (11, f"{BASE},  59", "bad_token"),
    (12, "50,51,52,53,54,55,56,57,58,59", "short_frame"),
    (13, "", "short_frame"),
    (14, None, "null_frame"),
    (15, f"{BASE}, 2147483648", "bad_token"),
    (16, f"{BASE}, ٩٠", "bad_token"),
    (17, f"{BASE}, 59\r\n1, 2", (0, 0, "comfortable")),
]


def _frames(spark, cases):
    rows = [(fid, 1, None, dt.datetime(2026, 3, 2), line) for fid, line, _ in cases]
    return spark.createDataFrame(rows, FRAMES)


def test_frames_accept_whole_or_reject_with_reason(spark):
    parsed = fr.parse_frames(_frames(spark, FRAME_CASES))
    verdicts = {
        r.frame_id: (r.hot_count, r.cold_count, r.verdict)
        for r in fr.frame_verdicts(parsed, ["frame_id"]).collect()
    }
    reasons = {r.frame_id: r.reason for r in fr.rejected(parsed).collect()}
    for fid, _, expected in FRAME_CASES:
        if isinstance(expected, tuple):
            assert verdicts[fid] == expected, fid
        else:
            assert reasons[fid] == expected, fid
    readings = fr.explode_readings(parsed, ["frame_id"])
    per_frame = {r.frame_id: r["count"] for r in readings.groupBy("frame_id").count().collect()}
    assert set(per_frame.values()) == {10}
    assert set(per_frame) == set(verdicts)


def test_first_line_and_tokens(spark):
    df = spark.createDataFrame(
        [("1, 2\r\n3, 4\n",), ("7\r8",), ("\nabc",), (None,), ("a, , b, ",)], "p string"
    )
    out = df.select(first_line(F.col("p")).alias("line")).select(
        "line", split_tokens(F.col("line")).alias("toks")
    ).collect()
    assert [r.line for r in out] == ["1, 2", "7", "", None, "a, , b, "]
    assert out[4].toks == ["a", "", "b", ""]
    assert out[2].toks == [""]


# Reading texts made up for the test, most deliberately invalid, with the parsed value.
INTEGER_CASES = [
    ("90", 90), ("-5", -5), ("+007", 7), ("2147483647", 2147483647),
    ("-2147483648", -2147483648), (" 90", None), ("90 ", None), ("90\n", None),
    ("12.5", None), ("1e2", None), ("0x10", None), ("1_0", None), ("", None),
    ("abc", None), ("2147483648", None), (None, None), ("٩٠", None),
]


def test_strict_integer_parse(spark):
    df = spark.createDataFrame([(t,) for t, _ in INTEGER_CASES], "t string")
    got = [r.v for r in df.select(parse_int(F.col("t")).alias("v")).collect()]
    assert got == [v for _, v in INTEGER_CASES]


def test_boundary_sample_counts_inclusive_bounds(spark):
    df = spark.createDataFrame([(t,) for t in (14, 32, 50, 68, 86, 90, 108)], "temperature int")
    r = rounds.judge(df, []).collect()[0]
    assert (r.n_readings, r.hot_count, r.cold_count, r.verdict) == (7, 2, 2, "strange")


def test_empty_round_gives_no_row(spark):
    df = spark.createDataFrame([], "temperature int")
    assert rounds.judge(df, []).count() == 0


def _ramp(spark):
    rows = [
        (b"1", str(v).encode(), "temperature", 0, v, dt.datetime(2026, 3, 2), 0, None)
        for v in range(100)
    ]
    return spark.createDataFrame(rows, TOPIC_RECORDS)


def test_topic_ramp_round_and_dump(spark):
    decoded = rec.decode_records(rec.unique_records(_ramp(spark).unionByName(_ramp(spark))))
    r = rounds.judge(decoded, []).collect()[0]
    assert (r.n_readings, r.hot_count, r.cold_count, r.verdict) == (100, 10, 33, "strange")
    first = rec.dump_lines(rec.unique_records(_ramp(spark))).where("offset = 0").collect()[0]
    assert first.line == "offset = 0, key = 1, value = 0"


def test_headers_pick_first_matching_key(spark):
    rows = [
        (b"3", b"95", "temperature", 0, 1, dt.datetime(2026, 3, 2), 0,
         [("frame", b"77"), ("sensor", b"12"), ("sensor", b"99")]),
        (None, b"x", "temperature", 0, 2, dt.datetime(2026, 3, 2), 0, None),
    ]
    out = rec.decode_records(spark.createDataFrame(rows, TOPIC_RECORDS)).orderBy("offset").collect()
    assert (out[0].sensor_id, out[0].frame_id, out[0].pos, out[0].temperature) == (12, 77, 3, 95)
    assert (out[1].sensor_id, out[1].frame_id, out[1].pos, out[1].is_valid) == (None, None, None, False)


def test_messages_and_classify(spark):
    df = spark.createDataFrame([(True, True), (True, False), (False, True), (False, False)], "h boolean, c boolean")
    out = df.select(classify(F.col("h"), F.col("c")).alias("v")).select(
        "v", message_for(F.col("v")).alias("m")
    ).collect()
    assert [r.v for r in out] == ["strange", "hot", "cold", "comfortable"]
    assert all(r.m == MESSAGES[r.v] and r.m.endswith(". ") for r in out)


def test_utc_date_and_windows_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        ts = dt.datetime(2026, 3, 2, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(ts,)], "ts timestamp")
        r = df.select(
            utc_date(F.col("ts")).alias("d"),
            F.unix_micros(window_start(F.col("ts"), 2)).alias("w"),
        ).collect()[0]
        assert r.d == dt.date(2026, 3, 2)
        assert r.w == (int(ts.timestamp()) // 2 * 2) * 1_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_report_history_and_last_week(spark):
    days = [dt.date(2026, 3, d) for d in (2, 3, 5)]
    df = spark.createDataFrame(
        [(1, d, v) for d, v in zip(days, ["hot", "cold", "comfortable"])],
        "sensor_id long, day date, verdict string",
    )
    with_msg = rounds.with_message(df)
    hist = reports.cumulative_report(with_msg).orderBy("day").collect()
    assert hist[-1].report == MESSAGES["hot"] + MESSAGES["cold"] + MESSAGES["comfortable"]
    assert [r.n_rounds for r in hist] == [1, 2, 3]
    last2 = reports.cumulative_report(with_msg, last_n=2).orderBy("day").collect()
    assert last2[-1].report == MESSAGES["cold"] + MESSAGES["comfortable"]
    changes = reports.verdict_changes(df).orderBy("day").collect()
    assert [(r.day, r.previous_day) for r in changes] == [(days[1], days[0]), (days[2], days[1])]


def test_longest_streak_breaks_on_missing_day_and_prefers_earliest(spark):
    days = [2, 3, 5, 6, 9]
    df = spark.createDataFrame([(1, dt.date(2026, 3, d)) for d in days], "sensor_id long, day date")
    r = reports.longest_streak(df).collect()[0]
    assert (r.streak_start, r.streak_end, r.n_days) == (dt.date(2026, 3, 2), dt.date(2026, 3, 3), 2)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-2**31, max_value=2**31 - 1), min_size=10, max_size=14))
def test_encode_then_parse_is_identity(spark, values):
    line = ", ".join(str(v) for v in values)
    df = spark.createDataFrame([(1, 1, None, dt.datetime(2026, 3, 2), line)], FRAMES)
    parsed = fr.parse_frames(df)
    records = rec.encode_readings(fr.explode_readings(parsed, ["frame_id"]))
    back = records.select(
        "pos", parse_int(F.col("value").cast("string")).alias("v"),
        parse_int(F.col("key").cast("string")).alias("k"),
    ).orderBy("pos").collect()
    assert [r.v for r in back] == values[:10]
    assert [r.k for r in back] == list(range(10))


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.integers(min_value=-999, max_value=200), min_size=1, max_size=40),
    st.integers(min_value=1, max_value=6),
)
def test_verdict_ignores_order_and_partitioning(spark, temps, parts):
    schema = T.StructType([T.StructField("temperature", T.IntegerType())])
    df = spark.createDataFrame([(t,) for t in temps], schema)
    a = rounds.judge(df, []).collect()[0]
    b = rounds.judge(df.repartition(parts).orderBy(F.rand(1)), []).collect()[0]
    assert a == b
    assert a.hot_count == sum(t >= 90 for t in temps)
    assert a.cold_count == sum(t <= 32 for t in temps)


@pytest.mark.parametrize("extra", [95, 10])
def test_adding_a_reading_never_clears_a_flag(spark, extra):
    temps = [50, 91, 20]
    df = spark.createDataFrame([(t,) for t in temps], "temperature int")
    more = spark.createDataFrame([(t,) for t in temps + [extra]], "temperature int")
    a, b = rounds.judge(df, []).collect()[0], rounds.judge(more, []).collect()[0]
    assert (a.is_hot <= b.is_hot) and (a.is_cold <= b.is_cold)


def test_stuck_days_need_two_equal_readings(spark):
    from heatwatch.operators.quality import stuck_days

    day = dt.datetime(2026, 3, 2, 8, tzinfo=dt.timezone.utc)
    # Made-up readings: sensor 1 frozen at 61, sensor 2 varies, sensor 3 has one reading, 4 has a null.
    rows = [(1, day, 61), (1, day, 61), (1, day, 61), (2, day, 61), (2, day, 62),
            (3, day, 70), (4, day, 55), (4, day, None), (4, day, 55), (5, None, 40), (5, None, 40)]
    df = spark.createDataFrame(rows, "sensor_id long, ts timestamp, temperature int")
    got = [(r.sensor_id, r.n_readings, r.temperature) for r in stuck_days(df).orderBy("sensor_id").collect()]
    assert got == [(1, 3, 61), (4, 2, 55)]


def test_rule_set_counts_any_predicates_in_one_aggregation(spark):
    df = spark.createDataFrame([(1, 95), (1, 20), (1, 60), (2, 61)], "sensor_id long, temperature int")
    t = F.col("temperature")
    preds = {"hot": t >= 90, "freezing": t <= 32, "sixties": t.between(60, 69)}
    out = rounds.rule_set(df, ["sensor_id"], preds)
    assert _plan_exchanges(out) == 1
    got = {r.sensor_id: (r.n_rows, r.hot_count, r.freezing_fired, r.sixties_count) for r in out.collect()}
    assert got == {1: (3, 1, True, 1), 2: (1, 0, False, 1)}


def _plan_exchanges(df) -> int:
    # the plan before execution: after it, the adaptive plan prints both its final and initial forms
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_offset_range_and_dump(spark):
    recs = rec.offset_range(_ramp(spark), partition=0, starting_offset=10, ending_offset=13)
    lines = [r.line for r in rec.dump_lines(recs).orderBy("offset").collect()]
    assert lines == [f"offset = {o}, key = 1, value = {o}" for o in (10, 11, 12)]


def test_days_and_windows_before_1970_and_far_ahead(spark):
    early = dt.datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=dt.timezone.utc)
    late = dt.datetime(9999, 12, 31, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(early,), (late,)], "ts timestamp")
    out = df.select(
        utc_date(F.col("ts")).alias("d"), F.unix_micros(window_start(F.col("ts"), 2)).alias("w")
    ).collect()
    assert out[0].d == dt.date(1969, 12, 31) and out[0].w == -2_000_000
    assert out[1].d == dt.date(9999, 12, 31)
    assert out[1].w == (253402300799 // 2 * 2) * 1_000_000


def test_local_session_without_checkpoint_setting_gets_a_private_folder(tmp_path):
    import subprocess
    import sys
    import textwrap

    script = textwrap.dedent(
        """
        from pyspark.sql import SparkSession
        from heatwatch.session import checkpoint_root, reliable_checkpoint
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                 .getOrCreate())
        assert not spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        root = checkpoint_root(spark)
        assert root and root == checkpoint_root(spark)
        assert reliable_checkpoint(spark.range(5)).count() == 5
        print("ok", root)
        """
    )
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run(
        [sys.executable, "-c", script], cwd=repo, capture_output=True, text=True, timeout=300,
        # an empty configuration folder: no default checkpoint setting is read
        env={**os.environ, "PYTHONPATH": repo, "SPARK_CONF_DIR": str(tmp_path)},
    )
    assert out.returncode == 0, out.stderr[-2000:]
    assert "ok" in out.stdout


def test_streak_alert_on_the_day_a_run_reaches_its_length(spark):
    days = [2, 3, 4, 5, 7, 8, 10, 11, 12]
    df = spark.createDataFrame([(1, dt.date(2026, 3, d)) for d in days], "sensor_id long, day date")
    got = [(r.day.day, r.streak_start.day) for r in reports.streak_alerts(df, 3).orderBy("day").collect()]
    assert got == [(4, 2), (12, 10)]
