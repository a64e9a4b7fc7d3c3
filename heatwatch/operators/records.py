"""Message-bus records: deduplication, decoding, encoding and per-round judging.

A landed record is identified by ``(topic, partition, offset)``; a replayed
landing batch repeats rows, and copies are identical. Every job counts each
record once: ``unique_records`` drops the copies with an aggregate that runs a
partial step in every task, so even a record copied many times collapses
before the shuffle.

Because copies are identical, a ``distinct`` over the record key and the
columns a job needs is the same as keeping one row per key, and it plans as a
hash aggregate. (Keeping one row per key with ``first`` of binary and array
columns would need a sort aggregate.) Naming the columns also keeps the scan
pruned to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwatch.functions.rules import default_rules, message_for
from heatwatch.functions.text import (
    canonical_decimal,
    header_id,
    parse_int,
    utf8_bytes,
    utf8_text,
)
from heatwatch.functions.time import shift, utc_date
from heatwatch.operators.rounds import judge, with_window

RECORD_KEY = ["topic", "partition", "offset"]
TEMPERATURE_TOPIC = "temperature"


def unique_records(
    records: DataFrame,
    topic: str | None = TEMPERATURE_TOPIC,
    columns: list[str] | None = None,
) -> DataFrame:
    """Records of ``topic`` (all topics when None), each once per (topic, partition, offset).

    ``columns`` limits the result to the record key and those columns; by
    default all columns are kept.
    """
    if topic is not None:
        records = records.where(F.col("topic") == F.lit(topic))
    if columns is not None:
        records = records.select(*RECORD_KEY, *[c for c in columns if c not in RECORD_KEY])
    return records.distinct()


def decode_records(records: DataFrame) -> DataFrame:
    """Add typed fields: texts of key and value, sensor and frame ids, position, reading.

    ``temperature`` is the value as a strict signed 32-bit decimal (null when
    invalid or null) and ``is_valid`` says which; ``pos`` is the key read the
    same way; ``sensor_id`` and ``frame_id`` come from the first ``sensor`` and
    ``frame`` headers.

    Fields whose source column is absent (for example ``headers`` when a job
    selected only values) are left out.
    """
    temperature = parse_int(utf8_text(F.col("value")), "int")
    fields = {"temperature": temperature, "is_valid": temperature.isNotNull()}
    if "key" in records.columns:
        key_text = utf8_text(F.col("key"))
        fields.update({"key_text": key_text, "pos": parse_int(key_text, "int")})
    if "headers" in records.columns:
        fields.update(
            {
                "sensor_id": header_id(F.col("headers"), "sensor"),
                "frame_id": header_id(F.col("headers"), "frame"),
            }
        )
    return records.withColumns(fields)


def encode_readings(readings: DataFrame, topic: str = TEMPERATURE_TOPIC) -> DataFrame:
    """Readings as bus records: key is the position and value the reading, as UTF-8 decimal text.

    The text is canonical (no plus sign, no leading zeros), so decoding a
    record gives the reading back.
    """
    return readings.withColumns(
        {
            "key": utf8_bytes(canonical_decimal(F.col("pos"))),
            "value": utf8_bytes(canonical_decimal(F.col("temperature"))),
            "topic": F.lit(topic),
        }
    )


def offset_range(
    records: DataFrame,
    partition: int | None = None,
    starting_offset: int | None = None,
    ending_offset: int | None = None,
) -> DataFrame:
    """Records of one partition (or all) with ``starting_offset <= offset < ending_offset``.

    The filters reach the parquet scan, so a range read skips row groups
    outside it.
    """
    cond = F.lit(True)
    if partition is not None:
        cond = cond & (F.col("partition") == F.lit(partition))
    if starting_offset is not None:
        cond = cond & (F.col("offset") >= F.lit(starting_offset))
    if ending_offset is not None:
        cond = cond & (F.col("offset") < F.lit(ending_offset))
    return records.where(cond)


def dump_lines(records: DataFrame) -> DataFrame:
    """A readable line per record: ``offset = N, key = K, value = V`` (``null`` for nulls)."""
    line = F.concat(
        F.lit("offset = "),
        F.col("offset").cast("string"),
        F.lit(", key = "),
        F.coalesce(utf8_text(F.col("key")), F.lit("null")),
        F.lit(", value = "),
        F.coalesce(utf8_text(F.col("value")), F.lit("null")),
    )
    return records.select("partition", "offset", line.alias("line"))


def _invalid(decoded: DataFrame) -> Column:
    return F.count_if(~F.col("is_valid")).alias("n_invalid")


def window_verdicts(decoded: DataFrame, seconds: int, strict: bool = False) -> DataFrame:
    """Verdict per epoch-aligned window of the record ``timestamp``.

    Quarantine (default): invalid values are counted in ``n_invalid`` and the
    valid ones judged; a round needs at least one valid value. Strict: any
    invalid value voids its round, as if the round had failed.
    """
    windowed = with_window(decoded, seconds, ts="timestamp", end=False)
    out = judge(windowed, ["window_start"], extra={"n_invalid": _invalid(decoded)})
    out = out.withColumn("window_end", shift(F.col("window_start"), seconds))
    if strict:
        out = out.where(F.col("n_invalid") == 0).drop("n_invalid")
        return out.select(
            "window_start", "window_end", "n_readings", "hot_count", "cold_count",
            "is_hot", "is_cold", "verdict",
        )
    return out.where(F.col("n_readings") > 0).select(
        "window_start", "window_end", "n_invalid", "n_readings", "hot_count", "cold_count",
        "is_hot", "is_cold", "verdict",
    )


def sensor_daily_verdicts(decoded: DataFrame) -> DataFrame:
    """Verdict per sensor header and UTC day of the record timestamp."""
    rows = decoded.where(F.col("sensor_id").isNotNull()).withColumn(
        "day", utc_date(F.col("timestamp"))
    )
    out = judge(rows, ["sensor_id", "day"], extra={"n_invalid": _invalid(decoded)})
    return out.where(F.col("n_readings") > 0).select(
        "sensor_id", "day", "n_invalid", "n_readings", "hot_count", "cold_count",
        "is_hot", "is_cold", "verdict",
    )


def frame_verdicts(decoded: DataFrame, frame_size: int = 10) -> DataFrame:
    """Frames reassembled from records by their headers, judged, with position coverage.

    Positions are the key texts ``0``..``frame_size-1``, folded into a bit mask
    with ``bit_or`` so coverage needs no distinct aggregation.
    """
    key = F.col("key_text")
    single_digit = key.rlike(r"\A[0-9]\z") & (key.try_cast("int") < frame_size)
    bit = F.when(single_digit, F.call_function("shiftleft", F.lit(1), key.try_cast("int")))
    rows = decoded.where(F.col("sensor_id").isNotNull() & F.col("frame_id").isNotNull())
    out = judge(
        rows,
        ["sensor_id", "frame_id"],
        extra={
            "n_invalid": _invalid(decoded),
            "mask": F.coalesce(F.bit_or(bit), F.lit(0)),
        },
    )
    n_positions = F.bit_count("mask").cast("bigint")
    return out.where(F.col("n_readings") > 0).select(
        "sensor_id", "frame_id", n_positions.alias("n_positions"),
        (n_positions == frame_size).alias("complete"),
        "n_invalid", "n_readings", "hot_count", "cold_count", "is_hot", "is_cold", "verdict",
    )


def key_rule_counts(decoded: DataFrame) -> DataFrame:
    """Records, valid readings and rule matches per key text (null keys form one group)."""
    hot, cold = default_rules()
    t = F.col("temperature")
    return decoded.groupBy("key_text").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(t).alias("n_readings"),
        F.count_if(hot.matches(t)).alias("hot_count"),
        F.count_if(cold.matches(t)).alias("cold_count"),
    )


def partition_quality(records: DataFrame) -> DataFrame:
    """Landing quality per (topic, partition): repeats, invalid values, missing headers, gaps.

    Step one collapses copies to one row per record (keeping how many rows it
    had); step two summarises each partition. Both steps aggregate partially.
    """
    invalid = parse_int(utf8_text(F.col("value")), "int").isNull()
    per_record = records.groupBy(*RECORD_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(invalid).alias("invalid"),
        F.max(F.col("headers").isNull()).alias("no_headers"),
    )
    out = per_record.groupBy("topic", "partition").agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_records"),
        F.count_if("invalid").alias("n_invalid"),
        F.count_if("no_headers").alias("n_no_headers"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )
    return out.select(
        "topic", "partition", "n_rows", "n_records",
        (F.col("n_rows") - F.col("n_records")).alias("n_repeated"),
        "n_invalid", "n_no_headers", "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_records")).alias("n_offset_gaps"),
    )


def round_messages(verdicts: DataFrame, keys: list[str]) -> DataFrame:
    """Each round's verdict and its reply sentence."""
    return verdicts.select(*keys, "verdict", message_for(F.col("verdict")).alias("message"))

