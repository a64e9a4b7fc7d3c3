"""Helpers that the text operators share: column expressions, stored tables and bounded Python batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.session import new_run_dir
from heatwatch.sources.tables import table_path

#: Runs of the six ASCII white-space characters, which separate words.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    The optimizer copies an expression to every place that names it, also into
    functions that run per array element. A lambda's argument is never copied.
    """
    return F.transform(F.array(value), body).getItem(0)


def positions(n: Column) -> Column:
    """The array 0 .. n-1, empty for n < 1."""
    return F.when(n >= 1, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def ascii_lower(text: Column) -> Column:
    """``text`` with only A-Z lower-cased; null becomes the empty text."""
    known = F.coalesce(text, F.lit(""))
    only_ascii = F.octet_length(known) == F.char_length(known)
    return F.when(only_ascii, F.lower(known)).otherwise(F.translate(known, UPPER, LOWER))


def split_words(text: Column, separators: str = WHITE_SPACE) -> Column:
    """The non-empty pieces of ``text`` between separators; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def stored(df: DataFrame, job: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    Later steps start from the files, so a lost executor costs no
    recomputation, and Spark knows the table's real size when it plans joins.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_up_to(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcasting if it has at most ``rows`` rows, else unmarked (a shuffle join)."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def bound_python_batches(spark: SparkSession, texts: int = 1000) -> None:
    """Hand Python at most ``texts`` rows at once, so that long texts don't fill its memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(texts))


def text_slices(batches: Iterator[pa.RecordBatch], column: int, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that a slice holds about ``max_bytes`` of the text column, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // max_bytes
        starts = np.flatnonzero(np.diff(piece, prepend=-1))
        for a, b in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(a, b - a)


def joined_batches(batches: Iterator[pa.RecordBatch], column: int, min_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows in batches that hold at least ``min_bytes`` of the text column, except the last; a row counts 64 bytes more."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += 64 * batch.num_rows + (pc.sum(pc.binary_length(batch.column(column))).as_py() or 0)
        if size >= min_bytes:
            yield pa.concat_batches(waiting)
            waiting, size = [], 0
    if waiting:
        yield pa.concat_batches(waiting)


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The white-space separated words of texts: places in a list of distinct words, that list, and words per text.

    The list may hold an empty word, which stands for white space at a text's
    ends and is not a word. Null texts have no words.
    """
    words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = words.flatten().dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary, words.value_lengths().to_numpy()
