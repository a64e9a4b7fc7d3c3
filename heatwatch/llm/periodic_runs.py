"""Stretches of a text in which the same words come round again and again.

A run is a stretch with a period: words that lie so many places apart are equal,
and no neighbouring word continues it. Runs are found while reading: where the
last words were seen before, every distance to an earlier occurrence is a lag
whose match grows by one word. A lag whose match ends gives a run if it was long
enough.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwatch.llm.common import bound_python_batches, text_slices

#: Periods from here on are looked for with longer windows, which plain repeated lines don't share.
LONG_PERIOD = 16
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def shortest_match(min_length: int, min_repeats: int, from_period: int = 1) -> int:
    """The fewest words in a row that equal the word one period earlier, in any run of these periods."""
    periods = range(from_period, max(from_period, min_length) + 1)
    return max(1, min(max(min_length - p, (min_repeats - 1) * p) for p in periods))


def number_windows(words: np.ndarray, row: np.ndarray, size: int) -> np.ndarray:
    """A number for the ``size`` words from each place on, the same for equal words of one row.

    -1 stands for windows that their row holds once, and where fewer words are left.
    """
    numbers, covered = pd.factorize(row * (int(words.max(initial=0)) + 1) + words)[0], 1
    while True:
        if len(numbers):
            known = numbers >= 0
            numbers[known] = np.where(np.bincount(numbers[known])[numbers[known]] > 1, numbers[known], -1)
        if covered == size:
            return numbers
        step = min(covered, size - covered)
        follow = np.append(numbers[step:], np.full(min(step, len(numbers)), -1))
        both = np.flatnonzero((numbers >= 0) & (follow >= 0))
        longer = np.full(len(numbers), -1)
        longer[both] = pd.factorize(numbers[both] * (len(numbers) + 1) + follow[both])[0]
        numbers, covered = longer, covered + step


def find_runs(
    windows: list[int], size: int, lags: tuple[int, int], min_length: int, min_repeats: int
) -> dict[tuple[int, int], int]:
    """The smallest of the periods ``lags[0] .. lags[1]`` for the ``(start, length)`` of each run of one text.

    ``windows`` are its `number_windows`. Inside a stretch that is already known
    to be a run, no longer lag is opened: one that matters goes on where the
    stretch doesn't, and its true beginning is then found by looking back. That
    holds from four repeats on.
    """
    seen: dict[int, list[int]] = defaultdict(list)
    open_lags: dict[int, int] = {}
    periods: dict[tuple[int, int], int] = {}
    longest = min(lags[1], len(windows) // min_repeats)

    def close(lag: int, first: int, end: int) -> None:
        start = first - lag
        length = end - 1 + size - start
        if length >= max(min_length, min_repeats * lag):
            periods[start, length] = min(lag, periods.get((start, length), lag))

    for i, window in enumerate([*windows, -1]):
        still: dict[int, int] = {}
        known: list[tuple[int, int]] = []
        for lag, first in open_lags.items():
            if window >= 0 and windows[i - lag] == window:
                still[lag] = first
                if i + size - first >= (min_repeats - 1) * lag:
                    known.append((lag, first - lag))
            else:
                close(lag, first, i)
        if window >= 0:
            earlier = seen[window]
            at = len(earlier) - 1
            while at >= 0 and (lag := i - earlier[at]) <= longest:
                inside = [start for period, start in known if period < lag and start <= earlier[at]]
                if inside:
                    at = bisect_left(earlier, min(inside)) - 1
                    continue
                if lag >= lags[0] and lag not in still:
                    first = i
                    while first > lag and windows[first - 1] >= 0 and windows[first - 1] == windows[first - 1 - lag]:
                        first -= 1
                    still[lag] = first
                at -= 1
            earlier.append(i)
        open_lags = still
    return periods


def collapse_runs(
    docs: DataFrame, min_length: int = 6, min_repeats: int = 4, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` of each row: its runs, and its words with each run cut to one period.

    A run has at least ``min_length`` words and ``min_repeats`` (four or more)
    times its smallest period. ``runs`` holds ``start`` (a word number from 0), ``length``
    and ``period``, by start and period. Words are separated by ASCII white space
    and joined by single blanks. Null and empty texts have no words and no runs.
    """
    if min_repeats < 4:
        raise ValueError("min_repeats must be at least 4")
    bound_python_batches(docs.sparkSession)
    searches = [
        (shortest_match(min_length, min_repeats, low), (low, high)) for low, high in ((1, LONG_PERIOD - 1), (LONG_PERIOD, 1 << 60))
    ]

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1):
            split = pc.ascii_split_whitespace(pc.fill_null(batch.column(1), ""))
            words = split.flatten()
            real = pc.greater(pc.binary_length(words), 0)
            row = np.repeat(np.arange(batch.num_rows), split.value_lengths().to_numpy())[real.to_numpy(zero_copy_only=False)]
            words = words.filter(real)
            ends = np.cumsum(np.bincount(row, minlength=batch.num_rows))
            starts = np.concatenate([[0], ends[:-1]])
            codes = words.dictionary_encode().indices.to_numpy()
            found: list[dict] = [{} for _ in range(batch.num_rows)]
            for size, lags in searches:
                windows = number_windows(codes, row, size)
                for r in np.unique(row[windows >= 0]):
                    text_runs = find_runs(windows[starts[r] : ends[r]].tolist(), size, lags, min_length, min_repeats)
                    found[r] = text_runs | found[r]  # the shorter period stays
            runs = [sorted((start, length, period) for (start, length), period in each.items()) for each in found]
            kept = np.ones(len(row), bool)
            for r, each in enumerate(runs):
                for start, length, period in each:
                    kept[starts[r] + start + period : starts[r] + start + length] = False
            offsets = np.concatenate([[0], np.cumsum(np.bincount(row[kept], minlength=batch.num_rows))])
            collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words.filter(pa.array(kept))), " ")
            listed = pa.array([[dict(zip(("start", "length", "period"), run)) for run in each] for each in runs], pa.list_(RUN))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ends - starts, pa.int64()), listed, collapsed], ["doc_id", "n_words", "runs", "collapsed"]
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    run = "array<struct<start: bigint, length: bigint, period: bigint>>"
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        collapse, f"doc_id {kind}, n_words bigint, runs {run}, collapsed string"
    )
