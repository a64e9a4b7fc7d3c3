"""Toxicity scores from a linear classifier over character n-grams.

Each n-gram's presence is scaled by its naive Bayes log-count ratio between
toxic and other training texts, and a logistic regression is fitted on top.
Scores depend on the text alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatwatch.llm.common import bound_python_batches, stored, text_slices

ORDERS = (4, 5, 6)
HASH_BITS = 20


def ngrams(texts: pa.Array, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (text number, n-gram hash) pairs of lower-cased texts, for hashes marked in ``wanted``.

    White space counts as a blank, and each text has one before and behind it.
    """
    lowered = pc.utf8_lower(pc.fill_null(texts, "")).to_pylist()
    ends = np.cumsum([len(t) + 2 for t in lowered])
    points = np.frombuffer("".join(f" {t} " for t in lowered).encode("utf-32-le", "surrogatepass"), "<u4")
    points = np.where(points < 33, np.uint32(32), points)
    h, rows, keys = points, [], []
    for n in range(2, ORDERS[-1] + 1):
        h = h[:-1] * np.uint32(0x01000193) + points[n - 1 :]
        if n in ORDERS:
            key = (h * np.uint32(0x9E3779B1)) >> np.uint32(32 - HASH_BITS)
            at = np.flatnonzero(wanted[key])
            row = np.searchsorted(ends, at, side="right")
            inside = at + n <= ends[row]
            rows.append(row[inside])
            keys.append(key[at[inside]])
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    pairs = np.sort(np.concatenate(rows).astype(np.int64) << HASH_BITS | np.concatenate(keys))
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> HASH_BITS, pairs & (1 << HASH_BITS) - 1


@dataclass(frozen=True)
class ToxicityModel:
    """Hashes of the n-grams used, their weights, and the intercept."""

    keys: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array, table: np.ndarray) -> np.ndarray:
        rows, keys = ngrams(texts, table != 0)
        total = np.bincount(rows, table[keys], minlength=len(texts)) + self.intercept
        return 1 / (1 + np.exp(-np.clip(total, -40, 40)))

    def table(self) -> np.ndarray:
        out = np.zeros(1 << HASH_BITS, np.float32)
        out[self.keys] = self.weights
        return out


def fit_logistic(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, y: np.ndarray, n: int, ridge: float, steps: int) -> tuple[np.ndarray, float]:
    """Weights and intercept of a ridge logistic regression on sparse rows, by accelerated gradient steps.

    Both labels have the same total weight, however rare one is.
    """
    share = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())
    w = v = np.zeros(n + 1)
    rows = np.concatenate((rows, np.arange(len(y))))
    columns = np.concatenate((columns, np.full(len(y), n)))
    values = np.concatenate((values, np.ones(len(y))))
    penalty = np.append(np.full(n, ridge), 0.0)
    # the largest curvature, by power iteration
    u = np.ones(n + 1)
    for _ in range(20):
        u = np.bincount(columns, values * (share * np.bincount(rows, values * u[columns], len(y)))[rows], n + 1)
        size = np.linalg.norm(u)
        u /= size
    rate = 1 / (0.25 * 1.1 * size + ridge)
    for k in range(steps):
        z = np.bincount(rows, values * v[columns], len(y))
        error = share * (1 / (1 + np.exp(-np.clip(z, -40, 40))) - y)
        step = v - rate * (np.bincount(columns, values * error[rows], n + 1) + penalty * v)
        v = step + k / (k + 3) * (step - w)
        w = step
    return w[:-1], float(w[-1])


def train_toxicity(
    labelled: DataFrame, text: str = "text", label: str = "toxic", features: int = 4096, ridge: float = 1e-4, steps: int = 300
) -> ToxicityModel:
    """Fits the classifier on rows with a text and a 0/1 label; rows without a label are ignored.

    The ``features`` n-grams whose share among toxic texts differs most surely
    from that among others are used. The driver receives those n-grams and each text's
    occurrences of them, so pass a bounded sample of labelled rows. Without rows of both kinds every
    text gets the share of toxic rows (0 without any row).
    """
    bound_python_batches(labelled.sparkSession)
    rows = stored(
        labelled.where(F.col(label).isin(0, 1)).select(F.col(text).alias("text"), F.col(label).cast("int").alias("toxic")), "toxicity-sample"
    )
    totals = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    n_toxic, n_other = totals.get(1, 0), totals.get(0, 0)
    if not n_toxic or not n_other:
        share = n_toxic / max(n_toxic + n_other, 1)
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 40.0 if share else -40.0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, every = np.zeros((2, 1 << HASH_BITS), np.int64), np.ones(1 << HASH_BITS, bool)
        for batch in text_slices(batches, 0, 1 << 20):
            toxic = batch.column(1).to_numpy()
            row, key = ngrams(batch.column(0), every)
            for kind in (0, 1):
                found[kind] += np.bincount(key[toxic[row] == kind], minlength=1 << HASH_BITS)
        seen = np.flatnonzero(found.sum(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, found[1, seen], found[0, seen])], ["key", "toxic", "other"])

    counts = rows.mapInArrow(count, "key bigint, toxic bigint, other bigint").groupBy("key").agg(
        (F.sum("toxic") + 1).alias("p"), (F.sum("other") + 1).alias("q")
    )
    mass = counts.agg(F.sum("p").alias("p"), F.sum("q").alias("q")).first()
    ratio = F.log(F.col("p") / F.lit(float(mass["p"]))) - F.log(F.col("q") / F.lit(float(mass["q"])))
    certainty = F.abs(ratio) / F.sqrt(1 / F.col("p") + 1 / F.col("q"))
    best = counts.select("key", ratio.alias("ratio"), certainty.alias("c")).orderBy(F.desc("c"), "key").limit(features).collect()
    keys, ratios = np.array([r["key"] for r in best]), np.array([r["ratio"] for r in best])

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(1 << HASH_BITS, -1)
        place[keys] = np.arange(len(keys))
        for batch in text_slices(batches, 0):
            row, key = ngrams(batch.column(0), place >= 0)
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(place[key].astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(1), lists], ["toxic", "found"])

    sample = rows.mapInArrow(pick, "toxic int, found array<int>").toArrow()
    found = sample.column("found").combine_chunks()
    row = np.repeat(np.arange(len(found)), found.value_lengths().to_numpy())
    column = found.flatten().to_numpy()
    w, b = fit_logistic(row, column, ratios[column], sample.column("toxic").to_numpy().astype(float), len(keys), ridge, steps)
    return ToxicityModel(keys, w * ratios, b)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "toxicity") -> DataFrame:
    """``docs`` with the column ``score`` (0 to 1) added or replaced. Null texts count as empty."""
    bound_python_batches(docs.sparkSession)
    rest = docs.drop(score)
    schema = T.StructType([*rest.schema.fields, T.StructField(score, T.DoubleType())])
    at = rest.columns.index(text)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.table()
        for batch in text_slices(batches, at, 2 << 20):
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(model.score(batch.column(at), table))], [*batch.schema.names, score]
            )

    return rest.mapInArrow(compute, schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = 20_000, seed: int = 0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``text, toxic`` of at most ``rows`` labelled documents, picked by a hash of their ids.

    Only these pairs of id and label are broadcast. Null labels are ignored; if
    an id has several labels, the largest counts.
    """
    known = labels.where("toxic is not null").groupBy(F.col(doc_id).alias("labelled_id")).agg(F.max("toxic").alias("toxic_label"))
    picked = known.orderBy(F.xxhash64(F.lit(seed), "labelled_id"), "labelled_id").limit(rows)
    joined = docs.join(F.broadcast(picked), docs[doc_id] == picked["labelled_id"])
    return joined.select(docs[text].alias("text"), picked["toxic_label"].alias("toxic"))
