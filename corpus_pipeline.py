"""From raw documents to token files: the stages of a training corpus, in order.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written and read again before the next stage starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.llm import jobs
from heatwatch.llm.common import read_text_table, stored
from heatwatch.llm.decontamination import drop_contaminated
from heatwatch.llm.mixing import mix_sources, training_order
from heatwatch.llm.simhash import drop_near_duplicates
from heatwatch.llm.toxicity import score_toxicity


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column is called so."""
    while name.lower() in [c.lower() for c in docs.columns]:
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier scores below one half."""
    model = jobs.documents_toxicity_model(spark, read_text_table(spark, data_dir, "documents"), data_dir)
    score = free_name(docs, "toxicity")
    return score_toxicity(docs, model, score=score).where(F.col(score) < 0.5).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle=4, max_bits=4)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which benchmark passages cover less than a twentieth."""
    return drop_contaminated(docs, read_text_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document at least once, those of small sources up to 1.5 times on average."""
    aside = free_name(docs, "mix_")  # mixing adds a column of the name mix
    mixed = mix_sources(docs.withColumnRenamed("mix", aside), max_repetition=1.5).drop("mix")
    return mixed.withColumnRenamed(aside, "mix").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of the mixture in training order, and where each use of a document lies in them."""
    order = training_order(F.col("doc_id"), F.col("group"), F.crc32("ids"))
    return jobs.encode_documents(docs, group="source", order=order)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mixing", mix),
    ("token files", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_text_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), os.path.join("pipeline", name.replace(" ", "-")))
    return docs
