"""Rows for the text operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) or (doc_id, text, source) rows."""

    def build(rows, extra: dict | None = None):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", len(r[1] or "")) for r in rows]
        df = spark.createDataFrame(full, SCHEMA)
        for name, value in (extra or {}).items():
            df = df.withColumn(name, F.lit(value))
        return df

    return build
