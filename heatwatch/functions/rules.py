"""Threshold rules and the four-way verdict.

A *rule* is a named boolean predicate on one reading. A *round* is any group of
readings that receives one verdict: a micro-batch, a time window, a frame or a
sensor-day. Per round we count how many readings match each rule; a rule
*fires* when its count is above zero. The verdict combines the two default
rules:

* ``strange``     - both hot and cold fired
* ``hot``         - only hot fired
* ``cold``        - only cold fired
* ``comfortable`` - neither fired

Everything here builds ``Column`` expressions, so it runs inside Spark's
generated code for both batch and streaming plans.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default thresholds in degrees Fahrenheit; both bounds are inclusive.
HOT_AT_OR_ABOVE = 90
COLD_AT_OR_BELOW = 32

VERDICTS = ("hot", "cold", "strange", "comfortable")

# The reply sentence for each verdict. Every sentence ends in one space so that
# a running report is their plain concatenation.
MESSAGES = {
    "hot": "Today is hot! There is at least one temperature data greater than 90 degree. ",
    "cold": "Today is cold! There is at least one temperature data lower than 32 degree. ",
    "strange": (
        "Strange day, both hot and cold! There is at least one temperature data "
        "greater than 90 degree, and another lower than 32 degree. "
    ),
    "comfortable": "A comfortable day! All temperature data are between 32 and 90 degree. ",
}


@dataclass(frozen=True)
class Rule:
    """A named predicate on a numeric reading column."""

    name: str
    op: str
    threshold: int

    def matches(self, value: Column) -> Column:
        if self.op == ">=":
            return value >= F.lit(self.threshold)
        if self.op == "<=":
            return value <= F.lit(self.threshold)
        if self.op == ">":
            return value > F.lit(self.threshold)
        if self.op == "<":
            return value < F.lit(self.threshold)
        raise ValueError(f"unsupported rule operator {self.op!r}")


def default_rules(hot: int = HOT_AT_OR_ABOVE, cold: int = COLD_AT_OR_BELOW) -> list[Rule]:
    """The hot and cold rules, in the order they are reported."""
    return [Rule("hot", ">=", hot), Rule("cold", "<=", cold)]


def hot_indicator(temperature: Column, hot: int = HOT_AT_OR_ABOVE) -> Column:
    """True when the reading is hot; null for a null reading."""
    return temperature >= F.lit(hot)


def cold_indicator(temperature: Column, cold: int = COLD_AT_OR_BELOW) -> Column:
    """True when the reading is cold; null for a null reading."""
    return temperature <= F.lit(cold)


def rule_counts(temperature: Column, rules: list[Rule] | None = None) -> dict[str, Column]:
    """One ``count_if`` aggregate per rule, named ``<rule>_count``.

    All counts go into a single ``agg`` so a round is scanned once and shuffled
    once, whatever the number of rules.
    """
    rules = rules if rules is not None else default_rules()
    return {f"{r.name}_count": F.count_if(r.matches(temperature)) for r in rules}


def classify(is_hot: Column, is_cold: Column) -> Column:
    """Map the two fired flags to one of the four verdicts."""
    return (
        F.when(is_hot & is_cold, F.lit("strange"))
        .when(is_hot, F.lit("hot"))
        .when(is_cold, F.lit("cold"))
        .otherwise(F.lit("comfortable"))
    )


def message_for(verdict: Column, messages: Mapping[str, str] = MESSAGES) -> Column:
    """The reply sentence of a verdict column (null for an unknown verdict)."""
    expr = None
    for name, text in messages.items():
        expr = (F.when if expr is None else expr.when)(verdict == F.lit(name), F.lit(text))
    return expr


def with_verdict(df, hot_count: str = "hot_count", cold_count: str = "cold_count"):
    """Add ``is_hot``, ``is_cold`` and ``verdict`` from the two rule counts."""
    is_hot = F.col(hot_count) > 0
    is_cold = F.col(cold_count) > 0
    return df.withColumns(
        {"is_hot": is_hot, "is_cold": is_cold, "verdict": classify(is_hot, is_cold)}
    )
