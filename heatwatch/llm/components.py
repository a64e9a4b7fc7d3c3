"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwatch.llm.common import stored


def _point_to_least(links: DataFrame, keep_larger: bool) -> DataFrame:
    """One star step over links ``a > b``.

    Every node learns the least node among itself and its neighbours. With
    ``keep_larger`` its larger neighbours are linked to that node, else its
    smaller neighbours and the node itself are.
    """
    if keep_larger:
        both = links.select(F.col("a").alias("node"), F.col("b").alias("near")).unionByName(
            links.select(F.col("b").alias("node"), F.col("a").alias("near"))
        )
    else:
        both = links.select(F.col("a").alias("node"), F.col("b").alias("near"))
    least = both.groupBy("node").agg(F.min("near").alias("m")).select(
        F.col("node").alias("center"), F.least("node", "m").alias("least")
    )
    met = both.join(least, both["node"] == least["center"])
    if keep_larger:
        moved = met.where("near > node").select(F.col("near").alias("a"), F.col("least").alias("b"))
    else:
        moved = met.select(F.explode_outer(F.array("near", "node")).alias("a"), F.col("least").alias("b"))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b``); a component is named by its least node.

    Alternating star steps shorten all paths until each component is one star,
    in a number of rounds that grows with the logarithm of the longest path.
    Each round is a few joins and aggregations, stored before the next begins.
    """
    now = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components"
    )
    state = None
    while True:
        digest = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if digest == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = digest
        now = stored(_point_to_least(_point_to_least(now, keep_larger=True), keep_larger=False), "components")
