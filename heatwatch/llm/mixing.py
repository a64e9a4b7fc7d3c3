"""Temperature mixing of sources, realised as permutations of document blocks.

A source's weight is its share of all tokens raised to an exponent between 0
(all sources alike) and 1 (as they are). The exponent is found by bisection.
Each source is cut into a fixed number of hashed blocks. One epoch of a source
is one permutation of its blocks, and the last epoch stops when the source's
token budget is met, so only block totals are ever ordered or added up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatwatch.llm.common import split_words, stored

BLOCKS = 256
#: Halvings of the interval in each pass over the table of sources, and passes.
LEVELS, PASSES = 4, 6


def _block(doc_id: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(BLOCKS)).cast("int")


def fit_exponent(
    shares: DataFrame, max_repetition: float | None = None, target_entropy: float | None = None
) -> float:
    """The exponent that meets a limit, by bisection over a table with the column ``share``.

    ``max_repetition``: the smallest exponent at which no source is repeated more
    than this many times as often as the least repeated one. ``target_entropy``:
    the largest exponent at which the weights' entropy (natural log) reaches
    this. Repetition and entropy both fall as the exponent grows. Exactly one
    limit must be given. Each pass tests all points of four halvings at once.
    """
    if (max_repetition is None) == (target_entropy is None):
        raise ValueError("give either max_repetition or target_entropy")
    p = F.col("share")
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        points = [low + (high - low) * k / 2**LEVELS for k in range(2**LEVELS + 1)]
        tests = []
        for k, a in enumerate(points):
            if max_repetition is not None:
                tests.append((F.max(F.pow(p, a - 1)) / F.min(F.pow(p, a - 1)) > max_repetition).alias(f"p{k}"))
            else:
                total = F.sum(F.pow(p, a))
                entropy = F.log(total) - F.sum(F.pow(p, a) * a * F.log(p)) / total
                tests.append((entropy >= target_entropy).alias(f"p{k}"))
        above = [bool(x) for x in shares.where(p > 0).agg(*tests).first()]
        if not above[0]:  # the limit holds, or the target is out of reach, already at the low end
            return low
        last = max(k for k, x in enumerate(above) if x)
        if last == len(points) - 1:
            return high
        low, high = points[last], points[last + 1]
    return high if max_repetition is not None else low


def plan_blocks(
    docs: DataFrame,
    max_repetition: float | None = 1.5,
    target_entropy: float | None = None,
    budget_tokens: int | None = None,
    seed: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """How often each block of each source is used: ``source, block, copies, weight, exponent``.

    Without ``budget_tokens`` the budget is the smallest one that uses every
    source in full at least once, so no document is lost and small sources are
    repeated. Sources without words carry no weight and are used once. A null
    source is a source of its own. The result has at most 256 rows a source.
    """
    sized = docs.select(
        F.col(source).alias("source"),
        _block(F.col(doc_id), seed).alias("block"),
        F.size(split_words(F.col(text))).alias("n"),
    )
    blocks = stored(sized.groupBy("source", "block").agg(F.sum("n").alias("tokens")), "mixing-blocks")
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("source_tokens"))
    corpus = blocks.agg(F.sum("tokens").alias("n")).first()["n"] or 0
    if not corpus:
        return blocks.select(
            "source", "block", F.lit(1).alias("copies"), F.lit(0.0).alias("weight"), F.lit(1.0).alias("exponent")
        )
    shares = stored(sources.withColumn("share", F.col("source_tokens") / F.lit(float(corpus))), "mixing-shares")
    a = fit_exponent(shares, max_repetition, target_entropy)
    raised = F.pow(F.col("share"), F.lit(a))
    totals = shares.where("share > 0").agg(F.sum(raised).alias("z"), F.min(F.pow(F.col("share"), F.lit(a - 1))).alias("least")).first()
    budget = float(budget_tokens) if budget_tokens is not None else corpus * totals["z"] / totals["least"]

    weight = F.when(F.col("share") > 0, raised / F.lit(totals["z"])).otherwise(0.0)
    wanted = shares.select(
        F.col("source").alias("of_source"),
        "source_tokens",
        weight.alias("weight"),
        F.when(F.col("share") > 0, weight * budget / F.col("source_tokens")).otherwise(1.0).alias("epochs"),
    )
    full = F.floor(F.col("epochs") + 1e-9)
    order = Window.partitionBy("source").orderBy(block_place(F.col("source"), F.col("block"), full, seed), "block")
    before = F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1))
    rest = (F.col("epochs") - full) * F.col("source_tokens")
    in_last = F.coalesce(before, F.lit(0)) + F.col("tokens") / 2 <= rest
    return blocks.join(wanted, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "source", "block", (full + F.when(in_last & (rest > 0), 1).otherwise(0)).cast("int").alias("copies"), "weight", F.lit(a).alias("exponent")
    )


def block_place(source: Column, block: Column, epoch: Column, seed: int) -> Column:
    """Where a block stands in a source's epoch: each epoch is another permutation."""
    return F.xxhash64(F.lit(seed), epoch.cast("long"), source, block)


def training_order(doc_id: Column, source: Column, row: Column, seed: int = 0) -> list[Column]:
    """Sort keys that put the uses of documents, as `mix_sources` gives them, in training order again.

    For tables that kept the rows but not their ``mix``. The uses of a document
    are numbered by epoch; ``row`` tells documents with the same id apart.
    """
    epoch = F.row_number().over(Window.partitionBy(doc_id, source, row).orderBy(F.lit(0))) - 1
    return [epoch, block_place(source, _block(doc_id, seed), epoch, seed), doc_id]


def mix_sources(docs: DataFrame, seed: int = 0, doc_id: str = "doc_id", source: str = "source", text: str = "text", **limits) -> DataFrame:
    """``docs`` in the mixture: one row for each use of a document.

    Adds the struct ``mix`` (``epoch`` from 0, ``place`` of the block in that
    epoch, ``weight`` of the source). Sorting by epoch and place gives the
    training order. ``limits`` are those of `plan_blocks`. Documents in blocks
    that the budget leaves out have no row. A column named ``mix`` is replaced.
    Repeated rows are each used; an empty table gives an empty one.
    """
    plan = stored(plan_blocks(docs, seed=seed, doc_id=doc_id, source=source, text=text, **limits), "mixing-plan")
    uses = plan.where("copies > 0")
    kept = docs.drop("mix")
    columns = [kept[c] for c in kept.columns]
    same_block = kept[source].eqNullSafe(uses["source"]) & (_block(kept[doc_id], seed) == uses["block"])
    epoch = F.explode_outer(F.sequence(F.lit(0), uses["copies"] - 1)).alias("mix")
    used = kept.join(uses, same_block).select(*columns, uses["weight"].alias("mix_weight"), epoch)
    place = block_place(kept[source], _block(kept[doc_id], seed), used["mix"], seed)
    mix = F.struct(used["mix"].alias("epoch"), place.alias("place"), used["mix_weight"].alias("weight"))
    return used.select(*columns, mix.alias("mix"))
