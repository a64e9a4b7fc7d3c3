"""Near-duplicate texts by SimHash, found with multi-index hashing.

A 64-bit fingerprint is cut into three segments. Two fingerprints that differ in
at most four bits differ in at most one bit of the first or of the second
segment, or not at all in the third: otherwise they would differ in five. So each
fingerprint looks up the other fingerprints at its own segment values and at
those one bit away, and only these are compared in full.

Copies share a fingerprint and are handled as one. Segment values that very many
fingerprints share (large groups of near copies) aren't joined pair by pair:
their fingerprints are traversed in numpy, which emits one link for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwatch.llm.common import bound_python_batches, stored
from heatwatch.llm.components import connected_components

#: First bit and length of the segments. One differing bit is looked up in the first two.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
RADIUS = (1, 1, 0)
MAX_BITS = 4
#: A segment value of more fingerprints than this is traversed instead of joined.
CROWDED = 64
#: Fingerprints of a crowded value that one task holds; more are split into pairs of chunks.
CHUNK = 20_000
#: Shingles that are hashed at once, so that a very long text needs no more memory than others.
PIECE = 200_000


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """The SimHash of a UTF-8 text: each bit is that of the majority of its shingles' hashes.

    Words are lower-cased in A-Z and separated by ASCII white space. A text of
    fewer words than a shingle is one shingle; a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    joined = b" ".join(words)
    size = min(shingle, len(words))
    n = len(words) - size + 1
    firsts, lasts = starts[:n].tolist(), ends[size - 1 :].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, n, PIECE):
        h = [digest(joined[a:b], 42) for a, b in zip(firsts[i : i + PIECE], lasts[i : i + PIECE])]
        bits = np.unpackbits(np.array(h, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed long) of each row; a null text counts as empty."""
    bound_python_batches(docs.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            values = np.array([fingerprint(t.as_py() or b"", shingle) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        compute, f"doc_id {kind}, fingerprint bigint"
    )


def _segment(fp: Column, k: int) -> Column:
    first, length = SEGMENTS[k]
    return F.shiftrightunsigned(fp, first).bitwiseAND(F.lit((1 << length) - 1))


def _homes(fps: DataFrame) -> DataFrame:
    """Each fingerprint at its own value of each segment."""
    places = F.array(*[F.struct(F.lit(k).alias("segment"), _segment(F.col("fingerprint"), k).alias("value")) for k in range(3)])
    return fps.select("fingerprint", F.explode_outer(places).alias("at")).select("fingerprint", "at.*")


def _at(segment: Column, value: Column) -> Column:
    return F.struct(segment, value.alias("value"))


def _lookups(fps: DataFrame) -> DataFrame:
    """Each fingerprint at every segment value it looks up.

    Of two values one bit apart, only the one with a 0 there looks up the other,
    so that a pair meets once.
    """
    balls = []
    for k, (_, length) in enumerate(SEGMENTS):
        own = _segment(F.col("fingerprint"), k)
        values = F.array(own, *[F.when(own.bitwiseAND(F.lit(1 << b)) == 0, own.bitwiseOR(F.lit(1 << b))) for b in range(length * RADIUS[k])])
        segment = F.lit(k).alias("segment")
        balls.append(F.transform(F.array_compact(values), partial(_at, segment)))
    return fps.select("fingerprint", F.explode_outer(F.concat(*balls)).alias("at")).select("fingerprint", "at.*")


def spanning_links(fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of at most ``max_bits`` bits that connect all fingerprints which such links can connect.

    Each fingerprint is reached once and then left out, so a dense group costs
    few comparisons and gives one link less than it has members.
    """
    rest = np.arange(len(fps))
    one, other = [], []
    while len(rest):
        todo, rest = [rest[0]], rest[1:]
        while todo and len(rest):
            at = todo.pop()
            near = np.bitwise_count(fps[rest] ^ fps[at]) <= max_bits
            if near.any():
                reached = rest[near]
                one.append(np.full(len(reached), at))
                other.append(reached)
                todo.extend(reached.tolist())
                rest = rest[~near]
    if not one:
        return fps[:0], fps[:0]
    return fps[np.concatenate(one)], fps[np.concatenate(other)]


def similar_fingerprints(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints (column ``fingerprint``) that join the same groups as all links would.

    Every link differs in at most ``max_bits`` bits, which may be 0 to 4.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")
    homes, lookups = _homes(fps), _lookups(fps)
    sizes = homes.groupBy("segment", "value").agg(F.count("*").alias("n")).where(F.col("n") > CROWDED)
    crowded = stored(sizes, "simhash-crowded")
    at = ["segment", "value"]

    other = homes.join(crowded, at, "left_anti").withColumnRenamed("fingerprint", "other")
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    pairs = lookups.join(other, at).where((F.col("fingerprint") != F.col("other")) & (distance <= max_bits))

    chunks = F.ceil(F.col("n") / CHUNK).cast("int")
    mine = F.pmod(F.xxhash64("fingerprint"), chunks).cast("int")
    tiles = F.transform(
        F.sequence(F.lit(0), chunks - 1), lambda c: F.struct(F.least(mine, c).alias("i"), F.greatest(mine, c).alias("j"))
    )
    met = lookups.join(crowded, at).select("fingerprint", *at, F.explode_outer(tiles).alias("tile"))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        a, b = spanning_links(group["fingerprint"].to_numpy().view(np.uint64), max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    dense = met.groupBy(*at, "tile").applyInPandas(link, "a bigint, b bigint")
    return pairs.select(F.col("fingerprint").alias("a"), F.col("other").alias("b")).unionByName(dense)


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 4, max_bits: int = MAX_BITS, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs``.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest document id that links reach, the row's own
    included. Null and empty texts have fingerprint 0 and are linked like any
    other. Repeated rows stay repeated. Null ids are members of their group but
    never name it, unless it has no other id. Ids must be whole numbers.
    """
    prints = stored(fingerprints(docs, shingle, doc_id, text), "simhash-fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    links = stored(similar_fingerprints(distinct.select("fingerprint"), max_bits).distinct(), "simhash-links")
    groups = connected_components(links)  # node, component: fingerprints
    members = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    members = stored(members, "simhash-members")
    names = members.groupBy("component").agg(F.min("first_id").alias("component_id"), F.count("*").alias("n"))
    # a fingerprint without links names its own group
    named = members.join(names.where("n > 1").drop("n"), "component", "left").select(
        F.col("fingerprint").alias("of"), F.coalesce("component_id", "first_id").alias("component_id")
    )
    return prints.join(named, prints["fingerprint"] == named["of"]).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", shingle: int = 4, max_bits: int = MAX_BITS, text: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group: one with the group's smallest id.

    Groups are those of `near_duplicate_groups`. If rows share an id, or have none
    and no copy has one, those with the same fingerprint count as one document.
    """
    groups = stored(near_duplicate_groups(docs, shingle, max_bits, doc_id, text), "near-duplicates")
    # ids that don't tell rows apart; usually there are none
    shared = stored(groups.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 or doc_id is null").select(F.col("doc_id").alias("gone")), "shared-ids")
    gone = stored(groups.where("doc_id != component_id").select(F.col("doc_id").alias("gone")).unionByName(shared), "dropped-ids")
    kept = docs.join(gone, docs[doc_id].eqNullSafe(gone["gone"]), "left_anti")
    if shared.isEmpty():
        return kept

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint((t or "").encode(), shingle) for t in texts], np.uint64).view(np.int64))

    rows = docs.join(shared, docs[doc_id].eqNullSafe(shared["gone"]), "left_semi")
    rows = rows.select(F.struct(*[rows[c] for c in docs.columns]).alias("row"), simhash(rows[text]).alias("mark"))
    names = groups.groupBy("fingerprint").agg(F.min("component_id").alias("name"))
    first = rows.join(names, rows["mark"] == names["fingerprint"]).where(F.col("row")[doc_id].eqNullSafe(F.col("name")))
    return kept.unionByName(first.dropDuplicates(["mark"]).select("row.*"))
