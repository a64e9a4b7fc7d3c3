"""Benchmark passages in training documents, found by winnowing.

Both sides keep only the smallest hash of every nine consecutive 5-word grams.
Texts that share 13 words in a row therefore share a kept hash at the same
place, however long the texts are. The kept hashes are joined, and each hit is
extended word by word to see whether it lies in 13 equal words. Benchmark items
of fewer than 13 words are too short for that guarantee, so their whole word
sequence is looked up at every place of a document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwatch.llm.common import ascii_lower, broadcast_up_to, let, positions, split_words, stored

#: What separates words: ASCII characters other than digits and letters.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A match is this many equal words in a row.
SPAN = 13
GRAM = 5
#: Grams per winnowing window: every span of 13 words holds one whole window.
WINDOW = SPAN - GRAM + 1
#: How far a hit can extend to one side and still share a 13-word span with its gram.
REACH = SPAN - GRAM
#: A kept hash carries its place in its low bits, counted down, so that the last of equal hashes is the smallest.
PLACE_BITS = 28
PLACE_MASK = (1 << PLACE_BITS) - 1


def _word_hashes(text: Column) -> Column:
    return F.transform(split_words(ascii_lower(text), NOT_WORD), lambda w: F.xxhash64(w))


def _kept_hashes(h: Column) -> Column:
    """The winnowed gram hashes of a word-hash array, each with its place in the low bits."""

    def least(values: Column, step: int) -> Column:
        at = lambda i: F.least(F.get(values, i), F.get(values, i + step), F.get(values, i + 2 * step))
        return F.transform(positions(F.size(values) - 2 * step), at)

    grams = F.transform(
        positions(F.size(h) - GRAM + 1),
        lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(GRAM)])
        .bitwiseAND(F.lit(~PLACE_MASK))
        .bitwiseOR(F.lit(PLACE_MASK) - i),
    )
    # the smallest of nine is the smallest of three threes
    return F.array_distinct(let(let(grams, lambda g: least(g, 1)), lambda g: least(g, 3)))


def _with_context(h: Column, kept: Column) -> Column:
    """For each kept hash: the hash, its place, and the word hashes within reach of it."""

    def entry(k: Column) -> Column:
        place = (F.lit(PLACE_MASK) - k.bitwiseAND(F.lit(PLACE_MASK))).cast("int")
        first = F.greatest(place - REACH, F.lit(0))
        return F.struct(
            k.bitwiseAND(F.lit(~PLACE_MASK)).alias("gram"),
            place.alias("place"),
            first.alias("first"),
            F.slice(h, first + 1, F.lit(2 * REACH + GRAM)).alias("near"),
        )

    return F.transform(kept, entry)


def _whole_windows(h: Column, length: int) -> Column:
    """Every window of ``length`` words, hashed, in the same form as kept hashes (without context)."""
    return F.transform(
        positions(F.size(h) - length + 1),
        lambda i: F.struct(
            F.xxhash64(F.lit(length), F.slice(h, i + 1, F.lit(length))).alias("gram"),
            i.alias("place"),
            F.lit(length).alias("first"),
            F.array().cast("array<bigint>").alias("near"),
        ),
    )


def _equal_run(doc: Column, item: Column, step: int) -> Column:
    """How many words next to the gram agree, going one way, up to the reach."""
    def differs(k: Column) -> Column:
        at = k if step < 0 else k + (GRAM - 1)
        a = F.get(doc["near"], doc["place"] - doc["first"] + step * at) if step > 0 else F.get(doc["near"], doc["place"] - doc["first"] - at)
        b = F.get(item["near"], item["place"] - item["first"] + step * at) if step > 0 else F.get(item["near"], item["place"] - item["first"] - at)
        return ~F.coalesce(a == b, F.lit(False))

    return F.array_position(F.array(*[differs(F.lit(k)) for k in range(1, REACH + 1)], F.lit(True)), True).cast("int") - 1


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    broadcast_rows: int = 200_000,
) -> DataFrame:
    """One row per document id: ``doc_id, n_words, spans, item_ids``.

    ``spans`` are the (start, end) word ranges that lie in matches, overlapping
    ones included, and ``item_ids`` the sorted distinct items that match, as
    text. Words are lower-cased in A-Z only. Documents without a match have
    empty arrays. Null and empty texts have no words and never match; items
    without words are ignored. Rows with the same document id are one document,
    with the larger word count and the matches of each. Fingerprints of the items are broadcast
    if there are at most ``broadcast_rows``, else both sides are shuffled.
    """
    known = items.select(F.col(item_id).cast("string").alias("item"), _word_hashes(F.col(item_text)).alias("h")).where(
        F.size("h") > 0
    )
    known = stored(known.groupBy("h").agg(F.collect_set("item").alias("items")), "benchmark-words")
    short = sorted(r["n"] for r in known.where(F.size("h") < SPAN).select(F.size("h").alias("n")).distinct().collect())

    def prints(h: Column) -> Column:
        return let(_kept_hashes(h), lambda kept: _with_context(h, kept))

    long_items = known.where(F.size("h") >= SPAN).select("items", F.explode_outer(let(F.col("h"), prints)).alias("item"))
    short_items = known.where(F.size("h") < SPAN).select(
        "items",
        F.struct(
            F.xxhash64(F.size("h"), F.col("h")).alias("gram"), F.lit(0).alias("place"),
            F.size("h").alias("first"), F.array().cast("array<bigint>").alias("near"),
        ).alias("item"),
    )
    index = broadcast_up_to(
        stored(long_items.unionByName(short_items).select(F.col("item.gram").alias("gram"), "item", "items"), "benchmark-prints"),
        broadcast_rows,
    )

    def document(h: Column) -> Column:
        found = prints(h)
        if short:
            found = F.concat(found, *[_whole_windows(h, n) for n in short])
        # one more entry without a hash keeps a row for every document
        none = F.struct(F.lit(None).cast("bigint").alias("gram"), F.size(h).alias("place"), F.lit(0).alias("first"), F.array().cast("array<bigint>").alias("near"))
        return F.array_append(found, none)

    marks = docs.select(F.col(doc_id).alias("doc_id"), F.explode_outer(let(_word_hashes(F.col(text)), document)).alias("doc"))
    marks = marks.select("doc_id", "doc", F.col("doc.gram").alias("doc_gram"))
    hits = marks.join(index, F.col("doc_gram") == F.col("gram"), "left").where("doc_gram is null or gram is not null")

    doc, item = F.col("doc"), F.col("item")
    is_short = F.size(item["near"]) == 0
    left, right = _equal_run(doc, item, -1), _equal_run(doc, item, 1)
    same_gram = F.slice(doc["near"], doc["place"] - doc["first"] + 1, F.lit(GRAM)) == F.slice(item["near"], item["place"] - item["first"] + 1, F.lit(GRAM))
    span = F.when(
        is_short, F.when(F.size(doc["near"]) == 0, F.struct(doc["place"].alias("start"), (doc["place"] + item["first"]).alias("end")))
    ).when(
        same_gram & (left + right + GRAM >= SPAN),
        F.struct((doc["place"] - left).alias("start"), (doc["place"] + GRAM + right).alias("end")),
    )
    extended = hits.select("doc_id", F.when(F.col("doc_gram").isNull(), doc["place"]).alias("n"), F.when(F.col("gram").isNotNull(), span).alias("span"), "items")
    return (
        extended.where("n is not null or span is not null")
        .groupBy("doc_id")
        .agg(
            F.max("n").cast("long").alias("n_words"),
            F.array_sort(F.collect_set("span")).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.when(F.col("span").isNotNull(), F.col("items")))))).alias("item_ids"),
        )
    )


def covered_words(spans: Column) -> Column:
    """The number of words in the union of sorted (start, end) ranges."""
    start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("reached"))

    def add(state: Column, s: Column) -> Column:
        more = F.greatest(s["end"] - F.greatest(s["start"], state["reached"]), F.lit(0))
        return F.struct((state["total"] + more).alias("total"), F.greatest(s["end"], state["reached"]).alias("reached"))

    return F.aggregate(spans, start, add)["total"].cast("long")


def contamination(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """One row per document id: ``doc_id, n_words, n_hit, item_ids, contaminated``.

    ``n_hit`` counts the words in matches. A document is contaminated if that is
    at least a twentieth of its words. ``options`` are those of `find_passages`.
    """
    found = find_passages(docs, items, **options).withColumn("n_hit", covered_words(F.col("spans")))
    dirty = (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
    return found.select("doc_id", "n_words", "n_hit", "item_ids", dirty.alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """``docs`` without contaminated documents. Rows with a null id stay."""
    dirty = stored(contamination(docs, items, doc_id=doc_id, **options).where("contaminated").select("doc_id"), "contaminated")
    return docs.join(dirty, docs[doc_id] == dirty["doc_id"], "left_anti")
