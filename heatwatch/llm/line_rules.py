"""Quality rules that clean a text line by line and then judge what is left.

Each line is tested by itself. Lines that look like navigation, boilerplate,
broken-off fragments or symbol noise are removed, and a document that loses too
much of its text is rejected. Everything is computed within the row: no
shuffle, and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwatch.llm.common import let, positions, split_words

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
#: Characters that may end a complete line.
LINE_ENDS = ".!?:;\"')]}…»”’。！？"
#: Phrases of page furniture, matched in short lines whatever their case.
BOILERPLATE = (
    "all rights reserved",
    "accept cookies",
    "cookie policy",
    "enable javascript",
    "privacy policy",
    "terms of use",
    "sign up for our newsletter",
    "click here to subscribe",
)
SHORT_LINE = 60
BOILERPLATE_LINE = 200
WINDOW = 8


def _count_of(text: Column, characters: str) -> Column:
    """How often any of these ASCII characters occurs."""
    total = F.lit(0)
    for c in characters:
        total = total + F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c), F.lit("")))
    return total


def line_fails(line: Column) -> Column:
    """Whether a line is furniture or noise. Blank lines pass: they hold no text.

    Navigation: three or more ``|`` or ``»`` between short entries. Boilerplate:
    a known phrase in a line of up to 200 characters. Fragment: a line under 60
    characters that doesn't end like a sentence. Noise: over a tenth symbols.
    """

    def rules(t: Column) -> Column:
        size = F.char_length(t)
        separators = size - F.char_length(F.translate(t, "|»", ""))
        lowered = F.lower(t)
        phrase = F.lit(False)
        for p in BOILERPLATE:
            phrase = phrase | F.contains(lowered, F.lit(p))
        return (size > 0) & (
            ((size < SHORT_LINE) & ~F.contains(F.lit(LINE_ENDS), F.right(t, F.lit(1))))
            | ((separators >= 3) & (separators * 30 > size))
            | ((size <= BOILERPLATE_LINE) & phrase)
            | (_count_of(t, SYMBOLS) * 10 > size)
        )

    return let(F.btrim(line, F.lit(" \t\r\x0b\x0c")), rules)


def repeated_window_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in a window of ``window`` words found at least twice in the text.

    Windows are compared by 64-bit hashes. Only texts in which some hash repeats
    go on to sort their windows and add up the words that repeated ones cover.
    """

    def covered(places: Column) -> Column:
        steps = F.transform(
            places, lambda p, i: F.least(F.lit(window), F.coalesce(F.get(places, i + 1) - p, F.lit(window)))
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated_places(pairs: Column) -> Column:
        same = lambda i, j: F.coalesce(F.get(pairs, i)["gram"] == F.get(pairs, j)["gram"], F.lit(False))
        again = F.filter(positions(F.size(pairs)), lambda i: same(i, i + 1) | ((i > 0) & same(i, F.greatest(i - 1, F.lit(0)))))
        return F.sort_array(F.transform(again, lambda i: F.get(pairs, i)["place"]))

    def from_grams(grams: Column) -> Column:
        pairs = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("gram"), i.alias("place"))))
        return F.when(
            F.size(F.array_distinct(grams)) < F.size(grams), let(let(pairs, repeated_places), covered)
        ).otherwise(0)

    def from_hashes(h: Column) -> Column:
        grams = F.transform(
            positions(F.size(h) - (window - 1)), lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(window)])
        )
        return let(grams, from_grams)

    return let(F.transform(words, lambda w: F.xxhash64(w)), from_hashes).cast("long")


def apply_line_rules(docs: DataFrame, text: str = "text", max_lost: float = 0.5) -> DataFrame:
    """Adds the struct ``quality`` to each row; no row is dropped and no other column changes.

    ``quality`` holds ``n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words`` (long), ``n_lines_removed`` and ``chars_removed`` (long),
    ``clean_text`` (the lines that passed), ``base_failed`` and ``kept``. The
    base check fails texts of under 20 words and texts in which over 30 % of the
    words lie in repeated 8-word windows. ``kept`` also needs at most
    ``max_lost`` of the characters to be in removed lines.

    A null or empty text has no words, so it fails the base check. A column
    named ``quality`` in the input is replaced.
    """
    raw = F.coalesce(F.col(text), F.lit(""))

    def measure(words: Column, lines: Column) -> Column:
        judged = F.transform(lines, lambda line: F.struct(line.alias("line"), line_fails(line).alias("fails")))
        worded = F.filter(lines, lambda line: F.char_length(F.btrim(line, F.lit(" \t\r\x0b\x0c"))) > 0)
        n_dup = let(worded, lambda w: F.size(w) - F.size(F.array_distinct(w)))

        def result(marked: Column) -> Column:
            failed = F.filter(marked, lambda m: m["fails"])
            passed = F.filter(marked, lambda m: ~m["fails"])
            return F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
                _count_of(raw, SYMBOLS).cast("long").alias("n_symbols"),
                n_dup.cast("long").alias("n_dup_lines"),
                repeated_window_words(words).alias("n_repeat_words"),
                F.size(failed).cast("long").alias("n_lines_removed"),
                F.aggregate(failed, F.lit(0), lambda n, m: n + F.char_length(m["line"])).cast("long").alias("chars_removed"),
                F.array_join(F.transform(passed, lambda m: m["line"]), "\n").alias("clean_text"),
            )

        return let(judged, result)

    measured = let(split_words(raw), lambda words: let(F.split(raw, "\n"), lambda lines: measure(words, lines)))

    def verdict(m: Column) -> Column:
        base_failed = (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])
        lost = m["chars_removed"] > max_lost * F.char_length(raw)
        return m.withField("base_failed", base_failed).withField("kept", ~base_failed & ~lost)

    return docs.withColumn("quality", let(measured, verdict))
