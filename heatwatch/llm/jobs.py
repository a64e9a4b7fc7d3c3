"""Runnable jobs over the text tables. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from heatwatch.llm import collocations, decontamination, hidden_markov, html_text, line_rules, mixing, periodic_runs, piece_encoding, simhash, token_counts, token_files, toxicity
from heatwatch.llm.common import read_text_table
from heatwatch.session import new_run_dir


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much of each document they cover."""
    found = decontamination.contamination(
        read_text_table(spark, data_dir, "documents"), read_text_table(spark, data_dir, "benchmark")
    )
    items = F.array_join("item_ids", ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        "contaminated",
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-first quality verdict of every document, with the measures behind it."""
    judged = line_rules.apply_line_rules(read_text_table(spark, data_dir, "documents"))
    return judged.select("doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_lines_removed", "chars_removed",
    )])


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of one training mixture, once per use, with the place of each use in the training order."""
    mixed = mixing.mix_sources(read_text_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "source", "mix.*")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_text_table(spark, data_dir, "documents"), shingle=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None, **order) -> DataFrame:
    """Writes token files of ``docs`` under the checkpoint folder and returns their index, read from the files.

    The tokenizer is ``word_bpe_49k.json`` of the folder in TOKENIZER_DIR unless
    given. ``order`` are the options of `write_token_files` for another order than by id.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(docs, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), **order)
    return token_files.token_file_index(spark, path)


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place, length and checksum in token files of the corpus."""
    return encode_documents(read_text_table(spark, data_dir, "documents"))


def documents_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from labels of four fifths of the ids."""
    docs = read_text_table(spark, data_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), documents_toxicity_model(spark, docs, data_dir), score="score")
    return scored.select("doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """The classifier of `documents_toxicity`: ids whose checksum is divisible by five are held out."""
    labels = read_text_table(spark, data_dir, "labels").where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)
    return toxicity.train_toxicity(toxicity.labelled_sample(docs, labels))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram tokens of every document, under ``piece_bpe_32k.model`` of the folder in TOKENIZER_DIR."""
    vocabulary = token_counts.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counts.count_tokens(read_text_table(spark, data_dir, "documents"), vocabulary)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, under ``piece_bpe_32k.model`` of the folder in TOKENIZER_DIR, and the text they decode to.

    Both as checksums, with the number of ids.
    """
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = piece_encoding.encode_pieces(read_text_table(spark, data_dir, "documents"), model)
    return piece_encoding.decode_pieces(ids, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words occur together far more often than apart."""
    return collocations.mine_collocations(read_text_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return html_text.extract_text(read_text_table(spark, data_dir, "pages"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability under a hidden Markov model of six sevenths of the ids."""
    docs = read_text_table(spark, data_dir, "documents")
    scored = hidden_markov.score_texts(docs, learns=F.crc32(F.col("doc_id").cast("string")) % 7 != 2)
    return scored.select(
        "doc_id", (~F.col("learns")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def text_runs(docs: DataFrame) -> DataFrame:
    """Every document's periodic runs: their number, the one with most repeats, and checksums of all runs and of the collapsed text."""
    found = periodic_runs.collapse_runs(docs)
    more_repeats = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    best = F.reduce(
        "runs", F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>"),
        lambda best, run: F.when(more_repeats(best, run), run).otherwise(best),
    )
    lines = F.transform("runs", lambda run: F.format_string("%d,%d,%d\n", run["start"], run["length"], run["period"]))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
