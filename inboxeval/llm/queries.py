"""Corpus jobs over a folder of tables: each applies one operator of this package to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxeval.llm import (decontaminate, language, outliers, personal, phrases, pieces, prefixes, repeats, restaurants,
                           simhash, toxicity)

PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Fold of a document, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def train_language_model(docs: DataFrame) -> language.LanguageModel:
    """Learn languages from three of four folds of the labelled documents."""
    return language.train(docs.where(_fold(4) != 2))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that has not seen one fold of four."""
    docs = _table(spark, tables_dir, "documents")
    found = language.identify(F.col("text"), train_language_model(docs), spark)
    return docs.select("doc_id", (_fold(4) == 2).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie inside benchmark windows, and a digest of the items they come from."""
    found = decontaminate.contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def piece_model(path: str | None = None) -> pieces.PieceModel:
    """The model at ``path``, by default the public one in the folder that TOKENIZER_DIR names."""
    return pieces.PieceModel.load(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives its text back."""
    docs = _table(spark, tables_dir, "documents")
    encoded = docs.select("doc_id", pieces.encode_checked(F.col("text"), piece_model(), spark).alias("found"))
    return encoded.select("doc_id", F.size("found.pieces").cast("long").alias("n_pieces"), "found.pieces", "found.exact")


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether to keep it, judged within its language and source."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    return outliers.judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                       "n_repeat_words", "base_failed", "kept", "distance")


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of exact matches per kind, a digest of their places, and all spans of every document."""
    docs = _table(spark, tables_dir, "documents")
    found = docs.select("doc_id", personal.find(F.col("text"), personal.train(docs), spark).alias("found"))
    exact = "filter(found, s -> s.exact)"
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.select(
        "doc_id", *(F.expr(f"cast(size(filter(found, s -> s.exact and s.kind = '{k}')) as long)").alias(f"n_{k}")
                    for k in personal.KINDS),
        F.sha2(F.expr(listed.format(exact)), 256).alias("base_sha256"), F.expr(listed.format("found")).alias("spans"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the labels of one fold of five."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = toxicity.train(docs, labels.where(_fold(5) != 0))
    return docs.select("doc_id", (_fold(5) == 0).alias("held_out"), toxicity.score(F.col("text"), model, spark)
                       .alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur elsewhere too, as counts and a digest."""
    return repeats.remove_repeats(_table(spark, tables_dir, "documents"), with_text=False)


def score_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document by a language model that has not seen one fold of seven."""
    return restaurants.score(_table(spark, tables_dir, "documents"), _fold(7) == 2)


def find_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together most."""
    return phrases.collocations(_table(spark, tables_dir, "documents"))


def share_conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What storing shared first turns once would save, for conversations rebuilt on the first one of each five."""
    return prefixes.prefix_trie(_table(spark, tables_dir, "conversations"))
