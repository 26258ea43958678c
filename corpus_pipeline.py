"""From raw documents to encoded training text, in five stages that each decide over all that the one before kept.

``run`` writes every stage's result to the shared folder and reads it back, so a stage can be inspected or repeated by
itself.  Documents without an id take part in all stages: they go by a number made from their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxeval.llm import decontaminate, language, personal, pieces, simhash
from inboxeval.llm.queries import piece_model
from inboxeval.session import stage

KEY = "document key"


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a number that tells its texts apart: the id, or one above all ordinary ids that is made from the text
    where there is no id or another text has the same one."""
    made = F.xxhash64(F.coalesce("text", F.lit("")))
    shared = stage(docs.groupBy("doc_id").agg(F.min(made).alias("a"), F.max(made).alias("b"))
                   .where("a != b").select(F.col("doc_id").alias("shared id")), "corpus-shared-ids")
    own = F.when(F.col("shared id").isNull(), F.col("doc_id"))
    return docs.join(shared, docs.doc_id == F.col("shared id"), "left").withColumn(
        KEY, F.coalesce(own, F.shiftrightunsigned(made, 2) + (1 << 62))).drop("shared id")


def keep_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops texts without any letter; fills in missing languages, as undetermined where no row has one to learn from."""
    found = language.identify(F.col("text"), language.train(docs), spark)
    lettered = docs.withColumn("lang_found", found).where("lang_found.score > 0")
    return lettered.withColumn("lang", F.coalesce("lang", "lang_found.lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, the one with the least id; one of repeated rows."""
    keyed = _keyed(docs)
    groups = simhash.near_duplicates(keyed, doc_id=KEY)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias(KEY))
    return keyed.join(kept, KEY, "left_semi").dropDuplicates([KEY]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    keyed = _keyed(docs)
    found = decontaminate.contamination(keyed, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), doc_id=KEY)
    leaked = found.where("n_hit > 0").select(F.col("doc_id").alias(KEY))
    return keyed.join(leaked, KEY, "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Puts the kind of personal data in the place of the data."""
    spans = personal.find(F.col("text"), personal.train(docs), spark)
    clean = docs.withColumn("text", personal.redact(F.col("text"), spans))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of every text."""
    encoded = docs.select("doc_id", "lang", "source", pieces.encode(F.col("text"), piece_model(), spark).alias("pieces"))
    return encoded.withColumn("n_pieces", F.size("pieces").cast("long"))


STAGES = [
    ("languages", keep_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("pieces", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; returns what the last one gives."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, tables_dir), f"corpus-{name}")
    return docs
