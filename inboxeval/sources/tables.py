"""Read the evaluation's input tables by name, always with their pinned schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table.  Columns the file lacks read as NULL; extra columns are ignored."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def env_log(spark, tables_dir):
    return read_table(spark, tables_dir, "env_log")


def client_log(spark, tables_dir):
    return read_table(spark, tables_dir, "client_log")


def mail_corpus(spark, tables_dir):
    return read_table(spark, tables_dir, "mail_corpus")


def mail_templates(spark, tables_dir):
    return read_table(spark, tables_dir, "mail_templates")


def model_responses(spark, tables_dir):
    return read_table(spark, tables_dir, "model_responses")


def landing_lines(spark, tables_dir):
    return read_table(spark, tables_dir, "landing_lines")
