"""Table readers. Each reads Parquet and selects only the columns a job needs, so the scan
prunes columns and Catalyst pushes later filters into it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def corpus_scan(spark: SparkSession, path: str, text_col: str = "subject") -> DataFrame:
    """A dataset's text column only (the training input)."""
    return spark.read.load(path).select(text_col)


def subject_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "subject_lines", *columns)


def draft_subjects(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "draft_subjects", *columns)


def word_picks(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "word_picks", *columns)


def hint_lists(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "hint_lists", *columns)


def accounts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "accounts", *columns)
