"""Saving and loading a model: its vocabulary, its hint table and its parameters.

The parameters (with V) are stored beside the two tables because they are no longer
compile-time constants: a model scored with other parameters would silently give ``n/a``.
A model folder holds versions: each save writes ``vocabulary/v=N`` and ``hints/v=N`` and
then ``params/v=N``, which marks version N complete. Loading reads the newest complete
version, so a new save replaces the model readers see without deleting earlier output, and
a save stopped part-way is superseded by the next one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwise.params import ModelParams


@dataclass
class StoredModel:
    params: ModelParams
    vocab_size: int
    vocab: DataFrame  # (token, count)
    hints: DataFrame  # (masked_ngram, hint_words)

    @property
    def broadcastable(self) -> bool:
        return self.vocab_size <= self.params.broadcast_vocab_rows


def _write(df: DataFrame, path: str, num_files: int | None) -> None:
    if num_files is not None:
        df = df.repartition(num_files)
    df.write.mode("overwrite").parquet(path)


def vocab_write(vocab: DataFrame, path: str, num_files: int | None = None) -> None:
    _write(vocab.select("token", "count"), path, num_files)


def hints_write(hints: DataFrame, path: str, num_files: int | None = None) -> None:
    _write(hints.select("masked_ngram", "hint_words"), path, num_files)


def vocab_read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("token")


def hints_read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("masked_ngram", "hint_words")


def write_params(spark: SparkSession, params: ModelParams, vocab_size: int, path: str) -> None:
    row = spark.range(0, 1, 1, 1).select(
        F.lit(params.to_json()).alias("params"), F.lit(int(vocab_size)).cast("long").alias("vocab_size")
    )
    row.write.mode("overwrite").json(path)


def read_params(spark: SparkSession, path: str) -> tuple[ModelParams, int]:
    row = spark.read.schema("params string, vocab_size long").json(path).first()
    if row is None:
        raise FileNotFoundError(f"no model parameters under {path}")
    return ModelParams.from_json(row["params"]), int(row["vocab_size"])


def latest_version(spark: SparkSession, model_dir: str, below: int | None = None) -> int | None:
    """The newest complete version, below ``below`` if given."""
    from gapwise.sources import versioned as vt

    try:
        files = spark.read.text(f"{model_dir}/params").inputFiles()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    found = {int(m.group(1)) for f in files if (m := vt._VERSION.search(f))}
    if below is not None:
        found = {v for v in found if v < below}
    return max(found) if found else None


def next_version(spark: SparkSession, model_dir: str) -> int:
    v = latest_version(spark, model_dir)
    return 0 if v is None else v + 1


def version_path(model_dir: str, table: str, version: int) -> str:
    return f"{model_dir}/{table}/v={version}"


def load_model(spark: SparkSession, path: str) -> StoredModel:
    v = latest_version(spark, path)
    if v is None:
        raise FileNotFoundError(f"no complete model under {path}")
    params, size = read_params(spark, version_path(path, "params", v))
    vocab = spark.read.parquet(version_path(path, "vocabulary", v)).select("token", "count")
    return StoredModel(params, size, vocab, hints_read(spark, version_path(path, "hints", v)))
