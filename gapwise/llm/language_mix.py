"""Languages of a document as a mixture, estimated from character n-grams.

Labelled texts give one n-gram distribution per language. For a document, expectation
maximisation finds the proportions under which a mixture of these distributions explains its
n-grams best. Languages then leave the mixture, smallest share first, for as long as the
penalised likelihood improves, so that a document gets only the languages it needs.

Defined results: a text that is null, or has no letter, is ``und`` with score 0. Rows without a
label or text teach nothing; without any labelled text every document is ``und``. Extra
columns are not read, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwise.llm.common import table

UNDETERMINED = "und"
#: N-grams are three characters long and fall into so many bins.
BINS = 1 << 16
#: Characters turned into n-grams at a time; longer texts are summed up piece by piece.
PIECE = 1 << 18
#: What one more language must gain in log-likelihood, times the log of the n-gram count.
#: Overlapping n-grams repeat each other's evidence, hence more than the usual half.
PENALTY = 3.0
#: Rounds of expectation maximisation from equal shares, and after a language left.
ROUNDS, MORE_ROUNDS = 8, 3


def grams_of(text: str) -> Iterator[np.ndarray]:
    """The bins of the text's n-grams, piece by piece; every character but letters is a blank."""
    for at in range(0, len(text), PIECE):
        # Two characters of the next piece complete the n-grams across the border.
        piece = f" {text} " if len(text) <= PIECE else text[at : at + PIECE + 2]
        points = np.frombuffer(piece.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = np.where((points > 96) & ((points < 123) | (points > 191)), points, 32).astype(np.uint64)
        mixed = letters[:-2] * 0x9E3779B1 + letters[1:-1] * 0x85EBCA77 + letters[2:] * 0xC2B2AE3D
        yield ((mixed >> np.uint64(7)) & np.uint64(BINS - 1)).astype(np.int64)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The bins that occur in a text, and how often each does."""
    if len(text) <= PIECE:
        return np.unique(np.concatenate([*grams_of(text), np.empty(0, np.int64)]), return_counts=True)
    total = sum(np.bincount(bins, minlength=BINS) for bins in grams_of(text))
    return total.nonzero()[0], total[total > 0]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    #: Probability of every bin in each language; shape (BINS, languages).
    likelihood: np.ndarray

    def mixture(self, text: str) -> dict[str, float]:
        """The document's languages and their proportions."""
        bins, counts = ngram_counts(text)
        n, like = counts.astype(np.float64), self.likelihood[bins]
        active = np.arange(len(self.languages))
        share, fit = _fit(n, like, np.full(len(active), 1 / len(active)), ROUNDS)
        penalty = PENALTY * np.log(n.sum() + 1)
        while len(active) > 1:
            rest = np.delete(np.arange(len(active)), share.argmin())
            fewer, worse = _fit(n, like[:, rest], share[rest] + 1e-9, MORE_ROUNDS)
            if fit - worse > penalty:
                break
            active, like, share, fit = active[rest], like[:, rest], fewer, worse
        return {self.languages[k]: float(s) for k, s in zip(active, share, strict=True)}


def _fit(n: np.ndarray, like: np.ndarray, share: np.ndarray, rounds: int) -> tuple[np.ndarray, float]:
    """Mixture proportions by expectation maximisation, and their log-likelihood."""
    share = share / share.sum()
    for _ in range(rounds if len(share) > 1 else 0):
        share = share * (like.T @ (n / (like @ share))) / n.sum()
    return share, float(n @ np.log(like @ share))


def learn(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count n-grams per language over all labelled texts.

    Each task adds up its own counts; the driver receives one vector for each language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1), strict=True):
                bins, counts = ngram_counts(text.as_py())
                totals.setdefault(lang.as_py(), np.zeros(BINS, np.int64))[bins] += counts
        for lang, total in totals.items():
            bins = total.nonzero()[0]
            yield pa.record_batch([pa.array([lang] * len(bins)), pa.array(bins), pa.array(total[bins])], names)

    names = ["lang", "bin", "n"]
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    summed = rows.mapInArrow(count, "lang string, bin long, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n"))
    found = summed.toPandas()
    languages = sorted(found["lang"].unique())
    counts = np.full((BINS, len(languages)), 0.5)
    for k, lang in enumerate(languages):
        own = found[found["lang"] == lang]
        counts[own["bin"], k] += own["n"]
    return LanguageModel(languages, counts / counts.sum(axis=0))


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``(id, lang_pred, score, languages)``: the largest language, its share, and the mixture."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def guess(text: str | None) -> dict[str, float]:
        if not text or not shipped.value.languages or not any(map(str.isalpha, text)):
            return {UNDETERMINED: 0.0}
        return shipped.value.mixture(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [guess(t.as_py()) for t in batch.column(1)]
            best = [max(m, key=m.get) for m in found]
            columns = [
                batch.column(0),
                pa.array(best),
                pa.array([min(1.0, m[b]) for m, b in zip(found, best, strict=True)]),
                pa.array([list(m.items()) for m in found], pa.map_(pa.string(), pa.float64())),
            ]
            yield pa.record_batch(columns, ["id", "lang_pred", "score", "languages"])

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, lang_pred string, score double, languages map<string,double>"
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document, learned from two thirds of them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = learn(docs.where(~held_out))
    return predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
