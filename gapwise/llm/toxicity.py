"""Toxicity of texts whose words may be disguised.

Writers hide words by look-alike characters (``1d10t``), spacing (``i d i o t``) and repetition
(``idiooot``). Such a spelling is a noisy view of the word meant: every character stands for one
of a few letters. A character model counted over the whole corpus gives the likeliest reading
of that lattice (Viterbi), and the restored text is scored.

Scores come from labelled texts: words and word beginnings whose presence marks toxic texts
beyond chance, each with its share of toxic texts. A text's score is the probability that at
least one of its marks is right.

Defined results: a null or empty text has score 0. Without toxic labels every score is 0.
Repeated rows score alike, extra columns are not read, and an empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from gapwise.llm.common import let, table, words_of

#: Labelled texts that the marks are learned from, at most.
LEARNED_ROWS = 20_000
#: Lengths of the word beginnings that can be marks, beside whole words.
BEGINNINGS = (4, 5)
#: How far evidence for a mark must exceed what chance gives among all candidates, in nats.
MARGIN = 2.0
#: A text is toxic from this score on.
TOXIC = 0.5
#: Words whose readings and weights a task keeps before it starts afresh.
MOST_CACHED = 100_000

#: Letters that a character may stand for inside a word; the empty string drops it.
LOOK_ALIKES = {
    "0": ("o",), "1": ("i", "l"), "2": ("z",), "3": ("e",), "4": ("a",), "5": ("s",), "6": ("g", "b"),
    "7": ("t",), "8": ("b",), "9": ("g",), "@": ("a",), "$": ("s",), "!": ("i", "l"), "|": ("i", "l"),
    "+": ("t",), "(": ("c",), "€": ("e",), "£": ("l",), "*": ("", "a", "e", "i", "o", "u"),
    "#": ("", "h"), ".": ("",), "-": ("",), "_": ("",), "'": ("",), "~": ("",), "^": ("", "a"),
}
#: Single characters with the same separator between them.
SPACED = re.compile(r"(?<!\S)\w([ ._*-])\w(?:\1\w){2,}(?![^\s.,;:!?])")
#: What surrounds a word without belonging to it.
EDGES = ".,;:!?\"'()[]{}<>%&*#~^-_/\\|=+`“”„‘’«»¿¡…"
REPEATED = re.compile(r"(.)\1\1")

LETTERS = 27  # a to z, and 0 for everything between words
CONTEXT = LETTERS**3


def _letter_table() -> np.ndarray:
    """The letter index of every code point below 0x250, accents removed."""
    found = np.zeros(0x250, np.int64)
    for point in range(0x250):
        base = normalize("NFKD", chr(point).lower())[:1]
        if "a" <= base <= "z":
            found[point] = ord(base) - 96
    return found


LETTER_OF = _letter_table()


def letters_of(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return LETTER_OF[np.where(points < len(LETTER_OF), points, 0)]


def character_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log-probability of each letter after each three letters, from all texts.

    Tasks send their sums of at most 27^4 different sequences, and so does the driver's table.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LETTERS**4, np.int64)
        for batch in batches:
            texts = batch.column(0)
            for at in range(0, len(texts), 256):
                x = letters_of("   " + "   ".join(texts[at : at + 256].to_pylist()) + " ")
                total += np.bincount(
                    ((x[:-3] * LETTERS + x[1:-2]) * LETTERS + x[2:-1]) * LETTERS + x[3:], minlength=len(total)
                )
        seen = total.nonzero()[0]
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["sequence", "n"])

    texts = docs.select(text_col).dropna()
    found = texts.mapInArrow(count, "sequence long, n long").groupBy("sequence").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(LETTERS**4)
    counts[found["sequence"].to_numpy(np.int64)] = found["n"]
    counts = counts.reshape((LETTERS,) * 4)
    # Each order leans on the next shorter one where it has seen little.
    p = np.full(LETTERS, 1 / LETTERS)
    for order in range(4):
        seen = counts.sum(axis=tuple(range(3 - order)))
        p = (seen + 5 * p) / (seen.sum(axis=-1, keepdims=True) + 5)
    return np.log(p).ravel()


def lattice(spelling: str) -> list[tuple[str, ...]]:
    """What each character, or run of one character, may stand for."""
    steps = []
    for char, run in groupby(spelling):
        n = sum(1 for _ in run)
        if char == " ":
            steps.append(("", " "))
            continue
        meant = LOOK_ALIKES.get(char) or ((char,) if char.isalpha() else (" ",))
        if n >= 3:
            steps.append(tuple(dict.fromkeys([*meant, *(m * 2 for m in meant)])))
        else:
            steps += [meant] * n
    return steps


def restore(spelling: str, model: np.ndarray) -> str:
    """The likeliest reading of a disguised spelling under the character model."""
    # A state is the last three letters; its value is the best score and the reading so far.
    best: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
    for step in [*lattice(spelling), (" ",)]:
        after: dict[int, tuple[float, tuple | None]] = {}
        for state, (score, reading) in best.items():
            for meant in step:
                at, value, path = state, score, reading
                for char in meant:
                    point = ord(char)
                    code = at * LETTERS + (int(LETTER_OF[point]) if point < len(LETTER_OF) else 0)
                    value += model[code]
                    at, path = code % CONTEXT, (char, path)
                if at not in after or value > after[at][0]:
                    after[at] = (value, path)
        best = after
    path = max(best.values(), key=lambda x: x[0])[1]
    chars = []
    while path:
        chars.append(path[0])
        path = path[1]
    return "".join(reversed(chars)).strip()


def read_word(word: str, model: np.ndarray) -> str:
    """A lower-case word as meant; plain words stay as they are."""
    core = word.strip(EDGES)
    if core.isalpha() and not REPEATED.search(core):
        return core
    if not any(map(str.isalpha, core)):
        return ""
    return restore(word.strip(EDGES.replace("|", "").replace("(", "").replace("+", "")), model)


def restored_words(text: str, model: np.ndarray, known: dict[str, str]) -> set[str]:
    """The different words of a text, disguises removed. ``known`` keeps readings between calls."""
    text = text.lower()
    found = set()
    for word in set(text.split()):
        if (meant := known.get(word)) is None:
            if len(known) > MOST_CACHED:
                known.clear()
            known[word] = meant = read_word(word, model)
        found.add(meant)
    for spaced in SPACED.finditer(text):
        found.update(restore(" ".join(spaced[0][::2]), model).split())
    return found


def marks_of(word: str) -> set[str]:
    """What a word may be recognised by: itself, and its beginnings (ending in ``*``)."""
    return {word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) >= n)} - {""}


@dataclass(frozen=True)
class ToxicityModel:
    characters: np.ndarray
    #: For each mark, the share of toxic texts among those that hold it.
    marks: dict[str, float]

    def doubt(self, word: str) -> float:
        """The log-probability that a word does not make its text toxic."""
        return min((math.log1p(-self.marks[m]) for m in marks_of(word) if m in self.marks), default=0.0)


def _seeded(seed: int) -> Callable[[Column], Column]:
    return lambda x: F.xxhash64(F.lit(seed), x)


def _one_of_each(labelled: DataFrame) -> DataFrame:
    """One text of each group of near copies, which would pass for independent evidence.

    Copies mostly agree in the smallest hash over their runs of three words; those that differ
    under one hash function meet under the next.
    """

    def smallest(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - 2, F.lit(1)))
        runs = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, 3)))
        return let(runs, lambda r: F.array(*[F.array_min(F.transform(r, _seeded(k))) for k in range(4)]))

    found = labelled.withColumn("sketch", let(words_of(F.col("text")), smallest))
    for k in range(4):
        found = found.withColumn("key", F.col("sketch")[k]).dropDuplicates(["key", "toxic"])
    return found.drop("key", "sketch")


def learn(docs: DataFrame, labelled: DataFrame) -> ToxicityModel:
    """Count characters over all of ``docs`` and find marks in ``labelled`` (``text``, ``toxic``).

    ``labelled`` is bounded; see :func:`sample`.
    """
    characters = character_model(docs)
    shipped = docs.sparkSession.sparkContext.broadcast(characters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        known: dict[str, str] = {}
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1), strict=True):
                words = restored_words(text.as_py(), shipped.value, known)
                seen[toxic.as_py()].update({m for w in words for m in marks_of(w)} | {""})
        marks = list(seen[0] | seen[1])
        columns = [pa.array([seen[k][m] for m in marks], pa.int64()) for k in (1, 0)]
        yield pa.record_batch([pa.array(marks, pa.string()), *columns], names)

    names = ["mark", "toxic", "clean"]
    counted = (
        _one_of_each(labelled.select("text", F.col("toxic").cast("int")).dropna())
        .mapInArrow(count, "mark string, toxic long, clean long")
        .groupBy("mark")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where("toxic >= 3 or mark = ''")
        .persist()
    )
    found = {r["mark"]: (r["toxic"], r["clean"]) for r in counted.where("toxic >= clean or mark = ''").collect()}
    candidates = counted.count()
    counted.unpersist()
    return ToxicityModel(characters, choose_marks(found, candidates))


def choose_marks(found: dict[str, tuple[int, int]], candidates: int) -> dict[str, float]:
    """The marks whose texts are toxic beyond chance, with the share of toxic ones.

    ``found`` has the numbers of toxic and clean texts by mark, and those of all texts under
    the empty string.
    """
    all_toxic, all_clean = found.pop("", (0, 0))
    if not all_toxic or not all_clean:
        return {}
    prior = all_toxic / (all_toxic + all_clean)
    needed = math.log(candidates) + MARGIN
    explained: Counter[str] = Counter()
    marks = {}
    for mark, (toxic, clean) in sorted(found.items(), key=lambda x: x[0].endswith("*")):
        # A beginning must tell something beyond the whole words that are marks themselves.
        toxic -= explained[mark]
        n = toxic + clean
        if toxic <= clean or toxic / n <= prior:
            continue
        evidence = toxic * math.log(toxic / n / prior)
        if clean:
            evidence += clean * math.log(clean / n / (1 - prior))
        if evidence > needed:
            marks[mark] = toxic / (n + 0.5)
            explained.update({m: toxic for m in marks_of(mark) if not mark.endswith("*")})
    return marks


def sample(docs: DataFrame, labels: DataFrame, rows: int = LEARNED_ROWS) -> DataFrame:
    """``(text, toxic)`` of up to ``rows`` labelled documents, chosen by a hash of their ids."""
    order = F.xxhash64(F.lit(5), "doc_id")
    chosen = labels.where("toxic in (0, 1)").select("doc_id", "toxic").orderBy(order, "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``row`` (the input as a struct) and its ``score``."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known, doubts = shipped.value, {}, {}
        for batch in batches:
            scores = []
            for text in batch.column(0).field(at):
                words = restored_words(text.as_py() or "", model.characters, known)
                for word in words.difference(doubts):
                    doubts[word] = model.doubt(word)
                scores.append(-math.expm1(sum(map(doubts.__getitem__, words))) + 0.0)
                if len(doubts) > MOST_CACHED:
                    doubts.clear()
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], ["row", "score"])

    at = docs.columns.index(text_col)
    rows = docs.select(F.struct("*").alias("row"))
    return rows.mapInArrow(run, StructType([*rows.schema.fields]).add("score", DoubleType()))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, kept from learning."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def learn_from_tables(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    return learn(docs, sample(docs, labels.where(~is_held_out())))


def keep_civil(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not toxic, with their own columns only."""
    scored = score(docs, learn_from_tables(docs, labels))
    return scored.where(F.col("score") < TOXIC).select("row.*")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled ones."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = learn_from_tables(docs, table(spark, data_dir, "labels"))
    return score(docs, model).select(
        F.col("row.doc_id").alias("doc_id"),
        is_held_out("row.doc_id").alias("held_out"),
        "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"),
    )
