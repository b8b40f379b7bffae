"""Packing documents into fixed-length training sequences, neighbours by content together.

Documents are tokenized once and sorted by their topic: those of their tokens that come first in
an order of the vocabulary that favours rare tokens. So documents that share rare tokens lie side
by side, however large the corpus is, and a topic of any size is spread over as many tasks as it
needs. Each stretch of about a million tokens is a shard, with an inverted index of all its
tokens and their BM25 weights; how rare a token is, is counted over the whole corpus. A seed
document opens a sequence, and the index returns the unused documents most like it, which fill
the sequence one after the other. The last one is cut where the sequence ends, and its rest opens
the next. Only the last sequence of a shard has padding, and every token lies in exactly one piece.

Defined results: a null or empty text is a document of just the end token. Repeated rows are
packed as often as they occur. Extra columns are not read, and an empty table gives an empty
result. Where one shard ends and the next begins can differ between runs.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwise.llm.common import stored, table
from gapwise.llm.tokenizers_by_word import MOST_CACHED, ByWord, load, merger, pre_tokens

SEQUENCE_TOKENS = 2048
#: Ends every document.
END_TOKEN = 1
#: Tokens that are indexed at a time, about, and those that one task gets on large input.
SHARD_TOKENS = 1_000_000
TASK_TOKENS = 64_000_000
#: Tokens that make up a document's topic.
TOPIC_TOKENS = 3
#: The usual saturation and length settings of BM25.
K1, B = 1.2, 0.75


@lru_cache(maxsize=2)
def _encoder(content: str, width: int) -> ByWord[bytes]:
    tokenizer = load(content)
    merge = merger(tokenizer)
    id_bytes = [i.to_bytes(width, "little") for i in range(tokenizer.get_vocab_size())]
    merged: dict[str, bytes] = {}

    def encode_merged(pre_token: str) -> bytes:
        if len(merged) > MOST_CACHED:
            merged.clear()
        merged[pre_token] = ids = b"".join([id_bytes[t.id] for t in merge(pre_token)])
        return ids

    def encode(words: list[str]) -> Iterator[bytes]:
        for word in words:
            if (found := pre_tokens(word)) is None:
                yield np.array(tokenizer.encode(word, add_special_tokens=False).ids, f"<u{width}").tobytes()
            else:
                yield b"".join([merged.get(p) or encode_merged(p) for p in found])

    return ByWord(encode)


@dataclass
class Corpus:
    """What BM25 needs to know of all documents; ``found_in`` has one entry for each token id."""

    docs: int
    tokens: int
    found_in: np.ndarray

    @classmethod
    def of(cls, docs: list[np.ndarray]) -> Corpus:
        terms = np.concatenate([np.unique(d) for d in docs])
        return cls(len(docs), sum(map(len, docs)), np.bincount(terms))

    def rarity(self) -> np.ndarray:
        return np.log1p((self.docs - self.found_in + 0.5) / (self.found_in + 0.5))

    def topic_order(self) -> np.ndarray:
        """Each token's place in a random order in which rare tokens tend to come first.

        Two documents then have the same first token with a chance that is their overlap weighted
        by rarity. Tokens of a single document relate it to no other and come last.
        """
        weight = np.where(self.found_in > 1, self.rarity() ** 2, 1e-9)
        return np.argsort(np.argsort(np.random.default_rng(1).exponential(size=len(weight)) / weight))


class Index:
    """An inverted index of documents, each an array of token ids."""

    def __init__(self, docs: list[np.ndarray], corpus: Corpus):
        found = [np.unique(d, return_counts=True) for d in docs]
        self.terms = [terms for terms, _ in found]
        doc = np.repeat(np.arange(len(docs)), [len(t) for t in self.terms])
        term, times = (np.concatenate(x) for x in zip(*found, strict=True))
        lengths = np.array([len(d) for d in docs], float)
        norm = K1 * (1 - B + B * lengths * corpus.docs / corpus.tokens)
        weight = corpus.rarity()[term] * times * (K1 + 1) / (times + norm[doc])
        # Tokens of many documents have a weight for each document, the others a list of theirs.
        found_in = np.bincount(term, minlength=len(corpus.found_in))
        common = 8 * found_in > len(docs)
        self.row = np.where(common, np.cumsum(common) - 1, -1)
        self.common = np.zeros((common.sum(), len(docs)), np.float32)
        often = common[term]
        self.common[self.row[term[often]], doc[often]] = weight[often]
        order = np.flatnonzero(~often)
        order = order[np.argsort(term[order], kind="stable")]
        self.doc, self.weight = doc[order], weight[order]
        self.ends = np.concatenate([[0], np.where(common, 0, found_in).cumsum()])

    def scores(self, seed: int) -> np.ndarray:
        """The BM25 score of every document for all terms of the seed."""
        terms = self.terms[seed]
        starts, ends = self.ends[terms], self.ends[terms + 1]
        sizes = ends - starts
        at = np.arange(sizes.sum()) + np.repeat(starts - (sizes.cumsum() - sizes), sizes)
        asked = np.zeros(len(self.common), np.float32)
        asked[self.row[terms][self.row[terms] >= 0]] = 1
        return np.bincount(self.doc[at], self.weight[at], minlength=len(self.terms)) + asked @ self.common


def fill(
    docs: list[np.ndarray], length: int = SEQUENCE_TOKENS, corpus: Corpus | None = None
) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, size, sequence, offset)`` that fill sequences of ``length``.

    ``corpus`` describes the documents that these are part of, if there are more.
    """
    index = Index(docs, corpus or Corpus.of(docs))
    unused = np.ones(len(docs), bool)
    sequence, offset = 0, 0

    def neighbours(seed: int) -> Iterator[int]:
        left = np.flatnonzero(unused)
        for doc in left[np.argsort(-index.scores(seed)[left], kind="stable")].tolist():
            if unused[doc]:
                yield doc

    for first in range(len(docs)):
        doc, alike = first if unused[first] else None, None
        while doc is not None:
            unused[doc], start = False, 0
            while start < len(docs[doc]):
                size = min(len(docs[doc]) - start, length - offset)
                yield doc, start, size, sequence, offset
                start, offset = start + size, offset + size
                if offset == length:
                    # What is left of this document, if anything, is the next sequence's seed.
                    sequence, offset, alike = sequence + 1, 0, None
            if offset == 0:
                break
            alike = alike or neighbours(doc)
            doc = next(alike, None)


def tokenized(docs: DataFrame, tokenizer_file: str) -> tuple[DataFrame, str]:
    """``(row, doc_id, ids)``, stored: every document's tokens, and the type of number that ``ids`` holds."""
    with open(tokenizer_file, encoding="utf-8") as f:
        content = f.read()
    # Two bytes hold the ids of most vocabularies; less is then stored and shuffled.
    width = 2 if load(content).get_vocab_size() < 1 << 16 else 4
    shipped = docs.sparkSession.sparkContext.broadcast(content)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder, end = _encoder(shipped.value, width), END_TOKEN.to_bytes(width, "little")
        for batch in batches:
            ids = [b"".join([*encoder.of(t.as_py() or ""), end]) for t in batch.column(2)]
            yield pa.record_batch([*batch.columns[:2], pa.array(ids, pa.binary())], ["row", "doc_id", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return stored(rows.mapInArrow(run, f"row long, doc_id {id_type}, ids binary"), "tokens"), f"<u{width}"


def _arrays(ids: pa.Array, kind: str) -> list[np.ndarray]:
    return [np.frombuffer(i.as_buffer(), kind) for i in ids]


def described(tokens: DataFrame, kind: str) -> Corpus:
    """Statistics over all documents. One row for each entry of the vocabulary is collected."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found_in, docs, size = np.zeros(0, np.int64), 0, 0
        for batch in batches:
            arrays = _arrays(batch.column(0), kind)
            if arrays:
                part = Corpus.of(arrays)
                more = np.zeros(max(len(found_in), len(part.found_in)), np.int64)
                more[: len(found_in)] += found_in
                more[: len(part.found_in)] += part.found_in
                found_in, docs, size = more, docs + part.docs, size + part.tokens
        terms = np.flatnonzero(found_in)
        columns = [np.append(terms, [-1, -2]), np.append(found_in[terms], [docs, size])]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["term", "n"])

    counted = tokens.select("ids").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n"))
    counts = dict(map(tuple, counted.collect()))
    docs, size = counts.pop(-1, 0), counts.pop(-2, 0)
    found_in = np.zeros(max(counts, default=0) + 1, np.int64)
    found_in[[*counts]] = [*counts.values()]
    return Corpus(docs, size, found_in)


def by_topic(tokens: DataFrame, kind: str, corpus: Corpus) -> DataFrame:
    """The documents in the order of their topics, over tasks of about equal size."""
    order = tokens.sparkSession.sparkContext.broadcast(corpus.topic_order().astype(np.int32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            topics = []
            for ids in _arrays(batch.column(2), kind):
                places, topic = order.value[ids], []
                while len(topic) < TOPIC_TOKENS and len(places):
                    topic.append(places.min())
                    places = places[places > topic[-1]]
                topics.append(topic)
            yield pa.record_batch([*batch.columns, pa.array(topics, pa.list_(pa.int32()))], [*batch.schema.names, "topic"])

    id_type = tokens.schema["doc_id"].dataType.simpleString()
    tasks = min(corpus.tokens // SHARD_TOKENS, 4 * tokens.sparkSession.sparkContext.defaultParallelism)
    return (
        tokens.mapInArrow(run, f"row long, doc_id {id_type}, ids binary, topic array<int>")
        .repartitionByRange(max(1, tasks, corpus.tokens // TASK_TOKENS), "topic", "row")
        .sortWithinPartitions("topic", "row")
    )


def _shards(batches: Iterator[pa.RecordBatch], kind: str) -> Iterator[pa.Table]:
    """The rows in stretches of about ``SHARD_TOKENS``; ``ids`` is the second column."""
    parts, size, width = [], 0, np.dtype(kind).itemsize
    for batch in batches:
        start = 0
        for at, ids in enumerate(batch.column(1), 1):
            size += ids.as_buffer().size // width
            if size >= SHARD_TOKENS:
                yield pa.Table.from_batches([*parts, batch.slice(start, at - start)])
                parts, size, start = [], 0, at
        if start < batch.num_rows:
            parts.append(batch.slice(start))
    if parts:
        yield pa.Table.from_batches(parts)


def pack(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row for each piece: ``(doc_id, start, length, ids, doc_tokens, sequence_id, offset)``.

    ``ids`` holds the piece's tokens as little-endian 32-bit numbers. Needs columns ``doc_id``
    and ``text``.
    """
    tokens, kind = tokenized(docs, tokenizer_file)
    corpus = described(tokens, kind)
    shipped = tokens.sparkSession.sparkContext.broadcast(corpus)
    sorted_docs = by_topic(tokens, kind, corpus).select("doc_id", "ids")
    # Sequences are numbered within their task, whose number makes them unique.
    tasks = 1 << 24

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, first = TaskContext.get().partitionId(), 0
        for shard in _shards(batches, kind):
            arrays = _arrays(shard["ids"], kind)
            doc, start, size, sequence, offset = np.array([*fill(arrays, length, shipped.value)], np.int64).T
            ids = [arrays[d][s : s + n].astype("<u4").tobytes() for d, s, n in zip(doc, start, size, strict=True)]
            columns = {
                "doc_id": shard["doc_id"].combine_chunks().take(pa.array(doc)),
                "start": start,
                "length": size,
                "ids": pa.array(ids, pa.binary()),
                "doc_tokens": np.array([len(a) for a in arrays], np.int64)[doc],
                "sequence_id": (first + sequence) * tasks + task,
                "offset": offset,
            }
            first += sequence[-1] + 1
            yield pa.record_batch(columns)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return sorted_docs.mapInArrow(
        run,
        f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(table(spark, data_dir, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
