"""Token counts with a shortcut for pre-tokens that are whole tokens.

Once, on the driver, every vocabulary string is encoded alone; those that come out as one
token are proven whole. In the tasks a pre-token among them counts as one without merging,
and only the rest goes through the tokenizer.

Defined results: a null or empty text has 0 tokens. Special strings inside texts are handled as
the tokenizer's file says. Texts are never cut or padded. Extra columns are not read, and an
empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwise.llm.common import table
from gapwise.llm.tokenizers_by_word import MOST_CACHED, PRE_TOKEN, ByWord, load, merger, pre_tokens

#: Longest document that fits the model's context.
CONTEXT_TOKENS = 2048


def whole_tokens(content: str) -> frozenset[str]:
    """The lower-case pre-tokens that the tokenizer encodes as exactly one token."""
    tokenizer = load(content)
    candidates = []
    for piece in tokenizer.get_vocab():
        if piece.endswith("</w>"):
            text = tokenizer.decode([tokenizer.token_to_id(piece)]).strip()
            word = piece.removesuffix("</w>") if piece.isascii() else text
            if word and PRE_TOKEN.fullmatch(word) and word == word.lower():
                candidates.append(word)
    encoded = tokenizer.encode_batch(candidates, add_special_tokens=False)
    return frozenset(w for w, e in zip(candidates, encoded, strict=True) if len(e.ids) == 1)


@lru_cache(maxsize=2)
def _counter(content: str, whole: frozenset[str]) -> ByWord[int]:
    tokenizer = load(content)
    merge = merger(tokenizer)
    merged: dict[str, int] = {}

    def count_merged(pre_token: str) -> int:
        if len(merged) > MOST_CACHED:
            merged.clear()
        merged[pre_token] = n = len(merge(pre_token))
        return n

    def count(words: list[str]) -> Iterator[int]:
        for word in words:
            if (found := pre_tokens(word)) is None:
                yield len(tokenizer.encode(word, add_special_tokens=False).ids)
            else:
                yield sum(1 if p in whole else merged.get(p) or count_merged(p) for p in found)

    return ByWord(count)


def count_tokens(docs: DataFrame, tokenizer_file: str, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``(id, n_bytes, n_tokens)`` for every row, as the tokenizer's library counts them."""
    with open(tokenizer_file, encoding="utf-8") as f:
        content = f.read()
    shipped = docs.sparkSession.sparkContext.broadcast((content, whole_tokens(content)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        counter = _counter(*shipped.value)
        for batch in batches:
            sizes = [sum(counter.of(t.as_py() or "")) for t in batch.column(2)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(sizes, pa.int64())], out)

    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        F.col(text_col).alias("text"),
    )
    out = ["id", "n_bytes", "n_tokens"]
    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens each document has, and which exceed the model's context."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = count_tokens(table(spark, data_dir, "documents"), path)
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
