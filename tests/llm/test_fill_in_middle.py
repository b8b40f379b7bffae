"""Fill-in-the-middle cuts against the plain definition, on made-up texts."""

import hashlib
import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from gapwise.llm import fill_in_middle

R = random.Random(2)
TEXTS = [None, "", "a", "abc def", "é日本 x", "😀😀 ab1", "has <S> inside", "x<S", "<P", "P>", "a" * 5000, " \n" * 3000]
TEXTS += ["".join(R.choices("ab cdE.1é\n<>PSM", k=R.randint(1, 300))) for _ in range(150)]
TEXTS += ["".join(R.choice(["word ", "w" * R.randint(1, 4000), "."]) for _ in range(4000))]


def expected(doc_id, text):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_match_the_definition(spark, scratch_dir):
    docs = spark.createDataFrame([(k, t, "f") for k, t in enumerate(TEXTS)], "doc_id long, text string, form string")
    made = {r["doc_id"]: tuple(r)[1:] for r in fill_in_middle.rearrange(docs).collect()}
    assert made == {k: expected(k, t or "") for k, t in enumerate(TEXTS)}
    assert {m[1] for m in made.values()} == {"plain", "psm", "spm"}
    docs.repartition(3).write.parquet(f"{scratch_dir}/documents.parquet")
    found = fill_in_middle.document_rearrangements(spark, scratch_dir)
    assert found.dtypes == [("doc_id", "bigint"), ("n", "bigint"), ("form", "string"), ("prefix_chars", "bigint"),
                            ("middle_chars", "bigint"), ("output_sha256", "string"), ("restored_sha256", "string")]
    for r in found.collect():
        assert r["restored_sha256"] == hashlib.sha256((TEXTS[r["doc_id"]] or "").encode()).hexdigest()
        assert r["output_sha256"] == hashlib.sha256(made[r["doc_id"]][4].encode()).hexdigest()


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 9), st.integers(0, 100_000)), max_size=3000))
def test_rank_index_is_exact(steps):
    values = np.cumsum([0, *steps])
    index = fill_in_middle.RankIndex(values)
    assert [index[k] for k in range(len(values))] == values.tolist()


def test_missing_ids_and_empty_tables(spark):
    rows = [(None, "some text"), (None, "some text"), (3, "some text")]
    made = fill_in_middle.rearrange(spark.createDataFrame(rows, "doc_id long, text string"))
    assert made.count() == 3 and made.distinct().count() == 2
    assert fill_in_middle.rearrange(spark.createDataFrame([], "doc_id long, text string")).count() == 0
