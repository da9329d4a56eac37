"""The stages of the corpus pipeline on small rows, with extra columns and odd texts."""

from __future__ import annotations

import os

import numpy as np
import pytest

import corpus_pipeline

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
FILTERS = [(name, stage) for name, stage in corpus_pipeline.STAGES if name != "token files"]
#: Names that the stages use for columns of their own.
EXTRA = ("toxicity", "leaks", "row", "n", "id", "node", "bands", "place", "copies", "copy", "size", "target", "column_0", "a.b")
SCHEMA = "doc_id long, " + ", ".join(f"`{n}` string" for n in EXTRA) + ", text string, source string"


def documents(spark, rows):
    return spark.createDataFrame([(i, *(f"{n} of {i}" for n in EXTRA), text, source) for i, text, source in rows], SCHEMA)


def prose(seed, words=60):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("bdgklmnrstaeiou"), rng.integers(3, 9))) for _ in range(words))


@pytest.mark.parametrize("name, stage", FILTERS)
def test_stages_keep_columns_of_any_name(spark, name, stage):
    # One source, so the mix takes every document.
    rows = [(1, prose(1), "a"), (2, prose(2), "a"), (3, "", "a"), (4, None, "a"), (None, prose(3), "a"), (5, prose(4, 20_000), "a")]
    docs = documents(spark, rows)
    kept = stage(spark, docs, DATA)
    assert kept.columns == docs.columns
    got = {r["doc_id"]: tuple(r) for r in kept.collect()}
    assert got.keys() == {i for i, *_ in rows}
    assert all(got[r["doc_id"]] == tuple(r) for r in docs.collect())
    assert stage(spark, docs.limit(0), DATA).count() == 0


def test_one_document_of_each_group_stays(spark):
    text = prose(5, 200)
    rows = [(3, text, "a"), (2, text + " end", "b"), (2, text, None), (9, prose(6), "a"), (None, text, "a"), (10, "", "a"), (11, "", "a")]
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), DATA).collect()
    assert sorted(r["doc_id"] for r in kept) == [2, 9, 10, 11]


def test_documents_with_a_benchmark_text_go(spark):
    item = next(r["text"] for r in spark.read.parquet(f"{DATA}/benchmark.parquet").collect() if len(r["text"].split()) > 20)
    rows = [(1, f"{prose(7)} {item} {prose(8)}", "a"), (2, prose(9), "a")]
    assert [r["doc_id"] for r in corpus_pipeline.drop_benchmark_leaks(spark, documents(spark, rows), DATA).collect()] == [2]
