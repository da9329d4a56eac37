"""Ranked search against scores computed document by document."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pagelake.llm import lexical_search
from pagelake.llm.lexical_search import benchmark_ranking, build_index, search
from pagelake.session import materialize

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms_of(text):
    return TERM.findall((text or "").translate(LOWER))


def plain_ranking(documents, items, k):
    """``documents`` and ``items`` are pairs (id, text)."""
    counted = [(d, Counter(terms_of(t))) for d, t in documents if terms_of(t)]
    n_docs, total = len(counted), sum(sum(c.values()) for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    out = set()
    for item, text in items:
        scored = []
        for d, c in counted:
            m = 50 + 50 * sum(c.values()) * n_docs // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (1000000000 * c[t] // (1000 * c[t] + 20 * m))
                for t in set(terms_of(text)) if c[t]
            )
            if score:
                scored.append((-score, d))
        out |= {(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scored)[:k], 1)}
    return out


def rows(frame):
    return {(r.item_id, r["rank"], r.doc_id, r.score) for r in frame.collect()}


def test_odd_texts(spark):
    documents = [(1, None), (2, ""), (3, "  .,"), (4, "A a Éa éa"), (5, "a-b c_d 漢字"), (6, "a-b c_d 漢字"), (7, "b " * 70000), (8, "KK ſ")]
    items = [(1, "a B 漢字!"), (2, None), (3, "..."), (4, "zz"), (5, "k é éA ſ")]
    docs = spark.createDataFrame([(d, t, "x") for d, t in documents] + [(None, "a", "x")], "doc_id long, text string, terms string")
    wanted = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, rank int")
    assert rows(search(build_index(docs), wanted)) == plain_ranking(documents, items, 50)


@pytest.mark.parametrize(("k", "block"), [(1, 1 << 23), (7, 2000)])
def test_many_documents_ties_and_groups(spark, monkeypatch, k, block):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block)
    monkeypatch.setattr(lexical_search, "SOUGHT_TERMS", 40)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)]

    def text(longest):
        return " ".join(words[min(int(rng.expovariate(0.1)), 59)] for _ in range(rng.randint(0, longest)))

    documents = [(i, text(40)) for i in range(4000)]
    documents += [(5000 + i, documents[7][1]) for i in range(100)]
    items = [(i, text(12)) for i in range(20)]
    docs = spark.createDataFrame(documents, "doc_id long, text string").repartition(2)
    assert rows(search(build_index(docs), spark.createDataFrame(items, "item_id long, text string"), k)) == plain_ranking(documents, items, k)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert search(build_index(none), some.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert search(build_index(some), none.withColumnRenamed("doc_id", "item_id")).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_benchmark_ranking(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)

    def pairs(table, key):
        return [(r[key], r.text) for r in spark.read.parquet(f"{folder}/{table}.parquet").select(key, "text").collect()]

    assert rows(benchmark_ranking(spark, folder)) == plain_ranking(pairs("documents", "doc_id"), pairs("benchmark", "item_id"), 50)


def test_files_of_the_index_hold_few_blocks(spark, monkeypatch):
    written = []
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(lexical_search, "materialize", lambda *a: written.append(materialize(*a)) or written[-1])
    benchmark_ranking(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    files = [r["count"] for r in written[0].groupBy(F.input_file_name()).count().collect()]
    assert len(files) > 1 and max(files) <= lexical_search.FILE_BLOCKS
