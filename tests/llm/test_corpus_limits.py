"""Hot keys, long texts and line ends that operators must take in their stride."""

from __future__ import annotations

import time
import tracemalloc

import numpy as np
import pyarrow as pa

from pagelake.llm import language_model
from pagelake.llm.benchmark_leaks import DIMENSIONS, FEATURE_BITS, LeakFinder
from pagelake.llm.near_duplicates import _names_of_set, group_links, whole_groups, word_shingler
from pagelake.llm.personal_data import personal_data, span_list


def test_different_sets_of_nodes_have_different_names(spark):
    rows = spark.range(200000).selectExpr("id % 50000 as key", "xxhash64(id) as node")
    names = rows.groupBy("key").agg(*_names_of_set("node"))
    assert names.select("many", "one", "two").distinct().count() == 50000


def test_starts_are_counted_where_texts_begin():
    model = language_model.HiddenMarkovModel.first(np.full(10, 0.1))
    symbols = np.arange(5000) % 10
    begins = np.zeros(5000, bool)
    begins[[0, 700, 701]] = True
    starts, moves, emissions = model.expected_counts(symbols, begins)
    assert np.isclose(starts.sum(), 3)
    assert np.isclose(emissions.sum(), 5000)


def test_a_long_text_of_short_numbers(spark):
    # The card number is a made-up one that passes the check.
    text = "é 12, 34 - " * 90000 + "4111 1111 1111 1111"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    begun = time.time()
    row = personal_data(docs).select(span_list("base_spans").alias("s")).first()
    assert row.s == f"card:{11 * 90000}:{11 * 90000 + 19}"
    assert time.time() - begun < 60


def test_searching_many_texts_for_leaks_takes_little_memory():
    space = np.random.default_rng(1).normal(size=(1 << FEATURE_BITS, DIMENSIONS)).astype(np.float32)
    item = " ".join(f"item{i}" for i in range(30))
    finder = LeakFinder([(1, item)], space)
    texts = [" ".join(f"w{k}x{i}" for i in range(150)).encode() for k in range(3000)] + [item.encode()]
    finder.find(texts)  # fills the tables that a process keeps
    tracemalloc.start()
    try:
        found = finder.find(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [leak["item_id"] for leaks in found for leak in leaks] == [1] and found[-1]
    assert peak < 40e6


def test_groups_cut_by_batches_are_compared_whole():
    """Links found in small groups, whatever batches their rows arrive in, are those of a comparison of all pairs."""
    rng = np.random.default_rng(5)
    shingler = word_shingler(2)
    base = [" ".join(rng.choice(list("abcdefgh"), 12)) for _ in range(12)]
    texts = [f"{t} {'x' * int(k)}" for t in base for k in rng.integers(0, 3, 4)]
    group = np.sort(rng.integers(0, 6, len(texts)))
    rows = pa.record_batch([pa.array(group), pa.array(np.arange(len(texts))), pa.array(texts)], ["key", "node", "text"])
    sets = shingler([t.encode() for t in texts])
    expected = {
        (i, j) for i in range(len(texts)) for j in range(i + 1, len(texts))
        if group[i] == group[j] and len(np.intersect1d(sets[i], sets[j])) >= 0.8 * len(np.union1d(sets[i], sets[j]))
    }
    assert expected
    for size in (1, 7, len(texts)):
        found = []
        for part, begins in whole_groups((rows.slice(i, size) for i in range(0, len(texts), size)), ["key"]):
            node = part["node"].to_numpy()
            found += zip(*(x.tolist() for x in group_links(node, node, part["text"], begins, shingler, 80)))
        assert {tuple(sorted(p)) for p in found} <= expected
        assert _parts(found, len(texts)) == _parts(expected, len(texts))


def _parts(links, n: int) -> list[int]:
    """The least node that each node reaches."""
    label = list(range(n))
    for _ in range(n):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label
