"""Ranked search for words over an index of whole texts.

The index is a table of blocks, each the documents of one stretch of the
input in order of length, with a list of postings (document, occurrences) for
every term.  Nothing is shuffled to build it, no term or document is left
out, and it holds no corpus-wide figure, so new blocks may be added.

A score depends on a document only through its occurrences of the terms and
a normaliser m taken from its length.  Documents of equal m adjoin in a block
and form a stratum, in which every occurrence count has one impact.  The most
that a stratum can score is known before it is looked at: strata are visited
from the most promising on, until none can reach the best found so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagelake.llm.tables import read_documents
from pagelake.llm.textarrays import SpanHasher, ragged, text_chunks, utf8_list
from pagelake.session import materialize
from pagelake.sources.store import table_path

#: Bytes of text in a block; a longer text is a block of its own.
BLOCK_BYTES = 1 << 22
#: Blocks in a file.  Spark reads a file's blocks all at once, as it checks the size of row groups only every 100 rows.
FILE_BLOCKS = 16
#: Different (item, term) pairs sought at a time.
SOUGHT_TERMS = 1 << 20
#: Documents looked at before the strata left are weighed against the best found.
VISIT_DOCUMENTS = 1024
#: Parts in which an item's best documents are first brought together.
MERGE_PARTS = 64

IS_TERM = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])

#: The arrays of a block, each a column of little-endian bytes: Spark would spend several times their size on lists.
ARRAYS = {"doc_ids": "<i8", "lengths": "<i8", "terms": "<i8", "frequencies": "<i4", "places": "<i4", "counts": "<i4"}
BLOCK = "n_documents long, n_terms long, " + ", ".join(f"{name} binary" for name in ARRAYS)


def text_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The terms of UTF-8 texts, hashed, and where each text's begin.

    Terms are maximal runs of ASCII letters and digits and of any other
    characters beyond ASCII; A-Z count as a-z.
    """
    buffer = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
    edges = np.flatnonzero(np.diff(IS_TERM[buffer], prepend=False))
    starts, ends = edges[0::2], edges[1::2]
    begins = np.cumsum([1, *[len(t) + 1 for t in texts]], dtype=np.int64)
    return SpanHasher(buffer).spans(starts, ends).view(np.int64), np.searchsorted(starts, begins)


def build_index(documents: DataFrame) -> DataFrame:
    """The index of ``documents`` (doc_id, text), one row for each block.

    Other columns are ignored.  Texts without terms (empty, null) have no
    place in the index; rows without a doc_id are left out, and a repeated
    row is one more document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            ids = rows["doc_id"].to_numpy()
            for at, chunk in text_chunks(utf8_list(rows["text"]), BLOCK_BYTES):
                terms, first = text_terms(chunk)
                if len(terms):
                    yield _block(ids[at : at + len(chunk)], terms, np.diff(first))

    source = documents.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return source.mapInArrow(run, BLOCK)


def _block(ids: np.ndarray, terms: np.ndarray, lengths: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(lengths, kind="stable")
    order = order[lengths[order] > 0]
    place = np.zeros(len(lengths), np.int64)
    place[order] = np.arange(len(order))
    distinct, term = np.unique(terms, return_inverse=True)
    # One number for each term in a document, so that sorting them counts occurrences.
    pairs, counts = np.unique(term * len(order) + np.repeat(place, lengths), return_counts=True)
    values = {
        "doc_ids": ids[order], "lengths": lengths[order], "terms": distinct, "frequencies": np.bincount(pairs // len(order)),
        "places": pairs % len(order), "counts": counts,
    }
    return pa.record_batch(
        [pa.array([len(order)]), pa.array([len(terms)]), *[pa.array([values[name].astype(kind).tobytes()]) for name, kind in ARRAYS.items()]],
        ["n_documents", "n_terms", *ARRAYS],
    )


def _array(rows: pa.RecordBatch, name: str, row: int) -> np.ndarray:
    return np.frombuffer(rows[name][row].as_buffer(), ARRAYS[name])


def impact(counts: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What occurrences of a term add to a score, before the term's weight: more, but ever less, for each further one."""
    return 1_000_000_000 * counts // (1000 * counts + 20 * m)


@dataclass
class Query:
    """Items sought together: item i holds ``terms[of_item[first[i]:first[i + 1]]]``; terms are sorted."""

    items: list[int | None]
    terms: np.ndarray
    weights: np.ndarray
    first: np.ndarray
    of_item: np.ndarray


class Ranking:
    """The best ``k`` documents of every item, over the blocks that one task has seen."""

    def __init__(self, query: Query, k: int, documents: int, terms: int):
        self.query, self.k, self.documents, self.terms = query, k, documents, terms
        none = np.zeros(0, np.int64)
        self.best = [(none, none)] * len(query.items)

    def add(self, block: dict[str, np.ndarray]) -> None:
        q, frequencies = self.query, block["frequencies"].astype(np.int64)
        sizes, of_size = np.unique(block["lengths"], return_inverse=True)
        # Python's integers can't overflow.
        m, level = np.unique([50 + 50 * n * self.documents // self.terms for n in sizes.tolist()], return_inverse=True)
        stratum = level[of_size]

        at = np.minimum(np.searchsorted(block["terms"], q.terms), len(block["terms"]) - 1)
        held = np.flatnonzero(block["terms"][at] == q.terms)
        if not len(held):
            return
        n = frequencies[at[held]]
        ends = np.cumsum(n)
        entries = ragged((np.cumsum(frequencies) - frequencies)[at[held]], n)
        places, counts = block["places"][entries], block["counts"][entries].astype(np.int64)
        # One impact for each number of occurrences within a stratum.
        groups, group = np.unique(counts * len(m) + stratum[places], return_inverse=True)
        gains = impact(groups // len(m), m[groups % len(m)])[group] * np.repeat(q.weights[held], n)
        most = np.maximum.reduceat(counts, ends - n)

        row = np.full(len(q.terms), -1)
        row[held] = np.arange(len(held))
        for i in range(len(q.items)):
            mine = row[q.of_item[q.first[i] : q.first[i + 1]]]
            mine = mine[mine >= 0]
            if not len(mine):
                continue
            bounds = np.zeros(len(m), np.int64)
            for few in np.array_split(mine, len(mine) // 1024 + 1):
                bounds += (impact(most[few, None], m) * q.weights[held[few], None]).sum(axis=0)
            postings = [(places[a:b], gains[a:b]) for a, b in zip((ends - n)[mine].tolist(), ends[mine].tolist())]
            self._visit(i, bounds, postings, stratum, block["doc_ids"])

    def _visit(self, i: int, bounds: np.ndarray, postings: list, stratum: np.ndarray, doc_ids: np.ndarray) -> None:
        """Score the strata in order of their bounds, a few at first, until none left can reach the best found."""
        order = np.argsort(-bounds, kind="stable")
        documents = np.cumsum(np.bincount(stratum, minlength=len(bounds))[order])
        done, wanted = 0, VISIT_DOCUMENTS
        while True:
            live = int(np.searchsorted(-bounds[order], -self._least(i), side="right"))
            if done >= live:
                return
            upto = min(live, int(np.searchsorted(documents, wanted)) + 1)
            chosen = np.zeros(len(bounds), bool)
            chosen[order[done:upto]] = True
            inside = chosen[stratum]
            scores = np.zeros(len(stratum), np.int64)
            for places, gains in postings:
                use = inside[places]
                scores[places[use]] += gains[use]
            self._keep(i, scores, doc_ids)
            done, wanted = upto, 4 * max(wanted, int(documents[upto - 1]))

    def _least(self, i: int) -> int:
        """The score that a document needs to be among the item's best."""
        scores = self.best[i][0]
        return int(scores[-1]) if len(scores) == self.k else 1

    def _keep(self, i: int, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        places = np.flatnonzero(scores >= self._least(i))
        score = np.concatenate([self.best[i][0], scores[places]])
        ids = np.concatenate([self.best[i][1], doc_ids[places]])
        if len(score) > self.k:
            near = score >= np.partition(score, -self.k)[-self.k]
            score, ids = score[near], ids[near]
        top = np.lexsort([ids, -score])[: self.k]
        self.best[i] = score[top], ids[top]


def search(index: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents for every row of ``items`` (item_id, text): item_id, rank, doc_id, score.

    The score adds up, over the item's different terms, the term's weight
    (greater for terms that few documents hold) times its ``impact`` in the
    document.  Equal scores rank by ascending doc_id; documents scoring 0 are
    not returned.  Rows that share an item_id are one item, and an item
    without terms finds nothing.

    Items are sought in groups of bounded size, each with one pass over the
    index for how many documents hold its terms and one for the scores.
    """
    spark = index.sparkSession
    found = None
    totals = index.agg(F.sum("n_documents"), F.sum("n_terms")).first()
    wanted = materialize(_item_terms(items), "sought-terms")
    groups = max(-(-wanted.count() // SOUGHT_TERMS), 1)
    for g in range(groups if totals[0] else 0):
        query = _query(index, wanted.filter(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == g), totals[0])
        ranked = _ranked(index, query, k, *totals)
        found = ranked if found is None else found.unionByName(ranked)
    if found is None:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    # A busy item's documents meet in parts first.
    parts = _first(found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_PARTS))), ["item_id", "part"], k)
    return _first(parts, ["item_id"], k).select("item_id", "rank", "doc_id", "score")


def _first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    best = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def _item_terms(items: DataFrame) -> DataFrame:
    """The different terms of every item: item_id, term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for at, chunk in text_chunks(utf8_list(rows["text"])):
                terms, first = text_terms(chunk)
                item = np.repeat(np.arange(at, at + len(chunk)), np.diff(first))
                yield pa.record_batch([rows["item_id"].take(pa.array(item)), pa.array(terms)], ["item_id", "term"])

    source = items.select(F.col("item_id").cast("long").alias("item_id"), "text")
    return source.mapInArrow(run, "item_id long, term long").distinct()


def _query(index: DataFrame, wanted: DataFrame, documents: int) -> Query:
    """Bring one group of items together with the weights of their terms."""
    pairs = wanted.orderBy("item_id").toPandas()
    terms, of_item = np.unique(pairs["term"].to_numpy(np.int64), return_inverse=True)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for rows in batches:
            for i in range(rows.num_rows):
                held, frequencies = _array(rows, "terms", i), _array(rows, "frequencies", i)
                at = np.minimum(np.searchsorted(held, terms), len(held) - 1)
                total += np.where(held[at] == terms, frequencies[at], 0)
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some), pa.array(total[some])], ["place", "n"])

    held = index.select("terms", "frequencies").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(len(terms), np.int64)
    frequency[held["place"].to_numpy(np.int64)] = held["n"].to_numpy(np.int64)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in frequency.tolist()], np.int64)
    ids = [None if pd.isna(i) else int(i) for i in pairs["item_id"]]
    first = [i for i in range(len(ids)) if i == 0 or ids[i] != ids[i - 1]]
    return Query([ids[i] for i in first], terms, weights, np.array([*first, len(ids)]), of_item)


def _ranked(index: DataFrame, query: Query, k: int, documents: int, terms: int) -> DataFrame:
    """Every task's best documents for every item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(query, k, documents, terms)
        for rows in batches:
            for i in range(rows.num_rows):
                ranking.add({name: _array(rows, name, i) for name in ARRAYS})
        for item, (scores, ids) in zip(query.items, ranking.best):
            yield pa.record_batch([pa.array([item] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])

    return index.select(*ARRAYS).mapInArrow(run, "item_id long, doc_id long, score long")


def benchmark_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 best documents for every benchmark item."""
    index = materialize(build_index(read_documents(spark, data_dir, "doc_id", "text")), "search-index", FILE_BLOCKS)
    return search(index, spark.read.parquet(table_path(data_dir, "benchmark")))
