"""Near-duplicate documents: circulant MinHash candidates, exact Jaccard links, components.

Texts are compared as sets of shingles.  Equal sets are one node from the
start.  Nodes that share a band key of their MinHash signatures are
candidates, and every link is confirmed on the whole sets:

1. Each key's nodes are compared with the key's least node only, so a large
   group of alike texts costs one comparison for each member.
2. Keys whose nodes are still in different components after that hold the
   only pairs that could still join two components.  Their nodes are dealt
   out in blocks of bounded size, and each pair of blocks is compared in full
   inside one task, which returns at most one link for each member.

No pair is left out because its key is busy, and no task gets a whole key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.llm.circulant import Banding, CirculantMinHash
from pagelake.llm.components import connected_components
from pagelake.llm.tables import read_documents
from pagelake.llm.textarrays import CHUNK_BYTES, TextBatch, distinct_per_text, mix, shingles, text_chunks, utf8_list
from pagelake.session import materialize

#: Shingles in one block of a busy key's nodes.
BLOCK_SHINGLES = 1 << 17
#: Columns of the block comparison's matrix at a time.
MATRIX_COLUMNS = 4096
#: Groups up to so many nodes are compared pair by pair, larger ones as a matrix.
SMALL_GROUP = 32


#: Turns texts into sorted arrays of distinct hashes.
Shingler = Callable[[list[bytes]], list[np.ndarray]]


def word_shingler(words: int) -> Shingler:
    """Sets of runs of ``words`` words; a shorter text is one run, one without words has none."""
    return lambda texts: distinct_per_text(*shingles(TextBatch(texts), words))


def near_duplicates(
    texts: DataFrame, shingler: Shingler = word_shingler(5), percent: int = 80, banding: Banding = Banding()
) -> DataFrame:
    """One row for each row of ``texts`` (id, text) with its group of near-duplicates.

    Two texts are linked when ``100 * shared >= percent * united``, over their
    distinct shingles.  Returns id (of any type with an order), n_shingles,
    component_id (the least id of the group), kept (id is component_id) and
    component, which names the group.

    A text that is null or has no shingle stands alone and is kept.  Repeated
    rows fall into one group.  A null id never names a group that has another
    id; a group of null ids only is kept.
    """
    return near_duplicate_groups(materialize(signatures(texts.select("id", "text"), shingler, banding), "signatures"), shingler, percent)


def near_duplicate_groups(sets: DataFrame, shingler: Shingler = word_shingler(5), percent: int = 80) -> DataFrame:
    """What ``near_duplicates`` returns, from written ``signatures`` made with the same ``shingler``."""
    nodes = sets.filter("n_shingles > 0").select("node", "bands").dropDuplicates(["node"])
    keys = nodes.select("node", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")).filter("least != most")
    members = materialize(keys.join(shared.select("key", "least"), "key"), "candidate-keys")

    candidates = members.select("node").distinct()
    # Texts travel instead of their shingles, which take several times the room.
    texts = materialize(
        sets.select("node", "n_shingles", "text").join(candidates, "node", "left_semi").dropDuplicates(["node"]), "candidate-texts"
    )
    links = materialize(_confirmed(members, texts, shingler, percent), "star-links")
    labels = connected_components(links)
    more = materialize(_remaining_links(members, labels, texts, shingler, percent), "block-links")
    if not more.isEmpty():
        labels = connected_components(links.union(more))

    grouped = sets.select("id", "n_shingles", "node").join(labels, "node", "left").select(
        "id", "n_shingles", F.coalesce("component", "node").alias("component")
    )
    least_id = grouped.filter("n_shingles > 0").groupBy("component").agg(F.min("id").alias("least_id"))
    component_id = F.when(F.col("n_shingles") > 0, F.col("least_id")).otherwise(F.col("id"))
    return grouped.join(least_id, "component", "left").select(
        "id", "n_shingles", component_id.alias("component_id"), F.col("id").eqNullSafe(component_id).alias("kept"), "component"
    )


def signatures(texts: DataFrame, shingler: Shingler = word_shingler(5), banding: Banding = Banding()) -> DataFrame:
    """``texts`` (id, text and any others) with the size of each set, a hash that names it, and its band keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = CirculantMinHash(banding)
        for rows in batches:
            for at, chunk in text_chunks(utf8_list(rows["text"])):
                members = shingler(chunk)
                sizes = np.array([len(m) for m in members])
                keys = np.zeros((len(members), banding.bands), np.int64)
                keys[sizes > 0] = minhash.band_keys([m for m in members if len(m)])
                # Sums over a set don't depend on the order of its members.
                node = mix(np.array([mix(m).sum(dtype=np.uint64) for m in members], np.uint64) + sizes.astype(np.uint64))
                part = rows.slice(at, len(chunk))
                yield pa.record_batch(
                    [*part.columns, pa.array(sizes, pa.int64()), pa.array(node.view(np.int64)), _lists(keys.ravel(), np.full(len(members), banding.bands))],
                    [*part.schema.names, "n_shingles", "node", "bands"],
                )

    given = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema)
    return texts.mapInArrow(sign, f"{given}, n_shingles long, node long, bands array<long>")


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), values)


def _confirmed(members: DataFrame, texts: DataFrame, shingler: Shingler, percent: int) -> DataFrame:
    """Links (a, b) between a key's nodes and its least node, confirmed on the whole sets."""
    pairs = members.filter("node != least").select(F.col("node").alias("a"), F.col("least").alias("b")).distinct()
    both = pairs.join(texts.toDF("a", "n_a", "text_a"), "a").join(texts.toDF("b", "n_b", "text_b"), "b")
    # Two sets share at most the smaller one and unite to at least the larger one.
    possible = both.filter(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            b, text_b = rows["b"].to_numpy(), rows["text_b"]
            for at, chunk in text_chunks(utf8_list(rows["text_a"])):
                _, first, which = np.unique(b[at : at + len(chunk)], return_index=True, return_inverse=True)
                others = shingler(utf8_list(text_b.take(pa.array(at + first))))
                linked = [alike(x, others[i], percent) for x, i in zip(shingler(chunk), which)]
                yield rows.select(["a", "b"]).slice(at, len(chunk)).filter(pa.array(linked, pa.bool_()))

    return possible.select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a long, b long")


def alike(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sorted arrays of distinct hashes share ``percent`` of all that they hold."""
    both = np.sort(np.concatenate([x, y]), kind="stable")
    shared = np.count_nonzero(both[1:] == both[:-1])
    return 100 * shared >= percent * (len(both) - shared)


def _remaining_links(members: DataFrame, labels: DataFrame, texts: DataFrame, shingler: Shingler, percent: int) -> DataFrame:
    """Links between nodes that share a key but not yet a component."""
    placed = members.select("key", "node").join(labels, "node", "left").select(
        "key", "node", F.coalesce("component", "node").alias("component")
    ).join(texts.select("node", F.col("n_shingles").alias("n")), "node")
    mixed = placed.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.sum("n").alias("total"), *_names_of_set("node")
    ).filter("low != high and many > 2")
    # Two nodes were compared as a key's least node and the other one.  Many
    # keys hold the very same nodes; one of them is enough.
    mixed = mixed.groupBy("many", "one", "two").agg(F.min("key").alias("key"), F.first("total").alias("total"))
    blocks = F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int")
    dealt = placed.join(mixed.select("key", blocks.alias("blocks")), "key").withColumn(
        "mine", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    ).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tasks = dealt.select(
        "key", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"), "node", "component"
    ).join(texts.select("node", "text"), "node")
    group = ["key", "i", "j"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, begins in whole_groups(batches, group):
            sizes = pc.binary_length(rows["text"]).to_numpy()
            # Slices of about CHUNK_BYTES that end where a group ends.
            before = np.concatenate([[0], np.cumsum(sizes)])[begins] // CHUNK_BYTES
            cuts = begins[np.concatenate([[True], before[1:] != before[:-1]])]
            for a, b in zip(cuts, [*cuts[1:], len(rows)]):
                part = rows.slice(a, b - a)
                mine = begins[(begins >= a) & (begins < b)] - a
                links = group_links(part["node"].to_numpy(), part["component"].to_numpy(), part["text"], mine, shingler, percent)
                yield pa.record_batch([pa.array(x, pa.int64()) for x in links], ["a", "b"])

    # Most keys have a few nodes only, so many groups are compared at a time.
    return tasks.repartition(*group).sortWithinPartitions(*group).mapInArrow(compare, "a long, b long")


def whole_groups(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows in tables that split no group of equal ``names``, and where each group begins."""
    held = None
    for rows in batches:
        if not len(rows):
            continue
        rows = pa.Table.from_batches([rows])
        held = rows if held is None else pa.concat_tables([held, rows])
        begins = _group_begins(held, names)
        if len(begins) > 1:
            yield held.slice(0, begins[-1]), begins[:-1]
            held = held.slice(begins[-1])
    if held is not None:
        yield held, _group_begins(held, names)


def _group_begins(rows: pa.Table, names: list[str]) -> np.ndarray:
    changed = np.zeros(len(rows), bool)
    changed[0] = True
    for name in names:
        values = rows[name].to_numpy()
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def group_links(
    nodes: np.ndarray, components: np.ndarray, texts: pa.ChunkedArray, begins: np.ndarray, shingler: Shingler, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Links that join components, every pair inside each group being compared."""
    _, first, which = np.unique(nodes, return_index=True, return_inverse=True)
    sets = shingler(utf8_list(texts.take(pa.array(first))))
    sizes = np.array([len(x) for x in sets])
    pairs, links = [np.zeros((2, 0), np.int64)], []
    for begin, end in zip(begins, [*begins[1:], len(nodes)]):
        if end - begin > SMALL_GROUP:
            at = which[begin:end]
            links.append(joining_links(nodes[begin:end], components[begin:end], [sets[i] for i in at], percent))
        else:
            pairs.append(begin + _pairs(end - begin))
    a, b = np.concatenate(pairs, axis=1)
    x, y = sizes[which[a]], sizes[which[b]]
    use = (components[a] != components[b]) & (100 * np.minimum(x, y) >= percent * np.maximum(x, y))
    # Nodes that share several keys are compared once.
    a, b = np.unique(np.sort(which[np.stack([a[use], b[use]])], axis=0), axis=1)
    linked = np.array([alike(sets[i], sets[j], percent) for i, j in zip(a, b)], bool)
    a, b = first[a[linked]], first[b[linked]]
    keep = joining(components[a], components[b])
    links.append((nodes[a[keep]], nodes[b[keep]]))
    return tuple(np.concatenate(side) for side in zip(*links))


@cache
def _pairs(n: int) -> np.ndarray:
    return np.stack(np.triu_indices(n, 1))


def _names_of_set(node: str) -> list[Column]:
    """Aggregates that tell sets of nodes apart: their size and two sums of unrelated 64-bit hashes."""
    sums = [F.sum(F.xxhash64(node, F.lit(i)).cast("decimal(20,0)")).alias(name) for i, name in enumerate(("one", "two"))]
    return [F.count(F.lit(1)).alias("many"), *sums]


def joining_links(
    nodes: np.ndarray, components: np.ndarray, sets: list[np.ndarray], percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the components of a few nodes, every pair being compared.

    Sizes of intersections come from a product of 0/1 matrices over the
    shingles that at least two sets hold.  Only links that join two groups
    not joined before are returned, fewer than there are nodes.
    """
    sizes = np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    common = count > 1
    place = np.cumsum(common) - 1
    use = common[column]
    row, column = row[use], place[column[use]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(common.sum()), MATRIX_COLUMNS):
        a, b = np.searchsorted(column, [first, first + MATRIX_COLUMNS])
        part = np.zeros((len(sets), MATRIX_COLUMNS), np.float32)
        part[row[a:b], column[a:b] - first] = 1
        shared += part @ part.T
    linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    linked &= components[:, None] != components[None, :]
    a, b = np.nonzero(np.triu(linked, 1))
    keep = joining(components[a], components[b])
    return nodes[a[keep]], nodes[b[keep]]


def joining(a: np.ndarray, b: np.ndarray) -> list[int]:
    """Places of the links between components ``a`` and ``b`` that join two not joined by earlier ones."""
    root = {c: c for c in [*a.tolist(), *b.tolist()]}

    def find(c: int) -> int:
        while root[c] != c:
            root[c] = root[root[c]]
            c = root[c]
        return c

    keep = []
    for k, (x, y) in enumerate(zip(a.tolist(), b.tolist())):
        x, y = find(x), find(y)
        if x != y:
            root[x] = y
            keep.append(k)
    return keep


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their 3-word shingles."""
    docs = read_documents(spark, data_dir, "doc_id", "text").withColumnRenamed("doc_id", "id")
    return near_duplicates(docs, word_shingler(3), percent=85).select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept")
