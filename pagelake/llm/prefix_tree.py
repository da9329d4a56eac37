"""The prefix tree of a set of conversations: which openings they share, and what sharing saves.

Equal conversations are first collapsed into one weighted sequence.  Every
sequence then stands for its path from the root, and a node's figures are
sums over the paths through it, formed in part before the shuffle: the work
grows with the distinct sequences, not with their copies.

Each node is named by the least conversation through it.  Along a path that
name can only change until it is the sequence's own, so a sequence owns the
nodes from some depth down to its end; this tells which sequence counts the
bytes of a shared node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelake.llm.conversations import ordered_digests, turn_hash
from pagelake.session import materialize

NO_IDS = hashlib.sha256(b"").hexdigest()
#: Ids whose higher bits agree are joined into one string before they meet the rest of their group.
RUN_BITS = 10


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening (the first d turns, d from 0) of the conversations.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    Turns are ordered by turn, null first, equal ones by a hash of role and
    text; a null role or text is empty; a repeated row is one more turn.
    ``conversations`` (conv_id) may name further conversations, without turns.
    Rows without a conv_id are left out, and no conversation gives no row.

    conv_id is the least conversation with this opening, so its turn number
    ``depth`` is the node's last one.  Also returns depth, parent_conv_id,
    n_convs (conversations with this opening), n_children, n_leaves (nodes
    without children from here on), saved_tokens (UTF-8 bytes that needn't be
    processed again when each node from here on is processed once) and
    ends_sha256 (over the ascending ids of the conversations that end here,
    joined by commas).
    """
    paths = materialize(_paths(turns, conversations), "conversation-paths")
    sequences = paths.groupBy("whole").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight"), F.first("keys").alias("keys"), F.first("rest").alias("rest")
    )
    sequences = materialize(sequences, "weighted-sequences")

    # A sequence that goes on in another one is no leaf.
    inner = sequences.select(F.explode(F.slice("keys", 1, F.size("keys") - 1)).alias("whole")).distinct()
    leaves = sequences.join(inner, "whole", "left_anti").select("whole", F.lit(1).alias("leaf"))
    steps = sequences.join(leaves, "whole", "left").select(
        "conv_id", "weight", F.coalesce("leaf", F.lit(0)).alias("leaf"), "keys", F.posexplode("keys").alias("depth", "key")
    )
    parent = F.when(F.col("depth") > 0, F.get("keys", F.col("depth") - 1))
    nodes = materialize(
        steps.withColumn("parent", parent).groupBy("key", "parent", "depth").agg(
            F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.sum("leaf").alias("n_leaves")
        ),
        "tree-nodes",
    )

    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    named = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(_saved(sequences, nodes), "key")
        .join(children, "key", "left")
        .join(_ends(paths), "key", "left")
        .join(named, "parent", "left")
        .select(
            "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
            F.coalesce("ends", F.lit(NO_IDS)).alias("ends_sha256"),
        )
    )


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Per conversation the keys of its openings, and the bytes of text from each depth to the end.

    Only hashes and sizes are gathered, 30 bytes for each turn.
    """
    said = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(F.col("turn"), turn_hash().alias("hash"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes")).alias("said"),
    )
    if conversations is not None:
        said = said.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    whole = said.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            keys, rest = [], []
            for hashes, sizes in zip(rows["hashes"].to_pylist(), rows["sizes"].to_pylist()):
                keys.append(list(accumulate(hashes, lambda key, h: hashlib.blake2b(key + h, digest_size=16).digest(), initial=bytes(16))))
                rest.append([*accumulate(reversed(sizes), initial=0)][::-1])
                # The root has no text of its own.
                rest[-1].insert(0, rest[-1][0])
            yield pa.record_batch(
                [rows["conv_id"], pa.array([k[-1] for k in keys], pa.binary()), pa.array(keys, pa.list_(pa.binary())), pa.array(rest, pa.list_(pa.int64()))],
                ["conv_id", "whole", "keys", "rest"],
            )

    return whole.select("conv_id", F.col("said.hash").alias("hashes"), F.col("said.bytes").alias("sizes")).mapInArrow(
        chain, "conv_id long, whole binary, keys array<binary>, rest array<long>"
    )


def _saved(sequences: DataFrame, nodes: DataFrame) -> DataFrame:
    """Bytes of all conversations from each node on, less those of each node once: key, saved_tokens."""
    owned = nodes.groupBy("conv_id").agg(F.min("depth").alias("owned_from"))
    steps = sequences.join(owned, "conv_id", "left").select(
        "weight", "rest", F.coalesce("owned_from", F.size("keys")).alias("owned_from"), F.posexplode("keys").alias("depth", "key")
    )
    all_bytes = F.col("weight") * F.get("rest", F.col("depth"))
    once = F.get("rest", F.greatest("depth", "owned_from"))
    return steps.select("key", (all_bytes - once).alias("saved")).groupBy("key").agg(F.sum("saved").alias("saved_tokens"))


def _ends(paths: DataFrame) -> DataFrame:
    """A digest of the conversations that end at a node: key, ends."""
    runs = paths.groupBy(F.col("whole").alias("key"), F.shiftright("conv_id", RUN_BITS).alias("run")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ends")
    )
    return ordered_digests(runs, "key", ["run"], ["ends"], separator=",")
