"""What the conversation operators share: the order of turns, and digests over rows in order.

Conversations are rows (conv_id, turn, role, text), one for each turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def turn_hash(role: Column | str = "role", text: Column | str = "text") -> Column:
    """128 bits that stand for a turn's role and text; a null counts as empty.

    Also orders the rows that claim the same turn number.
    """
    role, text = (F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("")) for c in (role, text))
    return F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))


def ordered_digests(
    rows: DataFrame, key: str, order: Sequence[str], digests: Sequence[str], sums: Sequence[str] = (), separator: str = ""
) -> DataFrame:
    """SHA-256 over each key's strings, one after the other in the given order.

    Returns ``key``, a hexadecimal digest in place of each string column of
    ``digests`` and a total of each column of ``sums``.  A digest can only be
    taken in order, so one task reads all rows of a key; it takes them as a
    sorted stream and holds one batch, however many there are.
    """
    kind = rows.schema[key].dataType.simpleString()
    schema = ", ".join([f"`{key}` {kind}", *[f"`{c}` string" for c in digests], *[f"`{c}` long" for c in sums]])
    between = separator.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state, totals = None, None, None

        def result() -> tuple:
            return (now, *[s.hexdigest() for s in state], *totals)

        for batch in batches:
            done = []
            strings = [batch[c].cast(pa.binary()).to_pylist() for c in digests]
            numbers = [batch[c].to_pylist() for c in sums]
            for i, name in enumerate(batch[key].to_pylist()):
                if state is None or name != now:
                    if state is not None:
                        done.append(result())
                    now, state, totals = name, [hashlib.sha256() for _ in digests], [0] * len(sums)
                elif between:
                    for s in state:
                        s.update(between)
                for s, values in zip(state, strings):
                    s.update(values[i] or b"")
                for k, values in enumerate(numbers):
                    totals[k] += values[i] or 0
            if done:
                yield table(done)
        if state is not None:
            yield table([result()])

    key_type = {"bigint": pa.int64(), "binary": pa.binary(), "string": pa.string()}[kind]
    kinds = [key_type, *[pa.string()] * len(digests), *[pa.int64()] * len(sums)]
    names = [key, *digests, *sums]

    def table(done: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(v, t) for v, t in zip(zip(*done), kinds)], names)

    placed = rows.select(key, *order, *digests, *sums).repartition(key).sortWithinPartitions(key, *order)
    return placed.select(key, *digests, *sums).mapInArrow(run, schema)
