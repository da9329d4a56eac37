"""Document fingerprints from prefix polynomial hashes.

A text's prefix hashes are running sums of ``code point * base**position``
modulo a prime.  Two of them give the hash of any span, so the equality of
two spans costs two reads, and a binary search over lengths finds how far
two texts agree from given places on.  A fingerprint keeps the hash of the
whole text, a few dozen hashes of its beginnings and endings, enough to find
the common beginning and ending of two texts without the texts, and those of
a few dozen short spans from anywhere in it, chosen by their content, which
tell how much two texts share between their differences.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.llm.tables import read_documents, shuffle_partitions
from pagelake.session import materialize

#: Two primes below 2**31: products and long sums of residues fit 64 bits.
PRIMES = (2147483647, 2147483629)
BASES = (1103515245, 1540483477)
#: Beginnings and endings that a fingerprint holds, at most.
MARKS = 32
#: Characters of a span chosen by content, and how many a fingerprint holds, at most.
SPAN_CHARS = 16
SPANS = 32

_tables: dict[tuple[int, int], np.ndarray] = {}


def _powers(base: int, prime: int, length: int) -> np.ndarray:
    table = _tables.get((base, prime))
    if table is None or len(table) < length:
        table = np.ones(1, np.uint64)
        while len(table) < length:
            table = np.concatenate([table, table * np.uint64(pow(base, len(table), prime)) % np.uint64(prime)])
        _tables[base, prime] = table
    return table


class PrefixHashes:
    """Prefix hashes of one text, given as an array of code points."""

    def __init__(self, points: np.ndarray):
        self.length = len(points)
        codes = points.astype(np.uint64) + np.uint64(1)
        self._sums = []
        for base, prime in zip(BASES, PRIMES):
            terms = codes * _powers(base, prime, self.length)[: self.length] % np.uint64(prime)
            sums = np.zeros(self.length + 1, np.uint64)
            np.cumsum(terms, out=sums[1:])
            self._sums.append(sums % np.uint64(prime))

    def spans(self, starts: np.ndarray | int, ends: np.ndarray | int) -> np.ndarray:
        """62-bit hashes of the spans [start, end), the same wherever an equal span stands."""
        parts = []
        for base, prime, sums in zip(BASES, PRIMES, self._sums):
            inverse = _powers(pow(base, -1, prime), prime, self.length + 1)
            parts.append((sums[ends] + np.uint64(prime) - sums[starts]) % np.uint64(prime) * inverse[starts] % np.uint64(prime))
        return parts[0] << np.uint64(31) | parts[1]

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many characters agree from ``start`` here and ``other_start`` there."""
        low, high = 0, min(self.length - start, other.length - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.spans(start, start + middle) == other.spans(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low


@dataclass(frozen=True)
class Fingerprint:
    """Hashes of a text's beginnings and endings of ``step``, 2 * ``step``, ... characters, and its least span hashes."""

    length: int
    whole: int
    step: int
    beginnings: np.ndarray
    endings: np.ndarray
    spans: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> Fingerprint:
        hashes, n = PrefixHashes(points), len(points)
        step = 1
        while n // step > MARKS:
            step *= 2
        lengths = np.arange(step, n + 1, step)
        fold = lambda h: (h ^ h >> np.uint64(32)).astype(np.uint32)
        return cls(
            n, int(hashes.spans(0, n)), step,
            fold(hashes.spans(np.zeros_like(lengths), lengths)),
            fold(hashes.spans(n - lengths, np.full_like(lengths, n))),
            _least(fold(hashes.spans(slice(0, max(n - SPAN_CHARS, 0) + 1), slice(min(n, SPAN_CHARS), n + 1)))),
        )

    def pack(self) -> bytes:
        """Length and whole hash in 8 bytes each, then beginnings, endings and spans in 4 bytes each."""
        marks = (self.beginnings, self.endings, self.spans)
        return b"".join([struct.pack(">QQ", self.length, self.whole), *(m.astype(">u4").tobytes() for m in marks)])

    def likeness(self, other: Fingerprint) -> float:
        """The part of the longer text that both share, from 0 to 1.

        The common beginning and ending are known to ``step`` characters,
        rounded down.  Where the spans suggest that more is shared, their
        estimate counts; it is off by about 0.1.  Equal texts, empty ones
        too, give 1.
        """
        if (self.length, self.whole) == (other.length, other.whole):
            return 1.0
        step = max(self.step, other.step)
        common = sum(
            _agreeing(a[step // self.step - 1 :: step // self.step], b[step // other.step - 1 :: step // other.step])
            for a, b in ((self.beginnings, other.beginnings), (self.endings, other.endings))
        )
        return max(min(common * step, self.length, other.length) / max(self.length, other.length), self._shared_spans(other))

    def _shared_spans(self, other: Fingerprint) -> float:
        """The part of the longer text's spans that the other has too, estimated from the least hashes of both."""
        least = np.union1d(self.spans, other.spans)[:SPANS]
        both = np.isin(least, self.spans) & np.isin(least, other.spans)
        shared = both.mean() * (self.length + other.length) / (1 + both.mean())
        return float(min(shared, self.length, other.length) / max(self.length, other.length))


def _least(hashes: np.ndarray) -> np.ndarray:
    """The ``SPANS`` least distinct hashes, or all if there are fewer."""
    # Of evenly spread hashes about four times as many as wanted lie below this bound.
    low = np.unique(hashes[hashes < min((SPANS << 34) // len(hashes), (1 << 32) - 1)])
    return (low if len(low) >= SPANS else np.unique(hashes))[:SPANS]


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many marks agree from the first on; once one differs, all later ones do."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[middle - 1] == b[middle - 1]:
            low = middle
        else:
            high = middle - 1
    return low


RESULT = (
    "doc_id long, n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, "
    "near_edited double, near_next double"
)


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _compare(doc_id: int | None, text: str, mine: Fingerprint, next_text: str, following: Fingerprint) -> tuple:
    cut = len(text) // 4
    edited = text[: len(text) - cut] + next_text[:cut]
    changed = Fingerprint.of(_points(edited))
    return (
        doc_id, len(text), hashlib.sha256(edited.encode()).digest(), mine.pack(), changed.pack(),
        mine.likeness(changed), mine.likeness(following),
    )


def fingerprints_beside_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every text of ``docs`` (doc_id, text), an edited copy of it and the next text.

    The next document is the one that follows by doc_id, the first one after
    the last; null ids come first, and rows with one id follow each other by
    their text's hash.  The edited copy has its last quarter of characters
    replaced by the beginning of the next text.  One row for each row; a null
    text counts as empty, and a table of one row is followed by itself.

    Texts move once, into ranges of ids.  A range's last row needs the first
    row of the next range, so ranges leave these two rows' texts in the
    written table, and one small join over the ranges completes them.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("tie"))
    ordered = ordered.repartitionByRange(shuffle_partitions(spark), "doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    written = materialize(ordered.drop("tie").mapInArrow(_walk, f"{RESULT}, part int, role string, text string"), "fingerprints")

    parts = written.filter("role = 'first'").select("part", F.col("text").alias("next_text"))
    turns = parts.agg(F.array_sort(F.collect_list("part")).alias("parts"))
    # One number for each range: after which range each first row comes.
    follows = turns.select(F.posexplode("parts").alias("i", "next_part"), "parts").select(
        "next_part", F.element_at("parts", F.when(F.col("i") == 0, -1).otherwise(F.col("i"))).alias("part")
    )
    heads = parts.withColumnRenamed("part", "next_part").join(follows, "next_part")
    lasts = written.filter("role = 'last'").select("doc_id", "text", "part").join(heads, "part").select("doc_id", "text", "next_text")
    whole = written.filter("role is null").drop("part", "role", "text").union(lasts.mapInArrow(_finish, RESULT))
    hashes = ("edited_sha256", "fingerprint", "edited_fingerprint")
    return whole.withColumns({c: F.lower(F.hex(c)) for c in hashes})


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)


_TYPES = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.float64(), pa.float64()]
_NAMES = [c.split()[0] for c in RESULT.split(", ")]


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the next one of its range; hand on the first and the last row."""
    part, before = TaskContext.get().partitionId(), None
    names, types = [*_NAMES, "part", "role", "text"], [*_TYPES, pa.int32(), pa.string(), pa.string()]
    open_row = lambda doc_id, role, text: (doc_id, *[None] * 6, part, role, text)
    for rows in batches:
        out = []
        for doc_id, text in zip(rows["doc_id"].to_pylist(), rows["text"].to_pylist()):
            mine = Fingerprint.of(_points(text))
            if before is None:
                out.append(open_row(doc_id, "first", text))
            else:
                out.append((*_compare(*before, text, mine), part, None, None))
            before = doc_id, text, mine
        yield _batch(out, names, types)
    if before is not None:
        yield _batch([open_row(before[0], "last", before[1])], names, types)


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        out = []
        for doc_id, text, following in zip(*(rows[c].to_pylist() for c in ("doc_id", "text", "next_text"))):
            out.append(_compare(doc_id, text, Fingerprint.of(_points(text)), following, Fingerprint.of(_points(following))))
        yield _batch(out, _NAMES, _TYPES)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, of an edited copy, and their likeness to each other and the next."""
    return fingerprints_beside_next(read_documents(spark, data_dir, "doc_id", "text"))
