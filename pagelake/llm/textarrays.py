"""Batches of texts as numpy arrays: words and shingles hashed without a Python loop.

A batch of UTF-8 texts is laid end to end in one byte buffer.  Running sums
of ``code[byte] * BASE**position`` (modulo 2**64) give the hash of any span
of the buffer from two array reads, so all words of a batch are hashed in a
few vector operations.  Words are maximal runs of bytes other than the ASCII
white space 0x20 and 0x09-0x0D, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORD_SPACE = b" \t\n\x0b\x0c\r"
BASE = 0x9E3779B97F4A7C15 | 1
#: Bytes hashed at a time; only a single longer text makes a longer buffer.
CHUNK_BYTES = 1 << 21

IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(WORD_SPACE)] = True
_CODE = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_CODE[ord("A") : ord("Z") + 1] = _CODE[ord("a") : ord("z") + 1]
_CODE[IS_SPACE] = _CODE[ord(" ")]
#: Odd multipliers that tell the places of a shingle's words apart.
PLACE = np.random.default_rng(12).integers(1 << 62, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    """``base**i`` modulo 2**64 for i up to at least ``length``."""
    table = _powers.get(base)
    if table is None or len(table) <= length:
        table = np.ones(1, np.uint64)
        while len(table) <= length:
            step = np.uint64(pow(base, len(table), 1 << 64))
            table = np.concatenate([table, table * step])
        _powers[base] = table
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class SpanHasher:
    """Hashes of arbitrary spans of one byte buffer."""

    def __init__(self, buffer: np.ndarray):
        n = len(buffer)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_CODE[buffer] * _power_table(BASE, n)[:n], out=self._sums[1:])
        self._inverse = _power_table(pow(BASE, -1, 1 << 64), n)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


class TextBatch:
    """Texts laid end to end, a newline before and after each, with their words located.

    ``first_word[i]:first_word[i + 1]`` are the words of text ``i`` in
    ``starts`` and ``ends`` (byte offsets into ``buffer``).
    """

    def __init__(self, texts: list[bytes]):
        self.buffer = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
        space = IS_SPACE[self.buffer]
        edges = np.flatnonzero(np.diff(space, prepend=True))
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.text_start = np.cumsum([1, *[len(t) + 1 for t in texts]], dtype=np.int64)
        self.first_word = np.searchsorted(self.starts, self.text_start)
        self.hasher = SpanHasher(self.buffer)

    def word_hashes(self) -> np.ndarray:
        return self.hasher.spans(self.starts, self.ends)


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...``, ``counts[i]`` numbers for each i, one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def text_chunks(texts: list[bytes], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive slices of ``texts`` of about ``limit`` bytes, with their first position."""
    first, size = 0, 0
    for i, t in enumerate(texts):
        if size and size + len(t) > limit:
            yield first, texts[first:i]
            first, size = i, 0
        size += len(t)
    if first < len(texts):
        yield first, texts[first:]


def utf8_list(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    """A string column's values as bytes; null as empty."""
    return column.cast(pa.binary()).fill_null(b"").to_pylist()


def shingles(batch: TextBatch, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``words`` words, and where each text's runs begin.

    A text with fewer words gives its whole word sequence as its one
    shingle; a text without words gives none.
    """
    first, h = batch.first_word, batch.word_hashes()
    end = np.repeat(first[1:], np.diff(first))
    at = np.arange(len(h))
    padded = np.concatenate([h, np.zeros(words, np.uint64)])
    total = h * PLACE[0]
    for k in range(1, words):
        total += np.where(at + k < end, padded[k : k + len(h)], np.uint64(0)) * PLACE[k]
    begins = np.zeros(len(h), bool)
    begins[first[:-1][np.diff(first) > 0]] = True
    keep = (end - at >= words) | begins
    return mix(total[keep]), np.concatenate([[0], np.cumsum(keep)])[first]


def distinct_per_text(values: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """Each text's values, sorted, without repeats."""
    out = []
    for a, b in zip(first[:-1], first[1:]):
        v = np.sort(values[a:b])
        out.append(v[np.concatenate([[True], v[1:] != v[:-1]])] if len(v) else v)
    return out
