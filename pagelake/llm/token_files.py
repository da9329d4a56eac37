"""Token ids in compact files: a tokenizer, a context-mixing range coder, and their reader.

Ids are coded in blocks of equal length.  Each block starts from the same
model state and has a checksum, so it can be read, checked or lost by itself.
Within a block three predictions are mixed: the id that last followed the
same two ids, the id that last followed the same one id, and adaptive
frequencies of ids by magnitude (tokenizers number frequent ids low).  How
often each prediction came true lately decides its share of the range.

All blocks of a segment are coded side by side as the columns of numpy
arrays, one id from each at a time.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagelake.llm.tables import read_documents, shuffle_partitions, tokenizer_path
from pagelake.session import work_path

BLOCK_IDS = 2048
#: A segment of whole documents is written once it holds so many ids.
SEGMENT_IDS = 1 << 21

U64 = np.uint64
SCALE_BITS = 16
GROUPS = 34
CONTEXTS = 1 << 10
#: Least part of the range, in 2**16, for ids that neither prediction has.  The
#: rarest of ``MOST_ID`` ids needs about 1650 to have a part of its own; one
#: right prediction after the other leaves 2051.
LEAST_REST = 2048
#: Ids between two updates of the group frequencies.
REFRESH = 16
#: Ids are coded as magnitude group and offset, up to this id.
MOST_ID = (1 << 17) - 3


def _groups() -> tuple[np.ndarray, np.ndarray]:
    """For each group its first id and the bits of its offset.

    Id + 1 lies between two powers of two; its next bit halves that range.
    """
    first, bits = [0], [0]
    while len(first) < GROUPS:
        first.append(first[-1] + (1 << bits[-1]))
        bits.append(max((first[-1] + 1).bit_length() - 2, 0))
    return np.array(first, np.int64), np.array(bits, np.int64)


GROUP_FIRST, GROUP_BITS = _groups()


#: The group of each id.
GROUP_OF = np.repeat(np.arange(GROUPS), 1 << GROUP_BITS)[: MOST_ID + 1]


class Mixer:
    """The model state of many blocks side by side.

    Tables are flat, as one index finds its place in an array much faster
    than two.  Contexts lie block by block, groups group by group.
    """

    #: Parts of the range that the groups share.
    TOTAL = (1 << 14) + GROUPS

    def __init__(self, blocks: int):
        self.blocks = blocks
        self.row = np.arange(blocks)
        self.context_row = self.row * CONTEXTS
        self.after_two = np.full(blocks * CONTEXTS, -1, np.int32)
        self.after_one = np.full(blocks * CONTEXTS, -1, np.int32)
        #: Chance, in 2**16, that each prediction is right.
        self.trust = np.full((2, blocks), 1 << 13, np.int64)
        self.counts = np.repeat(2 + np.minimum(GROUP_BITS, 12), blocks).reshape(GROUPS, blocks)
        #: Places in ``counts`` of the ids since the last update.
        self.recent = np.zeros((REFRESH, blocks), np.int64)
        self.last = np.zeros((2, blocks), np.int64)
        self.seen = 0
        self._refresh()

    def _refresh(self) -> None:
        sums = np.zeros((GROUPS + 1, self.blocks))
        np.cumsum(self.counts, axis=0, out=sums[1:])
        # Every group keeps a part of the range, however rare it is.  Doubles divide such small numbers exactly enough.
        self.cumulated = (sums * (1 << 14) / sums[-1]).astype(np.int64) + np.arange(GROUPS + 1)[:, None]
        self.upper = self.cumulated[1:].astype(np.int16)

    def predict(self) -> tuple[np.ndarray, ...]:
        """The two predicted ids and their widths, in 2**16, at the start of the range."""
        last, before = self.last
        self.one = (last & (CONTEXTS - 1)) + self.context_row
        self.two = (last * 40503 + before * 7919 >> 3 & (CONTEXTS - 1)) + self.context_row
        a, b = self.after_two.take(self.two), self.after_one.take(self.one)
        self.has_a, self.has_b = a >= 0, (b >= 0) & (b != a)
        wide_a = self.trust[0] * self.has_a
        left = 65536 - wide_a
        wide_b = np.minimum(self.trust[1] * left >> 16, left - LEAST_REST) * self.has_b
        return a, b, wide_a, wide_b

    def part(self, place: np.ndarray, bits: np.ndarray, wide: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start of a group at ``place`` and width of one of its ids, in 2**32, after predictions ``wide`` in 2**16."""
        unit = (65536 - wide << 16) // self.TOTAL
        start = self.cumulated.take(place)
        return unit * start, unit * (self.cumulated.take(place + self.blocks) - start) >> bits

    def update(self, ids: np.ndarray, is_a: np.ndarray, is_b: np.ndarray, place: np.ndarray) -> None:
        for trust, right, has in zip(self.trust, (is_a, is_b), (self.has_a, self.has_b)):
            trust += (right * 63000 + 500 - trust >> 4) * has
        self.after_two[self.two] = ids
        self.after_one[self.one] = ids
        self.recent[self.seen % REFRESH, : len(ids)] = place
        self.last[1] = self.last[0]
        self.last[0] = ids
        self.seen += 1
        if self.seen % REFRESH == 0:
            self.counts += 24 * np.bincount(self.recent.ravel(), minlength=self.counts.size).reshape(self.counts.shape)
            self._refresh()

    def keep(self, blocks: int) -> None:
        """Go on with the first ``blocks`` blocks only."""
        self.row, self.context_row = self.row[:blocks], self.context_row[:blocks]
        self.trust, self.last = self.trust[:, :blocks], self.last[:, :blocks]


def _chosen(is_a: np.ndarray, is_b: np.ndarray, wide_a: np.ndarray, wide_b: np.ndarray, start: np.ndarray, step: np.ndarray) -> tuple:
    """Start and width, in 2**32, of the ids' parts of the range."""
    first = wide_a << 16
    start = np.where(is_b, first, start) * ~is_a
    size = np.where(is_a, first, np.where(is_b, wide_b << 16, step))
    return start.view(U64), size.view(U64)


def encode_ids(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Code ids in blocks of ``BLOCK_IDS``: the blocks' 32-bit words, and how many words each has.

    The range is 64 bits wide and gives off its upper 32 whenever it becomes
    narrower than 2**32.  A carry goes into the words already given off.
    """
    if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) <= MOST_ID:
        raise ValueError(f"ids must lie between 0 and {MOST_ID}")
    blocks = -(-len(ids) // BLOCK_IDS)
    padded = np.zeros(blocks * BLOCK_IDS, np.int32)
    padded[: len(ids)] = ids
    table = np.ascontiguousarray(padded.reshape(blocks, BLOCK_IDS).T)
    last_length = len(ids) - (blocks - 1) * BLOCK_IDS
    model = Mixer(blocks)
    low, width = np.zeros(blocks, U64), np.full(blocks, (1 << 64) - 1, U64)
    out = np.zeros((blocks, BLOCK_IDS + 4), np.uint32)
    words, begin = out.reshape(-1), np.arange(blocks) * out.shape[1]
    at = begin.copy()
    for t in range(BLOCK_IDS):
        if t == last_length:
            model.keep(blocks - 1)
        n = len(model.row)
        if not n:
            break
        now = table[t, :n]
        group = GROUP_OF.take(now)
        a, b, wide_a, wide_b = model.predict()
        is_a, is_b = a == now, (b == now) & model.has_b
        place, wide = group * blocks + model.row, wide_a + wide_b
        # Positions within the 2**32 parts of the range.
        start, step = model.part(place, GROUP_BITS.take(group), wide)
        start += (wide << 16) + step * (now - GROUP_FIRST.take(group))
        start, size = _chosen(is_a, is_b, wide_a, wide_b, start, step)
        part = width[:n] >> U64(32)
        moved = low[:n] + part * start
        carry = at[:n][moved < low[:n]] - 1
        while len(carry):
            words[carry] += np.uint32(1)
            carry = carry[words[carry] == 0] - 1
        part *= size
        narrow = part < U64(1 << 32)
        few = np.flatnonzero(narrow)
        words[at.take(few)] = moved.take(few) >> U64(32)
        at[:n] += narrow
        shift = narrow * U64(32)
        low[:n], width[:n] = moved << shift, part << shift
        model.update(now, is_a, is_b, place)
    for shift in (32, 0):
        words[at] = (low >> U64(shift)).astype(np.uint32)
        at += 1
    filled = at - begin
    return out[np.arange(out.shape[1]) < filled[:, None]].astype("<u4").tobytes(), filled


def decode_ids(words: bytes, filled: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` ids that ``encode_ids`` coded."""
    blocks = len(filled)
    # A damaged block may ask for more words than it has, up to one for each id.
    code = np.frombuffer(words + bytes(4 * BLOCK_IDS + 8), "<u4")
    at = np.cumsum(filled) - filled
    table = np.zeros((BLOCK_IDS, blocks), np.int32)
    last_length = count - (blocks - 1) * BLOCK_IDS
    model = Mixer(blocks)
    value = code[at].astype(U64) << U64(32) | code[at + 1]
    at += 2
    width = np.full(blocks, (1 << 64) - 1, U64)
    for t in range(BLOCK_IDS):
        if t == last_length:
            model.keep(blocks - 1)
            value, width, at = value[: blocks - 1], width[: blocks - 1], at[: blocks - 1]
        n = len(model.row)
        if not n:
            break
        a, b, wide_a, wide_b = model.predict()
        wide = wide_a + wide_b
        part = width >> U64(32)
        spot = np.minimum(value // part, U64((1 << 32) - 1)).view(np.int64)
        is_a, below = spot < wide_a << 16, spot < wide << 16
        is_b = below & ~is_a
        tail = np.maximum(spot - (wide << 16), 0)
        # Doubles hold these numbers, so their quotients round down as those of integers do.
        share = np.minimum(tail / ((65536 - wide << 16) // model.TOTAL), model.TOTAL - 1).astype(np.int16)
        group = np.add.reduce((model.upper[:, :n] <= share).view(np.int8), axis=0, dtype=np.int8).astype(np.int64)
        place, bits = group * blocks + model.row, GROUP_BITS.take(group)
        start, step = model.part(place, bits, wide)
        offset = np.minimum(((tail - start) / step).astype(np.int64), (1 << bits) - 1)
        now = np.where(is_a, a, np.where(is_b, b, GROUP_FIRST.take(group) + offset))
        start, size = _chosen(is_a, is_b, wide_a, wide_b, start + (wide << 16) + step * offset, step)
        value -= part * start
        width = part * size
        narrow = width < U64(1 << 32)
        few = np.flatnonzero(narrow)
        shift = narrow * U64(32)
        value <<= shift
        width <<= shift
        value[few] |= code.take(at.take(few))
        at += narrow
        table[t, :n] = now
        model.update(now, is_a, is_b, np.where(below, GROUP_OF.take(now) * blocks + model.row, place))
    return table.T.reshape(-1)[:count].astype(np.int64)


def block_checksums(ids: np.ndarray) -> list[int]:
    """crc32 of each block's ids as little-endian unsigned 32-bit integers."""
    return [zlib.crc32(ids[i : i + BLOCK_IDS].astype("<u4").tobytes()) for i in range(0, len(ids), BLOCK_IDS)]


class WordTokenizer:
    """A byte-level BPE tokenizer that encodes each distinct word once.

    Such a tokenizer splits before a space that stands between two other
    characters, and merges never cross a split; so the ids of a text are those
    of its pieces.  Texts with white space side by side or with the text of a
    special token go through the tokenizer whole.
    """

    #: Pieces remembered at most; those met later are encoded each time.
    MOST_PIECES = 1_000_000

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = re.compile("|".join([r"\s\s", r"^\s", r"\s$", *map(re.escape, special)]))
        self.with_space = [x for x in special if " " in x]
        # Byte-level vocabularies write a leading space as U+0120.
        self.after_space = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.after_space[[i for t, i in self.tokenizer.get_vocab().items() if t[0] == "\u0120"]] = True
        #: Ids of pieces, which are named without their leading space.
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        first, *pieces = text.split(" ")
        known = self.known
        different = set(pieces)
        new = list(different.difference(known))
        joined = " ".join(["", *new])
        # Known pieces have been through this test, so it need not see the whole text.
        if not first or self.whole.search(first) or self.whole.search(f".{joined} .") or any(x in text for x in self.with_space):
            return self._ids(text).tobytes()
        if new:
            # Encoded as one text, pieces begin where an id holds a space.
            ids = self._ids(joined)
            cuts = np.flatnonzero(self.after_space[ids]).tolist()
            raw = ids.tobytes()
            found = {p: raw[4 * a : 4 * b] for p, a, b in zip(new, cuts, [*cuts[1:], len(ids)])}
            if len(known) + len(new) > self.MOST_PIECES:
                known = {p: known[p] for p in different if p in known} | found
            else:
                known.update(found)
        return self._ids(first).tobytes() + b"".join(map(known.__getitem__, pieces))


@functools.cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One for each Python worker, as a vocabulary takes long to load."""
    return WordTokenizer(path)


SEGMENT = (
    "part int, segment int, ids long, doc_ids array<long>, lengths array<int>, words array<int>, checksums array<long>, code binary"
)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Tokenize ``docs`` (doc_id, text) and write the ids to ``path`` in ascending order of doc_id.

    ``end_id`` follows each document; a null text is an empty one, null ids
    come first, and rows of one id are ordered by their text's hash.  The
    files are Parquet with one row for each segment: its place, the documents
    in it with their numbers of ids, and its coded blocks.  Spark commits
    them, so a task that is lost or run twice leaves nothing behind.
    """
    text = F.coalesce("text", F.lit(""))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, number = word_tokenizer(tokenizer_file), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        doc_ids, coded, size = [], [], 0

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(coded), "<u4").astype(np.int64)
            code, words = encode_ids(ids)
            row = {
                "part": part, "segment": number, "ids": len(ids), "doc_ids": doc_ids, "lengths": [len(c) // 4 for c in coded],
                "words": words.tolist(), "checksums": block_checksums(ids), "code": code,
            }
            return pa.RecordBatch.from_pylist([row], _segment_schema())

        for rows in batches:
            for doc_id, t in zip(rows["doc_id"].to_pylist(), rows["text"].to_pylist()):
                doc_ids.append(doc_id)
                coded.append(tokenizer.encode(t) + end)
                size += len(coded[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield close()
                    doc_ids, coded, size, number = [], [], 0, number + 1
        # A worker goes on to other jobs, which need the memory.
        tokenizer.known.clear()
        if doc_ids:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("tie"))
    ordered = ordered.repartitionByRange(shuffle_partitions(docs.sparkSession), "doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    ordered.select("doc_id", "text").mapInArrow(segments, SEGMENT).write.parquet(path)


def _segment_schema() -> pa.Schema:
    kinds = {
        "int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32())
    }
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in SEGMENT.split(", "))])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in token files: doc_id, start (ids of all documents before it) and ids (32-bit, little-endian).

    A block whose ids don't match its checksum raises an error.
    """
    files = spark.read.parquet(path)
    # One row for each written partition, then the few segments of each.
    parts = files.groupBy("part").agg(F.sum("ids").alias("n")).withColumn("before", F.sum("n").over(Window.orderBy("part")) - F.col("n"))
    within = F.sum("ids").over(Window.partitionBy("part").orderBy("segment")) - F.col("ids")
    starts = files.select("part", "segment", within.alias("within"), "ids").join(parts, "part").select(
        "part", "segment", (F.col("before") + F.col("within")).alias("start")
    )

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for i in range(rows.num_rows):
                row = rows.slice(i, 1).to_pylist()[0]
                ids = decode_ids(row["code"], np.array(row["words"]), row["ids"])
                if block_checksums(ids) != row["checksums"]:
                    raise ValueError(f"segment {row['segment']} of part {row['part']} is damaged")
                ends = np.cumsum(row["lengths"])
                raw, begins = ids.astype("<u4").tobytes(), ends - row["lengths"]
                pieces = [raw[4 * a : 4 * b] for a, b in zip(begins.tolist(), ends.tolist())]
                yield pa.record_batch(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(begins + row["start"], pa.int64()), pa.array(pieces, pa.binary())],
                    ["doc_id", "start", "ids"],
                )

    return files.join(starts, ["part", "segment"]).mapInArrow(documents, "doc_id long, start long, ids binary")


def token_digests(docs: DataFrame, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Write ``docs`` as token files, read them back, and return each document's place, length and checksum."""
    path = work_path(docs.sparkSession, "token-files")
    write_token_files(docs, path, tokenizer_file, end_id)
    return read_token_files(docs.sparkSession, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place, length and checksum in token files, as read back from them."""
    return token_digests(read_documents(spark, data_dir, "doc_id", "text"), tokenizer_path("byte_bpe_50k.json"))
