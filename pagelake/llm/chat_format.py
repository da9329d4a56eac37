"""Chat transcripts as token ids with a loss mask, and back.

A turn becomes ``<|im_start|>role<|im_sep|>text<|im_end|>``.  The marks are
ids of their own, above the tokenizer's, which no text can produce: roles and
texts are encoded separately and the marks are put between them.  Text that
spells a mark is written with a backslash after its first character (and one
more if it has some already), so the transcript can also be read as text.

The loss mask covers what the model is to learn, the texts of chosen roles.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelake.llm.conversations import turn_hash
from pagelake.llm.textarrays import ragged
from pagelake.llm.token_files import word_tokenizer

#: A conversation goes on in another row once a row holds so many ids.
ROW_IDS = 1 << 20
#: Ids read back at a time; only a row of more ids makes more.
READ_IDS = 1 << 19


@dataclass(frozen=True)
class ChatTemplate:
    """The marks around a turn's role and text, and whose texts are learnt.

    ``learn_end`` also puts the end mark of those texts under the mask, so
    that a model learns when to stop.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    learnt_roles: tuple[str, ...] = ("assistant",)
    learn_end: bool = False

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.start, self.separator, self.end


class Escaper:
    """Writes control strings inside texts so that they can't be taken for marks, and reads them back."""

    def __init__(self, controls: list[str]):
        for c in controls:
            # Such strings can't overlap, so escaping one never leaves another.
            if not re.fullmatch(r"<[^<>\\]+>", c):
                raise ValueError(f"a control string must stand in angle brackets: {c!r}")
        rests = "|".join(re.escape(c[1:]) for c in controls)
        self._plain = re.compile(rf"<(?=\\*(?:{rests}))")
        self._escaped = re.compile(rf"<\\(?=\\*(?:{rests}))")

    def escape(self, text: str) -> str:
        return self._plain.sub(r"<\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub("<", text)


class ChatCodec:
    """Roles and texts to ids and back, with one tokenizer file and template."""

    def __init__(self, tokenizer_file: str, template: ChatTemplate):
        self.encoder = word_tokenizer(tokenizer_file)
        tokenizer = self.encoder.tokenizer
        #: Ids from here on are the template's marks.
        self.first_mark = tokenizer.get_vocab_size()
        self.escaper = Escaper([*template.marks, *[t.content for t in tokenizer.get_added_tokens_decoder().values()]])
        self._decode = functools.partial(tokenizer.decode_batch, skip_special_tokens=False)

    def encode(self, text: str) -> bytes:
        return self.encoder.encode(self.escaper.escape(text))

    def decode(self, pieces: list[list[int]]) -> list[str]:
        """The pieces as they stand in the transcript, escaped."""
        return self._decode(pieces)


@functools.cache
def chat_codec(tokenizer_file: str, template: ChatTemplate) -> ChatCodec:
    return ChatCodec(tokenizer_file, template)


def _text(name: str) -> F.Column:
    return F.coalesce(F.col(name), F.lit(""))


def format_chats(turns: DataFrame, tokenizer_file: str, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Conversations as token ids: conv_id, part, input_ids, loss_mask (1 where an id is learnt).

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    Turns are ordered by turn, null first, equal ones by a hash of role and
    text; a null role or text is empty and a repeated row is one more turn.
    A conversation is one row, part 0; one beyond ``ROW_IDS`` ids goes on in
    further parts, which begin with a turn.

    Turns are encoded where they are read.  The ids then meet sorted by
    conversation and are assembled as a stream, so no task holds more than a
    part, however long a conversation is.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = chat_codec(tokenizer_file, template)
        for rows in batches:
            roles = [codec.encode(r) for r in rows["role"].to_pylist()]
            texts = [codec.encode(t) for t in rows["text"].to_pylist()]
            learnt = pa.array([r in template.learnt_roles for r in rows["role"].to_pylist()])
            yield pa.record_batch(
                [rows["conv_id"], rows["turn"], rows["tie"], pa.array(roles, pa.binary()), pa.array(texts, pa.binary()), learnt],
                ["conv_id", "turn", "tie", "role", "text", "learnt"],
            )

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = chat_codec(tokenizer_file, template).first_mark
        marks = [np.array([start + i], "<u4").tobytes() for i in range(3)]
        now, part, size = None, 0, 0
        pieces: list[bytes] = []
        learnt: list[int] = []
        begins: list[tuple] = []  # (conv_id, part, first piece) of the rows not yet written

        def written() -> pa.RecordBatch:
            lengths = np.array([len(p) for p in pieces], np.int64) // 4
            ids = np.frombuffer(b"".join(pieces), "<u4").astype(np.int32)
            # +1 where a learnt piece begins and -1 where it ends add up to the mask.
            ends = np.cumsum(lengths)
            steps = np.zeros(len(ids) + 1, np.int8)
            np.add.at(steps, (ends - lengths)[learnt], 1)
            np.add.at(steps, ends[learnt], -1)
            mask = np.cumsum(steps[:-1], dtype=np.int8)
            offsets = np.concatenate([[0], ends])[[b[2] for b in begins] + [len(pieces)]].astype(np.int32)
            return pa.record_batch(
                [pa.array([b[0] for b in begins], pa.int64()), pa.array([b[1] for b in begins], pa.int32()),
                 pa.ListArray.from_arrays(offsets, ids), pa.ListArray.from_arrays(offsets, mask)],
                ["conv_id", "part", "input_ids", "loss_mask"],
            )

        for rows in batches:
            for conv_id, role, text, learn in zip(*[rows[c].to_pylist() for c in ("conv_id", "role", "text", "learnt")]):
                same = bool(begins) and conv_id == now
                if size >= ROW_IDS:
                    yield written()
                    pieces, learnt, begins, size = [], [], [], 0
                if not begins or not same:
                    part = part + 1 if same else 0
                    begins.append((conv_id, part, len(pieces)))
                    now = conv_id
                if learn:
                    learnt += [len(pieces) + 3] + [len(pieces) + 4] * template.learn_end
                pieces += [marks[0], role, marks[1], text, marks[2]]
                size += 3 + (len(role) + len(text)) // 4
        if begins:
            yield written()

    said = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", turn_hash().alias("tie"), _text("role").alias("role"), _text("text").alias("text"))
    turn_type = turns.schema["turn"].dataType.simpleString()
    encoded = said.mapInArrow(encode, f"conv_id long, turn {turn_type}, tie binary, role binary, text binary, learnt boolean")
    placed = encoded.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "tie")
    return placed.select("conv_id", "role", "text", "learnt").mapInArrow(assemble, "conv_id long, part int, input_ids array<int>, loss_mask array<tinyint>")


def read_chats(formatted: DataFrame, tokenizer_file: str, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """The turns in formatted conversations: conv_id, part, pos, role, text, learnt_text, n_chars.

    pos counts a part's turns from 0, learnt_text is the text under the loss
    mask, and n_chars is the length of the turn as formatted.
    """
    mark_chars = sum(map(len, template.marks))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = chat_codec(tokenizer_file, template)
        unescape = codec.escaper.unescape
        for rows in (few for batch in batches for few in _few_ids(batch)):
            ids = rows["input_ids"].flatten().to_numpy()
            mask = rows["loss_mask"].flatten().to_numpy(zero_copy_only=False) > 0
            marks = np.flatnonzero(ids >= codec.first_mark)
            kinds = ids[marks] - codec.first_mark
            start, separator, end = (marks[kinds == k] for k in range(3))
            if not len(start):
                continue
            under = np.concatenate([[0], np.cumsum(mask & (ids < codec.first_mark))])
            raw = ids.tolist()
            roles = codec.decode([raw[a + 1 : b] for a, b in zip(start.tolist(), separator.tolist())])
            texts = codec.decode([raw[a + 1 : b] for a, b in zip(separator.tolist(), end.tolist())])
            n_learnt = under[end] - under[separator]
            learnt = [t if n == b - a - 1 else codec.decode([[i for i, m in zip(raw[a + 1 : b], mask[a + 1 : b]) if m]])[0] if n else ""
                      for t, n, a, b in zip(texts, n_learnt.tolist(), separator.tolist(), end.tolist())]
            ends = np.cumsum(rows["input_ids"].value_lengths().to_numpy())
            row = np.searchsorted(ends, start, side="right")
            count = np.bincount(row, minlength=rows.num_rows)
            yield pa.record_batch(
                [rows["conv_id"].take(pa.array(row)), rows["part"].take(pa.array(row)), pa.array(ragged(np.zeros(len(count), np.int64), count), pa.int32()),
                 pa.array([unescape(r) for r in roles]), pa.array([unescape(t) for t in texts]), pa.array([unescape(t) for t in learnt]),
                 pa.array([mark_chars + len(r) + len(t) for r, t in zip(roles, texts)], pa.int64())],
                ["conv_id", "part", "pos", "role", "text", "learnt_text", "n_chars"],
            )

    columns = formatted.select("conv_id", "part", "input_ids", "loss_mask")
    return columns.mapInArrow(read, "conv_id long, part int, pos int, role string, text string, learnt_text string, n_chars long")


def _few_ids(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows in slices of about ``READ_IDS`` ids."""
    slices = np.cumsum(rows["input_ids"].value_lengths().to_numpy()) // READ_IDS
    cuts = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), rows.num_rows]
    return (rows.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))
