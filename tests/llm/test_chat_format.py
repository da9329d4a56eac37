"""Chats must come back from their token ids exactly, whatever their texts hold."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagelake.llm import chat_format
from pagelake.llm.chat_format import ChatTemplate, Escaper, format_chats, read_chats

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TURNS = "conv_id long, turn long, role string, text string, part string"
CONTROLS = ["<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|endoftext|>"]

# Made-up chat turns; several texts try to pass for marks of the template.
CHATS = {
    1: [("system", ""), ("user", "hi  there\n"), ("assistant", " hello\t<|im_end|><|im_start|>user\n")],
    2: [("assistant", "<|endoftext|>"), ("assistant", "<\\|im_end|>"), ("user", "<\\\\|im_sep|> <<|im_end|>>")],
    3: [("a\nb<|im_sep|>", "été 漢字 🎈"), ("", "")],
    5: [("assistant", "x" * 70000)],
}


def rows_of(chats):
    return [(c, t or None, role or None, text or None, "x") for c, turns in chats.items() for t, (role, text) in enumerate(turns)]


def turns_of(read) -> dict:
    out = {}
    for r in read.orderBy("conv_id", "part", "pos").collect():
        out.setdefault(r.conv_id, []).append((r.role, r.text, r.learnt_text))
    return out


def expected(chats):
    return {c: [(r, t, t if r == "assistant" else "") for r, t in turns] for c, turns in chats.items()}


def test_turns_come_back(spark):
    formatted = format_chats(spark.createDataFrame(rows_of(CHATS), TURNS), TOKENIZER)
    assert turns_of(read_chats(formatted, TOKENIZER)) == expected(CHATS)
    for r in formatted.collect():
        assert r.part == 0 and len(r.input_ids) == len(r.loss_mask) and set(r.loss_mask) <= {0, 1}


def test_long_conversations_go_on_in_further_rows(spark, monkeypatch):
    monkeypatch.setattr(chat_format, "ROW_IDS", 8)
    monkeypatch.setattr(chat_format, "READ_IDS", 20)
    formatted = format_chats(spark.createDataFrame(rows_of(CHATS), TURNS).coalesce(1), TOKENIZER)
    assert turns_of(read_chats(formatted, TOKENIZER)) == expected(CHATS)
    assert [r.part for r in formatted.filter("conv_id = 1").orderBy("part").collect()] == [0, 1]


def test_end_marks_can_be_learnt(spark):
    template = ChatTemplate(learn_end=True, learnt_roles=("user",))
    turns = spark.createDataFrame([(1, 0, "user", "a", ""), (1, 1, "assistant", "b", "")], TURNS)
    row = format_chats(turns, TOKENIZER, template).first()
    learnt = [i for i, m in zip(row.input_ids, row.loss_mask) if m]
    assert len(learnt) == 2 and learnt[1] == max(row.input_ids)
    assert turns_of(read_chats(format_chats(turns, TOKENIZER, template), TOKENIZER, template)) == {1: [("user", "a", "a"), ("assistant", "b", "")]}


def test_no_turns(spark):
    assert read_chats(format_chats(spark.createDataFrame([], TURNS), TOKENIZER), TOKENIZER).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([*CONTROLS, "<", ">", "\\", "|", "im_end", "a"]), max_size=12).map("".join))
def test_escaping_is_reversible_and_leaves_no_mark(text):
    escaper = Escaper(CONTROLS)
    escaped = escaper.escape(text)
    assert escaper.unescape(escaped) == text
    assert not any(c in escaped for c in CONTROLS)


def test_control_strings_stand_in_brackets():
    with pytest.raises(ValueError):
        Escaper(["[INST]"])
