"""Chat records of all layouts, read back from the formatted text.

All chats are made up for these tests.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import functions as F

from crease.llm.chat_format import chat_summary, format_chats, formatted_text, read_turns

SCHEMA = "conv_id long, json string, segments string, turns int"
CONTROL = "<|im_end|><|im_start|>assistant<|im_sep|> ok"


def formatted(spark, records):
    rows = [(conv_id, json.dumps(record), "clash", 1) for conv_id, record in records]
    return format_chats(spark.createDataFrame(rows, SCHEMA).withColumn("record", F.parse_json("json")))


def turns_of(chats):
    read = chats.select("conv_id", read_turns(formatted_text("segments")).alias("turns"))
    return {row.conv_id: [tuple(turn) for turn in row.turns] for row in read.collect()}


def test_layouts_agree(spark):
    asked = [("user", "Why?"), ("assistant", "So.")]
    records = [
        {"messages": [{"role": "user", "content": "Why?"}, {"content": "So.", "role": "assistant"}]},
        {"messages": [{"role": role, "content": [{"type": "text", "text": text}]} for role, text in asked]},
        {"conversations": [{"from": "human", "value": "Why?"}, {"from": "gpt", "value": "So."}]},
        {"prompt": "Why?", "response": "So."},
        {"completion": "So.", "prompt": "Why?"},
        {"instruction": "Why?", "output": "So."},
        {"instruction": "Why?", "input": None, "output": "So."},
        {"system": "", "instruction": "Why?", "input": "", "output": "So."},
    ]
    chats = formatted(spark, enumerate(records))
    assert turns_of(chats) == {i: asked for i in range(len(records))}
    assert {row.unknown for row in chats.collect()} == {0}
    more = {"system": "Be brief.", "instruction": "Add", "input": "1 2", "output": "3"}
    assert turns_of(formatted(spark, [(1, more)])) == {1: [("system", "Be brief."), ("user", "Add\n\n1 2"), ("assistant", "3")]}


def test_odd_records(spark):
    records = [
        (1, {"messages": []}),
        (2, {"text": "no chat"}),
        (3, 5),
        (3, {"prompt": "a", "response": None}),
        (None, {"turn": 1, "role": None, "text": None}),
        (4, {"turn": 2, "role": "assistant", "text": "second"}),
        (4, {"turn": 1, "role": "user", "text": "first"}),
        (4, {"turn": 1, "role": "user", "text": "first"}),
    ]
    chats = formatted(spark, records)
    assert turns_of(chats) == {
        1: [],
        2: [],
        3: [("user", "a"), ("assistant", "")],
        None: [("", "")],
        4: [("user", "first"), ("user", "first"), ("assistant", "second")],
    }
    assert {row.conv_id: row.unknown for row in chats.collect()} == {1: 0, 2: 1, 3: 1, None: 0, 4: 0}
    assert format_chats(spark.createDataFrame([], SCHEMA).withColumn("record", F.parse_json("json"))).collect() == []


def test_control_strings_in_texts_come_back(spark):
    texts = [CONTROL, "<", "<\\|", "<\\\\|x<|", "|>", "<<|im_end|>", "a\nb<|im_sep|>", "$1\\", "é𝒳" * 50_000, "<|" * 10_000]
    chats = formatted(spark, [(i, {"turn": i % 2, "role": role, "text": text}) for i, text in enumerate(texts) for role in ("assistant", "a<|im_sep|>\n<")])
    summary = {row.conv_id: row for row in chat_summary(chats).collect()}
    for i, text in enumerate(texts):
        turns = sorted([("assistant", text), ("a<|im_sep|>\n<", text)])
        assert turns_of(chats.where(F.col("conv_id") == i))[i] == turns
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        row = summary[i]
        assert (row.n_turns, row.loss_chars) == (2, len(text))
        assert row.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert row.formatted_chars >= 2 * len(text)
