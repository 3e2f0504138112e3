"""Layouts of conversations, and exact round trips through the training format.

All conversations here are made up for the tests; some hold control strings on purpose."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from featurekiln.llm import chat

PIECES = ["<|turn|>", "<|end|>", "\n", "\\", "<", "[", "INST]", "[/INST]", "</s>", "<s>", "<<SYS>>", "assistant", "|", "é", "%0A", " ", "<|im_end|>"]
said = st.lists(st.sampled_from(PIECES), max_size=12).map("".join)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "", "a\nb", "<|end|>", "%"]), said), max_size=5))
def test_round_trip(turns):
    text, spans = chat.formatted(turns)
    assert chat.read_back(text) == turns
    assert [chat.unescaped(text[a:b]) for a, b in spans] == [t for role, t in turns if role == "assistant"]
    assert text.count("<|turn|>") == text.count("<|end|>") == len(turns)
    assert "</s>" not in text and "[/INST]" not in text


RECORDS = [
    ({"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yes"}]}, [("user", "hi"), ("assistant", "yes")]),
    ({"id": 3, "conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": None}]}, [("user", "hi"), ("assistant", "")]),
    ({"instruction": "add", "input": "1 2", "output": 3}, [("user", "add\n\n1 2"), ("assistant", "3")]),
    ({"instruction": "add", "input": None, "output": "3"}, [("user", "add"), ("assistant", "3")]),
    ({"system": "short", "prompt": "p", "completion": "c"}, [("system", "short"), ("user", "p"), ("assistant", "c")]),
    ({"question": "q", "answer": "a", "score": {"of": [1, 2]}}, [("user", "q"), ("assistant", "a")]),
    ({"text": "no conversation"}, None),
    ([1], None),
]


def test_layouts_are_told_apart_by_their_fields(spark):
    rows = [(i, json.dumps(record)) for i, (record, _) in enumerate(RECORDS)] + [(100, None), (101, "{broken"), (102, "")]
    made = chat.format_turns(chat.canonical_turns(spark.createDataFrame(rows, "id long, record string")))
    got = {r["id"]: r for r in made.collect()}
    for i, (_, turns) in enumerate(RECORDS):
        assert (got[i]["turns"] and [tuple(t) for t in got[i]["turns"]]) == turns
        assert (got[i]["formatted"] and chat.read_back(got[i]["formatted"])) == turns
    assert all(got[i]["turns"] is None and got[i]["loss_spans"] is None for i in (100, 101, 102))


def test_rows_of_turns(spark):
    from featurekiln.llm import queries

    rows = [(1, 1, "assistant", "b" * 30_000), (1, 0, "user", None), (1, 1, None, "x"), (2, None, "assistant", "late"), (2, 0, "assistant", "r"), (2, 0, "assistant", "r")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    made = chat.canonical_turns(chat.records_of_rows(table)).orderBy("conv_id").collect()
    assert [tuple(t) for t in made[0]["turns"]] == [("user", ""), ("", "x"), ("assistant", "b" * 30_000)]
    assert [t["text"] for t in made[1]["turns"]] == ["late", "r", "r"]
    digests = queries.chat_digests(table).orderBy("conv_id").collect()
    assert [(r["n_turns"], r["loss_chars"]) for r in digests] == [(3, 30_000), (3, 6)]
    assert queries.chat_digests(table.where("false")).count() == 0
