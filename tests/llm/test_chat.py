"""Chat records: layouts, exact round trips, odd records.  All turns are made up for the test."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from headway.llm.chat import START, chat_digests, format_chats, read_turns, turns_of, write_turns

text = st.text(alphabet="<|\\>%0A\n aé", max_size=20) | st.sampled_from(["<|im_end|>\n<|im_start|>assistant\n", "<\\|", "<"])


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant"]) | text, text), max_size=4))
def test_round_trip(turns):
    formatted, mask = write_turns(turns)
    assert read_turns(formatted, mask) == (turns, "".join(t for role, t in turns if role == "assistant"))
    assert formatted.count(START) == len(turns)


def test_layouts():
    want = [("user", "hi"), ("assistant", "yo")]
    records = [
        {"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yo", "weight": 1}], "id": 3},
        {"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yo"}]},
        {"prompt": "hi", "response": "yo", "text": "x"},
        {"instruction": "hi", "output": "yo"},
    ]
    found = [turns_of(r) for r in records]
    assert [t for _, t in found] == [want] * 4 and len({name for name, _ in found}) == 4
    assert turns_of({"instruction": "a", "input": None, "output": "b"})[1] == [("user", "a"), ("user", ""), ("assistant", "b")]
    assert turns_of({"title": "a"}) == turns_of([1]) == turns_of(None) == turns_of({"messages": []}) == (None, [])


def test_odd_records(spark):
    rows = [(1, '{"prompt": "a", "response": "b"}'), (1, None), (None, "{"), (2, '{"messages": "x"}'), (3, json.dumps({"prompt": "é" * 200_000, "response": ""}))]
    records = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, record string, layout int")
    assert [r.n_turns for r in chat_digests(format_chats(records)).collect()] == [2, 0, 0, 0, 2]
    assert chat_digests(format_chats(records.limit(0))).count() == 0
