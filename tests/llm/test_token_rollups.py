"""Token rollups against a recount of the final state."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from headway.llm.token_rollups import commit_batch, encoder, token_deltas, token_totals

RANKS = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb").read()
SCHEMA = "kind string, source string, lang string, text string, old_text string, tokens int"


def test_totals_follow_changes(spark, tmp_path):
    docs = {i: (f"s{i % 3}", None if i % 4 == 0 else "en", f"made up text {i} " * (i % 7)) for i in range(60)}
    docs[60] = ("s0", "en", None)
    batches = {"a": [("insert", *d, None, 0) for d in docs.values()], "b": []}
    for i in range(0, 60, 5):
        source, lang, text = docs.pop(i)
        batches["b"].append(("delete", source, lang, None, text, 0))
    for i in range(1, 60, 5):
        source, lang, text = docs[i]
        docs[i] = (source, lang, "revised é")
        batches["b"].append(("revise", source, lang, "revised é", text, 0))
    store = str(tmp_path / "rollups")
    for name in ["a", "b", "a", "b"]:
        commit_batch(spark, store, name, token_deltas(spark.createDataFrame(batches[name], SCHEMA), "bpe", RANKS))
    want = defaultdict(lambda: [0, 0])
    for source, lang, text in docs.values():
        want[source, lang][0] += 1
        want[source, lang][1] += len(encoder("bpe", RANKS).encode_ordinary(text or ""))
    got = {(r.source, r.lang): [r.documents, r.tokens] for r in token_totals(spark, store, ["a", "b"]).collect()}
    assert got == dict(want)
    assert token_totals(spark, store, ["none"]).count() == 0


def test_unknown_kind_is_an_error(spark):
    with pytest.raises(Exception, match="unknown kinds"):
        token_deltas(spark.createDataFrame([("move", "a", "b", "c", "d", 0)], SCHEMA), "bpe", RANKS).collect()
