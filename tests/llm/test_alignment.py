"""Token alignment: against the tokenizers' own whole-text answers, and the laws of fragments."""

from __future__ import annotations

import os
import random
from collections import Counter
from functools import reduce

import pytest
import sentencepiece
from tokenizers import Tokenizer, decoders

from headway.llm.alignment import Fragment, aligned, byte_ranges, join_fragments, link_counts, tokenizer_pair

FOLDER = os.environ["TOKENIZER_DIR"]
JSON = open(os.path.join(FOLDER, "byte_bpe_50k.json"), "rb").read()
MODEL = open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb").read()
A, B = Tokenizer.from_buffer(JSON), sentencepiece.SentencePieceProcessor(model_proto=MODEL)
A.encode_special_tokens = True
PIECES = ["the ", "than ", " onthly", "naïve ", "'s ", "漢字", "12 ", "3.5", "#", "<s>", "<|endoftext|>", "\n", "  ", "é", "👍 ", "aaaa", "\t", "(x)", "<0x41> "]


def plain_alignment(text: str | None) -> tuple[str, list[tuple[int, int]]]:
    """Groups and links by walking over both token lists of a whole text."""
    if not text:
        return "", []
    a = A.encode(" " + text, add_special_tokens=False)
    table = {chr(b): b for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    table |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if chr(b) not in table)}
    a_bytes = [bytes(table[c] for c in token) for token in a.tokens]
    assert decoders.ByteLevel().decode(a.tokens) == " " + text
    b = B.encode(text)
    b_bytes = [bytes([int(p[3:-1], 16)]) if B.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, B.encode(text, out_type=str))]
    if b"".join(b_bytes) != b"".join(a_bytes):
        return "", []
    ends_a, ends_b, at = {}, {}, 0
    for i, token in zip(a.ids, a_bytes):
        at += len(token)
        ends_a[at] = i
    at = 0
    for i, token in zip(b, b_bytes):
        at += len(token)
        ends_b[at] = i
    groups, links, low = [], [], 0
    for end in sorted(ends_a.keys() & ends_b.keys()):
        sides = (",".join(str(i) for e, i in ends.items() if low < e <= end) for ends in (ends_a, ends_b))
        groups.append("|".join(sides))
        links.append((ends_a[end], ends_b[end]))
        low = end
    return ";".join(groups), links


def texts(count: int, seed: int = 3) -> list[str | None]:
    rng = random.Random(seed)
    found = ["".join(rng.choices(PIECES, k=rng.randint(1, 90))) for _ in range(count)]
    return [None, "", " ", "  ", "▁ no way back", " x ", "漢字" * 300, "a b " * 400, "\n" * 500, *found]


@pytest.mark.parametrize("length", [7, 40, 61, 200])
def test_ranges_give_the_fragment_of_the_whole_text(length):
    pair = tokenizer_pair(JSON, MODEL)
    for text in texts(60, length):
        if not text or "▁" in text:
            continue
        pieces = list(byte_ranges(f" {text}", length))
        assert sum(take for _, _, take in pieces) == len(f" {text}".encode())
        parts = [pair.fragment(*piece) for piece in pieces]
        forward, half = reduce(join_fragments, parts, Fragment()), len(parts) // 2
        tree = join_fragments(reduce(join_fragments, parts[:half], Fragment()), reduce(join_fragments, parts[half:], Fragment()))
        groups, links = plain_alignment(text)
        for found in (forward, tree):
            assert (found.groups(), found.n_groups, found.tail_a + found.tail_b) == (groups, len(links), "")
            assert dict(zip(found.pairs.tolist(), found.times.tolist())) == Counter(a << 32 | b for a, b in links)


def test_some_ranges_cut_through_groups():
    pair = tokenizer_pair(JSON, MODEL)
    parts = [pair.fragment(*piece) for length in range(40, 90) for piece in byte_ranges(" " + "tionerthwhtion " * 40, length)]
    assert any(part.tail_a or part.tail_b for part in parts)


def test_long_white_space():
    found = tokenizer_pair(JSON, MODEL).fragment(" a" + " " * 1_200_000 + "b")
    assert found.exact and found.n_groups


@pytest.mark.parametrize("range_bytes", [60, 65_536])
def test_documents(spark, range_bytes):
    rows = list(enumerate(texts(40))) + [(5, "a row with a repeated id"), (None, "a row without an id")]
    docs = spark.createDataFrame([(*row, 1, 2) for row in rows], "doc_id long, text string, row int, part int").repartition(3)
    found = aligned(docs, JSON, MODEL, range_bytes)
    want = {i: plain_alignment(text) for i, text in enumerate(text for _, text in rows)}
    got = sorted((str(r.doc_id), r.groups, r.n_groups) for r in found.collect())
    assert got == sorted((str(rows[i][0]), groups, len(links)) for i, (groups, links) in want.items())
    counts = Counter(link for _, links in want.values() for link in links)
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    assert {(r.pair >> 32, r.pair & 0xFFFFFFFF): (r.n, r.best) for r in link_counts(found).collect()} == {
        pair: (n, n == most[pair[1]]) for pair, n in counts.items()
    }
    assert aligned(docs.limit(0), JSON, MODEL).count() == 0
