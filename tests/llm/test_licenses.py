"""Licence scans: against a search of each pattern at every word, and hand-made notices."""

from __future__ import annotations

import random
import re
from re import _parser

from headway.llm.licenses import LEVELS, LONGEST_MATCH, license_matches, licensed_documents, standard_rules


def plain_matches(text: str | None) -> tuple[int, list[tuple]]:
    """Every rule at every word, then every match against every other one."""
    lowered = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = []
    for first in range(len(words)):
        rest = " ".join(words[first : first + 60])
        for i, rule in enumerate(standard_rules()):
            match = re.match(rf"(?:{rule.pattern})(?!\S)", rest)
            if match:
                found.append((first, match[0].count(" ") + 1, i, rule.label, rule.level))

    def covered(m: tuple) -> bool:
        return any(
            o[0] <= m[0] and sum(o[:2]) >= sum(m[:2]) and (o[4] > m[4] or o[4] == m[4] and (o[1] > m[1] or o[1] == m[1] and o[2] < m[2]))
            for o in found
        )

    return len(words), sorted((*m, covered(m)) for m in found)


def test_every_rule_at_every_word(spark):
    rng = random.Random(4)
    # Made-up texts from pieces of patterns, so that many rules match or nearly do.
    pieces = [re.sub(r"\(\?:|[()?\\]|S\+|\|.*", "", rule.pattern).replace("[cs]", rng.choice("cs")) for rule in standard_rules()]
    rows = [" ".join(rng.choices([*pieces, "filler", "MIT", "licence", "é", "2.0"], k=rng.randint(1, 40))) for _ in range(60)]
    rows += [None, "", "...", "all rights reserved. " * 300, "word " * 250 + "GNU General-Public License version 2 " * 9, "Kelvin \u212acc by", "CC\u00a0BY cc/by"]
    docs = spark.createDataFrame([(i // 2, text, "x", 1) for i, text in enumerate(rows)], "doc_id long, text string, matches string, rule int")
    got = sorted((str(r.doc_id), r.n_words, sorted(tuple(m) for m in r.matches)) for r in license_matches(docs).collect())
    assert got == sorted((str(i // 2), *plain_matches(text)) for i, text in enumerate(rows))
    assert license_matches(docs.limit(0)).count() == 0


def test_rules():
    for rule in standard_rules():
        assert rule.level in range(1, LEVELS + 1) and re.fullmatch(r"[a-z0-9.-]+", rule.label)
        gaps = re.sub(r"(\{0,\d\})|\\S\+|\[[^]]*\](?:\{\d\})?|[a-z0-9]\??", r"\1", rule.pattern)
        assert _parser.parse(gaps).getwidth()[1] < LONGEST_MATCH, rule
    assert len(standard_rules()) > 200


def test_notices(spark, tmp_path):
    rows = {
        1: ("Licensed under the Apache License, Version 2.0 (the 'License')", 0, "", "apache-2.0", 1.0),
        2: ("Code: GPL-3.0 or later; text: CC-BY-SA 4.0. All rights reserved", 2, "cc-by,reserved", "cc-by,cc-by-sa-4.0,gpl-3.0-or-later,reserved", 2 / 3),
        3: ("the general public, license in hand; a general public license", 2, "gpl", "gpl", 1 / 3),
        4: ("mit Lizenz", 0, "", "", 0.0),
        5: (None, 0, "", "", 0.0),
    }
    spark.createDataFrame([(i, row[0]) for i, row in rows.items()], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in licensed_documents(spark, str(tmp_path)).collect()}
    for i, (_, n_base, base, labels, score) in rows.items():
        assert (found[i].n_base, found[i].base_labels, found[i].labels, found[i].score) == (n_base, base, labels, score)
    assert (found[2].first_word, found[2].last_word, found[4].first_word) == (7, 12, None)
