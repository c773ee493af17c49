"""Licences named or quoted in texts, found by ordered signature rules.

Hundreds of patterns (``license_rules.txt``) are each tried only where one of their keywords
stands.  Detections overlap: "GPL 3.0 or later" holds "GPL 3.0".  A detection gives way to
another one that covers all its words and has a higher level, or the same level and more
words, or the same words and an earlier rule.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.session import read_table

#: The levels of rules: a name, a name with its version or address, wording of a licence.
LEVELS = 3
#: No pattern reaches over more words than this.
LONGEST_MATCH = 32
#: Words searched at a time, so that a long text costs as much as its parts.
BLOCK_WORDS = 256
#: Everything in ASCII that is not a letter or digit stands between words.
GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Labels whose every place counts, whatever covers it.
_MATCHES = "array<struct<first_word: int, n_words: int, rule: int, label: string, level: int, covered: boolean>>"
BASE_RULES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


@dataclass(frozen=True)
class Rule:
    label: str
    level: int
    keywords: tuple[str, ...]
    pattern: str


@lru_cache(maxsize=1)
def standard_rules() -> tuple[Rule, ...]:
    """The rules of ``license_rules.txt`` in their order."""
    lines = Path(__file__).with_name("license_rules.txt").read_text("utf-8").splitlines()
    fields = (line.split(" ; ") for line in lines if line and not line.startswith("#"))
    return tuple(Rule(label, int(level), tuple(keywords.split(",")), pattern) for label, level, keywords, pattern in fields)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, GAPS), "")


def _matches(words: str, rules: tuple[Rule, ...]) -> str:
    """SQL for the detections among the lower-cased ``words``, block by block.

    Each word is written with its number before it, so that a match tells where it begins.
    """
    table = ", ".join(
        f"struct({i} AS rule, '{rule.label}' AS label, {rule.level} AS level, array({', '.join(map(repr, rule.keywords))}) AS keywords, "
        # A match may begin at every word: the search steps on without using any up.
        rf"r'(?<!\S)(?=([0-9]+:{rule.pattern.replace(' ', ' [0-9]+:')})(?!\S))' AS pattern)"
        for i, rule in enumerate(rules)
    )
    first = f"greatest(start - {LONGEST_MATCH}, 0)"
    block = f"slice({words}, {first} + 1, start + {BLOCK_WORDS + LONGEST_MATCH} - {first})"
    keywords = ", ".join(sorted({repr(word) for rule in rules for word in rule.keywords}))
    # SQL has no local names: a transform of an array of one element gives its value a name.
    found = f"""
        transform(transform(array({block}), words -> named_struct(
            'text', array_join(transform(words, (word, i) -> concat({first} + i, ':', word)), ' '),
            'keywords', array_intersect(words, array({keywords})))),
          block -> flatten(transform(filter(array({table}), r -> arrays_overlap(r.keywords, block.keywords)),
            r -> transform(regexp_extract_all(block.text, r.pattern, 1), m -> named_struct(
              'first_word', cast(substring_index(m, ':', 1) AS int),
              'n_words', length(m) - length(replace(m, ' ', '')) + 1,
              'rule', r.rule, 'label', r.label, 'level', r.level)))))[0]"""
    covers = """
        o.first_word <= m.first_word AND o.first_word + o.n_words >= m.first_word + m.n_words
        AND (o.level > m.level OR o.level = m.level AND (o.n_words > m.n_words OR o.n_words = m.n_words AND o.rule < m.rule))"""
    return f"""
        flatten(transform(sequence(0, size({words}) - 1, {BLOCK_WORDS}), start ->
          transform(array({found}), all -> transform(
            filter(all, m -> m.first_word >= start AND m.first_word < start + {BLOCK_WORDS}),
            m -> named_struct('first_word', m.first_word, 'n_words', m.n_words, 'rule', m.rule, 'label', m.label, 'level', m.level,
              'covered', exists(all, o -> {covers}))))[0]))"""


def license_matches(docs: DataFrame, rules: tuple[Rule, ...] | None = None) -> DataFrame:
    """``doc_id, n_words, matches`` for every row of ``docs(doc_id, text)``.

    Each match has its first word (from 0), its number of words, its rule's number, label and
    level, and whether another match covers it; use those that are not ``covered``.  A null or
    empty text has no words and an empty list.  Rows with equal ids stay apart, other columns
    are ignored.
    """
    rules = rules or standard_rules()
    keywords = F.array(*(F.lit(word) for word in sorted({word for rule in rules for word in rule.keywords})))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # lower() is quick and may only find too many keywords: of other letters it turns a few into a-z.
    read = docs.select("doc_id", text.alias("text"), _words(F.lower(text)).alias("words"))
    gated = read.select("doc_id", F.size("words").alias("n_words"), F.when(F.arrays_overlap("words", keywords), F.col("text")).alias("text"))
    exact = F.when(F.col("text").isNotNull(), _words(F.translate("text", string.ascii_uppercase, string.ascii_lowercase)))
    found = F.expr(f"CASE WHEN size(words) > 0 THEN {_matches('words', rules)} END")
    return gated.select("doc_id", "n_words", exact.alias("words")).select("doc_id", "n_words", F.coalesce(found, F.expr(f"cast(array() AS {_MATCHES})")).alias("matches"))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences and rights notices in each text of ``documents``.

    The ``base`` columns tell of the three plain phrases, wherever they stand; ``labels`` adds
    those of all other rules.  ``score`` is the highest level found, as a share of all levels.
    """
    plain = F.array(*(F.lit(i) for i, rule in enumerate(standard_rules()) if BASE_RULES.get(rule.pattern) == rule.label))
    found = license_matches(read_table(spark, data_dir, "documents"))
    found = found.withColumn("base", F.filter("matches", lambda m: F.array_contains(plain, m["rule"])))
    found = found.withColumn("kept", F.filter("matches", lambda m: ~m["covered"]))

    def listed(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", F.col("n_words").cast("long"), F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").cast("long").alias("first_word"), F.array_max("base.first_word").cast("long").alias("last_word"),
        listed(F.col("base.label")).alias("base_labels"), listed(F.concat("base.label", "kept.label")).alias("labels"),
        (F.coalesce(F.array_max("kept.level"), F.lit(0)) / LEVELS).alias("score"),
    )
