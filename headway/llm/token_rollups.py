"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch of changes inserts, deletes and revises documents.  It is reduced to one signed
delta for each source, language and tokenizer version, and stored under the batch's id.
Totals are the sum of all stored deltas, so corpus-wide recounts are never needed, and a
batch that arrives again changes nothing.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.words import text_bytes
from headway.session import path_exists

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS = ["source", "lang", "tokenizer"]
_ENCODERS: dict[str, tiktoken.Encoding] = {}


def encoder(name: str, ranks_file: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content, built once in each process."""
    if name not in _ENCODERS:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines()) if token}
        _ENCODERS[name] = tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _ENCODERS[name]


def token_deltas(changes: DataFrame, name: str, ranks_file: bytes) -> DataFrame:
    """``source, lang, tokenizer, documents, tokens``: the signed sum of a batch's changes.

    ``changes(kind, source, lang, text, old_text)`` has ``kind`` insert (adds ``text``),
    delete (takes ``old_text`` away) or revise (does both).  A null text counts as an
    empty document, a null source or language as a group of its own.  Rows of another
    kind raise an error.  Repeated rows count each time.  Other columns are ignored.
    """
    sign = {"insert": (1, 0), "delete": (0, 1), "revise": (1, 1)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(name, ranks_file).encode_ordinary
        for batch in batches:
            kinds = batch.column("kind").to_pylist()
            unknown = set(kinds) - set(sign)
            if unknown:
                raise ValueError(f"unknown kinds of change: {unknown}")
            sums = []
            for column in ("text", "old_text"):
                data, at = text_bytes(batch, column)
                sums.append([len(tokens(data[a:b].tobytes().decode("utf-8", "replace"))) if b > a else 0 for a, b in zip(at[:-1], at[1:])])
            documents = [sign[k][0] - sign[k][1] for k in kinds]
            total = [sign[k][0] * new - sign[k][1] * old for k, new, old in zip(kinds, *sums)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("source"), batch.column("lang"), pa.array(documents, type=pa.int64()), pa.array(total, type=pa.int64())],
                names=["source", "lang", "documents", "tokens"],
            )

    narrow = changes.select(*(F.col(c).cast("string") for c in ("kind", "source", "lang", "text", "old_text")))
    counted = narrow.mapInArrow(count, "source string, lang string, documents long, tokens long")
    return counted.withColumn("tokenizer", F.lit(name)).groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def commit_batch(spark: SparkSession, store: str, batch_id: str, deltas: DataFrame) -> bool:
    """Store a batch's deltas once; False if the batch was committed before.

    A batch counts once its folder has the writer's success mark, so a crashed commit
    leaves nothing behind in the totals and is simply run again.
    """
    folder = f"{store}/batch={batch_id}"
    if path_exists(spark, f"{folder}/_SUCCESS"):
        return False
    deltas.coalesce(1).write.mode("overwrite").parquet(folder)
    return True


def token_totals(spark: SparkSession, store: str, batch_ids: list[str]) -> DataFrame:
    """Current totals over the committed batches named; groups without documents are left out."""
    folders = [f"{store}/batch={b}" for b in dict.fromkeys(batch_ids) if path_exists(spark, f"{store}/batch={b}/_SUCCESS")]
    schema = "source string, lang string, tokenizer string, documents long, tokens long"
    stored = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    return stored.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0 OR tokens <> 0")
