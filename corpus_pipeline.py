"""Cleaning of a document corpus for language-model training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is written
and read again as the next stage's ``docs``.  All stages but the last return the
columns of ``docs``; the last one returns the packed sequences.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession

from headway.llm import decontaminate, language, near_dedup, packing, toxicity
from headway.llm.folds import in_training
from headway.session import new_run_dir, read_table

#: Shingle overlap from which two documents teach a model the same text.
SAME_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not read as toxic, by a network fitted on the labelled ones."""
    return toxicity.without_toxic(docs, toxicity.fitted_on(docs, read_table(spark, data_dir, "labels")))


def drop_unknown_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a recognisable language; those without letters go."""
    return language.in_known_language(docs, language.fit_prototypes(docs.where(in_training())))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; rows that share an id count as one document."""
    copies = near_dedup.near_duplicates(docs, SAME_PERCENT).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark questions."""
    found = decontaminate.contaminated(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents packed into training sequences."""
    return packing.packed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each stage's rows are stored in the shared folder."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
