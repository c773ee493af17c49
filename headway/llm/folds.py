"""The split of documents into those that models learn from and those held out."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_training(doc_id: str = "doc_id") -> Column:
    """Whether a document is outside the held-out fifth, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 != 0
