"""A folder of Parquet tables that jobs read, append to and rewrite.

A table is a folder of versions.  A full rewrite goes to a version of its own,
which readers find once a marker file says that it is complete; appends and
partition rewrites change the newest version.  One writer per table is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from headway.session import create_file, delete_path, file_names, has_data_files

FIRST, READY = "000000", "_ready-"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._replaced: dict[str, list[str]] = {}  # versions that this object wrote

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _version(self, name: str) -> str:
        """The newest complete version of a table."""
        ready = [f.removeprefix(READY) for f in file_names(self.spark, self.path(name)) if f.startswith(READY)]
        return max(ready, default=FIRST)

    def _current(self, name: str) -> str:
        return f"{self.path(name)}/{self._version(name)}"

    def exists(self, name: str) -> bool:
        """True once the table holds data (an empty write leaves no data files)."""
        return has_data_files(self.spark, self._current(name))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The stored table, or an empty one of ``schema`` when it does not exist yet."""
        if self.exists(name):
            reader = self.spark.read
            if schema is not None:
                reader = reader.schema(schema)
            return reader.parquet(self._current(name))
        if schema is None:
            raise FileNotFoundError(self.path(name))
        return self.spark.createDataFrame([], schema)

    @staticmethod
    def _grouped(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
        """Cluster rows by their partition so each partition gets few files.

        A rebalance (rather than a plain repartition) lets adaptive execution
        split a heavy partition over several tasks and merge light ones.
        """
        if partition_by:
            return df.hint("rebalance", *partition_by)
        return df

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None, grouped: bool = False) -> None:
        """Add rows; ``grouped`` says that ``df`` already has each partition's rows together."""
        writer = (df if grouped else self._grouped(df, partition_by)).write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self._current(name))

    def stage(self, df: DataFrame) -> tuple[DataFrame, str]:
        """Write ``df`` to a staging folder and return it read back, with its path."""
        staging = f"{self.root}/_staging/{uuid.uuid4().hex}"
        df.write.parquet(staging)
        return self.spark.read.parquet(staging), staging

    def drop_stage(self, staging: str) -> None:
        delete_path(self.spark, staging)

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Replace the whole table with ``df`` (which may read the table itself).

        A failure on the way leaves the table as it was.  The version before stays for
        plans that still read it; older ones go if this object wrote them.
        """
        version = f"{int(self._version(name)[: len(FIRST)]) + 1:06d}-{uuid.uuid4().hex[:8]}"
        writer = self._grouped(df, partition_by).write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path(name)}/{version}")
        create_file(self.spark, f"{self.path(name)}/{READY}{version}")
        written = self._replaced.setdefault(name, [])
        written.append(version)
        while len(written) > 2:
            delete_path(self.spark, f"{self.path(name)}/{written.pop(0)}")

    def replace_partitions(self, name: str, df: DataFrame, partition_by: list[str]) -> None:
        """Overwrite only the partitions present in ``df``; other partitions stay.

        ``df`` may read the table itself: old files go once all new ones are written.
        """
        if not self.exists(name):
            self.append(name, df, partition_by)
            return
        (
            self._grouped(df, partition_by)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(self._current(name))
        )
