"""Session helpers: time zone, shared storage and table reading.

Every timestamp the library stores is UTC.  Operators mostly use zone-free
arithmetic on epoch values, and jobs pin the session zone to UTC so that any
remaining formatting and casting agrees with them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (all stored times are UTC)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Stateful jobs keep their tables and stream checkpoints there, so the folder
    must be reachable from every executor (HDFS, object store or a shared
    mount).  It is read from the running session; callers that own the session
    (tests, local runs) set it before calling.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc._jsc.sc().getCheckpointDir()
    if configured:
        if not current.isDefined():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current.isDefined():
        return current.get().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: stateful jobs need a shared folder "
        "that every executor can reach"
    )


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a stateful job under the shared folder."""
    return f"{shared_dir(spark)}/headway/{job}/{uuid.uuid4().hex}"


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created itself (staging data only)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def create_file(spark: SparkSession, path: str) -> None:
    """Create an empty file, as a marker."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath).close()


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies directly in a folder; none if there is no such folder."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in fs.listStatus(hpath)] if fs.exists(hpath) else []


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when the folder holds at least one data file (stops at the first one)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False
