"""Writing tables and reports.

Every writer replaces its target whole (``mode("overwrite")``), so a rerun after a stop gives
the same table. Intermediate tables live in the cluster's shared folder (``spark.checkpoint.dir``)
and are read back, which cuts the lineage: a lost executor recomputes from the written files,
not from the raw feed.
"""

from __future__ import annotations

import glob
import json
import os
import threading
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from motorlens.session import local_path


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes ``df`` as Parquet, replacing the target, and returns the table read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    read = df.sparkSession.read
    return (read.schema(df.schema) if partition_by else read).parquet(path)  # without rows, a partitioned table has no file to tell its columns


def write_json_report(df: DataFrame, path: str) -> DataFrame:
    """Writes a small report DataFrame as UTF-8 JSON lines in one file, replacing the target."""
    df.coalesce(1).write.mode("overwrite").option("encoding", "UTF-8").json(path)
    return df.sparkSession.read.schema(df.schema).json(path)


def read_json_report(path: str) -> list[dict]:
    """The rows of a written JSON report as Python dicts (reports are one or a few rows)."""
    rows = []
    for f in sorted(glob.glob(os.path.join(local_path(path), "part-*.json"))):
        with open(f, encoding="utf-8") as fh:
            rows.extend(json.loads(line) for line in fh if line.strip())
    return rows


def input_fingerprint(spark: SparkSession, path: str) -> tuple:
    """Names, sizes and modification times of the files under ``path`` (changes when the input does)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return (path, None)
    it = fs.listFiles(hpath, True)
    files = []
    while it.hasNext():
        st = it.next()
        files.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return (path, tuple(sorted(files)))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


_STORED: dict[tuple, str] = {}
_LOCKS: defaultdict[tuple, threading.RLock] = defaultdict(threading.RLock)


def stored_output(spark: SparkSession, name: str, key: tuple, produce) -> str:
    """A folder under the shared folder filled once per session and key by ``produce(folder)``.

    Later calls with the same key return the same folder while it exists. Keys include a
    fingerprint of the input files, so changed inputs produce a new folder.
    """
    from motorlens.session import scratch_path

    full_key = (id(spark.sparkContext), name, key)
    with _LOCKS[full_key]:  # jobs that run at once wait for one build
        path = _STORED.get(full_key)
        if path is None or not path_exists(spark, path):
            path = scratch_path(spark, name)
            produce(path)
            _STORED[full_key] = path
        return path


def stored_table(spark: SparkSession, name: str, key: tuple, build) -> DataFrame:
    """A table built once per session and key, written under the shared folder and read back.

    ``build`` returns the DataFrame to store; later calls with the same key read the written table.
    """
    path = stored_output(spark, name, key, lambda out: build().write.mode("overwrite").parquet(out))
    return spark.read.parquet(path)
