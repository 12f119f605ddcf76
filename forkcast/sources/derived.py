"""Derived tables that many jobs share, stored once in the shared folder.

A derived table is keyed by a fingerprint of its input files (path, size,
modification time) and of the code that builds it (the source of the
modules named by the caller), so a changed input or a changed reader both
lead to a fresh build. Any job that needs it reads the stored copy, so the
expensive step behind it (reading every stored page) runs once per version
of the input, not once per job. A new input version gets a new key; nothing
is overwritten or deleted. Copies are written as attempts and only a
committed attempt (one with Spark's ``_SUCCESS`` marker) is ever read, so
two jobs racing to build the same table both end up reading one complete
copy.
"""

from __future__ import annotations

import hashlib
import inspect
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from forkcast.session import shared_dir

# Rows that reach a Python worker together while a derived table is built. A stored
# page can take 20 kB or far more, so this bounds a worker's memory for any archive.
BATCH_ROWS = 256
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _fs(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of every file under the given paths: name, length, modification time."""
    h = hashlib.sha1()
    for path in paths:
        p, fs = _fs(spark, path)
        if not fs.exists(p):
            h.update(f"missing:{path}".encode())
            continue
        files = fs.listFiles(p, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            h.update(e.encode())
    return h.hexdigest()[:20]


def _first_committed(spark: SparkSession, folder: str) -> str | None:
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return None
    Path = spark._jvm.org.apache.hadoop.fs.Path
    done = sorted(st.getPath().getName() for st in fs.listStatus(p)
                  if st.getPath().getName().startswith("attempt=") and fs.exists(Path(st.getPath(), "_SUCCESS")))
    return f"{folder}/{done[0]}" if done else None


def code_version(modules) -> str:
    """A digest of the source of the given modules."""
    h = hashlib.sha1()
    for mod in modules:
        h.update(inspect.getsource(mod).encode())
    return h.hexdigest()[:12]


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Arrow batches of at most BATCH_ROWS rows; the session's own setting returns afterwards."""
    before = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, BATCH_ROWS)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SETTING, before)


def materialize(spark: SparkSession, name: str, inputs: list[str], build: Callable[[], DataFrame],
                code=()) -> DataFrame:
    """The stored copy of a derived table, built from ``build()`` when missing.

    ``code`` lists the modules whose source decides the table's contents.
    """
    key = f"{fingerprint(spark, inputs)}-{code_version(code)}"
    folder = f"{shared_dir(spark)}/derived/{name}/{key}"
    found = _first_committed(spark, folder)
    if found is None:
        table = build()
        with small_batches(spark):
            table.write.mode("errorifexists").parquet(f"{folder}/attempt={uuid.uuid4().hex[:12]}")
        found = _first_committed(spark, folder)
    return spark.read.parquet(found)
