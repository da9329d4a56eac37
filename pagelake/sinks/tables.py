"""Versioned parquet tables: merge-on-write without a table format.

A table lives in ``root/v=<n>/`` folders.  A merge reads the newest complete
version, combines it with new rows, and writes version n+1; readers always
see a complete version (Spark writes ``_SUCCESS`` last).  Old versions stay,
so a failed merge never damages the current table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def folder_exists(spark: SparkSession, path: str) -> bool:
    fs, folder, _ = _fs(spark, path)
    return fs.exists(folder)


def current_version(spark: SparkSession, root: str) -> int | None:
    """Newest complete version number under ``root``, or None for a new table."""
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return None
    best = None
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                n = int(name[2:])
                best = n if best is None or n > best else best
    return best


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    v = current_version(spark, root)
    return None if v is None else spark.read.parquet(f"{root}/v={v}")


def write_next(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version of the table at ``root``."""
    v = current_version(df.sparkSession, root)
    path = f"{root}/v={0 if v is None else v + 1}"
    df.write.mode("errorifexists").parquet(path)
    return path


class KeyedTable:
    """A lasting table dealt into buckets by key, of which a merge rewrites only those it touches.

    ``root/data-<merge>/bucket=<b>`` holds what a merge wrote of bucket b, and the
    versioned table ``root/buckets`` says which merge wrote each bucket last.
    Readers go by its newest complete version, so a merge that fails half-way
    changes nothing.  Files of earlier merges stay until the owner of the
    folder removes them.  A table keeps the number of buckets it began with;
    choose it so that one fits a task.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int = 64):
        self._spark, self._root, self._key, self._buckets = spark, root.rstrip("/"), key, buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self._key), F.lit(self._buckets)).cast("int")

    def _written(self) -> dict[int, str]:
        """The merge that last wrote each bucket; there are at most as many as buckets."""
        held = read_current(self._spark, f"{self._root}/buckets")
        return {} if held is None else {r["bucket"]: r["merge"] for r in held.collect()}

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame | None:
        """The whole table, or some of its buckets; None where there is nothing."""
        written = self._written()
        chosen = written if buckets is None else [b for b in buckets if b in written]
        paths = [f"{self._root}/data-{written[b]}/bucket={b}" for b in chosen]
        return self._spark.read.parquet(*paths) if paths else None

    def merge(self, new: DataFrame, combine: Callable[[DataFrame | None, DataFrame], DataFrame]) -> list[int]:
        """Replace the buckets of ``new``'s keys by ``combine(their present rows, new)``; returns which."""
        touched = [r["bucket"] for r in new.select(self._bucket().alias("bucket")).distinct().collect()]
        if touched:
            merge = uuid.uuid4().hex
            rows = combine(self.read(touched), new).withColumn("bucket", self._bucket())
            rows.repartition("bucket").write.mode("errorifexists").partitionBy("bucket").parquet(f"{self._root}/data-{merge}")
            written = {**self._written(), **dict.fromkeys(touched, merge)}
            write_next(self._spark.createDataFrame(sorted(written.items()), "bucket int, merge string").coalesce(1), f"{self._root}/buckets")
        return touched
