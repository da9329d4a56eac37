"""Session helpers: shared work folders and lineage cuts.

Iterative jobs (link-chain doubling, reachability, component labelling)
cut their lineage each round by writing a table under the folder the
cluster names in ``spark.checkpoint.dir``.  That folder must be on shared
storage; on a cluster this module only reads the setting and never invents
one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class MissingCheckpointDir(RuntimeError):
    pass


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    On a cluster the setting must name shared storage; a missing one is an
    error.  A local-mode session (one machine is the whole cluster) without
    the setting gets a fresh scratch folder of its own, set on its context.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="pagelake-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    if not root:
        raise MissingCheckpointDir(
            "set spark.checkpoint.dir to a shared folder before running iterative jobs"
        )
    return root.rstrip("/")


# Work folders this process created, per Spark application, so that
# ``release_work`` removes exactly those and nothing else.
_CREATED: dict[str, list[str]] = {}


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the checkpoint root for one table."""
    path = f"{checkpoint_root(spark)}/pagelake/{name}-{uuid.uuid4().hex[:12]}"
    _CREATED.setdefault(spark.sparkContext.applicationId, []).append(path)
    return path


def release_work(spark: SparkSession) -> int:
    """Delete the work folders this process created for ``spark``'s application.

    Intermediate tables (parsed page facts, chain rounds, joins) stay under
    the checkpoint root until released; call this once the results of the
    jobs run so far have been consumed or written elsewhere.  Only folders
    made by ``work_path`` in this process are touched.  Returns how many
    were removed.
    """
    paths = _CREATED.pop(spark.sparkContext.applicationId, [])
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            fs.delete(path, True)
            removed += 1
    return removed


def materialize(df: DataFrame, name: str, file_rows: int = 0) -> DataFrame:
    """Write ``df`` as parquet under the checkpoint root and read it back.

    This cuts the lineage (a lost executor re-reads the written files rather
    than recomputing every earlier round) and lets later steps reuse the
    result without recomputing it.  ``file_rows`` limits the rows of a file,
    for tables with very large ones.
    """
    path = work_path(df.sparkSession, name)
    df.write.mode("errorifexists").option("maxRecordsPerFile", file_rows).parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize_observed(df: DataFrame, name: str, **metrics) -> tuple[DataFrame, dict]:
    """``materialize`` that also returns aggregate ``metrics`` computed while writing.

    The metrics (named Column aggregates) ride along the write job through
    ``DataFrame.observe``, so loop-termination counts cost no extra job.
    """
    from pyspark.sql import Observation

    obs = Observation(name)
    path = work_path(df.sparkSession, name)
    df.observe(obs, *[c.alias(k) for k, c in metrics.items()]).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path), obs.get


class GrowingTable:
    """A table that only grows: each addition is written once, to files of its own."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self._root, self._parts = spark, work_path(spark, name), []

    def add(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Write more rows; returns them as written, and their number."""
        from pyspark.sql import Observation
        from pyspark.sql import functions as F

        obs, part = Observation(), f"{self._root}/part-{len(self._parts)}"
        df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(part)
        self._parts.append(part)
        return self._spark.read.parquet(part), obs.get["n"]

    def read(self) -> DataFrame:
        return self._spark.read.parquet(*self._parts)


def output_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """Where a job writes a named export: under ``out_dir`` if given, else the work root."""
    if out_dir:
        return f"{out_dir.rstrip('/')}/{name}"
    return work_path(spark, name)
