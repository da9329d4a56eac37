"""Reading the document tables, and small column helpers shared by the operators.

Readers select the columns an operator needs by name, so further columns in
the files, whatever they are called, never reach it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.sources.store import table_path


def read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The ``documents`` table, cut to the named columns."""
    return spark.read.parquet(table_path(data_dir, "documents")).select(*columns)


def id_fold(doc_id: Column | str, folds: int) -> Column:
    """A stable fold number per document: crc32 of its id's decimal text, modulo ``folds``.

    Null for a null id.
    """
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
