"""File sinks: CSV, JSON Lines, run-stamped snapshots and single XML documents.

Executors write part files in parallel; nothing passes through the driver.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

# CSV dialect of the exports: header, minimal quoting with doubled quotes,
# values never trimmed, and null and "" both written as an empty field.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _flat(df: DataFrame) -> DataFrame:
    """CSV holds no nested values: arrays, maps and structs become JSON text."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (ArrayType, MapType, StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as UTF-8 CSV part files; an empty table still gets a header."""
    _flat(df).write.mode(mode).options(**CSV_OPTIONS).csv(path)
    return path


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """JSON Lines, non-ASCII written as is, null fields kept."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)
    return path


def run_stamp(now: datetime | None = None) -> str:
    """A yyyyMMdd_HHmmss stamp (UTC) naming one run's outputs."""
    return (now or datetime.now(timezone.utc)).strftime("%Y%m%d_%H%M%S")


def write_snapshot(df: DataFrame, path: str, run_id: str, fmt: str = "csv") -> str:
    """Keep each run's output under ``path/run_id=<stamp>``; earlier runs stay."""
    out = df.withColumn("run_id", F.lit(run_id))
    writer = out.write.mode("append").partitionBy("run_id")
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        writer.option("ignoreNullFields", "false").json(path)
    return path


def write_document(lines: DataFrame, path: str) -> str:
    """Write (section, key, text) rows as one text document split into ordered parts.

    Rows are range-partitioned and sorted by (section, key), so part files
    read in name order concatenate to the whole document.
    """
    ordered = lines.repartitionByRange("section", "key").sortWithinPartitions("section", "key")
    ordered.select("text").write.mode("errorifexists").text(path)
    return path
