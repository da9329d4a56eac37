"""From raw documents to token files for training, in five stages.

Every stage takes the documents that the one before it kept, as written
Parquet, so a failed run can go on from the last finished stage.  ``STAGES``
lists them in order; ``run`` applies them to the ``documents`` table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.llm.benchmark_leaks import with_leaks
from pagelake.llm.near_duplicates import near_duplicate_groups, signatures
from pagelake.llm.source_mix import mix_thresholds, place, with_copies, word_count
from pagelake.llm.tables import tokenizer_path
from pagelake.llm.token_files import token_digests
from pagelake.llm.toxicity import fit_toxicity, with_toxicity
from pagelake.session import materialize
from pagelake.sources.store import table_path

TOXIC_FROM = 0.5

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeps_columns(stage: Stage) -> Stage:
    """A stage that returns the columns it was given, whatever they are called.

    Inside, all but doc_id, text and source have numbered names, so none can
    clash with a column that the stage adds for itself.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        inside = {n: n if n in ("doc_id", "text", "source") else f"column_{i}" for i, n in enumerate(docs.columns)}
        kept = stage(spark, docs.toDF(*inside.values()), sf_dir)
        return kept.select(*[F.col(name).alias(n) for n, name in inside.items()])

    return run_stage



@keeps_columns
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose most toxic passage scores below ``TOXIC_FROM``; empty ones stay."""
    scored = with_toxicity(docs, fit_toxicity(spark, docs, sf_dir))
    return scored.filter(F.col("toxicity") < TOXIC_FROM)


@keeps_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its 5-word shingles, the one with the least id.

    Documents without words are no near-duplicates and all stay.  Rows are
    told apart by a number of their own, as ids may be missing or repeated.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("n"))
    # The signatures carry the whole documents, so texts are written once.
    signed = materialize(signatures(docs.withColumn("id", row)), "signatures")
    kept = near_duplicate_groups(signed).filter("kept").select(F.col("id.n").alias("n"))
    return signed.join(kept, F.col("id.n") == F.col("n"), "left_semi")


@keeps_columns
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark text."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return with_leaks(docs, benchmark).filter(F.size("leaks") == 0)


@keeps_columns
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them, up to three times."""
    placed = docs.withColumn("place", place("doc_id", "text"))
    sizes = materialize(placed.select("source", "place", word_count("text").alias("size")), "mix-sizes")
    taken = with_copies(placed, mix_thresholds(sizes))
    return taken.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of all documents, and each document's place, length and checksum as read back."""
    return token_digests(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
