"""Mixing sources to target weights with hash thresholds instead of a sort.

Every document has a place on a line of 60-bit hashes.  To take a part of a
source is to take its documents up to a threshold on that line.  The
threshold comes from histograms: words are summed by source and hash bucket,
the bucket in which the budget ends is found, and only that bucket is summed
again in finer buckets, until it holds one place.  A larger budget has a
larger threshold, so a smaller mix is always part of a larger one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagelake.llm.tables import read_documents
from pagelake.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
PLACE_BITS = 60
#: Each histogram splits a bucket into 2**10.
LEVEL_BITS = 10


def word_count(text: Column | str) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def place(doc_id: Column | str, text: Column | str) -> Column:
    """A document's place on the line, the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 64 - PLACE_BITS)


def mix_thresholds(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """How much of each source a mix of the corpus' own size takes.

    ``docs`` has source, size (words) and place.  Sources in code point order,
    null last, weigh ``weights`` in turn and share all words by weight.  No
    source gives more than ``most`` times its words; what that leaves over is
    shared again by weight among the others.  Returns one row for each source:
    source, source_size, target, copies (of every document) and threshold: one
    more copy of the documents whose place is below it.
    """
    sources = _numbered(docs.groupBy("source").agg(F.sum("size").alias("source_size")))
    sources = sources.withColumn("weight", F.element_at(F.lit(list(weights)), (F.col("number") % len(weights) + 1).cast("int")))
    sources = materialize(sources, "source-weights")
    target = F.least(F.col("source_size") * float(most), F.col("weight") * F.lit(_share_of_weight(sources, most)))
    copies = F.when(F.col("source_size") > 0, F.floor(target / F.col("source_size"))).otherwise(0)
    budgets = sources.select("source", "source_size", target.alias("target"), copies.cast("int").alias("copies")).withColumn(
        "budget", F.col("target") - F.col("copies") * F.col("source_size")
    )
    return _thresholds(docs, budgets)


def _numbered(sources: DataFrame) -> DataFrame:
    """Number the sources in order, from 0, without gathering them in one task."""
    ordered = sources.orderBy(F.col("source").asc_nulls_last()).withColumn("id", F.monotonically_increasing_id())
    ordered = materialize(
        ordered.select("*", F.shiftright("id", 33).alias("part"), F.col("id").bitwiseAND((1 << 33) - 1).alias("within")), "sources"
    )
    # One row for each partition of the sort.
    before = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "before", F.sum("n").over(Window.orderBy("part")) - F.col("n")
    )
    return ordered.join(before.select("part", "before"), "part").select(
        "source", "source_size", (F.col("before") + F.col("within")).alias("number")
    )


def _share_of_weight(sources: DataFrame, most: int) -> float:
    """Words for each unit of weight once no source is above its limit."""
    share = 0.0
    while True:
        full = F.col("source_size") * float(most) <= F.col("weight") * F.lit(share)
        words, given, weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, F.col("source_size") * float(most))), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if not weight:
            return share
        higher = ((words or 0) - (given or 0.0)) / weight
        if higher <= share * (1 + 1e-12):
            return share
        share = higher


def _thresholds(docs: DataFrame, budgets: DataFrame) -> DataFrame:
    """Turn each source's budget of words into a threshold.

    ``low`` is the threshold found so far and ``budget`` what is left from
    there on.  Each round sums one bucket's words in finer buckets; a source
    is done once its bucket holds a single place.
    """
    state = materialize(budgets.withColumns({"low": F.lit(0).cast("long"), "open": F.lit(True)}), "budgets")
    by_bucket = Window.partitionBy("of").orderBy("bucket")
    for width in range(PLACE_BITS, 0, -LEVEL_BITS):
        finer = width - LEVEL_BITS
        wanted = state.filter("open").select(F.col("source").alias("of"), "low", "budget")
        inside = docs.select("source", "size", "place").join(wanted, F.col("source").eqNullSafe(F.col("of"))).filter(
            F.shiftright("place", width) == F.shiftright("low", width)
        )
        sums = inside.groupBy("of", F.shiftright("place", finer).alias("bucket")).agg(
            F.sum("size").alias("words"), F.min("place").alias("first"), F.max("place").alias("last"), F.first("budget").alias("left")
        )
        # A window holds at most 2**LEVEL_BITS rows, one for each bucket.
        ends = sums.withColumn("before", F.sum("words").over(by_bucket) - F.col("words")).filter(
            (F.col("before") <= F.col("left")) & (F.col("left") < F.col("before") + F.col("words"))
        ).drop("left")
        left = F.col("budget") - F.coalesce("before", F.lit(0))
        single = F.col("first") == F.col("last")
        # The document in which the budget ends is taken where that comes nearer to it.
        nearer = F.col("first") + (F.col("words") < 2 * left).cast("int")
        low = F.when(single, nearer).when(~single, F.shiftleft("bucket", finer)).otherwise(F.col("low"))
        state = materialize(
            state.join(ends, F.col("source").eqNullSafe(F.col("of")), "left").select(
                "source", "source_size", "target", "copies",
                left.alias("budget"), low.alias("low"), F.coalesce(~single, F.lit(False)).alias("open"),
            ),
            "budgets",
        )
        if state.filter("open").isEmpty():
            break
    return state.select("source", "source_size", "target", "copies", F.col("low").alias("threshold"))


def with_copies(docs: DataFrame, thresholds: DataFrame) -> DataFrame:
    """``docs`` (source, place, ...) with source_size, target and copies: how often the mix takes each row."""
    t = thresholds.withColumnRenamed("source", "of").withColumnRenamed("copies", "all")
    return docs.join(t, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "copies", F.col("all") + (F.col("place") < F.col("threshold")).cast("int")
    ).drop("of", "all", "threshold")


def document_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes.

    A null or empty text has no words, repeated rows share one place and are
    taken alike, and a null source is a source of its own.
    """
    docs = read_documents(spark, data_dir, "doc_id", "source", "text")
    sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"), place("doc_id", "text").alias("place")), "document-sizes"
    )
    mixed = with_copies(sizes, mix_thresholds(sizes))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
