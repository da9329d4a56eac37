"""Secrets in texts, told from examples by how many owners hold the same value.

Patterns propose candidates.  A value that turns up under many owners is a
copied example (documentation, a template, a test key); a value that only
one or two owners hold looks live, unless many different texts of theirs
repeat it, as a template does.  Candidates are therefore counted over the
whole corpus, by the hash of their value, by distinct owners and texts.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.llm.tables import read_documents
from pagelake.session import materialize

#: Kinds that are always reported, in the order that ranks spans of one start.
#: (kind, pattern, group whose length counts, least length, literals of which a text must hold one)
BASE_KINDS = (
    ("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)
#: Kinds that are reported only where their value looks live.
LIVE_KINDS = (
    ("service_key", r"\b(?:gh[pousr]_|github_pat_|xox[abprs]-|sk[-_](?:live_|test_)?|glpat-|AIza)[A-Za-z0-9_-]{16,}", 0, 20),
    ("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}", 0, 30),
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+", 0, 60),
    ("mixed", r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z0-9+/_-]*[0-9])(?=[A-Za-z0-9+/_-]*[A-Z])(?=[A-Za-z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{24,}", 0, 24),
)
KINDS = tuple(k[0] for k in BASE_KINDS + LIVE_KINDS)
#: A value that more owners than this hold is a copied example.
LIVE_OWNERS = 2
#: A value that stands in more different texts than this is part of a template.
LIVE_TEXTS = 50
#: Bits per character from which a value counts as random.
LEAST_ENTROPY = 3.0

_PATTERNS = tuple((i, re.compile(p), group, least, i >= len(BASE_KINDS)) for i, (_, p, group, least) in enumerate(BASE_KINDS + LIVE_KINDS))
# A run of hex digits of the least length has to exist before every short run is worth a visit.
_LONG_HEX = re.compile(r"[0-9a-f]{24}")


def entropy(value: str) -> float:
    """Shannon entropy of a value's characters, in bits for each."""
    n = len(value)
    return -sum(c / n * math.log2(c / n) for c in Counter(value).values())


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind number, end, value) of each candidate, leftmost first within a kind."""
    out = []
    for rank, pattern, group, least, judged in _PATTERNS:
        if rank == 2 and not _LONG_HEX.search(text):
            continue
        for m in pattern.finditer(text):
            value = m[group]
            if len(value) >= least and not (judged and entropy(value) < LEAST_ENTROPY):
                out.append((m.start(), rank, m.end(), value))
    return sorted(out)


def secret_spans(docs: DataFrame) -> DataFrame:
    """Secrets in every text of ``docs`` (doc_id, text, source): one row for each row.

    Returns doc_id, base_spans and spans, arrays of (start, rank, end, owners,
    texts, live) in order of start and kind.  A value is live where at most
    ``LIVE_OWNERS`` sources and ``LIVE_TEXTS`` different texts hold it.
    ``base_spans`` holds every span of ``BASE_KINDS``; ``spans`` adds the live
    ones of ``LIVE_KINDS``.  A null text counts as empty; a null source is one
    owner; repeated rows give repeated results, counted as one text.

    Texts are read once.  What follows handles candidates only: their owners
    are counted with partial sums before the shuffle, and the join that
    brings the counts back is one whose busy values Spark can split.
    """
    found = materialize(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("source", F.lit("")).alias("owner")).mapInArrow(
            _scan, "row string, doc_id long, owner string, text long, found array<struct<start:int,rank:int,end:int,value:long>>"
        ),
        "secret-candidates",
    )
    each = found.filter(F.size("found") > 0).select("row", "owner", "text", F.explode("found").alias("c")).select(
        "row", "owner", "text", "c.*"
    )
    by_owner = each.groupBy("value", "owner").agg(F.count_distinct("text").alias("texts"))
    spread = by_owner.groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("texts").alias("texts"))
    live = (F.col("owners") <= LIVE_OWNERS) & (F.col("texts") <= LIVE_TEXTS)
    spans = each.join(spread, "value").groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", "rank", "end", "owners", "texts", live.alias("live")))).alias("all")
    )
    none = F.array().cast("array<struct<start:int,rank:int,end:int,owners:bigint,texts:bigint,live:boolean>>")
    base = lambda s: s["rank"] < len(BASE_KINDS)
    return found.select("row", "doc_id").join(spans, "row", "left").select(
        "doc_id",
        F.coalesce(F.filter("all", base), none).alias("base_spans"),
        F.coalesce(F.filter("all", lambda s: base(s) | s["live"]), none).alias("spans"),
    )


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "big", signed=True)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    part, row = TaskContext.get().partitionId(), 0
    for rows in batches:
        names, hashes, found = [], [], []
        for text in rows["text"].to_pylist():
            row += 1
            names.append(f"{part}.{row}")
            spans = candidates(text)
            hashes.append(_hash(text) if spans else 0)
            found.append([{"start": a, "rank": k, "end": b, "value": _hash(v)} for a, k, b, v in spans])
        span = pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()), ("value", pa.int64())])
        yield pa.record_batch(
            [pa.array(names, pa.string()), rows["doc_id"].cast(pa.int64()), rows["owner"], pa.array(hashes, pa.int64()), pa.array(found, pa.list_(span))],
            ["row", "doc_id", "owner", "text", "found"],
        )


def span_list(spans: str) -> F.Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["rank"]], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in every document, with a digest of the basic kinds' spans."""
    found = secret_spans(read_documents(spark, data_dir, "doc_id", "text", "source"))
    count = lambda rank: F.size(F.filter("base_spans", lambda s: s["rank"] == rank)).cast("long")
    return found.select(
        "doc_id",
        *[count(i).alias(f"n_{k[0]}") for i, k in enumerate(BASE_KINDS)],
        F.sha2(span_list("base_spans"), 256).alias("base_sha256"),
        span_list("spans").alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )
