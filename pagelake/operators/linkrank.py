"""Rank of pages by the pages that link to them, to a proven accuracy.

The rank of a page is 0.15 plus 0.85 times what it is given: every page hands
its rank on in equal parts to the pages it links to, and pages without links
hand theirs to all pages.  Those last shares are equal, so leaving them out
only scales all ranks: the solution y of y = 1 + 0.85 * (shares from links)
is found first and scaled to a mean of 1.

Each step is one shuffle: every page sends shares to the pages it links to,
added up before they travel, so a page that everyone links to gets one sum
from each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelake.session import materialize, materialize_observed

DAMPING = 0.85
#: Steps between two written tables.
STEPS = 8


def link_rank(pages: DataFrame, links: DataFrame, accuracy: float = 1e-3) -> DataFrame:
    """The rank of every page: url, rank, n_in, n_out.

    ``pages`` has distinct urls; ``links`` (url, link) may repeat, name
    unknown pages or lead back to the same page, and only links between two
    different pages count, once.  Every rank is within ``accuracy`` (a
    fraction) of the exact solution.

    That is proven by how the ranks grow.  All start from 1 and only rise;
    what one round of steps adds to a page determines what the next one adds.
    If a round adds to every page at most a fraction f < 1 of what the round
    before added, the same holds for all later rounds, so a page that gained
    g in the last round gains at most g * f / (1 - f) from then on.
    """
    pages = materialize(pages.select("url", F.monotonically_increasing_id().alias("id")), "ranked-pages")
    edges = materialize(
        links.select("url", "link").distinct().filter("url != link")
        .join(pages.select("url", F.col("id").alias("source")), "url")
        .join(pages.select(F.col("url").alias("link"), F.col("id").alias("target")), "link")
        .select("source", "target"),
        "rank-links",
    )
    out = edges.groupBy(F.col("source").alias("id")).agg(F.collect_list("target").alias("out"))
    no_links = F.array().cast("array<bigint>")
    state = pages.join(out, "id", "left").select(
        "id", F.lit(1.0).alias("value"), F.lit(0.0).alias("gain"), F.coalesce("out", no_links).alias("out")
    )
    # Gains as small as this come from rounding.
    gained = F.col("gain") > 1e-12 * F.col("value")
    fraction = F.when(F.col("gain_before") > 0, F.col("gain") / F.col("gain_before")).otherwise(F.lit(float("inf")))
    scale = 1.0
    while True:
        state, m = materialize_observed(
            _round(state), "rank-round", fraction=F.max(F.when(gained, fraction)), gain=F.max(F.when(gained, F.col("gain") / F.col("value"))),
            total=F.sum("value"), n=F.count(F.lit(1)),
        )
        if m["n"]:
            scale = m["n"] / m["total"]
        # The scale is as uncertain as the values, hence twice.
        if not m["gain"] or m["fraction"] < 1 and 2 * m["gain"] * m["fraction"] / (1 - m["fraction"]) <= accuracy:
            break
    n_in = edges.groupBy(F.col("target").alias("id")).agg(F.count(F.lit(1)).alias("n_in"))
    return pages.join(state, "id").join(n_in, "id", "left").select(
        "url", (F.col("value") * scale).alias("rank"), F.coalesce("n_in", F.lit(0)).alias("n_in"), F.size("out").cast("long").alias("n_out")
    )


def _round(state: DataFrame) -> DataFrame:
    """``STEPS`` steps on, with what they added to each page, and what the round before did."""
    step = state.select("id", "value", "out", F.struct(F.col("value").alias("start"), "gain").alias("before"))
    for _ in range(STEPS):
        share = F.lit(DAMPING) * F.col("value") / F.size("out")
        own = F.array(F.struct("id", F.lit(1.0).alias("part"), "out", "before"))
        nothing = [F.lit(None).cast(step.schema[c].dataType).alias(c) for c in ("out", "before")]
        given = F.transform("out", lambda to: F.struct(to.alias("id"), share.alias("part"), *nothing))
        step = step.select(F.inline(F.concat(own, given))).groupBy("id").agg(
            F.sum("part").alias("value"), F.first("out", ignorenulls=True).alias("out"), F.first("before", ignorenulls=True).alias("before")
        )
    return step.select(
        "id", "value", (F.col("value") - F.col("before.start")).alias("gain"), F.col("before.gain").alias("gain_before"), "out"
    )
