"""Link traversal over stored pages: pagination chains and reachability.

A crawl follows "next" links from a start URL until a page is missing,
failed, or already visited.  Every page has at most one next link, so the
pages form a functional graph and a chain is the set of pages reachable from
its start, numbered by distance.  Walking it one join per page would take as
many Spark jobs as the longest chain has pages.  Instead ``follow_chains``
uses *pointer doubling*: round k extends every chain by the 2^k-step jump
table and then squares that table with one self-join, so a chain of L pages
needs about log2(L) rounds.  Only the narrow (url, next_url) table moves;
page bodies never enter the loop.  Each round writes its tables under the
shared checkpoint folder, which cuts the lineage and survives lost executors.

``reachable_urls`` answers the wider question "which stored pages can any
link path reach from the start URLs?" with a breadth-first search that also
follows the doubled next links, so long paginated sections cost a few rounds
instead of one round per page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelake.session import GrowingTable, materialize, materialize_observed


def chain_jumps(edges: DataFrame, ok_urls: DataFrame) -> DataFrame:
    """One-step jumps (url -> next_url) between usable pages.

    ``edges`` holds the next link of usable pages; a jump exists only when
    the target is usable too, because a chain stops before a missing or
    failed page.
    """
    ok_targets = ok_urls.select(F.col("url").alias("next_url"))
    return edges.filter(F.col("next_url").isNotNull()).join(ok_targets, "next_url", "left_semi").select(
        "url", "next_url"
    )


def _square(jumps: DataFrame) -> DataFrame:
    a, b = jumps.alias("a"), jumps.alias("b")
    return a.join(b, F.col("a.next_url") == F.col("b.url")).select(F.col("a.url"), F.col("b.next_url"))


def follow_chains(starts: DataFrame, edges: DataFrame, ok_urls: DataFrame) -> DataFrame:
    """Pages reached from each start URL by next links: (start_url, url, page_no).

    ``starts`` has a ``url`` column (duplicates are ignored); ``edges`` is
    (url, next_url) for usable pages; ``ok_urls`` lists usable pages.  A
    start that is not usable yields nothing.  page_no counts from 1 with no
    gaps; a page already on the chain ends it (cycles are visited once).

    Each round is one Spark job: the grown reach table and the squared jump
    table are written together (tagged rows of one table), and the number of
    newly reached pages is observed during that write.  The first round
    starts from the start pages and the one-step jumps directly.
    """
    ok = ok_urls.select("url")
    start = starts.select(F.col("url").alias("start_url")).distinct()
    reach = start.join(ok, start.start_url == ok.url, "left_semi").select(
        "start_url", F.col("start_url").alias("url"), F.lit(0).cast("long").alias("d")
    )
    jumps = chain_jumps(edges, ok)
    span = 1
    while True:
        stepped = reach.join(jumps, "url").select(
            "start_url", F.col("next_url").alias("url"), (F.col("d") + F.lit(span)).alias("d")
        )
        grown = reach.unionByName(stepped).groupBy("start_url", "url").agg(F.min("d").alias("d"))
        state, m = materialize_observed(
            _tagged(grown, _square(jumps)),
            "chain-state",
            fresh=F.count_if((F.col("tag") == "r") & (F.col("d") >= span)),
            jumps=F.count_if(F.col("tag") == "j"),
        )
        reach, jumps = _untag(state)
        span *= 2
        if m["fresh"] == 0 or m["jumps"] == 0:
            break
    return reach.select("start_url", "url", (F.col("d") + 1).cast("int").alias("page_no"))


def _tagged(reach: DataFrame, jumps: DataFrame) -> DataFrame:
    r = reach.select(F.lit("r").alias("tag"), "start_url", "url", F.lit(None).cast("string").alias("next_url"), "d")
    j = jumps.select(F.lit("j").alias("tag"), F.lit(None).cast("string").alias("start_url"), "url", "next_url", F.lit(None).cast("long").alias("d"))
    return r.unionByName(j)


def _untag(state: DataFrame) -> tuple[DataFrame, DataFrame]:
    reach = state.filter(F.col("tag") == "r").select("start_url", "url", "d")
    jumps = state.filter(F.col("tag") == "j").select("url", "next_url")
    return reach, jumps


def chain_health(
    starts: DataFrame, chains: DataFrame, next_links: DataFrame, states: DataFrame
) -> DataFrame:
    """How far each start's chain got and why it ended.

    ``starts``: (start_url, ...) rows to report on; ``chains``: output of
    ``follow_chains``; ``next_links``: (url, next_url) for usable pages,
    next_url null when the page has no next link; ``states``: (url, ok) for
    every stored URL.  Adds pages, last_url, end_reason.
    """
    last = chains.groupBy("start_url").agg(
        F.count("*").cast("int").alias("pages"), F.max_by("url", "page_no").alias("last_url")
    )
    nxt = next_links.select(F.col("url").alias("last_url"), "next_url")
    st = states.select(F.col("url").alias("next_url"), F.col("ok").alias("next_ok"))
    out = (
        starts.join(last, "start_url", "left")
        .join(nxt, "last_url", "left")
        .join(st, "next_url", "left")
    )
    reason = (
        F.when(F.col("last_url").isNull(), F.lit("start_failed"))
        .when(F.col("next_url").isNull(), F.lit("no_next"))
        .when(F.col("next_ok").isNull(), F.lit("absent"))
        .when(~F.col("next_ok"), F.lit("failed"))
        .otherwise(F.lit("cycle"))
    )
    return out.withColumn("pages", F.coalesce(F.col("pages"), F.lit(0))).withColumn("end_reason", reason).drop(
        "next_url", "next_ok"
    )


def reachable_urls(
    seeds: DataFrame, links: DataFrame, chain_edges: DataFrame, states: DataFrame
) -> DataFrame:
    """Stored URLs reachable from ``seeds`` through links: (url).

    ``seeds``: (url) start URLs; only those with a stored row count.
    ``links``: (url, link) every link target of usable pages (fragments
    already dropped).  ``chain_edges``: (url, next_url) next links of usable
    pages, a subset of ``links`` used only as a shortcut.  ``states``:
    (url, ok) for every stored URL.  A page is expanded only when usable.

    Breadth-first search: every round follows the links of the pages reached
    in the round before.  Shortcuts along next links, twice as long each
    round, join the links, so a paginated section of L pages takes about
    log2(L) rounds.  Only links to stored pages are kept, once, before the
    search, and a round writes nothing but the pages and shortcuts it adds.
    """
    spark = states.sparkSession
    stored = states.select("url")
    # Distinct first: a distinct after the join would keep all links to one busy page in one task.
    links = materialize(
        links.select("url", "link").distinct().join(stored.withColumnRenamed("url", "link"), "link", "left_semi").select("url", "link"),
        "reach-links",
    )
    shortcuts, reached = GrowingTable(spark, "reach-shortcuts"), GrowingTable(spark, "reach-set")
    jumps, n_jumps = shortcuts.add(chain_jumps(chain_edges, states.filter("ok").select("url")))
    newest, n = reached.add(seeds.select("url").distinct().join(stored, "url", "left_semi"))
    while n:
        steps = links.unionByName(shortcuts.read().select("url", F.col("next_url").alias("link")))
        found = newest.join(steps, "url").select(F.col("link").alias("url")).distinct()
        newest, n = reached.add(found.join(reached.read(), "url", "left_anti"))
        if n and n_jumps:
            jumps, n_jumps = shortcuts.add(_square(jumps))
    return reached.read()
