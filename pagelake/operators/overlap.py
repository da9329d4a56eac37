"""Which names share the most tags, exactly, however popular some tags are.

Pairing all names of a tag grows with the square of its popularity.  So only
names that share a tag of limited popularity are paired.  Two names that share
none but popular tags matter to each other only through their sets of popular
tags: of the names with one such set, the few that come first stand for all.
Those sets are compared in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagelake.session import materialize

#: Names with a tag, above which it counts as popular.
POPULAR = 1000
#: Sets of popular tags compared at a time.
BLOCK = 2048


def most_shared_tags(tagged: DataFrame, k: int = 10, popular: int = POPULAR) -> DataFrame:
    """For every name the ``k`` others that share most tags: name, rank, related, shared.

    ``tagged`` has name and tag; repeated rows change nothing and nulls are
    left out.  Equal counts rank by the related name, in code point order;
    names that share nothing are not related.  ``popular`` changes how the
    result is found, not the result.
    """
    tagged = tagged.select("name", "tag").dropna().distinct()
    common = tagged.groupBy("tag").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    tagged = materialize(tagged.join(common, "tag"), "shared-tags")

    busy = tagged.filter(F.col("n") > popular).groupBy("name").agg(F.sort_array(F.collect_list("tag")).alias("busy"))
    rare = tagged.filter(F.col("n") <= popular)
    pairs = rare.join(rare.select(F.col("name").alias("related"), "tag"), "tag").filter("name != related")
    pairs = pairs.groupBy("name", "related").agg(F.count(F.lit(1)).alias("shared"))
    pairs = pairs.join(busy, "name", "left").join(busy.select(F.col("name").alias("related"), F.col("busy").alias("others")), "related", "left")
    both = F.coalesce(F.array_size(F.array_intersect("busy", "others")), F.lit(0))
    pairs = pairs.select("name", "related", (F.col("shared") + both).alias("shared"))

    # A pair found both ways counts in full where it shares a rare tag.
    found = pairs.unionByName(_by_popular_tags(busy, k)).groupBy("name", "related").agg(F.max("shared").alias("shared"))
    best = Window.partitionBy("name").orderBy(F.col("shared").desc(), "related")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("name", "rank", "related", "shared")


def _by_popular_tags(busy: DataFrame, k: int) -> DataFrame:
    """For every name the others that share most popular tags, at least the first ``k``: name, related, shared."""
    first = Window.partitionBy("busy").orderBy("name")
    leaders = busy.withColumn("r", F.row_number().over(first)).filter(F.col("r") <= k + 1)
    sets = materialize(leaders.groupBy("busy").agg(F.sort_array(F.collect_list("name")).alias("names")), "popular-sets")
    blocks = max(-(-sets.count() // BLOCK), 1)
    mine = F.pmod(F.xxhash64("busy"), F.lit(blocks)).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    # Every block meets every other once in either role.
    seekers = sets.select(mine.alias("i"), others.alias("j"), F.lit(True).alias("seeks"), "busy", "names")
    sought = sets.select(others.alias("i"), mine.alias("j"), F.lit(False).alias("seeks"), "busy", "names")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        place = {t: i for i, t in enumerate(sorted({t for tags in rows["busy"] for t in tags}))}
        held = np.zeros((len(rows), len(place)), np.float32)
        for i, tags in enumerate(rows["busy"]):
            held[i, [place[t] for t in tags]] = 1
        seeks = rows["seeks"].to_numpy(bool)
        names = [(n, i) for i, ns in enumerate(rows.loc[~seeks, "names"]) for n in ns]
        names.sort(key=lambda pair: pair[0].encode())
        of_set = np.array([i for _, i in names], np.int64)
        out = []
        for tags, shared in zip(rows.loc[seeks, "busy"], held[seeks] @ held[~seeks].T):
            counts = shared[of_set] if len(names) else np.zeros(0)
            for at in np.argsort(-counts, kind="stable")[: k + 1]:
                if counts[at] > 0:
                    out.append((tags, names[at][0], int(counts[at])))
        return pd.DataFrame(out, columns=["busy", "related", "shared"])

    near = seekers.unionByName(sought).groupBy("i", "j").applyInPandas(compare, "busy array<string>, related string, shared long")
    order = Window.partitionBy("busy").orderBy(F.col("shared").desc(), "related")
    near = near.withColumn("r", F.row_number().over(order)).filter(F.col("r") <= k + 1)
    return busy.join(near, "busy").filter("name != related").select("name", "related", "shared")
