"""Category crawl: every shop's category menu, each category's paginated listing,
books labelled by category, and the category ranking.

Every public function here is a query taking ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.functions.text import parse_price, parse_rating, strip_text
from pagelake.functions.urls import resolve_url
from pagelake.operators import stats
from pagelake.plans.common import crawl, page_facts
from pagelake.session import materialize, output_path
from pagelake.sinks.files import write_csv
from pagelake.sources.store import read_start_urls

CATEGORY_KEY = ["start_url", "category"]


def menu_categories(facts: DataFrame, roots: DataFrame | None) -> DataFrame:
    """(start_url, category, url, pos): nested menu links of each root page (every usable page
    when ``roots`` is None); a repeated name keeps its last URL and its first position."""
    pages = facts.filter("ok")
    if roots is not None:
        pages = pages.join(roots.select(F.col("start_url").alias("url")), "url")
    links = pages.select(F.col("url").alias("start_url"), F.posexplode("categories").alias("pos", "a")).select(
        "start_url",
        "pos",
        strip_text(F.col("a.text")).alias("category"),
        resolve_url(F.col("start_url"), F.col("a.href")).alias("url"),
    )
    return links.groupBy("start_url", "category").agg(F.max_by("url", "pos").alias("url"), F.min("pos").alias("pos"))


def extract_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shop menu's nested category links: one name and URL per (page, name)."""
    facts = page_facts(spark, data_dir, ["categories"])
    cats = menu_categories(facts, None)
    return cats.select(F.col("start_url").alias("page_url"), F.col("category").alias("name"), "url", F.col("pos").cast("int"))


def category_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_start_urls(spark, data_dir).filter(F.col("kind") == "category_index")
    return s.select(F.col("url").alias("start_url")).distinct()


def category_books(facts: DataFrame, roots: DataFrame, chains: DataFrame | None = None) -> DataFrame:
    """Books on every category's chain: start_url, category, page_no, pos, title, price, rating.

    ``chains`` may be given when the category URLs were already crawled
    together with other seeds.
    """
    cats = menu_categories(facts, roots).filter(F.col("url").isNotNull())
    if chains is None:
        chains = crawl(facts, cats.select(F.col("url").alias("start_url")))
    pages = cats.select("start_url", "category", F.col("url").alias("seed")).join(
        chains.withColumnRenamed("start_url", "seed"), "seed"
    ).join(facts.select(F.col("url"), F.col("cards")), "url")
    return pages.select("start_url", "category", "page_no", F.posexplode("cards").alias("pos", "c")).select(
        "start_url",
        "category",
        "page_no",
        F.col("pos").cast("int"),
        F.col("c.title").alias("title"),
        parse_price(F.col("c.price_text")).alias("price"),
        parse_rating(F.col("c.rating_class")).alias("rating"),
    )


def books_by_category_table(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = page_facts(spark, data_dir, ["next_href", "categories", "cards"])
    return materialize(category_books(facts, category_roots(spark, data_dir)), "category-books")


def books_by_category(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each book found under each shop category, with price and rating; written as CSV."""
    books = books_by_category_table(spark, data_dir)
    write_csv(books, output_path(spark, "books_by_category", out_dir))
    return books


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stats.category_stats(books_by_category_table(spark, data_dir), CATEGORY_KEY)
    return s.select(*CATEGORY_KEY, "nb_livres", "prix_moyen", "prix_min", "prix_max")


def weighted_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stats.category_stats(books_by_category_table(spark, data_dir), CATEGORY_KEY)
    return s.select(*CATEGORY_KEY, "prix_moyen_pondere")


def category_ranking_crawl(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rank categories by mean price (ties by name), with the rating-weighted mean; both tables as CSV."""
    books = books_by_category_table(spark, data_dir)
    write_csv(books.select("category", "title", "price", "rating"), output_path(spark, "category_books", out_dir))
    ranking = stats.category_stats(books, CATEGORY_KEY)
    ranking = materialize(ranking, "category-ranking")
    ordered = ranking.orderBy(F.col("prix_moyen").desc_nulls_last(), "category", "start_url")
    write_csv(ordered, output_path(spark, "category_ranking", out_dir))
    return ranking


def approx_price_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile price per category (rank error well under 1% of n)."""
    books = books_by_category_table(spark, data_dir).filter(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9], 1000)
    return books.groupBy(*CATEGORY_KEY).agg(F.count("*").alias("n"), q.alias("q")).select(
        *CATEGORY_KEY, "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )
