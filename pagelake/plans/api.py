"""Search-API jobs: route stored responses, explode their record arrays, profile fields.

Every public function here is a query taking ``(spark, data_dir)``; those
that read records also take the top-level key that holds them.  Each body is
parsed once, strictly, by ``functions.json``; what follows is native.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagelake.functions.json import record_list_reader, record_reader
from pagelake.plans.jobs import first_per_key
from pagelake.session import materialize, output_path
from pagelake.sinks.files import write_csv, write_json
from pagelake.sources.store import read_api_responses

RECORDS_KEY = "apps"
RECORD_FIELDS = ("title", "product_id", "developer", "rating", "reviews", "price", "category")
_FIELD_TYPES = {"product_id": "bigint", "reviews": "bigint", "rating": "double"}


def distinct_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per response_id (rows sharing it are identical copies)."""
    return read_api_responses(spark, data_dir).dropDuplicates(["response_id"])


def parsed_responses(responses: DataFrame, key: str = RECORDS_KEY) -> DataFrame:
    """``responses`` (response_id, body) with parse_ok, has_key and the array of records under ``key``."""
    schema, read = record_reader(key, RECORD_FIELDS)
    return responses.select("response_id", "body").mapInArrow(read, schema)


def api_response_routing(spark: SparkSession, data_dir: str, out_dir: str | None = None, key: str = RECORDS_KEY) -> DataFrame:
    """Route each response to the record table or to quarantine; quarantined bodies are written out."""
    routed = parsed_responses(distinct_responses(spark, data_dir), key).select(
        "response_id",
        "body",
        F.when(F.col("has_key"), F.lit("table")).otherwise(F.lit("raw")).alias("route"),
        "parse_ok",
        F.coalesce(F.size("records"), F.lit(0)).cast("int").alias("n_records"),
    )
    routed = materialize(routed, "api-routing")
    write_json(routed.filter(F.col("route") == "raw").select("response_id", "body"), output_path(spark, "raw_responses", out_dir))
    return routed.select("response_id", "route", "parse_ok", "n_records")


def records(parsed: DataFrame) -> DataFrame:
    """One row per element of each parsed response's record array, with typed fields."""
    exploded = parsed.select("response_id", F.posexplode("records").alias("pos", "e"))
    return exploded.select("response_id", F.col("pos").cast("int"), *_typed_fields(F.col("e")))


def _typed_fields(record: Column) -> list[Column]:
    return [(record[f].try_cast(_FIELD_TYPES[f]) if f in _FIELD_TYPES else record[f]).alias(f) for f in RECORD_FIELDS]


def api_records_export(spark: SparkSession, data_dir: str, out_dir: str | None = None, key: str = RECORDS_KEY) -> DataFrame:
    """Flat record table from responses holding ``key``; CSV and JSON Lines, quarantine aside."""
    parsed = materialize(parsed_responses(distinct_responses(spark, data_dir), key), "api-parsed")
    table = materialize(records(parsed), "api-records")
    write_csv(table, output_path(spark, "api_records_csv", out_dir))
    write_json(table, output_path(spark, "api_records_json", out_dir))
    raw = parsed.filter(~F.col("has_key")).select("response_id", "body")
    write_json(raw, output_path(spark, "api_quarantine", out_dir))
    return table


def search_records_by_key(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ("apps", "shopping_results"), out_dir: str | None = None
) -> DataFrame:
    """One record table from every result list that stands under one of ``keys``; CSV and JSON Lines.

    Each body is parsed once for all keys.  A response without any of them,
    or whose body isn't a JSON object, is written aside for inspection.
    """
    keys = list(dict.fromkeys(keys))
    schema, read = record_list_reader(keys, RECORD_FIELDS)
    parsed = materialize(distinct_responses(spark, data_dir).select("response_id", "body").mapInArrow(read, schema), "search-parsed")
    lists = parsed.select("response_id", F.posexplode("lists").alias("k", "records"))
    elements = lists.select("response_id", F.array(*map(F.lit, keys))[F.col("k")].alias("record_key"), F.posexplode("records").alias("pos", "e"))
    table = materialize(elements.select("response_id", "record_key", F.col("pos").cast("int"), *_typed_fields(F.col("e"))), "search-records")
    write_csv(table, output_path(spark, "search_records_csv", out_dir))
    write_json(table, output_path(spark, "search_records_json", out_dir))
    write_json(parsed.filter(~F.col("has_key")).select("response_id", "body"), output_path(spark, "search_quarantine", out_dir))
    return table


def search_rank_changes(spark: SparkSession, data_dir: str, key: str = RECORDS_KEY) -> DataFrame:
    """Apps that entered, left or moved between successive result lists of one search text.

    An app is an exact title, placed where the list first names it.  Each
    placing is sent to its own list as the new one and to the next list as
    the old one; one aggregate then sets the two side by side, so neither a
    popular search nor a long list gathers in one task.
    """
    responses = distinct_responses(spark, data_dir)
    lists = materialize(parsed_responses(responses, key).filter(F.col("records").isNotNull()).select("response_id", "records.string_title"), "search-lists")
    by_query = Window.partitionBy("query").orderBy("fetched_at", "response_id")
    order = responses.join(lists.select("response_id"), "response_id").select(
        "query", "response_id", "fetched_at",
        F.lag("response_id").over(by_query).alias("previous_response_id"),
        F.lead("response_id").over(by_query).alias("next_response_id"),
    )
    order = materialize(order, "search-order")
    places = lists.select("response_id", F.posexplode("string_title").alias("pos", "title")).filter(F.col("title").isNotNull()).groupBy(
        "response_id", "title"
    ).agg(F.min("pos").alias("pos"))
    missing = F.lit(None).cast("int")
    placed = places.join(order.select("response_id", "next_response_id"), "response_id")
    both = placed.select("response_id", "title", missing.alias("old"), F.col("pos").alias("new")).union(
        placed.filter(F.col("next_response_id").isNotNull()).select("next_response_id", "title", "pos", missing)
    )
    moved = both.groupBy("response_id", "title").agg(F.max("old").alias("old_pos"), F.max("new").alias("new_pos")).filter(
        ~F.col("old_pos").eqNullSafe(F.col("new_pos"))
    )
    return moved.join(order.filter(F.col("previous_response_id").isNotNull()), "response_id").select(
        "query", "response_id", "previous_response_id", "fetched_at", "title", "old_pos", "new_pos"
    )


def dedup_api_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first stored record per exact title (null titles form one group)."""
    recs = records(parsed_responses(distinct_responses(spark, data_dir)))
    return first_per_key(recs, ["title"], ["response_id", "pos"])


def scan_api_records(spark: SparkSession, data_dir: str, key: str = RECORDS_KEY) -> DataFrame:
    """Schema-free explode of every record array: each record's sorted field names and its title.

    ``title`` is kept only when it is a JSON string; other value types give null.
    """
    parsed = parsed_responses(distinct_responses(spark, data_dir), key)
    return parsed.select("response_id", F.posexplode("records").alias("pos", "e")).select(
        "response_id", F.col("pos").cast("int"), F.col("e.names").alias("fields"), F.col("e.string_title").alias("title")
    )


def api_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each field name appears across object records, to track schema drift."""
    s = materialize(scan_api_records(spark, data_dir), "api-scan")
    objects = s.filter(F.col("fields").isNotNull())
    n_objects = objects.count()
    per = objects.select("response_id", F.explode("fields").alias("field")).groupBy("field").agg(
        F.count("*").alias("n_records"), F.countDistinct("response_id").alias("n_responses")
    )
    return per.select(
        "field", "n_records", "n_responses", (F.col("n_records") / F.lit(float(max(n_objects, 1)))).alias("share")
    )


# Reference SQL (DuckDB dialect) over the raw api_responses table, stating
# what the API queries return; tests compare the Spark jobs with it.

_API_ELEMENTS_SQL = """
WITH r AS (SELECT DISTINCT response_id, body FROM api_responses WHERE body IS NOT NULL AND json_valid(body)),
t AS (SELECT response_id, body FROM r
      WHERE json_type(body) = 'OBJECT' AND json_type(body, '$.apps') = 'ARRAY'),
i AS (SELECT response_id, body, unnest(range(CAST(json_array_length(body, '$.apps') AS BIGINT))) AS pos FROM t),
e AS (SELECT response_id, CAST(pos AS INTEGER) AS pos, json_extract(body, '$.apps[' || pos || ']') AS e FROM i)
"""

API_RESPONSE_ROUTING_SQL = """
WITH r AS (SELECT DISTINCT response_id, body FROM api_responses),
v AS (SELECT response_id, body, coalesce(json_valid(body), false) AS ok FROM r),
o AS (SELECT response_id, ok,
             CASE WHEN ok THEN json_type(body) END AS jt,
             CASE WHEN ok AND json_type(body) = 'OBJECT' THEN list_contains(json_keys(body), 'apps') ELSE false END AS has_apps,
             CASE WHEN ok AND json_type(body) = 'OBJECT' AND json_type(body, '$.apps') = 'ARRAY'
                  THEN json_array_length(body, '$.apps') ELSE 0 END AS n
      FROM v)
SELECT response_id, CASE WHEN has_apps THEN 'table' ELSE 'raw' END AS route, ok AS parse_ok,
       CAST(n AS INTEGER) AS n_records
FROM o
"""

API_RECORDS_SQL = _API_ELEMENTS_SQL + """
SELECT response_id, pos,
       CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.title') END AS title,
       CASE WHEN json_type(e) = 'OBJECT' THEN TRY_CAST(json_extract_string(e, '$.product_id') AS BIGINT) END AS product_id,
       CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.developer') END AS developer,
       CASE WHEN json_type(e) = 'OBJECT' THEN TRY_CAST(json_extract_string(e, '$.rating') AS DOUBLE) END AS rating,
       CASE WHEN json_type(e) = 'OBJECT' THEN TRY_CAST(json_extract_string(e, '$.reviews') AS BIGINT) END AS reviews,
       CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.price') END AS price,
       CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.category') END AS category
FROM e
"""

STREAMED_API_RECORDS_SQL = """
SELECT response_id, pos, title, product_id, developer, rating FROM (""" + API_RECORDS_SQL + """)
"""

FIRST_RECORD_PER_TITLE_SQL = """
SELECT response_id, pos, title, product_id, developer, rating, reviews, price, category FROM (
  SELECT *, row_number() OVER (PARTITION BY title ORDER BY response_id, pos) AS rn
  FROM (""" + API_RECORDS_SQL + """))
WHERE rn = 1
"""

API_RECORD_FIELDS_SQL = _API_ELEMENTS_SQL + """
SELECT response_id, pos,
       CASE WHEN json_type(e) = 'OBJECT' THEN list_sort(list_distinct(json_keys(e))) END AS fields,
       CASE WHEN json_type(e, '$.title') = 'VARCHAR' THEN json_extract_string(e, '$.title') END AS title
FROM e
"""

API_FIELD_PROFILE_SQL = """
WITH s AS (""" + API_RECORD_FIELDS_SQL + """),
o AS (SELECT * FROM s WHERE fields IS NOT NULL),
n AS (SELECT count(*) AS n_objects FROM o),
f AS (SELECT response_id, unnest(fields) AS field FROM o)
SELECT field, count(*) AS n_records, count(DISTINCT response_id) AS n_responses,
       count(*) / any_value(n.n_objects) AS share
FROM f, n GROUP BY field
"""


def api_title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record titles that differ only by outer whitespace or letter case.

    Exact-title dedup keeps ' Umber ' and 'umber' apart; this shows how much
    it misses.  A title's key is its stripped, lower-cased text; one row per
    spelling of every key that has two or more spellings, with the
    spelling's record count and the first response that holds it.
    """
    from pagelake.functions.text import strip_text

    recs = records(parsed_responses(distinct_responses(spark, data_dir))).filter(F.col("title").isNotNull())
    keyed = recs.select(F.lower(strip_text("title")).alias("title_key"), "title", "response_id")
    spellings = keyed.groupBy("title_key", "title").agg(
        F.count("*").alias("n_records"), F.min("response_id").alias("first_response_id")
    )
    spellings = materialize(spellings, "api-title-spellings")
    multi = spellings.groupBy("title_key").agg(F.count("*").alias("n_spellings")).filter(F.col("n_spellings") >= 2)
    return spellings.join(multi, "title_key").select(
        "title_key", "title", "n_spellings", "n_records", "first_response_id"
    )
