"""Search-API jobs on unusual JSON, against values written by hand."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest

from conftest import data_dir
from helpers import norm, rows_of
from pagelake.plans import api
from pagelake.sources.store import API_RESPONSES_SCHEMA
from pagelake.streaming import jobs as streams

# Bodies made up for this test: body, route, parse_ok, and (title, price) of each record.
BODIES = [
    ('{"apps": [{"title": "a", "price": 4.50}, {"price": 1e3}]}', "table", True, [("a", "4.50"), (None, "1e3")]),
    ('{"apps": ["{\\"title\\":\\"x\\"}", 7, null]}', "table", True, [(None, None)] * 3),
    ("{'apps': [{'title': 'a'}]}", "raw", False, []),
    ('{"apps": [{"title": "a"}]} and more', "raw", False, []),
    ('{"apps": [{"title": "a", "title": "b"}], "n": 1, "n": 2}', "table", True, [("b", None)]),
    ('{"apps": NaN}', "raw", False, []),
    ('{"apps": null}', "table", True, []),
    ('{"Apps": []}', "raw", True, []),
    ('[{"apps": []}]', "raw", True, []),
    ('{"apps": [{"title": "\\ud800 ", "price": "$1"}]}', "table", True, [("? ", "$1")]),
    ("[" * 100_000, "raw", False, []),
    ("", "raw", False, []),
    (None, "raw", False, []),
]


@pytest.fixture(scope="module")
def responses(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("api"))
    rows = [
        {"response_id": i, "query": "q", "http_status": 200, "body": body, "fetched_at": dt.datetime(2026, 3, 1)}
        for i, (body, *_) in enumerate(BODIES)
    ]
    spark.createDataFrame(rows, API_RESPONSES_SCHEMA).write.parquet(f"{folder}/api_responses.parquet")
    return folder


def test_routing(spark, responses, out_dir):
    got = {r["response_id"]: r[1:] for r in api.api_response_routing(spark, responses, out_dir).collect()}
    assert got == {i: (route, ok, len(recs)) for i, (_, route, ok, recs) in enumerate(BODIES)}


def test_records_in_batch_and_stream(spark, responses, tmp_path):
    want = {(i, pos): rec for i, (*_, recs) in enumerate(BODIES) for pos, rec in enumerate(recs)}
    got = api.api_records_export(spark, responses, str(tmp_path / "out")).collect()
    assert {(r["response_id"], r["pos"]): (r["title"], r["price"]) for r in got} == want
    streamed = streams.stream_api_records(spark, responses, str(tmp_path / "stream")).collect()
    assert {(r["response_id"], r["pos"]): r["title"] for r in streamed} == {k: title for k, (title, _) in want.items()}
    aside = spark.read.parquet(str(tmp_path / "stream" / "quarantine")).collect()
    assert {r["response_id"] for r in aside} == {i for i, (_, _, ok, _) in enumerate(BODIES) if not ok}


def test_fields_of_objects_only(spark, responses):
    fields = {(r["response_id"], r["pos"]): r["fields"] for r in api.scan_api_records(spark, responses).collect()}
    assert fields[0, 0] == ["price", "title"] and fields[1, 0] is None and fields[4, 0] == ["title"]


def test_records_under_another_key(spark, responses):
    assert {r["route"] for r in api.api_response_routing(spark, responses, key="Apps").collect() if r["response_id"] == 7} == {"table"}


def test_records_of_several_keys(spark, responses, tmp_path):
    want = {(i, "apps", pos): rec for i, (*_, recs) in enumerate(BODIES) for pos, rec in enumerate(recs)}
    out = str(tmp_path / "out")
    got = api.search_records_by_key(spark, responses, ["apps", "Apps", "apps", "n"], out).collect()
    assert {(r["response_id"], r["record_key"], r["pos"]): (r["title"], r["price"]) for r in got} == want
    aside = spark.read.json(f"{out}/search_quarantine").collect()
    assert {r["response_id"] for r in aside} == {i for i, (_, route, *_) in enumerate(BODIES) if route == "raw" and i != 7}


def test_records_of_apps_are_the_same_beside_other_keys(spark, tmp_path):
    data = data_dir("odd")
    both = api.search_records_by_key(spark, data, out_dir=str(tmp_path / "a"))
    alone = api.api_records_export(spark, data, str(tmp_path / "b"))
    assert rows_of(both.filter("record_key = 'apps'").drop("record_key")) == rows_of(alone)
    assert both.filter("record_key = 'shopping_results'").count() > 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_rank_changes(spark, name):
    rows = {r["response_id"]: r for r in spark.read.parquet(f"{data_dir(name)}/api_responses.parquet").collect()}
    lists = defaultdict(list)
    for r in sorted(rows.values(), key=lambda r: (r["fetched_at"], r["response_id"])):
        try:
            apps = json.loads(r["body"] or "")["apps"]
        except (ValueError, KeyError, TypeError):
            continue
        if isinstance(apps, list):
            titles = [a.get("title") if isinstance(a, dict) else None for a in apps]
            lists[r["query"]].append((r, {t: titles.index(t) for t in titles if isinstance(t, str)}))
    want = [
        (query, new["response_id"], old["response_id"], norm(new["fetched_at"]), t, before.get(t), now.get(t))
        for query, found in lists.items() for (old, before), (new, now) in zip(found, found[1:])
        for t in before.keys() | now.keys() if before.get(t) != now.get(t)
    ]
    assert want and rows_of(api.search_rank_changes(spark, data_dir(name))) == sorted(want, key=repr)
