"""Strict reading of stored JSON responses: one parse decides validity, structure and text.

Spark's own JSON functions each accept other departures from the standard
(single quotes, text after the value) and rewrite numbers, so mixing them
gives answers that contradict each other.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa


class NumberText(str):
    """A JSON number, as written."""


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def parse(body: str | None) -> tuple[bool, object]:
    """Whether ``body`` is valid JSON, and its value with numbers as written.

    Of a repeated key the last value counts.  Null is not valid, nor is text
    nested deeper than Python can follow (about a thousand levels).
    """
    try:
        return True, json.loads(body or "", parse_int=NumberText, parse_float=NumberText, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return False, None


def _clean(text: str) -> str:
    # An escaped half of a surrogate pair has no UTF-8 form.
    return text.encode("utf-8", "replace").decode()


def as_text(value: object) -> str | None:
    """A string's own text, null for null, and any other value's JSON text."""
    if value is None:
        return None
    return _clean(value if isinstance(value, str) else _json(value))


def _json(value: object) -> str:
    if isinstance(value, NumberText):
        return value
    if isinstance(value, list):
        return "[" + ",".join(map(_json, value)) + "]"
    if isinstance(value, dict):
        return "{" + ",".join(f"{_json(k)}:{_json(v)}" for k, v in value.items()) + "}"
    return json.dumps(value, ensure_ascii=False)


#: Turns record batches of a task into others, as ``mapInArrow`` takes it.
BatchReader = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def record_reader(key: str, fields: Sequence[str]) -> tuple[str, BatchReader]:
    """A schema and a ``mapInArrow`` function for responses (response_id, body).

    Adds parse_ok (the body is valid JSON), has_key (it is an object with
    ``key``) and records: null unless ``key`` holds an array, else one struct
    for each element with ``names`` (its sorted keys; null unless it is an
    object), ``string_title`` (its title where that is a string) and the text
    of each of ``fields``.
    """
    schema, read_all = record_list_reader([key], fields)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in read_all(batches):
            # Every list of lists holds the one key's.
            yield pa.record_batch([*rows.columns[:4], rows["lists"].flatten()], [*rows.schema.names[:4], "records"])

    return schema.replace("lists array<array<", "records array<").removesuffix(">"), read


def record_list_reader(keys: Sequence[str], fields: Sequence[str]) -> tuple[str, BatchReader]:
    """As ``record_reader``, for several keys at once.

    has_key tells whether the body has any of them, and lists holds what
    records would be for each key, in their order.
    """
    columns = ["names", "string_title", *fields]
    record = pa.struct([("names", pa.list_(pa.string())), *((c, pa.string()) for c in columns[1:])])

    def element(value: object) -> dict:
        if not isinstance(value, dict):
            return dict.fromkeys(columns)
        title = value.get("title")
        plain = isinstance(title, str) and not isinstance(title, NumberText)
        return {"names": sorted(map(_clean, value)), "string_title": as_text(title) if plain else None} | {f: as_text(value.get(f)) for f in fields}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            ok, has_key, lists = [], [], []
            for valid, value in map(parse, rows["body"].to_pylist()):
                held = value if isinstance(value, dict) else {}
                arrays = [held.get(k) for k in keys]
                ok.append(valid)
                has_key.append(any(k in held for k in keys))
                lists.append([[element(e) for e in a] if isinstance(a, list) else None for a in arrays])
            yield pa.record_batch(
                [rows["response_id"], rows["body"], pa.array(ok, pa.bool_()), pa.array(has_key, pa.bool_()), pa.array(lists, pa.list_(pa.list_(record)))],
                ["response_id", "body", "parse_ok", "has_key", "lists"],
            )

    texts = ", ".join(f"`{c}`: string" for c in columns[1:])
    return f"response_id long, body string, parse_ok boolean, has_key boolean, lists array<array<struct<names: array<string>, {texts}>>>", read
