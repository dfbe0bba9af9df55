"""JSON parsing with Python's grammar, as vectorized Arrow UDFs.

Page configs, catalogs and audit rules are read the way Python's `json`
module reads them: NaN and Infinity are numbers, text after the value is an
error and a repeated key keeps its last value. Spark's JSON and variant
parsers differ on all three, so the parse itself runs in a pandas UDF, one
Arrow batch at a time. It only turns text into typed entries; every rule
built on them (validation, defaults, rendering, counting) stays in Spark
expressions.

Scalar values also carry their text as Python prints them (`True`, `10`,
`1.0`, `1e+16`, `nan`), which is what a rendered page shows.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENTRY = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("json", T.StringType()),
])

OBJECT = T.StructType([
    T.StructField("is_object", T.BooleanType()),
    T.StructField("entries", T.ArrayType(ENTRY)),
])

CATALOG_ENTRY = T.StructType([
    T.StructField("pos", T.LongType()),
    T.StructField("slug", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
])

CATALOG = T.StructType([
    T.StructField("is_object", T.BooleanType()),
    T.StructField("entries", T.ArrayType(CATALOG_ENTRY)),
])


def value_type(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "integer"
    if isinstance(value, float):
        return "float"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return "object"


def python_text(value):
    """str(value) for a scalar, None for null, arrays and objects."""
    if value is None or isinstance(value, (list, dict)):
        return None
    try:
        return str(value)
    except ValueError:
        return None


LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def _clean(value):
    """value with lone surrogates, which no UTF-8 text can hold, as U+FFFD in keys and strings."""
    if isinstance(value, str):
        return type(value)(LONE_SURROGATE.sub("\ufffd", value))
    if isinstance(value, list):
        return [_clean(item) for item in value]
    if isinstance(value, dict):
        return {_clean(key): _clean(item) for key, item in value.items()}
    return value


def _loads(text, **numbers):
    if text is None:
        return None, False
    try:
        value = json.loads(text, **numbers)
        return _clean(value) if "\\u" in text else value, True
    except (ValueError, RecursionError):
        return None, False


def object_entries(text):
    """{'is_object', 'entries'} for one JSON text; entries only for an object."""
    value, ok = _loads(text)
    if not ok or not isinstance(value, dict):
        return {"is_object": False, "entries": None}
    entries = []
    for key, item in value.items():
        dumped = json.dumps(item) if isinstance(item, (list, dict)) else None
        entries.append({"key": key, "type": value_type(item), "text": python_text(item), "json": dumped})
    return {"is_object": True, "entries": entries}


class _RawNumber(str):
    """A JSON number kept as the text it was written with."""


def catalog_entries(text):
    """Entries of a catalog object: `items` if it is a non-empty array, else
    `entries` if it is an array. Non-object elements are skipped but keep
    their index. A slug that is a number keeps its JSON text."""
    value, ok = _loads(text, parse_int=_RawNumber, parse_float=_RawNumber, parse_constant=_RawNumber)
    if not ok or not isinstance(value, dict):
        return {"is_object": False, "entries": None}
    items = value.get("items")
    if not (isinstance(items, list) and items):
        items = value.get("entries")
        if not isinstance(items, list):
            items = []
    out = []
    for pos, item in enumerate(items):
        if not isinstance(item, dict):
            continue
        slug = item.get("slug")
        title = item.get("title")
        desc = item.get("description")
        out.append({
            "pos": pos,
            "slug": str(slug) if isinstance(slug, str) else None,
            "title": str(title) if isinstance(title, str) and not isinstance(title, _RawNumber) else None,
            "description": str(desc) if isinstance(desc, str) and not isinstance(desc, _RawNumber) else None,
        })
    return {"is_object": True, "entries": out}


# Both parsers are marked nondeterministic only so the optimizer never copies
# them into a pushed-down filter or a lambda, which would parse every text twice.
@F.pandas_udf(OBJECT)
def _parse_object(texts: pd.Series) -> pd.DataFrame:
    rows = [object_entries(t) for t in texts]
    return pd.DataFrame({"is_object": [r["is_object"] for r in rows], "entries": [r["entries"] for r in rows]})


@F.pandas_udf(CATALOG)
def _parse_catalog(texts: pd.Series) -> pd.DataFrame:
    rows = [catalog_entries(t) for t in texts]
    return pd.DataFrame({"is_object": [r["is_object"] for r in rows], "entries": [r["entries"] for r in rows]})


parse_object = _parse_object.asNondeterministic()
parse_catalog = _parse_catalog.asNondeterministic()
