"""Column helpers for items stored as tagged JSON, e.g. ``{"PK": {"S": "a"}, "n": {"N": "5"}}``.

A tagged value is a one-key object whose key names the type: S (text), N (number as text),
B (base64 bytes), BS (set of base64), L (list of tagged values), M (map), NULL.  An item is
parsed once into ``map<string,string>`` (attribute name -> tagged value as JSON text) and
single attributes are then read from the small per-attribute texts.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from decimal import Context, Decimal, InvalidOperation

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ATTRIBUTES = "map<string,string>"


def attributes(item: Column) -> Column:
    """Parse an item's JSON text into attribute name -> tagged value text."""
    return F.from_json(item, ATTRIBUTES)


def tag(value: Column) -> Column:
    """The type tag of a tagged value, or null when it is not a one-key object."""
    keys = F.json_object_keys(value)
    return F.when(F.size(keys) == 1, keys[0])


def scalar(value: Column, type_tag: str) -> Column:
    """The text under ``type_tag`` when the value is tagged exactly so, else null."""
    return F.when(tag(value) == type_tag, F.get_json_object(value, f"$.{type_tag}"))


def attr(item: Column, name: str) -> Column:
    """Tagged value text of attribute ``name`` of an item's JSON text."""
    return F.get_json_object(item, f"$.{name}")


def string_attr(item: Column, name: str) -> Column:
    """Attribute ``name`` when tagged S, else null."""
    return scalar(attr(item, name), "S")


def number_attr(item: Column, name: str) -> Column:
    """Attribute ``name``'s number text when tagged N, else null."""
    return scalar(attr(item, name), "N")


def s_value(text: Column) -> Column:
    """Tagged S value ``{"S": text}`` as JSON text (nulls stay null)."""
    return F.when(text.isNotNull(), F.to_json(F.struct(text.alias("S"))))


def json_key(name: Column) -> Column:
    """A string as a quoted JSON key (escapes included)."""
    quoted = F.to_json(F.array(name))
    return F.substring(quoted, F.lit(2), F.length(quoted) - 2)


def render_item(attrs: Column) -> Column:
    """JSON text of an item from ``map<string,string>`` of attribute name -> tagged value text."""
    entries = F.transform(F.map_entries(attrs), lambda e: F.concat(json_key(e["key"]), F.lit(":"), e["value"]))
    return F.concat(F.lit("{"), F.array_join(entries, ","), F.lit("}"))


def keyed_item(pk: Column, sk: Column, attributes_json: Column) -> Column:
    """Item text holding PK and SK (tagged S) plus the attributes of a JSON object text."""
    others = F.map_filter(F.coalesce(attributes(attributes_json), F.create_map().cast(ATTRIBUTES)),
                          lambda k, v: ~k.isin("PK", "SK"))
    keys = F.create_map(F.lit("PK"), s_value(pk), F.lit("SK"), s_value(sk))
    return render_item(F.map_concat(keys, others))


_EXACT = Context(prec=400)


def _number(text: str) -> str:
    try:
        value = _EXACT.normalize(Decimal(text))
    except (InvalidOperation, TypeError, ValueError):
        return text
    return str(value) if value else "0"


def standard_value(value: dict) -> dict:
    """A tagged value in one form for all equal values: numbers normalised, sets sorted, at every depth."""
    if not isinstance(value, dict) or len(value) != 1:
        return value
    (kind, inner), = value.items()
    if kind == "N":
        inner = _number(inner)
    elif kind in ("SS", "BS", "NS") and isinstance(inner, list):
        inner = sorted({_number(v) for v in inner} if kind == "NS" else set(inner))
    elif kind == "L" and isinstance(inner, list):
        inner = [standard_value(v) for v in inner]
    elif kind == "M" and isinstance(inner, dict):
        inner = {k: standard_value(v) for k, v in inner.items()}
    return {kind: inner}


def _standard_json(text: str) -> str:
    try:
        return json.dumps(standard_value(json.loads(text)), sort_keys=True)
    except ValueError:
        return text


def standard_text(value: Column) -> Column:
    """JSON text that is the same for all tagged values that are equal (nulls and text that isn't JSON stay)."""

    @F.pandas_udf("string")
    def standard(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(_standard_json, na_action="ignore")

    return standard(value)
