"""Declared types for the values of tagged items: a schema becomes column expressions, both ways.

A ``Kind`` describes how a tagged value, such as ``{"N": "5"}``, is read into a column of its type and written
back.  Kinds nest to any depth::

    {"readings": list_of(number("bigint")), "meta": map_of(unit=TEXT, started=DATETIME)}

A value fits its kind if all its parts have the declared tags, the column holds it exactly and no map has
undeclared entries.  Everything runs as Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeworks.functions import tagged
from lakeworks.functions.times import iso_instant, local_iso, offset_minutes


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def _judged(fits: Column, value: Column) -> Column:
    return F.struct(F.coalesce(fits, F.lit(False)).alias("fits"), value.alias("value"))


@dataclass(frozen=True)
class Kind:
    """``parse`` takes the text under ``tag`` to (fits, value); ``render`` takes a value to the JSON under the tag."""

    type: str
    tag: str
    parse: Callable[[Column], Column]
    render: Callable[[Column], Column]

    def read(self, value: Column) -> Column:
        """(fits, value) of a tagged value; a missing one fits and is null."""
        empty = F.lit(None).cast(self.type)
        return _bound(value, lambda v: F.when(v.isNull(), _judged(F.lit(True), empty)).otherwise(
            _bound(tagged.scalar(v, self.tag), lambda text: F.when(text.isNull(), _judged(F.lit(False), empty)).otherwise(self.parse(text)))))

    def write(self, value: Column) -> Column:
        """The tagged value as JSON text; null for null."""
        return F.when(value.isNotNull(), F.concat(F.lit(f'{{"{self.tag}":'), self.render(value), F.lit("}")))


def _quoted(text: Column) -> Column:
    listed = F.to_json(F.array(text))
    return F.substring(listed, F.lit(2), F.length(listed) - 2)


def _base64(data: Column) -> Column:
    return F.regexp_replace(F.base64(data), "[\r\n]", "")


def _prefixed(prefix: str, type_: str, parse: Callable[[Column], Column], text_of: Callable[[Column], Column]) -> Kind:
    """A value that is stored as the bytes of a prefix and a text."""
    def read(encoded: Column) -> Column:
        return _bound(F.try_to_binary(encoded, F.lit("base64")), lambda data: _bound(
            F.when(F.substring(data, 1, len(prefix)) == F.lit(prefix.encode()), F.decode(F.substring(data, len(prefix) + 1, 1 << 30), "UTF-8")), parse))

    return Kind(type_, "B", read, lambda v: _quoted(_base64(F.encode(F.concat(F.lit(prefix), text_of(v)), "UTF-8"))))


def _instant(text: Column) -> Column:
    value = F.struct(iso_instant(text).alias("instant"), offset_minutes(text).alias("offset_minutes"))
    # Columns hold microseconds.
    return _judged(iso_instant(text).isNotNull() & ~text.rlike(r"\.\d{6}\d*[1-9]"), value)


TEXT = Kind("string", "S", lambda text: _judged(F.lit(True), text), _quoted)
BINARY = Kind("binary", "B", lambda text: _bound(F.try_to_binary(text, F.lit("base64")), lambda data: _judged(_base64(data) == text, data)),
              lambda data: _quoted(_base64(data)))
FLOAT = _prefixed("FL:", "double", lambda text: _judged(text.try_cast("double").isNotNull(), text.try_cast("double")), lambda v: v.cast("string"))
DATETIME = _prefixed("DT:", "struct<instant:timestamp,offset_minutes:int>", _instant, lambda v: local_iso(v["instant"], v["offset_minutes"]))


def number(type_: str = "decimal(38,10)") -> Kind:
    """Numbers in an integer or decimal column.  Those with over 19 digits on a side of the point do not fit."""
    def parse(text: Column) -> Column:
        plain = text.rlike(r"^[+-]?\d+(\.\d{0,19}0*)?([eE]\+?\d+)?$")
        value = text.try_cast("decimal(38,19)").try_cast(type_)
        return _judged(plain & (value == text.try_cast("decimal(38,19)")), value)

    return Kind(type_, "N", parse, lambda v: _quoted(v.cast("string")))


def _each(text: Column, parts: Callable[[Column], Column], in_order: bool) -> Column:
    """(fits, values) of a JSON array whose elements ``parts`` judges."""
    def gathered(found: Column) -> Column:
        values = F.transform(found, lambda part: part["value"])
        return _judged(F.forall(found, lambda part: part["fits"]), values if in_order else F.array_sort(values))

    return _bound(F.transform(F.from_json(text, "array<string>"), parts), gathered)


def _joined(texts: Column, start: str, end: str) -> Column:
    return F.concat(F.lit(start), F.array_join(texts, ","), F.lit(end))


def list_of(kind: Kind) -> Kind:
    """A list (L) whose order is kept."""
    def parse(text: Column) -> Column:
        missing = _judged(F.lit(False), F.lit(None).cast(kind.type))
        return _each(text, lambda part: F.when(part.isNull(), missing).otherwise(kind.read(part)), True)

    return Kind(f"array<{kind.type}>", "L", parse, lambda v: _joined(F.transform(v, kind.write), "[", "]"))


def set_of(kind: Kind) -> Kind:
    """A set of texts, numbers or binaries (SS, NS, BS), as an ascending array."""
    if kind.tag not in ("S", "N", "B"):
        raise ValueError(f"sets hold texts, numbers or binaries, not {kind.type}")
    return Kind(f"array<{kind.type}>", kind.tag + "S", lambda text: _each(text, kind.parse, False),
                lambda v: _joined(F.transform(v, kind.render), "[", "]"))


def map_of(**entries: Kind) -> Kind:
    """A map (M) with declared entries, as a struct; missing entries are null."""
    def parse(text: Column) -> Column:
        def gathered(both: Column) -> Column:
            fits = F.size(F.array_except(both["names"], F.array(*[F.lit(name) for name in entries]))) == 0
            for name in entries:
                fits = fits & both["parts"][name]["fits"]
            return _judged(fits, F.struct(*[both["parts"][name]["value"].alias(name) for name in entries]))

        return _bound(F.from_json(text, tagged.ATTRIBUTES), lambda found: _bound(F.struct(
            F.map_keys(found).alias("names"), F.struct(*[kind.read(found[name]).alias(name) for name, kind in entries.items()]).alias("parts")), gathered))

    def render(value: Column) -> Column:
        parts = [F.concat(tagged.json_key(F.lit(name)), F.lit(":"), kind.write(value[name])) for name, kind in entries.items()]
        return _joined(F.array_compact(F.array(*parts)), "{", "}")

    return Kind("struct<" + ",".join(f"`{name}`:{kind.type}" for name, kind in entries.items()) + ">", "M", parse, render)


def load_items(items, schema: dict[str, Kind]):
    """``items`` (pk, sk, item) with one column for each declared attribute, and ``rest``.

    An attribute that is missing or does not fit gives null.  ``rest`` is a JSON object of all attributes that are
    undeclared or do not fit, so that ``export_items`` loses nothing.
    """
    keys = [c for c in items.columns if c != "item"]
    parsed = items.select(*keys, tagged.attributes(F.col("item")).alias("_attributes"))
    judged = parsed.select(*keys, "_attributes", F.struct(*[
        kind.read(F.col("_attributes")[name]).alias(name) for name, kind in schema.items()]).alias("_parts"))
    loaded = F.array_compact(F.array(*[F.when(F.col("_parts")[name]["fits"], F.lit(name)) for name in schema]))
    rest = F.map_filter("_attributes", lambda name, _: ~F.array_contains(loaded, name))
    return judged.select(*keys, *[F.when(F.col("_parts")[name]["fits"], F.col("_parts")[name]["value"]).alias(name) for name in schema],
                         tagged.render_item(rest).alias("rest"))


def export_items(rows, schema: dict[str, Kind]):
    """The items (pk, sk, item) that ``load_items`` read."""
    keys = [c for c in rows.columns if c not in schema and c != "rest"]
    parts = [F.concat(tagged.json_key(F.lit(name)), F.lit(":"), kind.write(F.col(name))) for name, kind in schema.items()]
    rest = F.when(F.col("rest") != "{}", F.expr("substring(rest, 2, length(rest) - 2)"))
    return rows.select(*keys, _joined(F.array_compact(F.array(*parts, rest)), "{", "}").alias("item"))
