"""Preference lists and text normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm(c: Column | str) -> Column:
    """Trimmed, lower-cased text: how climates, styles and budgets are compared."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(c))


def json_string_list(c: Column | str) -> Column:
    """Strings of a JSON array held in text, in order and as written.

    NULL, empty, malformed or non-array text gives an empty array, and
    elements that are not strings are dropped.
    """
    name = c if isinstance(c, str) else None
    text = F.col(name) if name else c
    parsed = F.try_variant_get(F.try_parse_json(text), "$", "array<variant>")
    strings = F.transform(
        F.filter(parsed, lambda x: F.schema_of_variant(x) == F.lit("STRING")),
        lambda x: x.cast("string"))
    return F.coalesce(strings, F.array().cast("array<string>"))


def normalized_list(c: Column | str) -> Column:
    """A JSON list with each value trimmed and lower-cased; empty values dropped."""
    items = F.transform(json_string_list(c), lambda x: F.lower(F.trim(x)))
    return F.filter(items, lambda x: F.length(x) > 0)


def value_set(c: Column | str) -> Column:
    """A normalized JSON list as a sorted set, for comparing whole lists."""
    return F.array_sort(F.array_distinct(normalized_list(c)))


def in_list(value: Column, items: Column) -> Column:
    """1 when ``value`` is among ``items``, else 0; a NULL value never matches."""
    return F.coalesce(F.array_contains(items, value), F.lit(False)).cast("int")
