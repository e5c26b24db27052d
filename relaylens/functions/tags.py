"""Column helpers over the parsed tag list (``array<array<string>>``).

A tag is a positional list ``[name, value, extra...]``.  Positions are read with
``get``, which gives null for a short tag instead of failing under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tag_name(tag: Column) -> Column:
    return F.get(tag, 0)


def tag_value(tag: Column) -> Column:
    return F.get(tag, 1)


def tags_named(tags: Column, name: str) -> Column:
    """Tags whose element 0 is exactly ``name`` (case-sensitive), in list order."""
    return F.filter(tags, lambda t: F.get(t, 0) == F.lit(name))


def first_tag_value(tags: Column, name: str) -> Column:
    """Element 1 of the first tag named ``name``; null when there is none."""
    return F.get(F.get(tags_named(tags, name), 0), 1)


def first_tag_value_present(tags: Column, name: str) -> Column:
    """Element 1 of the first tag named ``name`` whose element 1 is not null."""
    present = F.filter(tags, lambda t: (F.get(t, 0) == F.lit(name)) & F.get(t, 1).isNotNull())
    return F.get(F.get(present, 0), 1)


def tag_values(tags: Column, name: str) -> Column:
    """Element 1 of every tag named ``name``, in order, repeats and nulls kept; [] for no tags."""
    values = F.transform(tags_named(tags, name), lambda t: F.get(t, 1))
    return F.coalesce(values, F.array().cast("array<string>"))


def present_tag_values(tags: Column, name: str) -> Column:
    """Non-null element 1 of every tag named ``name``, repeats kept; [] for no tags."""
    return F.filter(tag_values(tags, name), lambda v: v.isNotNull())
