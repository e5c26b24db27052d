"""Column expressions that parse the JSON envelope of a raw delivery.

Everything here is a built-in Spark expression, so parsing stays inside
whole-stage code generation and Catalyst can prune envelope keys nobody reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from relaylens.schemas import TAGS_TYPE

# Integer text: optional sign and decimal digits only ("21k", "1.5" and "x" are not integers).
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# ISO-8601 date-time with seconds, optional fraction, and a Z or +hh:mm / -hh:mm offset.
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$"


def with_parsed(df: DataFrame, text: str, schema: StructType, name: str) -> DataFrame:
    """Adds ``name``: the JSON object in column ``text`` as a struct; null unless that is the whole text.

    The text is parsed as the first of two list elements, of which the second carries a
    checksum of the text.  A truncated document, another kind of value and anything behind the
    object all change what the list holds.  Exploding a list of one parses each row once: no
    later filter or column takes a copy of the parsing along, and every row stays.
    """
    key, mark = schema.names[0], F.xxhash64(text).cast("string")
    whole = F.concat(F.lit("["), F.col(text), F.lit(f', {{"{key}": "'), mark, F.lit('"}]'))
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.array(F.from_json(whole, ArrayType(schema), options))
    found = F.transform(parsed, lambda x: F.when((F.size(x) == 2) & (F.get(x, 1)[key].cast("string") == mark), F.get(x, 0)))
    return df.select("*", F.explode(found).alias(name))


def is_integer_text(text: Column) -> Column:
    return text.rlike(INTEGER_TEXT)


def integer_or_null(text: Column) -> Column:
    """Bigint from integer text; anything else (or an out-of-range number) is null."""
    return F.when(is_integer_text(text), text.try_cast("bigint"))


def is_iso_datetime(text: Column) -> Column:
    return text.rlike(ISO_DATETIME)


def timestamp_or_null(text: Column) -> Column:
    """UTC instant from an ISO-8601 date-time with zone; epoch seconds or words give null."""
    return F.when(is_iso_datetime(text), text.try_cast("timestamp"))


def parse_tags(text: Column) -> Column:
    """Tag list as ``array<array<string>>`` from the JSON text of the tags value.

    The fast path parses the whole list at once.  One element that is not an array
    makes that parse null, so the fallback parses element by element and keeps only
    the elements that are arrays.  Scalars inside a tag come back as text, JSON null
    as null, nested values as their JSON text.
    """
    whole = F.from_json(text, TAGS_TYPE)
    elements = F.try_variant_get(F.try_parse_json(text), "$", "array<variant>")
    arrays_only = F.filter(elements, lambda e: F.startswith(F.schema_of_variant(e), F.lit("ARRAY")))
    fallback = F.transform(arrays_only, lambda e: F.try_variant_get(e, "$", "array<string>"))
    return F.coalesce(F.filter(whole, lambda e: e.isNotNull()), fallback)
