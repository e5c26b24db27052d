"""Zap receipt fields: the embedded zap request and the amount it carries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from relaylens.functions.envelope import integer_or_null
from relaylens.functions.tags import first_tag_value


def zap_request_json(tags: Column) -> Column:
    """Element 1 of the first ``description`` tag: the zap request as JSON text."""
    return first_tag_value(tags, "description")


def positional_amount_msats(request_json: Column) -> Column:
    """The amount as the warehouse has always read it: the value of the request's
    second tag (``tags[1][1]``), whatever that tag is named, when it is integer text."""
    return integer_or_null(F.get_json_object(request_json, "$.tags[1][1]"))


def zap_sender(request_json: Column) -> Column:
    """The paying account: the ``pubkey`` of the embedded zap request, when it is text.

    The receipt itself is signed by the payment service, so its own ``pubkey`` is
    the service's key, not the payer's.
    """
    doc = F.try_parse_json(request_json)
    value = F.try_variant_get(doc, "$.pubkey", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(doc, "$.pubkey", "string"))


def named_amount_msats(request_json: Column) -> Column:
    """Element 1 of the first request tag named ``amount``, when it is integer text."""
    return integer_or_null(named_amount_text(request_json))


def _request_tags(request_json: Column) -> Column:
    return F.try_variant_get(F.try_parse_json(request_json), "$.tags", "array<variant>")


def named_amount_text(request_json: Column) -> Column:
    amount_tags = F.filter(
        _request_tags(request_json), lambda t: F.try_variant_get(t, "$[0]", "string") == F.lit("amount")
    )
    return F.try_variant_get(F.get(amount_tags, 0), "$[1]", "string")


def has_amount_tag(request_json: Column) -> Column:
    return F.exists(_request_tags(request_json), lambda t: F.try_variant_get(t, "$[0]", "string") == F.lit("amount"))


def is_request_with_tags(request_json: Column) -> Column:
    """True when the request is a JSON object whose ``tags`` is an array."""
    v = F.try_parse_json(request_json)
    tags = F.try_variant_get(v, "$.tags", "variant")
    return F.startswith(F.schema_of_variant(v), F.lit("OBJECT")) & F.startswith(
        F.schema_of_variant(tags), F.lit("ARRAY")
    )
