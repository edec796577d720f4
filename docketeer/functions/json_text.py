"""JSON text read strictly: one complete value and nothing after it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's parser stops after the first value.  Text that closes one of these brackets early, or adds a
# second value, breaks at least one of the two.


def _in_list(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit("]"))


def _in_object(text: Column) -> Column:
    return F.concat(F.lit('{"v":'), text, F.lit("}"))


def is_json(text: Column) -> Column:
    """Whether the text is one JSON value; null for null.

    The text is only read through, so it may have any length."""
    strict = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "broken"}
    broken = F.from_json(_in_object(text), "nothing string, broken string", strict)["broken"]
    return F.when(text.isNotNull(), F.coalesce(F.json_array_length(_in_list(text)) == 1, F.lit(False)) & broken.isNull())


def parse_json(text: Column) -> Column:
    """The text's value as a variant, null unless it is one JSON value.

    A variant holds at most 128 MB; longer text gives null."""
    whole = F.try_parse_json(_in_list(text)).isNotNull()
    return F.when(whole, F.try_variant_get(F.try_parse_json(_in_object(text)), "$.v", "variant"))
