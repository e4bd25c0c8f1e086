"""Validation of JSON strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_single_json_element(text: Column | str) -> Column:
    """Check whether the text, wrapped in brackets, parses as a single-element JSON array."""
    return F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))).eqNullSafe(1)


def is_single_json_value(text: Column | str) -> Column:
    """Check whether the text is exactly one JSON value; Spark's parsers ignore trailing content.

    The text is parsed inside both an array and an object, because trailing content that is valid
    in one is invalid in the other.
    """
    object_keys = F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return is_single_json_element(text) & object_keys.isNotNull()
