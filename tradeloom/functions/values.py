"""Strict type conversion for raw JSON values. Spark's built-in casts tolerate padding, signs and fractions."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Required format for each type, whether or not the JSON value is quoted.
_PATTERNS = {
    "bigint": r"-?[0-9]+",
    "int": r"-?[0-9]+",
    "double": r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9][0-9]?-[0-9][0-9]?[Tt][0-9][0-9]?:[0-9][0-9]?:[0-9][0-9]?[Zz]",
}


def parse_value(text: Column, type_name: str, max_length: int | None = None) -> Column:
    """Parse a string column as the given type, returning null for malformed or out-of-range values.

    Timestamps keep the UTC wall-clock time as written, regardless of the session time zone.
    """
    if type_name == "string":
        return (
            text if max_length is None else F.when(F.length(text) <= max_length, text)
        )
    if type_name == "boolean":
        return F.when(text.isin("true", "false"), text == "true")

    is_valid = text.rlike(rf"\A{_PATTERNS[type_name]}\z")
    if type_name == "timestamp_ntz":
        return F.when(
            is_valid, F.substring_index(F.upper(text), "Z", 1).try_cast(type_name)
        )
    value = text.try_cast(type_name)
    if type_name == "double":
        is_valid &= F.abs(value) <= sys.float_info.max
    return F.when(is_valid, value)


def usable_id(text: Column) -> Column:
    """Parse an ID as a bigint, returning null if it is missing, null or not a 64-bit integer."""
    return parse_value(text, "bigint")
