"""Expressions for parsing the ``status``, ``reset_seconds`` and ``body`` columns of a response."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeloom.schemas import DEFAULT_WAIT_SECONDS, OK, RATE_LIMITED

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = uuid.uuid4().hex


def is_final_response() -> Column:
    """Return whether a response ends its request. All but rate-limited responses do, including network errors."""
    return ~F.col("status").eqNullSafe(RATE_LIMITED)


def wait_seconds() -> Column:
    """Return the retry delay requested by the service, or 0 if the response is not rate limited."""
    return F.when(is_final_response(), 0).otherwise(
        F.coalesce("reset_seconds", F.lit(DEFAULT_WAIT_SECONDS))
    )


def parse_raw_records(string_keys: Sequence[str] = ()) -> Column:
    """Parse a valid response's records into string maps. Return null for any other response.

    Unlike a struct, a map distinguishes a missing key from an explicit null. Spark normalises unquoted
    numbers (1.50 becomes 1.5), so those under ``string_keys`` are quoted first to preserve their digits.
    """
    body = F.col("body")
    if string_keys:
        key_pattern = rf'"(?:{"|".join(string_keys)})"\s*:\s*'
        number_pattern = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
        body = F.regexp_replace(body, f"({key_pattern})({number_pattern})", '$1"$2"')
    return _parse_object_array(body, "map<string,string>", "end")


def extract_field_values(key: str) -> Column:
    """Extract one field as a string from each record of a valid response. Cheaper than parsing full records."""
    return _parse_object_array(F.col("body"), f"struct<{key}:string>", key)[key]


def record_count() -> Column:
    """Return the number of records in a valid response, or null for any other response."""
    return F.array_size(extract_field_values("id"))


def _parse_object_array(body: Column, element_type: str, sentinel_key: str) -> Column:
    """Parse a valid response: one with status 200 whose entire body is a JSON array of objects."""
    # The parser stops after the first value. Wrapping the body in an array that ends with a random
    # sentinel forces it to read to the end, so trailing text after the closing bracket is detected.
    suffix = F.lit(f',[{{"{sentinel_key}":"{_END_SENTINEL}"}}]]')
    wrapped_body = F.when(F.col("status") == OK, F.concat(F.lit("["), body, suffix))
    parsed = F.from_json(wrapped_body, f"array<array<{element_type}>>", _STRICT_JSON)

    def is_well_formed(outer: Column) -> Column:
        is_fully_parsed = (F.array_size(outer) == 2) & (
            F.get(F.get(outer, 1), 0)[sentinel_key] == _END_SENTINEL
        )
        return is_fully_parsed & F.forall(
            F.get(outer, 0), lambda record: record.isNotNull()
        )

    # Bind the result to a lambda variable so each body is parsed once, however often it is referenced.
    return F.get(F.get(F.filter(F.array(parsed), is_well_formed), 0), 0)
