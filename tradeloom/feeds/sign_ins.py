"""Sign-in responses per account and cycle."""

from pyspark.sql import DataFrame

from tradeloom.operators.merge import keep_first


def sign_ins(sign_in_responses: DataFrame) -> DataFrame:
    """Return the first sign-in response for each account and cycle, regardless of status."""
    return keep_first(sign_in_responses, ["account_ord", "cycle"], ["response_id"])
