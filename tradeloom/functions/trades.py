"""Business rules for trades and contracts, as column expressions over the keyed tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeloom.schemas import ITEM_CONTRACT_TYPES


def has_price() -> Column:
    return F.col("unit_price") > 0


def has_value() -> Column:
    """Return whether a transaction has a positive price and quantity."""
    return has_price() & (F.col("quantity") > 0)


def trade_value() -> Column:
    return F.col("unit_price") * F.col("quantity")


def is_item_contract() -> Column:
    """Return whether a contract is of a type that has items, or null if the type is null."""
    return F.col("type").isin(*ITEM_CONTRACT_TYPES)


def has_two_parties() -> Column:
    """Return whether a contract was accepted by someone other than its issuer. An id of 0 means no party."""
    issuer = F.col("issuer_id")
    acceptor = F.col("acceptor_id")
    return (issuer != 0) & (acceptor != 0) & (issuer != acceptor)


def placeholder_name() -> Column:
    """Return the fallback label for an item type whose name is unknown."""
    return F.concat(
        F.lit("Unknown ("),
        F.coalesce(F.col("type_id").cast("string"), F.lit("None")),
        F.lit(")"),
    )
