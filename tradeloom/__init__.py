"""Spark jobs that load a trading service's paginated JSON feeds into keyed tables and analyse them."""

__version__ = "0.2.0"
