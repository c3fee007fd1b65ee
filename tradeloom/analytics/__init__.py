"""Market and contract analysis over the stored tables."""
