"""Response sources: Parquet datasets, the landing zone and the live service."""
