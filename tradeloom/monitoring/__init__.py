"""Reports on feed health and on data the sync could not store."""
