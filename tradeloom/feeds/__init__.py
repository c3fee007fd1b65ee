"""Derive final responses, scans, records, names and item requests from landed responses."""
