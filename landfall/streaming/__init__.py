"""Incremental refresh of the survey tables as new archives land."""
