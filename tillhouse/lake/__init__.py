"""Data lake maintenance jobs."""
