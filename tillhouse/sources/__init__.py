"""Data sources and sinks: Parquet folders, the sales topic, the warehouse and scratch space."""
