"""Data quality checks for messages, the data lake and the warehouse."""
