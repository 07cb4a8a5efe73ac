"""Column expressions for JSON parsing, UTC calendar arithmetic and exact monetary calculations."""
