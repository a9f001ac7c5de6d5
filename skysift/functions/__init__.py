"""Column expressions for parsing, weather classification, deterministic sampling and statistics."""
