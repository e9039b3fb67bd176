"""Column expressions for parsing payloads, responses and string values."""
