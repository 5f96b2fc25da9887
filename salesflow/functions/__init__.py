"""Column expressions: lenient parsing, UTC calendar parts, text forms."""
