"""Column expressions: insertion-time parsing, type inference and text rendering."""
