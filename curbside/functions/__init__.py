"""Column expressions for string parsing, timezone-independent timestamp arithmetic and business rules."""
