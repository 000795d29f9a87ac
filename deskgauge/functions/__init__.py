"""Column expressions: string parsing, date arithmetic, sort keys and business rules."""
