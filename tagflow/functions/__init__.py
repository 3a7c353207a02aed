"""Column expressions: wire encoding, strict JSON, UTC calendar and vehicle plates."""
