"""Column expressions used by the operators: number parsing, text and geometry tests."""
