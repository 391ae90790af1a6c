"""Column expressions used by the operators: text parsing, categories and formatting."""
