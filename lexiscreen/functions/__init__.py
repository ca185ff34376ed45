"""Column expressions and rule constants."""
