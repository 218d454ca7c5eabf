"""Column expressions: parsing, calendar rules, scoring and text."""
