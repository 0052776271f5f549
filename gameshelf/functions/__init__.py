"""Column expressions for JSON, numbers, markup, text and catalog-specific fields."""
