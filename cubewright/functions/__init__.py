"""Column expressions for business rules, business days, TIMESTAMP_NTZ values and aggregates."""
