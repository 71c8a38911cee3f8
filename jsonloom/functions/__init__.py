"""Column expressions over JSON values and text."""
