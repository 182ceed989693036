"""Column expressions for tokenisation, line formatting and date arithmetic."""
