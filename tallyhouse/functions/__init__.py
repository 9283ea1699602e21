"""Column expressions for parsing dirty strings. All use built-in Spark functions and never raise."""
