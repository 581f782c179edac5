"""Column expressions for parsing and transforming individual values, using only built-in Spark functions."""
