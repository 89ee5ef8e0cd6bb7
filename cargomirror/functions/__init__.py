"""Column functions. Each takes a column name, or any Spark SQL expression, and returns a Column."""
