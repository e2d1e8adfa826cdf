"""Column expressions. Like Spark's built-in functions, they take a column or column name and return a column."""
