"""Column functions. Like Spark's built-ins, they take columns or names and run in the JVM."""
