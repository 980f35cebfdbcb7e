"""Column expressions that run in the JVM and accept columns or column names."""
